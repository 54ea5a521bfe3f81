"""A small bidirectional gated recurrent network over bytes, in numpy.

It labels every byte position of a text with class probabilities.  Training runs back-propagation
through time over windows of bytes with Adam.  Byte 0 is padding and gets no label.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
WINDOW_BYTES = 96
#: Windows that run side by side when predicting: their states fit a core's cache.
_SIDE_BY_SIDE = 2048
_GATES = ("update", "reset", "new")

Weights = dict[str, np.ndarray]


def initial_weights(classes: int, seed: int, hidden: int = HIDDEN) -> Weights:
    """Random starting weights: per direction a byte table and a matrix for each gate, and an output."""
    rng = np.random.default_rng(seed)
    weights: Weights = {"bias": np.zeros(classes, np.float32)}
    for way in ("forward", "backward"):
        for gate in _GATES:
            weights[f"{way}.{gate}.byte"] = rng.normal(0, 0.3, (256, hidden)).astype(np.float32)
            weights[f"{way}.{gate}.state"] = rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32)
        weights[f"{way}.out"] = rng.normal(0, hidden**-0.5, (hidden, classes)).astype(np.float32)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def _step(weights: Weights, way: str, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state of all windows for their bytes ``x``, and what the gradient needs."""
    update = state @ weights[f"{way}.update.state"]
    update += np.take(weights[f"{way}.update.byte"], x, axis=0, mode="clip")
    update = _sigmoid(update)
    reset = state @ weights[f"{way}.reset.state"]
    reset += np.take(weights[f"{way}.reset.byte"], x, axis=0, mode="clip")
    reset = _sigmoid(reset)
    inner = state @ weights[f"{way}.new.state"]
    new = reset * inner
    new += np.take(weights[f"{way}.new.byte"], x, axis=0, mode="clip")
    np.tanh(new, out=new)
    following = state - new
    following *= update
    following += new
    return following, update, reset, inner, new


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=-1, keepdims=True)
    return logits


def _order(way: str, length: int) -> range:
    return range(length) if way == "forward" else range(length - 1, -1, -1)


def gradients(weights: Weights, x: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over positions, and its gradient, for windows ``x`` (position, window)."""
    length, n = x.shape
    hidden = weights["forward.out"].shape[0]
    logits = np.tile(weights["bias"], (length, n, 1))
    kept = {}
    for way in ("forward", "backward"):
        state = np.zeros((n, hidden), np.float32)
        for t in _order(way, length):
            following, *gates = _step(weights, way, x[t], state)
            kept[way, t] = (state, following, *gates)
            logits[t] += following @ weights[f"{way}.out"]
            state = following
    probabilities = _softmax(logits)
    counted = (x != 0).astype(np.float32)
    total = max(float(counted.sum()), 1.0)
    correct = np.take_along_axis(probabilities, np.broadcast_to(labels[None, :, None], (length, n, 1)), 2)[..., 0]
    loss = float(-(np.log(correct + 1e-9) * counted).sum() / total)
    error = probabilities
    error[:, np.arange(n), labels] -= 1
    error *= (counted / total)[..., None]

    grads = {name: np.zeros_like(w) for name, w in weights.items()}
    grads["bias"] += error.sum(axis=(0, 1))
    one_hot = np.eye(256, dtype=np.float32)
    for way in ("forward", "backward"):
        later = np.zeros((n, hidden), np.float32)
        for t in reversed(_order(way, length)):
            state, following, update, reset, inner, new = kept[way, t]
            grads[f"{way}.out"] += following.T @ error[t]
            d = later + error[t] @ weights[f"{way}.out"].T
            d_new = d * (1 - update) * (1 - new * new)
            to_gate = {
                "update": d * (state - new) * update * (1 - update),
                "reset": d_new * inner * reset * (1 - reset),
                "new": d_new,
            }
            later = d * update
            bytes_seen = one_hot[x[t]]
            for gate, change in to_gate.items():
                grads[f"{way}.{gate}.byte"] += bytes_seen.T @ change
                through = change * reset if gate == "new" else change
                grads[f"{way}.{gate}.state"] += state.T @ through
                later += through @ weights[f"{way}.{gate}.state"].T
    return loss, grads


def train(texts: list[bytes], labels: list[int], classes: int, steps: int = 300, batch: int = 256, seed: int = 7) -> Weights:
    """Fit a network on random windows of ``texts``, drawn evenly from the classes."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(classes, seed)
    members = [[i for i, label in enumerate(labels) if label == c and texts[i]] for c in range(classes)]
    present = [c for c in range(classes) if members[c]]
    if not present:
        return weights
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    length = WINDOW_BYTES // 2
    for step in range(1, steps + 1):
        target = rng.choice(present, batch)
        x = np.zeros((batch, length), np.uint8)
        for row, c in enumerate(target):
            text = texts[members[c][rng.integers(len(members[c]))]]
            start = rng.integers(max(1, len(text) - length + 1))
            piece = np.frombuffer(text[start : start + length], np.uint8)
            x[row, : len(piece)] = piece
        _, grads = gradients(weights, x.T, target)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, grad in grads.items():
            np.clip(grad, -1, 1, out=grad)
            mean[name] = 0.9 * mean[name] + 0.1 * grad
            square[name] = 0.99 * square[name] + 0.01 * grad * grad
            scaled = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] -= (rate * scaled).astype(np.float32)
    return weights


def document_probabilities(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """Class probabilities of each whole text: the mean over all its byte positions (empty: zeros)."""
    classes = len(weights["bias"])
    hidden = weights["forward.out"].shape[0]
    windows_of = [-(-len(text) // WINDOW_BYTES) for text in texts]
    joined = b"".join(text.ljust(k * WINDOW_BYTES, b"\0") for text, k in zip(texts, windows_of, strict=True))
    windows = np.frombuffer(joined, np.uint8).reshape(-1, WINDOW_BYTES)
    owner = np.repeat(np.arange(len(texts)), windows_of)
    sums, counts = np.zeros((len(texts), classes)), np.zeros(len(texts))
    for at in range(0, len(windows), _SIDE_BY_SIDE):
        x = windows[at : at + _SIDE_BY_SIDE].T.astype(np.intp)
        n = x.shape[1]
        logits = np.tile(weights["bias"], (WINDOW_BYTES, n, 1))
        for way in ("forward", "backward"):
            state = np.zeros((n, hidden), np.float32)
            for t in _order(way, WINDOW_BYTES):
                state = _step(weights, way, x[t], state)[0]
                logits[t] += state @ weights[f"{way}.out"]
        counted = x != 0
        scores = np.exp(np.ascontiguousarray(np.moveaxis(logits, 2, 0)))  # tanh states keep these small
        scores *= counted / scores.sum(axis=0)
        pooled = scores.sum(axis=1).T
        documents = owner[at : at + _SIDE_BY_SIDE]
        np.add.at(sums, documents, pooled)
        np.add.at(counts, documents, counted.sum(axis=0))
    return sums / np.maximum(counts, 1)[:, None]
