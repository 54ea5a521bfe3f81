"""Every operator against a plain version of itself, over small made-up texts that include odd ones."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from tidewire.llm import (
    byte_gru,
    language_id,
    packing,
    quality,
    repeated_bytes,
    simhash,
    sketches,
    token_counts,
    url_filter,
)
from tidewire.workspace import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, family string, words int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Texts invented for the tests: copies, near copies, shared passages, odd characters and a long one."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choice("aeioustnr") for _ in range(pick.randint(1, 8))) for _ in range(300)]
    say = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    passage = say(30)
    texts = [say(pick.randint(1, 90)) for _ in range(25)]
    texts += [texts[0], texts[3] + " " + say(1), say(5) + passage + say(3), say(9) + "\n" + passage, passage[:70] + say(4)]
    texts += ["line one of it\n" * 9, say(3000), "ab " * 60, "x" * 200, "x" * 200]
    return [*texts, None, "", " \n\t ", "12 !! 34", "é日本語 🙂 <|endoftext|> I'm\x1cA  b", "A b", "a B"]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns carry names that the operators use inside.
    rows = [(i * 3, text, "en", None if i % 7 == 0 else f"h{i % 2}", i, "d", "f", i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i * 3: text or "" for i, text in enumerate(made_up_texts())}


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_repeated_bytes_equal_brute_force(docs, texts):
    encoded = {i: text.encode() for i, text in texts.items()}
    first: dict[bytes, int] = {}
    for i in sorted(encoded):
        for p in range(len(encoded[i]) - 49):
            first.setdefault(encoded[i][p : p + 50], i)
    found = by_id(repeated_bytes.remove_repeats(docs))
    for i, text in encoded.items():
        covered = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                covered[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        expected = (len(text), sum(covered), len(re.findall(b"\1+", bytes(covered))), kept)
        assert tuple(found[i])[1:] == expected


def test_repeated_bytes_carry_columns_and_skip_null_ids(spark):
    rows = [(None, "n" * 60, 1), (1, "n" * 60, 2), (2, "n" * 60, 3)]
    out = repeated_bytes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start int"), carry=("start",))
    assert {r["carried"]["start"]: r["n_removed"] for r in out.collect()} == {1: 0, 2: 0, 3: 60}


def test_token_counts_equal_the_library_and_are_reused(spark, docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    cache = f"{new_run_dir(spark, 'test_counts')}/cache"
    library = Tokenizer.from_file(path)
    expected = {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    for _ in range(2):
        assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in by_id(token_counts.token_counts(docs, path, cache)).items()} == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() < len(texts)


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken")).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        assert [x for _, ids in sorted(pieces[i]) for x in ids] == [*library.encode(text, add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024


def test_first_fit_takes_the_first_bin_with_room():
    pick = random.Random(1)
    tree, free = packing.FirstFit(100, 60), [100] * 60
    for _ in range(60):
        size = pick.randint(1, 100)
        expected = next(i for i, room in enumerate(free) if room >= size)
        assert tree.place(size) == expected
        free[expected] -= size


def test_network_gradient_equals_finite_differences():
    weights = {name: w.astype(np.float64) for name, w in byte_gru.initial_weights(3, 1, 4).items()}
    x, labels = np.random.default_rng(0).integers(0, 255, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, grads = byte_gru.gradients(weights, x, labels)
    for name, w in weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        losses = []
        for change in (1e-4, -1e-4):
            moved = w.copy()
            moved[at] += change
            losses.append(byte_gru.gradients({**weights, name: moved}, x, labels)[0])
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, abs=1e-4)


def test_held_out_languages_are_recognised(spark, sf001):
    rows = {r["doc_id"]: r for r in language_id.document_languages(spark, sf001).collect()}
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [i for i, r in rows.items() if r["held_out"]]
    assert len(rows) == len(truth)
    assert sum(rows[i]["lang_pred"] == truth[i] for i in held_out) > 0.95 * len(held_out)


def test_texts_without_letters_have_no_language(spark, docs):
    model = language_id.LanguageModel(["en", "fr"], byte_gru.initial_weights(2, 1))
    found = {r["text"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[t] == "und" for t in (None, "", " \n\t ", "12 !! 34")) and found["A b"] != "und"


def test_near_duplicates_equal_brute_force(docs, texts):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash.fingerprint(text, 3) for i, text in texts.items()}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & ((1 << 64) - 1)).bit_count() <= 2:
                    least = min(component[a], component[b])
                    changed |= component[a] != least or component[b] != least
                    component[a] = component[b] = least
    assert {i: (r["fp"], r["component_id"]) for i, r in found.items()} == {i: (prints[i], component[i]) for i in prints}


def test_thresholds_cover_every_pair_within_the_distance():
    costs = [{-1: 0.0, 0: 5.0, 1: 9.0, 2: 99.0}, {-1: 0.0, 0: 1.0, 1: 2.0, 2: 99.0}, {-1: 0.0, 0: 1.0, 1: 7.0, 2: 99.0}]
    assert simhash.allocate(costs, 0) == [-1, 1, 0]


def test_sketches_compare_edits(docs, texts):
    found = by_id(sketches.compare_with_edits(docs, 4))
    following = dict(zip(texts, [*list(texts)[1:], 0], strict=True))
    for i, text in texts.items():
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[following[i]][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
    assert found[0]["fingerprint"] == found[25 * 3]["fingerprint"]


def test_quality_measures_equal_brute_force(docs, texts):
    found = by_id(quality.judge_quality(docs))
    for i, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[p : p + 8]) for p in range(len(words) - 7)]
        seen = collections.Counter(windows)
        repeated = {p + k for p, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r["n_symbols"] == sum(c in quality.SYMBOLS for c in text)
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_boilerplate_documents_are_rejected_and_copies_kept(spark):
    words = lambda i: " ".join(f"w{chr(97 + (i * k) % 26)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for k in range(1, 25))
    notice = "This notice stands below every page of the host and says nothing about any of its pages at all, " * 2
    rows = [(i, f"{words(i)[:30]}\n{notice}", "a") for i in range(40)] + [(100 + i, words(3) + " copied", "b") for i in range(40)]
    judged = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20))
    assert not any(judged[i]["kept"] for i in range(40)) and all(judged[100 + i]["kept"] for i in range(40))


def test_groups_of_copies_count_once_for_boilerplate(spark):
    pick = random.Random(5)
    say = lambda n: " ".join("".join(pick.choice("aeioustnr") for _ in range(6)) for _ in range(n))
    notice, copied, lines = say(60), say(40), [say(40) for _ in range(4)]

    def near_copy() -> str:
        edited = [line.split() for line in lines]
        edited[pick.randrange(4)][pick.randrange(40)] = say(1)
        return "\n".join(map(" ".join, edited))

    # Pages that are mostly one notice, many copies of another page under it, and near copies of a third.
    texts = [f"{say(9)}\n{notice}" for _ in range(60)] + [f"{copied}\n{notice}"] * 60 + [near_copy() for _ in range(400)]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    judged = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20))
    assert not any(r["base_failed"] for r in judged.values())
    assert [judged[i]["kept"] for i in range(len(texts))] == [False] * 60 + [True] * 460


def test_url_rules_and_links(spark):
    rows = [
        (1, "http://good.org/fr/a", '<a href="https://mid.io/x">'),
        (2, "http://bad.net/", "x"),
        (3, "http://farm.io/", '<a href=http://bad.net/q> <A HREF="//bad.net/z">'),
        (4, "http://mid.io/", None),
        (5, None, "x"),
        (6, "nourl", ""),
        (7, "HTTP://A.Good.ORG/fr/x?y", ""),
    ]
    found = {r["page_id"]: r for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i]["verdict"] for i in range(1, 8)] == ["allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert (found[7]["host"], found[7]["path"], found[7]["rule"]) == ("a.good.org", "/fr/x", "org/fr/")
    assert (found[6]["host"], found[6]["path"], found[6]["rule"]) == ("", "", None)


def test_every_host_that_mainly_links_to_a_blocked_one_is_blocked(spark):
    bad, fine = "<a href=http://bad.net/q>", "".join(f"<a href=http://fine{k}.io/>" for k in range(9))
    rows = [(i, f"http://farm{i}.io/", bad) for i in range(30)] + [(30, "http://mixed.io/", bad + fine), (31, "http://above.io/", "<a href=http://farm1.io/>")]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(32)] == ["block"] * 30 + ["allow", "block"]


def test_counts_of_random_strings_are_the_librarys():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    counter = token_counts.TokenCounter(tokenizer("word_bpe_49k.json"))
    pick = random.Random(8)
    parts = ["İ", "I", "i", "ı", "e\u0301", "\u0307", "a", "Ab", "ß", "é", "中", "ا", "1", ".", ",", "!", "?", ";", ":", "'", "-", " ", " ", "\n", "\u00a0", "🙂"]
    texts = ["İYİ.", "SEVGİ, BARIŞ", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(20_000))]
    assert [t for t in texts if counter.count(t) != len(library.encode(t, add_special_tokens=False).ids)] == []
