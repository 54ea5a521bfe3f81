"""The prefix trie of conversations: which openings they share and what storing those once saves.

Distinct conversations are sorted by their turns, so all that share a prefix are neighbours.  The
number of turns that two neighbours share is an edge between them.  Each task joins its
conversations along these edges, deepest first, by union-find: every join makes or widens a
branching node, and the turns between two such nodes are nodes with one child.

Nodes on the path of a task's first or last conversation may go on in the neighbouring task.  Each
task reports these as partial sums.  They are added up per node, less what both sides of a boundary
counted, so no task sees more than its own conversations however many share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Distinct conversations that one forest is built of; longer partitions are cut into several.
FOREST_CONVERSATIONS = 1 << 14
#: Conversation ids are joined into one text in groups of this power of two, which bounds the texts.
ID_GROUP_BITS = 16
NO_IDS = hashlib.sha256().hexdigest()

_SUMS = ("n_convs", "n_children", "n_leaves", "tokens", "tokens_once")
_NODES = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    + ", ".join(f"{name} long" for name in _SUMS)
    + ", ends string"
)
_FORESTS = _NODES + ", first array<binary>, first_words array<long>, last array<binary>"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, keys, words``: a digest and a word count of every turn, in order."""
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turn = F.struct(
        F.row_number().over(order).alias("place"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))).alias("key"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    joined = said.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return joined.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.words").alias("words"))


def prefix_ids(keys: list[bytes]) -> list[bytes]:
    """A digest of the first 0, 1, 2, ... turns."""
    so_far, ids = hashlib.md5(), []
    for key in [b"", *keys]:
        so_far.update(key)
        ids.append(so_far.digest())
    return ids


def shared_turns(one: list[bytes], other: list[bytes]) -> int:
    """How many turns two conversations have in common from the start."""
    shared = 0
    for a, b in zip(one, other, strict=False):
        if a != b:
            break
        shared += 1
    return shared


class Forest:
    """The trie of some sorted distinct conversations, as columns with one entry for each node."""

    def __init__(self, conversations: Sequence[dict]) -> None:
        self.conversations = conversations
        self.row = list(range(len(conversations)))  # a conversation that passes through the node
        self.depth = [len(c["keys"]) for c in conversations]
        self.up = [-1] * len(conversations)
        self.conv_id = [c["conv_id"] for c in conversations]
        self.n_convs = [c["n_convs"] for c in conversations]
        self.n_children = [0] * len(conversations)
        self.n_leaves = [1] * len(conversations)
        self.tokens_once = [self._words(row, self.depth[row]) for row in self.row]
        self.tokens = [n * words for n, words in zip(self.n_convs, self.tokens_once, strict=True)]
        self.ends = [c["ends"] for c in conversations]
        self._join()

    def _words(self, row: int, depth: int) -> int:
        return self.conversations[row]["words"][depth - 1] if depth else 0

    def _lift(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``, over new nodes with one child."""
        while self.depth[node] > depth:
            above, words = len(self.row), self._words(self.row[node], self.depth[node] - 1)
            self.up[node] = above
            self.up.append(-1)
            self.n_children.append(1)
            self.ends.append(NO_IDS)
            self.depth.append(self.depth[node] - 1)
            self.tokens.append(self.tokens[node] + self.n_convs[node] * words)
            self.tokens_once.append(self.tokens_once[node] + words)
            for column in (self.row, self.conv_id, self.n_convs, self.n_leaves):
                column.append(column[node])
            node = above
        return node

    def _join(self) -> None:
        """Join neighbours along the edges between them, deepest first."""
        keys = [c["keys"] for c in self.conversations]
        shared = np.array([shared_turns(a, b) for a, b in zip(keys, keys[1:], strict=False)], dtype=np.int64)
        component, top = list(range(len(keys))), list(range(len(keys)))

        def root(row: int) -> int:
            while component[row] != row:
                component[row] = component[component[row]]
                row = component[row]
            return row

        for edge in np.argsort(-shared, kind="stable").tolist():
            depth, left, right = int(shared[edge]), root(edge), root(edge + 1)
            # Of edges with one depth the left one comes first, so the right side ends below it.
            node, child = self._lift(top[left], depth), self._lift(top[right], depth + 1)
            self.up[child] = node
            self.conv_id[node] = min(self.conv_id[node], self.conv_id[child])
            self.n_leaves[node] = self.n_leaves[child] + (self.n_leaves[node] if self.n_children[node] else 0)
            self.n_children[node] += 1
            self.n_convs[node] += self.n_convs[child]
            self.tokens[node] += self.tokens[child] + self.n_convs[child] * self._words(self.row[node], depth)
            self.tokens_once[node] += self.tokens_once[child]
            component[right], top[left] = left, node
        self._lift(top[root(0)], 0)

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        """A row for each node and one for the ends of the forest.

        Nodes that the first or last conversation passes through have an id, as other forests may
        hold parts of them; the rest are complete.
        """
        first, last = self.conversations[0], self.conversations[-1]
        ids: list[bytes | None] = [None] * len(self.row)
        for row, conversation in ((0, first), (len(self.conversations) - 1, last)):
            node, prefixes = row, prefix_ids(conversation["keys"])
            while node >= 0:
                ids[node] = prefixes[self.depth[node]]
                node = self.up[node]
        nodes = {
            "node": ids,
            "parent": [ids[up] if up >= 0 else None for up in self.up],
            "parent_conv_id": [self.conv_id[up] if up >= 0 else None for up in self.up],
            "ends": self.ends,
            **{name: getattr(self, name) for name in ("depth", "conv_id", *_SUMS)},
        }
        ends = {"first": first["keys"], "first_words": first["words"], "last": last["keys"]}
        blank = [None] * len(self.row)
        return pa.RecordBatch.from_pydict({name: [*nodes.get(name, blank), ends.get(name)] for name in schema.names}, schema=schema)


_ARROW = pa.schema(
    [
        *[(name, pa.binary()) for name in ("node", "parent")],
        *[(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *_SUMS)],
        ("ends", pa.string()),
        ("first", pa.list_(pa.binary())),
        ("first_words", pa.list_(pa.int64())),
        ("last", pa.list_(pa.binary())),
    ]
)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Distinct conversations of sorted rows; ids of one conversation may take several rows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for keys, parts in groupby(rows, key=lambda row: row["keys"]):
        digest, conversation = hashlib.sha256(), None
        for part in parts:
            if conversation is None:
                conversation = {"keys": keys, "words": part["words"], "conv_id": part["conv_id"], "n_convs": 0}
            else:
                digest.update(b",")
            digest.update(part["ids"].encode())
            conversation["n_convs"] += part["n_convs"]
        yield conversation | {"ends": digest.hexdigest()}


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each boundary between forests, what both counted of the nodes that it runs through."""
    schema = pa.schema(list(_ARROW)[: -3])
    for batch in batches:
        rows = []
        for boundary in batch.to_pylist():
            before, first, words = boundary["before"], boundary["first"], boundary["first_words"]
            shared, ids, twice = shared_turns(before, first), prefix_ids(first), 0
            for depth in range(shared, -1, -1):
                twice += words[depth - 1] if depth else 0
                rows.append(
                    {
                        "node": ids[depth],
                        "depth": depth,
                        "n_convs": 0,
                        "n_children": -int(depth < shared),
                        "n_leaves": -int(shared == len(before)),
                        "tokens": 0,
                        "tokens_once": -twice,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, forest_conversations: int = FOREST_CONVERSATIONS
) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    One row for each distinct sequence of first turns, from the empty one (depth 0): ``conv_id``, the
    least conversation that starts with it, ``depth``, ``parent_conv_id`` (null at depth 0),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words not stored again if every turn
    below and at the node is kept once) and ``ends_sha256`` (of the ids that end here, ascending,
    joined by commas).

    Turns are taken by ``turn``, null first, then role and text; repeated rows are turns of their own.
    A null role or text is empty.  Rows without ``conv_id`` are left out, and an empty table gives no
    rows.  ``conversations`` (``conv_id``, without repeats) may list all conversations, those without
    turns too.  Further columns are ignored.
    """

    def forests_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(_conversations(batches), forest_conversations):
            yield Forest(some).batch(_ARROW)

    sequences = turn_sequences(turns)
    if conversations is not None:
        sequences = (
            conversations.where(F.col("conv_id").isNotNull())
            .select("conv_id")
            .join(sequences, "conv_id", "left")
            .select(
                "conv_id",
                F.coalesce("keys", F.array().cast("array<binary>")).alias("keys"),
                F.coalesce("words", F.array().cast("array<long>")).alias("words"),
            )
        )
    # Copies become one row for every group of ids, so none of them crowds a task.
    copies = sequences.groupBy("keys", F.shiftright("conv_id", ID_GROUP_BITS).alias("id_group")).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("words").alias("words"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    ordered = stored(copies, "conversation_copies").repartitionByRange("keys").sortWithinPartitions("keys", "id_group")
    forests = stored(ordered.mapInArrow(forests_of, _FORESTS), "conversation_forests")

    # A row for each forest, so one task puts them in order.
    boundaries = forests.where(F.col("first").isNotNull()).select(
        "first", "first_words", F.lag("last").over(Window.orderBy("first")).alias("before")
    )
    twice = boundaries.where(F.col("before").isNotNull()).mapInArrow(_counted_twice, _NODES)
    nodes = forests.where(F.col("first").isNull()).drop("first", "first_words", "last")
    parts = nodes.where(F.col("node").isNotNull()).unionByName(twice)
    merged = stored(
        parts.groupBy("node", "depth").agg(
            F.max("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _SUMS],
            F.coalesce(F.max(F.when(F.col("ends") != NO_IDS, F.col("ends"))), F.lit(NO_IDS)).alias("ends"),
        ),
        "conversation_boundary_nodes",
    )
    complete = nodes.where(F.col("node").isNull()).select("parent", "depth", "conv_id", "parent_conv_id", *_SUMS, "ends")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    everything = complete.unionByName(merged.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return everything.join(above, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("tokens") - F.col("tokens_once")).alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
