"""Packing token ids of documents into training sequences with little padding.

Documents are cut into pieces of one sequence length, which are full sequences already, and a
rest.  Rests are dealt at random into groups of bounded size, and each group is packed on its own
by first-fit decreasing: longest first, each into the first bin with room, found in a tournament
tree of the bins' free space.  What lies in bins left with a larger gap is joined and cut afresh.
"""

from __future__ import annotations

import functools
import os
from base64 import b64decode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import table

SEQUENCE_TOKENS = 1024
#: Rests packed together; more leave less padding and need more memory (4 KB each at most).
GROUP_DOCUMENTS = 8192
#: A bin with more free tokens than this is emptied and its documents are cut to fill sequences.
LARGEST_GAP = 8
END_OF_TEXT = "<|endoftext|>"
#: The split pattern that belongs to the byte-level rank file.
RANK_FILE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_ROWS_PER_BATCH = 2048

Piece = tuple[int, int, int]
"""An item's number, the first of its tokens, and how many."""


class FirstFit:
    """Bins of one capacity; a tournament tree over their free space finds the first that fits."""

    def __init__(self, capacity: int, most_bins: int) -> None:
        self.capacity = capacity
        self._leaves = 1 << max(0, most_bins - 1).bit_length()
        self._free = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Put an item of ``size`` into the first bin with room and return the bin's number."""
        free, at = self._free, 1
        while at < self._leaves:
            at *= 2
            if free[at] < size:
                at += 1
        placed = at - self._leaves
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
        return placed


def pack(sizes: list[int], capacity: int = SEQUENCE_TOKENS, largest_gap: int = LARGEST_GAP) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of items of the given ``sizes`` once.

    Sizes are 1 to ``capacity``.  Only the pieces of bins with a gap over ``largest_gap`` are cut.
    What remains at the end fills sequences whose lengths are powers of two, which need no padding.
    """
    tree = FirstFit(capacity, len(sizes))
    bins: dict[int, list[Piece]] = {}
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        bins.setdefault(tree.place(sizes[item]), []).append((item, 0, sizes[item]))
    sequences, loose = [], []
    for pieces in bins.values():
        gap = capacity - sum(size for _, _, size in pieces)
        if gap <= largest_gap:
            sequences.append(pieces)
        else:
            loose.extend(pieces)
    left = sum(size for _, _, size in loose)
    pending = loose[::-1]
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        sequence: list[Piece] = []
        while room:
            item, start, size = pending.pop()
            taken = min(size, room)
            sequence.append((item, start, taken))
            room -= taken
            if taken < size:
                pending.append((item, start + taken, size - taken))
        sequences.append(sequence)
    return sequences


@functools.lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held, strict=True)], names)


def pack_documents(docs: DataFrame, ranks: str, end_id: int = 0) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most 1,024 tokens.

    ``ranks`` is the path of a byte-level rank file on every machine.  A document is the ids of its
    text, then ``end_id``; a null or empty text is ``end_id`` alone.  Returns a row for each piece:
    ``doc_id, start, length, doc_tokens, sequence_id, offset`` and ``ids`` (packed little-endian
    unsigned 32-bit).  Sequences hold no gaps between pieces.  Repeated rows are packed like
    any other row; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        # Ids below 65,536 travel in two bytes.
        width = "<u2" if encoding.n_vocab <= 1 << 16 and end_id < 1 << 16 else "<u4"

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    ids = np.append(ids, end_id).astype(width)
                    for start in range(0, len(ids), SEQUENCE_TOKENS):
                        yield doc_id, start, len(ids), width == "<u4", ids[start : start + SEQUENCE_TOKENS].tobytes()

        for batch in _batches(rows(), ["doc_id", "start", "doc_tokens", "wide", "ids"]):
            yield batch.set_column(0, "doc_id", batch["doc_id"].cast(pa.int64()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []

        def packed() -> Iterator[tuple]:
            nonlocal next_id
            for sequence in pack([len(rest[3]) for rest in rests]):
                offset = 0
                for item, first, size in sequence:
                    doc_id, start, doc_tokens, ids = rests[item]
                    yield doc_id, start + first, size, doc_tokens, next_id, offset, ids[first : first + size].tobytes()
                    offset += size
                next_id += 1
            rests.clear()

        def rows() -> Iterator[tuple]:
            nonlocal next_id
            for batch in batches:
                for row in batch.to_pylist():
                    ids = np.frombuffer(row["ids"], "<u4" if row["wide"] else "<u2").astype("<u4")
                    if len(ids) == SEQUENCE_TOKENS:
                        yield row["doc_id"], row["start"], len(ids), row["doc_tokens"], next_id, 0, ids.tobytes()
                        next_id += 1
                    else:
                        rests.append((row["doc_id"], row["start"], row["doc_tokens"], ids))
                        if len(rests) == GROUP_DOCUMENTS:
                            yield from packed()
            yield from packed()

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in _batches(rows(), names):
            yield batch.set_column(0, "doc_id", batch["doc_id"].cast(pa.int64()))

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, doc_tokens long, wide boolean, ids binary"
    )
    # The order within a partition is fixed, so a task that runs again packs the same sequences.
    dealt = F.xxhash64("doc_id", "start")
    return (
        pieces.repartition(dealt)
        .sortWithinPartitions(dealt, "doc_id", "start", "ids")
        .mapInArrow(
            fill,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )


def packed_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies in the packed sequences, with a checksum of each piece.

    ``ranks`` defaults to the byte-level rank file of 50,257 ids in the folder TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(table(spark, folder, "documents"), ranks)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
