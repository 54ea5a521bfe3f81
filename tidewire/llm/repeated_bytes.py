"""Removing passages that an earlier document already holds, found by a depth-limited radix sort.

Every position of a text starts a suffix, and two documents share a passage of ``DEPTH`` bytes where
two suffixes are equal in their first ``DEPTH`` bytes.  So suffixes are sorted no deeper than that,
most significant digit first, and after each pass only groups that reach over several documents
go on.  After the last pass the groups are exactly the repeated windows of ``DEPTH`` bytes.

1. The first digit is the least hash among the ``SEED``-byte strings of a window.  Neighbouring windows
   mostly share it, so a run of them (a stretch, 16 or so) is one row.
2. The second digit, which the same row brings along, is the whole text of a stretch.  Where an
   earlier document has the same stretch, all of its windows are repeated.
3. Stretches with equal first digits but different texts, as at the ends of a passage, meet once
   more with their texts, and their windows are compared where they meet.

Hot passages are no burden: each task settles among its own texts what it can, and a first digit that
very many different stretches have is passed on window by window, to be dealt by the windows' bytes.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.tables import Stored, stored, table

DEPTH = 50
SEED = 24
#: Windows in one stretch at most; only text that repeats itself has longer runs.
_LONGEST_STRETCH = 64
_BYTES_AT_ONCE = 1 << 18
#: Stretches that a task gathers before it passes them on.
_STRETCHES_AT_ONCE = 2_000_000
#: Stretches with their texts whose windows a task compares at once, and the most of one first digit.
_TEXTS_AT_ONCE = 50_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of the ``SEED`` bytes from each position, by joining hashes of half the length."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    part = (data.astype(np.uint64) + np.uint64(1)) * _MIX
    part ^= part >> np.uint64(32)
    length, whole, done = 1, None, 0
    while True:
        if SEED & length:
            if whole is None:
                whole = part
            else:
                size = len(part) - done
                whole = whole[:size] * power(length) + part[done : done + size]
            done += length
        if done == SEED:
            break
        part = part[:-length] * power(length) + part[length:]
        length *= 2
    whole = whole ^ (whole >> np.uint64(32))
    whole *= _MIX
    return whole ^ (whole >> np.uint64(29))


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one first digit: text number, start, windows and digit of each."""
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < DEPTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    digit = _least_of_each(_seed_hashes(data), DEPTH - SEED + 1)
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = text[: len(digit)] == text[DEPTH - 1 :]
    new = np.ones(len(digit), bool)
    new[1:] = (digit[1:] != digit[:-1]) | (text[1 : len(digit)] != text[: len(digit) - 1]) | (inside[1:] != inside[:-1])
    firsts = np.flatnonzero(new)
    counts = np.diff(np.append(firsts, len(digit)))
    if (counts > _LONGEST_STRETCH).any():
        parts = -(-counts // _LONGEST_STRETCH)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        counts = np.minimum(np.repeat(counts, parts) - nth * _LONGEST_STRETCH, _LONGEST_STRETCH)
        firsts = np.repeat(firsts, parts) + nth * _LONGEST_STRETCH
    kept = inside[firsts]
    firsts, counts = firsts[kept], counts[kept]
    owner = text[firsts]
    return owner, firsts - (np.cumsum(lengths) - lengths)[owner], counts, digit[firsts]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of the batches with their texts as bytes, some ``_BYTES_AT_ONCE`` together."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        ends = np.cumsum(np.array([len(text.as_buffer() or b"") for text in texts]))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, before + _BYTES_AT_ONCE)))
            yield batch.slice(at, until - at), texts.slice(at, until - at).to_pylist()
            at = until


def _running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``_hash_between`` gets the hash of any part, and the powers that it needs."""
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    down = np.full(len(data) + 1, inverse)
    up = np.full(len(data) + 1, np.uint64(_BASE))
    down[:1] = up[:1] = 1
    down, up = np.cumprod(down), np.cumprod(up)
    codes = (data.astype(np.uint64) + np.uint64(1)) * _MIX
    codes ^= codes >> np.uint64(29)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * down[:-1], out=sums[1:])
    return sums, up


def _hash_between(running: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each part of the data; it depends on the part's bytes alone."""
    sums, up = running
    return ((sums[end] - sums[start]) * up[start]).view(np.int64)


def _with_bodies(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The ``stretches`` of the texts, and a hash of all bytes of each."""
    owner, start, windows, digit = stretches(texts)
    at = np.cumsum([0, *map(len, texts)])[owner] + start
    body = _hash_between(_running_hash(np.frombuffer(b"".join(texts), np.uint8)), at, at + windows + DEPTH - 1)
    return owner, start, windows, digit, body


def _hashed_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``digit, body, doc_id, settled`` of every text's stretches, each stretch of a document once.

    Where texts that a task reads together have the same stretch, all but the first of them are ``settled``:
    an earlier one has it.  So a stretch that very many documents have is asked for a few times only.
    """

    def settle(digit: np.ndarray, body: np.ndarray, doc_id: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((doc_id, body))
        digit, body, doc_id = digit[order], body[order], doc_id[order]
        same = np.zeros(len(digit), bool)
        same[1:] = (body[1:] == body[:-1]) & (digit[1:] == digit[:-1])
        once = np.ones(len(digit), bool)
        once[1:] = ~same[1:] | (doc_id[1:] != doc_id[:-1])
        # The first of some equal stretches is never settled, nor are its repeats in the same document.
        starts = np.flatnonzero(~same)
        settled = doc_id > np.repeat(doc_id[starts], np.diff(np.append(starts, len(digit))))
        columns = (digit.view(np.int64), body, doc_id.astype(np.int64), settled)
        return pa.RecordBatch.from_arrays([pa.array(column[once]) for column in columns], ["digit", "body", "doc_id", "settled"])

    held: list[tuple[np.ndarray, ...]] = []
    for rows, texts in _groups(batches):
        owner, _, _, digit, body = _with_bodies(texts)
        held.append((digit, body, rows["doc_id"].to_numpy(zero_copy_only=False)[owner]))
        if sum(len(digit) for digit, _, _ in held) > _STRETCHES_AT_ONCE:
            yield settle(*map(np.concatenate, zip(*held, strict=True)))
            held = []
    if held:
        yield settle(*map(np.concatenate, zip(*held, strict=True)))


def _judged_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, body, whole`` of those rows, sorted by digit, body and document, that may repeat others.

    A stretch is ``whole`` if an earlier document has all of it.  Of the others only those are passed on
    whose first digit belongs to a different stretch too.
    """

    def judged(doc_id: np.ndarray, body: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(body), pa.array(whole)], ["doc_id", "body", "whole"])

    # The last row's digit and body, the first document with that body, and the bodies of that digit so far.
    last_digit, last_body, last_first, last_bodies = None, None, 0, 0
    # The only body of the last digit waits for another one.
    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        digit, body, doc_id, settled = (batch[name].to_numpy(zero_copy_only=False) for name in ("digit", "body", "doc_id", "settled"))
        new_digit = np.r_[digit[0] != last_digit, digit[1:] != digit[:-1]]
        new_body = new_digit | np.r_[body[0] != last_body, body[1:] != body[:-1]]
        first = np.r_[last_first, doc_id[new_body]][np.cumsum(new_body)]
        group = np.cumsum(new_digit)
        bodies = np.bincount(group[new_body], minlength=group[-1] + 1)
        bodies[0] += last_bodies
        if waiting is not None and bodies[0] > 1:
            yield judged(*waiting)
        if group[-1] or bodies[0] > 1:
            waiting = None
        whole = settled | (first < doc_id)
        found = whole | (bodies[group] > 1)
        yield judged(doc_id[found], body[found], whole[found])
        if bodies[-1] == 1 and waiting is None:
            alone = np.flatnonzero((group == group[-1]) & ~whole)[:1]
            waiting = (doc_id[alone], body[alone], whole[alone]) if len(alone) else None
        last_digit, last_body, last_first, last_bodies = digit[-1], body[-1], first[-1], bodies[-1]


def _named(values: np.ndarray, owner: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which ``values`` are in the list of the row that owns them."""
    wanted = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    of_row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    by_row = lambda rows: rows.astype(np.uint64) * _MIX  # values of other rows then differ
    return np.isin(values.view(np.uint64) ^ by_row(owner), wanted.view(np.uint64) ^ by_row(of_row))


def _contested_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each row whose hashes are among its ``bodies``, with their bytes."""
    for rows, texts in _groups(batches):
        owner, start, windows, digit, body = _with_bodies(texts)
        chosen = _named(body, owner, rows["bodies"])
        owner, start, digit, end = owner[chosen], start[chosen], digit[chosen], (start + windows + DEPTH - 1)[chosen]
        parts = [texts[i][a:b] for i, a, b in zip(owner.tolist(), start.tolist(), end.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(digit.view(np.int64)), *[rows[name].take(pa.array(owner)) for name in ("doc_id", "version")], pa.array(start), pa.array(parts, pa.binary())],
            ["digit", "doc_id", "version", "start", "part"],
        )


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, version, start, size, window`` of the runs that windows of earlier documents cover.

    The rows are sorted by digit, and equal windows have equal digits.  If a digit has too many rows to
    compare at once, all of its windows are returned instead, each with its hash as ``window``.
    """

    def compared(rows: pa.Table, settle: bool) -> pa.RecordBatch:
        parts = rows["part"].to_pylist()
        sizes = np.array([len(part) for part in parts], np.int64)
        windows = sizes - DEPTH + 1
        owner = np.repeat(np.arange(len(parts)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (np.cumsum(sizes) - sizes)[owner] + nth
        window = _hash_between(_running_hash(np.frombuffer(b"".join(parts), np.uint8)), at, at + DEPTH)
        size = np.full(len(owner), DEPTH)
        if settle:
            doc_id = rows["doc_id"].to_numpy()[owner]
            order = np.lexsort((doc_id, window))
            starts = np.flatnonzero(np.r_[True, np.diff(window[order]) != 0])
            first = np.repeat(doc_id[order][starts], np.diff(np.append(starts, len(order))))
            repeated = np.zeros(len(order) + 1, bool)
            repeated[order] = first < doc_id[order]
            begins = repeated[:-1] & ((nth == 0) | ~np.r_[False, repeated[:-2]])
            ends = repeated[:-1] & (np.r_[nth[1:] == 0, True] | ~repeated[1:])
            size = np.flatnonzero(ends) - np.flatnonzero(begins) + DEPTH
            owner, nth = owner[begins], nth[begins]
        columns = [rows[name].combine_chunks().take(pa.array(owner)) for name in ("doc_id", "version")]
        start = rows["start"].to_numpy()[owner] + nth
        hashes = pa.nulls(len(owner), pa.int64()) if settle else pa.array(window)
        return pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array(size), hashes], ["doc_id", "version", "start", "size", "window"])

    held, crowded = None, None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(held) <= _TEXTS_AT_ONCE:
            continue
        digit = held["digit"].to_numpy()
        # Rows of the digit found crowded before, then whole digits, then the last one, which may go on.
        known = int(np.searchsorted(digit, crowded, "right")) if crowded is not None else 0
        last = max(known, int(np.searchsorted(digit, digit[-1])))
        if known:
            yield compared(held.slice(0, known), settle=False)
        if last > known:
            yield compared(held.slice(known, last - known), settle=True)
        held = held.slice(last)
        if len(held) > _TEXTS_AT_ONCE:
            crowded = digit[-1]
            yield compared(held, settle=False)
            held = None
    if held is not None and len(held):
        known = int(np.searchsorted(held["digit"].to_numpy(), crowded, "right")) if crowded is not None else 0
        if known:
            yield compared(held.slice(0, known), settle=False)
        if known < len(held):
            yield compared(held.slice(known), settle=True)


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished passes, as it does once their plans are collected."""
    for _ in range(2):  # the first round may come before Spark's listeners let go of the plan
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def repeated_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, bodies, spans`` of the documents in ``docs`` that repeat earlier ones.

    ``docs`` has ``doc_id``, ``text`` without nulls, and ``version``, which tells apart the texts of one
    ``doc_id``.  ``bodies`` are hashes of stretches that are repeated wherever the document has them;
    ``spans`` (``version, start, size``) are further runs of bytes.  Runs may overlap.
    """
    spark = docs.sparkSession
    hashed = docs.select("doc_id", "text").mapInArrow(_hashed_stretches, "digit long, body long, doc_id long, settled boolean")
    dealt = hashed.repartition(F.when(F.col("settled"), F.xxhash64("doc_id", "digit")).otherwise(F.col("digit")))
    judged = Stored(
        dealt.sortWithinPartitions("digit", "body", "doc_id").mapInArrow(_judged_stretches, "doc_id long, body long, whole boolean"),
        "judged_stretches",
    )
    _release_shuffles(spark)

    # A document has as many bodies as stretches at most.
    contested = judged.rows.where(~F.col("whole")).groupBy("doc_id").agg(F.collect_set("body").alias("bodies"))
    parts = (
        docs.join(contested.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "version", "text", "bodies")
        .mapInArrow(_contested_texts, "digit long, doc_id long, version long, start long, part binary")
    )
    windows = Stored(
        parts.repartition("digit")
        .sortWithinPartitions("digit")
        .mapInArrow(_repeated_windows, "doc_id long, version long, start long, size long, window long"),
        "repeated_windows",
    )
    _release_shuffles(spark)

    crowded = windows.rows.where("window is not null")
    known = crowded.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    spans = windows.rows.where("window is null").drop("window").unionByName(
        crowded.join(known, "window").where("least < doc_id").select("doc_id", "version", "start", "size")
    )
    none = F.lit(None)
    found = judged.rows.where("whole").select("doc_id", "body", none.cast("struct<version:long,start:long,size:long>").alias("span"))
    found = found.unionByName(spans.select("doc_id", none.cast("long").alias("body"), F.struct("version", "start", "size").alias("span")))
    return found.groupBy("doc_id").agg(F.collect_set("body").alias("bodies"), F.collect_set("span").alias("spans"))


def without_spans(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[bytes, int]:
    """``text`` less the given runs, which may overlap, and the number of separate runs removed."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes, -1)
    covered = np.cumsum(change[:-1]) > 0
    removed_runs = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), removed_runs


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) less the bytes that earlier documents cover.

    A byte goes if it lies in a run of 50 bytes that also starts in a document with a smaller ``doc_id``,
    judged on the texts as given.  Returns ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``,
    the remaining bytes; a cut may fall inside a character.  Null texts are empty.  Rows with a
    null ``doc_id`` stay whole and take nothing from others.  Rows that share a ``doc_id`` are one document's.
    The columns named in ``carry`` come along as the fields of a struct ``carried``; others are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    carried = F.struct(*[docs[name] for name in carry or ("doc_id",)]).alias("carried")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("version"), carried)
    repeated = repeated_parts(texts.drop("carried").where("doc_id is not null"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, contents in _groups(batches):
            owner, start, windows, _, body = _with_bodies(contents)
            whole = _named(body, owner, rows["bodies"])
            spans = rows["spans"].flatten()
            row = np.repeat(np.arange(len(rows)), rows["spans"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            version, first, size = (spans.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            own = version == rows["version"].to_numpy()[row]
            owner = np.r_[owner[whole], row[own]]
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(rows) + 1))
            starts = np.r_[start[whole], first[own]][order].astype(np.int64)
            sizes = np.r_[windows[whole] + DEPTH - 1, size[own]][order].astype(np.int64)
            found = []
            for content, a, b in zip(contents, cuts[:-1], cuts[1:], strict=True):
                kept, runs = without_spans(content, starts[a:b], sizes[a:b]) if b > a else (content, 0)
                found.append((len(content), len(content) - len(kept), runs, kept))
            columns = map(pa.array, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns, rows["carried"]], names)

    joined = texts.join(repeated.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "version", "text", "bodies", "spans", "carried")
    fields = [T.StructField("doc_id", T.LongType())]
    fields += [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([*fields, T.StructField("kept", T.BinaryType()), joined.schema["carried"]])
    names = schema.names
    result = joined.mapInArrow(remove, schema)
    return result if carry else result.drop("carried")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    result = remove_repeats(table(spark, folder, "documents"))
    return result.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
