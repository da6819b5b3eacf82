"""Remove passages that repeat an earlier document, word for word.

A passage is a window of 50 words. Every document is cut into non-overlapping reference blocks of 25
words; any shared window holds a whole block of the document it came from. All rolling 25-word windows
probe the index of blocks, and a hit marks the place in both documents. Around marked places the hits are
extended: 50-word windows there are matched exactly, and those also found in a document with a
smaller key are removed, so that what goes is the union of all maximal repeats of 50 words or more.

Probes are matched by hash in groups of bounded size. Each task first settles what it can among its
own documents and sends every hash once, so a passage that a third of all documents hold costs one
entry per task, and its answers are spread by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.wordhash import hash_words, mix, text_chunks

WINDOW = 50
BLOCK = WINDOW // 2
# Windows a task gathers before it sends them, and bytes of text whose windows one group matches.
GATHERED = 3_000_000
GROUP_BYTES = 8 << 20

# Hashes of one document after another: ``keys`` and ``counts`` say whose they are.
_PACKED = "part int, settled boolean, keys binary, counts binary, hashes binary, marks binary"

# For the texts of a batch: window hashes, each one's row, and whether it is a reference block.
Windows = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _runs(values: np.ndarray) -> np.ndarray:
    """Index of the first of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)


def _pack(part: np.ndarray, settled: bool, keys: np.ndarray, hashes: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per part; ``keys`` ascend, so that a document's hashes stand together."""
    order = np.argsort(part, kind="stable")
    part, keys, hashes, marks = part[order], keys[order], hashes[order], marks[order]
    cuts = [*_runs(part).tolist(), len(part)]
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        starts = _runs(keys[a:b])
        counts = np.diff(np.append(starts, b - a)).astype(np.int32)
        rows.append((int(part[a]), settled, keys[a:b][starts].tobytes(), counts.tobytes(), hashes[a:b].tobytes(), np.packbits(marks[a:b]).tobytes()))
    if rows:
        kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "settled", "keys", "counts", "hashes", "marks"])


def _offer(windows: Windows, parts: int, kind: type, above: bool) -> Callable:
    """Task side of the exchange: settle matches among own documents, send every other hash once."""

    def settle(keys: np.ndarray, hashes: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((keys, hashes)) if above else np.argsort(hashes, kind="stable")
        keys, hashes, marks = keys[order], hashes[order], marks[order]
        starts = _runs(hashes)
        sizes = np.diff(np.append(starts, len(hashes)))
        low, high = np.minimum.reduceat(keys, starts), np.maximum.reduceat(keys, starts)
        shared = np.repeat(low != high, sizes)
        if above:
            shared &= keys != np.repeat(low, sizes)
        marks = np.maximum.reduceat(marks, starts)
        for settled, own, what, mark in ((True, keys[shared], hashes[shared], shared[shared]), (False, low, hashes[starts], marks)):
            by_key = np.argsort(own, kind="stable")
            own, what, mark = own[by_key], what[by_key], mark[by_key]
            part = _by_key(own, parts) if settled else ((what >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            yield from _pack(part, settled, own, what.astype(kind), mark)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_chunks(batches, "text"):
            # Dropped here, not by the plan: a filter would keep Spark from reusing the shuffled texts.
            batch = batch.filter(pc.is_valid(batch.column("key")))
            hashes, rows, marks = windows(batch)
            if len(hashes):
                held.append((batch.column("key").to_numpy()[rows], hashes, marks))
                size += len(hashes)
            if size >= GATHERED:
                yield from settle(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield from settle(*map(np.concatenate, zip(*held)))

    return offer


def _by_key(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that gathers a document's answers."""
    return ((mix(keys.astype(np.uint64)) >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def _unpack(row: dict, kind: type) -> tuple[np.ndarray, np.ndarray]:
    keys = np.repeat(np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int32))
    return keys, np.frombuffer(row["hashes"], kind)


def _match(parts: int, kind: type, above: bool) -> Callable[[pa.Table], pa.Table]:
    """Group side of the exchange: hashes that other documents have too (``above``: documents with
    smaller keys), packed for the parts that gather them by document."""

    def match(table: pa.Table) -> pa.Table:
        known = table.column("settled").to_numpy()
        answers = [table.filter(pa.array(known))]
        rows = table.filter(pa.array(~known)).to_pylist()
        if rows:
            keys, hashes = map(np.concatenate, zip(*(_unpack(row, kind) for row in rows)))
            marks = np.concatenate([np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=len(r["hashes"]) // kind().nbytes) for r in rows])
            order = np.lexsort((keys, hashes))
            keys, hashes, marks = keys[order], hashes[order], marks[order]
            starts = _runs(hashes)
            sizes = np.diff(np.append(starts, len(hashes)))
            if above:
                hit = keys != np.repeat(keys[starts], sizes)
            else:
                hit = np.repeat((sizes > 1) & (np.maximum.reduceat(marks, starts) > 0), sizes)
            keys, hashes = keys[hit], hashes[hit]
            order = np.argsort(keys, kind="stable")
            keys, hashes = keys[order], hashes[order]
            answers += [pa.Table.from_batches([b]).cast(table.schema) for b in _pack(_by_key(keys, parts), True, keys, hashes, np.ones(len(keys), dtype=bool))]
        return pa.concat_tables(answers)

    return match


def _gather(kind: type) -> Callable[[pa.Table], pa.Table]:
    """One row per document with all its shared hashes."""

    def gather(table: pa.Table) -> pa.Table:
        keys, hashes = map(np.concatenate, zip(*(_unpack(row, kind) for row in table.to_pylist())))
        order = np.argsort(keys, kind="stable")
        keys, hashes = keys[order], hashes[order]
        cuts = [*_runs(keys).tolist(), len(keys)]
        lists = [hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.table({"key": pa.array(keys[cuts[:-1]], pa.int64()), "found": pa.array(lists, pa.binary())})

    return gather


def _exchange(rows: DataFrame, windows: Windows, parts: int, kind: type, above: bool) -> DataFrame:
    """Per document (``key``), the window hashes it shares, as the packed array ``found``."""
    offers = rows.mapInArrow(_offer(windows, parts, kind, above), _PACKED)
    answers = offers.groupBy("part").applyInArrow(_match(parts, kind, above), _PACKED)
    return answers.groupBy("part").applyInArrow(_gather(kind), "key long, found binary")


def _probes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rolling windows of block length; every BLOCK-th one of a document is a reference block."""
    words = hash_words(batch.column("text"))
    hashes, starts = words.windows(BLOCK)
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    return hashes, rows, (starts - words.bounds[rows]) % BLOCK == 0


def _extended(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 50-word windows that hold a marked place."""
    words = hash_words(batch.column("text"))
    blocks, at = words.windows(BLOCK)
    marked = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    cuts = np.searchsorted(at, words.bounds)
    for i, found in enumerate(batch.column("found").to_pylist()):
        a, b = cuts[i], cuts[i + 1]
        marked[at[a:b] + 1] = np.isin(blocks[a:b].astype(np.uint32), np.frombuffer(found or b"", np.uint32))
    marked = np.cumsum(marked)
    hashes, starts = words.windows(WINDOW)
    near = marked[starts + WINDOW - BLOCK + 1] > marked[starts]
    rows = np.searchsorted(words.bounds, starts[near], side="right") - 1
    return hashes[near], rows, np.ones(len(rows), dtype=bool)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = hash_words(batch.column("text"))
        hashes, starts = words.windows(WINDOW)
        cuts = np.searchsorted(starts, words.bounds)
        texts, removed = [], []
        for i, (text, found) in enumerate(zip(batch.column("text").to_pylist(), batch.column("found").to_pylist())):
            # Splitting bytes separates words at exactly the blanks that hashing uses.
            own = (text or "").encode().split()
            if found:
                hit = np.isin(hashes[cuts[i] : cuts[i + 1]], np.frombuffer(found, np.uint64))
                edges = np.zeros(len(own) + 1, dtype=np.int64)
                edges[: len(hit)] += hit
                edges[WINDOW : WINDOW + len(hit)] -= hit
                gone = np.cumsum(edges)[:-1] > 0
                own = [word for word, out in zip(own, gone.tolist()) if not out]
            removed.append(int(words.counts[i]) - len(own))
            texts.append(b" ".join(own).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(texts, pa.string()), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())],
            ["key", "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of 50-word windows that also start in a document with a
    smaller key: columns ``key``, ``text`` (kept words joined by one space), ``n_words`` (before) and
    ``n_removed``.

    Windows are judged on the input. ``key`` must be an integer column; rows with equal keys are one
    document and do not clear each other; rows with a null key are left as they are and clear nothing.
    Null and empty texts have no words. Repeats within one document stay.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES
    marked = _exchange(rows.where("key is not null"), _probes, parts, np.uint32, above=False)
    # Both joins keep all documents, so that Spark shuffles the texts once and reuses them.
    repeats = _exchange(rows.join(marked, "key", "left"), _extended, 1 + parts // 4, np.uint64, above=True)
    out = rows.join(repeats, "key", "left").mapInArrow(_cut, "key long, text string, n_words long, n_removed long")
    return out.withColumnRenamed("key", key)
