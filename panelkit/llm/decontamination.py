"""Find short test items inside documents of any length.

Compared as wholes, a 30-word item and a 20,000-word document share almost nothing, so documents are
searched in overlapping windows sized to the items. Items are partitioned by size (powers of two of
their shingle counts). For each partition a document's shingles are cut into blocks of half the
partition's size, and three blocks in a row form a window: any item-sized passage lies inside one, and at
least a quarter of the window is the item. MinHash signatures of windows and items meet where any one
component agrees; each such document and item is then verified by exact shingle containment.

Signatures of neighbouring windows come from the same block minima, and those of larger partitions from
minima of smaller blocks, so the cost is linear in the text. Items are sent to the tasks in groups of a
fixed number; a larger test suite takes more passes, never a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.wordhash import hash_words, seeds, text_chunks

SHINGLE = 5
SIGNATURE = 48
_MULTIPLIERS = seeds(SIGNATURE, 11) | np.uint64(1)
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)
# Leading bits of a component that a quick table look-up checks first.
_LOOKUP_BITS = np.uint64(64 - 16)


class _Partition:
    """Items with up to ``half * 2`` shingles and their signature components in sorted order."""

    def __init__(self, half: int, items: list[int], shingles: list[np.ndarray]):
        self.half = half
        numbers = np.array(items)
        self.components = []
        for factor in _MULTIPLIERS:
            values = np.array([(shingles[i] * factor).min() for i in items], dtype=np.uint64)
            order = np.argsort(values)
            known = np.zeros(1 << 16, dtype=bool)
            known[values >> _LOOKUP_BITS] = True
            self.components.append((known, values[order], numbers[order]))


def _partitions(shingles: list[np.ndarray]) -> list[_Partition]:
    groups: dict[int, list[int]] = {}
    for i, own in enumerate(shingles):
        if len(own):
            groups.setdefault(max(1, 1 << (len(own) - 1).bit_length() >> 1), []).append(i)
    return [_Partition(half, items, shingles) for half, items in sorted(groups.items())]


def _blocks(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of blocks per document, and each block's document."""
    counts = -(-lengths // size)
    return counts, np.repeat(np.arange(len(lengths)), counts)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... inside each run of ``counts``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _candidates(shingles: np.ndarray, lengths: np.ndarray, partitions: list[_Partition]) -> set[tuple[int, int]]:
    """Pairs of document and item numbers of which a window's and the item's signature agree somewhere.
    ``shingles`` holds the documents' shingles in a row, ``lengths`` how many each has."""
    found: set[tuple[int, int]] = set()
    if not len(shingles):
        return found
    layout, size, before = [], None, None
    for part in partitions:
        counts, owner = _blocks(lengths, part.half)
        if size is None:
            starts = np.repeat(np.cumsum(lengths) - lengths, counts) + _within(counts) * part.half
        else:
            starts = np.repeat(np.cumsum(before) - before, counts) + _within(counts) * (part.half // size)
        layout.append((part, owner, starts))
        size, before = part.half, counts
    for j, factor in enumerate(_MULTIPLIERS):
        values = shingles * factor
        for part, owner, starts in layout:
            values = np.minimum.reduceat(values, starts)
            window = values.copy()
            for step in (1, 2):
                same = owner[step:] == owner[:-step]
                window[:-step] = np.minimum(window[:-step], np.where(same, values[step:], _MOST))
            known, component, items = part.components[j]
            hits = np.flatnonzero(known[window >> _LOOKUP_BITS])
            low = np.searchsorted(component, window[hits], side="left")
            high = np.searchsorted(component, window[hits], side="right")
            for at, a, b in zip(hits[high > low], low[high > low], high[high > low]):
                found.update((int(owner[at]), int(i)) for i in items[a:b])
    return found


def _search(docs: DataFrame, text: str, items: pa.Array, numbers: list[int], least: float) -> DataFrame:
    """Documents (column ``doc``) with the items they contain, each as its number and containment."""
    words = hash_words(items, folded=True)
    hashes, starts = words.windows(SHINGLE)
    cuts = np.searchsorted(starts, words.bounds)
    shingles = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    partitions = _partitions(shingles)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text):
            own = hash_words(batch.column(text), folded=True)
            hashes, starts = own.windows(SHINGLE)
            cuts = np.searchsorted(starts, own.bounds)
            rows, found, shares = [], [], []
            for doc, item in sorted(_candidates(hashes, np.diff(cuts), partitions)):
                share = float(np.isin(shingles[item], hashes[cuts[doc] : cuts[doc + 1]]).mean())
                if share >= least:
                    rows.append(doc)
                    found.append(numbers[item])
                    shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()), pa.array(shares, pa.float64())],
                ["doc", "item", "containment"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc {kind}, item long, containment double")


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    least: float = 0.8,
    group: int = 5_000,
) -> DataFrame:
    """Pairs of a document and an item of which the document holds at least ``least`` of the distinct
    five-word shingles: columns ``doc_key``, ``item_key`` and ``containment``.

    Words are compared without case and punctuation. Items and documents of fewer than five words,
    null ones included, have no shingle and are in no pair. Repeated rows each get their own pairs. Items
    are held in the tasks in groups of ``group`` rows; each group is one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("text"))
    total = items.count()
    groups = max(1, -(-total // group))
    parts = []
    for i in range(groups):
        mine = items.where(F.pmod(F.xxhash64(item_key, text), F.lit(groups)) == i).select(item_key, text)
        rows = mine.collect()
        names = spark.createDataFrame([(n, r[0]) for n, r in enumerate(rows)], f"item long, name {items.schema[item_key].dataType.simpleString()}")
        found = _search(texts, "text", pa.array([r[1] for r in rows], pa.string()), list(range(len(rows))), least)
        parts.append(found.join(F.broadcast(names), "item").select(F.col("doc").alias(doc_key), F.col("name").alias(item_key), "containment"))
    return reduce(DataFrame.unionAll, parts)
