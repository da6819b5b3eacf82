"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

A text is a multiset of shingles. Its signature comes from BagMinHash: every shingle runs Poisson
processes over the ranges of its discretised weight ([0, 1), [1, 2), [2, 4), ...), whose points fall on
signature components; a component is the earliest time of a point within the text's own weights. Two
texts agree in a component with a probability equal to their weighted Jaccard similarity. Points later
than the last component to fill are never drawn, so a signature costs little more than one draw per
shingle.

Signatures are cut into bands, and texts that agree in a band share a bucket. Every member of a bucket is
first compared with the bucket's first member, and what is similar forms classes. Members still apart meet
two more, another two in each of the buckets that they share. Last, what is still apart is looked up by rare
shingles: two similar texts share one among the rarest fifth of either's shingles, whatever measures rarity.
So no similar pair of a bucket is lost, yet a large group of near copies costs a few comparisons each. Copies
of one text are folded into one before all this.

Most pairs are ruled out before their texts are fetched: by their whole signatures, a byte per component, and
by the number of shingles in each of 512 groups, which bounds the overlap from above. Exact multiset overlap
decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from panelkit.llm.components import connected_components
from panelkit.llm.wordhash import Words, hash_words, mix, seeds, spread, text_chunks
from panelkit.storage import materialize

SHINGLE = 5
BANDS = 20
BAND_ROWS = 4
SIGNATURE = BANDS * BAND_ROWS
# Pairs whose signatures agree in fewer components than expected by this many standard deviations are not
# compared; about three in a million pairs at the similarity asked for fall below.
DEVIATIONS = 4.5
GROUPS = 512
# Rarity of shingles is told by counts in this many slots.
SLOTS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVELS = seeds(64, 13)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and their documents, in document order. A document of one to four words is one
    shingle; one without words has none."""
    hashes, starts = words.windows(SHINGLE)
    owners = np.searchsorted(words.bounds, starts, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        parts = [words.hashes[words.bounds[i] : words.bounds[i + 1]] for i in short]
        whole = [mix(np.cumsum(mix(part)) + seeds(len(part), 12))[-1] for part in parts]
        owners = np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        return np.concatenate([hashes, np.array(whole, dtype=np.uint64)])[order], owners[order]
    return hashes, owners


def _weights(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per document: owner, shingle and how often it occurs. Owners are below 1024."""
    packed = np.sort((owners.astype(np.uint64) << np.uint64(54)) | (hashes >> np.uint64(10)))
    first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    counts = np.diff(np.append(first, len(packed)))
    return (packed[first] >> np.uint64(54)).astype(np.int64), packed[first] << np.uint64(10), counts


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def bag_min_hash(hashes: np.ndarray, owners: np.ndarray, docs: int) -> np.ndarray:
    """Signatures of ``docs`` (up to 1024) documents, one row each; infinite for those without shingles."""
    signature = np.full(docs * SIGNATURE, np.inf)
    owner, shingle, weight = _weights(hashes, owners)
    total = np.bincount(owner, weights=weight, minlength=docs)
    # Each component receives points at rate ``total``; by this time nearly all have one.
    until = (np.log(SIGNATURE) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        mine = todo[owner]
        _draw(signature, owner[mine], shingle[mine], weight[mine], until)
        todo &= np.isinf(signature.reshape(docs, SIGNATURE)).any(axis=1)
        until = until * 2
    return signature.reshape(docs, SIGNATURE)


def _draw(signature: np.ndarray, owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, until: np.ndarray) -> None:
    """Enter every point up to the documents' times ``until``."""
    low = level = 0
    while len(owner):
        width = max(1, low)
        state = mix(shingle ^ _LEVELS[level])
        at, process, most, stop = owner, state, weight, until[owner]
        time = np.zeros(len(at))
        while len(at):
            process = mix(process + _STEP)
            time = time - np.log(_unit(process)) / (SIGNATURE * width)
            live = time < stop
            at, process, most, stop, time = at[live], process[live], most[live], stop[live], time[live]
            place = mix(process ^ _STEP)
            # The point's weight lies in this range; it counts where the document's weight exceeds it.
            inside = low + (_unit(mix(place)) * width if low else 0) < most
            component = (place >> np.uint64(33)).astype(np.int64) % SIGNATURE
            np.minimum.at(signature, (at * SIGNATURE + component)[inside], time[inside])
        low, level = low * 2 if low else 1, level + 1
        heavy = weight > low
        owner, shingle, weight = owner[heavy], shingle[heavy], weight[heavy]


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per document and band. Times lose their last bits first, so that processors whose
    logarithms differ there agree."""
    bits = signatures.view(np.uint64) >> np.uint64(20)
    keys = np.zeros((len(bits), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mix(keys * _STEP + bits[:, i::BAND_ROWS])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> pa.Array:
    """Signatures with one byte per component."""
    parts = mix(signatures.view(np.uint64) >> np.uint64(20)).astype(np.uint8)
    return pa.array([row.tobytes() for row in parts], pa.binary())


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            hashes, owners = shingles(hash_words(part.column("text"), folded=True))
            if len(hashes):
                rows = np.unique(owners)
                signatures = bag_min_hash(hashes, owners, part.num_rows)[rows]
                keys = band_keys(signatures)
                lists = pa.ListArray.from_arrays(np.arange(0, len(rows) * BANDS + 1, BANDS, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(rows)), lists, sketches(signatures)], ["key", "bands", "sketch"])


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``counts``: how many shingles each group has, two bytes each; null where that is too few."""
    for batch in text_chunks(batches, "text"):
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            hashes, owners = shingles(hash_words(part.column("text"), folded=True))
            groups = owners * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64)
            counts = np.bincount(groups, minlength=part.num_rows * GROUPS).reshape(-1, GROUPS)
            packed = [row.astype(np.uint16).tobytes() if row.max() < 1 << 16 else None for row in counts]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(packed, pa.binary())], ["key", "text", "counts"])


def _items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of up to 1024 texts with every repeat as an item of its own: owners and items."""
    owner, shingle, weight = _weights(*shingles(hash_words(texts, folded=True)))
    repeat = spread(np.zeros(len(weight), np.int64), weight).astype(np.uint64)
    return np.repeat(owner, weight), mix(np.repeat(shingle, weight) + repeat * _STEP)


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        yield from (batch.slice(start, 1024) for start in range(0, batch.num_rows, 1024))


def _common_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many items fall into each slot, without the slots that hold a few."""
    counts = np.zeros(SLOTS, np.int64)
    for part in _text_parts(batches):
        counts += np.bincount((_items(part.column("text"))[1] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(counts > counts.mean() + 3)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def _rare_items(common: np.ndarray, least: float):
    """Each text's rarest items: so many that a similar text must have one of them among its own. ``rest``
    counts the items from there on."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _text_parts(batches):
            owner, item = _items(part.column("text"))
            order = np.lexsort((item, common[(item % np.uint64(SLOTS)).astype(np.int64)], owner))
            owner, item = owner[order], item[order]
            size = np.bincount(owner, minlength=part.num_rows)
            # The margin is for rounding.
            most = size - np.ceil(least * size - 1e-9).astype(np.int64) + 1
            place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
            first = place < most[owner]
            owner, item, place = owner[first], item[first], place[first]
            columns = [part.column("key").take(pa.array(owner)), *map(pa.array, (size[owner], size[owner] - place, item.view(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "rest", "item"])

    return rare


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of two columns of texts, row by row."""
    # A text that is in many pairs is hashed once.
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    hashes, owners = shingles(hash_words(texts.dictionary, folded=True))
    cuts = np.searchsorted(owners, np.arange(len(texts.dictionary) + 1))
    bags = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
    sizes = np.diff(cuts)
    places = texts.indices.to_numpy()
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(places[: len(left)], places[len(left) :])):
        if sizes[a] and sizes[b]:
            (x, n), (y, m) = bags[a], bags[b]
            _, at, of = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            shared = np.minimum(n[at], m[of]).sum()
            out[i] = shared / (sizes[a] + sizes[b] - shared)
    return out


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    parts = [overlap(pa.array(left[i : i + 256], pa.string()), pa.array(right[i : i + 256], pa.string())) for i in range(0, len(left), 256)]
    return pd.Series(np.concatenate(parts) if parts else [], dtype=float)


@F.pandas_udf(LongType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, SIGNATURE) for side in (left, right))
    return pd.Series((a == b).sum(axis=1))


@F.pandas_udf(DoubleType())
def _most_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """The highest similarity that texts with these shingle counts can have; 1 where counts are missing."""
    out = np.ones(len(left))
    known = np.flatnonzero(left.notna() & right.notna())
    for rows in np.array_split(known, len(known) // 1024 + 1):
        a, b = (np.frombuffer(b"".join(side.iloc[rows]), np.uint16).reshape(-1, GROUPS) for side in (left, right))
        shared = np.minimum(a, b).sum(axis=1, dtype=np.int64)
        out[rows] = shared / np.maximum(a.sum(axis=1, dtype=np.int64) + b.sum(axis=1, dtype=np.int64) - shared, 1)
    return pd.Series(out)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """Each document's class: columns ``key`` and ``class_id``, the smallest key of its class.

    Documents are in one class when their texts are equal, or linked by pairs whose shingle multisets
    overlap by ``least`` or more. Shingles ignore case and punctuation. Texts without words, null
    included, have no shingles and are only joined to equal ones (null counts as empty). Rows with
    the same key are one document and share a class; a null key gets a null class. Every row has a result row.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    copies = texts.select("key", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = copies.groupBy("digest").agg(F.min("key").alias("first")).where("first is not null")
    members = materialize(copies.join(firsts, "digest").select("key", "first"))
    distinct = members.select(F.col("first").alias("key")).distinct()

    kind = texts.schema["key"].dataType.simpleString()
    signed = texts.where("key is not null").mapInArrow(_bands, f"key {kind}, bands array<long>, sketch binary")
    signed = materialize(signed.join(distinct, "key", "left_semi"))
    filed = signed.select("key", "sketch", F.explode("bands").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    filed = materialize(filed.join(shared, "bucket"))
    near = texts.join(filed.select("key").distinct(), "key").mapInArrow(_with_counts, f"key {kind}, text string, counts binary")
    near = materialize(near)
    agreeing = SIGNATURE * least - DEVIATIONS * (SIGNATURE * least * (1 - least)) ** 0.5

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        """Pairs with ``column`` of both texts. The smaller keys' come first: many pairs share one, so what
        follows runs where the other texts are, spread evenly."""
        for side in ("b", "a"):
            pairs = pairs.join(near.select(F.col("key").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of the ``pairs`` (structs ``left`` and ``right`` of key and sketch) that are similar."""
        likely = pairs.where(_agreement("left.sketch", "right.sketch") >= agreeing)
        likely = materialize(likely.select(F.greatest("left.key", "right.key").alias("a"), F.least("left.key", "right.key").alias("b")).distinct())
        likely = materialize(with_both(likely, "counts").where(_most_similarity("counts_a", "counts_b") >= least).select("a", "b").distinct())
        return materialize(with_both(likely, "text").where(_similarity("text_a", "text_b") >= least).select("a", "b"))

    member = F.struct("key", "sketch")
    firsts = filed.groupBy("bucket").agg(F.min(member).alias("left"))
    links = similar(filed.select("bucket", member.alias("right")).join(firsts, "bucket").where("left.key <> right.key"))
    roots = materialize(connected_components(links))

    def placed() -> DataFrame:
        """Members (``right``) of the buckets that hold several classes, with their class."""
        rows = filed.join(roots, filed["key"] == roots["node"], "left").select("bucket", member.alias("right"), F.coalesce("root", "key").alias("root"))
        several = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return materialize(rows.join(several.select("bucket"), "bucket"))

    def joined(found: DataFrame) -> DataFrame:
        """Classes after more links were found."""
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        return materialize(connected_components(known.unionAll(found)))

    rows = placed()
    pivot = F.struct("right", "root")
    pivots = rows.groupBy("bucket").agg(F.array(F.max(pivot), F.min_by(pivot, F.xxhash64("bucket", "right.key"))).alias("pivots"))
    pivots = pivots.select("bucket", F.explode("pivots").alias("pivot")).select("bucket", F.col("pivot.right").alias("left"), F.col("pivot.root").alias("left_root"))
    roots = joined(similar(rows.join(pivots, "bucket").where("root <> left_root")))

    apart = placed().select("right.key", "right.sketch", "root").distinct()
    texts_apart = materialize(near.join(apart.select("key"), "key", "left_semi").select("key", "text"))
    common = np.zeros(SLOTS, np.int64)
    for row in texts_apart.mapInArrow(_common_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        common[row.slot] = row.n
    rare = texts_apart.mapInArrow(_rare_items(common, least), f"key {kind}, size long, rest long, item long")
    shared = rare.groupBy("item").agg(F.count("*").alias("n")).where("n > 1").select("item")
    rare = materialize(rare.join(shared, "item").join(apart, "key").select("item", "size", "rest", "root", F.struct("key", "sketch").alias("right")))
    others = rare.select("item", *(F.col(c).alias(f"left_{c}") for c in ("size", "rest", "root")), F.col("right").alias("left"))
    # Similar texts share this many items, all of them from the first shared one on.
    needed = (F.col("size") + F.col("left_size")) * (least / (1 + least)) - 1e-6
    pairs = rare.join(others, "item").where((F.col("root") != F.col("left_root")) & (F.col("left.key") < F.col("right.key")) & (F.least("rest", "left_rest") >= needed))
    roots = joined(similar(pairs))

    classes = members.join(roots, members["first"] == roots["node"], "left").select("key", F.coalesce("root", "first").alias("class_id"))
    nameless = texts.where("key is null").select("key", F.col("key").alias("class_id"))
    return classes.unionAll(nameless).withColumnRenamed("key", key)
