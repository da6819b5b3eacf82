"""Mix sources to target weights in blocks of a fixed number of words.

Each source's documents, in a random order, form one stream of words cut into equal blocks. The mix is
a list of slots, each holding one block. Per output shard, the number of slots of each source is drawn
from a multinomial over what the sources still owe, so every shard resembles the whole mix and the
totals come out exact. A source's n-th slot takes the block that a pseudo-random permutation of its block
numbers gives for n; each further pass over a source uses another permutation. Slots then meet their
blocks in a join by block number, so no source is ever sorted, sampled or held in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.quality_rules import WORD, word_count

# Rounds of the swap-or-not permutation.
ROUNDS = 48


def share_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, most: float
) -> list[float]:
    """Words to take from each source: ``budget`` times all words, shared by the repeating
    ``weights``, but ``most`` times its size at most; what a source cannot take goes to the others."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    left = budget * sum(sizes)
    while free:
        scale = left / sum(weight[i] for i in free)
        full = {i for i in free if weight[i] * scale > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weight[i] * scale
        if not full:
            break
        left = max(0.0, left - sum(targets[i] for i in full))
        free -= full
    return targets


def draw_counts(owed: Sequence[int], shard_slots: int, seed: int) -> list[list[int]]:
    """Slots of each source in each shard. Shards hold ``shard_slots`` slots (the last one the rest);
    a source's counts sum to what it owes."""
    rng = np.random.default_rng(seed)
    left = np.array(owed, dtype=np.int64)
    shards = []
    while left.sum():
        counts, open_slots = np.zeros_like(left), min(shard_slots, int(left.sum()))
        while open_slots:
            rest = left - counts
            counts += np.minimum(rng.multinomial(open_slots, rest / rest.sum()), rest)
            open_slots = min(shard_slots, int(left.sum())) - int(counts.sum())
        left -= counts
        shards.append(counts.tolist())
    return shards


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The image of ``index`` under a pseudo-random permutation of 0 to ``size`` - 1 (swap-or-not):
    each round pairs every number with one partner and swaps all or none of a pair's members."""

    def turn(x: Column, i: Column) -> Column:
        partner = F.pmod(F.xxhash64(F.lit(0), i, *key), size) - x
        partner = F.when(partner < 0, partner + size).otherwise(partner)
        return F.transform(
            F.array(partner),
            lambda p: F.when(F.xxhash64(F.lit(1), i, F.greatest(x, p), *key) % 2 == 0, p).otherwise(x),
        )[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), turn)


def _stream(source: Column) -> Column:
    """A key for the source that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def pack_sources(docs: DataFrame, aims: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Each document's place in its source's stream of words: the row itself, ``stream``, ``size``,
    ``start``, the source's ``source_size`` and ``target``, and (``cell``, ``place``), which are unique
    within a stream. A source's running total is summed per cell of documents first, so a source with
    most of the documents is no single task's work."""
    cells = max(1, math.isqrt(docs.count()))
    stream, words = _stream(F.col(source)), word_count(F.col(text))
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(cells))
    whole = Window.partitionBy("stream")
    before = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.groupBy(stream.alias("stream"), cell.alias("cell"))
        .agg(F.sum(words).alias("in_cell"))
        .select(
            "stream",
            "cell",
            F.coalesce(F.sum("in_cell").over(before), F.lit(0)).alias("offset"),
            F.sum("in_cell").over(whole).alias("source_size"),
        )
        .join(aims, "stream")
    )
    inside = Window.partitionBy("stream", "cell").orderBy(F.xxhash64(F.lit(seed + 1), F.col(f"row.{key}")), F.xxhash64("row"))
    earlier = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        docs.select(F.struct("*").alias("row"), stream.alias("stream"), cell.alias("cell"), words.alias("size"))
        .withColumns({"place": F.row_number().over(inside), "earlier": earlier})
        .join(offsets, ["stream", "cell"])
        .withColumn("start", F.col("offset") + F.col("earlier"))
        .drop("offset", "earlier")
    )


def _slots(spark, owed: list[tuple[str, int, int]], block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``stream``, ``block`` and ``take``, the words used.
    ``owed`` holds each stream's key, size and words to take."""

    def slot_count(size: int, words: int) -> int:
        passes, rest = divmod(words, size) if size else (0, 0)
        return passes * -(-size // block_words) + -(-rest // block_words)

    counts = draw_counts([slot_count(size, words) for _, size, words in owed], shard_slots, seed)
    used = [0] * len(owed)
    runs = []
    for shard, row in enumerate(counts):
        for i, n in enumerate(row):
            if n:
                runs.append((shard, *owed[i], used[i], used[i] + n - 1))
                used[i] += n
    slot = F.col("slot")
    per_pass = F.ceil(F.col("size") / F.lit(block_words))
    whole = F.floor(F.col("size") / F.lit(block_words))
    turn, at = F.floor(slot / per_pass), slot % per_pass
    # The short block at a stream's end, if any, closes each pass; the whole blocks are permuted.
    block = F.when(at < whole, permuted(at, whole, F.lit(seed), F.col("stream"), turn)).otherwise(at)
    place = at * block_words
    take = F.least(F.lit(block_words), F.col("size") - place, F.col("words") - turn * F.col("size") - place)
    return (
        spark.createDataFrame(runs, "shard int, stream string, size long, words long, low long, high long")
        .withColumn("slot", F.explode(F.sequence("low", "high")))
        .select("shard", "stream", block.alias("block"), take.cast("long").alias("take"))
    )


@dataclass(frozen=True)
class Mix:
    """How to mix. Sources sorted by code point, null last, get the repeating ``weights`` and share
    ``budget`` times all words; none gives more than ``most`` times its own."""

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    most: float = 2.0
    block_words: int = 2048
    shard_slots: int = 4096
    seed: int = 0


def _plan(docs: DataFrame, mix: Mix, key: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The packed documents and the slots of the mix. The driver holds one row per source and the
    counts per source and shard, nothing else."""
    spark = docs.sparkSession
    sizes = docs.groupBy(source).agg(F.sum(word_count(F.col(text))).alias("words")).withColumn("stream", _stream(F.col(source))).collect()
    sizes.sort(key=lambda r: (r[source] is None, str(r[source])))
    targets = share_targets([r["words"] for r in sizes], mix.weights, mix.budget, mix.most)
    aims = spark.createDataFrame([(r["stream"], t) for r, t in zip(sizes, targets)], "stream string, target double")
    owed = [(r["stream"], r["words"], math.floor(t + 0.5)) for r, t in zip(sizes, targets)]
    return pack_sources(docs, aims, key, text, source, mix.seed), _slots(spark, owed, mix.block_words, mix.shard_slots, mix.seed)


def _blocks(mix: Mix, text: Column | None = None) -> Column:
    """The parts of a packed document that lie in each block of its stream: ``block``, the part's
    first and end word in it, and the part's text with the white space between its words."""
    first = F.floor(F.col("start") / F.lit(mix.block_words))
    last = F.floor((F.col("start") + F.col("size") - 1) / F.lit(mix.block_words))

    def cut(words: Column | None) -> Column:
        def part(block: Column) -> Column:
            begin = block * mix.block_words
            low = F.greatest(F.col("start"), begin)
            high = F.least(F.col("start") + F.col("size"), begin + mix.block_words)
            fields = [block.alias("block"), (low - begin).alias("low"), (high - begin).alias("high")]
            if words is not None:
                taken = F.slice(words, (low - F.col("start") + 1).cast("int"), (high - low).cast("int"))
                fields.append(F.array_join(taken, "").alias("text"))
            return F.struct(*fields)

        return F.transform(F.sequence(first, last), part)

    parts = cut(None) if text is None else F.transform(F.array(_spaced_words(text)), cut)[0]
    return F.when(F.col("size") > 0, parts)


def _spaced_words(text: Column) -> Column:
    """Each word with the white space that follows it."""
    return F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))


def _taken() -> Column:
    """Words of a part that its slot uses; none without a slot."""
    return F.when(F.col("take") > F.col("low"), F.least("high", "take") - F.col("low")).otherwise(0)


def mix_sources(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs``, with ``text`` cut to the part a block holds, and
    ``mix_shard``, the output shard. Words taken twice are in two rows.

    Documents without words, null texts included, add nothing to a mix and have no row. Rows with
    repeated keys are documents of their own; a null source is a source. An empty table gives an
    empty mix.
    """
    packed, slots = _plan(docs, mix, key, text, source)
    row = F.col("row").withField(text, F.lit(None).cast("string"))
    parts = packed.select("stream", row.alias("row"), F.explode(_blocks(mix, F.col(f"row.{text}"))).alias("part"))
    taken = parts.select("stream", "row", "part.*").join(slots, ["stream", "block"]).withColumn("taken", _taken()).where("taken > 0")
    whole = F.col("taken") == F.col("high") - F.col("low")
    cut = F.array_join(F.slice(_spaced_words(F.col("text")), F.lit(1), F.col("taken").cast("int")), "")
    return taken.select(
        F.col("row").withField(text, F.when(whole, F.col("text")).otherwise(cut)).alias("row"), F.col("shard").alias("mix_shard")
    ).select("row.*", "mix_shard")


def mix_report(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What the same mix takes from every document: ``key``, ``size`` (its words), ``source_size``,
    ``target`` (words wanted from its source) and ``taken``, repeats counted and 0 where nothing is."""
    packed, slots = _plan(docs, mix, key, text, source)
    own = [F.col(f"row.{key}").alias("key"), "stream", "cell", "place", "size", "source_size", "target"]
    parts = packed.select(*own, F.explode_outer(_blocks(mix)).alias("part")).select("*", "part.*")
    return (
        parts.join(slots, ["stream", "block"], "left")
        .groupBy("stream", "cell", "place")
        .agg(*(F.first(c).alias(c) for c in ("key", "size", "source_size", "target")), F.coalesce(F.sum(_taken()), F.lit(0)).alias("taken"))
        .select(F.col("key").alias(key), "size", "source_size", "target", "taken")
    )
