"""Uniform random shuffle of a table into shards of exact sizes.

A distributed permutation in two local steps. Rows fall into blocks by a hash of their keys. How many
rows each block sends to each shard is drawn once, exactly, from the law that a uniform shuffle would
follow (multivariate hypergeometric), so shard sizes are exact and no shard has to be rebalanced.
Every block permutes its rows and deals them out by those counts; every shard permutes what arrives.
Both permutations sort by a seeded hash, so a rerun or a recomputed task gives the same places.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hypergeometric(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """Number of ``good`` items among ``draws`` taken from ``total``, by inversion of the
    distribution within twelve standard deviations of its mode (everything, when it is short)."""
    low, high = max(0, draws - (total - good)), min(draws, good)
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    share = good / total
    reach = 12 * math.sqrt(draws * share * (1 - share)) + 40
    low, high = max(low, int(mode - reach)), min(high, int(mode + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(total - good - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    odds = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(odds, rng.random() * odds[-1], side="right"))


def communication_matrix(blocks: Sequence[int], shards: int, seed: int) -> list[list[int]]:
    """Rows each block sends to each shard; rows sum to the block sizes, columns to shard sizes that
    differ by at most one."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for size in blocks:
        left, free, row = size, sum(room), []
        for j, good in enumerate(room):
            sent = _hypergeometric(rng, good, free, left) if left else 0
            free -= good
            left -= sent
            row.append(sent)
            room[j] -= sent
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """All rows with two new columns: ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place
    in its shard, without gaps from 0). Shard sizes differ by at most one.

    ``keys`` name columns that tell rows apart, such as an id. Rows with equal or null keys are
    legal and all kept, but one key value held by very many rows makes one block large. Existing
    columns named ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    count = rows.count()
    n_blocks = max(1, math.isqrt(count))
    n_cells = max(1, math.isqrt(count // shards))

    def draw(stream: int) -> Column:
        return F.xxhash64(F.lit(seed * 8 + stream), *keys)

    placed = {"block": F.pmod(draw(1), F.lit(n_blocks)), "first": draw(2), "cell": F.pmod(draw(3), F.lit(n_cells)), "second": draw(4)}
    narrow = rows.select(*(c.alias(name) for name, c in placed.items()))
    sizes = narrow.groupBy("block").count().orderBy("block").collect()
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    bounds = spark.createDataFrame(
        [(r["block"], np.cumsum(sent).tolist()) for r, sent in zip(sizes, matrix)], "block long, bounds array<long>"
    )

    def deal(table: DataFrame, *ties: Column) -> DataFrame:
        """Permute each block and send its rows to shards by the block's counts."""
        rank = F.row_number().over(Window.partitionBy("block").orderBy("first", *ties))
        shard = F.size(F.filter("bounds", lambda b: b < F.col("rank")))
        return table.withColumn("rank", rank).join(bounds, "block").withColumn("shard", shard).drop("block", "first", "rank", "bounds")

    # Rows with equal keys share their cell, so the counts do not depend on how ties are broken.
    cells = deal(narrow).groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    packed = rows.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in placed.items()))
    tie = F.xxhash64("row")
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("second", tie))
    return (
        deal(packed, tie)
        .withColumn("inside", inside)
        .join(offsets, ["shard", "cell"])
        .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("offset") + F.col("inside") - 1).alias("slot"))
    )
