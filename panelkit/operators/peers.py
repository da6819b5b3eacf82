"""The areas most like each area, by the distance of their standardised measures.

Distances are exact and computed by blocks: areas are dealt into blocks, every pair of blocks meets in one task
as two matrices, and each area keeps only its nearest ones from there. Lists of different blocks are merged last.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.storage import materialize

BLOCK_AREAS = 2048
_NEAREST = pa.schema([("GEO_ID", pa.string()), ("neighbor", pa.string()), ("distance", pa.float64())])


def standardised(values: DataFrame) -> DataFrame:
    """(GEO_ID, places, scores) from ``values`` (GEO_ID, feature, value): each value minus its feature's mean, over
    its standard deviation. Features without two distinct values score 0; so do missing ones later on."""
    stats = values.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"), (F.min("value") < F.max("value")).alias("varies"))
    score = F.when(F.col("varies"), (F.col("value") - F.col("mean")) / F.col("sd")).otherwise(0.0)
    scored = values.join(stats, "feature").groupBy("GEO_ID").agg(F.collect_list(F.struct("feature", score.alias("score"))).alias("s"))
    return scored.select("GEO_ID", F.col("s.feature").alias("places"), F.col("s.score").alias("scores"))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Areas in the order of their ids, and their scores, 0 where missing."""
    table = table.sort_by("GEO_ID")
    out = np.zeros((len(table), width))
    places = table.column("places").combine_chunks()
    rows = np.repeat(np.arange(len(table)), np.diff(places.offsets.to_numpy()))
    out[rows, places.flatten().to_numpy()] = table.column("scores").combine_chunks().flatten().to_numpy()
    return table.column("GEO_ID").to_numpy(), out


def _nearest_between(width: int, k: int):
    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _NEAREST.empty_table()
        (names, a), (others, b) = _matrix(left, width), _matrix(right, width)
        squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
        distance = np.round(np.sqrt(np.maximum(squares, 0)), 4)
        distance[names[:, None] == others] = np.inf
        most = np.partition(distance, min(k, len(others)) - 1, axis=1)[:, min(k, len(others)) - 1]
        row, place = np.nonzero((distance <= most[:, None]) & (distance < np.inf))
        order = np.lexsort((place, distance[row, place], row))
        row, place = row[order], place[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, place = row[first], place[first]
        return pa.table([names[row], others[place], distance[row, place]], schema=_NEAREST)

    return nearest


def nearest_areas(values: DataFrame, k: int) -> DataFrame:
    """Every area's ``k`` nearest other areas: GEO_ID, rank, neighbor, distance (to four decimals; ties by
    neighbor). ``values`` has an area's features as rows of GEO_ID, name and value."""
    names = values.select("name").distinct().withColumn("feature", F.row_number().over(Window.orderBy("name")) - 1)
    names = materialize(names)
    areas = materialize(standardised(values.join(names, "name").select("GEO_ID", "feature", "value")))
    blocks = -(-areas.count() // BLOCK_AREAS) or 1
    own = areas.withColumn("block", F.pmod(F.xxhash64("GEO_ID"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = own.withColumnRenamed("block", "i").withColumn("j", every)
    right = own.withColumnRenamed("block", "j").withColumn("i", every)
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(
        _nearest_between(names.count(), k), "GEO_ID string, neighbor string, distance double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("GEO_ID").orderBy("distance", "neighbor")))
    return ranked.where(F.col("rank") <= k).select("GEO_ID", "rank", "neighbor", "distance")


# Executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
