"""Pearson correlation of every measure of one panel with every measure of another, per year.

Pairing cells row by row would emit |A| x |B| rows per area. Instead, each area-year becomes one
row holding A's and B's values as two arrays; every partition then computes, with masked matrix
products, the sufficient statistics of all pairs at once (count, sums, sums of squares and cross
products over the areas where both values are present), and Spark adds the partial statistics up
by (year, a, b). What crosses the shuffle is bounded by |A| x |B| per partition and year, never by
the number of areas.

Values are first shifted by their year's column mean, so the sums stay small and the final
``cov / sqrt(var_a * var_b)`` does not cancel catastrophically.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS_SCHEMA = "year int, i int, j int, n long, sa double, sb double, saa double, sbb double, sab double"


def _value_arrays(long: DataFrame, measures: DataFrame, prefix: str, tag: str) -> DataFrame:
    """(GEO_ID, year, <tag>) with the row's anchor-measure values ordered by position."""
    m = measures.where(F.col("prefix") == prefix).select("variable", "position")
    cells = long.where(F.col("prefix") == prefix).join(m, "variable")
    return cells.groupBy("GEO_ID", "year").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"]).alias(tag)
    )


def _pair_statistics(batches):
    import numpy as np
    import pandas as pd

    for pdf in batches:
        for year, part in pdf.groupby("year"):
            a = np.array([np.asarray(v, dtype="float64") for v in part["a"]], dtype="float64")
            b = np.array([np.asarray(v, dtype="float64") for v in part["b"]], dtype="float64")
            a = a - np.asarray(part["shift_a"].iloc[0], dtype="float64")
            b = b - np.asarray(part["shift_b"].iloc[0], dtype="float64")
            ma, mb = ~np.isnan(a), ~np.isnan(b)
            a0, b0 = np.where(ma, a, 0.0), np.where(mb, b, 0.0)
            fa, fb = ma.astype("float64"), mb.astype("float64")
            n = fa.T @ fb
            sa, sb = a0.T @ fb, fa.T @ b0
            saa, sbb = (a0 * a0).T @ fb, fa.T @ (b0 * b0)
            sab = a0.T @ b0
            i, j = np.nonzero(n)
            if len(i):
                yield pd.DataFrame({
                    "year": np.full(len(i), int(year), dtype="int32"), "i": i.astype("int32"), "j": j.astype("int32"),
                    "n": n[i, j].astype("int64"), "sa": sa[i, j], "sb": sb[i, j],
                    "saa": saa[i, j], "sbb": sbb[i, j], "sab": sab[i, j],
                })


def cross_correlation(long: DataFrame, measures: DataFrame, prefix_a: str, prefix_b: str) -> DataFrame:
    """(year, var_a, var_b, n, corr) over the areas both panels report in that year.

    ``long`` must hold only rows whose (prefix, GEO_ID, year) is unique. ``corr`` is null when
    fewer than two areas pair up or either measure is constant over them.
    """
    a = _value_arrays(long, measures, prefix_a, "a")
    b = _value_arrays(long, measures, prefix_b, "b")
    rows = a.join(b, ["GEO_ID", "year"])

    def means(tag: str) -> DataFrame:
        exploded = rows.select("year", F.posexplode(tag).alias("k", "v"))
        per = exploded.groupBy("year", "k").agg(F.coalesce(F.avg("v"), F.lit(0.0)).alias("m"))
        return per.groupBy("year").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("k", "m"))), lambda s: s["m"]).alias(f"shift_{tag}")
        )

    shifted = rows.join(means("a"), "year").join(means("b"), "year")
    stats = shifted.select("year", "a", "b", "shift_a", "shift_b").mapInPandas(_pair_statistics, STATS_SCHEMA)
    total = stats.groupBy("year", "i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")
    flat_a = var_a <= F.lit(1e-12) * (F.col("saa") + F.lit(1e-300))
    flat_b = var_b <= F.lit(1e-12) * (F.col("sbb") + F.lit(1e-300))
    corr = F.when((F.col("n") < 2) | flat_a | flat_b, F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b)))
    )
    names_a = measures.where(F.col("prefix") == prefix_a).select(
        (F.col("position") - 1).cast("int").alias("i"), F.col("variable").alias("var_a")
    )
    names_b = measures.where(F.col("prefix") == prefix_b).select(
        (F.col("position") - 1).cast("int").alias("j"), F.col("variable").alias("var_b")
    )
    return (
        total.join(names_a, "i").join(names_b, "j")
        .select("year", "var_a", "var_b", F.col("n").cast("bigint").alias("n"), corr.alias("corr"))
    )


# Ship this module's functions to Python workers by value: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
