"""Profiles of decoded snapshots, computed on the narrow cell table.

Every profile is one ``groupBy`` over cells keyed by (prefix, year, variable): the number of
distinct groups is bounded by the snapshots' schemas, not by their rows, and partial aggregation
collapses cells map-side, so a hot state or a very wide snapshot does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.cell_arrays import CELL_COUNTS, count_cells
from panelkit.functions.numbers import is_number, to_number
from panelkit.operators.decode import cells as explode_cells
from panelkit.operators.decode import is_key

SNAPSHOT = ["prefix", "year"]
COUNTS = ["n_cells", "n_non_null", "n_number"]
FEW_VALUES = 10


def in_snapshots(pairs: Iterable[tuple[str, int]]) -> Column:
    """Whether a row is of one of these (prefix, year). Tables stored by snapshot read only those."""
    years: dict[str, list[int]] = {}
    for prefix, year in sorted(pairs):
        years.setdefault(prefix, []).append(year)
    return reduce(or_, [(F.col("prefix") == prefix) & F.col("year").isin(own) for prefix, own in years.items()], F.lit(False))


def cell_counts(cells: DataFrame) -> DataFrame:
    """Per (prefix, year, variable): cells, non-null cells and cells that are numbers."""
    return cells.groupBy(*SNAPSHOT, "variable").agg(
        F.count("*").alias("n_cells"),
        F.count("raw").alias("n_non_null"),
        F.count_if(is_number(F.col("raw"))).alias("n_number"),
    )


def inferred_type(variable, n_non_null, n_number):
    """'double' for a measure whose non-null cells (at least one) are all numbers, else 'string'."""
    return F.when(~is_key(variable) & (n_non_null > 0) & (n_number == n_non_null), "double").otherwise("string")


def infer_types(cells: DataFrame) -> DataFrame:
    """Type of every snapshot variable judged on all its cells."""
    counts = cell_counts(cells)
    return counts.select(
        *SNAPSHOT, "variable",
        inferred_type(F.col("variable"), F.col("n_non_null"), F.col("n_number")).alias("inferred_type"),
        "n_cells", "n_non_null", "n_number",
    )


def reply_types(replies: DataFrame) -> DataFrame:
    """``infer_types`` from decoded replies, without a row per cell."""
    return _typed(reply_counts(replies, layouts(replies)))


def _typed(counts: DataFrame) -> DataFrame:
    inferred = inferred_type(F.col("variable"), F.col("n_non_null"), F.col("n_number"))
    return counts.select(*SNAPSHOT, "variable", inferred.alias("inferred_type"), *COUNTS)


def layouts(replies: DataFrame) -> DataFrame:
    """(prefix, year, layout, entries) of every distinct header, a table as small as the number of snapshot
    layouts."""
    return replies.groupBy(*SNAPSHOT, "layout").agg(F.first("entries").alias("entries"))


def column_profile(cells: DataFrame) -> DataFrame:
    """Cells, non-null cells, numbers, exact distinct values and the largest number per column."""
    return cells.groupBy(*SNAPSHOT, "variable").agg(
        F.count("*").alias("n_cells"),
        F.count("raw").alias("n_non_null"),
        F.count_if(is_number(F.col("raw"))).alias("n_number"),
        F.count_distinct("raw").alias("n_distinct"),
        F.max(to_number(F.col("raw"))).alias("max_value"),
    )


def approx_distinct(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact non-null count and an estimate of distinct non-null values per column.

    The estimate is HyperLogLog++, whose registers can collide; up to ``FEW_VALUES`` it is the exact number, from
    a sketch of frequent values that holds every value while there are few.
    """
    seen = F.expr(f"size(approx_top_k(raw, {2 * FEW_VALUES}, {8 * FEW_VALUES}) FILTER (WHERE raw IS NOT NULL))")
    counts = cells.groupBy(*SNAPSHOT, "variable").agg(
        F.count("raw").alias("exact_non_null"), F.approx_count_distinct("raw", rsd).alias("_estimate"), seen.alias("_seen")
    )
    few = F.when(F.col("_estimate").between(1, FEW_VALUES + 2), F.col("_seen").cast("bigint"))
    return counts.select(*SNAPSHOT, "variable", "exact_non_null", F.coalesce(few, "_estimate").alias("approx_distinct"))


def reply_counts(replies: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per snapshot variable of decoded replies: cells, non-null cells and cells that are numbers. Each task counts
    its replies by position in their header, so what moves does not grow with the cells."""
    counts = replies.select(*SNAPSHOT, "layout", "data").mapInArrow(count_cells, CELL_COUNTS)

    def at(column: str, pos: Column) -> Column:
        return F.coalesce(F.get(F.col(column), pos), F.lit(0))

    columns = F.transform("entries", lambda e: F.struct(
        e["variable"].alias("variable"), F.col("n_rows").alias("n_cells"),
        at("filled", e["pos"]).alias("n_non_null"), at("numbers", e["pos"]).alias("n_number")))
    counts = counts.join(layouts, [*SNAPSHOT, "layout"]).select(*SNAPSHOT, F.inline(columns))
    return counts.groupBy(*SNAPSHOT, "variable").agg(*[F.sum(c).alias(c) for c in COUNTS])


def lead_replies(accepted: DataFrame) -> DataFrame:
    """Per snapshot, the accepted reply with the smallest (geo_in, geo_for): its first data row is
    the snapshot's first row and its header fixes column order."""
    return accepted.groupBy(*SNAPSHOT).agg(
        F.min_by("response_id", F.struct("geo_in", "geo_for")).alias("lead_response_id")
    )


def snapshot_profile(replies: DataFrame, accepted: DataFrame, layouts: DataFrame) -> DataFrame:
    """One pass over decoded replies giving, per (prefix, year, variable): the inferred type, the cell counts
    and ``lead_col_no`` (the variable's column in the snapshot's lead reply, null if absent).

    Every header variable has cells (a usable reply holds at least one data row), so this single
    aggregate serves as both the type table and the snapshot schema.
    """
    # One row per snapshot: small, though Spark cannot tell that from the replies it comes from.
    leads = F.broadcast(lead_replies(accepted).select(F.col("lead_response_id").alias("response_id")))
    lead_layouts = replies.select(*SNAPSHOT, "response_id", "layout").join(leads, "response_id").drop("response_id")
    lead_columns = layouts.join(lead_layouts, [*SNAPSHOT, "layout"]).select(*SNAPSHOT, F.inline("entries")).select(
        *SNAPSHOT, "variable", F.col("col_no").alias("lead_col_no"))
    return _typed(reply_counts(replies, layouts)).join(lead_columns, [*SNAPSHOT, "variable"], "left")


def snapshot_variables(schema: DataFrame) -> DataFrame:
    """Distinct variables named by any accepted header of each snapshot."""
    return schema.select(*SNAPSHOT, "variable")


def infer_types_first_row(rows: DataFrame, schema: DataFrame, accepted: DataFrame) -> DataFrame:
    """First-row inference: double when the snapshot's first data row holds a number."""
    refs = lead_replies(accepted)
    first_rows = rows.where(F.col("row_no") == 1).join(
        refs.select(F.col("lead_response_id").alias("response_id")), "response_id", "left_semi"
    )
    first_cells = explode_cells(first_rows).select(*SNAPSHOT, "variable", "raw")
    return (
        snapshot_variables(schema)
        .join(first_cells, [*SNAPSHOT, "variable"], "left")
        .select(
            *SNAPSHOT, "variable",
            F.when(~is_key(F.col("variable")) & is_number(F.col("raw")), "double")
            .otherwise("string").alias("inferred_type"),
        )
    )


def drop_null_columns(cells: DataFrame) -> DataFrame:
    """kept is false for measures without any non-null cell; keys are always kept."""
    return cells.groupBy(*SNAPSHOT, "variable").agg(F.count("raw").alias("_n")).select(
        *SNAPSHOT, "variable", (is_key(F.col("variable")) | (F.col("_n") > 0)).alias("kept")
    )


def row_completeness(rows: DataFrame) -> DataFrame:
    return rows.select(
        *SNAPSHOT, "response_id", "row_no", "GEO_ID", "n_measures", F.col("n_values").alias("n_non_null")
    )


def duplicate_areas(rows: DataFrame) -> DataFrame:
    """Areas with more than one data row in a snapshot, and how many distinct row contents they hold.

    Only rows of repeated areas are fingerprinted; a row's content is its set of (variable, raw)
    pairs, order-free, with null equal to null, hashed with SHA-256.
    """
    keyed = rows.where(F.col("GEO_ID").isNotNull())
    repeated = keyed.groupBy(*SNAPSHOT, "GEO_ID").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
    pairs = F.array_sort(
        F.transform("entries", lambda e: F.struct(e["variable"].alias("v"), F.get(F.col("cells"), e["pos"]).alias("r")))
    )
    content = F.sha2(F.to_json(pairs, {"ignoreNullFields": "false"}), 256)
    fingerprints = keyed.join(repeated.select(*SNAPSHOT, "GEO_ID"), [*SNAPSHOT, "GEO_ID"], "left_semi").select(
        *SNAPSHOT, "GEO_ID", content.alias("_content")
    )
    distinct = fingerprints.groupBy(*SNAPSHOT, "GEO_ID").agg(F.count_distinct("_content").alias("n_distinct"))
    return repeated.join(distinct, [*SNAPSHOT, "GEO_ID"])


def schema_drift(schema: DataFrame) -> DataFrame:
    """Year-to-year column changes per prefix: added, removed, and whether columns moved that both years' lead
    replies name."""
    snaps = schema.groupBy(*SNAPSHOT).agg(
        F.array_sort(F.collect_list("variable")).alias("vars"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("lead_col_no").isNotNull(), F.struct("lead_col_no", "variable")))),
            lambda e: e["variable"],
        ).alias("order"),
    )
    w = Window.partitionBy("prefix").orderBy("year")
    snaps = (
        snaps.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_vars", F.lag("vars").over(w))
        .withColumn("prev_order", F.lag("order").over(w))
        .where(F.col("prev_year").isNotNull())
    )
    snaps = snaps.withColumn("_common", F.array_intersect("order", "prev_order"))
    now_seq = F.filter("order", lambda v: F.array_contains(F.col("_common"), v))
    then_seq = F.filter("prev_order", lambda v: F.array_contains(F.col("_common"), v))
    return snaps.select(
        *SNAPSHOT, "prev_year",
        F.array_sort(F.array_except("vars", "prev_vars")).alias("added"),
        F.array_sort(F.array_except("prev_vars", "vars")).alias("removed"),
        F.coalesce(now_seq != then_seq, F.lit(False)).alias("reordered"),
    )
