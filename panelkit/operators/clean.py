"""Cleaning rules for decoded snapshots: empty rows, column choice, and the cleaned long tables.

Three column rules are offered, matching three meanings of "numeric column":

- by type (the default): measures whose inferred type is double, in header order, then the keys;
- by content (older rule): measures whose every remaining cell is a number, values kept as text;
- mostly numeric: measures whose non-null cells are mostly numbers, other cells turned to null.

Row rule: a data row is empty when all of its measure cells are null; text counts as a value.
Decisions are made on small per-column tables and applied with joins against them, which Spark
broadcasts when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import KEYS
from panelkit.functions.cell_arrays import numbers_at
from panelkit.functions.numbers import is_number, to_number
from panelkit.operators.decode import cells as explode_cells
from panelkit.operators.decode import is_key
from panelkit.operators.profile import SNAPSHOT, snapshot_variables
from panelkit.storage import materialize

ROW = ["prefix", "year", "response_id", "row_no"]


def non_empty_rows(rows: DataFrame) -> DataFrame:
    return rows.where("filled")


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Non-empty data rows with their key cells and number of non-null measure cells."""
    return non_empty_rows(rows).select(*ROW, *KEYS, "n_values")


def tag_period(rows: DataFrame) -> DataFrame:
    """Non-empty rows tagged with the request's year; a header column named 'year' moves to header_year."""
    header = F.col("header")
    year_pos = F.when(
        F.array_contains(header, "year"),
        F.size(header) - F.array_position(F.reverse(header), F.lit("year")).cast("int"),
    )
    return non_empty_rows(rows).select(
        "prefix", "response_id", "row_no", F.col("year").cast("int").alias("year"),
        F.get(F.col("cells"), year_pos).alias("header_year"),
    )


def valid_snapshots(schema: DataFrame) -> DataFrame:
    """Snapshots whose accepted headers, together, name all four keys."""
    return (
        snapshot_variables(schema)
        .where(is_key(F.col("variable")))
        .groupBy(*SNAPSHOT)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") == len(KEYS))
        .select(*SNAPSHOT)
    )


def keep_numeric_by_type(types: DataFrame, schema: DataFrame) -> DataFrame:
    """Retained columns per snapshot: double-typed measures in lead-reply header order (measures
    missing from the lead reply follow by name), then GEO_ID, NAME, state, county."""
    ref_cols = schema.select(*SNAPSHOT, "variable", F.col("lead_col_no").alias("_ref"))
    valid = valid_snapshots(schema)
    measures = (
        types.where(F.col("inferred_type") == "double")
        .join(valid, SNAPSHOT, "left_semi")
        .join(ref_cols, [*SNAPSHOT, "variable"], "left")
        .select(*SNAPSHOT, "variable", F.lit(0).alias("_part"), "_ref")
    )
    key_list = F.array(*[F.struct(F.lit(k).alias("variable"), F.lit(i).alias("_ref")) for i, k in enumerate(KEYS)])
    keys = valid.select(*SNAPSHOT, F.inline(key_list)).select(*SNAPSHOT, "variable", F.lit(1).alias("_part"), "_ref")
    w = Window.partitionBy(*SNAPSHOT).orderBy("_part", F.col("_ref").asc_nulls_last(), "variable")
    return measures.unionByName(keys).select(
        *SNAPSHOT, "variable", F.row_number().over(w).cast("int").alias("position")
    )


def measure_places(layouts: DataFrame, measures: DataFrame, on: list[str]) -> DataFrame:
    """(``on``, layout, picked): where each wanted measure of a group (``on`` columns plus ``variable``) stands in
    the cells of a row, by name; null for a measure that the row's header lacks."""
    headers = layouts.dropDuplicates([*on, "layout"])
    places = headers.select(*on, "layout", F.inline(F.transform("entries", lambda e: F.struct(e["variable"].alias("variable"), e["pos"].alias("pos")))))
    return (
        headers.select(*on, "layout")
        .join(measures.select(*on, "variable"), on)
        .join(places, [*on, "layout", "variable"], "left")
        .groupBy(*on, "layout")
        .agg(F.array_sort(F.collect_list(F.struct("variable", "pos"))).alias("picked"))
    )


def project_measures(rows: DataFrame, places: DataFrame, on: list[str], keep: list[str]) -> DataFrame:
    """Long cells of ``rows`` on the measures of ``places`` (``measure_places``)."""
    cells = F.transform("picked", lambda p: F.struct(p["variable"].alias("variable"), F.get(F.col("cells"), p["pos"]).alias("raw")))
    return rows.join(places, [*on, "layout"]).select(*ROW, *keep, F.inline(cells))


def pack_measures(rows: DataFrame, places: DataFrame, on: list[str], keep: list[str], how: str = "inner") -> DataFrame:
    """One row per data row, the measures of ``places`` as the array ``values`` of numbers, in the order of names.
    Rows of groups without measures are left out, or have no ``values`` with ``how`` left."""
    positions = places.select(*on, "layout", F.col("picked.pos").alias("_positions"))
    packed = rows.join(positions, [*on, "layout"], how)
    return packed.select(*ROW, *keep, numbers_at(F.col("cells"), F.col("_positions")).alias("values"))


def clean_anchor_snapshot(rows: DataFrame, layouts: DataFrame, retained: DataFrame) -> DataFrame:
    """Every snapshot cleaned as an anchor: non-empty rows on its double-typed measures."""
    # Stored, so that Spark knows how small it is when it chooses the join with all rows.
    places = materialize(measure_places(layouts, retained.where(~is_key(F.col("variable"))), SNAPSHOT))
    long = project_measures(non_empty_rows(rows), places, SNAPSHOT, ["GEO_ID"])
    return long.select(*ROW, "GEO_ID", "variable", to_number(F.col("raw")).alias("value"))


def _measure_cells_of_kept_rows(rows: DataFrame) -> DataFrame:
    """Measure cells of non-empty rows, exploded from the rows themselves (no join needed)."""
    return explode_cells(non_empty_rows(rows)).where(~is_key(F.col("variable")))


def content_rule(rows: DataFrame) -> DataFrame:
    """Older column rule: a measure is kept when every remaining row holds a number for it."""
    kept_rows = non_empty_rows(rows)
    n_rows = kept_rows.groupBy(*SNAPSHOT).agg(F.count("*").alias("n_rows"))
    stats = (
        _measure_cells_of_kept_rows(rows)
        .groupBy(*SNAPSHOT, "variable")
        .agg(F.count("raw").alias("_non_null"), F.count_if(is_number(F.col("raw"))).alias("n_number"))
        .where(F.col("_non_null") > 0)
    )
    return stats.join(n_rows, SNAPSHOT).select(
        *SNAPSHOT, "variable", (F.col("n_number") == F.col("n_rows")).alias("kept"), "n_rows", "n_number"
    )


def clean_snapshot_by_content(rows: DataFrame, rule: DataFrame) -> DataFrame:
    """Remaining rows on the measures the content rule keeps, values as their original text."""
    kept = rule.where("kept").select(*SNAPSHOT, "variable")
    long = explode_cells(non_empty_rows(rows), ["GEO_ID"]).join(kept, [*SNAPSHOT, "variable"])
    return long.select(*ROW, "GEO_ID", "variable", "raw")


def _measure_stats_on_kept_rows(rows: DataFrame) -> DataFrame:
    kept_rows = non_empty_rows(rows)
    n_rows = kept_rows.groupBy(*SNAPSHOT).agg(F.count("*").alias("_rows"))
    stats = (
        _measure_cells_of_kept_rows(rows)
        .groupBy(*SNAPSHOT, "variable")
        .agg(
            F.count("raw").alias("n_non_null"),
            F.count_if(is_number(F.col("raw"))).alias("n_number"),
            F.count_distinct("raw").alias("n_distinct"),
        )
    )
    return stats.join(n_rows, SNAPSHOT)


def keep_mostly_numeric(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measures whose non-null cells on non-empty rows are mostly numbers; counts the cells nulled."""
    stats = _measure_stats_on_kept_rows(rows)
    kept = (F.col("n_number") > 0) & (F.col("n_number") >= F.lit(threshold) * F.col("n_non_null"))
    return stats.select(
        *SNAPSHOT, "variable", "n_non_null", "n_number", kept.alias("kept"),
        F.when(kept, F.col("n_non_null") - F.col("n_number")).otherwise(F.lit(0)).cast("bigint").alias("n_nulled"),
    )


def drop_constant_columns(rows: DataFrame) -> DataFrame:
    """Measures carrying no information on non-empty rows: all null, or one value in every row."""
    stats = _measure_stats_on_kept_rows(rows)
    n_null = (F.col("_rows") - F.col("n_non_null")).cast("bigint")
    constant = (F.col("n_non_null") == 0) | ((n_null == 0) & (F.col("n_distinct") == 1))
    return stats.select(*SNAPSHOT, "variable", n_null.alias("n_null"), "n_distinct", (~constant).alias("kept"))


def coerce_numeric(cells: DataFrame) -> DataFrame:
    """Measure cells with ``value`` (the nearest double, or null) and ``is_number``."""
    return cells.where(~is_key(F.col("variable"))).select(
        *ROW, "variable", "raw", to_number(F.col("raw")).alias("value"), is_number(F.col("raw")).alias("is_number")
    )


def source_pushdown(rows: DataFrame, states: list[str], variables: list[str]) -> DataFrame:
    """Decoded cells of rows whose state cell is one of ``states``, on the listed measures and the keys.

    The variable choice is applied to the header entries before cells are exploded, so unlisted
    columns are never materialised.
    """
    wanted = list(dict.fromkeys([*variables, *KEYS])) if states else []
    chosen = rows.where(F.col("state").isin(states) if states else F.lit(False))
    chosen = chosen.withColumn("entries", F.filter("entries", lambda e: e["variable"].isin(wanted)))
    return explode_cells(chosen).select(*ROW, "variable", "raw")
