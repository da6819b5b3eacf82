"""Multi-year panels: stack each prefix's anchor year and its conforming later years.

A prefix's *anchor* is its earliest year with a snapshot; the anchor's double-typed measures fix the
panel's columns. A later year joins the panel when its accepted headers name every anchor measure
and the four keys; otherwise it is rejected and reported, never failing the other years. Later years
contribute their non-empty rows (judged on all of their own measures), with each anchor measure
parsed as a number or null. Measures added after the anchor are not carried.

Panels are produced in long form ``(row, variable, value)`` so every prefix shares one schema and
one plan; ``wide_panel`` pivots a single prefix into its published column layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import KEYS
from panelkit.functions.numbers import is_number, quote, to_number
from panelkit.operators.clean import ROW, keep_numeric_by_type, measure_places, non_empty_rows, pack_measures, project_measures
from panelkit.operators.decode import is_key
from panelkit.operators.profile import SNAPSHOT, snapshot_variables
from panelkit.storage import materialize


def snapshots(accepted: DataFrame) -> DataFrame:
    """(prefix, year) pairs that have at least one accepted reply."""
    return accepted.select(*SNAPSHOT).distinct()


def anchors(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("prefix").agg(F.min("year").alias("anchor_year"))


class PanelPlan:
    """The small per-prefix decisions behind every panel, and the panel itself.

    All decision tables (anchors, anchor measures, rejected years) are bounded by the number of
    snapshots times their width; the data-sized work is one pass over rows and cells.
    """

    def __init__(self, accepted: DataFrame, schema: DataFrame, rows: DataFrame, layouts: DataFrame,
                 types: DataFrame, materialized: bool = False):
        self.accepted = accepted
        self.schema = schema
        self.rows = rows
        self.layouts = layouts
        self.types = types
        self.materialized = materialized
        self._memo: dict[str, DataFrame] = {}

    def _keep(self, name, build):
        """Build a decision table once; when materialized, checkpoint it, so that plans stay small and Spark knows
        the table's size when it chooses how to join it with all rows."""
        if name not in self._memo:
            df = build()
            self._memo[name] = materialize(df) if self.materialized else df
        return self._memo[name]

    def anchors(self) -> DataFrame:
        return anchors(self.accepted)

    def retained(self) -> DataFrame:
        return self._keep("retained", lambda: keep_numeric_by_type(self.types, self.schema))

    def anchor_measures(self) -> DataFrame:
        """(prefix, variable, position) of each prefix's anchor measures, in panel order."""
        anchor_snap = self.anchors().select("prefix", F.col("anchor_year").alias("year"))
        return self._keep("anchor_measures", lambda: (
            self.retained()
            .join(anchor_snap, SNAPSHOT, "left_semi")
            .where(~is_key(F.col("variable")))
            .select("prefix", "variable", "position")
        ))

    def valid_anchors(self) -> DataFrame:
        """Prefixes whose anchor snapshot names all keys (an anchor lacking a key gives no panel)."""
        anchor_snap = self.anchors().select("prefix", F.col("anchor_year").alias("year"))
        keyed = self.retained().where(F.col("variable") == KEYS[0]).select(*SNAPSHOT)
        return anchor_snap.join(keyed, SNAPSHOT, "left_semi").select("prefix", F.col("year").alias("anchor_year"))

    def rejected(self) -> DataFrame:
        """Later years lacking any required variable, with the sorted missing list and row count."""
        return self._keep("rejected", self._rejected)

    def _rejected(self) -> DataFrame:
        later = snapshots(self.accepted).join(self.valid_anchors(), "prefix").where(F.col("year") > F.col("anchor_year"))
        keys = self.valid_anchors().select("prefix", F.explode(F.array(*[F.lit(k) for k in KEYS])).alias("variable"))
        required = self.anchor_measures().select("prefix", "variable").unionByName(keys)
        missing = (
            later.select(*SNAPSHOT)
            .join(required, "prefix")
            .join(snapshot_variables(self.schema), [*SNAPSHOT, "variable"], "left_anti")
            .groupBy(*SNAPSHOT)
            .agg(F.array_sort(F.collect_list("variable")).alias("missing"))
        )
        n_rows = self.accepted.groupBy(*SNAPSHOT).agg(F.sum("n_rows").alias("n_rows"))
        return missing.join(n_rows, SNAPSHOT, "left").select(
            *SNAPSHOT, "missing", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
        )

    def panel_years(self) -> DataFrame:
        """(prefix, year) contributing to the panel: the valid anchor and accepted later years."""
        return self._keep("panel_years", lambda: (
            snapshots(self.accepted)
            .join(self.valid_anchors(), "prefix")
            .where(F.col("year") >= F.col("anchor_year"))
            .join(self.rejected().select(*SNAPSHOT), SNAPSHOT, "left_anti")
            .select(*SNAPSHOT, "anchor_year")
        ))

    def panel_rows(self) -> DataFrame:
        """Non-empty data rows of panel years, with their key cells."""
        return non_empty_rows(self.rows).join(self.panel_years(), SNAPSHOT, "left_semi")

    def places(self) -> DataFrame:
        """Where each header has the anchor measures."""
        return self._keep("places", lambda: measure_places(self.layouts, self.anchor_measures(), ["prefix"]))

    def long_with_raw(self) -> DataFrame:
        rows = self.panel_rows()
        long = project_measures(rows, self.places(), ["prefix"], list(KEYS))
        return long.withColumn("value", to_number(F.col("raw")))

    def long(self) -> DataFrame:
        """One row per (panel row, anchor measure): keys as given, value parsed or null."""
        cells = F.arrays_zip(F.col("names").alias("variable"), F.col("values").alias("value"))
        return self.packed().join(self.names(), "prefix").select(*ROW, *KEYS, F.inline(cells))

    def packed(self, how: str = "inner") -> DataFrame:
        """One row per panel row: keys as given and ``values``, the anchor measures in the order of ``names``."""
        return pack_measures(self.panel_rows(), self.places(), ["prefix"], list(KEYS), how)

    def names(self) -> DataFrame:
        """(prefix, names): each panel's anchor measures, sorted."""
        return self._keep("names", lambda: self.anchor_measures().groupBy("prefix").agg(F.array_sort(F.collect_list("variable")).alias("names")))

    def packed_by_area(self) -> DataFrame:
        """(prefix, GEO_ID, year, values) of the areas that have exactly one panel row in a year."""
        rows = self.packed().where(F.col("GEO_ID").isNotNull()).groupBy("prefix", "GEO_ID", "year")
        return rows.agg(F.first("values").alias("values"), F.count("*").alias("_n")).where("_n = 1").drop("_n")

    def sources(self) -> dict[tuple[str, int], str]:
        """A digest of the accepted replies behind every panel year."""
        ids = [F.sum(F.xxhash64(F.lit(seed), "response_id").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
        replies = self.accepted.join(self.panel_years(), SNAPSHOT, "left_semi").groupBy(*SNAPSHOT)
        return {(r.prefix, r.year): r.digest for r in replies.agg(F.concat_ws(":", F.count("*"), *ids).alias("digest")).collect()}

    def conform_report(self) -> DataFrame:
        """Per later panel year and anchor measure: rows taken, nulls, and non-number cells nulled."""
        later = self.panel_years().where(F.col("year") > F.col("anchor_year")).select(*SNAPSHOT)
        long = self.long_with_raw().join(later, SNAPSHOT, "left_semi")
        return long.groupBy(*SNAPSHOT, "variable").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.count_if(F.col("raw").isNotNull() & ~is_number(F.col("raw"))).alias("n_nulled"),
        )


def append_year(panel_long: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append a newly arrived year's conformed long rows to an existing long panel; rows already in
    the panel are untouched and repeated areas stay."""
    return panel_long.unionByName(new_rows)


def panel_measure_list(plan: PanelPlan, prefix: str) -> list[str]:
    """Anchor measures of one prefix in panel order: a schema, collected as metadata only."""
    rows = plan.anchor_measures().where(F.col("prefix") == prefix).orderBy("position").select("variable").collect()
    return [r.variable for r in rows]


def wide_panel(long: DataFrame, measures: list[str]) -> DataFrame:
    """Pivot one prefix's long panel into its published layout: measures, keys, year.

    All cells of one data row are produced by the same task, so the pivot's partial aggregation
    folds each row before the shuffle: what moves is one wide row per data row.
    """
    wide = (
        long.groupBy(*ROW, *KEYS)
        .pivot("variable", measures)
        .agg(F.first("value"))
    )
    return wide.selectExpr(*[f"CAST({quote(m)} AS DOUBLE) AS {quote(m)}" for m in measures], *KEYS, "CAST(year AS INT) AS year")
