"""Ready-to-run jobs: each takes a SparkSession and the folder holding the landing tables
(``api_responses``, ``survey_groups``, ``variable_labels``, ``storage_listing``) and returns a
DataFrame. Parameters have the defaults a data team uses day to day and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import analysis, changes, clean, correlation, landing, panel, peers, profile, redundancy, series
from panelkit.plans import collect as collect_plan
from panelkit.plans import mart
from panelkit.plans import publish as publish_plan
from panelkit.plans import releases
from panelkit.sinks import writers
from panelkit.storage import materialize, scratch_folder
from panelkit.sources.catalog import snapshot_catalog_from_listing
from panelkit.sources.tables import REQUEST_KEY
from panelkit.survey import Survey

DEFAULT_PREFIX = "pnl5_profile_HP02"
DEFAULT_OTHER_PREFIX = "pnl5_profile_HP03"
DEFAULT_MEASURE = "HP02_0001E"


def _plan(s: Survey) -> panel.PanelPlan:
    """Panel decisions over a survey; materialized surveys get checkpointed decision tables."""
    return s.panel_plan()


def _panel_survey(spark: SparkSession, folder: str, prefixes: list[str] | None = None) -> Survey:
    """A survey whose decoded data is checkpointed once; optionally only some prefixes' replies."""
    return Survey(spark, folder, materialized=True, prefixes=prefixes)


# ---- landing ---------------------------------------------------------------------------------

def latest_response_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert every landed reply into the keyed landing table (per request, the latest usable
    reply) and return the table: the table every later stage starts from."""
    table = table or scratch_folder(spark, "latest-responses")
    accepted = Survey(spark, folder).accepted
    columns = [*landing.latest_response_table(accepted).columns, "prefix"]
    landing.upsert_keyed(accepted.select(*columns), table, [*REQUEST_KEY, "prefix"], columns)
    # A table without a usable reply has no file that could tell its schema.
    return spark.read.schema(accepted.select(*columns).schema).parquet(table).select(*columns[:-1])


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Replies and requests per group, year and outcome (ok, empty, malformed, missing, failed)."""
    return landing.outcome_counts(Survey(spark, folder).status)


def daily_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Replies per UTC request day and outcome, to watch the collector's runs."""
    return landing.daily_outcomes(Survey(spark, folder).status)


def malformed_payload_quarantine(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Set status-200 replies that cannot be decoded apart in a table of their own, with the reason."""
    table = table or scratch_folder(spark, "quarantine")
    landing.quarantine(Survey(spark, folder).status).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def request_retry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per request and how long until a usable reply arrived."""
    return landing.retry_profile(Survey(spark, folder).status)


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that landed more than a day after they were requested."""
    return landing.late_landings(Survey(spark, folder).status)


def partial_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Group-years only partly present because some requests never got a usable reply."""
    s = _panel_survey(spark, folder)
    return landing.partial_snapshots(s.status, s.accepted)


# ---- decoding and profiles -------------------------------------------------------------------

def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow cell table of all accepted replies."""
    return Survey(spark, folder).cells.select("prefix", "year", "response_id", "row_no", "col_no", "variable", "raw")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure cell parsed under the shared number grammar."""
    return clean.coerce_numeric(Survey(spark, folder).cells)


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type of each snapshot variable judged on all of its cells."""
    return profile.infer_types(Survey(spark, folder).cells)


def infer_types_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """Type of each snapshot variable judged on the snapshot's first data row only."""
    s = _panel_survey(spark, folder)
    return profile.infer_types_first_row(s.rows, s.schema, s.accepted)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, non-null cells, numbers, distinct values and largest number of every column."""
    return profile.column_profile(Survey(spark, folder).cells)


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap distinct-value estimates for every snapshot column."""
    return profile.approx_distinct(Survey(spark, folder).cells)


def row_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null measures per data row: the figure behind the empty-row rule."""
    return profile.row_completeness(Survey(spark, folder).rows)


def duplicate_area_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Areas repeated within a snapshot and how many distinct contents their rows hold."""
    return profile.duplicate_areas(Survey(spark, folder).rows)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, removed and reordered from one snapshot year to the next."""
    s = _panel_survey(spark, folder)
    return profile.schema_drift(s.schema)


def source_pushdown(spark: SparkSession, folder: str, states: list[str] | None = None,
                    variables: list[str] | None = None) -> DataFrame:
    """Decoded cells of chosen states and variables only (keys always included)."""
    states = ["27", "10"] if states is None else states
    variables = ["HP02_0001E", "HP02_0002E"] if variables is None else variables
    return clean.source_pushdown(Survey(spark, folder).rows, states, variables)


# ---- cleaning ----------------------------------------------------------------------------------

def drop_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of each snapshot hold no value at all (keys are always kept)."""
    return profile.drop_null_columns(Survey(spark, folder).cells)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows that hold at least one measure value."""
    return clean.drop_empty_rows(Survey(spark, folder).rows)


def tag_period(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty rows tagged with their survey year."""
    return clean.tag_period(Survey(spark, folder).rows)


def keep_numeric_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Retained columns of each snapshot: double measures in header order, then the keys."""
    s = _panel_survey(spark, folder)
    return clean.keep_numeric_by_type(s.types, s.schema)


def keep_numeric_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Older column rule: keep a measure only when every remaining cell is a number."""
    s = _panel_survey(spark, folder)
    return clean.content_rule(s.rows)


def keep_mostly_numeric(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Keep measures whose non-null cells are mostly numbers."""
    s = _panel_survey(spark, folder)
    return clean.keep_mostly_numeric(s.rows, threshold)


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Measures carrying no information in a snapshot."""
    s = _panel_survey(spark, folder)
    return clean.drop_constant_columns(s.rows)


def clean_anchor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot cleaned by type rule: non-empty rows, double measures, long form."""
    s = _panel_survey(spark, folder)
    retained = clean.keep_numeric_by_type(s.types, s.schema)
    return clean.clean_anchor_snapshot(s.rows, s.layouts, retained)


def clean_snapshot_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot cleaned by the older content rule; values stay text."""
    s = _panel_survey(spark, folder)
    return clean.clean_snapshot_by_content(s.rows, clean.content_rule(s.rows))


# ---- panels ------------------------------------------------------------------------------------

def skip_incompatible(spark: SparkSession, folder: str) -> DataFrame:
    """Later years left out of their panel because they lack an anchor column."""
    return _plan(_panel_survey(spark, folder)).rejected()


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Later years projected onto their anchor's measures, with cells lost to conversion."""
    return _plan(_panel_survey(spark, folder)).conform_report()


def build_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Every prefix's multi-year panel in long form."""
    return _plan(_panel_survey(spark, folder)).long()


def append_snapshot(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX,
                    year: int | None = None) -> DataFrame:
    """Append one newly arrived year to a panel built from the years before it."""
    s = _panel_survey(spark, folder, [prefix])
    if year is None:
        year = s.accepted.agg(F.max("year")).first()[0]
    mine = s.replies
    before = Survey(spark, folder, mine.where(F.col("year") < year), materialized=True)
    upto = Survey(spark, folder, mine.where(F.col("year") <= year), materialized=True)
    existing = _plan(before).long()
    arrived = _plan(upto).long().where(F.col("year") == year)
    cols = ["prefix", "year", "response_id", "row_no", "GEO_ID", "variable", "value"]
    return panel.append_year(existing.select(*cols), arrived.select(*cols))


def shape_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each snapshot before and after cleaning, and its panel contribution."""
    s = _panel_survey(spark, folder)
    plan = _plan(s)
    raw = s.rows.groupBy("prefix", "year").agg(
        F.count("*").alias("raw_rows"), F.count_if(F.col("n_values") > 0).alias("_clean_rows")
    )
    raw_cols = profile.snapshot_variables(s.schema).groupBy("prefix", "year").agg(
        F.count("*").cast("int").alias("raw_columns")
    )
    retained = plan.retained().groupBy("prefix", "year").agg(
        (F.count("*") + F.lit(1)).cast("int").alias("clean_columns")
    )
    panel_rows = plan.panel_rows().groupBy("prefix", "year").agg(F.count("*").alias("_panel_rows"))
    out = raw.join(raw_cols, ["prefix", "year"], "left").join(retained, ["prefix", "year"], "left").join(
        panel_rows, ["prefix", "year"], "left"
    )
    return out.select(
        "prefix", "year", "raw_rows", "raw_columns",
        F.when(F.col("clean_columns").isNull(), F.lit(0)).otherwise(F.col("_clean_rows")).cast("bigint").alias("clean_rows"),
        "clean_columns",
        F.coalesce("_panel_rows", F.lit(0)).cast("bigint").alias("panel_rows"),
    )


def state_year_totals(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX,
                      measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Per state and year: areas reporting one measure and its total."""
    return analysis.state_year_totals(_plan(_panel_survey(spark, folder, [prefix])).long(), prefix, measure)


def state_rollup(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX,
                 measure: str = DEFAULT_MEASURE) -> DataFrame:
    """One measure totalled by state and year, with per-year subtotals and a grand total."""
    return analysis.state_rollup(_plan(_panel_survey(spark, folder, [prefix])).long(), prefix, measure)


def top_areas_by_measure(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX,
                         measure: str = DEFAULT_MEASURE, k: int = 10) -> DataFrame:
    """The k areas with the largest value of one measure in each state and year."""
    return analysis.top_areas(_plan(_panel_survey(spark, folder, [prefix])).long(), prefix, measure, k)


def measure_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, min, max, mean and standard deviation of every panel measure per year."""
    return analysis.measure_summary(_plan(_panel_survey(spark, folder)).long())


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of every panel measure per year, within a 1% rank error."""
    return analysis.measure_quantiles(_plan(_panel_survey(spark, folder)).long())


def balanced_panel_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas present in every year of their panel."""
    return analysis.balanced_areas(_plan(_panel_survey(spark, folder)).panel_rows())


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every area's measure from its previous reported year."""
    plan = _plan(_panel_survey(spark, folder))
    return series.year_over_year(series.yearly_series(plan.packed_by_area(), plan.names()))


def complete_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every number ever reported, as yearly series with gaps filled and marked; also what panels leave out."""
    return series.complete_series(Survey(spark, folder).rows)


def multi_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trend of every area's series of each measure."""
    plan = _plan(_panel_survey(spark, folder))
    return series.trend(series.yearly_series(plan.packed_by_area(), plan.names()))


def forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every area's measures forecast for the year after the latest, with a test on the last known year."""
    plan = _plan(_panel_survey(spark, folder))
    last_years = plan.panel_rows().groupBy("prefix").agg(F.max("year").alias("last_year"))
    return series.forecast(series.yearly_series(plan.packed_by_area(), plan.names(), finite=True), last_years)


def significant_changes(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    """Which changes over ``gap`` years exceed their margin of error. Figures pool five years, so nearer ones
    overlap."""
    plan = _plan(_panel_survey(spark, folder))
    return series.significant_changes(plan.packed_by_area(), plan.names(), gap)


def similar_areas(spark: SparkSession, folder: str, year: int = 2022, k: int = 5) -> DataFrame:
    """Each area's ``k`` nearest peers by all groups' percentages of one year."""
    plan = _plan(_panel_survey(spark, folder))
    cells = F.arrays_zip(F.col("names").alias("variable"), F.col("values").alias("value"))
    shares = F.filter(cells, lambda c: c["variable"].endswith("PE") & (F.abs(c["value"]) < float("inf")))
    rows = plan.packed_by_area().where(F.col("year") == year).join(plan.names(), "prefix").select("prefix", "GEO_ID", F.inline(shares))
    return peers.nearest_areas(materialize(rows.select("GEO_ID", F.struct("prefix", "variable").alias("name"), "value")), k)


def audit_panel_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every value received: published, or removed by which rule."""
    return changes.value_fates(_plan(_panel_survey(spark, folder)))


def panel_release_diff(spark: SparkSession, folder: str, since: str = "2025-06-01 00:00:00") -> DataFrame:
    """Values that panels of all replies add, remove or change against panels of what had landed by ``since``."""
    s = _panel_survey(spark, folder)
    before = s.as_of(since)
    return changes.release_diff(before.panel_plan(), s.as_of("9999-12-31 00:00:00", before).panel_plan())


def join_groups(spark: SparkSession, folder: str, prefix_a: str = DEFAULT_PREFIX,
                prefix_b: str = DEFAULT_OTHER_PREFIX, repeated: str | None = None) -> DataFrame:
    """Two groups' panels side by side per area and year, in long form. Keys that a panel holds several times
    are left out and written to the table ``repeated``."""
    plan = _plan(_panel_survey(spark, folder, [prefix_a, prefix_b]))
    keys = analysis.repeated_keys(plan.panel_rows())
    keys.write.mode("overwrite").parquet(repeated or scratch_folder(spark, "repeated-keys"))
    return analysis.join_groups(plan.long(), plan.anchor_measures(), prefix_a, prefix_b)


def cross_group_correlation(spark: SparkSession, folder: str, prefix_a: str = DEFAULT_PREFIX,
                            prefix_b: str = DEFAULT_OTHER_PREFIX) -> DataFrame:
    """Pearson correlation of every measure of one group with every measure of another, per year."""
    plan = _plan(_panel_survey(spark, folder, [prefix_a, prefix_b]))
    long = analysis.unique_key_rows(plan.long(), plan.panel_rows())
    return correlation.cross_correlation(long, plan.anchor_measures(), prefix_a, prefix_b)


def _redundancy(plan: panel.PanelPlan):
    long_unique = analysis.unique_key_rows(plan.long(), plan.panel_rows())
    index = materialize(redundancy.measure_index(plan.anchor_measures()))
    return materialize(redundancy.redundant_pairs(long_unique, index)), index


def drop_redundant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Panel measures repeating an earlier measure (within or across groups), with the one kept."""
    pairs, index = _redundancy(_plan(_panel_survey(spark, folder)))
    return redundancy.drop_redundant(pairs, index)


def redundant_variable_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of panel measures connected by redundancy, named by their smallest member."""
    pairs, index = _redundancy(_plan(_panel_survey(spark, folder)))
    return redundancy.redundancy_classes(pairs, index)


def label_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel measure with its description from the code dictionary."""
    s = _panel_survey(spark, folder)
    return analysis.labels_for_panels(_plan(s).anchor_measures(), s.labels())


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many measure codes seen in replies have a description, per group."""
    s = _panel_survey(spark, folder)
    headers = s.accepted.select("prefix", "group_code").distinct().join(s.schema, "prefix", "left")
    return analysis.dictionary_coverage(headers, s.labels())


def dictionary_type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Documented value type of each code against the type inferred from the data."""
    s = _panel_survey(spark, folder)
    return analysis.dictionary_type_check(s.types, s.labels())


def area_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose name changes from one reported year to the next."""
    return analysis.area_name_changes(Survey(spark, folder).rows)


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cells a corrected reply changed compared with the usable reply it replaced."""
    s = _panel_survey(spark, folder)
    return landing.correction_cells(s.replies, s.status, s.accepted)


# ---- collection planning -------------------------------------------------------------------

def backfill_requests(spark: SparkSession, folder: str, last_year: int = 2024) -> DataFrame:
    """Every enabled group for every year from the first survey year through ``last_year``."""
    return collect_plan.backfill_requests(Survey(spark, folder).groups(), last_year)


def missing_snapshot_requests(spark: SparkSession, folder: str, last_year: int = 2025) -> DataFrame:
    """Group-years up to ``last_year`` that still have no staged snapshot, with the reason."""
    s = _panel_survey(spark, folder)
    return collect_plan.missing_requests(s.groups(), s.status, s.accepted, last_year)


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Staged snapshots found in a storage listing, with each prefix's years."""
    return snapshot_catalog_from_listing(Survey(spark, folder).listing())


# ---- sinks and publishing ----------------------------------------------------------------------

def raw_json_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land every accepted body as a JSON document per request, by prefix and year; list them."""
    root = root or scratch_folder(spark, "raw-json")
    return publish_plan.landing_report(spark, Survey(spark, folder), root)


def _staged(spark: SparkSession, folder: str, root: str | None) -> tuple[str, list[str]]:
    s = _panel_survey(spark, folder)
    root = root or scratch_folder(spark, "staged")
    writers.stage_snapshots(s.decoded, s.types, root)
    prefixes = sorted({r.prefix for r in s.accepted.select("prefix").distinct().collect()})
    return root, prefixes


def parquet_snapshot_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage every typed snapshot as Parquet, one root per prefix and a folder per year; read back
    each variable's stored type and counts."""
    root, prefixes = _staged(spark, folder, root)
    return publish_plan.staged_report(spark, root, prefixes)[0]


def parquet_snapshot_scan(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read staged snapshots back, year from the path; rows and columns per snapshot."""
    root, prefixes = _staged(spark, folder, root)
    return publish_plan.staged_report(spark, root, prefixes)[1]


def _published(spark: SparkSession, folder: str, root: str | None):
    s = _panel_survey(spark, folder)
    plan = _plan(s)
    measures = publish_plan.panel_measures(plan)
    root = root or scratch_folder(spark, "panels")
    publish_plan.publish(spark, plan.panel_rows(), measures, root, plan.layouts)
    return root, measures, plan


def parquet_panel_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each wide panel as Parquet by year; rows, columns and value sums read back."""
    root, measures, _ = _published(spark, folder, root)
    return publish_plan.panel_parquet_report(spark, root, measures)


def csv_panel_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each panel as CSV with a header row; header, data lines and an exact round-trip check."""
    root, measures, _ = _published(spark, folder, root)
    return publish_plan.panel_csv_report(spark, root, measures)


def publish_panels(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every panel as Parquet, then CSV from that Parquet; compare both per prefix."""
    root, measures, _ = _published(spark, folder, root)
    return publish_plan.publish_report(spark, root, measures, sorted(measures))


def panel_wide_export(spark: SparkSession, folder: str, prefixes: list[str] | None = None) -> DataFrame:
    """Every published panel (or only those of ``prefixes``) in its wide form: prefix, a double column
    per anchor measure of any of them, keys, year. Measures that a panel lacks are null in its rows."""
    plan = _plan(_panel_survey(spark, folder, prefixes))
    return writers.wide_values_of_all(plan.packed("left"), publish_plan.panel_measures(plan), ["GEO_ID", "NAME", "state", "county"])


RELEASE_TIMES = tuple(f"{day} 00:00:00" for day in ("2024-06-01", "2025-02-01", "2025-08-01", "2026-02-01"))


def publish_panel_versions(spark: SparkSession, folder: str, times: tuple[str, ...] = RELEASE_TIMES,
                           root: str | None = None) -> DataFrame:
    """Publish one release of all panels per time, from what had landed by then, into one store; then read
    every release back."""
    s = _panel_survey(spark, folder)
    root = root or scratch_folder(spark, "releases")
    view = None
    for number, time in enumerate(sorted(times), 1):
        view = s.as_of(time, view)
        releases.publish_release(spark, view.panel_plan(), root, number)
    return releases.release_report(spark, root)


def publish_survey_mart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish areas, measures and facts of all groups together; return the facts with names and labels."""
    s = _panel_survey(spark, folder)
    plan = _plan(s)
    redundant = redundancy.drop_redundant(*_redundancy(plan))
    return mart.publish_mart(spark, plan, s.labels(), redundant, root or scratch_folder(spark, "mart"))


def backfill_and_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """First full run: land, stage, build and publish everything; summarise the published panels."""
    root = root or scratch_folder(spark, "backfill")
    measures = publish_plan.full_run(spark, _panel_survey(spark, folder), root)
    return publish_plan.panel_summary(spark, f"{root}/panels", measures)


def transform_and_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Transformer run: build every prefix's panel, publish it, and report its years and shape."""
    _, _, plan = _published(spark, folder, root)
    return publish_plan.logged(publish_plan.transform_report(plan))


def yearly_refresh(spark: SparkSession, folder: str, cutoff: str = "2025-12-15 00:00:00",
                   root: str | None = None) -> DataFrame:
    """Publish from replies requested before ``cutoff``, then fold in the newer run, writing only changed
    years again (whole prefixes when their anchor measures moved). Summary of the final panels."""
    s = _panel_survey(spark, folder)
    before = s.as_of(cutoff, by="requested_at")
    return releases.refresh(spark, before, s.as_of("9999-12-31 00:00:00", before), root or scratch_folder(spark, "refresh"))
