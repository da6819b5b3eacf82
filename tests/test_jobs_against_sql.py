"""Jobs against SQL over the decoded cells and the long panels, which have their own tests.

All jobs here share one decoded survey: the smallest landing tables and a few replies with repeated and renamed
areas.
"""

import duckdb
import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from builders import body, replies_df, reply
from compare import rows_of
from panelkit import jobs
from panelkit.functions.numbers import to_number
from panelkit.sources.tables import read_replies
from panelkit.survey import Survey

# Made up for the test.
HEADER = ["GEO_ID", "NAME", "M_1", "state", "county", "year"]
EXTRA = [
    reply(-1, 2010, body(HEADER, ["g1", "Old", "1", "01", "001", "x"], ["g1", "Old", "1", "01", "001", "x"], ["g2", "B", "2", "01", "002", None])),
    reply(-2, 2011, body(HEADER, ["g1", "New", "1", "01", "001", "x"], ["g1", "New", "3", "01", "001", "x"], [None, "B", "2", "01", "002", None])),
]

KEYS = "('GEO_ID', 'NAME', 'state', 'county')"
HP02 = "FROM panel WHERE prefix = 'pnl5_profile_HP02' AND variable = 'HP02_0001E'"
# Panel cells of areas with exactly one row in a year.
CLEAR = """clear AS (SELECT * FROM panel SEMI JOIN (
  SELECT prefix, GEO_ID, year FROM panel WHERE GEO_ID IS NOT NULL GROUP BY ALL
  HAVING count(DISTINCT (response_id, row_no)) = 1) USING (prefix, GEO_ID, year))"""
KEPT_ROWS = f"kept AS (SELECT * FROM cells SEMI JOIN (SELECT response_id, row_no FROM cells WHERE variable NOT IN {KEYS} AND raw IS NOT NULL) USING (response_id, row_no))"

SQL = {
    "state_year_totals": f"SELECT state, year, count(*) n_rows, count(value) n_reported, sum(value) total {HP02} GROUP BY state, year",
    "state_rollup": f"""SELECT 'state_year' AS level, state, year, count(value) n_reported, sum(value) total {HP02} AND state IS NOT NULL GROUP BY state, year
        UNION ALL SELECT 'year', NULL, year, count(value), sum(value) {HP02} GROUP BY year
        UNION ALL SELECT 'all', NULL, NULL, count(value), sum(value) {HP02}""",
    "top_areas_by_measure": f"""SELECT state, year, row_number() OVER (PARTITION BY state, year ORDER BY value DESC, GEO_ID, NAME) AS rank, GEO_ID, NAME, value
        {HP02} AND value IS NOT NULL AND state IS NOT NULL QUALIFY rank <= 10""",
    "measure_summary_stats": """SELECT prefix, year, variable, count(value) n, count(*) - count(value) n_null, min(value) min_value,
        max(value) max_value, avg(value) mean_value, stddev_samp(value) stddev FROM panel GROUP BY ALL""",
    "balanced_panel_areas": """WITH r AS (SELECT DISTINCT prefix, GEO_ID, year, response_id, row_no FROM panel),
        y AS (SELECT prefix, count(DISTINCT year) n_years FROM r GROUP BY prefix)
        SELECT prefix, GEO_ID, n_years, count(*) n_rows FROM r JOIN y USING (prefix) WHERE GEO_ID IS NOT NULL GROUP BY ALL HAVING count(DISTINCT year) = n_years""",
    "column_profile": """SELECT prefix, year, variable, count(*) n_cells, count(raw) n_non_null, count(*) FILTER (number IS NOT NULL) n_number,
        count(DISTINCT raw) n_distinct, max(number) max_value FROM cells GROUP BY ALL""",
    "row_completeness": f"""SELECT prefix, year, response_id, row_no, min(raw) FILTER (variable = 'GEO_ID') GEO_ID,
        count(*) FILTER (variable NOT IN {KEYS}) n_measures, count(raw) FILTER (variable NOT IN {KEYS}) n_non_null FROM cells GROUP BY prefix, year, response_id, row_no""",
    "duplicate_area_rows": """WITH r AS (SELECT prefix, year, response_id, row_no, min(raw) FILTER (variable = 'GEO_ID') GEO_ID,
          list((variable, raw) ORDER BY variable)::VARCHAR AS content FROM cells GROUP BY prefix, year, response_id, row_no)
        SELECT prefix, year, GEO_ID, count(*) n_rows, count(DISTINCT content) n_distinct FROM r WHERE GEO_ID IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
    "drop_null_columns": f"SELECT prefix, year, variable, count(raw) > 0 OR variable IN {KEYS} AS kept FROM cells GROUP BY prefix, year, variable",
    "drop_constant_columns": f"""WITH {KEPT_ROWS} SELECT prefix, year, variable, count(*) FILTER (raw IS NULL) AS n_null, count(DISTINCT raw) n_distinct,
        NOT (count(raw) = 0 OR (count(*) = count(raw) AND count(DISTINCT raw) = 1)) AS kept FROM kept WHERE variable NOT IN {KEYS} GROUP BY ALL""",
    "tag_period": f"""WITH {KEPT_ROWS} SELECT prefix, response_id, row_no, year, min(raw) FILTER (variable = 'year') header_year FROM kept GROUP BY ALL""",
    "clean_anchor_snapshot": f"""WITH {KEPT_ROWS}, d AS (SELECT prefix, year, variable FROM cells WHERE variable NOT IN {KEYS} GROUP BY ALL
          HAVING count(raw) > 0 AND count(raw) = count(*) FILTER (number IS NOT NULL)),
        g AS (SELECT response_id, row_no, raw AS GEO_ID FROM cells WHERE variable = 'GEO_ID')
        SELECT prefix, year, response_id, row_no, GEO_ID, variable, number AS value FROM kept SEMI JOIN d USING (prefix, year, variable) JOIN g USING (response_id, row_no)
        WHERE number IS NOT NULL""",
    "year_over_year_change": f"""WITH {CLEAR}, s AS (SELECT *, lag(year) OVER w AS prev_year, value - lag(value) OVER w AS change FROM clear WHERE value IS NOT NULL
          WINDOW w AS (PARTITION BY prefix, GEO_ID, variable ORDER BY year))
        SELECT prefix, GEO_ID, variable, year, prev_year, value, change, change / (year - prev_year) AS rate FROM s WHERE prev_year IS NOT NULL""",
    "multi_year_trend": f"""WITH {CLEAR} SELECT prefix, GEO_ID, variable, count(*) n_years, min(year) first_year, max(year) last_year, avg(value) mean_value,
        regr_slope(value, year) slope FROM clear WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""",
    "complete_series": f"""WITH g AS (SELECT prefix, year, raw AS GEO_ID, any_value(response_id) AS response_id, any_value(row_no) AS row_no FROM cells
          WHERE variable = 'GEO_ID' AND raw IS NOT NULL GROUP BY prefix, year, raw HAVING count(*) = 1),
        p AS (SELECT prefix, GEO_ID, variable, year, number FROM cells JOIN g USING (prefix, year, response_id, row_no) WHERE variable NOT IN {KEYS} AND isfinite(number)),
        b AS (SELECT prefix, GEO_ID, variable, min(year) AS low, max(year) AS high FROM p GROUP BY ALL),
        y AS (SELECT prefix, GEO_ID, variable, unnest(range(low, high + 1)) AS year FROM b),
        s AS (SELECT *, CASE WHEN number IS NOT NULL THEN year END AS known FROM y LEFT JOIN p USING (prefix, GEO_ID, variable, year)),
        n AS (SELECT *, last_value(number IGNORE NULLS) OVER past AS v0, last_value(known IGNORE NULLS) OVER past AS y0,
            first_value(number IGNORE NULLS) OVER future AS v1, first_value(known IGNORE NULLS) OVER future AS y1 FROM s
          WINDOW past AS (PARTITION BY prefix, GEO_ID, variable ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
            future AS (PARTITION BY prefix, GEO_ID, variable ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
        SELECT prefix, GEO_ID, variable, year, coalesce(number, v0 + (v1 - v0) * (year - y0) / (y1 - y0)) AS value, number IS NULL AS filled FROM n""",
    "significant_changes": f"""WITH {CLEAR}, e AS (SELECT a.prefix, a.GEO_ID, a.variable, a.year, a.value, b.value AS margin FROM clear a JOIN clear b
          ON a.prefix = b.prefix AND a.GEO_ID = b.GEO_ID AND a.year = b.year AND a.variable LIKE '%E' AND b.variable = a.variable[:-2] || 'M'
          WHERE isfinite(a.value) AND isfinite(b.value))
        SELECT n.prefix, n.GEO_ID, n.variable, n.year, n.value, o.value AS prev_value, n.value - o.value AS change, sqrt(n.margin ** 2 + o.margin ** 2) AS change_margin,
          abs(n.value - o.value) > sqrt(n.margin ** 2 + o.margin ** 2) * (1 + 1e-9) AS significant
        FROM e n JOIN e o ON n.prefix = o.prefix AND n.GEO_ID = o.GEO_ID AND n.variable = o.variable AND n.year = o.year + 5""",
    "area_name_changes": """WITH r AS (SELECT year, response_id, row_no, min(raw) FILTER (variable = 'GEO_ID') GEO_ID, min(raw) FILTER (variable = 'NAME') AS name FROM cells GROUP BY ALL),
        n AS (SELECT GEO_ID, year, min(name) AS new_name FROM r WHERE GEO_ID IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
        SELECT GEO_ID, year, lag(year) OVER w AS prev_year, lag(new_name) OVER w AS old_name, new_name FROM n WINDOW w AS (PARTITION BY GEO_ID ORDER BY year) QUALIFY old_name <> new_name""",
    "source_pushdown": f"""SELECT prefix, year, response_id, row_no, variable, raw FROM cells SEMI JOIN
        (SELECT response_id, row_no FROM cells WHERE variable = 'state' AND raw IN ('27', '10')) USING (response_id, row_no) WHERE variable IN {KEYS} OR variable IN ('HP02_0001E', 'HP02_0002E')""",
    "dictionary_type_check": f"""WITH t AS (SELECT prefix, year, variable, variable NOT IN {KEYS} AND count(raw) > 0 AND count(raw) = count(number) AS is_double FROM cells GROUP BY prefix, year, variable),
        p AS (SELECT variable, count(*) n_years, count(*) FILTER (is_double) n_double FROM t GROUP BY ALL)
        SELECT variable, value_type AS documented, n_years, n_double, (value_type IN ('int', 'float') AND n_double = n_years) OR (value_type = 'string' AND n_double = 0) AS agrees
        FROM p JOIN variable_labels USING (variable)""",
    "label_variables": """SELECT DISTINCT prefix, p.variable, coalesce(label, p.variable) AS label, label IS NOT NULL AS labeled FROM panel p LEFT JOIN variable_labels USING (variable)""",
}


@pytest.fixture(scope="module")
def shared(spark, data_dir):
    """One survey for all jobs, and its cells and panels as tables for SQL."""
    folder = f"{data_dir}/sf0.001"
    replies = read_replies(spark, folder)
    survey = Survey(spark, folder, replies.unionByName(replies_df(spark, EXTRA).select(replies.columns)), materialized=True)
    held, decided = jobs._panel_survey, survey.panel_plan()
    jobs._panel_survey, survey.panel_plan = (lambda *_: survey), (lambda: decided)
    plain, jobs.Survey = jobs.Survey, lambda *_: survey
    con = duckdb.connect()
    con.register("cell_frame", survey.cells.withColumn("number", to_number(F.col("raw"))).toPandas())
    con.register("panel_frame", decided.long().toPandas())
    # Missing numbers are nulls, not NaN.
    con.sql("CREATE TABLE cells AS SELECT * REPLACE (CASE WHEN isnan(number) THEN NULL ELSE number END AS number) FROM cell_frame")
    con.sql("CREATE TABLE panel AS SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM panel_frame")
    con.sql(f"CREATE VIEW variable_labels AS SELECT * FROM '{folder}/variable_labels.parquet'")
    yield folder, con
    jobs._panel_survey, jobs.Survey = held, plain


@pytest.mark.parametrize("name", SQL)
def test_job_equals_sql(spark, shared, name):
    folder, con = shared
    want = con.sql(SQL[name]).df()
    found = getattr(jobs, name)(spark, folder)
    if name == "clean_anchor_snapshot":
        found = found.where("value is not null")
    columns = found.columns
    assert sorted(want.columns) == sorted(columns)
    assert len(want) and rows_of(found.toPandas(), columns) == rows_of(want, columns)


def test_losses_add_up_to_all_values(spark, shared):
    folder, con = shared
    fates = jobs.audit_panel_losses(spark, folder).toPandas()
    con.register("fates", fates)
    totals = con.sql(f"""SELECT count(*) FROM (SELECT prefix, year, variable, sum(n_cells) n FROM fates GROUP BY ALL) f
        FULL JOIN (SELECT prefix, year, variable, count(raw) n FROM cells WHERE variable NOT IN {KEYS} GROUP BY ALL HAVING n > 0) c
        USING (prefix, year, variable) WHERE f.n IS DISTINCT FROM c.n""").fetchall()
    published = con.sql("""SELECT count(*) FROM (SELECT prefix, year, variable, n_cells n FROM fates WHERE fate = 'published') f
        FULL JOIN (SELECT prefix, year, variable, count(value) n FROM panel GROUP BY ALL HAVING n > 0) p
        USING (prefix, year, variable) WHERE f.n IS DISTINCT FROM p.n""").fetchall()
    assert totals == published == [(0,)]
    assert set(fates.fate) == {"published", "not_retained", "not_number", "year_rejected"}


def test_forecasts_beat_the_previous_value(spark, shared):
    folder, con = shared
    con.register("forecasts", jobs.forecast_next_year(spark, folder).toPandas())
    ((n, own, previous),) = con.sql(f"""WITH {CLEAR}, s AS (SELECT prefix, GEO_ID, variable, list(value ORDER BY year) v FROM clear WHERE isfinite(value) GROUP BY ALL HAVING count(*) >= 4),
        e AS (SELECT backtest, actual, v[-2] AS last FROM forecasts JOIN s USING (prefix, GEO_ID, variable) WHERE actual = v[-1] AND isfinite(forecast))
        SELECT count(*), avg(coalesce(abs(backtest - actual) / nullif(abs(backtest) + abs(actual), 0), 0)), avg(coalesce(abs(last - actual) / nullif(abs(last) + abs(actual), 0), 0)) FROM e""").fetchall()
    assert n == con.sql(f"WITH {CLEAR} SELECT count(*) FROM (SELECT 1 FROM clear WHERE isfinite(value) GROUP BY prefix, GEO_ID, variable HAVING count(*) >= 4)").fetchall()[0][0]
    assert own < 0.95 * previous


def test_mart_holds_every_clear_value_once(spark, shared, tmp_path):
    folder, con = shared
    facts = jobs.publish_survey_mart(spark, folder, str(tmp_path)).toPandas()
    con.register("facts", facts)
    con.register("redundant", jobs.drop_redundant_columns(spark, folder).toPandas())
    con.register("labels", jobs.label_variables(spark, folder).toPandas())
    want = con.sql(f"""WITH {CLEAR}, n AS (SELECT GEO_ID, arg_max(name, year) area_name FROM (SELECT GEO_ID, year, min(NAME) AS name FROM panel WHERE NAME IS NOT NULL GROUP BY ALL) GROUP BY ALL)
        SELECT GEO_ID, year, prefix, variable, value, area_name, label FROM clear ANTI JOIN redundant USING (prefix, variable)
        LEFT JOIN n USING (GEO_ID) JOIN labels USING (prefix, variable) WHERE value IS NOT NULL""").df()
    assert len(facts) and rows_of(facts, list(facts.columns)) == rows_of(want, list(facts.columns))
    assert spark.read.parquet(f"{tmp_path}/measures").where("kept_variable is not null").count() > 0


def test_nearest_areas_equal_all_distances(spark, monkeypatch):
    from panelkit.operators import peers

    monkeypatch.setattr(peers, "BLOCK_AREAS", 12)
    rng = np.random.default_rng(2)
    # Whole numbers give many ties; g0 and g1 are equal, feature f5 never varies.
    table = pd.DataFrame(rng.integers(0, 3, (40, 6)).astype(float), index=[f"g{i}" for i in range(40)], columns=[f"f{i}" for i in range(6)])
    table = table.mask(rng.random(table.shape) < 0.2)
    table["f5"], table.loc["g1"] = 7.0, table.loc["g0"]
    values = table.stack().rename_axis(["GEO_ID", "name"]).rename("value").reset_index().dropna()
    found = peers.nearest_areas(spark.createDataFrame(values), 4).collect()
    scores = ((table - table.mean()) / table.std(ddof=0).replace(0, np.inf)).fillna(0)
    want = {}
    for area, row in scores.iterrows():
        distance = np.sqrt(((scores - row) ** 2).sum(axis=1)).round(4).drop(area)
        for rank, (d, other) in enumerate(sorted(zip(distance, distance.index))[:4], 1):
            want[area, rank] = (other, d)
    assert {(r.GEO_ID, r.rank): (r.neighbor, r.distance) for r in found} == want
