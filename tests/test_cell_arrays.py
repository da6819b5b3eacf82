"""Batches of cells follow the number grammar that single cells follow. All values are made up."""

import pyarrow as pa
from pyspark.sql import functions as F

from builders import body, replies_df, reply
from panelkit.functions import cell_arrays
from panelkit.functions.numbers import to_number
from panelkit.operators import profile
from panelkit.survey import Survey

KEYS = ["GEO_ID", "NAME", "state", "county"]
TEXTS = [
    "7", " 7\t", "+5", "-5", "5.", ".5", "-.5e3", "1e3", "1E+2", "007", "0.1", "123456789012345678901234567890", "-0", "1e999",
    "-1e999", "1e-999", "4.9e-324", "2.2250738585072011e-308", "", " ", "+", ".", "1,000", "250,000+", "1_000", "1d", "NaN", "inf", "7\n", "\n7", "٣", "+-5", None,
]


def test_numbers_equal_those_of_single_cells(spark):
    want = [r.v for r in spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string").orderBy("i").select(to_number(F.col("t")).alias("v")).collect()]
    for texts, numbers in [(TEXTS, want), ([t for t in TEXTS if "999" not in (t or "")], [v for t, v in zip(TEXTS, want) if "999" not in (t or "")])]:
        assert list(map(repr, cell_arrays.numbers(pa.array(texts, pa.string())).to_pylist())) == list(map(repr, numbers))


def test_ragged_rows_and_repeated_names(spark):
    replies = replies_df(spark, [
        reply(1, 2010, body([*KEYS, "A", "B", "A"], ["g1", "n", "01", "1", "1", "x"], ["g2", "n", "01", "2", None, "5", "6", "7"])),
        reply(2, 2010, body([*KEYS, "C", "A"], ["g3"], ["g4", "n", "01", "4", "3", "2"]), geo_for="county:000002"),
    ])
    survey = Survey(spark, "", replies, materialized=True)
    assert sorted(profile.reply_types(survey.decoded).collect()) == sorted(profile.infer_types(survey.cells).collect())
    packed = {r.GEO_ID: r["values"] for r in survey.panel_plan().packed().collect()}
    assert packed == {"g1": [None, None], "g2": [6.0, None], "g4": [2.0, 3.0]}


def test_json_is_parsed_once_per_reply_and_header_work_once_per_header(spark):
    survey = Survey(spark, "", replies_df(spark, [reply(1, 2010, body([*KEYS, "A"], ["g1", "n", "01", "1", "1"]))]), materialized=True)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (survey.status, survey.decoded, survey.panel_plan().packed())]
    assert not any("from_json" in plan or "array_distinct" in plan for plan in plans)


def test_values_are_counted_per_year_in_stretches_of_rows():
    # Made-up batches: years come back after others, and one column holds nothing.
    def batch(a, b, years):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.float64()), pa.array(b, pa.string()), pa.array(years, pa.int32())], ["a", "b", "year"])

    batches = [batch([1.0, None, 2.0, 3.0], [None] * 4, [2020, 2020, 2021, 2020]), batch([None, 4.0], ["", None], [2021, 2021]), batch([], [], [])]
    (found,) = cell_arrays.count_filled(batches)
    assert sorted(found.to_pylist(), key=lambda r: r["year"]) == [
        {"year": 2020, "n_rows": 3, "filled": [2, 0]}, {"year": 2021, "n_rows": 3, "filled": [2, 1]}]
    assert list(cell_arrays.count_filled([])) == []
