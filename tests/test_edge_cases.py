"""Exact small cases for the decoding, cleaning and panel rules."""

import json

from pyspark.sql import functions as F

from builders import body, replies_df, reply
from panelkit.functions.numbers import is_number, to_number
from panelkit.operators import clean, landing, panel, profile
from panelkit.survey import Survey

KEYS = ["GEO_ID", "NAME", "state", "county"]


def survey_of(spark, rows):
    return Survey(spark, "", replies=replies_df(spark, rows))


def test_number_grammar(spark):
    numbers = [" 7 ", "1e3", "-5", "+2.", ".5", "1E-2"]
    texts = ["", "1,000", "250,000+", "1_000", "1d", "NaN", "inf", "-", "(X)", "*****", None]
    df = spark.createDataFrame([(v,) for v in numbers + texts], "raw string")
    got = {r.raw: (r.n, r.v) for r in df.select("raw", is_number(F.col("raw")).alias("n"), to_number(F.col("raw")).alias("v")).collect()}
    assert [got[v] for v in numbers] == [(True, 7.0), (True, 1000.0), (True, -5.0), (True, 2.0), (True, 0.5), (True, 0.01)]
    assert all(got[v] == (False, None) for v in texts)


def test_reply_outcomes_and_reasons(spark):
    hdr = ["GEO_ID", "NAME", "M_1", "state", "county"]
    rows = [
        reply(1, 2020, body(hdr, ["g1", "n", "1", "01", "000001"])),
        reply(2, 2020, body(hdr), geo_for="county:2"),
        reply(3, 2020, None, geo_for="county:3"),
        reply(4, 2020, '[["GEO_ID"], ["x"]', geo_for="county:4"),
        reply(5, 2020, '{"error": "x"}', geo_for="county:5"),
        reply(6, 2020, '[["GEO_ID", 1], ["x", "y"]]', geo_for="county:6"),
        reply(7, 2020, '[["GEO_ID"], "x"]', geo_for="county:7"),
        reply(8, 2020, None, status=404, geo_for="county:8"),
        reply(9, 2020, "oops", status=500, geo_for="county:9"),
        reply(10, 2020, None, status=None, geo_for="county:10"),
        reply(10, 2020, None, status=None, geo_for="county:10"),
    ]
    status = landing.reply_status(replies_df(spark, rows))
    got = {r.response_id: (r.outcome, r.reason) for r in status.collect()}
    assert got == {
        1: ("ok", None), 2: ("empty", "header_only"), 3: ("malformed", "null_body"), 4: ("malformed", "not_json"),
        5: ("malformed", "not_array"), 6: ("malformed", "bad_element"), 7: ("malformed", "bad_element"),
        8: ("missing", None), 9: ("failed", None), 10: ("failed", None),
    }


def test_accepted_reply_is_latest_usable_with_ties_to_larger_id(spark):
    hdr = ["GEO_ID", "NAME", "M_1", "state", "county"]
    rows = [
        reply(1, 2020, body(hdr, ["g", "n", "1", "01", "1"]), minutes=0),
        reply(2, 2020, body(hdr, ["g", "n", "2", "01", "1"]), minutes=5),
        reply(3, 2020, body(hdr, ["g", "n", "3", "01", "1"]), minutes=5),
        reply(4, 2020, None, status=500, minutes=9),
        reply(3, 2020, body(hdr, ["g", "n", "3", "01", "1"]), minutes=5),
    ]
    accepted = survey_of(spark, rows).accepted.collect()
    assert [(r.response_id, r.n_rows, r.n_header) for r in accepted] == [(3, 1, 5)]


def test_decode_repeated_header_ragged_rows_and_json_values(spark):
    hdr = ["GEO_ID", "NAME", "M_1", "M_2", "M_1", "state", "county"]
    rows = [reply(1, 2020, json.dumps([
        hdr,
        ["g1", "n1", "a", "b", "c", "01", "000001", "extra"],
        ["g2", "n2", None, 5],
        ["g3", "n3", {"k": 1}, "x", "y", "01", "000003"],
    ]))]
    cells = {(r.row_no, r.variable): (r.col_no, r.raw) for r in survey_of(spark, rows).cells.collect()}
    assert cells[(1, "M_1")] == (3, "c")
    assert cells[(1, "county")] == (7, "000001")
    assert cells[(2, "M_2")] == (4, "5")
    assert cells[(2, "state")] == (6, None)
    assert cells[(3, "M_1")] == (3, "y")
    assert len([k for k in cells if k[0] == 1]) == 6


def test_empty_rows_keep_text_and_blank_values(spark):
    hdr = ["GEO_ID", "NAME", "M_1E", "M_1EA", "state", "county"]
    rows = [reply(1, 2020, body(
        hdr,
        ["g1", "n1", None, None, "01", "1"],
        ["g2", "n2", None, "(X)", "01", "2"],
        ["g3", "n3", " ", None, "01", "3"],
        ["g4", "n4", "5", None, "01", "4"],
    )), reply(2, 2021, body(KEYS, ["g9", "n9", "01", "9"]), geo_for="county:9")]
    kept = clean.drop_empty_rows(survey_of(spark, rows).rows).collect()
    assert sorted((r.GEO_ID, r.n_values) for r in kept) == [("g2", 1), ("g3", 1), ("g4", 1)]


def test_type_inference_all_rows_and_first_row(spark):
    hdr = ["GEO_ID", "NAME", "A", "B", "C", "state", "county"]
    rows = [reply(1, 2020, body(
        hdr,
        ["g1", "n1", None, "1", None, "06", "1"],
        ["g2", "n2", "1", "x", None, "06", "2"],
    ))]
    s = survey_of(spark, rows)
    types = {r.variable: r.inferred_type for r in profile.infer_types(s.cells).collect()}
    assert types == {"GEO_ID": "string", "NAME": "string", "A": "double", "B": "string", "C": "string",
                     "state": "string", "county": "string"}
    first = {r.variable: r.inferred_type for r in profile.infer_types_first_row(s.rows, s.schema, s.accepted).collect()}
    assert (first["A"], first["B"], first["C"]) == ("string", "double", "string")


def test_numeric_column_rules_disagree_as_documented(spark):
    hdr = ["GEO_ID", "NAME", "COUNT", "SPARSE", "MIXED", "TEXT", "EMPTY", "state", "county"]
    data = [
        ["g1", "n1", "1", "10", "1", "a", None, "01", "1"],
        ["g2", "n2", "2", None, "n/a", "b", None, "01", "2"],
        ["g3", "n3", "3", "30", "3", "c", None, "01", "3"],
    ]
    s = survey_of(spark, [reply(1, 2020, body(hdr, *data))])
    retained = clean.keep_numeric_by_type(profile.infer_types(s.cells), s.schema)
    assert [r.variable for r in retained.orderBy("position").collect()] == ["COUNT", "SPARSE", *KEYS]
    content = {r.variable: r.kept for r in clean.content_rule(s.rows).collect()}
    assert content == {"COUNT": True, "SPARSE": False, "MIXED": False, "TEXT": False}
    mostly = {r.variable: (r.kept, r.n_nulled) for r in clean.keep_mostly_numeric(s.rows).collect()}
    assert mostly["MIXED"] == (True, 1) and mostly["TEXT"] == (False, 0) and mostly["EMPTY"] == (False, 0)


def test_panel_skips_years_lacking_anchor_columns_and_drops_added_ones(spark):
    base = ["GEO_ID", "NAME", "A", "B", "state", "county"]
    rows = [
        reply(1, 2010, body(base, ["g1", "n1", "1", "2", "01", "1"])),
        reply(2, 2011, body(["GEO_ID", "NAME", "A", "state", "county"], ["g1", "n1", "3", "01", "1"])),
        reply(3, 2012, body(["county", "state", "NEW", "B", "A", "NAME", "GEO_ID"], ["1", "01", "9", "x", "5", "n1", "g1"])),
    ]
    s = survey_of(spark, rows)
    plan = s.panel_plan()
    rejected = [(r.year, list(r.missing), r.n_rows) for r in plan.rejected().collect()]
    assert rejected == [(2011, ["B"], 1)]
    long = sorted((r.year, r.variable, r.value) for r in plan.long().collect())
    assert long == [(2010, "A", 1.0), (2010, "B", 2.0), (2012, "A", 5.0), (2012, "B", None)]
    report = {(r.year, r.variable): (r.n_rows, r.n_null, r.n_nulled) for r in plan.conform_report().collect()}
    assert report == {(2012, "A"): (1, 0, 0), (2012, "B"): (1, 1, 1)}


def test_panel_pads_a_measure_missing_from_one_reply(spark):
    rows = [
        reply(1, 2010, body(["GEO_ID", "NAME", "A", "B", "state", "county"], ["g1", "n1", "1", "2", "01", "1"])),
        reply(2, 2011, body(["GEO_ID", "NAME", "A", "B", "state", "county"], ["g1", "n1", "3", "4", "01", "1"])),
        reply(3, 2011, body(["GEO_ID", "NAME", "A", "state", "county"], ["g2", "n2", "7", "02", "2"]), geo_in="state:02"),
    ]
    s = survey_of(spark, rows)
    plan = s.panel_plan()
    got = sorted((r.GEO_ID, r.year, r.variable, r.value) for r in plan.long().collect())
    assert ("g2", 2011, "B", None) in got and len(got) == 6
