"""Rows meet the decisions about them without being moved, on small made-up replies."""

from builders import body, replies_df, reply
from panelkit.operators import profile
from panelkit.survey import Survey

KEYS = ["GEO_ID", "NAME", "state", "county"]
REPLIES = [
    reply(1, 2010, body([*KEYS, "A", "B"], ["g1", "n", "01", "1", "1", "x"], ["g2", "n", "01", "2", None, "5"])),
    reply(2, 2010, body([*KEYS, "B", "A", "B"], ["g3", "n", "01", "3", "7", "2"]), geo_for="county:000002"),
    reply(3, 2011, body([*KEYS, "A"], ["g1", "n", "01", "1", "4"])),
]


def _plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_rows_are_not_shuffled(spark):
    plan = Survey(spark, "", replies_df(spark, REPLIES), materialized=True).panel_plan()
    for rows in (plan.panel_rows(), plan.packed(), plan.long()):
        assert "Exchange hashpartitioning" not in _plan_of(rows)


def test_types_from_replies_equal_those_from_cells(spark):
    survey = Survey(spark, "", replies_df(spark, REPLIES), materialized=True)
    want = profile.infer_types(survey.cells)
    assert sorted(profile.reply_types(survey.decoded).collect()) == sorted(want.collect())
