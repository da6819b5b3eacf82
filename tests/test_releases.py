"""Releases in one store: what each one writes, and what readers see when a release is cut short."""

import pytest

from builders import body, replies_df, reply
from panelkit.survey import Survey

# Made up for the test.
HEADER = ["GEO_ID", "NAME", "M_1", "state", "county"]
P = "ds_one_G1"


def rows(*values):
    return body(HEADER, *([f"g{i}", "Area", v, "01", "001"] for i, v in enumerate(values)))


FIRST = [reply(1, 2010, rows("1", "2")), reply(2, 2011, rows("3", None)), reply(3, 2012, rows("5"))]


def test_as_of_equals_a_survey_of_what_had_landed(spark):
    times = [0, 60, 120, 180]
    replies = [reply(i, 2010, rows(str(i)), minutes=m, landed_minutes=5 * i) for i, m in enumerate(times)]
    everything = Survey(spark, "", replies_df(spark, replies), materialized=True)
    for r in replies:
        landed = [other for other in replies if other[7] < r[7]]
        want = Survey(spark, "", replies_df(spark, landed)).panel_plan().long().collect()
        assert everything.as_of(str(r[7])).panel_plan().long().collect() == want


@pytest.mark.parametrize(("by", "place"), [("landed_at", 7), ("requested_at", 6)])
def test_a_view_built_on_an_earlier_one_equals_a_new_survey(spark, by, place):
    # The reply requested last lands first, and the middle one turns the measure into text.
    replies = [*FIRST, reply(5, 2011, rows("7"), minutes=90), reply(4, 2011, rows("x"), minutes=60, landed_minutes=70)]
    everything = Survey(spark, "", replies_df(spark, replies), materialized=True)
    time = "2024-03-01 10:15:00"
    view = everything.as_of(time, everything.as_of("2024-03-01 09:30:00", by=by), by)
    want = Survey(spark, "", replies_df(spark, [r for r in replies if str(r[place]) < time]), materialized=True)
    assert sorted(view.types.collect()) == sorted(want.types.select(*view.types.columns).collect())
