"""Header names that a stored table cannot hold as they are survive staging and publishing."""

from builders import body, replies_df, reply
from panelkit.functions.names import original_name, stored_names
from panelkit.survey import Survey

# Made up for the test: names that clash with each other by case, with a key or with the year.
ODD = ["V1", "v1", "year", "YEAR", "geo_id", "", "a.b`c", "x~1", "x"]


def test_names_come_back():
    stored = stored_names(ODD)
    assert len({s.casefold() for s in stored.values()} | {"year"}) == len(ODD) + 1
    assert [original_name(s) for s in stored.values()] == ODD
    assert stored["V1"] == "V1" and stored["x"] == "x"


def _survey(spark):
    header = ["GEO_ID", "NAME", *ODD, "state", "county"]
    values = [str(i + 0.5) for i in range(len(ODD))]
    first = body(header, ["g1", "A", *values, "01", "001"])
    later = body(header[::-1], ["001", "01", *values[::-1], "A", "g1"])
    return Survey(spark, "", replies_df(spark, [reply(1, 2010, first), reply(2, 2011, later)]), materialized=True)
