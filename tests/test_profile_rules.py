"""Column reports on small made-up replies whose headers differ."""

from builders import body, replies_df, reply
from panelkit.operators import profile
from panelkit.survey import Survey

KEYS = ["GEO_ID", "NAME", "state", "county"]


def snapshot(rid, year, measures, geo_in="state:01", group="G1"):
    return reply(rid, year, body([*KEYS, *measures], ["g", "n", "01", "1", *measures]), geo_in=geo_in, group=group)


def test_schema_drift(spark):
    rows = [
        snapshot(1, 2010, ["A", "B"]), snapshot(2, 2010, ["C"], geo_in="state:02"),
        # A stands only in the second reply, so its place can't be compared.
        snapshot(3, 2011, ["B", "C"]), snapshot(4, 2011, ["A"], geo_in="state:02"),
        snapshot(5, 2013, ["C", "B", "D"]),
    ]
    drift = profile.schema_drift(Survey(spark, "", replies_df(spark, rows)).schema)
    found = {r.year: (r.prev_year, r.added, r.removed, r.reordered) for r in drift.collect()}
    assert found == {2011: (2010, [], [], False), 2013: (2011, ["D"], ["A"], True)}


def test_few_distinct_values_are_counted_exactly(spark):
    # Column n holds n distinct values, each three times, and a null.
    cells = [("p", 2020, str(n), f"{n} {i % n}") for n in range(1, 300) for i in range(3 * n)]
    cells += [("p", 2020, str(n), None) for n in range(300)]
    counts = profile.approx_distinct(spark.createDataFrame(cells, "prefix string, year int, variable string, raw string"))
    found = {int(r.variable): (r.exact_non_null, r.approx_distinct) for r in counts.collect()}
    assert all(found[n] == (3 * n, n) for n in range(11))
    assert all(found[n][0] == 3 * n and abs(found[n][1] - n) <= 0.05 * n for n in range(11, 300))
