"""The keyed landing table: later usable replies replace earlier ones; reruns change nothing."""

import tempfile

from builders import body, replies_df, reply
from panelkit.operators import landing
from panelkit.sources.tables import REQUEST_KEY

COLUMNS = [*REQUEST_KEY, "response_id", "requested_at", "landed_at", "n_rows", "n_header", "prefix"]
KEY = [*REQUEST_KEY, "prefix"]
HDR = ["GEO_ID", "NAME", "M_1", "state", "county"]


def accepted(spark, rows):
    return landing.accepted_replies(landing.reply_status(replies_df(spark, rows))).select(*COLUMNS)


def table_rows(spark, table):
    return sorted((r.geo_for, r.response_id) for r in spark.read.parquet(table).collect())


def test_upsert_replaces_only_with_later_usable_replies(spark):
    table = tempfile.mkdtemp(prefix="panelkit-landing-") + "/latest"
    first = [reply(1, 2020, body(HDR, ["g", "n", "1", "01", "1"]), minutes=0),
             reply(2, 2020, body(HDR, ["g", "n", "2", "01", "2"]), geo_for="county:2", minutes=0)]
    landing.upsert_keyed(accepted(spark, first), table, KEY, COLUMNS)
    assert table_rows(spark, table) == [("county:000001", 1), ("county:2", 2)]
    landing.upsert_keyed(accepted(spark, first), table, KEY, COLUMNS)
    assert table_rows(spark, table) == [("county:000001", 1), ("county:2", 2)]
    later = [reply(3, 2020, body(HDR, ["g", "n", "9", "01", "1"]), minutes=30),
             reply(4, 2020, body(HDR, ["g", "n", "8", "01", "2"]), geo_for="county:2", minutes=-30),
             reply(5, 2020, None, status=500, geo_for="county:2", minutes=60)]
    landing.upsert_keyed(accepted(spark, later), table, KEY, COLUMNS)
    assert table_rows(spark, table) == [("county:000001", 3), ("county:2", 2)]
