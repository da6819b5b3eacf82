"""Folding newer replies into stored tables and published panels."""

from builders import body, replies_df, reply
from panelkit import jobs
from panelkit.survey import Survey

HEADER = ["GEO_ID", "NAME", "M_1", "state", "county"]


def row(value):
    return ["g1", "Area", value, "01", "001"]


def test_landing_table_without_a_usable_reply_is_empty(spark, tmp_path):
    replies = replies_df(spark, [reply(1, 2010, None, status=500)]).drop("prefix")
    replies.write.parquet(f"{tmp_path}/api_responses.parquet")
    table = f"{tmp_path}/latest"
    for _ in range(2):
        assert jobs.latest_response_upsert(spark, str(tmp_path), table).count() == 0
