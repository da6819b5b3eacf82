"""Small landed-reply tables built inside tests.

All names, codes and values below are made up for the tests.
"""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from panelkit.functions.names import prefix_of

SCHEMA = (
    "response_id bigint, dataset string, group_code string, year int, geo_in string, geo_for string, "
    "requested_at timestamp, landed_at timestamp, http_status int, body string"
)
T0 = datetime(2024, 3, 1, 9, 0, 0)


def body(header, *rows):
    return json.dumps([header, *rows])


def reply(rid, year, body_text, status=200, group="G1", dataset="ds/one", geo_in="state:01",
          geo_for="county:000001", minutes=0, landed_minutes=None):
    requested = T0 + timedelta(minutes=minutes)
    landed = requested + timedelta(minutes=landed_minutes if landed_minutes is not None else 1)
    return (rid, dataset, group, year, geo_in, geo_for, requested, landed, status, body_text)


def replies_df(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("prefix", prefix_of(F.col("dataset"), F.col("group_code")))
