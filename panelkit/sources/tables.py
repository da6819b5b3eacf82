"""Readers for the landing tables: landed API replies, the group configuration, the code
dictionary and storage listings. Each takes the folder that holds ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.names import prefix_of

REQUEST_KEY = ["dataset", "group_code", "year", "geo_in", "geo_for"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def group_code_candidates(prefix: str) -> list[str]:
    """Group codes that could end ``prefix``: every text that follows one of its '_'."""
    parts = prefix.split("_")
    return ["_".join(parts[i:]) for i in range(1, len(parts))]


def read_replies(spark: SparkSession, folder: str, prefixes: list[str] | None = None) -> DataFrame:
    """Landed replies with their snapshot ``prefix``; a reply landed twice appears twice.

    With ``prefixes``, only those snapshots' replies are read: a filter on ``group_code`` (the
    possible endings of each prefix) reaches the Parquet scan, and the exact prefix test follows.
    """
    replies = read_table(spark, folder, "api_responses")
    if prefixes is not None:
        codes = sorted({c for p in prefixes for c in group_code_candidates(p)})
        replies = replies.where(F.col("group_code").isin(codes))
    replies = replies.withColumn("prefix", prefix_of(F.col("dataset"), F.col("group_code")))
    if prefixes is not None:
        replies = replies.where(F.col("prefix").isin(list(prefixes)))
    return replies


def read_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_groups")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "variable_labels")


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "storage_listing")
