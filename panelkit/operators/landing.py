"""Landing: classify every landed reply and keep, per request, the latest usable one.

Bodies are parsed once, map-side, to classify each reply; only narrow metadata (never a body)
crosses a shuffle here. Repeated rows of one ``response_id`` are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.payload import failure_reason, once, outcome, parse_payload
from panelkit.operators.decode import cells, data_rows, decoded_replies
from panelkit.sources.tables import REQUEST_KEY
from panelkit.storage import materialize, path_exists

# DuckDB SQL for one row per distinct landed reply with its outcome: the same rules as
# ``reply_status``, stated independently with DuckDB's JSON functions.
REPLY_OUTCOMES_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, dataset, group_code, year, geo_in, geo_for, requested_at, landed_at, http_status, body
  FROM api_responses),
p AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc FROM r),
c AS (
  SELECT *,
    CASE
      WHEN http_status = 200 THEN CASE
        WHEN doc IS NULL OR json_type(doc) <> 'ARRAY' THEN 'malformed'
        WHEN json_array_length(doc) <= 1 THEN 'empty'
        WHEN NOT list_bool_and(list_transform(json_extract(doc, '$[*]'), lambda e: json_type(e) = 'ARRAY')) THEN 'malformed'
        WHEN NOT list_bool_and(list_transform(json_extract(doc, '$[0][*]'), lambda h: json_type(h) = 'VARCHAR'))
             AND json_array_length(doc, '$[0]') > 0 THEN 'malformed'
        ELSE 'ok' END
      WHEN http_status = 404 THEN 'missing'
      ELSE 'failed' END AS outcome,
    CASE WHEN doc IS NOT NULL AND json_type(doc) = 'ARRAY' THEN json_array_length(doc) END AS n_elements,
    CASE WHEN doc IS NOT NULL AND json_type(doc) = 'ARRAY' AND json_array_length(doc) > 0
         AND json_type(doc, '$[0]') = 'ARRAY' THEN json_array_length(doc, '$[0]') END AS n_head
  FROM p)
SELECT * FROM c
"""

# DuckDB SQL: replies and requests per (dataset, group, year, outcome).
OUTCOME_COUNTS_SQL = f"""
WITH c AS ({REPLY_OUTCOMES_SQL})
SELECT dataset, group_code, year, outcome, count(DISTINCT response_id) AS n_responses,
       count(DISTINCT (geo_in, geo_for)) AS n_requests
FROM c GROUP BY ALL
"""

# DuckDB SQL: per request, the usable reply with the latest requested_at (ties: larger id).
LATEST_RESPONSES_SQL = f"""
WITH c AS ({REPLY_OUTCOMES_SQL}),
ok AS (SELECT *, row_number() OVER (PARTITION BY dataset, group_code, year, geo_in, geo_for
                                     ORDER BY requested_at DESC, response_id DESC) AS rn
       FROM c WHERE outcome = 'ok')
SELECT dataset, group_code, year, geo_in, geo_for, response_id, requested_at, landed_at,
       CAST(n_elements - 1 AS INTEGER) AS n_rows, CAST(n_head AS INTEGER) AS n_header
FROM ok WHERE rn = 1
"""

# DuckDB SQL: replies that landed more than 24 hours after they were requested.
LATE_LANDINGS_SQL = """
SELECT DISTINCT response_id, group_code, year, requested_at, landed_at,
       (epoch_us(landed_at) - epoch_us(requested_at)) / 3600000000.0 AS delay_hours
FROM api_responses
WHERE epoch_us(landed_at) - epoch_us(requested_at) > 86400000000
"""

# DuckDB SQL: status-200 replies that cannot be decoded, with the reason.
QUARANTINE_SQL = f"""
WITH c AS ({REPLY_OUTCOMES_SQL})
SELECT response_id, dataset, group_code, year, geo_in,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(doc) <= 1 THEN 'header_only'
            ELSE 'bad_element' END AS reason,
       CAST(length(body) AS BIGINT) AS n_chars
FROM c WHERE http_status = 200 AND outcome <> 'ok'
"""

# DuckDB SQL: replies per UTC request day and outcome.
DAILY_OUTCOMES_SQL = f"""
WITH c AS ({REPLY_OUTCOMES_SQL})
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, outcome,
       count(DISTINCT response_id) AS n_responses, count(DISTINCT group_code) AS n_groups,
       CAST(coalesce(sum(CASE WHEN outcome = 'ok' THEN n_elements - 1 END), 0) AS BIGINT) AS n_rows
FROM c GROUP BY ALL
"""

# DuckDB SQL: attempts per request and the time to the first usable reply.
RETRY_PROFILE_SQL = f"""
WITH c AS ({REPLY_OUTCOMES_SQL}),
k AS (SELECT dataset, group_code, year, geo_in, geo_for,
             min(CASE WHEN outcome = 'ok' THEN requested_at END) AS ok_at FROM c GROUP BY ALL)
SELECT c.dataset, c.group_code, c.year, c.geo_in, c.geo_for,
       count(*) AS n_attempts, min(c.requested_at) AS first_at, any_value(k.ok_at) AS ok_at,
       count(*) FILTER (WHERE k.ok_at IS NULL OR c.requested_at < k.ok_at) AS n_before_ok,
       count(*) FILTER (WHERE c.outcome = 'ok') AS n_usable
FROM c JOIN k USING (dataset, group_code, year, geo_in, geo_for)
GROUP BY ALL
"""

# DuckDB SQL: group-years with accepted replies and requests that never got a usable one.
PARTIAL_SNAPSHOTS_SQL = f"""
WITH c AS ({REPLY_OUTCOMES_SQL}),
r AS (SELECT dataset, group_code, year, geo_in, geo_for, bool_or(outcome = 'ok') AS ok FROM c GROUP BY ALL)
SELECT dataset, group_code, year, count(*) AS n_requests, count(*) FILTER (WHERE ok) AS n_accepted,
       list_sort(list(DISTINCT geo_in) FILTER (WHERE NOT ok)) AS lost
FROM r GROUP BY ALL
HAVING bool_or(ok) AND bool_or(NOT ok)
"""

STATUS_COLUMNS = [
    "response_id", "prefix", *REQUEST_KEY, "requested_at", "landed_at", "http_status",
    "reason", "outcome", "n_rows", "n_header", "n_chars",
]


def reply_status(replies: DataFrame) -> DataFrame:
    """One row per distinct reply: request, times, status, outcome, failure reason and shape.

    ``reason`` is null for usable replies and for non-200 replies. ``n_rows`` (elements after
    the header) and ``n_header`` (header length, repeats included) are set for usable replies.
    """
    facts = once(parse_payload(F.col("body")), lambda doc: F.struct(
        failure_reason(F.col("http_status"), F.col("body"), doc).alias("reason"),
        (F.size(doc) - 1).alias("n_rows"), F.size(doc[0]).alias("n_header")))
    classified = (
        replies.withColumn("_facts", facts)
        .withColumn("reason", F.col("_facts.reason"))
        .withColumn("outcome", outcome(F.col("http_status"), F.col("reason")))
        .withColumn("n_rows", F.when(F.col("outcome") == "ok", F.col("_facts.n_rows")))
        .withColumn("n_header", F.when(F.col("outcome") == "ok", F.col("_facts.n_header")))
        .withColumn("n_chars", F.length("body").cast("bigint"))
        .select(*STATUS_COLUMNS)
    )
    # Copies of one reply are identical rows; partial aggregation collapses them map-side.
    return classified.dropDuplicates(["response_id"])


def accepted_replies(status: DataFrame) -> DataFrame:
    """Per request, its accepted reply: the usable reply with the latest ``requested_at``,
    ties to the larger ``response_id``. Requests without a usable reply are absent.

    ``max_by`` is a partial aggregate, so a request retried very many times stays cheap.
    """
    pick = F.struct("requested_at", "response_id")
    chosen = F.struct("response_id", "requested_at", "landed_at", "n_rows", "n_header", "prefix")
    return (
        status.where(F.col("outcome") == "ok")
        .groupBy(*REQUEST_KEY)
        .agg(F.max_by(chosen, pick).alias("a"))
        .select(
            *REQUEST_KEY,
            F.col("a.response_id").alias("response_id"),
            F.col("a.requested_at").alias("requested_at"),
            F.col("a.landed_at").alias("landed_at"),
            F.col("a.n_rows").cast("int").alias("n_rows"),
            F.col("a.n_header").cast("int").alias("n_header"),
            F.col("a.prefix").alias("prefix"),
        )
    )


def usable_replies(status: DataFrame) -> DataFrame:
    """Every usable reply in the form of ``accepted_replies``, with ``landed_at_next`` and ``requested_at_next``: the
    first such time of the replies that are preferred to it, null if there are none.

    At any time, a request's accepted reply is the one whose own time is past and whose next time is not."""
    latest_first = Window.partitionBy(*REQUEST_KEY).orderBy(F.desc("requested_at"), F.desc("response_id"))
    preferred = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    return status.where(F.col("outcome") == "ok").select(
        *REQUEST_KEY, "response_id", "requested_at", "landed_at", F.col("n_rows").cast("int"), F.col("n_header").cast("int"), "prefix",
        *[F.min(time).over(preferred).alias(f"{time}_next") for time in ("landed_at", "requested_at")],
    )


def accepted_bodies(replies: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted replies with their bodies, one row per accepted ``response_id``.

    The accepted set is narrow and bounded by the number of requests; Spark's adaptive planner
    broadcasts it when its measured size is small and otherwise shuffle-joins on response_id.
    """
    bodies = replies.select("response_id", "body")
    return accepted.join(bodies, "response_id").dropDuplicates(["response_id"])


def latest_response_table(accepted: DataFrame) -> DataFrame:
    """The keyed landing table in its published column order."""
    return accepted.select(
        *REQUEST_KEY, "response_id", "requested_at", "landed_at", "n_rows", "n_header"
    )


def upsert_keyed(batch: DataFrame, table: str, key_columns: list[str], columns: list[str]) -> None:
    """Upsert ``batch`` into the (prefix, year)-partitioned Parquet ``table`` keyed by ``key_columns``:
    per key, the row with the latest (requested_at, response_id) wins.

    Only the (prefix, year) partitions present in ``batch`` are read and rewritten (dynamic partition
    overwrite). Merging is idempotent: upserting the same rows again leaves the table unchanged, so a
    replayed micro-batch or a rerun is harmless.
    """
    spark = batch.sparkSession
    incoming = batch.select(*columns)
    if path_exists(spark, table):
        touched = incoming.select("prefix", "year").distinct()
        current = spark.read.schema(incoming.schema).parquet(table).join(touched, ["prefix", "year"], "left_semi").select(*columns)
        both = current.unionByName(incoming)
    else:
        both = incoming
    pick = F.struct("requested_at", "response_id")
    rest = [c for c in columns if c not in key_columns]
    merged = both.groupBy(*key_columns).agg(F.max_by(F.struct(*rest), pick).alias("_r")).select(*key_columns, "_r.*")
    merged = materialize(merged.select(*columns))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("prefix", "year").parquet(table)


def outcome_counts(status: DataFrame) -> DataFrame:
    """Replies and distinct requests per (dataset, group, year, outcome)."""
    request = F.struct("geo_in", "geo_for")
    return status.groupBy("dataset", "group_code", "year", "outcome").agg(
        F.count_distinct("response_id").alias("n_responses"),
        F.count_distinct(request).alias("n_requests"),
    )


def daily_outcomes(status: DataFrame) -> DataFrame:
    """Replies per UTC day of request and outcome, with groups touched and data rows received."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        status.withColumn("day", day)
        .groupBy("day", "outcome")
        .agg(
            F.count_distinct("response_id").alias("n_responses"),
            F.count_distinct("group_code").alias("n_groups"),
            F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def quarantine(status: DataFrame) -> DataFrame:
    """Status-200 replies that cannot be decoded, with the reason."""
    return status.where((F.col("http_status") == 200) & F.col("reason").isNotNull()).select(
        "response_id", "dataset", "group_code", "year", "geo_in", "reason", "n_chars"
    )


def retry_profile(status: DataFrame) -> DataFrame:
    """Per request: attempts, first try, first usable try and tries before it, usable tries.

    The first usable time is found by one aggregate and joined back, so no request's attempts
    are ever gathered into a single row.
    """
    ok_at = status.groupBy(*REQUEST_KEY).agg(
        F.min(F.when(F.col("outcome") == "ok", F.col("requested_at"))).alias("ok_at")
    )
    before = F.col("ok_at").isNull() | (F.col("requested_at") < F.col("ok_at"))
    return (
        status.join(ok_at, REQUEST_KEY)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.min("requested_at").alias("first_at"),
            F.first("ok_at").alias("ok_at"),
            F.count_if(before).alias("n_before_ok"),
            F.count_if(F.col("outcome") == "ok").alias("n_usable"),
        )
    )


def late_landings(status: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Replies that landed more than ``min_hours`` after they were requested."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(3_600_000_000.0)
    return (
        status.withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > min_hours)
        .select("response_id", "group_code", "year", "requested_at", "landed_at", "delay_hours")
    )


def partial_snapshots(status: DataFrame, accepted: DataFrame) -> DataFrame:
    """Group-years with some accepted requests and some requests that never got a usable reply."""
    requests = status.select(*REQUEST_KEY).distinct()
    marked = requests.join(
        accepted.select(*REQUEST_KEY, F.lit(True).alias("_ok")), REQUEST_KEY, "left"
    )
    per = marked.groupBy("dataset", "group_code", "year").agg(
        F.count("*").alias("n_requests"),
        F.count("_ok").alias("n_accepted"),
        F.array_sort(F.collect_set(F.when(F.col("_ok").isNull(), F.col("geo_in")))).alias("lost"),
    )
    return per.where((F.col("n_accepted") > 0) & (F.col("n_accepted") < F.col("n_requests")))


def correction_cells(replies: DataFrame, status: DataFrame, accepted: DataFrame) -> DataFrame:
    """Cells that a request's accepted reply changed compared with the usable reply it replaced.

    The replaced reply is the usable one ranked next by (requested_at, response_id). Only the two
    replies of corrected requests are decoded; their cells pair by (row_no, variable) in a full
    outer join, so a cell missing on one side compares as null.
    """
    current = accepted.select(
        *REQUEST_KEY, F.col("response_id").alias("new_response_id"), F.col("requested_at").alias("_new_at")
    )
    earlier = (
        status.where(F.col("outcome") == "ok")
        .join(current, REQUEST_KEY)
        .where(F.struct("requested_at", "response_id") < F.struct("_new_at", "new_response_id"))
        .groupBy(*REQUEST_KEY, "new_response_id")
        .agg(F.max_by("response_id", F.struct("requested_at", "response_id")).alias("old_response_id"))
    )
    ids = earlier.select(F.col("old_response_id").alias("response_id")).unionByName(
        earlier.select(F.col("new_response_id").alias("response_id"))
    )
    bodies = replies.select("response_id", "body").join(ids, "response_id", "left_semi").dropDuplicates(["response_id"])
    shells = bodies.withColumn("prefix", F.lit(None).cast("string")).withColumn("year", F.lit(None).cast("int"))
    decoded = cells(data_rows(decoded_replies(shells))).select("response_id", "row_no", "variable", "raw")
    old = decoded.join(earlier, decoded["response_id"] == earlier["old_response_id"]).select(
        "new_response_id", "row_no", "variable", F.col("raw").alias("old_raw")
    )
    new = decoded.join(
        earlier.select("new_response_id"), decoded["response_id"] == earlier["new_response_id"]
    ).select("new_response_id", "row_no", "variable", F.col("raw").alias("new_raw"))
    pairs = old.join(new, ["new_response_id", "row_no", "variable"], "full")
    changed = pairs.where(~F.col("old_raw").eqNullSafe(F.col("new_raw")))
    return changed.join(earlier, "new_response_id").select(
        "dataset", "group_code", "year", "old_response_id", "new_response_id", "row_no", "variable", "old_raw", "new_raw"
    )
