"""Streaming jobs. Each runs its stream over everything in the topic dump (a bounded
``availableNow`` run), waits for it, and returns what the stream wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.plans.changelog import CHANGE_LOG_SQL, CURRENT_STATE_SQL
from changestream.plans.topic_reports import CHANGE_EVENTS_CTE, DISTINCT_MESSAGES, VALUE_JSON, WELL_FORMED
from changestream.session import run_folder
from changestream.sinks.change_log import read_change_log
from changestream.sinks.state_table import StateTable
from changestream.sources.tables import table_path
from changestream.spec import ADDRESSES, CUSTOMERS, TABLE_TOPICS, TOPIC_PREFIX
from changestream.streaming import aggregates, ingest
from changestream.streaming.ingest import StreamSource


def _source(folder: str) -> StreamSource:
    return StreamSource(table_path(folder, "topic_messages"))


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the customers topic from the earliest offset into a new change log; return the log."""
    root = run_folder(spark, "stream_ingest")
    _finish(ingest.start_change_log_ingest(spark, _source(folder), CUSTOMERS, f"{root}/log", f"{root}/checkpoint"))
    return read_change_log(spark, f"{root}/log", CUSTOMERS)


def stream_quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ingest that routes malformed customers values to quarantine; return the quarantine table."""
    root = run_folder(spark, "stream_quarantine")
    q = ingest.start_change_log_ingest(
        spark, _source(folder), CUSTOMERS, f"{root}/log", f"{root}/checkpoint", quarantine_path=f"{root}/quarantine"
    )
    _finish(q)
    return ingest.quarantine_rows(spark, f"{root}/quarantine")


def stream_upsert_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the customers state table from the topic stream; return the table."""
    root = run_folder(spark, "stream_state")
    table = StateTable(spark, f"{root}/state", CUSTOMERS.key_names, CUSTOMERS.log_schema())
    _finish(ingest.start_state_upsert(spark, _source(folder), CUSTOMERS, table, f"{root}/checkpoint"))
    return table.read()


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the topic stream without repeated messages; return the copy."""
    root = run_folder(spark, "stream_dedupe")
    _finish(ingest.start_deduplicated_copy(spark, _source(folder), f"{root}/topic", f"{root}/checkpoint"))
    return ingest.message_copy(spark, f"{root}/topic").read()


def change_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly change counts per table topic and op, counted while streaming; late messages count too."""
    root = run_folder(spark, "hourly_counts")
    source = _source(folder)
    _finish(aggregates.start_hourly_change_counts(spark, source, TABLE_TOPICS, f"{root}/counts", f"{root}/checkpoint"))
    return aggregates.change_counts(spark, f"{root}/counts")


def approx_hot_keys_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying at least one percent of their topic's messages, from sketches made while streaming."""
    root = run_folder(spark, "key_traffic")
    _finish(aggregates.start_key_traffic(spark, _source(folder), f"{root}/counts", f"{root}/checkpoint"))
    return aggregates.hot_keys(spark, f"{root}/counts")


def multi_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every table topic into its own change log; return the addresses log."""
    root = run_folder(spark, "multi_ingest")
    started = ingest.start_multi_table_ingest(
        spark, _source(folder), TOPIC_PREFIX, f"{root}/logs", f"{root}/checkpoint", declared=[CUSTOMERS, ADDRESSES]
    )
    _finish(started)
    log = read_change_log(spark, f"{root}/logs/{ADDRESSES.table}", ADDRESSES)
    return log.select(
        "kafka_partition", "kafka_offset", "op", *ADDRESSES.key_names, *ADDRESSES.column_names, "created_at"
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

# The streamed log equals the decoded log.
STREAM_INGEST_CHANGE_LOG_SQL = CHANGE_LOG_SQL

# The state table equals the current state.
STREAM_UPSERT_CURRENT_STATE_SQL = CURRENT_STATE_SQL

# Every distinct message once.
STREAM_DEDUPE_MESSAGES_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", \"timestampType\" FROM topic_messages"

# Malformed customers values.
STREAM_QUARANTINE_MALFORMED_SQL = f"""
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS created_at,
  try(decode(value)) AS raw_value
FROM (SELECT *, {VALUE_JSON} AS v FROM {DISTINCT_MESSAGES} WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL)
WHERE NOT {WELL_FORMED}
"""

# Changes per table topic, UTC hour and op.
CHANGE_COUNTS_BY_HOUR_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, json_extract_string(v, '$.payload.op') AS op,
  count(*) AS changes
FROM E GROUP BY ALL
"""

# Keys with at least one percent of their topic's messages.
APPROX_HOT_KEYS_STREAM_SQL = f"""
WITH K AS (SELECT topic, key, count(*) AS n FROM {DISTINCT_MESSAGES} GROUP BY topic, key),
T AS (SELECT topic, sum(n) AS total FROM K GROUP BY topic)
SELECT K.topic, decode(K.key) AS kafka_key, K.n / T.total AS share FROM K JOIN T USING (topic) WHERE K.n / T.total >= 0.01
"""

# The addresses change log.
MULTI_TABLE_INGEST_SQL = f"""
SELECT DISTINCT "partition" AS kafka_partition, "offset" AS kafka_offset, json_extract_string(v, '$.payload.op') AS op,
  CAST(json_extract(decode(key), '$.payload.customer_id') AS BIGINT) AS customer_id,
  CAST(json_extract(decode(key), '$.payload.address_no') AS INTEGER) AS address_no,
  json_extract_string(v, '$.payload.after.street') AS street, json_extract_string(v, '$.payload.after.city') AS city,
  json_extract_string(v, '$.payload.after.postcode') AS postcode,
  json_extract_string(v, '$.payload.after.country_code') AS country_code,
  CAST(json_extract(v, '$.payload.after.is_primary') AS BOOLEAN) AS is_primary, "timestamp" AS created_at
FROM (SELECT *, {VALUE_JSON} AS v FROM topic_messages WHERE topic = 'shopdb.inventory.addresses' AND value IS NOT NULL)
WHERE {WELL_FORMED}
"""

