"""The ingest path one step at a time: each decode step, topic routing and plain topic scans as
jobs of their own, for checking an ingest step by step on real messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators import decode as D
from changestream.operators.capture import route_topics
from changestream.operators.inspect import source_metadata
from changestream.plans.topic_reports import DISTINCT_MESSAGES, TABLE_TOPICS_LIST, VALUE_JSON, WELL_FORMED, messages
from changestream.session import run_folder
from changestream.sources.tables import table_path
from changestream.sources.topics import stream_messages
from changestream.spec import CUSTOMERS, CUSTOMERS_TOPIC, TABLE_TOPICS, TOPIC_PREFIX


def decode_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message's key and value bytes as text."""
    return D.decode_bytes(messages(spark, folder)).select(
        "topic", "partition", "offset", "kafka_key", F.col("value_text").alias("value")
    )


def drop_tombstones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message that has a value."""
    return D.drop_tombstones(messages(spark, folder))


def project_message_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers messages with a value, under change-log column names."""
    rows = D.project_message_columns(D.decode_bytes(D.drop_tombstones(messages(spark, folder, topics=[CUSTOMERS_TOPIC]))))
    return rows.select("kafka_key", "kafka_partition", "kafka_offset", "created_at", F.col("value_text").alias("value"))


def parse_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers values parsed: op and ts_ms, NULL where the value is malformed."""
    rows = D.project_message_columns(D.decode_bytes(D.drop_tombstones(messages(spark, folder, topics=[CUSTOMERS_TOPIC]))))
    parsed = D.parse_value(rows, CUSTOMERS.value_schema_ddl())
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        F.col("_v.payload.op").alias("op"),
        F.col("_v.payload.ts_ms").alias("ts_ms"),
        F.col("_v").isNull().alias("malformed"),
    )


def parse_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers keys parsed, tombstones included: the id every message refers to."""
    rows = D.project_message_columns(D.decode_bytes(messages(spark, folder, topics=[CUSTOMERS_TOPIC])))
    return D.parse_key(rows, CUSTOMERS.key_schema_ddl()).select("kafka_partition", "kafka_offset", F.col("_k.payload.id").alias("id"))


def flatten_after_image_job(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed customers changes flattened to change-log rows, stored copies as stored."""
    return D.decode_changes(messages(spark, folder, topics=[CUSTOMERS_TOPIC]), CUSTOMERS, dedupe=False)


def route_topics_job(spark: SparkSession, folder: str, include_schemas: tuple[str, ...] = ("inventory",)) -> DataFrame:
    """Per captured table: the topic its changes route to, message count and how many sit elsewhere."""
    prefix = TOPIC_PREFIX.split(".")[0]
    meta = source_metadata(messages(spark, folder, topics=TABLE_TOPICS))
    routed = route_topics(meta, prefix, list(include_schemas), "schema_name", "table_name")
    return routed.groupBy("schema_name", "table_name", F.col("routed_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("routed_topic") != F.col("topic"), F.lit(1))).alias("elsewhere"),
    )


def scan_topic_batch_job(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Everything now in one topic, as stored."""
    return messages(spark, folder, topics=[topic])


def scan_topic_stream_job(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """One topic read as a stream from the earliest offset into a file sink, read back."""
    root = run_folder(spark, "topic_stream")
    stream = stream_messages(spark, table_path(folder, "topic_messages"), topics=[topic])
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/topic")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/topic")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

# Key and value text of every stored message.
DECODE_BYTES_SQL = 'SELECT topic, "partition", "offset", try(decode(key)) AS kafka_key, try(decode(value)) AS value FROM topic_messages'

# Stored messages with a value.
DROP_TOMBSTONES_SQL = "SELECT * FROM topic_messages WHERE value IS NOT NULL"

# Customers messages with a value under log names.
PROJECT_MESSAGE_COLUMNS_SQL = """
SELECT try(decode(key)) AS kafka_key, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS created_at,
  try(decode(value)) AS value
FROM topic_messages WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL
"""

# Parsed customers values.
PARSE_VALUE_SQL = f"""
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, json_extract_string(v, '$.payload.op') AS op,
  CAST(json_extract(v, '$.payload.ts_ms') AS BIGINT) AS ts_ms, v IS NULL OR json_type(v) <> 'OBJECT' AS malformed
FROM (SELECT *, {VALUE_JSON} AS v FROM topic_messages WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL)
"""

# Parsed customers keys.
PARSE_KEY_SQL = """
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, CAST(json_extract(decode(key), '$.payload.id') AS BIGINT) AS id
FROM topic_messages WHERE topic = 'shopdb.inventory.customers'
"""

# Well-formed customers changes, stored copies as stored.
FLATTEN_AFTER_IMAGE_SQL = f"""
SELECT decode(key) AS kafka_key, "partition" AS kafka_partition, "offset" AS kafka_offset,
  json_extract_string(v, '$.payload.op') AS op, CAST(json_extract(decode(key), '$.payload.id') AS BIGINT) AS id,
  json_extract_string(v, '$.payload.after.first_name') AS first_name,
  json_extract_string(v, '$.payload.after.last_name') AS last_name,
  json_extract_string(v, '$.payload.after.email') AS email,
  "timestamp" AS created_at, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM (SELECT *, {VALUE_JSON} AS v FROM topic_messages WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL)
WHERE {WELL_FORMED}
"""

# Routed topic per captured table.
ROUTE_TOPICS_SQL = f"""
WITH M AS (SELECT DISTINCT topic, "partition", "offset", {VALUE_JSON} AS v FROM {DISTINCT_MESSAGES} WHERE topic IN {TABLE_TOPICS_LIST} AND value IS NOT NULL),
S AS (SELECT topic, json_extract_string(v, '$.payload.source.schema') AS schema_name,
        json_extract_string(v, '$.payload.source.table') AS table_name FROM M WHERE v IS NOT NULL)
SELECT schema_name, table_name, concat_ws('.', 'shopdb', schema_name, table_name) AS routed, count(*) AS messages,
  count(*) FILTER (WHERE concat_ws('.', 'shopdb', schema_name, table_name) <> topic) AS elsewhere
FROM S WHERE schema_name IN ('inventory') GROUP BY ALL
"""

# One topic as stored.
SCAN_TOPIC_BATCH_SQL = "SELECT * FROM topic_messages WHERE topic = 'shopdb.inventory.customers'"

# The same rows through a stream.
SCAN_TOPIC_STREAM_SQL = SCAN_TOPIC_BATCH_SQL
