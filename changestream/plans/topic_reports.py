"""Jobs over the raw topic dump: positions, lateness, tombstones, volume, compaction, capture health.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.envelope import is_change, parse_envelope, text
from changestream.operators import topic_stats as ts
from changestream.plans.changelog import CHANGE_LOG_SQL, change_log
from changestream.sources.tables import table_path
from changestream.sources.topics import read_messages, scan_topic_range
from changestream.spec import CUSTOMERS_TOPIC, HEARTBEAT_TOPIC, TABLE_TOPICS


def messages(spark: SparkSession, folder: str, topics=None, prefix: str | None = None) -> DataFrame:
    return read_messages(spark, table_path(folder, "topic_messages"), topics=topics, prefix=prefix)


def message_metadata_job(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Topic, partition, offset, time and time type of every stored message."""
    return ts.message_metadata(messages(spark, folder), n)


def partition_offset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets, counts and time range (a baseline for lag and restarts)."""
    return ts.partition_offset_summary(messages(spark, folder))


def key_partition_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys seen in more than one partition of a topic."""
    return ts.key_partition_violations(messages(spark, folder))


def late_message_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages timed earlier than a lower offset of their partition."""
    return ts.late_message_report(messages(spark, folder))


def tombstone_consistency_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes without a tombstone and tombstones without a delete, on the table topics."""
    msgs = messages(spark, folder, topics=TABLE_TOPICS)
    parsed = parse_envelope("value", "payload struct<op string>")
    is_delete = is_change(parsed) & (parsed["payload"]["op"] == F.lit("d"))
    return ts.tombstone_consistency(msgs, F.coalesce(is_delete, F.lit(False)))


def heartbeat_gaps_job(spark: SparkSession, folder: str, threshold_minutes: float = 180.0) -> DataFrame:
    """Capture outages: gaps between consecutive heartbeats longer than the threshold."""
    return ts.gaps_between(messages(spark, folder, topics=[HEARTBEAT_TOPIC]), threshold_minutes)


def topic_volume_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per topic and UTC day."""
    return ts.volume_by_day(messages(spark, folder))


def compact_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """What key compaction keeps of each topic."""
    return ts.compact(messages(spark, folder))


def dedupe_redelivered_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The topic without redelivered copies (same key, value and time in a partition)."""
    return ts.drop_redeliveries(messages(spark, folder))


def count_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and tombstones per topic, plus the rows of the decoded customers log."""
    per_topic = ts.message_counts(messages(spark, folder))
    log = change_log(spark, folder, dedupe=False).select("kafka_partition", "kafka_offset").distinct().agg(
        F.lit("log").alias("source"), F.count(F.lit(1)).alias("messages"), F.lit(0).cast("bigint").alias("tombstones")
    )
    return per_topic.unionByName(log)


def snapshot_progress_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per table topic, how the initial snapshot went."""
    return ts.snapshot_progress(ts.change_events(messages(spark, folder, topics=TABLE_TOPICS)))


def transaction_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of source transaction sizes."""
    return ts.transaction_sizes(ts.change_events(messages(spark, folder, topics=TABLE_TOPICS)))


def capture_latency_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate capture-latency percentiles per table topic and commit day."""
    return ts.capture_latency_quantiles(ts.change_events(messages(spark, folder, topics=TABLE_TOPICS)))


def sample_per_key_job(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """One value per message key, the greatest text: a small sample for schema inference."""
    return ts.greatest_value_per_key(messages(spark, folder, topics=[topic]))


# Offsets read by ``scan_topic_range_job`` unless given: per partition [start, end).
DEFAULT_RANGES = {0: (0, 100_000), 1: (50_000, "latest"), 2: ("earliest", 150_000)}


def scan_topic_range_job(
    spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, ranges: dict | None = None
) -> DataFrame:
    """One topic's messages within per-partition offset ranges."""
    return scan_topic_range(spark, table_path(folder, "topic_messages"), topic, ranges or DEFAULT_RANGES)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

# Shared pieces of the DuckDB statements: messages with stored copies once, the table topics, a JSON
# value guarded against malformed text, the well-formedness test, and the well-formed change messages.
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM topic_messages)"
TABLE_TOPICS_LIST = "('shopdb.inventory.customers', 'shopdb.inventory.addresses')"
WELL_FORMED = "coalesce(json_type(v) = 'OBJECT' AND json_extract_string(v, '$.payload.op') IN ('r', 'c', 'u', 'd'), false)"
VALUE_JSON = "CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END"

# Every stored message's position and time.
MESSAGE_METADATA_SQL = 'SELECT topic, "partition", "offset", "timestamp", "timestampType" FROM topic_messages'

# Per topic partition: offsets, counts, time range.
PARTITION_OFFSET_SUMMARY_SQL = f"""
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
  count(*) FILTER (WHERE value IS NULL) AS tombstones, max("offset") + 1 AS next_offset,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {DISTINCT_MESSAGES} GROUP BY topic, "partition"
"""

# Keys seen in two or more partitions of a topic.
KEY_PARTITION_VIOLATIONS_SQL = f"""
SELECT topic, decode(key) AS kafka_key, count(DISTINCT "partition") AS partitions, count(*) AS messages
FROM {DISTINCT_MESSAGES} GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""

# Messages timed earlier than a lower offset of their partition.
LATE_MESSAGE_REPORT_SQL = """
WITH M AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
R AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts FROM M)
SELECT topic, "partition", "offset", "timestamp", max_prior_ts,
  CAST(floor((epoch_us(max_prior_ts) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms
FROM R WHERE "timestamp" < max_prior_ts
"""

# Deletes without tombstone and orphan tombstones on the table topics.
TOMBSTONE_CONSISTENCY_REPORT_SQL = f"""
WITH M AS (SELECT DISTINCT * FROM topic_messages WHERE topic IN {TABLE_TOPICS_LIST}),
P AS (SELECT topic, "partition", "offset", key, value IS NULL AS tomb, {VALUE_JSON} AS v FROM M),
Q AS (SELECT topic, "partition", "offset", key, tomb,
        coalesce({WELL_FORMED} AND json_extract_string(v, '$.payload.op') = 'd', false) AS is_del FROM P),
N AS (SELECT *, lead(tomb) OVER (PARTITION BY topic, "partition", key ORDER BY "offset") AS next_tomb,
        lag(is_del) OVER (PARTITION BY topic, "partition", key ORDER BY "offset") AS prev_del FROM Q)
SELECT topic, "partition", "offset", decode(key) AS kafka_key,
  CASE WHEN is_del AND NOT coalesce(next_tomb, false) THEN 'delete_without_tombstone' ELSE 'orphan_tombstone' END AS kind
FROM N WHERE (is_del AND NOT coalesce(next_tomb, false)) OR (tomb AND NOT coalesce(prev_del, false))
"""

# Gaps over 180 minutes between consecutive heartbeats.
HEARTBEAT_GAPS_SQL = """
WITH M AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages WHERE topic = '__heartbeat.shopdb'),
G AS (SELECT lag("timestamp") OVER (ORDER BY "timestamp", "partition", "offset") AS gap_start, "timestamp" AS gap_end FROM M)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM G WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 180
"""

# Messages and bytes per topic and UTC day.
TOPIC_VOLUME_BY_DAY_SQL = f"""
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (WHERE value IS NULL) AS tombstones,
  CAST(coalesce(sum(octet_length(key)), 0) AS BIGINT) AS key_bytes,
  CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
  CAST(max(octet_length(value)) AS BIGINT) AS max_value_bytes
FROM {DISTINCT_MESSAGES} GROUP BY 1, 2
"""

# The last message per (topic, partition, key), tombstones dropped.
COMPACT_TOPIC_SQL = f"""
WITH R AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM {DISTINCT_MESSAGES})
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM R WHERE rn = 1 AND value IS NOT NULL
"""

# One message per identical (topic, partition, key, value, timestamp).
DEDUPE_REDELIVERED_MESSAGES_SQL = f"""
WITH R AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key, value, "timestamp" ORDER BY "offset") AS rn
           FROM {DISTINCT_MESSAGES})
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM R WHERE rn = 1
"""

# Messages and tombstones per topic, plus the decoded log's rows.
COUNT_RECORDS_SQL = f"""
SELECT topic AS source, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM {DISTINCT_MESSAGES} GROUP BY topic
UNION ALL
SELECT 'log', (SELECT count(*) FROM ({CHANGE_LOG_SQL})), 0
"""

CHANGE_EVENTS_CTE = f"""
E AS (SELECT topic, "partition", "offset", key, "timestamp", v FROM (
        SELECT *, {VALUE_JSON} AS v FROM {DISTINCT_MESSAGES} WHERE topic IN {TABLE_TOPICS_LIST} AND value IS NOT NULL)
      WHERE {WELL_FORMED})
"""

# Per table topic: snapshot rows, keys, time range and completion.
SNAPSHOT_PROGRESS_REPORT_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT topic, count(*) AS snapshot_rows, count(DISTINCT key) AS distinct_keys, min("timestamp") AS started_at,
  max("timestamp") AS ended_at, coalesce(bool_or(json_extract_string(v, '$.payload.source.snapshot') = 'last'), false) AS completed
FROM E WHERE json_extract_string(v, '$.payload.op') = 'r' GROUP BY topic
"""

# Number of transactions per transaction size.
TRANSACTION_SIZES_SQL = f"""
WITH {CHANGE_EVENTS_CTE},
X AS (SELECT DISTINCT ON (topic, lsn) topic, lsn, tx FROM (
        SELECT topic, CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS lsn,
               CAST(json_extract(v, '$.payload.source.txId') AS BIGINT) AS tx
        FROM E WHERE json_extract_string(v, '$.payload.op') IN ('c', 'u', 'd'))),
T AS (SELECT tx, count(*) AS n FROM X GROUP BY tx)
SELECT n AS events, count(*) AS transactions FROM T GROUP BY n
"""

# The greatest value text per key of the customers topic.
SAMPLE_PER_KEY_SQL = """
SELECT decode(key) AS kafka_key, decode(max(value)) AS value
FROM topic_messages WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL GROUP BY key
"""

# Customers messages within the default per-partition offset ranges.
SCAN_TOPIC_RANGE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM topic_messages
WHERE topic = 'shopdb.inventory.customers' AND (
  ("partition" = 0 AND "offset" >= 0 AND "offset" < 100000) OR ("partition" = 1 AND "offset" >= 50000)
  OR ("partition" = 2 AND "offset" < 150000) OR "partition" NOT IN (0, 1, 2))
"""

# Exact inputs of the latency percentiles: one row per change with its latency.
CAPTURE_LATENCIES_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT topic, CAST(to_timestamp(CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
  epoch_ms("timestamp") - CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT) AS latency_ms
FROM E WHERE json_extract_string(v, '$.payload.op') IN ('c', 'u', 'd')
"""
