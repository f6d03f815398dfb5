"""Jobs over the decoded customers change log: decode, state, history and audits.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame. ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the input tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.envelope import utc_timestamp_from_local
from changestream.operators import history
from changestream.operators.decode import decode_changes
from changestream.operators.state import current_state, latest_change_per_key, state_as_of
from changestream.session import run_folder
from changestream.sinks.change_log import append_load, create_change_log, read_change_log
from changestream.sources.tables import table_path
from changestream.sources.topics import read_messages
from changestream.spec import CUSTOMERS, CUSTOMERS_TOPIC

KEYS = CUSTOMERS.key_names
ROW = CUSTOMERS.column_names


def utc(text: str) -> Column:
    """A literal instant given as UTC wall-clock text, e.g. '2026-03-15 12:00:00'."""
    return utc_timestamp_from_local(F.lit(text).cast("timestamp_ntz"))


def customer_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "topic_messages"), topics=[CUSTOMERS_TOPIC])


def change_log(spark: SparkSession, folder: str, *, dedupe: bool = True) -> DataFrame:
    """The decoded customers change log; ``dedupe=False`` leaves stored copies for jobs that ignore them."""
    return decode_changes(customer_messages(spark, folder), CUSTOMERS, dedupe=dedupe)


def stored_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic into a freshly created change log and read the log back by path."""
    path = run_folder(spark, "change_log")
    create_change_log(spark, path, CUSTOMERS)
    append_load(change_log(spark, folder), path, CUSTOMERS, "backfill")
    return read_change_log(spark, path, CUSTOMERS)


def decode_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers messages decoded into typed change-log rows."""
    return change_log(spark, folder)


def latest_change_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer id's newest change, deletes included."""
    return latest_change_per_key(change_log(spark, folder, dedupe=False), KEYS)


def current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table as it stands, rebuilt from the stored change log."""
    return current_state(stored_change_log(spark, folder), KEYS)


def state_as_of_time_job(spark: SparkSession, folder: str, as_of: str = "2026-03-15 12:00:00") -> DataFrame:
    """The customers table as it stood at ``as_of`` (UTC)."""
    return state_as_of(change_log(spark, folder, dedupe=False), KEYS, utc(as_of))


def key_history_job(spark: SparkSession, folder: str, ids: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Every logged change of the given customer ids, numbered in change order."""
    log = change_log(spark, folder, dedupe=False).filter(F.col("id").isin(*ids))
    return history.key_history(log, KEYS, ["kafka_offset", "op", *ROW, "created_at"])


def hot_keys_top_k_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customer ids with the most logged changes."""
    return history.change_counts_top_k(change_log(spark, folder, dedupe=False), "id", k)


def key_lifecycle_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id: first/last change, counts by operation, liveness."""
    return history.lifecycle_summary(change_log(spark, folder, dedupe=False), KEYS)


def keys_changed_between_job(
    spark: SparkSession, folder: str, start: str = "2026-03-10 00:00:00", end: str = "2026-03-12 00:00:00"
) -> DataFrame:
    """Customer ids changed in [start, end) with their state at ``end``, for incremental extracts."""
    return history.keys_changed_between(change_log(spark, folder, dedupe=False), KEYS, ROW, utc(start), utc(end))


def deleted_keys_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids whose newest change is a delete, with their last live values."""
    return history.deleted_keys(change_log(spark, folder, dedupe=False), KEYS, ROW)


def revived_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids deleted and later inserted again."""
    return history.revived_keys(change_log(spark, folder, dedupe=False), KEYS)


def row_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer row with its validity interval."""
    return history.version_history(change_log(spark, folder, dedupe=False), KEYS, ROW)


def change_feed_with_preimage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each change with the row image before it, rebuilt from the log."""
    return history.with_preimage(change_log(spark, folder, dedupe=False), KEYS, ROW)


def column_change_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customers column really changed in updates."""
    return history.column_change_frequency(change_log(spark, folder, dedupe=False), KEYS, ROW)


def live_count_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live customers at the end of each day of the change period."""
    return history.live_count_by_day(change_log(spark, folder, dedupe=False), KEYS)


def approx_distinct_changed_keys_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and an estimate of distinct changed customer ids per UTC day."""
    return history.distinct_keys_per_day(change_log(spark, folder, dedupe=False), "id")


def orphan_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids whose first logged change is an update or delete: a capture gap before them."""
    return history.keys_without_origin(change_log(spark, folder), KEYS)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results (views: topic_messages, ...).

# The decoded customers change log: one row per well-formed message, stored copies once.
CHANGE_LOG_SQL = """
SELECT DISTINCT
  decode(key) AS kafka_key, "partition" AS kafka_partition, "offset" AS kafka_offset,
  json_extract_string(v, '$.payload.op') AS op,
  CAST(json_extract(decode(key), '$.payload.id') AS BIGINT) AS id,
  json_extract_string(v, '$.payload.after.first_name') AS first_name,
  json_extract_string(v, '$.payload.after.last_name') AS last_name,
  json_extract_string(v, '$.payload.after.email') AS email,
  "timestamp" AS created_at, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v FROM topic_messages
      WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL)
WHERE json_type(v) = 'OBJECT' AND json_extract_string(v, '$.payload.op') IN ('r', 'c', 'u', 'd')
"""

_ORDERED = f"""
WITH L AS ({CHANGE_LOG_SQL}),
O AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY created_at DESC, kafka_offset DESC, kafka_partition DESC) AS newest,
    row_number() OVER (PARTITION BY id ORDER BY created_at, kafka_offset, kafka_partition) AS seq,
    lag(op) OVER (PARTITION BY id ORDER BY created_at, kafka_offset, kafka_partition) AS prev_op,
    lag(first_name) OVER (PARTITION BY id ORDER BY created_at, kafka_offset, kafka_partition) AS prev_first_name,
    lag(last_name) OVER (PARTITION BY id ORDER BY created_at, kafka_offset, kafka_partition) AS prev_last_name,
    lag(email) OVER (PARTITION BY id ORDER BY created_at, kafka_offset, kafka_partition) AS prev_email,
    lead(created_at) OVER (PARTITION BY id ORDER BY created_at, kafka_offset, kafka_partition) AS next_at
  FROM L
)
"""

_LOG_COLS = "kafka_key, kafka_partition, kafka_offset, op, id, first_name, last_name, email, created_at, updated_at"

# Customers change log rows.
DECODE_CHANGES_SQL = CHANGE_LOG_SQL

# Each id's newest change, deletes included.
LATEST_CHANGE_PER_KEY_SQL = _ORDERED + f"SELECT {_LOG_COLS} FROM O WHERE newest = 1"

# Each id's newest change unless it is a delete.
CURRENT_STATE_SQL = _ORDERED + f"SELECT {_LOG_COLS} FROM O WHERE newest = 1 AND op <> 'd'"

# Current state over the changes timed at or before 2026-03-15 12:00 UTC.
STATE_AS_OF_TIME_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL}),
R AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, kafka_offset DESC, kafka_partition DESC) AS rn
      FROM L WHERE created_at <= TIMESTAMPTZ '2026-03-15 12:00:00+00')
SELECT {_LOG_COLS} FROM R WHERE rn = 1 AND op <> 'd'
"""

# Changes of ids 1, 2 and 3 numbered in change order.
KEY_HISTORY_SQL = _ORDERED + """
SELECT id, CAST(seq AS INTEGER) AS seq, kafka_offset, op, first_name, last_name, email, created_at
FROM O WHERE id IN (1, 2, 3)
"""

# The ten ids with the most changes.
HOT_KEYS_TOP_K_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, id) AS INTEGER) AS rank, id, count(*) AS changes
FROM L GROUP BY id ORDER BY rank LIMIT 10
"""

# Per-id lifecycle summary.
KEY_LIFECYCLE_SUMMARY_SQL = _ORDERED + """
SELECT id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS changes,
  count(*) FILTER (WHERE op = 'r') AS snapshots, count(*) FILTER (WHERE op = 'c') AS inserts,
  count(*) FILTER (WHERE op = 'u') AS updates, count(*) FILTER (WHERE op = 'd') AS deletes,
  bool_or(newest = 1 AND op <> 'd') AS is_live
FROM O GROUP BY id
"""

# Ids changed in [2026-03-10, 2026-03-12) UTC with their state at the window's end.
KEYS_CHANGED_BETWEEN_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL}),
B AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, kafka_offset DESC, kafka_partition DESC) AS rn
      FROM L WHERE created_at < TIMESTAMPTZ '2026-03-12 00:00:00+00'),
W AS (SELECT id, count(*) AS changes_in_window FROM L
      WHERE created_at >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-03-12 00:00:00+00'
      GROUP BY id)
SELECT W.id, changes_in_window, op, first_name, last_name, email, created_at, op = 'd' AS deleted
FROM W JOIN B ON W.id IS NOT DISTINCT FROM B.id AND B.rn = 1
"""

# Ids whose newest change is a delete, with their last live values.
DELETED_KEYS_REPORT_SQL = _ORDERED + """,
LIVE AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, kafka_offset DESC, kafka_partition DESC) AS rn
         FROM O WHERE op <> 'd')
SELECT O.id, O.created_at AS deleted_at, O.kafka_offset AS delete_offset,
  LIVE.first_name AS last_first_name, LIVE.last_name AS last_last_name, LIVE.email AS last_email
FROM O LEFT JOIN LIVE ON O.id IS NOT DISTINCT FROM LIVE.id AND LIVE.rn = 1
WHERE O.newest = 1 AND O.op = 'd'
"""

# Ids revived after a delete.
REVIVED_KEYS_SQL = _ORDERED + """
SELECT id, count(*) FILTER (WHERE prev_op = 'd' AND op <> 'd') AS revivals,
  min(created_at) FILTER (WHERE prev_op = 'd' AND op <> 'd') AS first_revived_at,
  bool_or(newest = 1 AND op <> 'd') AS is_live
FROM O GROUP BY id HAVING count(*) FILTER (WHERE prev_op = 'd' AND op <> 'd') > 0
"""

# Type-2 version history.
ROW_VERSION_HISTORY_SQL = _ORDERED + """
SELECT id, kafka_partition, kafka_offset, op, first_name, last_name, email,
  created_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM O WHERE op <> 'd'
"""

# Each change with the image before it.
CHANGE_FEED_WITH_PREIMAGE_SQL = _ORDERED + """
SELECT id, kafka_partition, kafka_offset, op, created_at,
  first_name AS new_first_name, last_name AS new_last_name, email AS new_email,
  CASE WHEN prev_op IS NOT NULL AND prev_op <> 'd' THEN prev_first_name END AS old_first_name,
  CASE WHEN prev_op IS NOT NULL AND prev_op <> 'd' THEN prev_last_name END AS old_last_name,
  CASE WHEN prev_op IS NOT NULL AND prev_op <> 'd' THEN prev_email END AS old_email
FROM O
"""

# Per column, how often updates changed it.
COLUMN_CHANGE_FREQUENCY_SQL = _ORDERED + """,
C AS (SELECT first_name IS DISTINCT FROM prev_first_name AS f, last_name IS DISTINCT FROM prev_last_name AS l,
             email IS DISTINCT FROM prev_email AS e
      FROM O WHERE op = 'u' AND prev_op IS NOT NULL AND prev_op <> 'd')
SELECT 'first_name' AS column_name, count(*) AS compared, count(*) FILTER (WHERE f) AS changed FROM C
UNION ALL SELECT 'last_name', count(*), count(*) FILTER (WHERE l) FROM C
UNION ALL SELECT 'email', count(*), count(*) FILTER (WHERE e) FROM C
UNION ALL SELECT '(none)', count(*), count(*) FILTER (WHERE NOT (f OR l OR e)) FROM C
"""

# Live ids at the end of each UTC day, and changes per day.
LIVE_COUNT_BY_DAY_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL}),
D AS (SELECT CAST(d AS DATE) AS day FROM (
        SELECT unnest(generate_series(CAST(min(created_at AT TIME ZONE 'UTC') AS DATE),
                                      CAST(max(created_at AT TIME ZONE 'UTC') AS DATE), INTERVAL 1 DAY)) AS d FROM L)),
S AS (SELECT D.day, L.id, L.op,
        row_number() OVER (PARTITION BY D.day, L.id ORDER BY L.created_at DESC, L.kafka_offset DESC, L.kafka_partition DESC) AS rn
      FROM D JOIN L ON CAST(L.created_at AT TIME ZONE 'UTC' AS DATE) <= D.day)
SELECT D.day,
  (SELECT count(*) FROM S WHERE S.day = D.day AND rn = 1 AND op <> 'd') AS live,
  (SELECT count(*) FROM L WHERE CAST(L.created_at AT TIME ZONE 'UTC' AS DATE) = D.day) AS changes
FROM D
"""

# Exact changes and distinct ids per UTC day (the job estimates the second).
APPROX_DISTINCT_CHANGED_KEYS_PER_DAY_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL})
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes, count(DISTINCT id) AS approx_keys
FROM L GROUP BY 1
"""

# Ids whose first change is an update or delete.
ORPHAN_CHANGE_KEYS_SQL = _ORDERED + """
SELECT id, op AS first_op, created_at AS first_at, kafka_offset AS first_offset,
  (SELECT count(*) FROM O o2 WHERE o2.id IS NOT DISTINCT FROM O.id) AS changes
FROM O WHERE seq = 1 AND op IN ('u', 'd')
"""
