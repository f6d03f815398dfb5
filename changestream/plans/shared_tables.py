"""A stand-in customers change log built from the shared ``customer`` and ``events`` tables.

``customer`` is the initial snapshot (op ``r``). Each user's events, in
``event_id`` order, are changes to that user's row: an ``error`` event deletes
the row (a second ``error`` in a row changes nothing and is dropped), the next
event after a delete inserts it again, and every other event is an update.
The changes are encoded as keyed JSON messages and decoded back, so the whole
capture-and-decode path runs over data that grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.functions.envelope import utc_timestamp_from_local
from changestream.operators.decode import decode_changes
from changestream.operators.encode import encode_changes, partition_by_key
from changestream.operators.sequence import number_bucket, previous_row
from changestream.operators.state import current_state
from changestream.sources.tables import read_table
from changestream.spec import CUSTOMERS, OP_CREATE, OP_DELETE, OP_READ, OP_UPDATE

SNAPSHOT_TIME = "2023-12-31 00:00:00"  # time given to the snapshot rows (UTC)
EVENT_OFFSET_BASE = 1_000_000  # event changes sit at offset base + 2 * event_id
OUTPUT_COLUMNS = ["id", "op", "kafka_offset", "created_at", "first_name", "last_name", "email"]


def _as_instant(df: DataFrame, col: str):
    if isinstance(df.schema[col].dataType, T.TimestampNTZType):
        return utc_timestamp_from_local(col)
    return F.col(col)


def changes_from_shared_tables(customer: DataFrame, events: DataFrame) -> DataFrame:
    """Change rows (id, op, kafka_offset, created_at, first_name, last_name, email)."""
    snapshot = customer.select(
        F.col("c_custkey").alias("id"),
        F.lit(OP_READ).alias("op"),
        F.col("c_custkey").alias("kafka_offset"),
        utc_timestamp_from_local(F.lit(SNAPSHOT_TIME).cast("timestamp_ntz")).alias("created_at"),
        F.col("c_name").alias("first_name"),
        F.col("c_mktsegment").alias("last_name"),
        F.concat(F.lit("c"), F.col("c_custkey").cast("string"), F.lit("@example.com")).alias("email"),
    )
    ev = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    ev = previous_row(
        ev,
        ["user_id"],
        ["event_type"],
        "prev",
        order=["event_id", "ts"],
        bucket=number_bucket("event_id"),
        distinct_on=[c for c in ev.columns if c != "user_id"],
    )
    is_error = F.col("event_type") == F.lit("error")
    after_error = F.coalesce(F.col("prev.event_type") == F.lit("error"), F.lit(False))
    ev = ev.filter(~(is_error & after_error))
    live = ~is_error
    changes = ev.select(
        F.col("user_id").alias("id"),
        F.when(is_error, F.lit(OP_DELETE)).when(after_error, F.lit(OP_CREATE)).otherwise(F.lit(OP_UPDATE)).alias("op"),
        (F.lit(EVENT_OFFSET_BASE) + 2 * F.col("event_id")).alias("kafka_offset"),
        _as_instant(events, "ts").alias("created_at"),
        F.when(live, F.concat(F.lit("user"), F.col("user_id").cast("string"))).alias("first_name"),
        F.when(live, F.col("event_type")).alias("last_name"),
        F.when(live, F.concat(F.lit("e"), F.col("event_id").cast("string"), F.lit("@example.com"))).alias("email"),
    )
    return snapshot.unionByName(changes)


def round_trip(changes: DataFrame) -> DataFrame:
    """Encode changes as customers messages (tombstones included) and decode them back."""
    messages = encode_changes(changes, CUSTOMERS, offset=F.col("kafka_offset"), partition=partition_by_key(CUSTOMERS, 3))
    log = decode_changes(messages, CUSTOMERS, dedupe=False)
    return log.select(*OUTPUT_COLUMNS)


def change_log_from_shared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in customers change log, one row per change, after an encode/decode round trip."""
    changes = changes_from_shared_tables(read_table(spark, folder, "customer"), read_table(spark, folder, "events"))
    return round_trip(changes)


def current_state_from_shared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The current customers table rebuilt from the stand-in change log."""
    log = change_log_from_shared_tables(spark, folder)
    return current_state(log, ["id"], order=("created_at", "kafka_offset"))


# DuckDB SQL of the same change log, over views named like the input tables.
CHANGE_LOG_FROM_SHARED_TABLES_SQL = """
WITH ev AS (
  SELECT DISTINCT * FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), e AS (
  SELECT event_id, ts, user_id, event_type,
         coalesce(lag(event_type) OVER (PARTITION BY user_id ORDER BY event_id, ts), '') = 'error' AS was_deleted
  FROM ev
)
SELECT c_custkey AS id, 'r' AS op, c_custkey AS kafka_offset,
       CAST('2023-12-31 00:00:00' AS TIMESTAMP) AS created_at,
       c_name AS first_name, c_mktsegment AS last_name,
       'c' || CAST(c_custkey AS VARCHAR) || '@example.com' AS email
FROM customer
UNION ALL
SELECT user_id,
       CASE WHEN event_type = 'error' THEN 'd' WHEN was_deleted THEN 'c' ELSE 'u' END,
       1000000 + 2 * event_id,
       CAST(ts AS TIMESTAMP),
       CASE WHEN event_type <> 'error' THEN 'user' || CAST(user_id AS VARCHAR) END,
       CASE WHEN event_type <> 'error' THEN event_type END,
       CASE WHEN event_type <> 'error' THEN 'e' || CAST(event_id AS VARCHAR) || '@example.com' END
FROM e
WHERE NOT (event_type = 'error' AND was_deleted)
"""

# DuckDB SQL of the current state of that log.
CURRENT_STATE_FROM_SHARED_TABLES_SQL = f"""
WITH log AS ({CHANGE_LOG_FROM_SHARED_TABLES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, kafka_offset DESC) AS rn FROM log
)
SELECT id, op, kafka_offset, created_at, first_name, last_name, email FROM ranked WHERE rn = 1 AND op <> 'd'
"""
