"""Replication jobs: keep a replica of the whole database up to date, correct it from its source, erase deleted people's data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators.corrections import corrections, restoring_statements
from changestream.operators.state import state_as_of
from changestream.plans.changelog import CHANGE_LOG_SQL, CURRENT_STATE_SQL, STATE_AS_OF_TIME_SQL, change_log, utc
from changestream.plans.quality import ADDRESS_CURRENT_STATE_SQL
from changestream.plans.topic_reports import DISTINCT_MESSAGES, VALUE_JSON, WELL_FORMED, messages
from changestream.session import run_folder
from changestream.sinks.change_log import append_load, create_change_log, log_table, read_change_log
from changestream.sinks.erasure import erase_deleted, trim_log
from changestream.sinks.replica import Replica
from changestream.sources.tables import read_table
from changestream.spec import ADDRESSES, CUSTOMERS, CUSTOMERS_TOPIC, TOPIC_PREFIX, TableSpec


def replicate_all_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replicate every table topic in three runs on one target, as scheduled runs find the topics while they fill.

    The first run sees the start of the customers topic only, the second the start of every topic, the last
    everything. Returns the replica's summary; ``target`` is a new folder unless given.
    """
    replica = Replica(spark, target or run_folder(spark, "replica"), TOPIC_PREFIX, [CUSTOMERS, ADDRESSES])
    topics = messages(spark, folder)
    replica.update(topics.where((F.col("topic") == CUSTOMERS_TOPIC) & (F.col("offset") < 5_000)))
    replica.update(topics.where(F.col("offset") < 200_000))
    replica.update(topics)
    return replica.summary()


def repair_log(spark: SparkSession, path: str, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Append to the log at ``path`` what makes its current state equal to ``source``; returns these corrections.

    The state is read back afterwards; it is an error if it still differs.
    """
    load = f"repair-{uuid.uuid4().hex[:12]}"
    append_load(corrections(read_change_log(spark, path, spec), source, spec), path, spec, load)
    if not corrections(read_change_log(spark, path, spec), source, spec).isEmpty():
        raise RuntimeError(f"the state of {path} still differs from its source after the corrections of load {load}")
    return spark.read.schema(spec.log_schema()).parquet(log_table(spark, path, spec).folder(load))


def _new_log(spark: SparkSession, folder: str) -> str:
    path = run_folder(spark, "change_log")
    create_change_log(spark, path, CUSTOMERS)
    append_load(change_log(spark, folder), path, CUSTOMERS, "backfill")
    return path


def repair_replica_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the customers change log from the source table; returns the corrections."""
    source = read_table(spark, folder, "source_customers")
    found = repair_log(spark, _new_log(spark, folder), source, CUSTOMERS)
    return found.select(*CUSTOMERS.key_names, "op", *CUSTOMERS.column_names, "created_at")


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the names and emails of deleted customers from the stored change log; returns the log."""
    path = _new_log(spark, folder)
    erase_deleted(spark, path, CUSTOMERS)
    return read_change_log(spark, path, CUSTOMERS)


def trim_change_log(spark: SparkSession, folder: str, keep_from: str = "2026-03-20 00:00:00") -> DataFrame:
    """Drop the changes that no state from ``keep_from`` (UTC) on needs from the stored change log; returns the log."""
    path = _new_log(spark, folder)
    trim_log(spark, path, CUSTOMERS, utc(keep_from))
    return read_change_log(spark, path, CUSTOMERS)


def restore_customers_to_time(spark: SparkSession, folder: str, as_of: str = "2026-03-15 12:00:00") -> DataFrame:
    """The statements that bring the live customers table back to how it was at ``as_of`` (UTC)."""
    target = state_as_of(change_log(spark, folder, dedupe=False), CUSTOMERS.key_names, utc(as_of))
    return restoring_statements(target, read_table(spark, folder, "source_customers"), "id", CUSTOMERS.column_names)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

# Messages, tombstones, malformed values, changes and live keys per table topic.
REPLICATE_ALL_TABLES_SQL = f"""
WITH M AS (SELECT topic, value, {VALUE_JSON} AS v FROM {DISTINCT_MESSAGES} WHERE starts_with(topic, 'shopdb.inventory.')),
K AS (SELECT 'shopdb.inventory.customers' AS topic, count(*) AS live_keys FROM ({CURRENT_STATE_SQL})
      UNION ALL SELECT 'shopdb.inventory.addresses', count(*) FROM ({ADDRESS_CURRENT_STATE_SQL}))
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
  count(*) FILTER (WHERE value IS NOT NULL AND NOT {WELL_FORMED}) AS malformed,
  count(*) FILTER (WHERE value IS NOT NULL AND {WELL_FORMED}) AS changes, any_value(live_keys) AS live_keys
FROM M JOIN K USING (topic) GROUP BY topic
"""

# What differs between the replicated customers and the source, as the source has it.
REPAIR_REPLICA_FROM_SOURCE_SQL = f"""
WITH S AS ({CURRENT_STATE_SQL}), R AS (SELECT *, true AS there FROM source_customers),
J AS (SELECT coalesce(R.id, S.id) AS id, R.there, R.first_name, R.last_name, R.email
      FROM S FULL JOIN R ON S.id IS NOT DISTINCT FROM R.id
      WHERE S.op IS NULL OR R.there IS NULL OR (S.first_name, S.last_name, S.email) IS DISTINCT FROM (R.first_name, R.last_name, R.email))
SELECT id, CASE WHEN there THEN 'r' ELSE 'd' END AS op, first_name, last_name, email,
  (SELECT max(created_at) + INTERVAL 1 MICROSECOND FROM ({CHANGE_LOG_SQL})) AS created_at
FROM J
"""

# The change log without the text of customers whose newest change is a delete.
ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL}),
G AS (SELECT *, first_value(op) OVER (PARTITION BY id ORDER BY created_at DESC, kafka_offset DESC, kafka_partition DESC) = 'd' AS gone FROM L)
SELECT kafka_key, kafka_partition, kafka_offset, op, id, CASE WHEN NOT gone THEN first_name END AS first_name,
  CASE WHEN NOT gone THEN last_name END AS last_name, CASE WHEN NOT gone THEN email END AS email, created_at, updated_at
FROM G
"""

# Changes since the retention time, and before it each customer's newest unless it is a delete.
TRIM_CHANGE_LOG_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL}),
R AS (SELECT *, created_at >= TIMESTAMPTZ '2026-03-20 00:00:00+00' AS recent FROM L),
N AS (SELECT *, row_number() OVER (PARTITION BY id, recent ORDER BY created_at DESC, kafka_offset DESC, kafka_partition DESC) AS newest FROM R)
SELECT kafka_key, kafka_partition, kafka_offset, op, id, first_name, last_name, email, created_at, updated_at
FROM N WHERE recent OR (newest = 1 AND op <> 'd')
"""

# Differences between the source and the state at a past moment, as statements.
RESTORE_CUSTOMERS_TO_TIME_SQL = f"""
WITH T AS (SELECT * FROM ({STATE_AS_OF_TIME_SQL}) WHERE id IS NOT NULL), S AS (SELECT * FROM source_customers),
D AS (SELECT coalesce(T.id, S.id) AS id, T.first_name, T.last_name, T.email,
        CASE WHEN S.id IS NULL THEN 'INSERT' WHEN T.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS kind,
        T.first_name IS DISTINCT FROM S.first_name AS f, T.last_name IS DISTINCT FROM S.last_name AS l,
        T.email IS DISTINCT FROM S.email AS e FROM T FULL JOIN S ON T.id = S.id)
SELECT kind, id, CASE WHEN f OR kind = 'INSERT' THEN first_name END AS first_name,
  CASE WHEN l OR kind = 'INSERT' THEN last_name END AS last_name, CASE WHEN e OR kind = 'INSERT' THEN email END AS email,
  CASE WHEN kind = 'UPDATE' THEN list_filter([CASE WHEN f THEN 'first_name' END, CASE WHEN l THEN 'last_name' END,
    CASE WHEN e THEN 'email' END], lambda c: c IS NOT NULL) END AS set_columns
FROM D WHERE kind <> 'UPDATE' OR f OR l OR e
"""
