"""Storage jobs: load the change log in a repeatable batch, archive it by day, export and merge
current-state tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.envelope import utc_date
from changestream.operators.decode import decode_changes
from changestream.operators.state import current_state
from changestream.plans.changelog import CHANGE_LOG_SQL, CURRENT_STATE_SQL, change_log
from changestream.session import run_folder
from changestream.sinks.change_log import append_load, create_change_log, read_change_log
from changestream.sinks.state_table import StateTable
from changestream.sources.tables import table_path
from changestream.sources.topics import read_messages
from changestream.spec import CUSTOMERS, TableSpec


def backfill_change_log(
    spark: SparkSession, topic_location: str, log_path: str, spec: TableSpec, load_id: str, *, fmt: str = "parquet"
) -> dict:
    """Load everything now in the topic into the log under ``load_id`` and report what moved.

    Rerunning the same load id replaces that load's output,
    so a repeated backfill never duplicates rows.
    """
    msgs = read_messages(spark, topic_location, topics=[spec.topic], fmt=fmt if fmt == "kafka" else "parquet")
    create_change_log(spark, log_path, spec)
    rows = decode_changes(msgs, spec)
    append_load(rows, log_path, spec, load_id)
    read = msgs.select("topic", "partition", "offset").distinct().count()
    written = spark.read.parquet(f"{log_path}/load_id={load_id}").count()
    report = spark.createDataFrame([(load_id, read, written)], "load_id string, messages_read long, rows_written long")
    report.coalesce(1).write.mode("overwrite").json(f"{log_path}/_loads/load_id={load_id}")
    return {"load_id": load_id, "messages_read": read, "rows_written": written}


def batch_backfill_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the customers topic into a new change log and read the log back."""
    log_path = run_folder(spark, "change_log")
    backfill_change_log(spark, table_path(folder, "topic_messages"), log_path, CUSTOMERS, "backfill")
    return read_change_log(spark, log_path, CUSTOMERS)


def archive_by_day(log: DataFrame, path: str, days: Sequence | None = None) -> None:
    """Write log rows partitioned by UTC ``event_date``; only the days present in ``log`` are replaced.

    Rows are brought together by day first, so each day has few files; days larger than a partition are split.
    """
    out = log.withColumn("event_date", utc_date("created_at"))
    if days is not None:
        out = out.filter(F.col("event_date").isin(*days))
    by_day = out.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("event_date").parquet(path)


def archive_change_log_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The customers change log written partitioned by day, read back."""
    path = run_folder(spark, "change_log_by_day")
    archive_by_day(change_log(spark, folder), path)
    cols = [f for f, _ in CUSTOMERS.log_fields()]
    return spark.read.parquet(path).select(*cols, "event_date")


def export_snapshot(state: DataFrame, snapshot_at, path: str, cols: Sequence[str]) -> DataFrame:
    """Replace the snapshot table at ``path`` with ``state`` stamped ``snapshot_at``; returns the table read back.

    ``state`` must not be read from ``path``.
    """
    stamped = state.select(*cols, F.lit(snapshot_at).cast("timestamp").alias("snapshot_at"))
    stamped.write.mode("overwrite").parquet(path)
    return state.sparkSession.read.schema(stamped.schema).parquet(path)


def export_current_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Customers current state written as a snapshot stamped with the newest change time."""
    log = change_log(spark, folder, dedupe=False)
    as_of = log.agg(F.max("created_at")).scalar()
    state = current_state(log, CUSTOMERS.key_names)
    return export_snapshot(state, as_of, run_folder(spark, "state_snapshot"), ["id", *CUSTOMERS.column_names])


def offset_slices(log: DataFrame, cuts: Sequence[int]) -> list[DataFrame]:
    """The log split at offset cut points: [-inf, c1), [c1, c2), ..., [cn, inf)."""
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("kafka_offset") >= lo)
        if hi is not None:
            cond = cond & (F.col("kafka_offset") < hi)
        out.append(log.filter(cond))
    return out


def merge_changes_into_state_table(
    spark: SparkSession, folder: str, cuts: Sequence[int] = (50_000, 200_000, 1_000_000)
) -> DataFrame:
    """Keep a stored customers state table current by merging the log slice by slice."""
    table = StateTable(spark, run_folder(spark, "state_table"), CUSTOMERS.key_names, CUSTOMERS.log_schema())
    log = change_log(spark, folder, dedupe=False)
    for piece in offset_slices(log, cuts):
        table.merge(piece)
    return table.read().select(*[f for f, _ in CUSTOMERS.log_fields()])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

# The backfilled log equals the decoded log.
BATCH_BACKFILL_CHANGE_LOG_SQL = CHANGE_LOG_SQL

# The log with its UTC event date.
ARCHIVE_CHANGE_LOG_BY_DAY_SQL = f"""
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date FROM ({CHANGE_LOG_SQL})
"""

# Current state stamped with the newest change time.
EXPORT_CURRENT_STATE_SNAPSHOT_SQL = f"""
SELECT id, first_name, last_name, email, (SELECT max(created_at) FROM ({CHANGE_LOG_SQL})) AS snapshot_at
FROM ({CURRENT_STATE_SQL})
"""

# The merged table equals the current state.
MERGE_CHANGES_INTO_STATE_TABLE_SQL = CURRENT_STATE_SQL
