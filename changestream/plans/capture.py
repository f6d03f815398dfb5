"""Capture jobs: publish a table snapshot, apply a DML batch as change events, republish the log,
read the source table in id ranges and reconcile the replica with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.envelope import text
from changestream.operators.capture import apply_statements, snapshot_changes
from changestream.operators.encode import encode_changes, partition_by_key
from changestream.operators.state import current_state
from changestream.plans.changelog import CHANGE_LOG_SQL, CURRENT_STATE_SQL, change_log
from changestream.session import run_folder
from changestream.sinks.topics import read_written, write_messages
from changestream.sources.source_table import read_source_table
from changestream.sources.tables import read_table, table_path
from changestream.sources.topics import read_messages
from changestream.spec import CUSTOMERS, CUSTOMERS_WITH_PHONE

ROW = CUSTOMERS_WITH_PHONE.column_names


def _parse_payload(df: DataFrame) -> list:
    """Columns that repeat a customers message's key and payload: id, op and the after image."""
    v = F.from_json(text("value"), CUSTOMERS_WITH_PHONE.value_schema_ddl())
    k = F.from_json(text("key"), CUSTOMERS_WITH_PHONE.key_schema_ddl())
    return [
        k["payload"]["id"].alias("id"),
        v["payload"]["op"].alias("op"),
        *[v["payload"]["after"][c].alias(c) for c in ROW],
    ]


def capture_initial_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every source_customers row as a snapshot message and read the topic back."""
    table = read_table(spark, folder, "source_customers")
    changes = snapshot_changes(table, CUSTOMERS_WITH_PHONE)
    msgs = encode_changes(
        changes,
        CUSTOMERS_WITH_PHONE,
        offset=F.col("id"),
        partition=partition_by_key(CUSTOMERS_WITH_PHONE, 3),
        timestamp=F.current_timestamp(),
        tombstones=False,
    )
    topic = run_folder(spark, "snapshot_topic")
    write_messages(msgs, topic)
    back = read_written(spark, topic)
    return back.select(
        "topic", "partition", text("key").alias("kafka_key"), text("value").alias("value"), *_parse_payload(back)
    )


def _dml(spark: SparkSession, folder: str):
    return apply_statements(
        read_table(spark, folder, "source_customers"), read_table(spark, folder, "dml_statements"), CUSTOMERS_WITH_PHONE
    )


def capture_dml_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the DML batch, publish one message per changed row (a tombstone after each delete),
    write the changed table, and return the published messages."""
    batch = _dml(spark, folder)
    msgs = encode_changes(
        batch.changes.withColumn("created_at", F.current_timestamp()),
        CUSTOMERS_WITH_PHONE,
        offset=F.col("stmt_id") * 2,
        partition=partition_by_key(CUSTOMERS_WITH_PHONE, 3),
        keep=["stmt_id"],
    )
    topic = run_folder(spark, "dml_topic")
    write_messages(msgs, topic, extra=("stmt_id", "tombstone"))
    batch.table.write.mode("errorifexists").parquet(run_folder(spark, "customers_after_dml"))
    back = read_written(spark, topic)
    return back.select("stmt_id", "tombstone", *_parse_payload(back), "topic", "partition").select(
        "stmt_id", "tombstone", "op", "id", *ROW, "topic", "partition"
    )


def dml_statement_validation(spark: SparkSession, folder: str) -> DataFrame:
    """What each DML statement would do against the table the earlier ones leave."""
    return _dml(spark, folder).outcomes


def read_source_table_job(
    spark: SparkSession, folder: str, columns: tuple[str, ...] = ("id", "first_name", "last_name", "email"), ranges: int = 3
) -> DataFrame:
    """Chosen columns of the customers source table, split into parallel id ranges."""
    return read_source_table(spark, table_path(folder, "source_customers"), list(columns), "id", ranges, fmt="parquet")


def encode_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode the decoded customers log as keyed JSON messages on a new topic and read them back."""
    log = change_log(spark, folder)
    partitions = read_messages(spark, table_path(folder, "topic_messages"), topics=[CUSTOMERS.topic])
    width = (partitions.agg(F.max("partition")).first()[0] or 0) + 1
    msgs = encode_changes(
        log,
        CUSTOMERS,
        offset=(F.col("kafka_offset") * width + F.col("kafka_partition")) * 2,
        partition=partition_by_key(CUSTOMERS, 3),
        keep=["kafka_partition", "kafka_offset"],
    )
    topic = run_folder(spark, "republished_topic")
    write_messages(msgs, topic, extra=("kafka_partition", "kafka_offset", "tombstone"))
    back = read_written(spark, topic)
    return back.select(
        "topic",
        "partition",
        "kafka_partition",
        "kafka_offset",
        "tombstone",
        text("key").alias("kafka_key"),
        text("value").alias("value"),
    )


def reconcile_state_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every customer id by comparing the replicated state with the source table."""
    state = current_state(change_log(spark, folder, dedupe=False), CUSTOMERS.key_names)
    source = read_table(spark, folder, "source_customers")
    cols = CUSTOMERS.column_names
    a = state.select("id", *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_in_replica"))
    b = source.select("id", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_source"))
    j = a.join(b, "id", "full_outer")
    diffs = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(f"r_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in cols]),
            lambda x: x.isNotNull(),
        )
    )
    in_r, in_s = F.col("_in_replica").isNotNull(), F.col("_in_source").isNotNull()
    status = (
        F.when(~in_r, F.lit("missing_in_replica"))
        .when(~in_s, F.lit("extra_in_replica"))
        .when(F.size(diffs) > 0, F.lit("differs"))
        .otherwise(F.lit("match"))
    )
    empty = F.array().cast("array<string>")
    return j.select("id", status.alias("status"), F.when(status == F.lit("differs"), diffs).otherwise(empty).alias("diff_columns"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_STATEMENTS = """
S AS (SELECT d.stmt_id, d.kind, d.id, d.first_name, d.last_name, d.email, d.phone, d.set_columns,
        s.id IS NOT NULL AS init, s.first_name AS src_first_name, s.last_name AS src_last_name,
        s.email AS src_email, s.phone AS src_phone,
        CASE WHEN d.kind = 'INSERT' THEN true WHEN d.kind = 'DELETE' THEN false END AS marker
      FROM dml_statements d LEFT JOIN source_customers s ON d.id = s.id),
E AS (SELECT *, coalesce(last_value(marker IGNORE NULLS) OVER (PARTITION BY id ORDER BY stmt_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), init) AS exists_before FROM S),
O AS (SELECT *, CASE
        WHEN kind = 'INSERT' AND exists_before THEN 'key_clash'
        WHEN kind IN ('UPDATE', 'DELETE') AND NOT exists_before THEN 'no_target'
        WHEN kind = 'UPDATE' AND (set_columns IS NULL OR len(set_columns) = 0 OR NOT list_bool_and(
          list_transform(set_columns, lambda c: c IN ('first_name', 'last_name', 'email', 'phone')))) THEN 'bad_columns'
        ELSE 'applied' END AS outcome FROM E)
"""

# What each DML statement does.
DML_STATEMENT_VALIDATION_SQL = f"WITH {_STATEMENTS} SELECT stmt_id, kind, id, outcome FROM O"

_ASSIGNED = " ".join(
    f"""last_value(CASE WHEN outcome = 'applied' AND (kind = 'INSERT' OR (kind = 'UPDATE' AND list_contains(set_columns, '{c}')))
         THEN {{'v': {c}}} END IGNORE NULLS) OVER w AS a_{c},"""
    for c in ROW
)

# Messages the DML batch publishes.
CAPTURE_DML_CHANGES_SQL = f"""
WITH {_STATEMENTS},
V AS (SELECT *, {_ASSIGNED} 0 AS _ FROM O
      WINDOW w AS (PARTITION BY id ORDER BY stmt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT stmt_id, false AS tombstone, CASE kind WHEN 'INSERT' THEN 'c' WHEN 'UPDATE' THEN 'u' ELSE 'd' END AS op, id,
  {", ".join(f"CASE WHEN kind <> 'DELETE' THEN CASE WHEN a_{c} IS NOT NULL THEN a_{c}.v ELSE src_{c} END END AS {c}" for c in ROW)},
  'shopdb.inventory.customers' AS topic, CAST(id % 3 AS INTEGER) AS partition
FROM V WHERE outcome = 'applied'
UNION ALL
SELECT stmt_id, true, NULL, id, NULL, NULL, NULL, NULL, 'shopdb.inventory.customers', CAST(id % 3 AS INTEGER)
FROM V WHERE outcome = 'applied' AND kind = 'DELETE'
"""

# The chosen columns of the source table.
READ_SOURCE_TABLE_SQL = "SELECT id, first_name, last_name, email FROM source_customers"

# Every source row as a snapshot message (value and key texts are checked by decoding).
CAPTURE_INITIAL_SNAPSHOT_SQL = """
SELECT 'shopdb.inventory.customers' AS topic, CAST(id % 3 AS INTEGER) AS partition, id, 'r' AS op,
  first_name, last_name, email, phone FROM source_customers
"""

# Replica state against the source table.
RECONCILE_STATE_WITH_SOURCE_SQL = f"""
WITH R AS (SELECT *, true AS present FROM ({CURRENT_STATE_SQL})),
S AS (SELECT *, true AS present FROM source_customers),
J AS (SELECT coalesce(R.id, s.id) AS id, R.present IS NOT NULL AS in_r, s.present IS NOT NULL AS in_s,
        list_sort(list_filter([CASE WHEN R.email IS DISTINCT FROM s.email THEN 'email' END,
                               CASE WHEN R.first_name IS DISTINCT FROM s.first_name THEN 'first_name' END,
                               CASE WHEN R.last_name IS DISTINCT FROM s.last_name THEN 'last_name' END], lambda x: x IS NOT NULL)) AS d
      FROM R FULL OUTER JOIN S s ON R.id = s.id)
SELECT id, CASE WHEN NOT in_r THEN 'missing_in_replica' WHEN NOT in_s THEN 'extra_in_replica'
  WHEN len(d) > 0 THEN 'differs' ELSE 'match' END AS status,
  CASE WHEN in_r AND in_s AND len(d) > 0 THEN d ELSE CAST([] AS VARCHAR[]) END AS diff_columns
FROM J
"""

# The republished messages' positions (texts are checked by decoding).
ENCODE_ENVELOPES_SQL = f"""
WITH L AS ({CHANGE_LOG_SQL})
SELECT 'shopdb.inventory.customers' AS topic, CAST(id % 3 AS INTEGER) AS partition, kafka_partition, kafka_offset, false AS tombstone FROM L
UNION ALL
SELECT 'shopdb.inventory.customers', CAST(id % 3 AS INTEGER), kafka_partition, kafka_offset, true FROM L WHERE op = 'd'
"""
