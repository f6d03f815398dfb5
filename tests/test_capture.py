"""Capture jobs: DML application, snapshots, republishing, source reads and reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changestream.operators.decode import decode_changes
from changestream.operators.state import current_state
from changestream.plans import capture as C
from changestream.plans.changelog import change_log
from changestream.spec import CUSTOMERS, CUSTOMERS_WITH_PHONE
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]

EXACT = [
    ("dml_statement_validation", C.dml_statement_validation, C.DML_STATEMENT_VALIDATION_SQL),
    ("capture_dml_changes", C.capture_dml_changes, C.CAPTURE_DML_CHANGES_SQL),
    ("read_source_table", C.read_source_table_job, C.READ_SOURCE_TABLE_SQL),
    ("reconcile_state_with_source", C.reconcile_state_with_source, C.RECONCILE_STATE_WITH_SOURCE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_source_read_is_split_into_ranges(spark):
    df = C.read_source_table_job(spark, data_dir("sf0.01"), ranges=3)
    assert df.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_snapshot_messages_decode_back_to_the_table(spark, folder):
    out = C.capture_initial_snapshot(spark, folder)
    cols = ["topic", "partition", "id", "op", *CUSTOMERS_WITH_PHONE.column_names]
    assert_same_rows(rows_of_spark(out.select(*cols)), rows_of_duck(duck(folder), C.CAPTURE_INITIAL_SNAPSHOT_SQL))
    msgs = out.select(
        F.col("kafka_key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    state = current_state(decode_changes(msgs, CUSTOMERS_WITH_PHONE), ["id"])
    got = rows_of_spark(state.select("id", *CUSTOMERS_WITH_PHONE.column_names))
    want = rows_of_duck(duck(folder), "SELECT id, first_name, last_name, email, phone FROM source_customers")
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_republished_messages_decode_back_to_the_log(spark, folder):
    out = C.encode_envelopes_job(spark, folder)
    positions = out.select("topic", "partition", "kafka_partition", "kafka_offset", "tombstone")
    assert_same_rows(rows_of_spark(positions), rows_of_duck(duck(folder), C.ENCODE_ENVELOPES_SQL))
    msgs = out.select(
        F.col("kafka_key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.timestamp_millis(F.get_json_object("value", "$.payload.ts_ms").cast("bigint")).alias("timestamp"),
    ).filter(~F.col("tombstone"))
    cols = ["kafka_partition", "op", "id", *CUSTOMERS.column_names, "created_at"]
    decoded = decode_changes(msgs, CUSTOMERS).select(*cols)
    original = change_log(spark, folder).select(*cols)
    assert_same_rows(rows_of_spark(decoded), rows_of_spark(original))
    tombstones = out.filter("tombstone")
    assert tombstones.filter(F.col("value").isNotNull()).count() == 0
