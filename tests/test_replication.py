"""Replicas on a fixed target, corrections from the source, erasure, and the reports on what was replicated."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changestream.operators.topic_stats import consumer_lag, incomplete_transactions
from changestream.plans import replication as R
from changestream.plans.changelog import CHANGE_LOG_SQL, CURRENT_STATE_SQL, change_log, utc
from changestream.plans.storage import offset_slices
from changestream.sinks.change_log import append_load, create_change_log, read_change_log
from changestream.sinks.erasure import erase_deleted, trim_log
from changestream.sinks.replica import Replica
from changestream.sources.tables import read_table
from changestream.spec import ADDRESSES, CUSTOMERS, TOPIC_PREFIX
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]


def _scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))


def _files(path):
    """Every file under ``path`` with its time of writing, markers and hidden files aside."""
    return {
        os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")
    }


def test_replica_repeats_a_run_that_broke_off(spark, monkeypatch):
    folder = odd_dir()
    topics = spark.read.parquet(f"{folder}/topic_messages.parquet")
    replica = Replica(spark, _scratch(spark, "replica-"), TOPIC_PREFIX, [CUSTOMERS, ADDRESSES])
    replica.update(topics.where("offset < 3000"))
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(replica._progress, "merge", lambda rows: (_ for _ in ()).throw(OSError("the disk is full")))
        replica.update(topics.where("offset < 50000"))
    replica.update(topics)
    assert_same_rows(rows_of_spark(replica.summary()), rows_of_duck(duck(folder), R.REPLICATE_ALL_TABLES_SQL))


def _log_in_loads(spark, folder):
    path = f"{_scratch(spark, 'log-')}/log"
    create_change_log(spark, path, CUSTOMERS)
    for k, piece in enumerate(offset_slices(change_log(spark, folder), (1_000, 20_000))):
        append_load(piece, path, CUSTOMERS, f"part-{k}")
    return path


def test_erased_text_is_in_no_file(spark):
    path = _log_in_loads(spark, odd_dir())
    state = rows_of_duck(duck(odd_dir()), CURRENT_STATE_SQL)
    assert erase_deleted(spark, path, CUSTOMERS)
    clean = read_change_log(spark, path, CUSTOMERS)
    assert_same_rows(rows_of_spark(clean), rows_of_duck(duck(odd_dir()), R.ERASE_DELETED_CUSTOMERS_SQL))
    live = {r[4] for r in state}
    for file in _files(path):
        table = pq.read_table(file, partitioning=None)
        if "email" in table.column_names:
            for row in table.select(["id", *CUSTOMERS.column_names]).to_pylist():
                assert row["id"] in live or set(row.values()) <= {row["id"], None}
    before = _files(path)
    assert erase_deleted(spark, path, CUSTOMERS) == [] and _files(path) == before


def test_broken_off_erasure_is_finished(spark, monkeypatch):
    path = _log_in_loads(spark, odd_dir())
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr("changestream.sinks.erasure._take_place", lambda *a: (_ for _ in ()).throw(OSError("no connection")))
        erase_deleted(spark, path, CUSTOMERS)
    erase_deleted(spark, path, CUSTOMERS)
    clean = read_change_log(spark, path, CUSTOMERS)
    assert_same_rows(rows_of_spark(clean), rows_of_duck(duck(odd_dir()), R.ERASE_DELETED_CUSTOMERS_SQL))
    assert not os.path.exists(f"{path}/_rewritten")


def test_trimming_in_steps_leaves_what_states_need(spark):
    path = _log_in_loads(spark, odd_dir())
    for moment in ("2026-03-05 00:00:00", "2026-03-12 00:00:00", "2026-03-20 00:00:00"):
        assert trim_log(spark, path, CUSTOMERS, utc(moment))
    log = rows_of_spark(read_change_log(spark, path, CUSTOMERS))
    assert_same_rows(log, rows_of_duck(duck(odd_dir()), R.TRIM_CHANGE_LOG_SQL))
    stored = sum(pq.read_metadata(f).num_rows for f in _files(path) if "/load_id=" in f)
    assert stored == len(log) and trim_log(spark, path, CUSTOMERS, utc(moment)) == []
    assert trim_log(spark, path, CUSTOMERS, utc("2030-01-01 00:00:00"))  # only live rows stay
    assert_same_rows(rows_of_spark(read_change_log(spark, path, CUSTOMERS)), rows_of_duck(duck(odd_dir()), CURRENT_STATE_SQL))


def test_repaired_log_gives_the_source_and_needs_no_more_repair(spark):
    folder = odd_dir()
    path = _log_in_loads(spark, folder)
    source = read_table(spark, folder, "source_customers")
    assert R.repair_log(spark, path, source, CUSTOMERS).count() > 0
    assert R.repair_log(spark, path, source, CUSTOMERS).count() == 0
    assert read_change_log(spark, path, CUSTOMERS).where("kafka_offset is not null").count() == len(rows_of_duck(duck(folder), CHANGE_LOG_SQL))


def test_lag_counts_by_hand(spark):
    offsets = [(t, p, o) for t, p, o in [("t", 0, 5), ("t", 0, 5), ("t", 0, 70_000), ("t", 0, 70_009), ("t", 0, 200_000), ("t", 1, 3)]]
    messages = spark.createDataFrame(offsets, "topic string, partition int, offset bigint")
    commits = [
        (1, "g", "t", 0, 0, 1), (2, "g", "t", 0, 70_001, 1), (3, "G", "t", 0, 900_000, 1), (4, "h", "t", 1, 3, 1),
        (5, "h", "t", 1, None, 2), (6, "g", "t", 9, 4, 1), (7, "i", "t", 0, 0, 1), (8, "j", "t", 0, 65_536, 3),
    ]
    table = spark.createDataFrame(
        commits, "commit_id bigint, group_id string, topic string, partition int, committed_offset bigint, at bigint"
    ).withColumn("committed_at", F.timestamp_seconds("at"))
    got = consumer_lag(table, messages).select("group_id", "partition", "next_offset", "offset_lag", "unread_messages")
    assert sorted(map(tuple, got.collect())) == [
        ("G", 0, 200_001, 0, 0),
        ("g", 0, 200_001, 130_000, 2),
        ("g", 9, None, None, 0),
        ("i", 0, 200_001, 200_001, 4),
        ("j", 0, 200_001, 134_465, 3),
    ]


def test_incomplete_transactions_by_hand(spark):
    events = spark.createDataFrame(
        [("db.a.x", 1, 10, "c"), ("db.a.x", 1, 10, "c"), ("db.a.x", 1, 11, "r"), ("db.a.y", 1, 12, "d"), ("db.a.x", 3, 13, "u")],
        "topic string, tx_id bigint, lsn bigint, op string",
    )
    x, y = ("a.x", 2), ("a.y", 1)
    markers = spark.createDataFrame(
        [(1, "END", [x, y]), (1, "END", [x, y]), (2, "END", [y, y, (None, 3), ("a.z", None)]), (3, "BEGIN", None), (4, "END", None)],
        "tx_id bigint, status string, data_collections array<struct<data_collection string, event_count bigint>>",
    )
    assert sorted(map(tuple, incomplete_transactions(events, markers, "db").collect())) == [(1, "a.x", 2, 1, 1), (2, "a.y", 2, 0, 2)]
