"""Storage jobs: repeatable backfill, day archive, snapshot export and slice-by-slice merging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changestream.plans import storage as S
from changestream.plans.changelog import change_log
from changestream.sinks.change_log import read_change_log
from changestream.sinks.state_table import StateTable
from changestream.sources.tables import table_path
from changestream.spec import CUSTOMERS
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]

EXACT = [
    ("batch_backfill_change_log", S.batch_backfill_change_log, S.BATCH_BACKFILL_CHANGE_LOG_SQL),
    ("archive_change_log_by_day", S.archive_change_log_by_day, S.ARCHIVE_CHANGE_LOG_BY_DAY_SQL),
    ("export_current_state_snapshot", S.export_current_state_snapshot, S.EXPORT_CURRENT_STATE_SNAPSHOT_SQL),
    ("merge_changes_into_state_table", S.merge_changes_into_state_table, S.MERGE_CHANGES_INTO_STATE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_repeated_backfill_adds_no_rows(spark):
    folder = odd_dir()
    log_path = tempfile.mkdtemp(prefix="log-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    first = S.backfill_change_log(spark, table_path(folder, "topic_messages"), log_path, CUSTOMERS, "load-1")
    again = S.backfill_change_log(spark, table_path(folder, "topic_messages"), log_path, CUSTOMERS, "load-1")
    assert first == again
    log = read_change_log(spark, log_path, CUSTOMERS)
    assert log.count() == first["rows_written"] == change_log(spark, folder).count()


def test_rewriting_a_day_leaves_other_days(spark):
    folder = odd_dir()
    path = tempfile.mkdtemp(prefix="archive-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    log = change_log(spark, folder)
    S.archive_by_day(log, path)
    before = spark.read.parquet(path).groupBy("event_date").count().collect()
    day = sorted(r.event_date for r in before)[3]
    S.archive_by_day(log.filter(F.col("op") != "u"), path, days=[day])
    after = {r.event_date: r["count"] for r in spark.read.parquet(path).groupBy("event_date").count().collect()}
    for r in before:
        if r.event_date != day:
            assert after[r.event_date] == r["count"]
    assert after[day] < dict((r.event_date, r["count"]) for r in before)[day]


def test_snapshot_export_replaces(spark):
    folder = odd_dir()
    path = tempfile.mkdtemp(prefix="snap-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    state = spark.createDataFrame([(1, "a", "b", "c")], "id long, first_name string, last_name string, email string")
    S.export_snapshot(state, dt.datetime(2026, 3, 1), path, ["id", "first_name", "last_name", "email"])
    out = S.export_snapshot(state, dt.datetime(2026, 3, 2), path, ["id", "first_name", "last_name", "email"])
    rows = out.collect()
    assert len(rows) == 1 and rows[0].snapshot_at == dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("cuts", [(50_000, 200_000, 1_000_000), (3_000,), (100, 1_000, 10_000, 100_000)])
def test_merge_any_slicing_and_order_gives_current_state(spark, cuts):
    folder = odd_dir()
    log = change_log(spark, folder, dedupe=False)
    pieces = S.offset_slices(log, cuts)
    path = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    table = StateTable(spark, path, ["id"], CUSTOMERS.log_schema())
    for piece in reversed(pieces):
        table.merge(piece)
    table.merge(pieces[0])
    cols = [f for f, _ in CUSTOMERS.log_fields()]
    assert_same_rows(rows_of_spark(table.read().select(*cols)), rows_of_duck(duck(folder), S.MERGE_CHANGES_INTO_STATE_TABLE_SQL))


def test_state_table_compaction_keeps_the_state(spark):
    folder = odd_dir()
    log = change_log(spark, folder, dedupe=False)
    pieces = S.offset_slices(log, (100, 1_000, 3_000, 10_000, 100_000))
    path = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    table = StateTable(spark, path, ["id"], CUSTOMERS.log_schema(), compact_every=2)
    for piece in [*pieces, pieces[2]]:
        table.merge(piece)
    cols = [f for f, _ in CUSTOMERS.log_fields()]
    assert_same_rows(rows_of_spark(table.read().select(*cols)), rows_of_duck(duck(folder), S.MERGE_CHANGES_INTO_STATE_TABLE_SQL))


def test_state_table_reads_every_merge_in_few_folders(spark):
    path = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    schema = "id long, op string, at long"

    def table():
        return StateTable(spark, path, ["id"], spark.createDataFrame([], schema).schema, order=["at"], compact_every=3)

    def change(key, at, op="u"):
        return spark.createDataFrame([(key, op, at)], schema).coalesce(1)

    one = table()
    assert one.read() is None
    for k in range(20):
        one.merge(change(k, k))
        assert one.read().count() == k + 1
    assert len(os.listdir(path)) <= 10
    # A merge that broke off half-way, then a new run: nothing is lost, and the broken slice is not read.
    change(99, 99).write.parquet(f"{path}/20-20")
    os.remove(f"{path}/20-20/_SUCCESS")
    two = table()
    for k in range(20, 24):
        two.merge(change(k, k))
    two.merge(change(3, 100, "d"))
    two.merge(change(3, 50))
    assert sorted(r.id for r in two.read().collect()) == [k for k in range(24) if k != 3]


def test_state_table_folds_across_broken_merges(spark):
    path = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    schema = "id long, op string, at long"
    table = StateTable(spark, path, ["id"], spark.createDataFrame([], schema).schema, order=["at"], compact_every=3)
    for k in range(27):
        table.merge(spark.createDataFrame([(k, "u", k)], schema).coalesce(1))
        if k in (1, 10):  # a merge that broke off before it was committed
            last = max(int(name.split("-")[1]) for name in os.listdir(path))
            os.makedirs(f"{path}/{last + 1}-{last + 1}")
    assert len(table._parts()) == 1 and table.read().count() == 27
