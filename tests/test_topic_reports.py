"""Topic-dump reports against their DuckDB statements, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from changestream.operators import topic_stats as ts
from changestream.plans import topic_reports as R
from changestream.sources.topics import MESSAGE_DDL
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]

EXACT = [
    ("message_metadata", R.message_metadata_job, R.MESSAGE_METADATA_SQL),
    ("partition_offset_summary", R.partition_offset_summary_job, R.PARTITION_OFFSET_SUMMARY_SQL),
    ("key_partition_violations", R.key_partition_violations_job, R.KEY_PARTITION_VIOLATIONS_SQL),
    ("late_message_report", R.late_message_report_job, R.LATE_MESSAGE_REPORT_SQL),
    ("tombstone_consistency_report", R.tombstone_consistency_report_job, R.TOMBSTONE_CONSISTENCY_REPORT_SQL),
    ("heartbeat_gaps", R.heartbeat_gaps_job, R.HEARTBEAT_GAPS_SQL),
    ("topic_volume_by_day", R.topic_volume_by_day_job, R.TOPIC_VOLUME_BY_DAY_SQL),
    ("compact_topic", R.compact_topic_job, R.COMPACT_TOPIC_SQL),
    ("dedupe_redelivered_messages", R.dedupe_redelivered_messages_job, R.DEDUPE_REDELIVERED_MESSAGES_SQL),
    ("count_records", R.count_records_job, R.COUNT_RECORDS_SQL),
    ("snapshot_progress_report", R.snapshot_progress_report_job, R.SNAPSHOT_PROGRESS_REPORT_SQL),
    ("transaction_sizes", R.transaction_sizes_job, R.TRANSACTION_SIZES_SQL),
    ("sample_per_key", R.sample_per_key_job, R.SAMPLE_PER_KEY_SQL),
    ("scan_topic_range", R.scan_topic_range_job, R.SCAN_TOPIC_RANGE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_latency_percentiles_within_rank_tolerance(spark, folder):
    raw = duck(folder).execute(R.CAPTURE_LATENCIES_SQL).fetchall()
    groups: dict = {}
    for topic, day, lat in raw:
        groups.setdefault((topic, day), []).append(lat)
    got = {(r.topic, r.day): r for r in R.capture_latency_quantiles_job(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = values[max(0, math.ceil(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, max(0, math.ceil(q * n + 0.01 * n) - 1))]
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert lo <= est <= hi or abs(est - exact) <= 0.05 * abs(exact), (key, q, est, lo, hi)


REPORTS_IN_SMALL_PARTS = [
    ts.compact,
    ts.drop_redeliveries,
    ts.greatest_value_per_key,
    lambda messages: ts.tombstone_consistency(messages, F.lit(True)),
]


@pytest.mark.parametrize("report", REPORTS_IN_SMALL_PARTS, ids=["compact", "redeliveries", "greatest", "tombstones"])
def test_messages_that_compress_well_are_sorted_in_small_parts(spark, report):
    value = b"made up for the test " * 100
    rows = [(str(i).encode(), value, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i in range(1_000)]
    messages = spark.createDataFrame(rows, MESSAGE_DDL)
    found = report(messages)
    assert found.count() == 1_000
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
