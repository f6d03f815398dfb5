"""Streaming jobs against DuckDB statements, and stop/restart behaviour on one checkpoint."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changestream.plans import streams as ST
from changestream.plans.changelog import CHANGE_LOG_SQL, CURRENT_STATE_SQL
from changestream.sinks.change_log import read_change_log
from changestream.sinks.loads import LoadTable
from changestream.sinks.state_table import StateTable
from changestream.sinks.table_specs import TableSpecs
from changestream.spec import ADDRESSES_TOPIC, CUSTOMERS, TABLE_TOPICS, TOPIC_PREFIX
from changestream.streaming import aggregates, ingest
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]

EXACT = [
    ("stream_ingest_change_log", ST.stream_ingest_change_log, ST.STREAM_INGEST_CHANGE_LOG_SQL),
    ("stream_upsert_current_state", ST.stream_upsert_current_state, ST.STREAM_UPSERT_CURRENT_STATE_SQL),
    ("stream_dedupe_messages", ST.stream_dedupe_messages, ST.STREAM_DEDUPE_MESSAGES_SQL),
    ("stream_quarantine_malformed", ST.stream_quarantine_malformed, ST.STREAM_QUARANTINE_MALFORMED_SQL),
    ("change_counts_by_hour", ST.change_counts_by_hour, ST.CHANGE_COUNTS_BY_HOUR_SQL),
    ("approx_hot_keys_stream", ST.approx_hot_keys_stream, ST.APPROX_HOT_KEYS_STREAM_SQL),
    ("multi_table_ingest", ST.multi_table_ingest, ST.MULTI_TABLE_INGEST_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def _scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))


def _split_topic(spark, folder, target, parts):
    """Copy the topic dump into ``parts`` files ordered by time, so a stream sees several batches."""
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    ordered = msgs.withColumn("_part", F.ntile(parts).over(Window.orderBy("timestamp", "offset")))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{target}/p{p}")


def test_ingest_restart_loses_nothing_and_repeats_nothing(spark):
    folder = odd_dir()
    staged = _scratch(spark, "staged-")
    _split_topic(spark, folder, staged, 4)
    live = _scratch(spark, "topic-")
    root = _scratch(spark, "ingest-")
    source = ingest.StreamSource(f"{live}/*", max_files_per_trigger=1)
    key, value = ingest.resolve_schemas(spark, ingest.StreamSource(f"{staged}/*"), CUSTOMERS)

    def run():
        q = ingest.start_change_log_ingest(
            spark, source, CUSTOMERS, f"{root}/log", f"{root}/cp", key_schema=key, value_schema=value
        )
        q.awaitTermination()

    for p in (1, 2):
        spark.read.parquet(f"{staged}/p{p}").write.parquet(f"{live}/p{p}")
    run()
    first = read_change_log(spark, f"{root}/log", CUSTOMERS).count()
    for p in (3, 4):
        spark.read.parquet(f"{staged}/p{p}").write.parquet(f"{live}/p{p}")
    run()
    full = rows_of_spark(read_change_log(spark, f"{root}/log", CUSTOMERS))
    run()
    again = rows_of_spark(read_change_log(spark, f"{root}/log", CUSTOMERS))
    expected = rows_of_duck(duck(folder), CHANGE_LOG_SQL)
    assert 0 < first < len(expected)
    assert_same_rows(full, expected)
    assert again == full


def test_late_partitions_and_new_checkpoints_lose_and_repeat_nothing(spark):
    # One file per topic partition and one file per micro-batch: all but the first are weeks late.
    folder = odd_dir()
    live, root = _scratch(spark, "topic-"), _scratch(spark, "ingest-")
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    for p in range(3):
        msgs.where(F.col("partition") == p).coalesce(1).write.parquet(f"{live}/p{p}")
    source = ingest.StreamSource(f"{live}/*", max_files_per_trigger=1)
    table = StateTable(spark, f"{root}/state", ["id"], CUSTOMERS.log_schema())
    for checkpoint in ("first", "second"):
        ingest.start_change_log_ingest(
            spark, source, CUSTOMERS, f"{root}/log", f"{root}/{checkpoint}", quarantine_path=f"{root}/bad"
        ).awaitTermination()
        log = read_change_log(spark, f"{root}/log", CUSTOMERS)
        assert_same_rows(rows_of_spark(log), rows_of_duck(duck(folder), CHANGE_LOG_SQL))
        bad = rows_of_spark(ingest.quarantine_rows(spark, f"{root}/bad"))
        assert_same_rows(bad, rows_of_duck(duck(folder), ST.STREAM_QUARANTINE_MALFORMED_SQL))
    ingest.start_state_upsert(spark, source, CUSTOMERS, table, f"{root}/state-progress").awaitTermination()
    cols = [f for f, _ in CUSTOMERS.log_fields()]
    assert_same_rows(rows_of_spark(table.read().select(*cols)), rows_of_duck(duck(folder), CURRENT_STATE_SQL))


def _by_partition(spark, folder):
    """The topic dump as one file per topic partition and micro-batch, weeks late but for the first, and some twice."""
    live = _scratch(spark, "topic-")
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    for name, partition in (("a", 2), ("b", 0), ("c", 1), ("d", 0)):
        msgs.where((F.col("partition") == partition) & (F.lit(name != "d") | (F.col("offset") % 7 == 0))).coalesce(
            1
        ).write.parquet(f"{live}/{name}")
    return ingest.StreamSource(f"{live}/*", max_files_per_trigger=1)


def test_counts_include_late_messages_once(spark):
    folder, root = odd_dir(), _scratch(spark, "counts-")
    source = _by_partition(spark, folder)
    for _ in range(2):  # a restart without new messages changes nothing
        aggregates.start_hourly_change_counts(spark, source, TABLE_TOPICS, f"{root}/n", f"{root}/p").awaitTermination()
        counts = rows_of_spark(aggregates.change_counts(spark, f"{root}/n"))
        assert_same_rows(counts, rows_of_duck(duck(folder), ST.CHANGE_COUNTS_BY_HOUR_SQL))


def test_hot_keys_and_copies_include_late_messages_once(spark):
    folder, root = odd_dir(), _scratch(spark, "keys-")
    source = _by_partition(spark, folder)
    aggregates.start_key_traffic(spark, source, f"{root}/keys", f"{root}/p1").awaitTermination()
    hot = rows_of_spark(aggregates.hot_keys(spark, f"{root}/keys"))
    assert_same_rows(hot, rows_of_duck(duck(folder), ST.APPROX_HOT_KEYS_STREAM_SQL))
    ingest.start_deduplicated_copy(spark, source, f"{root}/copy", f"{root}/p2").awaitTermination()
    copy = rows_of_spark(ingest.message_copy(spark, f"{root}/copy").read())
    assert_same_rows(copy, rows_of_duck(duck(folder), ST.STREAM_DEDUPE_MESSAGES_SQL))


def test_tables_that_appear_later_are_ingested(spark):
    folder, root = odd_dir(), _scratch(spark, "tables-")
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    for topic in TABLE_TOPICS:
        msgs.where(F.col("topic") == topic).coalesce(1).write.parquet(f"{root}/topics/{topic}")
        source = ingest.StreamSource(f"{root}/topics/*")
        ingest.start_multi_table_ingest(spark, source, TOPIC_PREFIX, f"{root}/logs", f"{root}/p").awaitTermination()
    found = TableSpecs(spark, f"{root}/logs/_specs").known()[ADDRESSES_TOPIC]
    log = read_change_log(spark, f"{root}/logs/addresses", found)
    columns = ["kafka_partition", "kafka_offset", "op", *found.key_names, *found.column_names, "created_at"]
    assert_same_rows(rows_of_spark(log.select(*columns)), rows_of_duck(duck(folder), ST.MULTI_TABLE_INGEST_SQL))


def test_a_load_reads_only_loads_with_the_same_offsets(spark, monkeypatch):
    table = LoadTable(spark, f"{_scratch(spark, 'loads-')}/t", CUSTOMERS.log_schema())
    rows = lambda *offsets: spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name not in table.position],
        F.lit(0).alias("kafka_partition"),
        F.explode(F.array(*[F.lit(o).cast("long") for o in offsets])).alias("kafka_offset"),
    ).select(*table.schema.fieldNames())
    searched = []
    folder = table.folder
    for k in range(6):
        table.append_new(rows(10 * k, 10 * k + 9), f"load-{k}")
    monkeypatch.setattr(table, "folder", lambda load: searched.append(load) or folder(load))
    table.append_new(rows(200, 300), "new")
    assert set(searched) == {"new"}
    for _ in range(2):  # the second is a retry
        assert table.append_new(rows(39, 41), "late").count() == 1
    assert set(searched) == {"new", "late", "load-3", "load-4"}
    assert table.read().count() == 15


def test_state_upsert_survives_restarts_and_batch_sizes(spark):
    folder = odd_dir()
    staged = _scratch(spark, "staged-")
    _split_topic(spark, folder, staged, 5)
    root = _scratch(spark, "state-")
    table = StateTable(spark, f"{root}/state", ["id"], CUSTOMERS.log_schema())
    key, value = ingest.resolve_schemas(spark, ingest.StreamSource(f"{staged}/*"), CUSTOMERS)
    for _ in range(2):
        q = ingest.start_state_upsert(
            spark, ingest.StreamSource(f"{staged}/*", max_files_per_trigger=2), CUSTOMERS, table, f"{root}/cp",
            key_schema=key, value_schema=value,
        )
        q.awaitTermination()
    cols = [f for f, _ in CUSTOMERS.log_fields()]
    assert_same_rows(rows_of_spark(table.read().select(*cols)), rows_of_duck(duck(folder), CURRENT_STATE_SQL))


def test_empty_topic_without_schema_is_a_clear_error(spark):
    empty = _scratch(spark, "empty-")
    spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int").write.mode("overwrite").parquet(empty + "/t")
    with pytest.raises(ValueError, match="no schema"):
        ingest.resolve_schemas(spark, ingest.StreamSource(empty + "/t"), CUSTOMERS)
