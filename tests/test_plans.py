"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from changestream.operators.sequence import neighbours, previous_row
from changestream.plans import changelog as C
from changestream.plans import topic_reports as R
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_decode_parses_each_value_once_and_pushes_the_topic_filter(spark):
    plan = plan_of(C.decode_changes_job(spark, data_dir("sf0.01")))
    assert plan.count("from_json(ArrayType(StructType(StructField(payload,StructType(StructField(op") == 1
    assert "EqualTo(topic,shopdb.inventory.customers)" in plan
    assert "IsNotNull(value)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_newest_change_is_limited_before_the_shuffle(spark):
    df = C.latest_change_per_key_job(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = plan_of(df)
    assert "WindowGroupLimit" in plan
    assert "Partial" in physical


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(R.partition_offset_summary_job(spark, data_dir("sf0.01")))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "key:" not in read_schema and "timestamp:" in read_schema


def test_offset_range_reaches_the_scan(spark):
    plan = plan_of(R.scan_topic_range_job(spark, data_dir("sf0.01")))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(offset,50000)" in pushed and "LessThan(offset,150000)" in pushed


def _exchanges(df) -> int:
    head = plan_of(df).split("\n\n")[0]
    return head.count("Exchange") - head.count("BroadcastExchange") - head.count("ReusedExchange")


def test_large_input_plans_shuffle_once(spark):
    # With splits far smaller than the input, nothing is spread before parsing, as for a large input.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        folder = data_dir("sf0.01")
        assert _exchanges(C.decode_changes_job(spark, folder)) == 1
        assert _exchanges(C.latest_change_per_key_job(spark, folder)) == 1
        assert _exchanges(R.compact_topic_job(spark, folder)) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_balanced_scans_shuffle_full_rows_once_without_a_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1_000).selectExpr("id % 7 AS k", "id AS at", "string(id) AS wide")
        bucket = F.floor(F.col("at") / 10)
        for df in (
            previous_row(rows, ["k"], ["at"], order=["at"], bucket=bucket),
            neighbours(rows, ["k"], ["at"], ["at"], order=["at"], bucket=bucket),
        ):
            nodes = plan_of(df).split("\n\n")
            assert sum(") Exchange\n" in n and "wide#" in n for n in nodes) == 1
            assert "SortMergeJoin" in plan_of(df) or "ShuffledHashJoin" in plan_of(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
