"""Balanced per-key scans against plain windows, on a hot key that spans many buckets."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from changestream.operators.sequence import (
    carry_last,
    neighbours,
    next_row,
    number_bucket,
    previous_row,
    running_max_before,
    sequence_numbers,
)


def _rows(spark):
    # Key 1 holds most rows over three hours; keys 2..50 have a few each; some values are NULL.
    hot = spark.range(20_000).select(
        F.lit(1).cast("long").alias("k"),
        F.timestamp_seconds(F.lit(1_772_400_000) + (F.col("id") * 7919) % 10_800).alias("created_at"),
        F.col("id").alias("kafka_offset"),
        (F.col("id") % 3).cast("int").alias("kafka_partition"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 97).alias("v"),
    )
    cold = spark.range(300).select(
        (F.col("id") % 49 + 2).alias("k"),
        F.timestamp_seconds(F.lit(1_772_400_000) + F.col("id") * 600).alias("created_at"),
        (F.col("id") + 100_000).alias("kafka_offset"),
        F.lit(0).alias("kafka_partition"),
        F.col("id").alias("v"),
    )
    return hot.unionByName(cold)


ORDER = ["created_at", "kafka_offset", "kafka_partition"]


def _w():
    return Window.partitionBy("k").orderBy(*ORDER)


def test_previous_and_next_rows_match_lag_and_lead(spark):
    df = _rows(spark)
    got = next_row(previous_row(df, ["k"], ["v", "kafka_offset"], "p"), ["k"], ["kafka_offset"], "n")
    got = got.select("k", "kafka_offset", F.col("p.kafka_offset").alias("po"), F.col("p.v").alias("pv"), F.col("n.kafka_offset").alias("no"))
    want = df.select(
        "k",
        "kafka_offset",
        F.lag("kafka_offset").over(_w()).alias("po"),
        F.lag("v").over(_w()).alias("pv"),
        F.lead("kafka_offset").over(_w()).alias("no"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_carry_last_matches_last_ignoring_nulls(spark):
    df = _rows(spark)
    got = carry_last(df, ["k"], {"c": F.col("v")}).select("k", "kafka_offset", "c")
    frame = _w().rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "kafka_offset", F.last("v", ignorenulls=True).over(frame).alias("c"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sequence_numbers_match_row_number(spark):
    df = _rows(spark)
    got = sequence_numbers(df, ["k"], "seq").select("k", "kafka_offset", "seq")
    want = df.select("k", "kafka_offset", F.row_number().over(_w()).alias("seq"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_max_matches_window_max(spark):
    df = _rows(spark).withColumnRenamed("kafka_offset", "offset")
    got = running_max_before(df, ["k"], "created_at", ["offset"], number_bucket("offset", 512))
    got = got.select("k", "offset", "_max_before")
    frame = Window.partitionBy("k").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "offset", F.max("created_at").over(frame).alias("_max_before"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_neighbours_match_lag_and_lead(spark):
    df = _rows(spark)
    got = neighbours(df, ["k"], ["v"], ["kafka_offset"]).select(
        "k", "kafka_offset", F.col("prev.v").alias("pv"), F.col("next.kafka_offset").alias("no")
    )
    want = df.select("k", "kafka_offset", F.lag("v").over(_w()).alias("pv"), F.lead("kafka_offset").over(_w()).alias("no"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
