"""Forecasting change volume: hourly counts and a seasonal (same hour of day) average.

Hours without changes count as zero: each topic's hours are filled from its
first to its last observed hour with ``sequence``, a spine whose size depends
on the time span, not on the data volume. The forecast for each of the next
``horizon`` hours is the mean count of the same UTC hour of day over the last
``history_days`` days, a robust baseline for capacity planning and alert
thresholds that every step of which is a distributed aggregate or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.session import cut_lineage

HOUR = 3600


def hourly_volume(events: DataFrame) -> DataFrame:
    """Changes per topic and UTC hour, zero for hours without changes."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / HOUR) * HOUR)
    # The few counts are used twice; kept as they are, the messages are not parsed again.
    counts = cut_lineage(events.groupBy("topic", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("changes")))
    spans = counts.groupBy("topic").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    spine = spans.select("topic", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return spine.join(counts, ["topic", "hour_start"], "left").select(
        "topic", "hour_start", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes")
    )


def hour_of_day(ts: str) -> F.Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / HOUR), F.lit(24))


def seasonal_forecast(hourly: DataFrame, horizon: int = 24, history_days: int = 7) -> DataFrame:
    """Per topic, the next ``horizon`` hours after its last observed hour with a same-hour-of-day mean."""
    # A topic's hourly series has one row per hour of its span, so a per-topic window is small.
    with_last = hourly.withColumn("last_hour", F.max("hour_start").over(Window.partitionBy("topic")))
    recent = with_last.filter(F.col("hour_start") > F.col("last_hour") - F.expr(f"INTERVAL {history_days} DAYS"))
    profile = recent.groupBy("topic", hour_of_day("hour_start").alias("hod")).agg(
        F.avg("changes").alias("forecast_changes"),
        F.count(F.lit(1)).alias("basis_hours"),
        F.max("last_hour").alias("last_hour"),
    )
    last = profile.groupBy("topic").agg(F.max("last_hour").alias("last_hour"))
    ahead = last.select(
        "topic", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"), "last_hour"
    ).select("topic", F.timestamp_seconds(F.unix_seconds("last_hour") + F.col("k") * HOUR).alias("hour_start"))
    return ahead.withColumn("hod", hour_of_day("hour_start")).join(profile.drop("last_hour"), ["topic", "hod"], "left").select(
        "topic",
        "hour_start",
        F.coalesce("forecast_changes", F.lit(0.0)).alias("forecast_changes"),
        F.coalesce("basis_hours", F.lit(0)).cast("bigint").alias("basis_hours"),
    )


def volume_anomalies(hourly: DataFrame, history_days: int = 7, min_history: int = 3, threshold: float = 3.0) -> DataFrame:
    """Hours whose change count is more than ``threshold`` standard deviations from the same hour of day
    over the previous ``history_days`` days (at least ``min_history`` of them).

    The window is per topic and hour of day, so a partition holds one row per
    day of the span, however large the data.
    """
    w = Window.partitionBy("topic", "hod").orderBy("hour_start").rowsBetween(-history_days, -1)
    x = hourly.withColumn("hod", hour_of_day("hour_start")).select(
        "topic",
        "hour_start",
        "changes",
        F.avg("changes").over(w).alias("expected"),
        F.stddev_samp("changes").over(w).alias("spread"),
        F.count(F.lit(1)).over(w).alias("basis"),
    )
    z = (F.col("changes") - F.col("expected")) / F.col("spread")
    return x.filter((F.col("basis") >= min_history) & (F.col("spread") > 0) & (F.abs(z) > threshold)).select(
        "topic", "hour_start", "changes", "expected", "spread", z.alias("z_score")
    )
