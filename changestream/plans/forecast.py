"""Capacity planning: forecast next-day hourly change volume per table topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.operators.forecast import hourly_volume, seasonal_forecast, volume_anomalies
from changestream.operators.topic_stats import POSITION, change_events
from changestream.plans.topic_reports import CHANGE_EVENTS_CTE, messages
from changestream.spec import TABLE_TOPICS


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    """The times of all well-formed changes, stored copies once."""
    return change_events(messages(spark, folder, topics=TABLE_TOPICS)).select(*POSITION, "timestamp").distinct()


def change_volume_forecast(spark: SparkSession, folder: str, horizon: int = 24, history_days: int = 7) -> DataFrame:
    """Next ``horizon`` hours of expected changes per table topic (same-hour mean of the last week)."""
    return seasonal_forecast(hourly_volume(_changes(spark, folder)), horizon, history_days)


def change_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose change volume per table topic is far (|z| > 3) from the same hour over the previous week."""
    return volume_anomalies(hourly_volume(_changes(spark, folder)))


# DuckDB statement of the same forecast.
CHANGE_VOLUME_FORECAST_SQL = f"""
WITH {CHANGE_EVENTS_CTE},
C AS (SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, count(*) AS n FROM E GROUP BY ALL),
S AS (SELECT topic, min(hour_start) AS lo, max(hour_start) AS hi FROM C GROUP BY topic),
H AS (SELECT S.topic, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start, hi FROM S),
V AS (SELECT H.topic, H.hour_start, H.hi, coalesce(C.n, 0) AS changes FROM H LEFT JOIN C USING (topic, hour_start)),
P AS (SELECT topic, hour(hour_start AT TIME ZONE 'UTC') AS hod, avg(changes) AS f, count(*) AS b FROM V
      WHERE hour_start > hi - INTERVAL 7 DAY GROUP BY ALL),
A AS (SELECT topic, hi + to_hours(k) AS hour_start FROM S, range(1, 25) r(k))
SELECT A.topic, A.hour_start, coalesce(P.f, 0.0) AS forecast_changes, coalesce(P.b, 0) AS basis_hours
FROM A LEFT JOIN P ON A.topic = P.topic AND hour(A.hour_start AT TIME ZONE 'UTC') = P.hod
"""

# The same anomalies in DuckDB.
CHANGE_VOLUME_ANOMALIES_SQL = f"""
WITH {CHANGE_EVENTS_CTE},
C AS (SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, count(*) AS n FROM E GROUP BY ALL),
S AS (SELECT topic, min(hour_start) AS lo, max(hour_start) AS hi FROM C GROUP BY topic),
H AS (SELECT S.topic, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM S),
V AS (SELECT H.topic, H.hour_start, coalesce(C.n, 0) AS changes, hour(H.hour_start AT TIME ZONE 'UTC') AS hod
      FROM H LEFT JOIN C USING (topic, hour_start)),
W AS (SELECT *, avg(changes) OVER w AS expected, stddev_samp(changes) OVER w AS spread, count(*) OVER w AS basis FROM V
      WINDOW w AS (PARTITION BY topic, hod ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT topic, hour_start, changes, expected, spread, (changes - expected) / spread AS z_score
FROM W WHERE basis >= 3 AND spread > 0 AND abs((changes - expected) / spread) > 3.0
"""
