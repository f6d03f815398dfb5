"""Change-volume forecast against a DuckDB statement of the same seasonal mean."""

from __future__ import annotations

import pytest

from changestream.plans import forecast as FC
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_forecast_matches_sql(spark, folder):
    got = FC.change_volume_forecast(spark, folder)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), FC.CHANGE_VOLUME_FORECAST_SQL))
    assert got.count() == 2 * 24


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_anomalies_match_sql(spark, folder):
    got = FC.change_volume_anomalies(spark, folder)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), FC.CHANGE_VOLUME_ANOMALIES_SQL))
