"""Change-log jobs against their DuckDB statements, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from changestream.plans import changelog as C
from changestream.plans import shared_tables as S
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

EXACT = [
    ("decode_changes", C.decode_changes_job, C.DECODE_CHANGES_SQL),
    ("latest_change_per_key", C.latest_change_per_key_job, C.LATEST_CHANGE_PER_KEY_SQL),
    ("current_state", C.current_state_job, C.CURRENT_STATE_SQL),
    ("state_as_of_time", C.state_as_of_time_job, C.STATE_AS_OF_TIME_SQL),
    ("key_history", C.key_history_job, C.KEY_HISTORY_SQL),
    ("hot_keys_top_k", C.hot_keys_top_k_job, C.HOT_KEYS_TOP_K_SQL),
    ("key_lifecycle_summary", C.key_lifecycle_summary_job, C.KEY_LIFECYCLE_SUMMARY_SQL),
    ("keys_changed_between", C.keys_changed_between_job, C.KEYS_CHANGED_BETWEEN_SQL),
    ("deleted_keys_report", C.deleted_keys_report_job, C.DELETED_KEYS_REPORT_SQL),
    ("revived_keys", C.revived_keys_job, C.REVIVED_KEYS_SQL),
    ("row_version_history", C.row_version_history_job, C.ROW_VERSION_HISTORY_SQL),
    ("change_feed_with_preimage", C.change_feed_with_preimage_job, C.CHANGE_FEED_WITH_PREIMAGE_SQL),
    ("column_change_frequency", C.column_change_frequency_job, C.COLUMN_CHANGE_FREQUENCY_SQL),
    ("live_count_by_day", C.live_count_by_day_job, C.LIVE_COUNT_BY_DAY_SQL),
    ("orphan_change_keys", C.orphan_change_keys, C.ORPHAN_CHANGE_KEYS_SQL),
    ("change_log_from_shared_tables", S.change_log_from_shared_tables, S.CHANGE_LOG_FROM_SHARED_TABLES_SQL),
    ("current_state_from_shared_tables", S.current_state_from_shared_tables, S.CURRENT_STATE_FROM_SHARED_TABLES_SQL),
]


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_distinct_keys_estimate_within_two_percent(spark, folder):
    got = {r[0]: (r[1], r[2]) for r in C.approx_distinct_changed_keys_per_day_job(spark, folder).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(C.APPROX_DISTINCT_CHANGED_KEYS_PER_DAY_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for day, (changes, keys) in exact.items():
        assert got[day][0] == changes
        assert abs(got[day][1] - keys) <= 0.02 * keys


def test_shared_table_counts(spark):
    expected = {"sf0.001": (1114, 147), "sf0.01": (11103, 1470)}
    for scale, (log_rows, live_rows) in expected.items():
        folder = data_dir(scale)
        assert S.change_log_from_shared_tables(spark, folder).count() == log_rows
        assert S.current_state_from_shared_tables(spark, folder).count() == live_rows
