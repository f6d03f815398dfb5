"""Each ingest step as its own job against DuckDB statements; the steps compose to the decoded log."""

from __future__ import annotations

import pytest

from changestream.plans import steps as ST
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]

EXACT = [
    ("decode_bytes", ST.decode_bytes_job, ST.DECODE_BYTES_SQL),
    ("drop_tombstones", ST.drop_tombstones_job, ST.DROP_TOMBSTONES_SQL),
    ("project_message_columns", ST.project_message_columns_job, ST.PROJECT_MESSAGE_COLUMNS_SQL),
    ("parse_value", ST.parse_value_job, ST.PARSE_VALUE_SQL),
    ("parse_key", ST.parse_key_job, ST.PARSE_KEY_SQL),
    ("flatten_after_image", ST.flatten_after_image_job, ST.FLATTEN_AFTER_IMAGE_SQL),
    ("route_topics", ST.route_topics_job, ST.ROUTE_TOPICS_SQL),
    ("scan_topic_batch", ST.scan_topic_batch_job, ST.SCAN_TOPIC_BATCH_SQL),
    ("scan_topic_stream", ST.scan_topic_stream_job, ST.SCAN_TOPIC_STREAM_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
