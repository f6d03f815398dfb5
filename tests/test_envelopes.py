"""Envelope and schema jobs against DuckDB statements, and schema inference against a brute-force merge."""

from __future__ import annotations

import json

import pytest

from changestream.plans import envelopes as E
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir, rows_of_duck, rows_of_spark

FOLDERS = [data_dir("sf0.01"), odd_dir()]

EXACT = [
    ("payload_keys", E.payload_keys_job, E.PAYLOAD_KEYS_SQL),
    ("source_metadata", E.source_metadata_job, E.SOURCE_METADATA_SQL),
    ("embedded_schema_fields", E.embedded_schema_fields_job, E.EMBEDDED_SCHEMA_FIELDS_SQL),
    ("embedded_field_lookup", E.embedded_field_lookup_job, E.EMBEDDED_FIELD_LOOKUP_SQL),
    ("validate_envelopes", E.validate_envelopes_job, E.VALIDATE_ENVELOPES_SQL),
    ("list_changes", E.list_changes_job, E.LIST_CHANGES_SQL),
    ("schema_drift_timeline", E.schema_drift_timeline_job, E.SCHEMA_DRIFT_TIMELINE_SQL),
    ("split_corrupt_records", E.split_corrupt_records_job, E.SPLIT_CORRUPT_RECORDS_SQL),
    ("decode_with_saved_schema", E.decode_with_saved_schema_job, E.DECODE_WITH_SAVED_SCHEMA_SQL),
    ("extract_payload", E.extract_payload_job, E.EXTRACT_PAYLOAD_SQL),
    ("stale_keys_after_lost_changes", E.stale_keys_after_lost_changes, E.STALE_KEYS_AFTER_LOST_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def _canonical_json(row):
    *head, after = row
    return (*head, None if after is None else json.dumps(json.loads(after), sort_keys=True))


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_extract_payload_matches_sql_after_parsing(spark, folder):
    got = sorted(map(_canonical_json, rows_of_spark(E.extract_payload_job(spark, folder))), key=str)
    want = sorted(map(_canonical_json, rows_of_duck(duck(folder), E.EXTRACT_PAYLOAD_SQL)), key=str)
    assert_same_rows(got, want)


def _kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "bigint"
    if isinstance(x, float):
        return "double"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return ("object", {k: _kind(v) for k, v in x.items()})
    elem = "null"
    for v in x:
        elem = _merge(elem, _kind(v))
    return ("array", elem)


def _merge(a, b):
    if a == "null":
        return b
    if b == "null":
        return a
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "object":
        keys = {**a[1], **b[1]}
        return ("object", {k: _merge(a[1].get(k, "null"), b[1].get(k, "null")) for k in keys})
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    if a == b:
        return a
    if {a, b} == {"bigint", "double"}:
        return "double"
    return "string"


def _leaves(t, path=""):
    if isinstance(t, tuple) and t[0] == "object":
        out = []
        for k, v in t[1].items():
            out += _leaves(v, f"{path}.{k}" if path else k)
        return out
    if isinstance(t, tuple):
        return _leaves(t[1], path + "[]")
    return [(path, "string" if t == "null" else t)]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_inferred_schema_matches_brute_force_merge(spark, folder):
    con = duck(folder)
    expected = []
    for column in ("key", "value"):
        merged = "null"
        for (doc,) in con.execute(
            f"SELECT try(decode({column})) FROM topic_messages WHERE topic = 'shopdb.inventory.customers' AND {column} IS NOT NULL"
        ).fetchall():
            try:
                merged = _merge(merged, _kind(json.loads(doc)))
            except (TypeError, ValueError):
                continue
        expected += [(column, p, t) for p, t in _leaves(merged)]
    got = rows_of_spark(E.infer_json_schema_job(spark, folder))
    assert sorted(got) == sorted(expected)
    paths = {p for c, p, t in got if c == "value"}
    assert "payload.after.phone" in paths and "payload.before.id" in paths and "schema.fields[].field" in paths
