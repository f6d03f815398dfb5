"""What counts as a well-formed change: odd values, each with the result worked out by hand, in every reader."""

from __future__ import annotations

import datetime as dt

import pytest

from changestream.operators import inspect
from changestream.operators.decode import decode_changes, flag_corrupt_records
from changestream.operators.schema import infer_variant_schema, leaves
from changestream.sources.topics import MESSAGE_DDL
from changestream.spec import CUSTOMERS, CUSTOMERS_TOPIC

SOURCE = '"source":{"table":"customers"}'
GOOD = '{"payload":{"op":"c","ts_ms":1,"after":{"id":1,"first_name":"Ann"},' + SOURCE + "}}"


def change(after: str, op: str = '"c"', ts_ms: str = "1") -> str:
    return f'{{"payload":{{"op":{op},"ts_ms":{ts_ms},"after":{after},{SOURCE}}}}}'


# Made-up values: name, text, one JSON object?, op (None: not a change), first_name, broken rules.
VALUES = [
    ("plain", GOOD, True, "c", "Ann", []),
    ("blanks around it", f"  {GOOD}\n", True, "c", "Ann", []),
    ("text behind it", GOOD + " x", False, None, None, ["malformed"]),
    ("two objects", GOOD + GOOD, False, None, None, ["malformed"]),
    ("two objects with a comma", f"{GOOD},{GOOD}", False, None, None, ["malformed"]),
    ("a bracket behind it", GOOD + "] x", False, None, None, ["malformed"]),
    ("in an array", f"[{GOOD}]", False, None, None, ["malformed"]),
    ("single quotes", GOOD.replace('"', "'"), False, None, None, ["malformed"]),
    ("not a number", change('{"id":1,"x":NaN}'), False, None, None, ["malformed"]),
    ("cut off", GOOD[:-9], False, None, None, ["malformed"]),
    ("empty", "", False, None, None, ["malformed"]),
    ("null", "null", False, None, None, ["malformed"]),
    ("number", "5", False, None, None, ["malformed"]),
    ("time as text", change('{"id":1,"first_name":"Ann"}', ts_ms='"soon"'), True, "c", "Ann", []),
    ("time with a fraction", change('{"id":1,"first_name":"Ann"}', ts_ms="1.5"), True, "c", "Ann", []),
    ("other type in an unused field", change('{"id":1,"phone":{"a":1},"first_name":"Ann"}'), True, "c", "Ann", []),
    ("number as name", change('{"id":1,"first_name":7}'), True, "c", "7", []),
    ("row is text", change('"gone"'), True, "c", None, ["key_mismatch"]),
    ("no row", change("null"), True, "c", None, ["missing_after"]),
    ("unknown op", change('{"id":1}', op='"x"'), True, None, None, ["bad_op"]),
    ("repeated field", change('{"id":1,"first_name":"Al","first_name":"Ann"}'), True, "c", "Ann", []),
]


@pytest.fixture(scope="module")
def messages(spark):
    at = dt.datetime(2024, 1, 1)
    key = b'{"payload":{"id":1}}'
    rows = [(key, v[1].encode(), CUSTOMERS_TOPIC, 0, i, at, 0) for i, v in enumerate(VALUES)]
    # Made-up bytes that are not UTF-8 inside an otherwise good value.
    rows.append((key, GOOD.encode().replace(b"Ann", b"A\xff"), CUSTOMERS_TOPIC, 0, len(VALUES), at, 0))
    return spark.createDataFrame(rows, MESSAGE_DDL)


def named(offset: int) -> str:
    return VALUES[offset][0] if offset < len(VALUES) else "not UTF-8"


def test_change_log_and_quarantine(messages):
    log = {named(r.kafka_offset): (r.op, r.id, r.first_name) for r in decode_changes(messages, CUSTOMERS).collect()}
    assert log == {name: (op, 1, first) for name, _, _, op, first, _ in VALUES if op}
    flags = {named(r.kafka_offset): r.is_corrupt for r in flag_corrupt_records(messages, CUSTOMERS).collect()}
    assert flags == {name: op is None for name, _, _, op, _, _ in VALUES} | {"not UTF-8": True}


def test_rule_report(messages):
    found = {}
    for r in inspect.envelope_violations(messages).collect():
        found.setdefault(named(r.offset), []).append(r.rule)
    assert found == {name: rules for name, *_, rules in VALUES if rules} | {"not UTF-8": ["malformed"]}


def test_list_and_payload(messages):
    listed = {named(r.kafka_offset): (r.op, r.id, r.first_name) for r in inspect.list_changes(messages, CUSTOMERS).collect()}
    expected = {name: (op, 1, first) for name, _, _, op, first, _ in VALUES}
    assert listed == expected | {"unknown op": ("x", 1, None), "not UTF-8": (None, 1, None)}
    payloads = {named(r.offset): r.has_payload for r in inspect.extract_payload(messages).collect()}
    assert payloads == {name: one for name, _, one, *_ in VALUES} | {"not UTF-8": False}


def test_schema_free_readers(messages):
    with_payload = {named(r.offset) for r in inspect.payload_keys(messages).collect()}
    assert with_payload == {name for name, _, one, *_ in VALUES if one} - {"repeated field"}


def test_topic_of_deletes_decodes_and_infers(spark):
    value = change("null", op='"d"').encode()
    rows = [(b'{"payload":{"id":4}}', value, CUSTOMERS_TOPIC, 0, 1, dt.datetime(2024, 1, 1), 0)]
    deletes = spark.createDataFrame(rows, MESSAGE_DDL)
    assert [(r.op, r.id, r.email) for r in decode_changes(deletes, CUSTOMERS).collect()] == [("d", 4, None)]
    assert ("payload.after", "string") in leaves(infer_variant_schema(deletes, "value"))
