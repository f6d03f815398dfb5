"""A small hand-built change scenario through encode, decode and state, with the awkward cases.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changestream.operators.decode import decode_changes, flag_corrupt_records
from changestream.operators.encode import encode_changes
from changestream.operators.history import version_history
from changestream.operators.state import current_state, latest_change_per_key
from changestream.spec import ADDRESSES, CUSTOMERS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# id, op, first, last, email, minute, offset, partition (made-up customers)
SCENARIO = [
    (1, "r", "F1", "L1", "c1@example.com", 0, 0, 1),
    (2, "r", "F2", "L2", "c2@example.com", 0, 1, 2),
    (3, "r", "F3", "L3", "c3@example.com", 0, 2, 0),
    (4, "r", "F4", "L4", "c4@example.com", 0, 3, 1),
    (5, "c", "F5", "L5", "c5@example.com", 1, 10, 2),
    (6, "c", "F6", "L6", "c6@example.com", 2, 11, 0),
    (2, "u", "F2", "L2", "new2@example.com", 3, 12, 2),
    (3, "u", "F3", None, "new3@example.com", 4, 13, 0),   # update sets a column to NULL
    (7, "d", None, None, None, 5, 14, 1),                  # delete of a key never seen before
    (6, "d", None, None, None, 6, 15, 0),
    (6, "c", "F6b", "L6b", "again6@example.com", 7, 17, 0),  # revived after delete
    (4, "u", "tieA", "L4", "c4@example.com", 8, 20, 1),
    (4, "u", "tieB", "L4", "c4@example.com", 8, 21, 1),    # same time: higher offset wins
    (5, "u", "F5", "L5", "late5@example.com", 9, 5, 0),    # same offset as another partition's row
    (1, "d", None, None, None, 10, 22, 1),
]


def _changes(spark):
    rows = [(i, op, f, l, e, _t(m), o, p) for i, op, f, l, e, m, o, p in SCENARIO]
    df = spark.createDataFrame(
        rows, "id long, op string, first_name string, last_name string, email string, created_at timestamp, off long, part int"
    )
    return encode_changes(df, CUSTOMERS, offset=F.col("off"), partition=F.col("part"))


def test_state_from_scenario(spark):
    msgs = _changes(spark)
    assert msgs.filter("tombstone").count() == 3
    log = decode_changes(msgs, CUSTOMERS)
    assert log.count() == len(SCENARIO)
    state = {r.id: r for r in current_state(log, ["id"]).collect()}
    assert sorted(state) == [2, 3, 4, 5, 6]
    assert state[2].email == "new2@example.com"
    assert state[3].last_name is None and state[3].email == "new3@example.com"
    assert state[4].first_name == "tieB"
    assert state[5].email == "late5@example.com"
    assert state[6].first_name == "F6b"
    latest = {r.id: r.op for r in latest_change_per_key(log, ["id"]).collect()}
    assert latest[1] == "d" and latest[7] == "d"


def test_malformed_newest_message_is_set_aside(spark):
    good = _changes(spark)
    # A made-up truncated value, newer than every other change of id 2.
    bad = spark.createDataFrame(
        [(b'{"schema":{},"payload":{"id":2}}', b'{"payload":{"op":"u","after":{"id":2,"first_na', "shopdb.inventory.customers", 2, 99, _t(30), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    msgs = good.drop("tombstone").unionByName(bad)
    state = {r.id: r for r in current_state(decode_changes(msgs, CUSTOMERS), ["id"]).collect()}
    assert state[2].email == "new2@example.com"
    flags = {(r.kafka_partition, r.kafka_offset): r.is_corrupt for r in flag_corrupt_records(msgs, CUSTOMERS).collect()}
    assert flags[(2, 99)] is True and sum(flags.values()) == 1


def test_stored_copies_count_once_and_order_does_not_matter(spark):
    msgs = _changes(spark).drop("tombstone")
    doubled = msgs.unionByName(msgs.filter("offset % 2 = 0")).repartition(5)
    a = sorted(tuple(r) for r in current_state(decode_changes(doubled, CUSTOMERS), ["id"]).collect())
    b = sorted(tuple(r) for r in current_state(decode_changes(msgs, CUSTOMERS), ["id"]).collect())
    assert a == b
    assert decode_changes(doubled, CUSTOMERS).count() == len(SCENARIO)


def test_version_history_of_scenario(spark):
    log = decode_changes(_changes(spark), CUSTOMERS)
    rows = {(r.id, r.kafka_offset): r for r in version_history(log, ["id"], CUSTOMERS.column_names).collect()}
    assert rows[(6, 11)].valid_to == _t(6) and not rows[(6, 11)].is_current
    assert rows[(6, 17)].is_current and rows[(1, 0)].valid_to == _t(10)
    assert (6, 15) not in rows


def test_composite_key_state(spark):
    rows = [
        (10, 1, "r", "Main St 1", _t(0), 0),
        (10, 2, "r", "Side St 2", _t(0), 1),
        (10, 1, "u", "Main St 1a", _t(5), 2),
        (10, 2, "d", None, _t(6), 3),
        (11, 1, "c", "Hill Rd 3", _t(7), 5),
    ]
    df = spark.createDataFrame(rows, "customer_id long, address_no int, op string, street string, created_at timestamp, off long")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in ("city", "postcode", "country_code")], F.lit(True).alias("is_primary"))
    log = decode_changes(encode_changes(df, ADDRESSES, offset=F.col("off")), ADDRESSES)
    state = {(r.customer_id, r.address_no): r.street for r in current_state(log, ADDRESSES.key_names).collect()}
    assert state == {(10, 1): "Main St 1a", (11, 1): "Hill Rd 3"}


def test_all_keys_deleted_still_infers_after_and_leaves_no_state(spark):
    from changestream.operators.schema import infer_variant_schemas, leaves

    # Made-up changes: every key is inserted once and then deleted.
    rows = [(i, op, f"F{i}" if op == "c" else None, "L", "e@example.com" if op == "c" else None, _t(m), o)
            for i in (1, 2, 3) for op, m, o in (("c", i, i * 10), ("d", 10 + i, i * 10 + 2))]
    df = spark.createDataFrame(rows, "id long, op string, first_name string, last_name string, email string, created_at timestamp, off long")
    msgs = encode_changes(df.withColumn("last_name", F.when(F.col("op") == "c", F.col("last_name"))), CUSTOMERS, offset=F.col("off"))
    found = infer_variant_schemas(msgs, ["key", "value"])
    assert ("payload.after.first_name", "string") in leaves(found["value"])
    log = decode_changes(msgs, CUSTOMERS)
    assert log.count() == 6
    assert current_state(log, ["id"]).count() == 0


def test_empty_topic_with_declared_schema_gives_an_empty_typed_log(spark):
    import tempfile

    from changestream.sinks.change_log import read_change_log
    from changestream.streaming import ingest

    root = tempfile.mkdtemp(prefix="empty-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    spark.createDataFrame(
        [], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    ).write.parquet(f"{root}/topic")
    q = ingest.start_change_log_ingest(
        spark,
        ingest.StreamSource(f"{root}/topic"),
        CUSTOMERS,
        f"{root}/log",
        f"{root}/cp",
        key_schema=CUSTOMERS.key_schema_ddl(),
        value_schema=CUSTOMERS.value_schema_ddl(),
    )
    q.awaitTermination()
    log = read_change_log(spark, f"{root}/log", CUSTOMERS)
    assert log.count() == 0
    assert [f.name for f in log.schema.fields] == [n for n, _ in CUSTOMERS.log_fields()]
