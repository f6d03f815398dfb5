"""Decoding change messages into typed change-log rows.

``decode_changes`` is one DataFrame transform, used unchanged on a batch read
and on a stream. Its steps:

1. drop tombstones (NULL value) before any parsing;
2. parse the value envelope with a minimal schema (only ``op``, ``ts_ms`` and
   the declared ``after`` columns), so Spark's JSON reader skips the rest;
3. set malformed values aside: text that is not UTF-8, does not parse as one
   object, or has no valid ``payload.op``;
4. parse the key envelope for the key columns, so deletes keep their identity;
5. lift op, keys and after-image columns to the top level.

Each step is also a function of its own (``decode_bytes``, ``drop_tombstones``,
``project_message_columns``, ``parse_value``, ``keep_well_formed``,
``parse_key``, ``flatten_after_image``). ``flag_corrupt_records`` gives the
complementary view: every non-tombstone message flagged as well-formed or
not, with the raw text of the bad ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.functions.envelope import computed_once, is_change, parse_envelope, text
from changestream.session import cut_lineage
from changestream.spec import CUSTOMERS, TableSpec


def decode_bytes(messages: DataFrame) -> DataFrame:
    """Message bytes as text: ``kafka_key`` and ``value_text`` (bytes kept as they are)."""
    return messages.withColumns({"kafka_key": text("key"), "value_text": text("value")})


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Messages with a value; a tombstone (NULL value) only tells compaction to drop its key."""
    return messages.filter(F.col("value").isNotNull())


def project_message_columns(messages: DataFrame) -> DataFrame:
    """The message columns a change log keeps, under log names (after ``decode_bytes``)."""
    return messages.select(
        "kafka_key",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("created_at"),
        "value_text",
    )


def parse_value(rows: DataFrame, schema) -> DataFrame:
    """Add ``_v``, the value envelope parsed with ``schema``: NULL unless the value is one JSON object.

    It is computed exactly once per row (see ``computed_once``), so later
    filters on it reuse this parse.
    """
    return computed_once(rows, _v=parse_envelope(F.col("value_text"), schema))


def keep_well_formed(rows: DataFrame) -> DataFrame:
    """Rows whose value is UTF-8 text parsing as one object with a valid ``payload.op``."""
    return rows.filter(is_change(F.col("_v")))


def parse_key(rows: DataFrame, schema) -> DataFrame:
    """Add ``_k``, the key envelope parsed with ``schema``; deletes keep their identity through it."""
    return rows.withColumn("_k", F.from_json(F.col("kafka_key"), schema))


def flatten_after_image(
    rows: DataFrame, spec: TableSpec, columns: list[str] | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Change-log rows: op, key columns from the key, row columns from ``after`` (NULL for deletes), then ``also``."""
    cols = spec.column_names if columns is None else columns
    return rows.select(
        "kafka_key",
        "kafka_partition",
        "kafka_offset",
        F.col("_v.payload.op").alias("op"),
        *[F.col("_k.payload").getField(k).alias(k) for k in spec.key_names],
        *[F.col("_v.payload.after").getField(c).alias(c) for c in cols],
        "created_at",
        F.lit(None).cast("timestamp").alias("updated_at"),
        *also,
    )


def _parsed(messages: DataFrame, spec: TableSpec, key_ddl, value_ddl) -> DataFrame:
    rows = project_message_columns(decode_bytes(drop_tombstones(messages)))
    return parse_key(parse_value(rows, value_ddl or spec.value_schema_ddl()), key_ddl or spec.key_schema_ddl())


def decode_changes(
    messages: DataFrame,
    spec: TableSpec = CUSTOMERS,
    *,
    key_ddl: str | T.StructType | None = None,
    value_ddl: str | T.StructType | None = None,
    columns: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Typed change-log rows of ``spec``'s topic; tombstones and malformed values give no row.

    The steps above as one transform: drop tombstones, bytes to text, log
    columns, parse the value (once), keep well-formed changes, parse the key,
    flatten the after image. ``key_ddl`` / ``value_ddl`` override the spec's
    minimal parse schemas (for example with saved or inferred schemas);
    ``columns`` picks the after-image columns to output (default: the spec's).
    With ``dedupe`` a message stored twice (same partition and offset,
    identical in every column) gives one row; the shuffle for that runs on the
    small decoded rows, not on the raw envelopes, and plans as a hash aggregate.
    """
    topic_rows = messages.filter(F.col("topic") == spec.topic)
    rows = project_message_columns(decode_bytes(drop_tombstones(topic_rows)))
    good = keep_well_formed(parse_value(rows, value_ddl or spec.value_schema_ddl()))
    out = flatten_after_image(parse_key(good, key_ddl or spec.key_schema_ddl()), spec, columns)
    return out.distinct() if dedupe else out


def decode_with_rejects(messages: DataFrame, spec: TableSpec = CUSTOMERS) -> DataFrame:
    """Every message of ``spec``'s topic that has a value, parsed once: change-log rows with ``is_corrupt``.

    Malformed ones have their text in ``raw_value``; stored copies give one row.
    """
    rows = _parsed(messages.filter(F.col("topic") == spec.topic), spec, None, None)
    bad = ~is_change(F.col("_v"))
    raw = F.when(bad, F.make_valid_utf8(F.col("value_text")))
    return flatten_after_image(rows, spec, also=[bad.alias("is_corrupt"), raw.alias("raw_value")]).distinct()


def decode_with_source(messages: DataFrame, spec: TableSpec = CUSTOMERS) -> DataFrame:
    """``decode_changes``, stored copies included, with ``lsn`` and ``captured_ms``.

    These are each change's place in the source database's own log and the time of its capture.
    """
    value = spec.value_schema_ddl().replace("payload struct<", "payload struct<source struct<lsn bigint>, ")
    rows = keep_well_formed(_parsed(messages.filter(F.col("topic") == spec.topic), spec, None, value))
    payload = F.col("_v.payload")
    return flatten_after_image(rows, spec, also=[payload["source"]["lsn"].alias("lsn"), payload["ts_ms"].alias("captured_ms")])


def flag_corrupt_records(messages: DataFrame, spec: TableSpec = CUSTOMERS) -> DataFrame:
    """Every non-tombstone message of ``spec``'s topic (stored copies once) with ``is_corrupt`` and, for bad
    ones, its raw text.

    Uses the same test as ``decode_changes``, so the well-formed rows are
    exactly the messages behind the change log.
    """
    topic_rows = messages.filter(F.col("topic") == spec.topic)
    p = parse_value(project_message_columns(decode_bytes(drop_tombstones(topic_rows))), spec.value_schema_ddl())
    bad = ~is_change(F.col("_v"))
    return p.select(
        "kafka_partition",
        "kafka_offset",
        bad.alias("is_corrupt"),
        "created_at",
        F.when(bad, F.make_valid_utf8(F.col("value_text"))).alias("raw_value"),
    ).distinct()


def keys_with_lost_changes(messages: DataFrame, spec: TableSpec = CUSTOMERS) -> DataFrame:
    """Keys whose state may be stale: a malformed value (a lost change) came after their last good change.

    Position is (message time, offset, partition), as for choosing the newest
    change. Keys come from the key envelope, which stays readable when the
    value is truncated. One small row per key reaches the join (the last good
    position), and only malformed rows, a tiny share, are joined against it.
    Keys and positions are kept for that, so no message is parsed twice.
    """
    topic_rows = messages.filter(F.col("topic") == spec.topic)
    p = _parsed(topic_rows, spec, None, None)
    positions = p.select(
        *[F.col("_k.payload").getField(k).alias(k) for k in spec.key_names],
        is_change(F.col("_v")).alias("_ok"),
        F.struct(F.col("created_at").alias("at"), F.col("kafka_offset").alias("offset"), F.col("kafka_partition").alias("partition")).alias("_pos"),
    )
    rows = cut_lineage(positions.distinct())
    keys = spec.key_names
    last_good = rows.filter("_ok").groupBy(*keys).agg(F.max("_pos").alias("_good"))
    bad = rows.filter(~F.col("_ok")).join(last_good, keys, "left")
    lost = bad.filter(F.col("_good").isNull() | (F.col("_pos") > F.col("_good")))
    return lost.groupBy(*keys).agg(
        F.max(F.col("_good.at")).alias("last_good_at"),
        F.count(F.lit(1)).alias("lost_messages"),
        F.min(F.col("_pos.at")).alias("first_lost_at"),
    )
