"""Encoding changes as keyed JSON messages, as a capture service publishes them.

Input rows carry ``op``, the key columns, the row columns and a time. Output
rows are in the Kafka row layout (``key, value, topic, partition, offset,
timestamp, timestampType``) plus a ``tombstone`` flag and any columns the
caller asks to keep. After each delete comes a tombstone: the same key with a
NULL value, at the next offset, so a key-compacted topic can drop the key.

The value envelope's ``after`` is the whole new row, with NULL fields written
as JSON null rather than left out; it is NULL for deletes, whose ``before``
holds the key only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions.envelope import envelope, json_object, key_schema_block, value_schema_block
from changestream.spec import OP_DELETE, TableSpec


def partition_by_key(spec: TableSpec, partitions: int) -> Column:
    """The topic partition of a key: first key column modulo the partition count."""
    return F.pmod(F.col(spec.key_names[0]), F.lit(partitions)).cast("int")


def encode_changes(
    changes: DataFrame,
    spec: TableSpec,
    *,
    offset: Column,
    partition: Column | None = None,
    timestamp: Column | None = None,
    topic: str | None = None,
    keep: Sequence[str] = (),
    tombstones: bool = True,
    source: dict[str, str] | None = None,
) -> DataFrame:
    """Key and value envelopes for every change, plus a tombstone after each delete.

    ``offset`` gives each change's position in its partition (tombstones take
    ``offset + 1``, so the caller leaves gaps of two); ``partition`` defaults to
    the first key modulo 3; ``timestamp`` defaults to ``created_at``.
    """
    partition = partition_by_key(spec, 3) if partition is None else partition
    timestamp = F.col("created_at") if timestamp is None else timestamp
    topic = spec.topic if topic is None else topic
    parts = topic.split(".")
    source = source or {"name": parts[0], "schema": parts[-2] if len(parts) > 2 else "", "table": parts[-1]}

    key_payload = json_object(**{k: F.col(k) for k in spec.key_names})
    image = F.struct(*[F.col(c) for c in (*spec.key_names, *spec.column_names)])
    key_only = F.struct(*[F.col(k) for k in spec.key_names], *[F.lit(None).cast(t).alias(c) for c, t in spec.columns])
    is_delete = F.col("op") == F.lit(OP_DELETE)
    ts_ms = F.unix_millis(timestamp)
    value_payload = json_object(
        before=F.when(is_delete, key_only),
        after=F.when(~is_delete, image),
        source=F.struct(*[F.lit(v).alias(k) for k, v in source.items()], ts_ms.alias("ts_ms")),
        op=F.col("op"),
        ts_ms=ts_ms,
    )
    msgs = changes.select(
        *keep,
        F.col("op"),
        envelope(key_schema_block(spec), key_payload).alias("_key"),
        envelope(value_schema_block(spec), value_payload).alias("_value"),
        partition.alias("partition"),
        offset.alias("offset"),
        timestamp.alias("timestamp"),
    )
    # One pass: a delete expands into itself and its tombstone.
    flags = F.array(F.lit(False), F.lit(True)) if tombstones else F.array(F.lit(False))
    expand = F.when(F.col("op") == F.lit(OP_DELETE), flags).otherwise(F.array(F.lit(False)))
    rows = msgs.withColumn("tombstone", F.explode(expand))
    return rows.select(
        *keep,
        F.col("_key").cast("binary").alias("key"),
        F.when(~F.col("tombstone"), F.col("_value")).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("offset") + F.col("tombstone").cast("bigint")).alias("offset"),
        "timestamp",
        F.lit(0).alias("timestampType"),
        "tombstone",
    )
