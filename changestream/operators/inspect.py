"""Inspecting change envelopes without a declared schema.

Values are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the whole document in a compact binary form; fields are then read with
``try_variant_get`` paths. Each report is a distributed projection or
aggregation over the messages.

Messages stored twice count once. Reports drop such copies after projecting
what they need (identical copies give identical report rows), so the shuffle
never carries the raw envelopes; reports on schema blocks group on a
hash of the block (``distinct_contents``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.envelope import computed_once, parse_envelope, variant
from changestream.session import cut_lineage
from changestream.spec import CHANGE_OPS, OP_DELETE, TableSpec

DESCRIPTOR = "struct<field string, type string, optional boolean>"
DESCRIPTORS = f"array<struct<field string, type string, optional boolean, fields array<{DESCRIPTOR}>>>"


def get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def is_object(v: Column, path: str = "$") -> Column:
    return get(v, path, "map<string,variant>").isNotNull()


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``_v``: the value as VARIANT (NULL for tombstones and for text that is not UTF-8 JSON)."""
    cols = ["topic", "partition", "offset", "timestamp"]
    return computed_once(messages.select(*cols, "value"), _v=variant("value")).drop("value")


def payload_keys(messages: DataFrame) -> DataFrame:
    """One row per top-level field name of each message's payload object."""
    p = parsed(messages).filter(is_object(F.col("_v"), "$.payload"))
    names = F.map_keys(get(F.col("_v"), "$.payload", "map<string,variant>"))
    return p.select("topic", "partition", "offset", F.explode(names).alias("field")).distinct()


def source_metadata(messages: DataFrame) -> DataFrame:
    """Each change's origin block: connector, database, schema, table, snapshot flag, transaction, position, commit time."""
    v = F.col("_v")
    s = "$.payload.source"
    return (
        parsed(messages)
        .filter(v.isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            get(v, f"{s}.connector", "string").alias("connector"),
            get(v, f"{s}.db", "string").alias("db"),
            get(v, f"{s}.schema", "string").alias("schema_name"),
            get(v, f"{s}.table", "string").alias("table_name"),
            get(v, f"{s}.snapshot", "string").alias("snapshot"),
            get(v, f"{s}.txId", "bigint").alias("tx_id"),
            get(v, f"{s}.lsn", "bigint").alias("lsn"),
            F.timestamp_millis(get(v, f"{s}.ts_ms", "bigint")).alias("commit_ts"),
        )
        .distinct()
    )


def embedded_schema_fields(messages: DataFrame) -> DataFrame:
    """Per topic, the distinct top-level descriptors of ``schema.fields`` and how many messages declare each."""

    def fields(v: Column) -> Column:
        return F.when(is_object(v, "$.schema"), F.to_json(get(v, "$.schema.fields", f"array<{DESCRIPTOR}>")))

    contents = distinct_contents(messages, fields)
    rows = contents.select(
        "topic", "messages", F.posexplode(F.from_json("_content", f"array<{DESCRIPTOR}>")).alias("position", "d")
    )
    return rows.groupBy(
        "topic",
        F.col("position").cast("int").alias("position"),
        F.col("d.field").alias("field"),
        F.col("d.type").alias("type"),
        F.col("d.optional").alias("optional"),
    ).agg(F.sum("messages").cast("bigint").alias("messages"))


def embedded_field_lookup(messages: DataFrame, name: str) -> DataFrame:
    """The fields declared by the first ``schema.fields`` descriptor named ``name``, counted per topic."""

    def declared(v: Column) -> Column:
        first = F.get(F.filter(get(v, "$.schema.fields", DESCRIPTORS), lambda d: d["field"] == F.lit(name)), 0)
        return F.to_json(first["fields"])

    contents = distinct_contents(messages, declared)
    rows = contents.select(
        "topic", "_content", "messages", F.explode(F.from_json("_content", f"array<{DESCRIPTOR}>")).alias("d")
    ).distinct()
    return rows.groupBy(
        "topic",
        F.col("d.field").alias("nested_field"),
        F.col("d.type").alias("nested_type"),
        F.col("d.optional").alias("nested_optional"),
    ).agg(F.sum("messages").cast("bigint").alias("messages"))


def envelope_violations(messages: DataFrame) -> DataFrame:
    """One row per (message, broken rule) for non-tombstone table-topic messages.

    Rules: malformed (not one UTF-8 JSON object; no other rule is checked),
    bad_op, missing_after, after_on_delete, key_mismatch (a key payload field
    differs from the after field of the same name) and wrong_table.
    """
    live = messages.filter(F.col("value").isNotNull()).select("topic", "partition", "offset", "key", "value")
    p = computed_once(
        live,
        _v=parse_envelope("value", "payload struct<op string, after string, source struct<table string>>"),
        _k=parse_envelope("key", "payload map<string,string>"),
    )
    malformed = F.col("_v").isNull()
    op, after = F.col("_v.payload.op"), F.col("_v.payload.after")
    row = F.from_json(after, "map<string,string>")
    key_fields = F.col("_k.payload")
    valid_op = F.coalesce(op.isin(*CHANGE_OPS), F.lit(False))
    key_mismatch = after.isNotNull() & F.coalesce(
        F.exists(F.map_entries(key_fields), lambda k: ~k["value"].eqNullSafe(F.try_element_at(row, k["key"]))),
        F.lit(False),
    )
    table = F.element_at(F.split(F.col("topic"), r"\."), -1)
    rules = F.array(
        F.when(malformed, F.lit("malformed")),
        F.when(~malformed & ~valid_op, F.lit("bad_op")),
        F.when(~malformed & op.isin("r", "c", "u") & after.isNull(), F.lit("missing_after")),
        F.when(~malformed & (op == F.lit(OP_DELETE)) & after.isNotNull(), F.lit("after_on_delete")),
        F.when(~malformed & key_mismatch, F.lit("key_mismatch")),
        F.when(~malformed & ~F.col("_v.payload.source.table").eqNullSafe(table), F.lit("wrong_table")),
    )
    found = F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    return p.select("topic", "partition", "offset", found).distinct()


def extract_payload(messages: DataFrame) -> DataFrame:
    """``op`` and the after image (as JSON text) of every non-tombstone message, schema-free.

    The after image is NULL when ``after`` is JSON null, absent or the value malformed.
    """
    live = messages.filter(F.col("value").isNotNull()).select("topic", "partition", "offset", "value")
    p = computed_once(live, _v=parse_envelope("value", "payload struct<op string, after string>"))
    return p.select(
        "topic",
        "partition",
        "offset",
        F.col("_v.payload").isNotNull().alias("has_payload"),
        F.col("_v.payload.op").alias("op"),
        F.col("_v.payload.after").alias("after_json"),
    ).distinct()


def list_changes(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Operation, key and row columns of every non-tombstone message, malformed ones included.

    Row columns are forced to NULL for deletes; a malformed value keeps its
    row with op and row columns NULL, and the key still comes from the key.
    """
    live = messages.filter(F.col("value").isNotNull()).select("partition", "offset", "key", "value")
    p = computed_once(
        live, _v=parse_envelope("value", spec.value_schema_ddl()), _k=parse_envelope("key", spec.key_schema_ddl())
    )
    op = F.col("_v.payload.op")
    after = F.when(~op.eqNullSafe(F.lit(OP_DELETE)), F.col("_v.payload.after"))
    return p.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        op.alias("op"),
        *[F.col("_k.payload")[k].alias(k) for k in spec.key_names],
        *[after[c].alias(c) for c in spec.column_names],
    ).distinct()


def distinct_contents(messages: DataFrame, content: Callable[[Column], Column]) -> DataFrame:
    """Per topic and distinct content (text that ``content`` derives from a parsed value; NULL means none):
    the number of distinct messages carrying it, its first and last time and its first position.

    Messages are grouped on a 128-bit hash of the content, so dropping stored copies shuffles ~40-byte rows rather than
    every message's content. The text is then read back from the first message of each content only.
    """
    text_of = content(F.col("_v"))
    hashed = F.struct(F.xxhash64(text_of).alias("a"), F.xxhash64(F.lit("second"), text_of).alias("b")).alias("_hash")
    position = ["topic", "partition", "offset"]
    rows = parsed(messages).where(text_of.isNotNull()).select(*position, "timestamp", hashed).distinct()
    per_content = cut_lineage(
        rows.groupBy("topic", "_hash").agg(
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("messages"),
        )
    )
    first = messages.join(per_content.select("topic", "_first.partition", "_first.offset"), position, "left_semi")
    texts = parsed(first).select("topic", hashed, text_of.alias("_content")).dropDuplicates(["topic", "_hash"])
    return per_content.join(texts, ["topic", "_hash"]).drop("_hash")


def schema_versions(messages: DataFrame) -> DataFrame:
    """Distinct embedded value schemas per topic, numbered by first appearance, with the after fields they declare.

    Schema blocks compare as parsed JSON: VARIANT's canonical text, with
    object keys in sorted order.
    """

    def schema_text(v: Column) -> Column:
        return F.when(is_object(v, "$.schema"), F.to_json(F.try_variant_get(v, "$.schema", "variant")))

    per_schema = distinct_contents(messages, schema_text)
    w = Window.partitionBy("topic").orderBy("_first")
    fields = get(F.parse_json(F.col("_content")), "$.fields", DESCRIPTORS)
    after = F.get(F.filter(fields, lambda d: d["field"] == F.lit("after")), 0)
    after_fields = F.coalesce(F.transform(after["fields"], lambda d: d["field"]), F.array().cast("array<string>"))
    return per_schema.select(
        "topic",
        F.row_number().over(w).cast("int").alias("version_no"),
        "first_ts",
        "last_ts",
        "messages",
        after_fields.alias("after_fields"),
    )
