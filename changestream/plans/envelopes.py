"""Jobs that inspect envelopes and schemas: payload fields, origin blocks, declared schemas,
rule checks, schema inference, corrupt-record quarantine and decoding with saved schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators import inspect
from changestream.operators.decode import decode_changes, flag_corrupt_records, keys_with_lost_changes
from changestream.operators.schema import infer_variant_schemas, prune, saved_schema, schema_leaf_rows
from changestream.plans.topic_reports import DISTINCT_MESSAGES, TABLE_TOPICS_LIST, VALUE_JSON, WELL_FORMED, messages
from changestream.session import run_folder
from changestream.sources.tables import read_table
from changestream.spec import CUSTOMERS, CUSTOMERS_TOPIC, TABLE_TOPICS


def payload_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Field names of each message's payload object, all topics."""
    return inspect.payload_keys(messages(spark, folder))


def source_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """The origin block of each table-topic change."""
    return inspect.source_metadata(messages(spark, folder, topics=TABLE_TOPICS))


def embedded_schema_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields each topic's value envelopes declare, with how many messages declare each."""
    return inspect.embedded_schema_fields(messages(spark, folder))


def embedded_field_lookup_job(spark: SparkSession, folder: str, name: str = "after") -> DataFrame:
    """Fields declared by the first schema descriptor called ``name``."""
    return inspect.embedded_field_lookup(messages(spark, folder), name)


def validate_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Table-topic messages that break envelope rules, one row per broken rule."""
    return inspect.envelope_violations(messages(spark, folder, topics=TABLE_TOPICS))


def extract_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """op and the after image of every message, read without a schema."""
    return inspect.extract_payload(messages(spark, folder))


def list_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-tombstone customers message as op, id and row columns, read without a schema."""
    return inspect.list_changes(messages(spark, folder, topics=[CUSTOMERS_TOPIC]), CUSTOMERS)


def schema_drift_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's distinct embedded value schemas, in order of first appearance."""
    return inspect.schema_versions(messages(spark, folder))


def infer_json_schema_job(
    spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, columns: tuple[str, ...] = ("key", "value")
) -> DataFrame:
    """The merged schema of a topic's key and value documents, one row per leaf field."""
    msgs = messages(spark, folder, topics=[topic])
    return schema_leaf_rows(spark, infer_variant_schemas(msgs, list(columns)))


def split_corrupt_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers messages flagged well-formed or corrupt; corrupt ones are written to a quarantine table."""
    flags = flag_corrupt_records(messages(spark, folder, topics=[CUSTOMERS_TOPIC]), CUSTOMERS)
    quarantine = run_folder(spark, "quarantine")
    flags.filter("is_corrupt").select("kafka_partition", "kafka_offset", "created_at", "raw_value").write.mode(
        "overwrite"
    ).parquet(quarantine)
    return flags.select("kafka_partition", "kafka_offset", "is_corrupt")


def decode_with_saved_schema_job(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Customers changes decoded with the newest saved key and value schemas; phone where the schema has it."""
    schemas = read_table(spark, folder, "topic_schemas")
    key_schema = saved_schema(schemas, topic, "key")
    value_schema = prune(saved_schema(schemas, topic, "value"), {"payload": {"op": True, "after": True}})
    after = value_schema["payload"].dataType["after"].dataType
    wanted = [*CUSTOMERS.column_names, "phone"]
    present = [c for c in wanted if c in after.fieldNames()]
    log = decode_changes(messages(spark, folder), CUSTOMERS, key_ddl=key_schema, value_ddl=value_schema, columns=present)
    return log.select(
        "kafka_partition",
        "kafka_offset",
        "op",
        "id",
        *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in wanted],
        "created_at",
    )


def stale_keys_after_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids whose replicated row may be stale because a change after their last good one was lost
    to a malformed value: the rows to re-snapshot from the source."""
    return keys_with_lost_changes(messages(spark, folder, topics=[CUSTOMERS_TOPIC]), CUSTOMERS)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_PARSED = f'(SELECT DISTINCT topic, "partition", "offset", "timestamp", {VALUE_JSON} AS v FROM {DISTINCT_MESSAGES} WHERE value IS NOT NULL)'

# One row per top-level payload field of each message.
PAYLOAD_KEYS_SQL = f"""
SELECT topic, "partition", "offset", unnest(json_keys(v, '$.payload')) AS field
FROM {_PARSED} WHERE json_type(v, '$.payload') = 'OBJECT'
"""

# The origin block of each table-topic change.
SOURCE_METADATA_SQL = f"""
SELECT topic, "partition", "offset",
  json_extract_string(v, '$.payload.source.connector') AS connector,
  json_extract_string(v, '$.payload.source.db') AS db,
  json_extract_string(v, '$.payload.source.schema') AS schema_name,
  json_extract_string(v, '$.payload.source.table') AS table_name,
  json_extract_string(v, '$.payload.source.snapshot') AS snapshot,
  CAST(json_extract(v, '$.payload.source.txId') AS BIGINT) AS tx_id,
  CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS lsn,
  epoch_ms(CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT)) AS commit_ts
FROM {_PARSED} WHERE v IS NOT NULL AND topic IN {TABLE_TOPICS_LIST}
"""

# Distinct top-level schema descriptors per topic and position.
EMBEDDED_SCHEMA_FIELDS_SQL = f"""
WITH S AS (SELECT topic, json_extract(v, '$.schema.fields') AS f FROM {_PARSED}
           WHERE json_type(v, '$.schema') = 'OBJECT' AND json_type(v, '$.schema.fields') = 'ARRAY'),
E AS (SELECT topic, f, unnest(range(CAST(json_array_length(f) AS BIGINT))) AS pos FROM S)
SELECT topic, CAST(pos AS INTEGER) AS position,
  json_extract_string(f, '$[' || pos || '].field') AS field,
  json_extract_string(f, '$[' || pos || '].type') AS type,
  CAST(json_extract(f, '$[' || pos || '].optional') AS BOOLEAN) AS optional,
  count(*) AS messages
FROM E GROUP BY ALL
"""

# Fields declared by the first descriptor named 'after'.
EMBEDDED_FIELD_LOOKUP_SQL = f"""
WITH S AS (SELECT topic, json_extract(v, '$.schema.fields') AS f FROM {_PARSED}
           WHERE v IS NOT NULL AND json_type(v, '$.schema.fields') = 'ARRAY'),
P AS (SELECT topic, json_extract(f, '$[' || (list_position(json_extract_string(f, '$[*].field'), 'after') - 1) || '].fields') AS nf
      FROM S WHERE list_position(json_extract_string(f, '$[*].field'), 'after') IS NOT NULL),
E AS (SELECT topic, unnest(json_extract(nf, '$[*]')) AS d FROM P WHERE json_type(nf) = 'ARRAY')
SELECT topic, json_extract_string(d, '$.field') AS nested_field, json_extract_string(d, '$.type') AS nested_type,
  CAST(json_extract(d, '$.optional') AS BOOLEAN) AS nested_optional, count(*) AS messages
FROM E GROUP BY ALL
"""

# Broken envelope rules of table-topic messages.
VALIDATE_ENVELOPES_SQL = f"""
WITH M AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_messages
           WHERE topic IN {TABLE_TOPICS_LIST} AND value IS NOT NULL),
P AS (SELECT topic, "partition", "offset", {VALUE_JSON} AS v,
        CASE WHEN json_valid(try(decode(key))) THEN try(decode(key)) END AS k FROM M),
Q AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok, json_extract_string(v, '$.payload.op') AS op,
        CASE WHEN json_type(v, '$.payload.after') = 'OBJECT' THEN json_extract(v, '$.payload.after') END AS after FROM P)
SELECT topic, "partition", "offset", 'malformed' AS rule FROM Q WHERE NOT ok
UNION ALL SELECT topic, "partition", "offset", 'bad_op' FROM Q WHERE ok AND coalesce(op NOT IN ('r', 'c', 'u', 'd'), true)
UNION ALL SELECT topic, "partition", "offset", 'missing_after' FROM Q WHERE ok AND op IN ('r', 'c', 'u') AND after IS NULL
UNION ALL SELECT topic, "partition", "offset", 'after_on_delete' FROM Q WHERE ok AND op = 'd' AND after IS NOT NULL
UNION ALL SELECT topic, "partition", "offset", 'key_mismatch' FROM Q WHERE ok AND after IS NOT NULL AND coalesce(list_bool_or(
  list_transform(json_keys(k, '$.payload'), lambda x: CAST(json_extract(k, '$.payload."' || x || '"') AS VARCHAR)
    IS DISTINCT FROM CAST(json_extract(after, '$."' || x || '"') AS VARCHAR))), false)
UNION ALL SELECT topic, "partition", "offset", 'wrong_table' FROM Q
  WHERE ok AND json_extract_string(v, '$.payload.source.table') IS DISTINCT FROM string_split(topic, '.')[-1]
"""

# op and after image of each message.
EXTRACT_PAYLOAD_SQL = f"""
SELECT topic, "partition", "offset", coalesce(json_type(v, '$.payload') = 'OBJECT', false) AS has_payload,
  json_extract_string(v, '$.payload.op') AS op,
  CASE WHEN json_type(v, '$.payload.after') <> 'NULL' THEN CAST(json_extract(v, '$.payload.after') AS VARCHAR) END AS after_json
FROM {_PARSED}
"""

# Non-tombstone customers messages as op, id and row columns.
LIST_CHANGES_SQL = f"""
WITH M AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_messages
           WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL),
P AS (SELECT "partition", "offset", {VALUE_JSON} AS v,
        CASE WHEN json_valid(try(decode(key))) THEN try(decode(key)) END AS k FROM M)
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, json_extract_string(v, '$.payload.op') AS op,
  CAST(json_extract(k, '$.payload.id') AS BIGINT) AS id,
  CASE WHEN json_extract_string(v, '$.payload.op') IS DISTINCT FROM 'd' THEN json_extract_string(v, '$.payload.after.first_name') END AS first_name,
  CASE WHEN json_extract_string(v, '$.payload.op') IS DISTINCT FROM 'd' THEN json_extract_string(v, '$.payload.after.last_name') END AS last_name,
  CASE WHEN json_extract_string(v, '$.payload.op') IS DISTINCT FROM 'd' THEN json_extract_string(v, '$.payload.after.email') END AS email
FROM P
"""

# Distinct embedded value schemas per topic, in order of first appearance.
SCHEMA_DRIFT_TIMELINE_SQL = f"""
WITH S AS (SELECT topic, "partition", "offset", "timestamp", CAST(json_extract(v, '$.schema') AS VARCHAR) AS s
           FROM {_PARSED} WHERE json_type(v, '$.schema') = 'OBJECT'),
G AS (SELECT topic, s, min(struct_pack(t := "timestamp", p := "partition", o := "offset")) AS first_seen,
        min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS messages FROM S GROUP BY topic, s),
A AS (SELECT *, json_extract(s, '$.fields[' || (list_position(json_extract_string(s, '$.fields[*].field'), 'after') - 1)
        || '].fields') AS nf FROM G)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY first_seen) AS INTEGER) AS version_no,
  first_ts, last_ts, messages, coalesce(json_extract_string(nf, '$[*].field'), CAST([] AS VARCHAR[])) AS after_fields
FROM A
"""

# Customers messages flagged corrupt or not.
SPLIT_CORRUPT_RECORDS_SQL = f"""
WITH M AS (SELECT DISTINCT "partition", "offset", value FROM topic_messages
           WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL)
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, NOT {WELL_FORMED} AS is_corrupt
FROM (SELECT "partition", "offset", {VALUE_JSON} AS v FROM M)
"""

# The customers log decoded with the newest saved schemas (which include phone).
DECODE_WITH_SAVED_SCHEMA_SQL = """
SELECT DISTINCT "partition" AS kafka_partition, "offset" AS kafka_offset,
  json_extract_string(v, '$.payload.op') AS op,
  CAST(json_extract(decode(key), '$.payload.id') AS BIGINT) AS id,
  json_extract_string(v, '$.payload.after.first_name') AS first_name,
  json_extract_string(v, '$.payload.after.last_name') AS last_name,
  json_extract_string(v, '$.payload.after.email') AS email,
  json_extract_string(v, '$.payload.after.phone') AS phone,
  "timestamp" AS created_at
FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v FROM topic_messages
      WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL)
WHERE json_type(v) = 'OBJECT' AND json_extract_string(v, '$.payload.op') IN ('r', 'c', 'u', 'd')
"""

# Ids with malformed customers values after their last good change.
STALE_KEYS_AFTER_LOST_CHANGES_SQL = f"""
WITH M AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM topic_messages
           WHERE topic = 'shopdb.inventory.customers' AND value IS NOT NULL),
P AS (SELECT CAST(json_extract(try(decode(key)), '$.payload.id') AS BIGINT) AS id, "timestamp", "offset", "partition",
        {WELL_FORMED} AS ok FROM (SELECT *, {VALUE_JSON} AS v FROM M)),
G AS (SELECT id, max(struct_pack(t := "timestamp", o := "offset", p := "partition")) AS good FROM P WHERE ok GROUP BY id),
B AS (SELECT P.*, G.good FROM P LEFT JOIN G ON P.id IS NOT DISTINCT FROM G.id WHERE NOT P.ok)
SELECT id, max(good.t) AS last_good_at, count(*) AS lost_messages, min("timestamp") AS first_lost_at
FROM B WHERE good IS NULL OR struct_pack(t := "timestamp", o := "offset", p := "partition") > good GROUP BY id
"""
