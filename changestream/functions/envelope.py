"""Column expressions for change envelopes: bytes to text, parsing, well-formedness, JSON building.

All of these are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.spec import CHANGE_OPS, SPARK_TO_CONNECT, TableSpec

# Marks the end of a document's text while it is parsed.
END_MARK = "_end"

# Spark's JSON reader also takes text that is not JSON; these settings turn that off.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def text(col: str | Column) -> Column:
    """Kafka bytes as text. Bytes are kept as they are, also where they are not UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def parse_envelope(col: str | Column, schema: str | T.StructType) -> Column:
    """The document as a struct of the given fields, or NULL unless the text is exactly one JSON object in UTF-8.

    ``schema`` is DDL text or a ``StructType`` (a saved schema). A field whose value has another type is NULL and
    leaves the rest of the document as it is; of a repeated field name the last one counts. The text is read as
    the first element of an array with an end mark behind it, so trailing text and second documents show up.
    """
    raw = text(col) if isinstance(col, str) else col
    if isinstance(schema, T.StructType):
        full: str | T.DataType = T.ArrayType(T.StructType([*schema.fields, T.StructField(END_MARK, T.BooleanType())]))
    else:
        full = f"array<struct<{schema}, {END_MARK} boolean>>"
    marked = F.concat(F.lit("["), raw, F.lit(f',{{"{END_MARK}":true}}]'))
    documents = F.from_json(F.when(F.is_valid_utf8(raw), marked), full, STRICT_JSON)

    def only(found: Column) -> Column:
        return F.when((F.size(found) == 2) & F.get(found, 1)[END_MARK], F.get(found, 0))

    return F.get(F.transform(F.array(documents), only), 0)


def is_change(parsed: Column) -> Column:
    """True for a well-formed change: one JSON object whose payload.op is r, c, u or d."""
    return F.coalesce(parsed["payload"]["op"].isin(*CHANGE_OPS), F.lit(False))


def variant(col: str | Column) -> Column:
    """Schema-free parse: a VARIANT, or NULL unless the text is exactly one JSON document in UTF-8.

    A document that repeats a field name is NULL, unless ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    raw = text(col) if isinstance(col, str) else col
    marked = F.concat(F.lit("["), raw, F.lit(f',"{END_MARK}"]'))
    documents = F.try_variant_get(F.try_parse_json(F.when(F.is_valid_utf8(raw), marked)), "$", "array<variant>")
    mark = F.lit(END_MARK)

    def only(found: Column) -> Column:
        last = F.try_variant_get(F.get(found, 1), "$", "string")
        return F.when((F.size(found) == 2) & (last == mark), F.get(found, 0))

    return F.get(F.transform(F.array(documents), only), 0)


def json_object(**fields: Column) -> Column:
    """``to_json`` of a struct that keeps NULL fields as JSON null instead of leaving them out."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp_from_local(ts_ntz: str | Column) -> Column:
    """An instant from a wall-clock TIMESTAMP_NTZ read as UTC, whatever the session time zone."""
    c = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)


# ---------------------------------------------------------------------------
# Envelope writing


def _connect_field(name: str, spark_type: str, optional: bool) -> dict:
    return {"type": SPARK_TO_CONNECT[spark_type], "optional": optional, "field": name}


def key_schema_block(spec: TableSpec) -> str:
    """The schema block of a key envelope, as JSON text."""
    return json.dumps(
        {
            "type": "struct",
            "fields": [_connect_field(n, t, False) for n, t in spec.keys],
            "optional": False,
            "name": f"{spec.topic}.Key",
        },
        separators=(",", ":"),
    )


def value_schema_block(spec: TableSpec) -> str:
    """The schema block of a value envelope, as JSON text."""
    row = [_connect_field(n, t, False) for n, t in spec.keys] + [
        _connect_field(n, t, True) for n, t in spec.columns
    ]
    image = {"type": "struct", "fields": row, "optional": True, "name": f"{spec.topic}.Value"}
    source = {
        "type": "struct",
        "fields": [
            {"type": "string", "optional": False, "field": "name"},
            {"type": "string", "optional": False, "field": "schema"},
            {"type": "string", "optional": False, "field": "table"},
            {"type": "int64", "optional": False, "field": "ts_ms"},
        ],
        "optional": False,
        "field": "source",
    }
    return json.dumps(
        {
            "type": "struct",
            "fields": [
                {**image, "field": "before"},
                {**image, "field": "after"},
                source,
                {"type": "string", "optional": False, "field": "op"},
                {"type": "int64", "optional": True, "field": "ts_ms"},
            ],
            "optional": False,
            "name": f"{spec.topic}.Envelope",
        },
        separators=(",", ":"),
    )


def envelope(schema_block: str, payload_json: Column) -> Column:
    """``{"schema": <block>, "payload": <payload>}`` as JSON text."""
    return F.concat(F.lit('{"schema":' + schema_block + ',"payload":'), payload_json, F.lit("}"))


def computed_once(df, **exprs: Column):
    """Add columns that Spark evaluates exactly once per row.

    The columns come out of a one-row ``inline`` generator. Spark does not push
    filters on generator output beneath the generator, so a filter on a parsed
    document (well-formedness, a payload field) reuses the parse instead of
    re-running ``from_json`` / ``try_parse_json`` inside the filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
