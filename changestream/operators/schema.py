"""Schema inference for JSON columns, and saved schemas.

``infer_variant_schema`` merges the schema of every document of a column in
one distributed aggregate (``schema_of_variant_agg``): each task merges the
documents it reads, and only the merged schema text, whose size depends on the
schema and not on the data, reaches the Spark driver. Unparseable documents
are NULL after ``try_parse_json`` and take no part.

The text is converted to leaf ``(path, type)`` rows and to a Spark
``StructType`` for decoding, with the JSON reader's types: integers are
bigint, numbers with a fraction double, a field only ever null is string.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.functions.envelope import variant
from changestream.spec import CONNECT_TYPES, TableSpec


@dataclass(frozen=True)
class Node:
    """One node of an inferred schema: an object, an array or a scalar type name."""

    kind: str  # 'object', 'array' or 'scalar'
    fields: tuple[tuple[str, Node], ...] = ()
    element: Node | None = None
    name: str = ""


_TOKEN = re.compile(r"\s*(OBJECT<|ARRAY<|`(?:[^`]|``)*`|[A-Za-z_][A-Za-z0-9_]*(?:\(\d+,\s*\d+\))?|[:,>])")


def _tokens(s: str) -> list[str]:
    out, pos = [], 0
    s = s.strip()
    while pos < len(s):
        m = _TOKEN.match(s, pos)
        if not m:
            raise ValueError(f"unexpected schema text at {pos}: {s[pos:pos + 20]!r}")
        out.append(m.group(1))
        pos = m.end()
    return out


def read_variant_schema(s: str) -> Node:
    """Read the type text returned by ``schema_of_variant_agg`` into a tree."""
    toks = _tokens(s)
    node, i = _read(toks, 0)
    if i != len(toks):
        raise ValueError(f"trailing schema text: {toks[i:]}")
    return node


def _read(toks: list[str], i: int) -> tuple[Node, int]:
    t = toks[i]
    if t == "OBJECT<":
        fields, i = [], i + 1
        while toks[i] != ">":
            name = toks[i]
            if name.startswith("`"):
                name = name[1:-1].replace("``", "`")
            if toks[i + 1] != ":":
                raise ValueError(f"expected ':' after {name}")
            sub, i = _read(toks, i + 2)
            fields.append((name, sub))
            if toks[i] == ",":
                i += 1
        return Node("object", fields=tuple(fields)), i + 1
    if t == "ARRAY<":
        elem, i = _read(toks, i + 1)
        if toks[i] != ">":
            raise ValueError("expected '>' after array element")
        return Node("array", element=elem), i + 1
    return Node("scalar", name=t), i + 1


def spark_type_name(scalar: str) -> str:
    """The Spark type the JSON reader would give a variant scalar type."""
    s = scalar.upper()
    if s in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint"
    if s.startswith("DECIMAL"):
        precision, scale = (int(x) for x in re.findall(r"\d+", s))
        if scale > 0:
            return "double"
        return "bigint" if precision <= 18 else f"decimal({precision},0)"
    if s in ("DOUBLE", "FLOAT"):
        return "double"
    if s == "BOOLEAN":
        return "boolean"
    return "string"  # STRING, VOID (only ever null), VARIANT (mixed kinds), dates and times


def leaves(node: Node, path: str = "") -> list[tuple[str, str]]:
    """``(path, type)`` of every leaf; array names carry ``[]``."""
    if node.kind == "object":
        out = []
        for name, sub in node.fields:
            out.extend(leaves(sub, f"{path}.{name}" if path else name))
        return out
    if node.kind == "array":
        return leaves(node.element, f"{path}[]")
    return [(path, spark_type_name(node.name))]


def to_spark_type(node: Node) -> T.DataType:
    if node.kind == "object":
        return T.StructType([T.StructField(n, to_spark_type(sub), True) for n, sub in node.fields])
    if node.kind == "array":
        return T.ArrayType(to_spark_type(node.element), True)
    name = spark_type_name(node.name)
    if name.startswith("decimal"):
        return T.DecimalType(int(re.findall(r"\d+", name)[0]), 0)
    return _SCALARS[name]


_SCALARS = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}


def infer_variant_schemas(df: DataFrame, columns: list[str] | tuple[str, ...]) -> dict[str, Node | None]:
    """Merged schema of the JSON documents in each column (bytes or text), all in one pass over ``df``.

    NULLs and documents that do not parse take no part; a column with no
    parseable document gives None.
    """

    row = df.agg(*[F.schema_of_variant_agg(variant(c)).alias(c) for c in columns]).first()
    out: dict[str, Node | None] = {}
    for c in columns:
        merged = row[c]
        out[c] = None if merged is None or merged.upper() == "VOID" else read_variant_schema(merged)
    return out


def infer_variant_schema(df: DataFrame, column: str) -> Node | None:
    """Merged schema of the JSON documents in ``column``; None when no document parses."""
    return infer_variant_schemas(df, [column])[column]


def schema_leaf_rows(spark: SparkSession, schemas: dict[str, Node | None]) -> DataFrame:
    """One ``(column, path, type)`` row per leaf of each inferred schema."""
    rows = [(col, path, typ) for col, node in schemas.items() if node is not None for path, typ in leaves(node)]
    return spark.createDataFrame(rows, "column string, path string, type string")


def prune(struct: T.StructType, keep: dict) -> T.StructType:
    """Keep only the nested fields named in ``keep`` ({name: True | {sub: ...}})."""
    out = []
    for f in struct.fields:
        if f.name not in keep:
            continue
        sub = keep[f.name]
        if isinstance(sub, dict) and isinstance(f.dataType, T.StructType):
            out.append(T.StructField(f.name, prune(f.dataType, sub), True))
        else:
            out.append(f)
    return T.StructType(out)


def saved_schema(schemas: DataFrame, topic: str, kind: str) -> T.StructType:
    """The newest saved schema of a topic's ``key`` or ``value``; one row reaches the Spark driver."""
    row = (
        schemas.filter((F.col("topic") == topic) & (F.col("kind") == kind))
        .orderBy(F.col("version").desc())
        .select("schema_json")
        .first()
    )
    if row is None:
        raise ValueError(f"no saved {kind} schema for topic {topic}")
    return T.StructType.fromJson(json.loads(row["schema_json"]))


def specs_from_envelopes(messages: DataFrame) -> dict[str, TableSpec]:
    """A ``TableSpec`` per topic from the schema blocks its messages carry, in one pass.

    Key columns come from the key envelope's declared fields, row columns from
    the fields of the value envelope's ``after`` descriptor (the union over all
    schema versions, in first-declared order), typed by their Connect types.
    Topics that declare no key fields or no ``after`` descriptor (such as
    heartbeats) get no spec. Only the distinct descriptors, a handful of rows
    per topic, reach the Spark driver.
    """
    desc = "array<struct<field string, type string, fields array<struct<field string, type string>>>>"
    key_fields = F.try_variant_get(variant("key"), "$.schema.fields", desc)
    value_fields = F.try_variant_get(variant("value"), "$.schema.fields", desc)
    after = F.get(F.filter(value_fields, lambda d: d["field"] == F.lit("after")), 0)["fields"]
    def named(fields):
        return F.transform(fields, lambda d: F.struct(d["field"].alias("field"), d["type"].alias("type")))

    tagged = F.array(
        F.struct(F.lit("key").alias("kind"), named(key_fields).alias("fields")),
        F.struct(F.lit("after").alias("kind"), named(after).alias("fields")),
    )
    rows = (
        messages.select("topic", F.inline(tagged))
        .select("topic", "kind", F.posexplode("fields").alias("pos", "d"))
        .groupBy("topic", "kind", F.col("d.field").alias("name"), F.col("d.type").alias("type"))
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    found: dict[str, dict[str, dict[str, tuple[int, str]]]] = {}
    for r in sorted(rows, key=lambda r: (r["pos"], r["name"])):
        slot = found.setdefault(r["topic"], {}).setdefault(r["kind"], {})
        slot.setdefault(r["name"], (r["pos"], CONNECT_TYPES.get(r["type"], "string")))
    specs = {}
    for topic, kinds in found.items():
        keys = [(n, t) for n, (_, t) in kinds.get("key", {}).items()]
        cols = [(n, t) for n, (_, t) in kinds.get("after", {}).items() if n not in {k for k, _ in keys}]
        if keys and cols:
            specs[topic] = TableSpec(topic=topic, keys=tuple(keys), columns=tuple(cols))
    return specs
