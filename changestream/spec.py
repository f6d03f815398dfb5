"""Table specs: what a captured table looks like on the wire and in the change log.

A spec names the topic a table's changes are published to, the key columns
(taken from the key envelope's payload) and the row columns (taken from the
value envelope's ``payload.after``). Every operator in the library is generic
over a spec, so the same code decodes, stores and rebuilds any table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Operation codes carried in ``payload.op``: snapshot read, insert, update, delete.
OP_READ, OP_CREATE, OP_UPDATE, OP_DELETE = "r", "c", "u", "d"
CHANGE_OPS = (OP_READ, OP_CREATE, OP_UPDATE, OP_DELETE)

# Topic names of the shop database used by the jobs in ``plans``.
TOPIC_PREFIX = "shopdb.inventory."
CUSTOMERS_TOPIC = "shopdb.inventory.customers"
ADDRESSES_TOPIC = "shopdb.inventory.addresses"
HEARTBEAT_TOPIC = "__heartbeat.shopdb"
TABLE_TOPICS = (CUSTOMERS_TOPIC, ADDRESSES_TOPIC)

# Kafka Connect schema type names and the Spark types they decode to.
CONNECT_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "boolean": "boolean",
    "string": "string",
    "bytes": "binary",
}
SPARK_TO_CONNECT = {v: k for k, v in CONNECT_TYPES.items()}

# Columns every change log carries around the table's own key and row columns.
META_LEAD = (("kafka_key", "string"), ("kafka_partition", "int"), ("kafka_offset", "bigint"), ("op", "string"))
META_TAIL = (("created_at", "timestamp"), ("updated_at", "timestamp"))

# Default newest-first ordering of a key's changes: message time, then position.
ORDER_COLUMNS = ("created_at", "kafka_offset", "kafka_partition")


@dataclass(frozen=True)
class TableSpec:
    """A captured table: its topic, key columns and row columns as (name, Spark type)."""

    topic: str
    keys: tuple[tuple[str, str], ...]
    columns: tuple[tuple[str, str], ...]
    description: str = ""

    @property
    def key_names(self) -> list[str]:
        return [n for n, _ in self.keys]

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def table(self) -> str:
        return self.topic.rsplit(".", 1)[-1]

    def log_fields(self) -> list[tuple[str, str]]:
        """Change-log columns in stored order."""
        return [*META_LEAD, *self.keys, *self.columns, *META_TAIL]

    def log_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _parse_type(t), True) for n, t in self.log_fields()])

    def key_schema_ddl(self) -> str:
        """Minimal ``from_json`` schema for the key envelope: only the payload's keys."""
        inner = ", ".join(f"`{n}` {t}" for n, t in self.keys)
        return f"payload struct<{inner}>"

    def value_schema_ddl(self, columns: tuple[tuple[str, str], ...] | None = None) -> str:
        """Minimal ``from_json`` schema for the value envelope: op, ts_ms and the after image's row columns."""
        cols = self.columns if columns is None else columns
        after = ", ".join(f"`{n}` {t}" for n, t in cols)
        return f"payload struct<op string, ts_ms bigint, after struct<{after}>>"

    def with_columns(self, columns: tuple[tuple[str, str], ...]) -> TableSpec:
        return TableSpec(self.topic, self.keys, columns, self.description)


def _parse_type(name: str) -> T.DataType:
    simple = {
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "smallint": T.ShortType(),
        "tinyint": T.ByteType(),
        "double": T.DoubleType(),
        "float": T.FloatType(),
        "boolean": T.BooleanType(),
        "binary": T.BinaryType(),
        "timestamp": T.TimestampType(),
        "date": T.DateType(),
    }
    return simple[name]


CUSTOMERS = TableSpec(
    topic=CUSTOMERS_TOPIC,
    keys=(("id", "bigint"),),
    columns=(("first_name", "string"), ("last_name", "string"), ("email", "string")),
    description="Change log of inventory.customers: one row per captured change, deletes included.",
)

# The customers table as read from the database and as written by DML, phone included.
CUSTOMERS_WITH_PHONE = CUSTOMERS.with_columns((*CUSTOMERS.columns, ("phone", "string")))

ADDRESSES = TableSpec(
    topic=ADDRESSES_TOPIC,
    keys=(("customer_id", "bigint"), ("address_no", "int")),
    columns=(
        ("street", "string"),
        ("city", "string"),
        ("postcode", "string"),
        ("country_code", "string"),
        ("is_primary", "boolean"),
    ),
    description="Change log of inventory.addresses, keyed by (customer_id, address_no).",
)
