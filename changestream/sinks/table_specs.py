"""What is known of the tables behind a database's topics, kept where their logs are."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators.schema import specs_from_envelopes
from changestream.sinks.files import path_exists
from changestream.spec import TableSpec

COLUMNS = "array<struct<name string, type string>>"


class TableSpecs:
    """One spec per topic: declared by the caller, or read from the envelopes of the first messages and then kept."""

    def __init__(self, spark: SparkSession, path: str, declared: Iterable[TableSpec] = ()):
        self.spark = spark
        self.path = path
        self.declared = {s.topic: s for s in declared}

    def known(self) -> dict[str, TableSpec]:
        if not path_exists(self.spark, self.path):
            return dict(self.declared)
        saved = self.spark.read.schema(f"keys {COLUMNS}, columns {COLUMNS}, topic string").json(self.path).collect()
        return {r.topic: TableSpec(r.topic, _pairs(r["keys"]), _pairs(r["columns"])) for r in saved} | self.declared

    def of(self, messages: DataFrame) -> dict[str, TableSpec]:
        """The specs of all topics in ``messages``. A topic whose messages declare no columns yet has none."""
        topics = {r.topic for r in messages.select("topic").distinct().collect()}
        known = self.known()
        if new := topics - known.keys():
            for topic, spec in specs_from_envelopes(messages.where(F.col("topic").isin(*new))).items():
                row = self.spark.createDataFrame([(spec.keys, spec.columns)], f"keys {COLUMNS}, columns {COLUMNS}")
                row.coalesce(1).write.mode("overwrite").json(f"{self.path}/topic={topic}")
                known[topic] = spec
        return {topic: known[topic] for topic in sorted(topics & known.keys())}


def _pairs(columns) -> tuple[tuple[str, str], ...]:
    return tuple((c["name"], c["type"]) for c in columns)
