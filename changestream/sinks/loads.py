"""Tables that grow load by load and hold each topic position once.

Layout: ``<path>/<load column>=<load>/part-*.parquet``. A load overwrites its own folder, so a retry replaces what the
first try wrote. ``<path>/_offsets`` notes which offsets every load holds. Before new rows are written, only the loads
whose offsets overlap theirs are searched for copies. Messages mostly arrive in offset order and overlap nothing, so
the cost of a load does not grow with the age of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.sinks.state_table import StateTable

LOG_POSITION = ("kafka_partition", "kafka_offset")
MESSAGE_POSITION = ("topic", "partition", "offset")


class LoadTable:
    """``position`` names the columns that tell messages apart; the last one is the offset."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        *,
        load_column: str = "load_id",
        position: Sequence[str] = LOG_POSITION,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.load_column = load_column
        self.position = list(position)
        *self.source, self.offset = position
        load = T.StructField(load_column, T.StringType())
        bounds = [T.StructField(name, T.LongType()) for name in ("first_offset", "last_offset")]
        self._held_schema = T.StructType([load, *[schema[c] for c in self.source], *bounds])
        self._held = StateTable(
            spark, f"{self.path}/_offsets", self._held_schema.fieldNames(), self._held_schema, order=["last_offset"]
        )

    def folder(self, load: str) -> str:
        return f"{self.path}/{self.load_column}={load}"

    def _ranges(self, rows: DataFrame) -> list[Row]:
        """The offsets that ``rows`` span: one row per topic partition."""
        spans = rows.where(F.col(self.offset).isNotNull()).groupBy(*self.source)
        return spans.agg(F.min(self.offset).alias("first_offset"), F.max(self.offset).alias("last_offset")).collect()

    def _overlapping(self, ranges: list[Row], load: str) -> list[str]:
        """Other loads that hold offsets within ``ranges``."""
        held = self._held.read() if ranges else None
        if held is None:
            return []
        new = T.StructType([*[self.schema[c] for c in self.source], *self._held_schema.fields[-2:]])
        asked = self.spark.createDataFrame(ranges, new).withColumnsRenamed({"first_offset": "least", "last_offset": "most"})
        met = (F.col("first_offset") <= F.col("most")) & (F.col("last_offset") >= F.col("least"))
        others = held.where(F.col(self.load_column) != load).join(asked, self.source).where(met)
        return [r[0] for r in others.select(self.load_column).distinct().collect()]

    def _note(self, load: str, ranges: list[Row]) -> None:
        if ranges:
            self._held.merge(self.spark.createDataFrame([(load, *r) for r in ranges], self._held_schema).coalesce(1))

    def replace(self, rows: DataFrame, load: str) -> None:
        """Write ``rows`` as ``load``, whatever the other loads hold."""
        rows.write.mode("overwrite").parquet(self.folder(load))
        self._note(load, self._ranges(self.spark.read.schema(self.schema).parquet(self.folder(load))))

    def append_new(self, rows: DataFrame, load: str) -> DataFrame:
        """Write what no other load holds yet as ``load``, and return it read back."""
        rows = rows.persist()
        try:
            ranges = self._ranges(rows)
            new = rows
            if earlier := self._overlapping(ranges, load):
                stored = self.spark.read.schema(self.schema).parquet(*map(self.folder, earlier)).select(*self.position)
                new = rows.join(stored, self.position, "left_anti").select(*rows.columns)
            new.write.mode("overwrite").parquet(self.folder(load))
            self._note(load, ranges)
        finally:
            rows.unpersist()
        return self.spark.read.schema(self.schema).parquet(self.folder(load))

    def read(self) -> DataFrame:
        """All loads; the load column is left out."""
        whole = T.StructType([*self.schema.fields, T.StructField(self.load_column, T.StringType())])
        return self.spark.read.schema(whole).parquet(self.path).drop(self.load_column)
