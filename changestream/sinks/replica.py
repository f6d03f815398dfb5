"""A replica of a whole database on one fixed target, brought up to date by repeated runs.

Layout under the target: ``<table>/log`` (every change), ``<table>/state`` (the newest change of each key) and
``<table>/quarantine`` (malformed values), ``_specs`` (columns of tables that were not declared) and ``_progress`` (per
topic partition, the next offset to load and the messages loaded so far).

A run loads the messages from the next offset on, so its work grows with what is new. Progress is written last. A run
that broke off is repeated under the same load name and replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.operators.decode import decode_with_rejects
from changestream.operators.topic_stats import partition_offset_summary
from changestream.sinks.change_log import append_load, create_change_log, read_change_log
from changestream.sinks.loads import LoadTable
from changestream.sinks.state_table import StateTable
from changestream.sinks.table_specs import TableSpecs
from changestream.sources.topics import offset_range_condition
from changestream.spec import TableSpec
from changestream.streaming.ingest import quarantine_table

PROGRESS = "topic string, partition int, next_offset bigint, messages bigint, tombstones bigint"


class Replica:
    """Replicates all topics that start with ``prefix``; one writer at a time."""

    def __init__(self, spark: SparkSession, target: str, prefix: str, declared: Iterable[TableSpec] = ()):
        self.spark = spark
        self.target = target.rstrip("/")
        self.prefix = prefix
        self.specs = TableSpecs(spark, f"{self.target}/_specs", declared)
        schema = T.StructType.fromDDL(PROGRESS)
        self._progress = StateTable(spark, f"{self.target}/_progress", ["topic", "partition"], schema, ["next_offset"])

    def log_path(self, spec: TableSpec) -> str:
        return f"{self.target}/{spec.table}/log"

    def state(self, spec: TableSpec) -> StateTable:
        return StateTable(self.spark, f"{self.target}/{spec.table}/state", spec.key_names, spec.log_schema())

    def quarantine(self, spec: TableSpec) -> LoadTable:
        return quarantine_table(self.spark, f"{self.target}/{spec.table}/quarantine")

    def _loaded(self) -> dict[str, dict[int, Row]]:
        """Progress by topic and partition."""
        progress = self._progress.read()
        found: dict[str, dict[int, Row]] = {}
        for row in progress.collect() if progress is not None else []:
            found.setdefault(row.topic, {})[row.partition] = row
        return found

    def update(self, messages: DataFrame) -> int:
        """Load what is new in ``messages`` and return the number of messages loaded.

        Messages must come in offset order per partition from run to run, as a topic gives them. Topics whose
        messages declare no columns yet wait for a later run.
        """
        loaded = self._loaded()
        new = messages.where(F.col("topic").startswith(self.prefix) & _not_loaded(loaded))
        specs = self.specs.of(new)
        found = partition_offset_summary(new.where(F.col("topic").isin(*specs)))
        counts = found.select("topic", "partition", "next_offset", "messages", "tombstones").collect()
        if not counts:
            return 0
        load = f"after-{sum(row.messages for parts in loaded.values() for row in parts.values())}"
        for topic in sorted({row.topic for row in counts}):
            self._load(new, specs[topic], load)
        self._progress.merge(self.spark.createDataFrame([_total(row, loaded) for row in counts], PROGRESS).coalesce(1))
        return sum(row.messages for row in counts)

    def _load(self, messages: DataFrame, spec: TableSpec, load: str) -> None:
        create_change_log(self.spark, self.log_path(spec), spec)
        rows = decode_with_rejects(messages, spec).persist()
        try:
            changes = rows.where(~F.col("is_corrupt")).select(*spec.log_schema().fieldNames())
            append_load(changes, self.log_path(spec), spec, load)
            bad = rows.where("is_corrupt").select("kafka_partition", "kafka_offset", "created_at", "raw_value")
            self.quarantine(spec).replace(bad, load)
            self.state(spec).merge(changes)
        finally:
            rows.unpersist()

    def summary(self) -> DataFrame:
        """Per topic: messages, tombstones, malformed values, changes in the log and live keys."""
        progress, known = self._progress.read(), self.specs.known()
        if progress is None:
            progress = self.spark.createDataFrame([], PROGRESS)
        counts = [progress.select("topic", F.explode(_named("messages", "tombstones")).alias("count", "n"))]
        for topic in self._loaded():
            spec = known[topic]
            tables = {
                "malformed": self.quarantine(spec).read(),
                "changes": read_change_log(self.spark, self.log_path(spec), spec),
                "live_keys": self.state(spec).read(),
            }
            for name, table in tables.items():
                rows = table.agg(F.count(F.lit(1)).alias("n"))
                counts.append(rows.select(F.lit(topic).alias("topic"), F.lit(name).alias("count"), "n"))
        total = lambda name: F.sum(F.when(F.col("count") == name, F.col("n"))).alias(name)
        return reduce(DataFrame.unionByName, counts).groupBy("topic").agg(
            *[total(name) for name in ("messages", "tombstones", "malformed", "changes", "live_keys")]
        )


def _named(*columns: str) -> Column:
    return F.create_map(*[c for name in columns for c in (F.lit(name), F.col(name))])


def _not_loaded(loaded: dict[str, dict[int, Row]]) -> Column:
    """True for messages at or after their partition's next offset. It is pushed down to the scan."""
    new = ~F.col("topic").isin(*loaded) if loaded else F.lit(True)
    for topic, parts in loaded.items():
        ahead = offset_range_condition({p: (row.next_offset, "latest") for p, row in parts.items()})
        new = new | ((F.col("topic") == topic) & ahead)
    return new


def _total(row: Row, loaded: dict[str, dict[int, Row]]) -> tuple:
    """A partition's progress after a run that found ``row``."""
    before = loaded.get(row.topic, {}).get(row.partition)
    earlier = (before.messages, before.tombstones) if before else (0, 0)
    return row.topic, row.partition, row.next_offset, row.messages + earlier[0], row.tombstones + earlier[1]
