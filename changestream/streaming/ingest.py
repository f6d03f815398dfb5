"""Structured Streaming ingest of change topics into change logs, quarantine and state tables.

A stream reads the topic from its earliest offset and hands each micro-batch to ``foreachBatch``:

* the batch is decoded with the same ``decode_changes`` transform as a batch load. Messages that an earlier
  batch or another stream already wrote are left out, by topic partition and offset, however late a copy
  arrives. The rest is appended to the log as a load named after the stream and the batch, so a retried
  batch overwrites its own load, and a stream with a new checkpoint never overwrites an older one's;
* malformed values go to a quarantine table in the same way;
* for state maintenance the batch is merged into a ``StateTable``, which is idempotent and independent of
  batch boundaries, so copies do no harm.

The checkpoint records which batches are committed, so a restart resumes after the last committed batch and
a restart with no new messages writes nothing. No stream drops a message for being late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changestream.operators.decode import decode_changes, flag_corrupt_records
from changestream.sinks.change_log import append_new, create_change_log
from changestream.sinks.loads import MESSAGE_POSITION, LoadTable
from changestream.sinks.state_table import StateTable
from changestream.sinks.table_specs import TableSpecs
from changestream.sources.topics import MESSAGE_DDL, read_messages, stream_messages
from changestream.spec import TableSpec

QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset bigint, created_at timestamp, raw_value string"


@dataclass
class StreamSource:
    """Where messages come from: a topic dump path (or Kafka servers) and how to read it."""

    location: str
    fmt: str = "parquet"
    max_files_per_trigger: int | None = 1_000

    def stream(self, spark: SparkSession, topics: Sequence[str] | None = None, prefix: str | None = None) -> DataFrame:
        return stream_messages(
            spark,
            self.location,
            topics=topics,
            prefix=prefix,
            fmt=self.fmt,
            max_files_per_trigger=self.max_files_per_trigger,
        )


def resolve_schemas(
    spark: SparkSession, source: StreamSource, spec: TableSpec, key_schema=None, value_schema=None
) -> tuple:
    """The declared parse schemas; by default those of the table's spec.

    An empty topic without declared schemas is an error here rather than a
    stream that silently writes nothing: its name may be wrong.
    """
    if key_schema is None or value_schema is None:
        if read_messages(spark, source.location, topics=[spec.topic], fmt=source.fmt).isEmpty():
            raise ValueError(f"no schema: topic {spec.topic} is empty and no schema was declared")
    return key_schema or spec.key_schema_ddl(), value_schema or spec.value_schema_ddl()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream on its first start and keeps in its checkpoint."""
    return spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def quarantine_table(spark: SparkSession, path: str) -> LoadTable:
    return LoadTable(spark, path, T.StructType.fromDDL(QUARANTINE_SCHEMA), load_column="batch")


def quarantine_new_values(batch: DataFrame, path: str, spec: TableSpec, load_id: str) -> None:
    """Append the micro-batch's malformed values that the quarantine table does not have yet."""
    bad = flag_corrupt_records(batch, spec).filter("is_corrupt")
    bad = bad.select("kafka_partition", "kafka_offset", "created_at", "raw_value")
    quarantine_table(batch.sparkSession, path).append_new(bad, load_id)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_change_log_ingest(
    spark: SparkSession,
    source: StreamSource,
    spec: TableSpec,
    log_path: str,
    checkpoint: str,
    *,
    name: str = "stream",
    key_schema: T.StructType | str | None = None,
    value_schema: T.StructType | str | None = None,
    quarantine_path: str | None = None,
    log_fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the checkpointed ingest of one table topic into its change log (created if absent)."""
    key_schema, value_schema = resolve_schemas(spark, source, spec, key_schema, value_schema)
    create_change_log(spark, log_path, spec, fmt=log_fmt)
    stream = source.stream(spark, topics=[spec.topic])

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{name}-{stream_id(spark, checkpoint)}-{batch_id}"
        changes = decode_changes(batch, spec, key_ddl=key_schema, value_ddl=value_schema)
        append_new(changes, log_path, spec, load_id, fmt=log_fmt)
        if quarantine_path is not None:
            quarantine_new_values(batch, quarantine_path, spec, load_id)

    return run_batches(stream, handle, checkpoint, available_now)


def start_state_upsert(
    spark: SparkSession,
    source: StreamSource,
    spec: TableSpec,
    state: StateTable,
    checkpoint: str,
    *,
    key_schema=None,
    value_schema=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a checkpointed stream that merges every micro-batch's changes into ``state``."""
    key_schema, value_schema = resolve_schemas(spark, source, spec, key_schema, value_schema)
    stream = source.stream(spark, topics=[spec.topic])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A retried batch is merged again, which changes nothing.
        state.merge(decode_changes(batch, spec, key_ddl=key_schema, value_ddl=value_schema, dedupe=False))

    return run_batches(stream, handle, checkpoint, available_now)


def start_multi_table_ingest(
    spark: SparkSession,
    source: StreamSource,
    prefix: str,
    log_root: str,
    checkpoint: str,
    *,
    declared: Sequence[TableSpec] = (),
    name: str = "stream",
    available_now: bool = True,
) -> StreamingQuery:
    """One stream over all topics that start with ``prefix``, also those that appear later; one log per table.

    Tables that are not ``declared`` get the columns that the first messages of their topic list.
    """
    specs = TableSpecs(spark, f"{log_root}/_specs", declared)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{name}-{stream_id(spark, checkpoint)}-{batch_id}"
        for spec in specs.of(batch).values():
            create_change_log(spark, f"{log_root}/{spec.table}", spec)
            append_new(decode_changes(batch, spec), f"{log_root}/{spec.table}", spec, load_id)

    return run_batches(source.stream(spark, prefix=prefix), handle, checkpoint, available_now)


def message_copy(spark: SparkSession, path: str) -> LoadTable:
    """A topic dump that holds every message once."""
    return LoadTable(spark, path, T.StructType.fromDDL(MESSAGE_DDL), load_column="batch", position=MESSAGE_POSITION)


def start_deduplicated_copy(
    spark: SparkSession, source: StreamSource, out_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Copy the topic stream without repeated messages into a Parquet topic dump."""
    copy = message_copy(spark, out_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        copy.append_new(batch.dropDuplicates(list(MESSAGE_POSITION)), f"{stream_id(spark, checkpoint)}-{batch_id}")

    return run_batches(source.stream(spark), handle, checkpoint, available_now)


def quarantine_rows(spark: SparkSession, path: str) -> DataFrame:
    return quarantine_table(spark, path).read()
