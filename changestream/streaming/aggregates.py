"""Streaming aggregates over change topics: hourly change counts and the keys that carry most traffic.

Every micro-batch stores a partial result of the messages that no earlier batch had: counts, or a sketch per topic.
Readers merge the partial results. So a message counts once however often it is stored and however late it comes, and
no state grows with the number of keys. ``<path>/seen`` remembers the positions counted (see ``LoadTable``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changestream.functions.envelope import text
from changestream.operators.topic_stats import POSITION, change_events
from changestream.sinks.loads import LoadTable
from changestream.streaming.ingest import StreamSource, run_batches, stream_id

COUNTS = "topic string, window_start timestamp, op string, changes bigint"
KEYS_TRACKED = 10_000  # errors of a sketched count stay below 0.03 % of the topic's messages


def _start(
    stream: DataFrame, path: str, checkpoint: str, rows: Callable, schema: str, partial: Callable, available_now: bool
) -> StreamingQuery:
    """Store ``partial`` of what is new in ``rows(batch)`` for each micro-batch."""
    spark = stream.sparkSession
    seen = LoadTable(spark, f"{path}/seen", T.StructType.fromDDL(schema), load_column="batch", position=POSITION)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = f"{stream_id(spark, checkpoint)}-{batch_id}"
        partial(seen.append_new(rows(batch), load)).write.mode("overwrite").parquet(f"{path}/partial/batch={load}")

    return run_batches(stream, handle, checkpoint, available_now)


def hourly_change_counts(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Changes per topic, tumbling window of message time and op."""
    counts = events.groupBy("topic", F.window("timestamp", width), "op").agg(F.count(F.lit(1)).alias("changes"))
    return counts.select("topic", F.col("window.start").alias("window_start"), "op", "changes")


def start_hourly_change_counts(
    spark: SparkSession, source: StreamSource, topics: Sequence[str], path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Stream well-formed changes of ``topics`` into hourly counts."""
    events = lambda batch: change_events(batch).select(*POSITION, "timestamp", "op").distinct()
    schema = "topic string, partition int, offset bigint, timestamp timestamp, op string"
    return _start(source.stream(spark, topics), path, checkpoint, events, schema, hourly_change_counts, available_now)


def change_counts(spark: SparkSession, path: str) -> DataFrame:
    """The hourly counts over everything streamed so far."""
    partial = spark.read.schema(f"{COUNTS}, batch string").parquet(f"{path}/partial")
    return partial.groupBy("topic", "window_start", "op").agg(F.sum("changes").alias("changes"))


def key_sketches(messages: DataFrame) -> DataFrame:
    """Per topic, the number of messages and a mergeable sketch of the most frequent keys."""
    key = F.coalesce(F.hex("key"), F.lit("none"))
    sketch = F.call_function("approx_top_k_accumulate", key, F.lit(KEYS_TRACKED))
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), sketch.alias("sketch"))


def start_key_traffic(
    spark: SparkSession, source: StreamSource, path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Stream messages into sketches of each topic's most frequent keys."""
    keys = lambda batch: batch.select(*POSITION, "key").distinct()
    schema = "topic string, partition int, offset bigint, key binary"
    return _start(source.stream(spark), path, checkpoint, keys, schema, key_sketches, available_now)


def hot_keys(spark: SparkSession, path: str, min_share: float = 0.01) -> DataFrame:
    """Keys whose share of their topic's messages is at least ``min_share``; shares are estimates and never too low."""
    whole = spark.read.parquet(f"{path}/partial").groupBy("topic").agg(
        F.sum("messages").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(KEYS_TRACKED)).alias("sketch"),
    )
    most = F.lit(int(2 / min_share))
    top = whole.select("topic", "total", F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), most)))
    shares = top.select(
        "topic",
        text(F.unhex(F.nullif("item", F.lit("none")))).alias("kafka_key"),
        (F.col("count") / F.col("total")).alias("share"),
    )
    return shares.filter(F.col("share") >= F.lit(min_share))
