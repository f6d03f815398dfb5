"""Publishing messages: to a Kafka topic, or to a topic dump in the Kafka row layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.sources.topics import MESSAGE_COLUMNS


def write_messages(messages: DataFrame, location: str, *, fmt: str = "parquet", extra: tuple[str, ...] = ()) -> None:
    """Write messages. ``fmt='kafka'`` publishes to the brokers at ``location`` (the ``topic`` column routes
    each row; needs the Spark Kafka connector). Otherwise the rows, plus any ``extra`` columns, are written
    as a new topic dump at ``location``, which must not exist yet.
    """
    if fmt == "kafka":
        out = messages.select("key", "value", "topic", "partition")
        out.write.format("kafka").option("kafka.bootstrap.servers", location).save()
        return
    messages.select(*MESSAGE_COLUMNS, *extra).write.mode("errorifexists").format(fmt).save(location)


def read_written(spark: SparkSession, location: str, *, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(location)
