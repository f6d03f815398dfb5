"""Reading topics: a Kafka broker, or a dump of it stored in the Kafka row layout.

A topic dump is a Parquet (or any file format) table with Spark's Kafka source
columns: ``key, value, topic, partition, offset, timestamp, timestampType``.
Reading a dump and reading a broker give the same rows, so every operator
downstream works on either. The ``kafka`` format needs the Spark Kafka
connector on the classpath; this is not exercised by the tests here.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

Offset = int | str  # an offset, or 'earliest' / 'latest'


def _topic_filter(topics: Iterable[str] | None, prefix: str | None) -> Column | None:
    cond = None
    if topics is not None:
        cond = F.col("topic").isin(*list(topics))
    if prefix is not None:
        p = F.col("topic").startswith(prefix)
        cond = p if cond is None else cond & p
    return cond


def read_messages(
    spark: SparkSession,
    location: str,
    *,
    topics: Iterable[str] | None = None,
    prefix: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Everything now in the given topics, as a batch DataFrame.

    ``location`` is the dump's path, or the bootstrap servers when ``fmt`` is
    ``kafka``. ``topics`` and ``prefix`` choose topics; with neither, all are read.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", location)
        reader = _subscribe(reader, topics, prefix).option("startingOffsets", "earliest")
        df = reader.options(**(options or {})).load().select(*MESSAGE_COLUMNS)
        return df
    scanned = spark.read.format(fmt).schema(MESSAGE_DDL).options(**(options or {})).load(location)
    cond = _topic_filter(topics, prefix)
    df = scanned if cond is None else scanned.filter(cond)
    return spread_small_input(df, scanned)


def spread_small_input(df: DataFrame, scanned: DataFrame) -> DataFrame:
    """Spread a small input over every core before CPU-heavy JSON work.

    An input no larger than two file splits is read by one or two scan tasks
    (a single Parquet row group cannot be split), so all its JSON parsing would
    run on one core. Such an input is spread round-robin, which moves at most a
    few hundred megabytes. Anything larger already splits into many scan tasks
    and is returned unchanged, whatever the cluster size, so nothing is
    shuffled before parsing at scale. The size comes from the file listing the
    scan ``scanned`` already made; no extra listing is done.
    """
    spark = df.sparkSession
    size = int(str(scanned._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if cores > 1 and size <= 2 * split else df


def stream_messages(
    spark: SparkSession,
    location: str,
    *,
    topics: Iterable[str] | None = None,
    prefix: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """An unbounded read of the given topics, starting from the earliest offsets.

    For a file dump, every file present when the stream starts is read first,
    then new files as they arrive. For Kafka, ``startingOffsets`` is
    ``earliest``, so messages published before the first start are loaded.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
        reader = _subscribe(reader, topics, prefix).option("startingOffsets", "earliest")
        return reader.options(**(options or {})).load().select(*MESSAGE_COLUMNS)
    location = _streamable(spark, location)
    reader = spark.readStream.format(fmt).schema(MESSAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.options(**(options or {})).load(location)
    cond = _topic_filter(topics, prefix)
    return df if cond is None else df.filter(cond)


def _streamable(spark: SparkSession, location: str) -> str:
    """A file stream watches a folder or a glob; a dump stored as one file becomes a glob matching just it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in location for ch in "*?[{") or not fs.exists(path) or fs.getFileStatus(path).isDirectory():
        return location
    return f"{location[:-1]}[{location[-1]}]"


def _subscribe(reader, topics, prefix):
    if topics is not None:
        return reader.option("subscribe", ",".join(topics))
    if prefix is not None:
        return reader.option("subscribePattern", prefix.replace(".", r"\.") + ".*")
    return reader.option("subscribePattern", ".*")


def drop_stored_copies(messages: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset); a dump may hold a message twice.

    Stored copies are identical in every column, so this is a ``distinct``,
    which Spark runs as a hash aggregate with map-side de-duplication.
    """
    return messages.distinct()


def offset_range_condition(ranges: Mapping[int, tuple[Offset, Offset]]) -> Column:
    """Rows inside per-partition [start, end) offset ranges; unlisted partitions are read whole."""
    cond = ~F.col("partition").isin(*ranges.keys()) if ranges else F.lit(True)
    for part, (start, end) in ranges.items():
        c = F.col("partition") == F.lit(part)
        if start != "earliest":
            c = c & (F.col("offset") >= F.lit(int(start)))
        if end != "latest":
            c = c & (F.col("offset") < F.lit(int(end)))
        cond = cond | c
    return cond


def scan_topic_range(
    spark: SparkSession,
    location: str,
    topic: str,
    ranges: Mapping[int, tuple[Offset, Offset]],
    *,
    fmt: str = "parquet",
) -> DataFrame:
    """One topic's messages between per-partition start (inclusive) and end (exclusive) offsets.

    On a dump the range becomes a filter on ``partition`` and ``offset`` that
    Spark pushes into the Parquet scan, so row groups outside it are skipped.
    On Kafka it becomes ``startingOffsets`` / ``endingOffsets`` of the listed partitions. Kafka cannot leave partitions
    out of a topic, so the others come from a second read of the whole topic.
    """
    if fmt == "kafka":
        start = {topic: {str(p): (-2 if s == "earliest" else int(s)) for p, (s, _) in ranges.items()}}
        end = {topic: {str(p): (-1 if e == "latest" else int(e)) for p, (_, e) in ranges.items()}}
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", location)
        reader = reader.option("assign", json.dumps({topic: sorted(ranges)}))
        reader = reader.options(startingOffsets=json.dumps(start), endingOffsets=json.dumps(end))
        others = read_messages(spark, location, topics=[topic], fmt="kafka").where(~F.col("partition").isin(*ranges))
        return reader.load().select(*MESSAGE_COLUMNS).unionByName(others)
    return read_messages(spark, location, topics=[topic], fmt=fmt).filter(offset_range_condition(ranges))
