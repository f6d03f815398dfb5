"""Reports over raw topic messages: offsets, lateness, tombstones, volume, compaction.

All inputs are in the Kafka row layout. Reports first drop stored copies
(same topic, partition and offset) after projecting away the payload bytes
they do not need, so the de-duplication shuffle moves small rows. Reports
that follow a partition or a key in offset order use the balanced scans of
``operators.sequence``: a topic partition can hold billions of messages and a
hot key a large share of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.envelope import computed_once, is_change, parse_envelope, text, utc_date
from changestream.operators.sequence import neighbours, number_bucket, previous_row, running_max_before, small_parts, time_bucket

POSITION = ["topic", "partition", "offset"]
OFFSET_BUCKET = 1 << 16  # offsets per scan bucket within a topic partition


def message_metadata(messages: DataFrame, n: int | None = None) -> DataFrame:
    """Topic, partition, offset, time and time type of every message; optionally the first ``n`` by position."""
    out = messages.select("topic", "partition", "offset", "timestamp", "timestampType")
    return out if n is None else out.orderBy(*POSITION).limit(n)


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, message and tombstone counts, next offset, time range."""
    slim = messages.select(*POSITION, "timestamp", F.col("value").isNull().alias("tomb")).distinct()
    return slim.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("tomb"), F.lit(1))).alias("tombstones"),
        (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def key_partition_violations(messages: DataFrame) -> DataFrame:
    """Keys seen in two or more partitions of a topic, which breaks per-key ordering."""
    slim = messages.select(*POSITION, "key").distinct()
    per_part = slim.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("bigint").alias("messages")
    )
    return per_key.filter(F.col("partitions") >= 2).select(
        "topic", text("key").alias("kafka_key"), "partitions", "messages"
    )


def late_message_report(messages: DataFrame) -> DataFrame:
    """Late messages with the greatest earlier time and the lag in whole milliseconds."""
    slim = messages.select(*POSITION, "timestamp")
    scanned = running_max_before(
        slim, ["topic", "partition"], "timestamp", ["offset"], number_bucket("offset", OFFSET_BUCKET), ["offset"]
    )
    late = scanned.filter(F.col("timestamp") < F.col("_max_before"))
    lag = F.floor((F.unix_micros("_max_before") - F.unix_micros("timestamp")) / F.lit(1000)).cast("bigint")
    return late.select(*POSITION, "timestamp", F.col("_max_before").alias("max_prior_ts"), lag.alias("lag_ms"))


def tombstone_consistency(messages: DataFrame, is_delete: Column) -> DataFrame:
    """Deletes not followed by a tombstone, and tombstones that follow no delete.

    ``is_delete`` tells a delete message from others. Each message is paired
    with the next and the previous message of the same key in its partition.
    """
    slim = messages.select(*POSITION, "key", F.col("value").isNull().alias("tomb"), is_delete.alias("is_del"))
    keys = ["topic", "partition", "key"]
    bucket = number_bucket("offset", OFFSET_BUCKET)
    with_both = neighbours(
        slim, keys, ["is_del"], ["tomb"], order=["offset"], bucket=bucket, distinct_on=["offset"], prev_name="_prev", next_name="_next"
    )
    missing = F.col("is_del") & ~F.coalesce(F.col("_next.tomb"), F.lit(False))
    orphan = F.col("tomb") & ~F.coalesce(F.col("_prev.is_del"), F.lit(False))
    kind = F.when(missing, F.lit("delete_without_tombstone")).when(orphan, F.lit("orphan_tombstone"))
    return with_both.select(*POSITION, text("key").alias("kafka_key"), kind.alias("kind")).filter(
        F.col("kind").isNotNull()
    )


def gaps_between(messages: DataFrame, threshold_minutes: float) -> DataFrame:
    """Pairs of consecutive message times further apart than ``threshold_minutes``."""
    slim = messages.select(*POSITION, "timestamp")
    with_prev = previous_row(
        slim,
        ["topic"],
        ["timestamp"],
        "_prev",
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket("timestamp"),
        distinct_on=["partition", "offset"],
    )
    minutes = (F.unix_micros("timestamp") - F.unix_micros("_prev.timestamp")) / F.lit(60_000_000.0)
    return with_prev.filter(minutes > F.lit(float(threshold_minutes))).select(
        F.col("_prev.timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), minutes.alias("gap_minutes")
    )


def volume_by_day(messages: DataFrame) -> DataFrame:
    """Messages, tombstones and key/value bytes per topic and UTC day."""
    slim = messages.select(
        *POSITION,
        utc_date("timestamp").alias("day"),
        F.col("value").isNull().alias("tomb"),
        F.coalesce(F.octet_length("key"), F.lit(0)).alias("kb"),
        F.octet_length("value").alias("vb"),
    ).distinct()
    return slim.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("tomb"), F.lit(1))).alias("tombstones"),
        F.sum("kb").cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum("vb"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.max("vb").cast("bigint").alias("max_value_bytes"),
    )


def compact(messages: DataFrame) -> DataFrame:
    """What a key-compacted topic keeps: the last message per (topic, partition, key), tombstoned keys removed.

    Whole messages are shuffled once, by key, in parts small enough to be sorted in little memory.
    """
    keys = ["topic", "partition", "key"]
    w = Window.partitionBy(*keys).orderBy(F.col("offset").desc())
    rows = messages.repartition(small_parts(messages), *keys)
    last = rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    return last.filter(F.col("value").isNotNull())


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """One message per identical (topic, partition, key, value, timestamp): the lowest offset."""
    same = ["topic", "partition", "key", "value", "timestamp"]
    w = Window.partitionBy(*same).orderBy(F.col("offset").asc())
    rows = messages.repartition(small_parts(messages), *same)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def message_counts(messages: DataFrame) -> DataFrame:
    """Per topic: distinct messages and tombstones among them."""
    slim = messages.select(*POSITION, F.col("value").isNull().alias("tomb")).distinct()
    return slim.groupBy(F.col("topic").alias("source")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("tomb"), F.lit(1))).alias("tombstones")
    )


def greatest_value_per_key(messages: DataFrame) -> DataFrame:
    """Per key (bytes), the greatest value in byte order: a small sample for schema inference.

    Each key's values are compared within buckets of offsets first, so no task holds all values of a frequent key.
    """
    rows = messages.filter(F.col("value").isNotNull())
    rows = rows.select("key", "value", number_bucket("offset", OFFSET_BUCKET).alias("bucket"))
    greatest = F.max("value").alias("value")
    parts = small_parts(messages)
    per_bucket = rows.repartition(parts, "key", "bucket").groupBy("key", "bucket").agg(greatest)
    agg = per_bucket.repartition(parts, "key").groupBy("key").agg(greatest)
    return agg.select(text("key").alias("kafka_key"), text("value").alias("value"))


SOURCE_DDL = "source struct<snapshot string, txId bigint, lsn bigint, ts_ms bigint>"


def change_events(messages: DataFrame, *, after: bool = False) -> DataFrame:
    """Well-formed change messages with their op and source block (snapshot flag, txId, lsn, commit ms).

    With ``after``, also the new row as JSON text in ``after_json``.
    """
    live = messages.filter(F.col("value").isNotNull()).select(*POSITION, "key", "value", "timestamp")
    image = "after string, " if after else ""
    p = computed_once(live, _e=parse_envelope("value", f"payload struct<op string, {image}{SOURCE_DDL}>"))
    return p.filter(is_change(F.col("_e"))).select(
        *POSITION,
        "key",
        "timestamp",
        F.col("_e.payload.op").alias("op"),
        F.col("_e.payload.source.snapshot").alias("snapshot"),
        F.col("_e.payload.source.txId").alias("tx_id"),
        F.col("_e.payload.source.lsn").alias("lsn"),
        F.col("_e.payload.source.ts_ms").alias("commit_ms"),
        *([F.col("_e.payload.after").alias("after_json")] if after else []),
    )


def snapshot_progress(events: DataFrame) -> DataFrame:
    """Per topic: snapshot rows read, distinct keys, first and last time, and whether the last row was flagged."""
    snap = events.filter(F.col("op") == F.lit("r")).distinct()
    return snap.groupBy("topic").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.countDistinct("key").alias("distinct_keys"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.coalesce(F.bool_or(F.col("snapshot") == F.lit("last")), F.lit(False)).alias("completed"),
    )


def transaction_sizes(events: DataFrame) -> DataFrame:
    """How many transactions produced n row changes, for each n (an event is a distinct (topic, lsn))."""
    changes = events.filter(F.col("op").isin("c", "u", "d")).select("topic", "lsn", "tx_id").dropDuplicates(["topic", "lsn"])
    per_tx = changes.groupBy("tx_id").agg(F.count(F.lit(1)).alias("events"))
    return per_tx.groupBy("events").agg(F.count(F.lit(1)).alias("transactions"))


def capture_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic and commit day: exact count and approximate p50/p95/p99 of message time minus commit time (ms).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a large day is never gathered in one place.
    """
    rows = events.filter(F.col("op").isin("c", "u", "d")).distinct()
    latency = (F.unix_millis("timestamp") - F.col("commit_ms")).alias("latency_ms")
    day = utc_date(F.timestamp_millis("commit_ms")).alias("day")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.select("topic", day, latency).groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "topic",
        "day",
        "n",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p95", "p99"))],
    )


def commit_freshness(events: DataFrame) -> DataFrame:
    """Per topic and key, the last source commit and how long it took to reach the topic.

    The commit is the one with the greatest (commit time, lsn); ``logged_at`` is the earliest message that carries it.
    One partially aggregated ``groupBy`` finds both: of all messages the one with the greatest (commit, lsn) and, among
    its copies, the least message time.
    """
    rows = events.where(F.col("key").isNotNull() & F.col("commit_ms").isNotNull())
    last = F.max(F.struct("commit_ms", "lsn", (-F.unix_micros("timestamp")).alias("earliest"))).alias("last")
    per_key = rows.groupBy("topic", "key").agg(last)
    logged = F.timestamp_micros(-F.col("last.earliest"))
    return per_key.select(
        "topic",
        text("key").alias("kafka_key"),
        F.timestamp_millis("last.commit_ms").alias("committed_at"),
        logged.alias("logged_at"),
        (F.unix_millis(logged) - F.col("last.commit_ms")).alias("delay_ms"),
    )


def incomplete_transactions(events: DataFrame, markers: DataFrame, database: str) -> DataFrame:
    """Transactions whose events did not all reach their topics: per table, events declared, found and missing.

    ``markers`` are the capture service's BEGIN and END rows; END rows declare the events of each table, whose topic is
    ``database`` and the table's name. A change is one (topic, lsn), however many messages carry it.
    """
    ends = markers.where(F.col("status") == "END").dropDuplicates(["tx_id"])
    listed = ends.select("tx_id", F.inline("data_collections")).where("data_collection is not null and event_count is not null")
    declared = listed.groupBy("tx_id", "data_collection").agg(F.sum("event_count").alias("declared"))
    changes = events.where(F.col("op").isin("c", "u", "d")).select("topic", "tx_id", "lsn").distinct()
    table = F.substring("topic", len(database) + 2, 1 << 30).alias("data_collection")
    found = changes.where(F.col("topic").startswith(f"{database}.")).groupBy("tx_id", table).agg(F.count("*").alias("found"))
    both = declared.join(found, ["tx_id", "data_collection"], "left").withColumn("found", F.coalesce("found", F.lit(0)))
    short = both.withColumn("missing", F.col("declared") - F.col("found")).where("missing > 0")
    return short.select("tx_id", "data_collection", "declared", "found", "missing")


def state_of_whole_transactions(events: DataFrame, markers: DataFrame, database: str) -> DataFrame:
    """Per topic and key, the last change that counts, unless it is a delete, as if only whole transactions had happened.

    A transaction is whole if it has an END marker and all events that this declares arrived. Snapshot reads always
    count. ``held_back`` tells that a later change of the key was left out. ``events`` need ``after_json``.
    """
    ended = markers.where(F.col("status") == "END").select("tx_id").distinct()
    lacking = incomplete_transactions(events, markers, database).select("tx_id").distinct()
    whole = ended.join(lacking, "tx_id", "left_anti").withColumn("whole", F.lit(True))
    rows = events.where(F.col("key").isNotNull()).join(whole, "tx_id", "left")
    counts = (F.col("op") == "r") | F.col("whole").isNotNull()
    position = F.struct("lsn", "timestamp", "offset", "partition")
    last = rows.groupBy("topic", "key").agg(
        F.max_by(F.struct("op", "tx_id", "lsn", "after_json"), F.when(counts, position)).alias("last"),
        F.max(F.when(counts, position)).alias("counted"),
        F.max(position).alias("seen"),
    )
    live = last.where(F.col("last.op") != "d")
    return live.select("topic", text("key").alias("kafka_key"), "last.*", (F.col("seen") > F.col("counted")).alias("held_back"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and topic partition, how many offsets and messages lie ahead of its newest commit.

    Messages at or above a committed offset are counted without comparing each message with each commit. Commits are
    put among the messages of their offset bucket, which one window counts from the end; whole buckets behind it add
    their totals. So even a partition with most of the messages is counted by many tasks.
    """
    newest_commit = Window.partitionBy("group_id", "topic", "partition").orderBy(F.desc("committed_at"), F.desc("commit_id"))
    newest = commits.withColumn("_rank", F.row_number().over(newest_commit)).where("_rank = 1 and committed_offset is not null")
    commit = F.struct("group_id", "committed_offset", "committed_at").alias("commit")
    marks = newest.select("topic", "partition", F.col("committed_offset").alias("offset"), commit)
    points = messages.select(*POSITION).unionByName(marks, allowMissingColumns=True)
    place = ["topic", "partition", "bucket"]
    points = points.withColumn("bucket", number_bucket("offset", OFFSET_BUCKET)).repartition(*place).distinct()
    is_message = F.col("commit").isNull()

    from_end = Window.partitionBy(*place).orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, 0)
    ahead = points.withColumn("near", F.count(F.when(is_message, 1)).over(from_end)).where(~is_message)
    buckets = points.groupBy(*place).agg(
        F.count(F.when(is_message, 1)).alias("n"), F.max(F.when(is_message, F.col("offset"))).alias("last")
    )
    whole = Window.partitionBy("topic", "partition")
    later = whole.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    behind = buckets.select(
        *place, F.coalesce(F.sum("n").over(later), F.lit(0)).alias("far"), (F.max("last").over(whole) + 1).alias("next_offset")
    )
    return ahead.join(behind, place).select(
        "commit.group_id",
        "topic",
        "partition",
        "commit.committed_offset",
        "commit.committed_at",
        "next_offset",
        F.when(F.col("next_offset").isNotNull(), F.greatest(F.col("next_offset") - F.col("commit.committed_offset"), F.lit(0))).alias("offset_lag"),
        (F.col("near") + F.col("far")).alias("unread_messages"),
    )
