"""Change-log analytics: per-key histories, lifecycles and audits.

Inputs are change-log rows (see ``decode_changes``) ordered per key by
``(created_at, kafka_offset, kafka_partition)``. Whole-key summaries use
``groupBy`` with ``max_by``/``min_by``, which Spark aggregates partially on the
map side, so a hot key sends one row per task through the shuffle. Row-by-row
views (previous/next version, sequence numbers) use the balanced scans of
``operators.sequence``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.envelope import utc_date
from changestream.operators.sequence import next_row, previous_row, sequence_numbers
from changestream.spec import OP_CREATE, OP_DELETE, OP_READ, OP_UPDATE, ORDER_COLUMNS

STORED_COPY = ["kafka_partition", "kafka_offset"]


def _position(order: Sequence[str] = ORDER_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in order])


def key_history(log: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Every change of the keys present in ``log`` with ``seq`` = 1, 2, ... in change order."""
    numbered = sequence_numbers(log, keys, "seq", distinct_on=STORED_COPY)
    return numbered.select(*keys, "seq", *cols)


def change_counts_top_k(log: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the most changes (ties: smaller key first), ranked 1..k.

    Counting is a partially aggregated ``groupBy``; the top ``k`` is a
    ``TakeOrderedAndProject``, so only ``k`` rows per task reach the final step.
    """
    counts = log.select(key, *STORED_COPY).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, "changes")


def lifecycle_summary(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: first/last change time, counts by operation and whether it is live."""
    rows = log.select(*keys, "op", "created_at", *STORED_COPY).distinct()

    def n(op: str) -> Column:
        return F.count(F.when(F.col("op") == F.lit(op), F.lit(1)))

    return rows.groupBy(*keys).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("changes"),
        n(OP_READ).alias("snapshots"),
        n(OP_CREATE).alias("inserts"),
        n(OP_UPDATE).alias("updates"),
        n(OP_DELETE).alias("deletes"),
        (F.max_by("op", _position()) != F.lit(OP_DELETE)).alias("is_live"),
    )


def keys_changed_between(log: DataFrame, keys: Sequence[str], cols: Sequence[str], start: Column, end: Column) -> DataFrame:
    """Keys with a change in [start, end), their change count there and their state at ``end``."""
    before_end = log.filter(F.col("created_at") < end).distinct()
    in_window = F.col("created_at") >= start
    newest = F.max_by(F.struct("op", *cols, "created_at"), _position())
    agg = before_end.groupBy(*keys).agg(
        F.count(F.when(in_window, F.lit(1))).alias("changes_in_window"), newest.alias("_last")
    )
    return agg.filter(F.col("changes_in_window") > 0).select(
        *keys,
        "changes_in_window",
        *[F.col(f"_last.{c}").alias(c) for c in ("op", *cols, "created_at")],
        (F.col("_last.op") == F.lit(OP_DELETE)).alias("deleted"),
    )


def deleted_keys(log: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys whose newest change is a delete, with its time and offset and the last live values."""
    pos = _position()
    live_pos = F.when(F.col("op") != F.lit(OP_DELETE), pos)
    agg = log.groupBy(*keys).agg(
        F.max_by(F.struct("op", "created_at", "kafka_offset"), pos).alias("_last"),
        F.max_by(F.struct(*cols), live_pos).alias("_live"),
    )
    return agg.filter(F.col("_last.op") == F.lit(OP_DELETE)).select(
        *keys,
        F.col("_last.created_at").alias("deleted_at"),
        F.col("_last.kafka_offset").alias("delete_offset"),
        *[F.col(f"_live.{c}").alias(f"last_{c}") for c in cols],
    )


def revived_keys(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys deleted and later written again: revival count, first revival time, liveness."""
    rows = previous_row(log, keys, ["op"], "_prev", distinct_on=STORED_COPY)
    revival = (F.col("_prev.op") == F.lit(OP_DELETE)) & (F.col("op") != F.lit(OP_DELETE))
    agg = rows.groupBy(*keys).agg(
        F.count(F.when(revival, F.lit(1))).alias("revivals"),
        F.min(F.when(revival, F.col("created_at"))).alias("first_revived_at"),
        (F.max_by("op", _position()) != F.lit(OP_DELETE)).alias("is_live"),
    )
    return agg.filter(F.col("revivals") > 0)


def version_history(log: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Type-2 history: each non-delete change with [valid_from, valid_to) up to the key's next change."""
    rows = next_row(log, keys, ["created_at"], "_next", distinct_on=STORED_COPY)
    return rows.filter(F.col("op") != F.lit(OP_DELETE)).select(
        *keys,
        "kafka_partition",
        "kafka_offset",
        "op",
        *cols,
        F.col("created_at").alias("valid_from"),
        F.col("_next.created_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def with_preimage(log: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Each change with the row image before it (NULL after a delete or for the first change)."""
    rows = previous_row(log, keys, ["op", *cols], "_prev", distinct_on=STORED_COPY)
    had_row = F.col("_prev").isNotNull() & (F.col("_prev.op") != F.lit(OP_DELETE))
    return rows.select(
        *keys,
        "kafka_partition",
        "kafka_offset",
        "op",
        "created_at",
        *[F.col(c).alias(f"new_{c}") for c in cols],
        *[F.when(had_row, F.col(f"_prev.{c}")).alias(f"old_{c}") for c in cols],
    )


def column_change_frequency(log: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """For updates following a live version: per column how often it changed, plus '(none)'."""
    rows = previous_row(log, keys, ["op", *cols], "_prev", distinct_on=STORED_COPY)
    compared = rows.filter(
        (F.col("op") == F.lit(OP_UPDATE)) & F.col("_prev").isNotNull() & (F.col("_prev.op") != F.lit(OP_DELETE))
    )
    diffs = {c: ~F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in cols}
    none_changed = ~F.greatest(*[d.cast("int") for d in diffs.values()]).cast("boolean")
    totals = compared.agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count(F.when(d, F.lit(1))).alias(c) for c, d in diffs.items()],
        F.count(F.when(none_changed, F.lit(1))).alias("(none)"),
    )
    names = [*cols, "(none)"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (column_name, changed)", "compared").select(
        "column_name", "compared", "changed"
    )


def live_count_by_day(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Live keys at the end of each UTC day from the first to the last change day, and changes per day.

    Each key's status is reduced to one row per day it changed (partial
    aggregation), a key-level window over those days finds the status
    transitions, and a running sum over days turns transitions into counts.
    """
    rows = log.select(*keys, "op", "created_at", *STORED_COPY).distinct().withColumn("day", utc_date("created_at"))
    per_key_day = rows.groupBy(*keys, "day").agg(
        (F.max_by("op", _position()) != F.lit(OP_DELETE)).cast("int").alias("live"), F.count(F.lit(1)).alias("n")
    )
    wk = Window.partitionBy(*keys).orderBy("day")
    per_key_day = per_key_day.withColumn("delta", F.col("live") - F.coalesce(F.lag("live").over(wk), F.lit(0)))
    daily = per_key_day.groupBy("day").agg(F.sum("delta").alias("delta"), F.sum("n").alias("changes"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left")
    wd = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day",
        F.sum(F.coalesce("delta", F.lit(0))).over(wd).cast("bigint").alias("live"),
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
    )


def distinct_keys_per_day(log: DataFrame, key: str, relative_error: float = 0.005) -> DataFrame:
    """Per UTC day: exact change count and a HyperLogLog++ estimate of distinct keys."""
    rows = log.select(key, utc_date("created_at").alias("day"), *STORED_COPY).distinct()
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"), F.approx_count_distinct(key, relative_error).alias("approx_keys")
    )


def keys_without_origin(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose first change is an update or delete: the log lacks the snapshot or insert that made them.

    One partially aggregated ``groupBy``; a hot key costs one row per task.
    """
    first = log.groupBy(*keys).agg(
        F.min_by(F.struct("op", "created_at", "kafka_offset"), _position()).alias("_first"),
        F.count(F.lit(1)).alias("changes"),
    )
    return first.filter(F.col("_first.op").isin(OP_UPDATE, OP_DELETE)).select(
        *keys,
        F.col("_first.op").alias("first_op"),
        F.col("_first.created_at").alias("first_at"),
        F.col("_first.kafka_offset").alias("first_offset"),
        "changes",
    )


def misordered_keys(log: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys that show a wrong row because message times disagree with the source's own order (``lsn``).

    ``log`` comes from ``decode_with_source``. The row shown is the newest by message, the true one the greatest
    by ``lsn`` (NULL lowest; ties by message). One partially aggregated ``groupBy`` finds both.
    """
    row = F.struct("op", "created_at", *cols)
    position = [F.col(c) for c in ORDER_COLUMNS]
    found = log.groupBy(*keys).agg(
        F.max_by(row, F.struct(*position)).alias("shown"), F.max_by(row, F.struct("lsn", *position)).alias("true")
    )
    values = lambda side: F.when(F.col(side)["op"] != OP_DELETE, F.struct(*[F.col(side)[c].alias(c) for c in cols]))
    return found.where(~values("shown").eqNullSafe(values("true"))).select(
        *keys,
        F.col("shown.op").alias("shown_op"),
        F.col("shown.created_at").alias("shown_at"),
        F.col("true.op").alias("true_op"),
        F.col("true.created_at").alias("true_at"),
        *[values("true")[c].alias(c) for c in cols],
    )
