"""Joining a table's changes with another table as of then, and correcting a replica from its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.operators.sequence import carry_last
from changestream.operators.state import current_state
from changestream.spec import OP_DELETE, OP_READ, TableSpec


def with_row_as_of(
    changes: DataFrame, key: str, log: DataFrame, log_key: str, columns: Sequence[str], live: str
) -> DataFrame:
    """Every row of ``changes`` with the ``columns`` that the row of ``log`` with its ``key`` had at that moment.

    ``live`` tells whether there was such a row; if not, the columns are NULL. A NULL ``key`` has none. Both logs go
    into one table that is scanned once by key and time, so nothing is joined by inequality, and a key with very many
    changes is spread over many tasks. At equal times the other table's changes come first.
    """
    names = changes.columns
    version = F.struct("op", *columns)
    ours = changes.select(
        F.col(key).alias("_key"), F.lit(1).alias("_side"), "created_at", "kafka_offset", "kafka_partition",
        F.struct(*names).alias("_row"),
    )
    theirs = log.where(F.col("created_at").isNotNull()).select(
        F.col(log_key).alias("_key"), F.lit(0).alias("_side"), "created_at", "kafka_offset", "kafka_partition",
        version.alias("_version"),
    )
    both = ours.unionByName(theirs, allowMissingColumns=True)
    order = ["created_at", "_side", "kafka_offset", "kafka_partition"]
    found = carry_last(both, ["_key"], {"_then": F.col("_version")}, order=order).where("_side = 1")
    was_live = F.coalesce(F.col("_key").isNotNull() & (F.col("_then.op") != OP_DELETE), F.lit(False))
    return found.select(
        *[F.col("_row")[c].alias(c) for c in names],
        *[F.when(was_live, F.col("_then")[c]).alias(c) for c in columns],
        was_live.alias(live),
    )


def corrections(log: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes that, appended to ``log``, make its current state equal to ``source``.

    Keys that are missing or differ get a snapshot read of the source's row; keys that only the log has get a delete.
    All carry one moment, just after the newest change. ``source`` must have each key once; NULL keys compare as equal.
    """
    keys, columns = spec.key_names, spec.column_names
    row = lambda side: F.struct(*columns).alias(side)
    state = current_state(log, keys).select(F.struct(*keys).alias("_key"), row("_ours"))
    right = source.select(F.struct(*keys).alias("_right_key"), row("_right"))
    both = state.join(right, F.col("_key") == F.col("_right_key"), "full_outer")
    wrong = both.where(~F.col("_ours").eqNullSafe(F.col("_right")))
    newest = log.agg(F.coalesce(F.max("created_at"), F.timestamp_seconds(F.lit(0)))).scalar()
    gone = F.col("_right").isNull()
    return wrong.select(
        *[F.coalesce(F.col("_right_key"), F.col("_key"))[k].alias(k) for k in keys],
        F.when(gone, OP_DELETE).otherwise(OP_READ).alias("op"),
        *[F.col("_right")[c].alias(c) for c in columns],
        (newest + F.expr("INTERVAL 1 MICROSECOND")).alias("created_at"),
    )


def restoring_statements(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The INSERT, UPDATE and DELETE statements that turn ``source`` into ``target``: at most one per key.

    An UPDATE lists the columns that differ in ``set_columns`` and leaves the others NULL. NULL keys are left out.
    """
    row = lambda table, side: table.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(side))
    both = row(target, "then").join(row(source, "now"), key, "full_outer").where("not (then <=> now)")
    changed = lambda c: ~F.col("then")[c].eqNullSafe(F.col("now")[c])
    kind = F.when(F.col("now").isNull(), "INSERT").when(F.col("then").isNull(), "DELETE").otherwise("UPDATE")
    return both.select(
        kind.alias("kind"),
        key,
        *[F.when((kind == "INSERT") | changed(c), F.col("then")[c]).alias(c) for c in columns],
        F.when(kind == "UPDATE", F.array_compact(F.array(*[F.when(changed(c), F.lit(c)) for c in columns]))).alias("set_columns"),
    )
