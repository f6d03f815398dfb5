"""Rebuilding a table's state from its change log.

The newest change of a key is chosen by a ``row_number() = 1`` window. Spark
plans that form with a partial ``WindowGroupLimit`` before the shuffle, so each
map task forwards at most one row per key: a key holding a large share of the
log costs no more shuffle than any other.

Deletes are filtered *after* choosing the newest row. Filtering first would
bring deleted rows back to life.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.spec import OP_DELETE, ORDER_COLUMNS


def newest_first(order: Sequence[str] = ORDER_COLUMNS) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def latest_change_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Each key's newest change, deletes included; columns unchanged.

    Ties on ``order`` are only possible between identical stored copies, so the
    result does not depend on which copy wins and copies need no extra
    de-duplication here.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first(order))
    return log.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_state(log: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The table as it stands: each key's newest change unless that change is a delete."""
    return latest_change_per_key(log, keys, order).filter(F.col("op") != F.lit(OP_DELETE))


def state_as_of(
    log: DataFrame, keys: Sequence[str], as_of: Column, order: Sequence[str] = ORDER_COLUMNS, time_col: str = "created_at"
) -> DataFrame:
    """The table as it stood at ``as_of``: current state over the changes timed at or before it."""
    return current_state(log.filter(F.col(time_col) <= as_of), keys, order)
