"""Rewriting a stored change log in place: erasing the text of deleted rows, and dropping changes that are no longer needed.

Only loads that change are rewritten. Their new rows are written aside first and then take the old files' place. If that
breaks off, the next call finishes it from what was written aside, so no change is lost and no old file stays. Nothing
else may write to the log meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators.state import latest_change_per_key
from changestream.sinks.change_log import LOAD_COLUMN, log_table, stored_schema
from changestream.sinks.files import delete_folder, path_exists
from changestream.spec import OP_DELETE, ORDER_COLUMNS, TableSpec


def _newest(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's newest change, without row columns."""
    return latest_change_per_key(log.select(*spec.key_names, "op", *ORDER_COLUMNS), spec.key_names)


def without_deleted_text(log: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    """``log`` with ``columns`` NULL in all changes of keys whose newest change is a delete.

    ``_changed`` marks the rows that lost text. The join compares NULL keys as equal.
    """
    gone = _newest(log, spec).where(F.col("op") == OP_DELETE).select(F.struct(*spec.key_names).alias("_gone"))
    rows = log.join(gone, F.struct(*[log[k] for k in spec.key_names]) == F.col("_gone"), "left")
    deleted = F.col("_gone").isNotNull()
    had_text = F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
    blank = {c: F.when(~deleted, F.col(c)) for c in columns}
    return rows.withColumns({"_changed": deleted & had_text, "_kept": F.lit(True)}).withColumns(blank).drop("_gone")


def needed_from(log: DataFrame, spec: TableSpec, moment: Column) -> DataFrame:
    """``log`` with ``_kept`` for the changes that any state from ``moment`` on needs.

    These are all changes since then and, before, each key's newest unless it is a delete.
    """
    place = [*spec.key_names, *ORDER_COLUMNS]
    basis = _newest(log.where(F.col("created_at") < moment), spec).where(F.col("op") != OP_DELETE)
    rows = log.join(basis.select(F.struct(*place).alias("_basis")), F.struct(*[log[c] for c in place]) == F.col("_basis"), "left")
    kept = (F.col("created_at") >= moment) | F.col("_basis").isNotNull()
    return rows.withColumns({"_changed": F.lit(False), "_kept": kept}).drop("_basis")


def erase_deleted(spark: SparkSession, path: str, spec: TableSpec, columns: Sequence[str] | None = None) -> list[str]:
    """Erase ``columns`` (by default all row columns) of deleted keys from the log at ``path``; returns the loads rewritten.

    All rows and their other columns stay as they are.
    """
    columns = spec.column_names if columns is None else columns
    return rewrite_log(spark, path, spec, lambda log: without_deleted_text(log, spec, columns))


def trim_log(spark: SparkSession, path: str, spec: TableSpec, keep_from: Column) -> list[str]:
    """Drop changes that no state from ``keep_from`` on needs from the log at ``path``; returns the loads rewritten."""
    return rewrite_log(spark, path, spec, lambda log: needed_from(log, spec, keep_from))


def rewrite_log(spark: SparkSession, path: str, spec: TableSpec, rewrite: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Rewrite the loads in which ``rewrite(log)`` marks a row as ``_changed`` or not ``_kept``, and name them."""
    aside = f"{path}/_rewritten"
    if broken_off := path_exists(spark, f"{aside}/_loads/_SUCCESS"):
        _take_place(spark, path, spec)
    rows = rewrite(spark.read.schema(stored_schema(spec)).parquet(path))
    loads = [r[0] for r in rows.where("_changed or not _kept").select(LOAD_COLUMN).distinct().collect()]
    if loads or broken_off:
        kept = rows.where(F.col("_kept") & F.col(LOAD_COLUMN).isin(*loads)).drop("_changed", "_kept")
        kept.write.mode("overwrite").partitionBy(LOAD_COLUMN).parquet(aside)
        spark.createDataFrame([(load,) for load in loads], "load string").coalesce(1).write.json(f"{aside}/_loads")
        _take_place(spark, path, spec)
        delete_folder(spark, aside)
    return sorted(loads)


def _take_place(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Put the loads written aside in the old ones' place; doing it again changes nothing."""
    rows = spark.read.schema(stored_schema(spec)).parquet(f"{path}/_rewritten")
    loads = {r.load for r in spark.read.schema("load string").json(f"{path}/_rewritten/_loads").collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN).parquet(path)
    for load in loads - {r[0] for r in rows.select(LOAD_COLUMN).distinct().collect()}:  # nothing of them is left
        log_table(spark, path, spec).replace(rows.drop(LOAD_COLUMN).limit(0), load)
