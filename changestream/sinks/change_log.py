"""The change log: an append-only table of decoded changes, one row per event.

Layout (Parquet): ``<path>/load_id=<id>/part-*.parquet``. Each load, batch or
micro-batch, writes only its own ``load_id`` folder and overwrites it, so
repeating a load (a retry, a rerun over the same messages) replaces its
earlier output instead of adding a second copy. ``append_new`` also leaves out
what other loads hold already (see ``LoadTable``). ``create_change_log`` writes an
empty, typed ``load_id=init`` slice, column comments and a table description,
and does nothing when the log exists: a log is never replaced implicitly.

With ``fmt='delta'`` the same calls use a Delta table and ``replaceWhere`` on
``load_id``; that needs the Delta package and is not exercised by the tests here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.sinks.files import path_exists
from changestream.sinks.loads import LOG_POSITION, LoadTable
from changestream.spec import TableSpec

LOAD_COLUMN = "load_id"
INIT_LOAD = "init"

_COMMENTS = {
    "kafka_key": "Key envelope of the message, as JSON text",
    "kafka_partition": "Topic partition of the message",
    "kafka_offset": "Offset of the message in its partition",
    "op": "Operation: r snapshot, c insert, u update, d delete",
    "created_at": "Message time",
    "updated_at": "Reserved; always NULL",
}


def _commented_schema(spec: TableSpec) -> T.StructType:
    fields = []
    for f in spec.log_schema().fields:
        note = _COMMENTS.get(f.name) or ("Key column" if f.name in spec.key_names else "Row column from the after image")
        fields.append(T.StructField(f.name, f.dataType, True, {"comment": note}))
    return T.StructType(fields)


def stored_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([*_commented_schema(spec).fields, T.StructField(LOAD_COLUMN, T.StringType(), True)])


def create_change_log(spark: SparkSession, path: str, spec: TableSpec, *, fmt: str = "parquet") -> bool:
    """Create the empty log at ``path`` unless it exists. Returns True when it was created."""
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], _commented_schema(spec))
    if fmt == "delta":
        empty.withColumn(LOAD_COLUMN, F.lit(INIT_LOAD)).write.format("delta").partitionBy(LOAD_COLUMN).save(path)
    else:
        empty.write.mode("overwrite").parquet(f"{path}/{LOAD_COLUMN}={INIT_LOAD}")
    about = spark.createDataFrame([(spec.topic, spec.description)], "topic string, description string")
    about.coalesce(1).write.mode("overwrite").json(f"{path}/_table")
    return True


def align_to_log(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the log's columns by name and type; columns the input lacks (``updated_at``) become NULL."""
    cols = []
    for f in spec.log_schema().fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def log_table(spark: SparkSession, path: str, spec: TableSpec) -> LoadTable:
    """The stored log as a table of loads."""
    return LoadTable(spark, path, _commented_schema(spec), load_column=LOAD_COLUMN)


def append_load(df: DataFrame, path: str, spec: TableSpec, load_id: str, *, fmt: str = "parquet") -> None:
    """Write one load into the log, replacing any earlier output of the same ``load_id``."""
    rows = align_to_log(df, spec)
    if fmt == "delta":
        (
            rows.withColumn(LOAD_COLUMN, F.lit(load_id))
            .write.format("delta")
            .mode("overwrite")
            .option("replaceWhere", f"{LOAD_COLUMN} = '{load_id}'")
            .partitionBy(LOAD_COLUMN)
            .save(path)
        )
        return
    log_table(df.sparkSession, path, spec).replace(rows, load_id)


def append_new(df: DataFrame, path: str, spec: TableSpec, load_id: str, *, fmt: str = "parquet") -> None:
    """Write as one load the rows whose position no other load of the log holds."""
    if fmt != "delta":
        log_table(df.sparkSession, path, spec).append_new(align_to_log(df, spec), load_id)
        return
    # Delta skips files by the offsets that its statistics give.
    least, most = df.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
    stored = df.sparkSession.read.format("delta").load(path).where(F.col(LOAD_COLUMN) != load_id)
    earlier = stored.where(F.col("kafka_offset").between(least, most)).select(*LOG_POSITION)
    append_load(df.join(earlier, list(LOG_POSITION), "left_anti"), path, spec, load_id, fmt=fmt)


def read_change_log(spark: SparkSession, path: str, spec: TableSpec, *, fmt: str = "parquet") -> DataFrame:
    """The stored log, read by path, without the ``load_id`` bookkeeping column."""
    if fmt == "delta":
        return spark.read.format("delta").load(path).drop(LOAD_COLUMN)
    return spark.read.schema(stored_schema(spec)).parquet(path).drop(LOAD_COLUMN)
