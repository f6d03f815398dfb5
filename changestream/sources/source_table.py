"""Reading the live source table, split into parallel key ranges.

Over JDBC this is Spark's partitioned read: ``numPartitions`` range
predicates on the key between its least and greatest value, the first and last
range left open so rows outside the bounds are still read. Over a file table
the same split is a ``repartitionByRange`` on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source_table(
    spark: SparkSession,
    location: str,
    columns: Sequence[str],
    key: str,
    ranges: int,
    *,
    fmt: str = "jdbc",
    table: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Chosen columns of the source table, as ``ranges`` partitions of the key, rows exactly as stored."""
    if fmt == "jdbc":
        props = dict(properties or {})
        bounds = spark.read.jdbc(location, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) b", properties=props)
        lo, hi = bounds.first()
        df = spark.read.jdbc(
            location,
            table,
            column=key,
            lowerBound=int(lo if lo is not None else 0),
            upperBound=int(hi if hi is not None else 0) + 1,
            numPartitions=ranges,
            properties=props,
        )
        return df.select(*columns)
    df = spark.read.format(fmt).load(location).select(*columns)
    return df.repartitionByRange(ranges, F.col(key)) if ranges > 1 else df
