"""Per-key ordered scans that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a hot key (a shared guest account, a batch job's service row) turns
into one giant task. The scans here cut each key's rows into *buckets* of the
ordering, for example hours of message time:

1. rows are shuffled once on ``(key, bucket)``, which spreads a hot key over
   many tasks, and each bucket is scanned on its own with a window;
2. one small row per ``(key, bucket)`` summarises what a bucket hands on
   (its last value, its row count);
3. a window over those summaries, which has at most one row per bucket of a
   key, computes what flows into each bucket from the ones before it;
4. a join on ``(key, bucket)`` completes every row.

The bucket expression must not decrease along the ordering, so that bucket
order and row order agree. Time buckets default to one minute; offset buckets
to 65,536 offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changestream.spec import ORDER_COLUMNS

_K = "_key_bucket"
_B = "_bucket"
PART_BYTES = 4 << 20

MINUTE_MICROS = 60_000_000


def time_bucket(col: str = "created_at", width_micros: int = MINUTE_MICROS) -> Column:
    """Bucket number of a timestamp: whole ``width_micros`` periods since 1970.

    The default, one minute, bounds a bucket of even a key that holds a third
    of a month of 100 TB to well under a gigabyte, while a key with a few
    changes gets about one bucket per change, the same summary size as with
    wider buckets.
    """
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_micros))


def number_bucket(col: str, width: int = 65_536) -> Column:
    """Bucket number of an increasing integer column, such as an event or statement id."""
    return F.floor(F.col(col) / F.lit(width))


def small_parts(df: DataFrame) -> int:
    """Into how many parts to shuffle ``df`` so that sorting one takes little memory.

    Adaptive execution joins parts by their compressed size, but messages that share most of their text take ten times
    as much memory and more. It never joins parts whose number is given: here one for every ``PART_BYTES`` of input, at
    least one per core and, beyond that, at most ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, min(most, size // PART_BYTES))


def _colocate(df: DataFrame, keys: Sequence[str], bucket: Column, distinct_on: Sequence[str] | None) -> DataFrame:
    """Rows shuffled on one struct of keys and bucket.

    Structs with NULL fields are equal, so a plain equality join matches NULL keys and reuses this shuffle.
    """
    rows = df.withColumn(_K, F.struct(*keys, bucket.alias(_B))).repartition(small_parts(df), _K)
    if distinct_on is not None:
        # Copies agree in every column, so a distinct (a hash aggregate that reuses
        # the (key, bucket) partitioning) removes them without another shuffle.
        rows = rows.distinct()
    return rows


def _buckets_of_key(keys: Sequence[str], descending: bool = False) -> WindowSpec:
    """A key's bucket summaries in order."""
    bucket = F.col(f"{_K}.{_B}")
    return Window.partitionBy(*[f"{_K}.{k}" for k in keys]).orderBy(bucket.desc() if descending else bucket.asc())


def _join_back(rows: DataFrame, summary: DataFrame) -> DataFrame:
    return rows.join(summary.withColumnRenamed(_K, "_rk"), F.col(_K) == F.col("_rk"), "left").drop("_rk")


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    *,
    order: Sequence[str] = ORDER_COLUMNS,
    bucket: Column | None = None,
    inclusive: bool = True,
    descending: bool = False,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add, for each row, the last non-NULL of each value along the key's ordering.

    With ``inclusive`` the row itself counts, otherwise only rows before it.
    With ``descending`` the scan runs from the end, so "last before" becomes
    "first after". Passing a struct value (never NULL) gives the previous or
    next row itself. ``distinct_on`` first keeps one row per distinct value of
    those columns (within a key); it reuses the scan's shuffle, so stored
    copies cost no extra exchange.
    """
    bucket = time_bucket() if bucket is None else bucket
    rows = _colocate(df, keys, bucket, distinct_on)
    tmp = {f"_v{i}": v for i, v in enumerate(values.values())}
    rows = rows.withColumns(tmp)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(_K).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    scanned = rows.withColumns({f"_in{i}": F.last(t, ignorenulls=True).over(w) for i, t in enumerate(tmp)})

    position = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if descending else F.max_by
    summary = rows.groupBy(_K).agg(
        *[pick(F.col(t), F.when(F.col(t).isNotNull(), position)).alias(f"_s{i}") for i, t in enumerate(tmp)]
    )
    wb = _buckets_of_key(keys, descending).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(_K, *[F.last(f"_s{i}", ignorenulls=True).over(wb).alias(f"_c{i}") for i in range(len(tmp))])
    out = _join_back(scanned, carried)
    out = out.withColumns({name: F.coalesce(F.col(f"_in{i}"), F.col(f"_c{i}")) for i, name in enumerate(values)})
    return out.drop(_K, *tmp, *[f"_in{i}" for i in range(len(tmp))], *[f"_c{i}" for i in range(len(tmp))])


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    name: str = "prev",
    *,
    order: Sequence[str] = ORDER_COLUMNS,
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the key's previous row, NULL for its first row."""
    return carry_last(
        df, keys, {name: F.struct(*cols)}, order=order, bucket=bucket, inclusive=False, distinct_on=distinct_on
    )


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    name: str = "next",
    *,
    order: Sequence[str] = ORDER_COLUMNS,
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the key's next row, NULL for its last row."""
    return carry_last(
        df,
        keys,
        {name: F.struct(*cols)},
        order=order,
        bucket=bucket,
        inclusive=False,
        descending=True,
        distinct_on=distinct_on,
    )


def sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    name: str = "seq",
    *,
    order: Sequence[str] = ORDER_COLUMNS,
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... along each key's ordering (a balanced ``row_number``)."""
    bucket = time_bucket() if bucket is None else bucket
    rows = _colocate(df, keys, bucket, distinct_on)
    w = Window.partitionBy(_K).orderBy(*[F.col(c).asc() for c in order])
    numbered = rows.withColumn("_rn", F.row_number().over(w))
    counts = rows.groupBy(_K).agg(F.count(F.lit(1)).alias("_n"))
    wb = _buckets_of_key(keys).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(_K, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    out = _join_back(numbered, before)
    return out.withColumn(name, (F.col("_rn") + F.col("_before")).cast("int")).drop(_K, "_rn", "_before")


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: Sequence[str],
    bucket: Column,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``_max_before``: the greatest ``value`` among the key's rows before each row."""
    rows = _colocate(df, keys, bucket, distinct_on)
    w = Window.partitionBy(_K).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_in", F.max(value).over(w))
    per_bucket = rows.groupBy(_K).agg(F.max(value).alias("_bmax"))
    wb = _buckets_of_key(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(_K, F.max("_bmax").over(wb).alias("_carry"))
    out = _join_back(within, carried)
    return out.withColumn("_max_before", F.greatest("_in", "_carry")).drop(_K, "_in", "_carry")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    prev_cols: Sequence[str],
    next_cols: Sequence[str],
    *,
    order: Sequence[str] = ORDER_COLUMNS,
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
    prev_name: str = "prev",
    next_name: str = "next",
) -> DataFrame:
    """Add the previous row's ``prev_cols`` and the next row's ``next_cols`` as structs, in one balanced scan."""
    bucket = time_bucket() if bucket is None else bucket
    rows = _colocate(df, keys, bucket, distinct_on)
    rows = rows.withColumns({"_pv": F.struct(*prev_cols), "_nv": F.struct(*next_cols)})
    w = Window.partitionBy(_K).orderBy(*[F.col(c).asc() for c in order])
    scanned = rows.withColumns({"_pin": F.lag("_pv").over(w), "_nin": F.lead("_nv").over(w)})
    position = F.struct(*[F.col(c) for c in order])
    summary = rows.groupBy(_K).agg(F.max_by("_pv", position).alias("_last"), F.min_by("_nv", position).alias("_first"))
    wb = _buckets_of_key(keys)
    edges = summary.select(_K, F.lag("_last").over(wb).alias("_pe"), F.lead("_first").over(wb).alias("_ne"))
    out = _join_back(scanned, edges)
    out = out.withColumns({prev_name: F.coalesce("_pin", "_pe"), next_name: F.coalesce("_nin", "_ne")})
    return out.drop(_K, "_pv", "_nv", "_pin", "_nin", "_pe", "_ne")
