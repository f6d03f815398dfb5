"""Splitting a corpus into shards of near equal size.

Texts are ordered by hash, which puts copies side by side. A sample of keys, drawn in proportion to size,
gives the boundaries of many small ranges of about equal size. Each range is then measured over all rows;
one that is overfull, because a text has many copies, is subdivided by document id. Last, whole ranges are
dealt to the shards, largest first, always to the shard with least in it.

Only ranges, whose number is a parameter, ever reach the Spark driver. Texts are never shuffled.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.session import run_folder

RANGES = 1_024
SAMPLE_PER_RANGE = 40


def splitters(sized: DataFrame, ranges: int, sample_per_range: int) -> list[int]:
    """Range boundaries: quantiles of keys sampled in proportion to size.

    The sample has about ``ranges * sample_per_range`` keys at any table size. A key that fills a whole
    range by itself gets one of its own.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    wanted = ranges * sample_per_range
    draws = F.col("size") * (wanted / max(total, 1))
    whole = F.floor(draws)
    chance = (F.pmod(F.xxhash64("key", "id", F.lit("draw")), F.lit(1 << 30)) / F.lit(1 << 30)) < (draws - whole)
    sampled = sized.select("key", (whole + chance.cast("long")).alias("times")).where("times > 0")
    keys = sampled.groupBy("key").agg(F.sum("times").alias("times")).toPandas().sort_values("key")
    if keys.empty:
        return []
    reached = keys["times"].cumsum().to_numpy()
    at = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges, side="left")
    chosen = keys["key"].to_numpy()[at]
    alone = {int(k) + 1 for k, again in zip(chosen[1:], chosen[:-1], strict=True) if k == again}
    return sorted({int(k) for k in chosen} | {k for k in alone if k < 2**63})


def deal(ranges: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """A shard for each (range, part, size): largest first, each to the shard with least in it."""
    heap = [(0, s) for s in range(shards)]
    dealt = {}
    for size, place, part in sorted(((z, r, p) for r, p, z in ranges), key=lambda x: (-x[0], x[1], x[2])):
        full, shard = heapq.heappop(heap)
        dealt[place, part] = shard
        heapq.heappush(heap, (full + size, shard))
    return dealt


def shard_documents(
    docs: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    ranges: int = RANGES,
    sample_per_range: int = SAMPLE_PER_RANGE,
) -> DataFrame:
    """A shard and a gapless slot in it for every document: (id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus one, so null and empty texts, which are alike here, weigh
    something too. Copies share a shard unless there are so many that they fill ranges by themselves.
    Rows with equal ids and texts are interchangeable; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "sharding")
    raw = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.xxhash64(raw).alias("key"),
    ).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")

    bounds = np.array(splitters(sized, ranges, sample_per_range), dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    placed = sized.withColumn("range", range_of("key"))
    measured = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    fair_size = sum(m["size"] for m in measured) / ranges
    fair_rows = sum(m["rows"] for m in measured) / ranges
    parts = {m["range"]: max(1, ceil(max(m["size"] / fair_size, m["rows"] / fair_rows) / 2)) for m in measured}
    if not parts:
        return sized.select(
            F.col("id").alias(id_col), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")
        )
    split = spark.createDataFrame(list(parts.items()), "range int, parts int")
    divided = placed.join(F.broadcast(split), "range").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    )
    counted = divided.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    dealt = deal([(m["range"], m["part"], m["size"]) for m in counted], shards)
    filled = [0] * shards
    starts = []
    for m in sorted(counted, key=lambda m: (m["range"], m["part"])):
        shard = dealt[m["range"], m["part"]]
        starts.append((m["range"], m["part"], shard, filled[shard]))
        filled[shard] += m["rows"]
    places = spark.createDataFrame(starts, "range int, part int, shard int, start long")
    order = Window.partitionBy("range", "part").orderBy("key", "id", "size")
    return (
        divided.join(F.broadcast(places), ["range", "part"])
        .withColumn("slot", F.col("start") + F.row_number().over(order) - 1)
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
    )


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose byte sizes are near equal."""
    done = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return done.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
