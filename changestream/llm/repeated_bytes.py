"""Removing long byte strings that occur more than once in a corpus, by bucketing and hashing windows.

A suffix array would sort every suffix; here only 200-byte windows matter, and most are told apart early.
The buckets are those of q-grams: each window points to the smallest hashed q-gram in it, so equal
windows point to the same bucket. Neighbouring windows that share a pointer form a block. Blocks are sorted
by bucket, then by an identifier of everything their windows cover:

* a bucket with one block is settled: its windows are unique;
* blocks with equal identifiers are settled: all their windows repeat;
* only where different blocks meet in a bucket, at the edges of a repeated passage, are single windows
  bucketed by their whole content. A settled block of many copies takes part once, for all of them.

Identifiers are 64-bit hashes of the bytes they stand for. Hashing runs in numpy within a task; sorting,
counting and joining are Spark's, and no task holds a bucket in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.session import run_folder

LENGTH = 200
GRAM = 80
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of BASE and of its inverse, modulo 2**64."""
    bases = np.full(size, BASE, dtype=np.uint64)
    inverses = np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)
    bases[0] = inverses[0] = 1
    return np.multiply.accumulate(bases), np.multiply.accumulate(inverses)


class Hashes:
    """Hashes of any substring of a text in constant time."""

    def __init__(self, raw: bytes):
        n = len(raw)
        up, self.down = powers(1 << max(12, int(n).bit_length()))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(raw, dtype=np.uint8)] * up[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks(raw: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(bucket, identifier, first window, last window) of each block of a text of ``length`` bytes or more."""
    hashes = Hashes(raw)
    grams = hashes.every(gram)
    places = np.arange(len(grams), dtype=np.uint64)
    pointers = sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | places, length - gram + 1)
    first = np.flatnonzero(np.r_[True, pointers[1:] != pointers[:-1]])
    last = np.r_[first[1:], len(pointers)] - 1
    at = (pointers[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    identifier = mixed(hashes.of(first, last + length) + (at - first).astype(np.uint64))
    return grams[at].view(np.int64), identifier.view(np.int64), first, last


def find_blocks(keyed: DataFrame, length: int, gram: int) -> DataFrame:
    """(bucket, identifier, key, first, last) of every block of every text."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                bucket, identifier, first, last = blocks(raw, length, gram)
                parts.append((bucket, identifier, np.full(len(first), key), first, last))
                if len(parts) == 2_000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True)))
                    parts = []
            if parts:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    names = ["bucket", "identifier", "key", "first", "last"]
    long_enough = keyed.where(F.octet_length("text") >= length)
    return long_enough.mapInPandas(scan, "bucket long, identifier long, key long, first int, last int")


def settle_blocks(found: DataFrame) -> DataFrame:
    """Blocks that repeat, or must be refined: (key, first, last, repeats, refine)."""
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "identifier").orderBy("key", "first")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = found.select(
        "key",
        "first",
        "last",
        (F.count(F.lit(1)).over(whole) > 1).alias("repeats"),
        F.row_number().over(same).alias("nth"),
        (F.min("identifier").over(bucket) != F.max("identifier").over(bucket)).alias("mixed"),
    )
    refine = F.col("mixed") & (F.col("nth") == 1)
    return ranked.select("key", "first", "last", "repeats", refine.alias("refine")).where("repeats or refine")


def compressed(keyed: DataFrame) -> DataFrame:
    """``keyed`` with its texts as compressed UTF-8 bytes, which shuffle at a third of the size."""

    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield batch.assign(text=[press(t.encode("utf-8", "surrogatepass")) for t in batch["text"]])

    return keyed.mapInPandas(shrink, "id long, key long, text binary")


def refine_windows(keyed: DataFrame, settled: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the blocks to refine: (key, first, last) with first = last."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, text, spans in batch.itertuples(index=False):
                at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                many = np.concatenate([np.full(s["last"] + 1 - s["first"], s["repeats"]) for s in spans])
                window = Hashes(unpack(text)).of(at, at + length).view(np.int64)
                yield pd.DataFrame({"window": window, "key": key, "first": at, "repeats": many})

    wanted = settled.where("refine").groupBy("key").agg(F.collect_list(F.struct("first", "last", "repeats")).alias("spans"))
    each = (
        compressed(keyed)
        .join(wanted, "key")
        .select("key", "text", "spans")
        .mapInPandas(windows, "window long, key long, first int, repeats boolean")
    )
    same = Window.partitionBy("window")
    again = (F.count(F.lit(1)).over(same) > 1) | F.max("repeats").over(same)
    return each.withColumn("again", again).where("again and not repeats").select("key", "first", F.col("first").alias("last"))


def remove_repeated_bytes(
    docs: DataFrame, *, length: int = LENGTH, gram: int = GRAM, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text without the bytes of strings of ``length`` bytes that start anywhere else in the corpus too.

    Returns (id, n_bytes, n_removed, n_spans, kept): ``kept`` is the remaining UTF-8 bytes, which may begin or
    end within a character. Null texts count as empty; texts shorter than ``length`` keep everything;
    repeated rows are copies of each other and lose everything. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-bytes")
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text).alias("key"), whole.alias("text"))
    settle_blocks(find_blocks(keyed.select("key", "text"), length, gram)).write.parquet(f"{folder}/settled")
    settled = spark.read.parquet(f"{folder}/settled")
    refined = refine_windows(keyed, settled, length)
    repeated = settled.where("repeats").select("key", "first", "last").unionByName(refined)
    spans = repeated.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for i, t, found in zip(batch["id"], batch["text"], batch["spans"], strict=True):
                raw = unpack(t)
                kept, end, runs = [], 0, 0
                for s in found if found is not None else ():
                    if s["first"] > end or not runs:
                        kept.append(raw[end : s["first"]])
                        runs += 1
                    end = s["last"] + length
                kept.append(raw[end:])
                left = b"".join(kept)
                rows.append((i, len(raw), len(raw) - len(left), runs, left))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})

    return (
        compressed(keyed)
        .join(spans, "key", "left")
        .select("id", "text", "spans")
        .mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document, and a digest of what stays."""
    done = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
