"""Near-duplicate documents by SimHash, found through fuzzy hash keys made with the Golay code.

A document's fingerprint has 64 bits, each the majority vote of its word shingles' hashes; near copies
differ in a few bits. To find fingerprints at most three bits apart without comparing all pairs, two
segments of 23 bits are decoded to codewords of the perfect binary Golay code. Taking the codewords of a
segment and of everything one bit away gives one or six indices, and segments up to two bits apart always
share one. By the pigeonhole principle, one of these holds, and each is a key of 33 bits or more:

* both segments differ in two bits or fewer, and one half of the remaining 18 bits is equal;
* both halves differ, so one segment is equal and the other differs in one bit or less;
* one segment takes all three errors, and everything else is equal.

Pairs that meet are verified on the whole fingerprint.

Exact copies share a fingerprint and are compared once. Within a key, links form a spanning tree, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.columns import with_key
from changestream.operators.graph import component_links
from changestream.session import run_folder

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
SEGMENT = 23
REST = 64 - 2 * SEGMENT
INDEX = 12  # bits of a codeword's index
GENERATOR = 0b101011100011  # of the binary Golay code of length 23
SMALL_CELL = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A to Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text: str) -> DataFrame:
    """(id, fingerprint) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    return narrow.mapInPandas(compute, "id long, fingerprint long")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every segment, and the error pattern of every syndrome (of weight three at most)."""
    bit = np.zeros(SEGMENT, dtype=np.int32)
    for i in range(SEGMENT):
        rest = 1 << i
        for k in range(i, 10, -1):
            if rest >> k & 1:
                rest ^= GENERATOR << (k - 11)
        bit[i] = rest
    syndromes = np.zeros(1, dtype=np.int32)
    for i in range(SEGMENT):
        syndromes = np.concatenate([syndromes, syndromes ^ bit[i]])
    errors = np.zeros(2048, dtype=np.int32)
    for weight in range(4):
        for places in combinations(range(SEGMENT), weight):
            errors[np.bitwise_xor.reduce(bit[list(places)]) if places else 0] = sum(1 << p for p in places)
    return syndromes, errors


def codeword_indices(segments: np.ndarray) -> np.ndarray:
    """The one or six codewords near each segment, as rows of six 12-bit indices padded with -1."""
    syndromes, errors = golay_tables()
    segments = segments.astype(np.int32)
    near = np.stack([segments, *(segments ^ (1 << i) for i in range(SEGMENT))], axis=1)
    indices = np.sort((near ^ errors[syndromes[near]]) >> 11, axis=1)
    again = np.zeros(indices.shape, dtype=bool)
    again[:, 1:] = indices[:, 1:] == indices[:, :-1]
    return -np.sort(-np.where(again, -1, indices), axis=1)[:, :6].astype(np.int64)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) rows such that fingerprints at most three bits apart share a key."""
    bits = prints.view(np.uint64)
    field = lambda at, size: ((bits >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64)
    first, second, rest = field(0, SEGMENT), field(SEGMENT, SEGMENT), field(2 * SEGMENT, REST)
    near_first, near_second = codeword_indices(first), codeword_indices(second)
    both = (near_first[:, :, None] << INDEX | near_second[:, None, :]).reshape(len(prints), -1)
    both[((near_first < 0)[:, :, None] | (near_second < 0)[:, None, :]).reshape(len(prints), -1)] = -1
    half = REST // 2

    def joined(indices: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """Keys of each row's indices and its exact bits."""
        return np.where(indices < 0, -1, exact[:, None] << 2 * INDEX | indices)

    kinds = [
        joined(both, rest & (1 << half) - 1),
        joined(both, rest >> half),
        joined(near_second, first),
        joined(near_first, second),
        (rest << SEGMENT | second)[:, None],
        (rest << SEGMENT | first)[:, None],
    ]
    keys = np.concatenate([np.where(k < 0, -1, k | kind << 58) for kind, k in enumerate(kinds)], axis=1)
    row, _ = np.nonzero(keys >= 0)
    return keys[keys >= 0], prints[row]


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(members: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members of one cell exactly as all pairs within ``most_bits`` would."""
    links, rest = [], members
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = differing_bits(rest, x) <= most_bits
            reached = rest[near]
            rest = rest[~near]
            front.extend(reached)
            links.extend((int(x), int(y)) for y in reached)
    return links


def cell_links(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links of whole cells, given in key order."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    left, right = [], []
    for step in range(1, min(SMALL_CELL, int(sizes.max()))):
        close = small[step:] & (keys[step:] == keys[:-step])
        close[close] = differing_bits(prints[step:][close], prints[:-step][close]) <= most_bits
        left.append(prints[:-step][close])
        right.append(prints[step:][close])
    for at in np.flatnonzero(sizes > SMALL_CELL):
        links = np.array(spanning_links(prints[starts[at] : starts[at] + sizes[at]], most_bits), dtype=np.int64)
        if len(links):
            left.append(links[:, 0])
            right.append(links[:, 1])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (src, dst) between the distinct values of ``fingerprint`` at most ``most_bits`` apart.

    They connect the same fingerprints as all such pairs do.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find fingerprints at most {MOST_BITS} bits apart")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, of = fuzzy_keys(batch["fingerprint"].to_numpy(dtype=np.int64))
            yield pd.DataFrame({"key": keys, "fingerprint": of})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = prints = np.zeros(0, dtype=np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last cell may go on
            if whole:
                left, right = cell_links(keys[:whole], prints[:whole], most_bits)
                yield pd.DataFrame({"src": left, "dst": right})
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            left, right = cell_links(keys, prints, most_bits)
            yield pd.DataFrame({"src": left, "dst": right})

    keyed = prints.mapInPandas(expand, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(link, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id): the smallest id that links of at most ``most_bits`` bits reach.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows with a null id get
    the component of their text, which is null if no member has an id. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "simhash")
    fingerprints(docs, shingle_words, id_col, text).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    links = component_links(fingerprint_links(distinct.select("fingerprint"), most_bits))
    rooted = distinct.join(links, F.col("fingerprint") == F.col("src"), "left").select(
        "fingerprint", "least", F.coalesce("dst", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id count as one document. Rows without an id stay only if their group has no row with one, and
    once for each text. Takes the options of ``near_duplicate_groups``.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "near-duplicates")
    rows, key = with_key(docs, id_col, text)
    groups = near_duplicate_groups(rows, id_col=key, text=text, **how)
    groups.where(F.col(key) != F.col("component_id")).select(key).write.parquet(path)
    kept = rows.join(spark.read.parquet(path), key, "left_anti")
    nameless = kept.where(F.col(id_col).isNull()).dropDuplicates([key])
    return kept.where(F.col(id_col).isNotNull()).unionByName(nameless).select(*[F.col(f"`{c}`") for c in docs.columns])


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
