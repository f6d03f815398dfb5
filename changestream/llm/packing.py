"""Packing tokenised documents into fixed-length training sequences with a steady mixture of sources.

Every source is a queue of documents, and queues are served by deficit round-robin: next comes the queue that is furthest
behind its target share. A document is due when its queue has given all tokens before it and a part of its own, which is at
the number of these tokens divided by the queue's share. That part is drawn for each queue, so that many small sources are
not due all at once. Sorting all documents by that number gives the order of service: deficits carry over
from sequence to sequence and from task to task, and no queue is walked through by one task. Documents stay whole unless
a sequence ends within them. Every sequence but the last is full.

Texts are tokenised once. Only small rows are sorted: a document's size and place, without its ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import accumulate, chain, pairwise
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changestream.session import run_folder

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 2
LEAST_STRETCH = 1 << 20  # tokens of neighbouring documents that one task puts in order
STRETCHES = 1 << 17  # with more tokens, stretches grow instead of their number
CACHED_CHUNKS = 900_000
PUNCTUATION = punctuation.replace("'", "")  # an apostrophe may belong to letters behind it

_chunk_ids: dict[str, dict[str, bytes]] = {}


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class Letters(dict[int, str]):
    """Each letter as the tokenizer's model reads it within a word; any other character as a space.

    A letter is what the tokenizer neither splits from letters around it nor composes with them.
    """

    def __init__(self, path: str) -> None:
        self.normalizer, self.splitter = tokenizer(path).normalizer, tokenizer(path).pre_tokenizer

    def __missing__(self, code: int) -> str:
        read = [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(f"a{chr(code)}a"))]
        self[code] = read[0][1:-1] if len(read) == 1 and read[0][0] == read[0][-1] == "a" else " "
        return self[code]


@cache
def letters(path: str) -> Letters:
    return Letters(path)


def stem_of(chunk: str, read: Letters) -> tuple[str, str]:
    """A chunk's stem and the punctuation behind it, where both are encoded separately.

    They are if a letter or digit stands before the punctuation. Chunks that may hold a special token stay as they
    are. Only ASCII is lower-cased here: composing and lower-casing other characters is the tokenizer's part.
    """
    if "<|" in chunk:
        return chunk, ""
    stem = chunk.rstrip(PUNCTUATION)
    last = stem[-1:]
    if not (last.isalnum() if last.isascii() else read[ord(last)] != " "):
        stem = chunk
    return stem.lower() if stem.isascii() else stem, chunk[len(stem) :]


def ids_of(parts: list[str], path: str) -> list[list[int]]:
    """The ids of each part. Words of letters alone go straight to the tokenizer's model, which takes a quarter of the time."""
    read, model = letters(path), tokenizer(path).model
    words = [p.translate(read) if p.isascii() or is_normalized("NFC", p) else " " for p in parts]
    others = [p for p, word in zip(parts, words, strict=True) if " " in word]
    encoded = iter(tokenizer(path).encode_batch_fast(others, add_special_tokens=False))
    return [next(encoded).ids if " " in word else [t.id for t in model.tokenize(word)] for word in words]


def token_ids(texts: list[str], path: str, cached: int = CACHED_CHUNKS) -> list[bytes]:
    """The ids of each text, without special tokens, as little-endian unsigned 32-bit numbers.

    The tokenizer must ignore case and never join characters across white space, nor letters and digits with
    punctuation: ids are then those of the parts, and a part seen before need not be encoded again.
    """
    known = _chunk_ids.setdefault(path, {})
    if len(known) > cached:
        known.clear()
    whole = pa.array([t.encode("utf-8", "replace") for t in texts], pa.large_binary()).cast(pa.large_string())
    split = pc.ascii_split_whitespace(whole)
    chunks = split.flatten().dictionary_encode()
    distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = [known.get(c) for c in distinct]
    read = letters(path)
    new = {c: stem_of(c, read) for c, ids in zip(distinct, found, strict=True) if ids is None}
    parts = [p for p in {p for both in new.values() for p in both} if p not in known]
    for at in range(0, len(parts), 10_000):
        part = parts[at : at + 10_000]
        ids = ids_of(part, path)
        ends = [0, *accumulate(4 * len(i) for i in ids)]
        flat = np.array(list(chain.from_iterable(ids)), dtype="<u4").tobytes()
        known.update((c, flat[a:b]) for c, a, b in zip(part, ends, ends[1:], strict=False))
    known.update((c, known[stem] + known[rest]) for c, (stem, rest) in new.items())
    found = [known[c] if ids is None else ids for c, ids in zip(distinct, found, strict=True)]
    in_turn = pa.array(found, pa.large_binary()).take(chunks.indices)
    ends = np.append(0, np.cumsum(pc.binary_length(in_turn).to_numpy()))[split.offsets.to_numpy()].tolist()
    return [in_turn.buffers()[2][a:b].to_pybytes() if b > a else b"" for a, b in pairwise(ends)]


def queue_name(source: Column) -> Column:
    """The source's name, never null, so that it can be joined on."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def tokenise(docs: DataFrame, path: str, queue: str, id_col: str, text: str, cached: int) -> DataFrame:
    """Each document's ids, end mark included, its number and its place in its queue within the task that read it."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task, ahead, done = TaskContext.get().partitionId(), {}, 0
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.iloc[at : at + 500]
                ids = [i + end for i in token_ids(batch["text"].fillna("").tolist(), path, cached)]
                sizes, before = [len(i) // 4 for i in ids], []
                for q, n in zip(batch["queue"], sizes, strict=True):
                    before.append(ahead.get(q, 0))
                    ahead[q] = before[-1] + n
                nth = np.arange(done, done + len(ids))
                done += len(ids)
                columns = {"id": batch["id"], "queue": batch["queue"], "task": task, "nth": nth, "before": before}
                yield pd.DataFrame({**columns, "n": sizes, "ids": ids})

    named = queue_name(F.col(queue).cast("string")).alias("queue")
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), named, F.col(text).alias("text"))
    return narrow.mapInPandas(encode, "id long, queue string, task int, nth long, before long, n long, ids binary")


def in_order_of_service(tokens: DataFrame, shares: Mapping[str | None, float]) -> DataFrame:
    """(task, nth, first): how many tokens of all are served before each document."""
    spark = tokens.sparkSession
    by_task = tokens.groupBy("queue", "task").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select(
        "queue",
        "task",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"),
        F.sum("n").over(Window.partitionBy("queue")).alias("size"),
    )
    total = tokens.agg(F.sum("n")).first()[0] or 0
    asked = spark.createDataFrame(list(shares.items()), "source string, share double")
    asked = asked.select(queue_name(F.col("source")).alias("queue"), "share")
    by_task = by_task.join(asked, "queue", "left").withColumn("share", F.coalesce("share", F.col("size") / total))

    part = F.pmod(F.xxhash64("queue"), F.lit(1_000)) / 1_000
    due = ((F.col("carried") + F.col("before") + part * F.col("n")) / F.col("share")).alias("due")
    documents = tokens.select("queue", "task", "nth", "before", "n").join(by_task, ["queue", "task"])
    stretch = F.floor(F.col("due") / max(LEAST_STRETCH, total // STRETCHES)).alias("stretch")
    documents = documents.select("queue", "task", "nth", "n", due).select("*", stretch)
    within = Window.partitionBy("stretch").orderBy("due", "queue", "task", "nth").rowsBetween(Window.unboundedPreceding, -1)
    stretches = documents.groupBy("stretch").agg(F.sum("n").alias("n"))
    whole = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one small row per stretch
    stretches = stretches.select("stretch", F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("served"))
    placed = documents.withColumn("ahead", F.coalesce(F.sum("n").over(within), F.lit(0))).join(stretches, "stretch")
    return placed.select("task", "nth", (F.col("served") + F.col("ahead")).alias("first"))


def pieces(length: int) -> Column:
    """A document of ``n`` tokens that begins at ``first`` among all tokens, cut where a sequence of ``length`` ends."""
    last = F.col("first") + F.col("n")

    def piece(sequence: Column) -> Column:
        begin = F.greatest(F.col("first"), sequence * length)
        size = F.least(last, (sequence + 1) * length) - begin
        start = begin - F.col("first")
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int"))
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            ids.alias("ids"),
            sequence.alias("sequence_id"),
            (begin - sequence * length).alias("offset"),
        )

    touched = F.sequence(F.floor(F.col("first") / length), F.floor((last - 1) / length))
    return F.transform(touched, piece)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    queue: str = "source",
    id_col: str = "doc_id",
    text: str = "text",
    shares: Mapping[str | None, float] | None = None,
    length: int = SEQUENCE_TOKENS,
    cached: int = CACHED_CHUNKS,
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: (id, start, length, ids, doc_tokens, sequence_id, offset).

    While a source lasts, its tokens stay within one document's length of its target share. ``shares`` gives targets by
    source, null being a source too; all others get their share of all tokens. A document is in two sequences at most
    unless it is longer than one. A null or empty text is its end mark alone. Repeated rows are packed each on their own;
    other columns are ignored. Each Python worker remembers the ids of about ``cached`` words.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    tokenise(docs, tokenizer_path, queue, id_col, text, cached).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    placed = tokens.select("task", "nth", "id", "n", "ids").join(in_order_of_service(tokens, shares or {}), ["task", "nth"])
    cut = placed.select(F.col("id").alias(id_col), F.col("n").alias("doc_tokens"), F.inline(pieces(length)))
    return cut.select(id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packing_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    pieces = pack_documents(docs, tokenizer_path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed; the tokenizer defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing_report(spark.read.parquet(f"{folder}/documents.parquet"), path)
