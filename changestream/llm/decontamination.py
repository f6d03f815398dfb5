"""Finding benchmark items in a corpus, even with small edits.

An item may occur with as many edits as its error budget allows. Cut into one piece more than that, at
least one piece must survive unchanged. An Aho-Corasick automaton finds the pieces of all items in one pass
over each text; around every hit, Myers' bit-parallel algorithm computes the exact edit distance.

An item stands between word boundaries: a space before and one behind it belong to it. Items of fewer than ``LEAST_CHARS``
characters, such as an answer of one word, also stand in clean texts. They are not looked up; ``too_short`` lists them.

Items are compared in blocks of a bounded size, each shipped to all tasks; the corpus is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.columns import with_key
from changestream.session import run_folder

CHARS_PER_ERROR = 15
LEAST_CHARS = 30
ITEMS_PER_BLOCK = 20_000
BLOCK_CHARS = 20_000_000

SEPARATORS = re.compile(r"[\W_]+")


def normalised(text: str | None) -> str:
    """Lower-cased words with single spaces between: layout and punctuation are no edits."""
    return SEPARATORS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``item`` cut into ``errors + 1`` pieces of about equal length, with their offsets."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance between the item and any part of ``text``, and where the first such part ends.

    Myers' algorithm: one column of the distance table is two bit vectors, of rises and of falls.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    rises, falls, distance = full, 0, length
    best, end = length, 0
    for i, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = ((equal & rises) + rises ^ rises) | equal | falls
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        rises = (down | ~(diagonal | up)) & full
        falls = up & diagonal & full
        if distance < best:
            best, end = distance, i
    return best, end


class Matcher:
    """A block of items, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str, int]]):
        self.items = [(item_id, item, errors, letter_masks(item)) for item_id, item, errors in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item, errors, _) in enumerate(self.items):
            for offset, piece in pieces(item, errors):
                found.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, distance, end of the match, length of the normalised text), one for each item found."""
        line = f" {normalised(text)} "
        near: dict[int, list[int]] = {}
        for last, (length, places) in self.automaton.iter(line) if len(self.automaton) else ():
            for k, offset in places:
                near.setdefault(k, []).append(last + 1 - length - offset)
        for k, begins in near.items():
            item_id, item, errors, masks = self.items[k]
            best, end = errors + 1, 0
            begins.sort()
            at = 0
            while at < len(begins) and best:
                a = max(0, begins[at] - errors)
                b = begins[at] + len(item) + errors
                while at < len(begins) and begins[at] - errors <= b:  # windows that overlap are searched once
                    b = begins[at] + len(item) + errors
                    at += 1
                distance, stop = best_match(masks, len(item), line[a:b])
                if distance < best:
                    best, end = distance, a + stop
            if best <= errors:
                yield item_id, best, min(max(end - 2, 0), len(line) - 2), len(line) - 2


def blocks(items: Iterator[tuple[int, str, int]]) -> Iterator[list[tuple[int, str, int]]]:
    """``items`` in lists of at most ITEMS_PER_BLOCK items and, unless one item is longer, BLOCK_CHARS characters."""
    block, chars = [], 0
    for item in items:
        if block and (len(block) == ITEMS_PER_BLOCK or chars + len(item[1]) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(item)
        chars += len(item[1])
    if block:
        yield block


def too_short(benchmark: DataFrame) -> DataFrame:
    """Benchmark items with a text that is too short to tell a leak from a clean text."""

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[len(normalised(t)) < LEAST_CHARS for t in batch["text"]]]

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInPandas(short, "item_id long, text string")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    chars_per_error: int = CHARS_PER_ERROR,
) -> DataFrame:
    """Every item that occurs in a document: (id, item_id, distance, end, text_chars), one row per pair.

    An item may differ by one character edit in ``chars_per_error``, counted after normalisation. Items shorter than
    LEAST_CHARS, null and empty ones included, and null and empty texts match nothing. Repeated rows each get their
    matches; other columns are ignored.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, item_id long, distance int, end int, text_chars int"
    items = (
        (row.item_id, f" {line} ", len(line) // chars_per_error)
        for row in benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().toLocalIterator()
        for line in [normalised(row.text)]
        if len(line) >= LEAST_CHARS
    )
    found = spark.createDataFrame([], schema)
    for block in blocks(items):
        shipped = spark.sparkContext.broadcast(block)  # bounded by ITEMS_PER_BLOCK and BLOCK_CHARS

        def search(batches: Iterator[pd.DataFrame], shipped=shipped) -> Iterator[pd.DataFrame]:
            matcher = Matcher(shipped.value)
            for batch in batches:
                rows = [(i, *m) for i, t in zip(batch["id"], batch["text"], strict=True) if t for m in matcher.matches(t)]
                out = pd.DataFrame(rows, columns=["id", "item_id", "distance", "end", "text_chars"])
                yield out.astype({"id": "Int64", "item_id": "Int64"})

        found = found.unionByName(narrow.mapInPandas(search, schema))
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text: str = "text", **how
) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without an id are looked at too."""
    spark = docs.sparkSession
    path = run_folder(spark, "contaminated")
    rows, key = with_key(docs, id_col, text)
    benchmark_matches(rows, benchmark, id_col=key, text=text, **how).select(key).distinct().write.parquet(path)
    return rows.join(spark.read.parquet(path), key, "left_anti").drop(key)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with its edit distance."""
    read = spark.read.parquet
    return benchmark_matches(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
