"""Quality filter: does a document read more like trusted text than like the corpus at large?

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the buckets are
counted: one over the whole corpus, one over documents that people marked as good. A document's score
is the mean log-likelihood ratio of its n-grams between the two, so long and short documents compare.
A document is kept when it passes a few fixed rules and scores at least a fixed threshold; the decision
depends on nothing but the text and the two counts.

Only built-in column functions are used. The corpus counts shuffle one row per bucket and task, and the
scores need no shuffle at all: the weights, one number per bucket, travel inside the plan.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.columns import WHITE_SPACE, let, words_of

BUCKETS = 16_384
THRESHOLD = -0.055
TRUSTED_SAMPLE = 50_000
PRIOR = 10.0


def ngram_buckets(words: Column, buckets: int) -> Column:
    """The bucket of each word and of each pair of neighbouring words, lower-cased, repeats included."""

    def both(w: Column) -> Column:
        singles = F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(buckets)).cast("int"))
        pairs = F.transform(
            F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
            lambda x, i: F.pmod(F.xxhash64(F.get(w, i), x), F.lit(buckets)).cast("int"),
        )
        return F.concat(singles, pairs)

    return let(words, both)


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """How often each bucket occurs over all documents: (bucket, n)."""
    grams = docs.select(F.explode(ngram_buckets(words_of(F.lower(F.col(text))), buckets)).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def bucket_weights(docs: DataFrame, trusted: DataFrame, text: str, buckets: int, prior: float) -> list[float]:
    """Log ratio of trusted to corpus frequency per bucket, drawn towards 0 where little was counted.

    At most ``buckets`` rows reach the Spark driver.
    """
    raw, good = [0] * buckets, [0] * buckets
    for counts, into in ((bucket_counts(docs, text, buckets), raw), (bucket_counts(trusted, text, buckets), good)):
        for bucket, n in counts.collect():
            into[bucket] = n
    scale = sum(good) / max(1, sum(raw))
    return [log((g + prior) / (r * scale + prior)) for g, r in zip(good, raw, strict=True)]


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more, first occurrences included.

    Windows are sorted by hash, so the work stays near linear in very long texts.
    """

    def windows(w: Column) -> Column:
        hashed = F.transform(
            w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
        )
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(w) - 2, F.lit(0))))

    def repeated_starts(s: Column) -> Column:
        at = F.transform(
            s,
            lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"]),
        )
        return F.sort_array(F.array_compact(at))

    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        let(let(words, windows), repeated_starts),
        start,
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    buckets: int = BUCKETS,
    threshold: float = THRESHOLD,
    prior: float = PRIOR,
) -> DataFrame:
    """Rule counts, score and verdict of every row of ``docs``.

    ``trusted`` holds texts known to be good. Null and empty texts have no words, score 0 and fail the
    rules; repeated rows are judged alike; other columns are ignored. With no trusted text every score is 0.
    """
    weights = F.from_json(
        F.lit(json.dumps([round(w, 5) for w in bucket_weights(docs, trusted, text, buckets, prior)])), "array<double>"
    )
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    grams = ngram_buckets(words_of(F.lower(F.col(text))), buckets)
    total = F.aggregate(grams, F.lit(0.0), lambda a, b: a + F.get(weights, b))
    counted = docs.select(
        F.col(id_col),
        let(
            words_of(F.col(text)),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_window_words(w).alias("n_repeat_words"),
            ),
        ).alias("w"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        total.alias("total"),
    )
    n_words, n_repeat = F.col("w.n_words"), F.col("w.n_repeat_words")
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    score = F.col("total") / F.greatest(2 * n_words - 1, F.lit(1))
    return counted.select(
        id_col,
        n_words.alias("n_words"),
        F.col("w.word_chars").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        n_repeat.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (score >= threshold)).alias("kept"),
        score.alias("score"),
    )


def trusted_documents(docs: DataFrame, labels: DataFrame, sample: int = TRUSTED_SAMPLE) -> DataFrame:
    """Documents labelled good and not toxic; of more than ``sample`` labels, those with the smallest hashes.

    At most ``sample`` ids are broadcast.
    """
    good = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document, with the labelled good ones as trusted text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, trusted_documents(docs, labels))
