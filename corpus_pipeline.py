"""A training corpus from raw documents: identify languages, drop near copies and benchmark leaks, redact
secrets, pack into sequences.

Each stage takes (spark, docs, folder), works on all that the stage before kept, and returns the next
``docs``. ``folder`` holds the tables that stages look things up in. Between stages the documents are written
to the session's shared folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm import decontamination, language_id, packing, secret_scan, simhash
from changestream.session import run_folder


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language."""
    model = language_id.learn(docs.where(~F.coalesce(language_id.held_out(), F.lit(True))))
    return language_id.keep_identified(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets redacted."""
    return secret_scan.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids. The tokenizer is ``word_bpe_49k.json`` in TOKENIZER_DIR.

    Python workers also hold what earlier stages left in memory, so fewer words are cached than by default.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path, cached=250_000)


STAGES = [
    ("language", identified),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus made from ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
