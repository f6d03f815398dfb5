"""Language identification word by word, so that texts in several languages get labelled spans.

Each word is scored per language by its letter trigrams. The script of its letters first narrows the
languages to those written in it. A Viterbi pass then labels the words: staying in a language is free,
switching costs a penalty, so single odd words don't break a span but a real change of language does.

The model is counted from labelled documents: a bounded number per language, chosen by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.llm.columns import with_key
from changestream.session import run_folder

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 2_000
LANGUAGE_TRIGRAMS = 200_000
BATCH_CHARS = 10_000_000
SWITCH_PENALTY = 12.0
SMOOTHING = 0.5
WRONG_SCRIPT = -30.0
CACHED_WORDS = 150_000

# First code points of scripts; a script reaches up to the next entry.
SCRIPTS = {
    0x0041: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "indic",
    0x0E00: "thai",
    0x0E80: "other",
    0x1100: "hangul",
    0x1200: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "other",
    0x3400: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD7B0: "other",
}
STARTS = np.array(list(SCRIPTS))
NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_AT = np.array([NAMES.index(s) for s in SCRIPTS.values()])
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The runs of letters. Python's word characters also hold signs such as fractions, which are taken out."""
    found = WORD.findall(text)
    if all(map(str.isalpha, found)):
        return found
    letters = ("".join(filter(str.isalpha, word)) for word in found)
    return [word for word in letters if word]


def script_of(letter: str) -> int:
    return int(SCRIPT_AT[max(0, int(np.searchsorted(STARTS, ord(letter), side="right")) - 1)])


@dataclass
class Model:
    """Log-probabilities of trigrams per language (the last row is for unseen ones), and scripts in use."""

    languages: list[str]
    trigrams: dict[str, int]
    scores: np.ndarray
    scripts: np.ndarray


def learn(labelled: DataFrame, *, text: str = "text", lang: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> Model:
    """A model of the languages in ``labelled``, from about ``sample`` documents of each.

    Rows without a text or language are left out. The model keeps the LANGUAGE_TRIGRAMS most frequent
    trigrams of each language.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {}, np.zeros((1, 0)), np.zeros((len(NAMES), 0), dtype=bool))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    words = known.where(draw < share[F.col("lang")]).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    )
    spaced = F.concat(F.lit(" "), "word", F.lit(" "))
    at = F.sequence(F.lit(1), F.length("word"))
    counts = (
        words.groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("lang", "n", F.explode(F.transform(at, lambda i: F.substr(spaced, i, F.lit(3)))).alias("trigram"))
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "trigram")))
        .where(F.col("rank") <= LANGUAGE_TRIGRAMS)
        .toPandas()
    )
    languages = sorted(sizes)
    trigrams = {t: i for i, t in enumerate(sorted(set(counts["trigram"])))}
    table = np.zeros((len(trigrams) + 1, len(languages)))
    scripts = np.zeros((len(NAMES), len(languages)))
    for language, n, trigram in counts[["lang", "n", "trigram"]].itertuples(index=False):
        table[trigrams[trigram], languages.index(language)] += n
        scripts[script_of(trigram.strip()[:1] or "a"), languages.index(language)] += n
    total = table.sum(axis=0)
    scores = np.log((table + SMOOTHING) / (total + SMOOTHING * len(table)))
    return Model(languages, trigrams, scores, scripts >= 0.01 * np.maximum(total, 1))


class Labeller:
    """Scores words, each distinct one once, and labels texts."""

    def __init__(self, model: Model, penalty: float):
        self.model, self.penalty = model, penalty
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def add(self, words: list[str]) -> None:
        """Scores for new words: 0 for the likeliest language, less for the others."""
        unseen = len(self.model.trigrams)
        get = self.model.trigrams.get
        ids = [get(s[i : i + 3], unseen) for w in words for s in [f" {w} "] for i in range(len(w))]
        starts = np.cumsum([0, *map(len, words)])[:-1]
        scores = np.add.reduceat(self.model.scores[ids], starts, axis=0)
        possible = self.model.scripts[[script_of(w[0]) for w in words]]
        scores += np.where(possible | ~possible.any(axis=1, keepdims=True), 0, WRONG_SCRIPT)
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), WRONG_SCRIPT)
        self.rows |= {w: len(self.table) + i for i, w in enumerate(words)}
        self.table = np.concatenate([self.table, scores])

    def label(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the language of every word, and the words' lengths."""
        split = [words_of(t.lower()) for t in texts]
        seen = set().union(*split)
        if len(self.rows) + len(seen) > CACHED_WORDS:
            self.rows, self.table = {}, self.table[:0]
        if new := [w for w in seen if w not in self.rows]:
            self.add(new)
        order = sorted(range(len(split)), key=lambda k: -len(split[k]))
        rows = [np.fromiter(map(self.rows.__getitem__, split[k]), dtype=np.int32, count=len(split[k])) for k in order]
        paths = viterbi(self.table, rows, self.penalty)
        out: list = [None] * len(texts)
        for k, path in zip(order, paths, strict=True):
            out[k] = path, np.fromiter(map(len, split[k]), dtype=np.int64, count=len(split[k]))
        return out


def viterbi(table: np.ndarray, texts: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language per word for texts given longest first, all advanced together word by word.

    Texts are rows of ``table``, which has the words' scores. Only the way back is kept for each word.
    """
    lengths = np.array([len(t) for t in texts])
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with more than t words
    starts = np.cumsum(np.r_[0, active])
    flat = np.empty(starts[-1], dtype=np.int32)
    for k, rows in enumerate(texts):
        flat[starts[: len(rows)] + k] = rows
    came = np.empty((len(flat), table.shape[1]), dtype=np.int16)
    ends = np.zeros(len(texts), dtype=np.int64)
    stay = np.arange(table.shape[1], dtype=np.int16)
    now = table[flat[: active[0]]] if longest else table[:0]
    for t in range(1, longest):
        n = active[t]
        if n < len(now):
            ends[n : len(now)] = now[n:].argmax(axis=1)
            now = now[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        stays = now >= switched
        came[starts[t] : starts[t + 1]] = np.where(stays, stay, top[:, None])
        now = np.where(stays, now, switched) + table[flat[starts[t] : starts[t + 1]]]
    if longest:
        ends[: len(now)] = now.argmax(axis=1)
    labels = np.empty(len(flat), dtype=np.int16)
    state = ends
    for t in range(longest - 1, -1, -1):
        n = active[t]
        labels[starts[t] : starts[t + 1]] = state[:n]
        if t:
            state[:n] = came[starts[t] : starts[t + 1]][np.arange(n), state[:n]]
    return [labels[starts[: len(rows)] + k] for k, rows in enumerate(texts)]


def identify_languages(
    docs: DataFrame, model: Model, *, id_col: str = "doc_id", text: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """(id, lang_pred, score, spans) of every text.

    ``spans`` lists (lang, first, last) by word number; ``lang_pred`` covers the most letters, ``score`` is
    its share of them. A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model knows no language. Repeated rows each get a result; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # bounded by LANGUAGE_TRIGRAMS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shipped.value, penalty)
        names = labeller.model.languages
        for whole in batches:
            chars = whole["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
            for _, batch in whole.groupby([chars, np.arange(len(whole)) // 1_000]):
                texts = batch["text"].fillna("").tolist() if names else [""] * len(batch)
                rows = []
                for labels, sizes in labeller.label(texts):
                    if not len(labels):
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    letters = np.bincount(labels, weights=sizes, minlength=len(names))
                    first = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
                    last = np.r_[first[1:], len(labels)] - 1
                    spans = [{"lang": names[labels[a]], "first": a, "last": b} for a, b in zip(first.tolist(), last.tolist())]
                    rows.append((names[letters.argmax()], letters.max() / letters.sum(), spans))
                out = pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])
                out.insert(0, "id", batch["id"].astype("Int64").to_numpy())
                yield out.astype({"id": "Int64"})

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, lang_pred string, score double, spans array<struct<lang:string,first:int,last:int>>"
    return narrow.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def keep_identified(
    docs: DataFrame, model: Model, *, id_col: str = "doc_id", text: str = "text", least_score: float = 0.3, **how
) -> DataFrame:
    """``docs`` without those in no known language and those of which none covers ``least_score``.

    Rows without an id are judged too.
    """
    path = run_folder(docs.sparkSession, "unidentified")
    rows, key = with_key(docs, id_col, text)
    found = identify_languages(rows, model, id_col=key, text=text, **how)
    found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select(key).write.parquet(path)
    return rows.join(docs.sparkSession.read.parquet(path), key, "left_anti").drop(key)


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn(docs.where(~F.coalesce(held_out(), F.lit(True)))))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
