"""Personal data in texts: addresses and numbers found by form, and words that give away whose they are.

Email addresses, IP addresses, payment cards and phone numbers are matched by their form; each distinct one is a
protected entity. A word that stands near an entity may reveal it just as well, such as a rare surname beside an email
address. How much a word reveals is estimated from the corpus as pointwise mutual information: the information that
seeing the word gives about the entity, as a share of all there is to know about it. A word that occurs nowhere else
reveals everything, a common word nothing. Words that reveal ``GENERALISE`` or more are cut to their first letter
wherever they occur, and those that reveal ``REMOVE`` or more are taken out.

Texts are counted once however many copies there are, so a word does not seem telling just because its text was copied.
Only built-in column functions are used. Words near entities are few; all others never leave their row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.columns import let
from changestream.session import run_folder

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"
NEAR = 100  # characters on each side of an entity
BLOCK = 512
LEAST_TEXTS = 3  # a word beside an entity in fewer texts may stand there by chance
GENERALISE = 0.6
REMOVE = 0.85


@dataclass(frozen=True)
class Form:
    """A kind of entity: its expression, and a cheaper one that every text with a match also matches."""

    kind: str
    pattern: str
    hint: str


# Possessive repeats and the conditions on the first character only save time: a run of letters or digits that fails
# from its first character fails from all others too.
FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Form("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}"),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)
WORD_START, WORD_END = r"""(?<![^\s("'])""", r"""(?![^\s.,;:!?)"'])"""
WORD = rf"{WORD_START}\p{{L}}{{3,}}+{WORD_END}"
TERM = "term"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """True if the check digit is right: from the end, every second digit doubled, the digits' sum is a multiple of 10."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's expression is such an entity."""
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(digits(match), lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def cut(text: Column, pattern: Column | str) -> Column:
    """The text cut at every match: an array of (between, match), the last without a match."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )


def spans(text: Column, pattern: Column | str, kind: str, rank: int) -> Column:
    """Where the valid matches lie, in code points: an array of SPAN.

    An array that grows match by match is copied each time, so ``BLOCK`` matches at a time are placed from 0 and then
    moved behind the blocks before them.
    """
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(a: Column, m: Column) -> Column:
        begin = a["at"] + F.length(m["between"])
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        good = m["match"].isNotNull() & is_valid(kind, m["match"])
        found = F.when(good, F.concat(a["found"], F.array(span))).otherwise(a["found"])
        return F.struct(end.alias("at"), found.cast(f"array<{SPAN}>").alias("found"))

    def blocks(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, BLOCK), none, step))

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), span["rank"], span["kind"], (span["end"] + by).alias("end"))

    def placed(parts: Column) -> Column:
        add = lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + part["at"]))
        before = F.slice(F.aggregate(parts, F.array(F.lit(0).cast("long")), add), F.lit(1), F.size(parts))
        return F.flatten(
            F.zip_with(parts, before, lambda part, by: F.transform(part["found"], lambda span: moved(span, by)))
        )

    return let(let(cut(text, pattern), blocks), placed).cast(f"array<{SPAN}>")


def hit(text: Column, form: Form) -> Column:
    """False where the text has no match for certain."""
    return F.contains(text, F.lit("@")) if form.hint == "@" else text.rlike(form.hint)


def surroundings(text: Column, form: Form) -> Column:
    """The valid matches with the ``NEAR`` characters on each side of them, as far as the next match."""

    def around(pieces: Column) -> Column:
        def seen(m: Column, place: Column) -> Column:
            after = F.substring(F.get(pieces, place + 1)["between"], 1, NEAR)
            sides = F.concat_ws("\n", F.right(m["between"], F.lit(NEAR)), after)
            good = m["match"].isNotNull() & is_valid(form.kind, m["match"])
            return F.when(good, F.struct(m["match"].alias("entity"), sides.alias("sides")))

        return F.array_compact(F.transform(pieces, seen))

    return let(cut(text, form.pattern), around)


def entity_spans(text: Column) -> Column:
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(*[F.when(hit(text, f), spans(text, f.pattern, f.kind, k)).otherwise(none) for k, f in enumerate(FORMS)])


def telling_words(docs: DataFrame, text: str, least_texts: int, generalise: float, remove: float) -> DataFrame:
    """Texts with words that reveal an entity: (copy, generalised, removed), two arrays of words for each hashed text.

    All words are shuffled once, to be counted and then to be joined with those that reveal an entity, which are few.
    Words that merely stand near entities are ever more of all words as a corpus grows, and never joined with texts.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "personal-data")
    whole = docs.where(F.col(text) != "").select(F.col(text).alias("text"))
    same = F.xxhash64("text")

    none = F.array().cast("array<struct<entity:string,sides:string>>")
    found = F.concat(*[F.when(hit(F.col("text"), f), surroundings(F.col("text"), f)).otherwise(none) for f in FORMS])
    near = whole.select(same.alias("copy"), F.explode(found).alias("found"))
    words = F.array_distinct(F.regexp_extract_all("found.sides", F.lit(WORD), F.lit(0)))
    near = near.select("copy", "found.entity", words.alias("words"))
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    texts_of = near.groupBy("entity").agg(F.count_distinct("copy").alias("entity_texts"))
    pairs = near.select("entity", "copy", F.explode("words").alias("word")).groupBy("entity", "word")
    pairs = pairs.agg(F.count_distinct("copy").alias("both")).where(F.col("both") >= least_texts)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    in_text = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    words = whole.select(same.alias("copy"), F.explode(in_text).alias("word")).where("word is not null").repartition("word")
    word_texts = words.groupBy("word").agg(F.count_distinct("copy").alias("word_texts"))
    texts = whole.select(same.alias("copy")).distinct().agg(F.count("*")).scalar()

    known = F.log(texts / F.col("entity_texts"))
    learned = F.log(texts * F.col("both") / (F.col("entity_texts") * F.col("word_texts")))
    revealed = (
        pairs.join(texts_of, "entity").join(word_texts, "word")
        .where(texts > F.col("entity_texts"))
        .groupBy("word").agg(F.max(learned / known).alias("share"))
        .where(F.col("share") >= generalise)
    )
    chosen = words.join(revealed.hint("shuffle_hash"), "word").groupBy("copy").agg(
        F.collect_set(F.when(F.col("share") < remove, F.col("word"))).alias("generalised"),
        F.collect_set(F.when(F.col("share") >= remove, F.col("word"))).alias("removed"),
    )
    chosen.write.parquet(f"{folder}/chosen")
    return spark.read.parquet(f"{folder}/chosen")


def any_of(words: Column) -> Column:
    """An expression that matches each of the words where it stands alone."""
    return F.concat(F.lit(WORD_START + "(?:"), F.array_join(words, "|"), F.lit(")" + WORD_END))


def with_telling_words(docs: DataFrame, text: str, **limits: float) -> DataFrame:
    """``docs`` as ``row`` with ``generalised`` and ``removed``, null where a text has no such words.

    The list of such words grows with the corpus, so it is merged with the texts at every size and never broadcast.
    """
    chosen = telling_words(docs, text, **limits)
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(
        chosen.hint("merge"), F.xxhash64(F.col("row")[text]) == F.col("copy"), "left"
    )


def find_personal_data(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    least_texts: int = LEAST_TEXTS,
    generalise: float = GENERALISE,
    remove: float = REMOVE,
) -> DataFrame:
    """(id, spans): every document's entities and revealing words, by start and then by kind.

    Spans of one kind never overlap; a card number may also be a phone number. Revealing words inside an entity are
    left out. Null and empty texts have no spans. Repeated rows and rows without an id each get a result; other columns
    are ignored.
    """
    limits = {"least_texts": least_texts, "generalise": generalise, "remove": remove}
    rows = with_telling_words(docs.select(id_col, text), text, **limits)
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    words = F.concat("generalised", "removed")
    terms = F.when(F.size(words) > 0, spans(whole, any_of(words), TERM, len(FORMS)))
    found = rows.select(F.col("row")[id_col].alias(id_col), entity_spans(whole).alias("entities"), terms.alias("terms"))
    apart = lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))
    others = F.coalesce(F.filter("terms", apart), F.array().cast(f"array<{SPAN}>"))
    return found.select(id_col, F.array_sort(F.concat("entities", others)).alias("spans"))


def without_entities(text: Column, form: Form) -> Column:
    """The text with ``[<kind>]`` in place of the form's valid matches."""

    def mark(m: Column) -> Column:
        found = F.coalesce(m["match"], F.lit(""))  # nothing follows the last part
        name = F.when((found != "") & is_valid(form.kind, found), F.lit(f"[{form.kind}]"))
        return F.concat(m["between"], F.coalesce(name, found))

    return F.array_join(F.transform(cut(text, form.pattern), mark), "")


def sanitise(
    docs: DataFrame,
    *,
    text: str = "text",
    least_texts: int = LEAST_TEXTS,
    generalise: float = GENERALISE,
    remove: float = REMOVE,
) -> DataFrame:
    """``docs`` with ``[<kind>]`` in place of entities; revealing words are cut to their first letter or removed.

    All rows, columns and other text stay as they are.
    """
    rows = with_telling_words(docs, text, least_texts=least_texts, generalise=generalise, remove=remove)
    clean = F.col("row")[text]
    for form in FORMS:
        masked = F.when(clean.rlike(form.hint), without_entities(clean, form)).otherwise(clean)
        rows = rows.withColumn("clean", masked)
        clean = F.col("clean")
    initial = F.regexp_replace(clean, F.concat(F.lit(r"(?=(.))"), any_of(F.col("generalised"))), F.lit("$1."))
    rows = rows.withColumn("clean", F.when(F.size("generalised") > 0, initial).otherwise(clean))
    gone = F.regexp_replace(clean, any_of(F.col("removed")), F.lit(""))
    rows = rows.withColumn("clean", F.when(F.size("removed") > 0, gone).otherwise(clean))
    return rows.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document; ``base_sha256`` digests the entities' places."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(f.kind) for f in FORMS],
        F.sha2(let(F.filter("spans", lambda s: s["rank"] < len(FORMS)), listed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
