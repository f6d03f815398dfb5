"""Finding secrets with regular expressions, without running every expression over every text.

Each rule's expression is turned into a Boolean query over trigrams that any match must contain. An
inverted index maps the trigrams that rules ask for to the documents holding them; intersecting its
postings leaves a short list of candidate documents per rule, and only those are verified with the
expression. Rules without a mandatory trigram (such as a bare run of hex digits) scan every text.

Only built-in column functions are used. The candidate list is written to the session's shared folder
and read back, so Spark knows its true size: while it is small the join needs no shuffle of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.columns import let, unused_name
from changestream.session import run_folder

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how many characters group ``group`` must have at least.

    An ``enclosing`` secret may hold text that looks like one of another kind, so it is redacted first.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    enclosing: bool = False


# A private key runs from its BEGIN line to its END line. Text with a sentence end is no key, so a mere mention of
# both lines hides no prose between them. Without an END line the key is its header fields and the base64 after
# them, whose last line may be short. Line ends may be escaped, and lines quoted or indented.
GAP = r"(?:\\[nrt]|(?!-----)[^A-Za-z0-9])*+"
TO_END_LINE = r"(?:[^-.?!]++|-(?!----)|[.?!](?! [A-Za-z]))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
KEY_FIELDS = rf"(?:{GAP}(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+"
LAST_LINE = rf"""{GAP}[A-Za-z0-9+/]++(?:={{1,2}}|(?=\s*(?:[\r\n"'\\]|$)))"""
KEY_BODY = rf"{KEY_FIELDS}(?:{GAP}[A-Za-z0-9+/]{{24,}}+={{0,2}})++(?:{LAST_LINE})?"


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", rf"-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY-----(?:{TO_END_LINE}|{KEY_BODY})?", enclosing=True),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

Query = list[set[frozenset[str]]]  # all of: any of: all these trigrams


def trigram_query(pattern: str, most: int = 64) -> Query:
    """Trigrams (lower-cased) that every match of ``pattern`` contains; an empty query means a full scan.

    Finite stretches of the expression are spelled out, up to ``most`` strings at a time; whatever has no
    finite spelling ends the stretch.
    """
    query: Query = []

    def close(strings: set[str]) -> None:
        options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if options and frozenset() not in options:
            query.append({o for o in options if not any(p < o for p in options)})

    def spell(tokens) -> set[str]:
        """The strings that end the stretch still open after ``tokens``."""
        found = {""}
        for op, arg in tokens:
            new = finite(op, arg)
            if new is None or len(found) * len(new) > most:
                close(found)
                found = {""} if new is None else new
            else:
                found = {a + b for a, b in product(found, new)}
        return found

    def whole(tokens) -> set[str] | None:
        """Every string that ``tokens`` match, or None if there are too many."""
        found = {""}
        for op, arg in tokens:
            new = finite(op, arg)
            if new is None or len(found) * len(new) > most:
                return None
            found = {a + b for a, b in product(found, new)}
        return found

    def finite(op, arg) -> set[str] | None:
        if op is ops.LITERAL:
            return {chr(arg).lower()}
        if op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            return {chr(c).lower() for _, c in arg}
        if op is ops.SUBPATTERN:
            return whole(arg[3])
        if op is ops.BRANCH:
            parts = [whole(p) for p in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is ops.MAX_REPEAT and arg[1] <= 8:
            one = whole(arg[2])
            if one is not None and sum(len(one) ** n for n in range(arg[0], arg[1] + 1)) <= most:
                return {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(one, repeat=n)}
        return None

    close(spell(regex_parser.parse(pattern)))
    return query


def postings(docs: DataFrame, trigrams: list[str], id_col: str, text: str) -> DataFrame:
    """The inverted index over ``trigrams``: one row (trigram, id) for each document that contains it."""
    held = let(
        F.lower(F.col(text)),
        lambda folded: F.array_compact(F.array(*[F.when(F.contains(folded, F.lit(t)), F.lit(t)) for t in trigrams])),
    )
    return docs.where(F.col(text).isNotNull()).select(F.explode(held).alias("trigram"), F.col(id_col).alias("id"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text: str) -> DataFrame | None:
    """Documents whose postings satisfy a rule's query: (id, kinds). None if no rule has a query."""
    asked = [
        (rule.kind, clause, choice, trigram, len(needed))
        for rule in rules
        for clause, choices in enumerate(trigram_query(rule.pattern))
        for choice, needed in enumerate(sorted(map(sorted, choices)))
        for trigram in needed
    ]
    if not asked:
        return None
    spark = docs.sparkSession
    terms = spark.createDataFrame(asked, "kind string, clause int, choice int, trigram string, needed int")
    clauses = terms.groupBy("kind").agg(F.count_distinct("clause").alias("clauses"))
    index = postings(docs, sorted({a[3] for a in asked}), id_col, text)
    intersected = (
        index.join(F.broadcast(terms), "trigram")  # a few rows per rule
        .groupBy("id", "kind", "clause", "choice", "needed")
        .agg(F.count_distinct("trigram").alias("met"))
        .where("met = needed")
    )
    return (
        intersected.groupBy("id", "kind")
        .agg(F.count_distinct("clause").alias("met"))
        .join(F.broadcast(clauses), "kind")
        .where("met = clauses")
        .groupBy("id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text: str) -> tuple[DataFrame, dict]:
    """``docs`` joined with the candidate list, and per kind the condition under which a row must be verified."""
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    found = candidates(docs, rules, id_col, text)
    always = F.lit(True)
    if found is None:
        return docs, {r.kind: always for r in rules}
    path = run_folder(docs.sparkSession, "secret-index")
    found.write.parquet(path)
    key, kinds = unused_name(docs, "_id"), unused_name(docs, "_kinds")
    short = docs.sparkSession.read.parquet(path).select(F.col("id").alias(key), F.col("kinds").alias(kinds))
    joined = docs.join(short, docs[id_col] == F.col(key), "left").drop(key)
    listed = lambda kind: F.coalesce(F.array_contains(kinds, kind), F.lit(False)) | F.col(id_col).isNull()
    return joined, {r.kind: listed(r.kind) if r.kind in indexed else always for r in rules}


def matches(text: Column, rule: Rule) -> Column:
    """The text cut at every match of the rule: an array of (between, match, long enough to count)."""
    return F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda g: F.length(g) >= rule.least
        ).alias("counts"),
    )


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule's matches lie, in code points: an array of SPAN."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(a: Column, m: Column) -> Column:
        begin = a["at"] + F.length(m["between"])
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        more = F.when(F.coalesce(m["counts"], F.lit(False)), F.concat(a["found"], F.array(span))).otherwise(a["found"])
        return F.struct(end.alias("at"), more.cast(f"array<{SPAN}>").alias("found"))

    return F.aggregate(matches(text, rule), start, step, lambda a: a["found"])


def redacted(text: Column, rule: Rule) -> Column:
    """``text`` with ``[<kind>]`` in place of the rule's matches."""
    mark = F.lit(f"[{rule.kind}]")
    kept = lambda m: F.concat(m["between"], F.when(m["counts"], mark).otherwise(F.coalesce(m["match"], F.lit(""))))
    return F.array_join(F.transform(matches(text, rule), kept), "")


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's secrets: (id, spans), spans ordered by start and then by the rules' order.

    Matches of one rule never overlap each other; those of different rules may. Null and empty texts have
    none. Repeated rows each get a result. Other columns are ignored.
    """
    narrow = docs.select(F.col(id_col), F.col(text))
    joined, verify = with_candidates(narrow, rules, id_col, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    hit = lambda r: verify[r.kind] & whole.rlike(r.pattern)
    found = [F.when(hit(r), spans(whole, r, k)).otherwise(none) for k, r in enumerate(rules)]
    return joined.select(id_col, F.array_sort(F.concat(*found)).alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with each secret replaced by ``[<kind>]``; all rows, columns and other text stay as they are."""
    joined, verify = with_candidates(docs, rules, id_col, text)
    for rule in sorted(rules, key=lambda r: not r.enclosing):
        hit = verify[rule.kind] & F.col(text).rlike(rule.pattern)
        joined = joined.withColumn(text, F.when(hit, redacted(F.col(text), rule)).otherwise(F.col(text)))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns])


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; ``base_sha256`` digests those of the three base kinds."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(let(base, listed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
