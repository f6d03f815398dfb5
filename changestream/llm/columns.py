"""Small column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    A column used inside a lambda is otherwise computed again for each array element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space, as an array; null text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_key(docs: DataFrame, id_col: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its documents apart, and that column's name.

    It holds the id. Documents without one get a number made from their text, above all usual ids.
    """
    name = unused_name(docs, "_key")
    made = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn(name, F.coalesce(F.col(id_col).cast("long"), made)), name
