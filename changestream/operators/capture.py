"""Capturing changes of a table: snapshots and DML batches turned into change events.

``apply_statements`` applies a batch of single-row INSERT / UPDATE / DELETE
statements in statement order, each seeing the table the earlier ones left,
and reports what each did. Statements of different keys never interact, so
the batch is a per-key ordered scan: whether the key exists before a
statement is the last INSERT (exists) or DELETE (gone) before it, falling back
to the table; a column's value after a statement is the last applied
assignment to it, falling back to the table. Both are balanced scans
(``operators.sequence.carry_last``), so a key with many statements is spread
over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.operators.sequence import carry_last, number_bucket
from changestream.spec import OP_CREATE, OP_DELETE, OP_READ, OP_UPDATE, TableSpec

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
APPLIED, KEY_CLASH, NO_TARGET, BAD_COLUMNS = "applied", "key_clash", "no_target", "bad_columns"


def snapshot_changes(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row of the table as a snapshot-read change (op ``r``)."""
    return table.select(*spec.key_names, *spec.column_names, F.lit(OP_READ).alias("op"))


@dataclass
class AppliedBatch:
    outcomes: DataFrame  # one row per statement: order column, kind, key, outcome
    changes: DataFrame  # one row per applied statement: order column, op, key, full new row (NULL for deletes)
    table: DataFrame  # the table after the batch


def apply_statements(
    table: DataFrame, statements: DataFrame, spec: TableSpec, *, order: str = "stmt_id", bucket_width: int = 65_536
) -> AppliedBatch:
    """Apply single-row DML statements (``kind``, key, row columns, ``set_columns``) to ``table``."""
    if len(spec.keys) != 1:
        raise ValueError("statements address rows by a single key column")
    key = spec.key_names[0]
    cols = spec.column_names
    # Only rows the batch touches take part in the scan; the semi-join lets the
    # planner broadcast the batch's ids when they are few, instead of shuffling the table.
    targets = statements.select(key).distinct()
    touched_rows = table.join(targets, key, "left_semi")
    src = touched_rows.select(key, *[F.col(c).alias(f"_src_{c}") for c in cols], F.lit(True).alias("_init"))
    s = statements.select(order, "kind", key, *cols, "set_columns").join(src, key, "left")
    s = s.withColumn("_init", F.coalesce("_init", F.lit(False)))

    kind = F.col("kind")
    marker = F.when(kind == INSERT, F.lit(True)).when(kind == DELETE, F.lit(False))
    bucket = number_bucket(order, bucket_width)
    s = carry_last(s, [key], {"_seen": marker}, order=[order], bucket=bucket, inclusive=False)
    exists = F.coalesce(F.col("_seen"), F.col("_init"))
    allowed = F.array(*[F.lit(c) for c in cols])
    good_cols = (
        F.col("set_columns").isNotNull()
        & (F.size("set_columns") > 0)
        & F.forall("set_columns", lambda c: F.array_contains(allowed, c))
    )
    outcome = (
        F.when((kind == INSERT) & exists, F.lit(KEY_CLASH))
        .when(kind.isin(UPDATE, DELETE) & ~exists, F.lit(NO_TARGET))
        .when((kind == UPDATE) & ~F.coalesce(good_cols, F.lit(False)), F.lit(BAD_COLUMNS))
        .otherwise(F.lit(APPLIED))
    )
    s = s.withColumn("outcome", outcome).withColumn("_exists_after", F.coalesce(marker, exists))
    outcomes = s.select(order, "kind", key, "outcome")

    applied = F.col("outcome") == F.lit(APPLIED)

    def assigns(c: str):
        return applied & ((kind == INSERT) | ((kind == UPDATE) & F.array_contains("set_columns", c)))

    s = carry_last(
        s,
        [key],
        {f"_val_{c}": F.when(assigns(c), F.struct(F.col(c).alias("v"))) for c in cols},
        order=[order],
        bucket=bucket,
        inclusive=True,
    )
    new = {c: F.when(F.col(f"_val_{c}").isNotNull(), F.col(f"_val_{c}.v")).otherwise(F.col(f"_src_{c}")) for c in cols}
    s = s.withColumns({f"_new_{c}": v for c, v in new.items()})

    op = F.when(kind == INSERT, F.lit(OP_CREATE)).when(kind == UPDATE, F.lit(OP_UPDATE)).otherwise(F.lit(OP_DELETE))
    changes = s.filter(applied).select(
        order,
        op.alias("op"),
        key,
        *[F.when(kind != DELETE, F.col(f"_new_{c}")).alias(c) for c in cols],
    )
    last = s.groupBy(key).agg(
        F.max_by(F.struct("_exists_after", *[F.col(f"_new_{c}").alias(c) for c in cols]), order).alias("_last")
    )
    touched = last.filter("_last._exists_after").select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])
    untouched = table.select(key, *cols).join(last.select(key), key, "left_anti")
    return AppliedBatch(outcomes=outcomes, changes=changes, table=untouched.unionByName(touched))


def route_topics(rows: DataFrame, prefix: str, include_schemas: list[str], schema_col: str, table_col: str) -> DataFrame:
    """Keep changes of the included schemas and name each table's topic ``<prefix>.<schema>.<table>``."""
    kept = rows.filter(F.col(schema_col).isin(*include_schemas))
    return kept.withColumn("routed_topic", F.concat_ws(".", F.lit(prefix), F.col(schema_col), F.col(table_col)))
