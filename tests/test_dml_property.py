"""DML batches against a plain Python simulation, and the replay law: encoding the emitted changes,
decoding them and rebuilding state gives the changed table. Statements are generated at random
(made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changestream.operators.capture import apply_statements, snapshot_changes
from changestream.operators.decode import decode_changes
from changestream.operators.encode import encode_changes
from changestream.operators.state import current_state
from changestream.spec import CUSTOMERS_WITH_PHONE

COLS = CUSTOMERS_WITH_PHONE.column_names
TABLE_DDL = "id long, first_name string, last_name string, email string, phone string"
STMT_DDL = (
    "stmt_id long, kind string, id long, first_name string, last_name string, email string, phone string, "
    "set_columns array<string>"
)

values = st.one_of(st.none(), st.sampled_from(["", " a", "Ann", "ÅSA", "x@y.test"]))
statement = st.tuples(
    st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
    st.integers(1, 6),
    st.tuples(values, values, values, values),
    st.one_of(st.none(), st.lists(st.sampled_from(COLS + ["bogus"]), max_size=3, unique=True)),
)


def simulate(table, stmts):
    rows = {r[0]: list(r[1:]) for r in table}
    emitted = []
    for sid, kind, key, vals, set_cols in stmts:
        exists = key in rows
        if kind == "INSERT":
            if not exists:
                rows[key] = list(vals)
                emitted.append((sid, "c", key, *vals))
        elif kind == "UPDATE":
            if exists and set_cols and all(c in COLS for c in set_cols):
                for c in set_cols:
                    rows[key][COLS.index(c)] = vals[COLS.index(c)]
                emitted.append((sid, "u", key, *rows[key]))
        elif exists:
            del rows[key]
            emitted.append((sid, "d", key, None, None, None, None))
    return sorted((k, *v) for k, v in rows.items()), sorted(emitted)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    table_ids=st.sets(st.integers(1, 6), max_size=4),
    raw=st.lists(statement, min_size=1, max_size=12),
)
def test_dml_batch_matches_simulation_and_replays(spark, table_ids, raw):
    table = [(i, f"F{i}", f"L{i}", f"e{i}@example.com", None) for i in sorted(table_ids)]
    stmts = [(n + 1, kind, key, vals, cols) for n, (kind, key, vals, cols) in enumerate(raw)]
    final, emitted = simulate(table, stmts)

    tdf = spark.createDataFrame(table, TABLE_DDL)
    sdf = spark.createDataFrame([(s, k, i, *v, c) for s, k, i, v, c in stmts], STMT_DDL)
    batch = apply_statements(tdf, sdf, CUSTOMERS_WITH_PHONE)
    assert sorted(tuple(r) for r in batch.table.select("id", *COLS).collect()) == final
    got = sorted(tuple(r) for r in batch.changes.select("stmt_id", "op", "id", *COLS).collect())
    assert got == emitted

    # Replay: snapshot of the table, then the emitted changes, encoded, decoded and folded into state.
    t0 = dt.datetime(2026, 3, 2)
    snap = snapshot_changes(tdf, CUSTOMERS_WITH_PHONE).withColumn("created_at", F.lit(t0)).withColumn("pos", F.lit(0))
    later = batch.changes.withColumn("created_at", F.lit(t0 + dt.timedelta(hours=1))).withColumn("pos", F.col("stmt_id"))
    changes = snap.unionByName(later.drop("stmt_id"))
    msgs = encode_changes(changes, CUSTOMERS_WITH_PHONE, offset=F.col("pos") * 2, partition=F.lit(0))
    state = current_state(decode_changes(msgs, CUSTOMERS_WITH_PHONE), ["id"])
    assert sorted(tuple(r) for r in state.select("id", *COLS).collect()) == final
