"""Current state of random change logs against a brute-force answer; input order and
partitioning must not matter. The changes are generated at random (made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changestream.operators.state import current_state, latest_change_per_key
from changestream.spec import CUSTOMERS

T0 = dt.datetime(2026, 3, 2)

change = st.tuples(
    st.integers(1, 5),  # id
    st.sampled_from(["r", "c", "u", "d"]),
    st.integers(0, 6),  # minute: small range, so ties on time are common
    st.integers(0, 2),  # partition
    st.one_of(st.none(), st.sampled_from(["a", "b", ""])),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=30), st.integers(1, 7))
def test_state_matches_brute_force(spark, raw, parts):
    rows, seen = [], set()
    for n, (key, op, minute, part, name) in enumerate(raw):
        offset = n * 3 + part
        if (part, offset) in seen:
            continue
        seen.add((part, offset))
        rows.append(
            (f'{{"id":{key}}}', part, offset, op, key, None if op == "d" else name, None, None, T0 + dt.timedelta(minutes=minute), None)
        )
    rows_with_copies = rows + rows[::3]
    log = spark.createDataFrame(rows_with_copies, CUSTOMERS.log_schema()).repartition(parts)

    newest = {}
    for r in rows:
        k, pos = r[4], (r[8], r[2], r[1])
        if k not in newest or pos > newest[k][0]:
            newest[k] = (pos, r)
    want_latest = sorted(r for _, r in newest.values())
    want_state = [r for r in want_latest if r[3] != "d"]

    got_latest = sorted(tuple(r) for r in latest_change_per_key(log, ["id"]).collect())
    got_state = sorted(tuple(r) for r in current_state(log, ["id"]).collect())
    assert got_latest == want_latest
    assert got_state == want_state
