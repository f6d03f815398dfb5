"""Quality and address jobs against DuckDB statements; duplicate groups against a brute-force union-find."""

from __future__ import annotations

import unicodedata

import pytest

from changestream.operators.graph import connected_components
from changestream.plans.changelog import CURRENT_STATE_SQL
from tests.conftest import data_dir, duck, odd_dir

FOLDERS = [data_dir("sf0.01"), odd_dir()]


def _norm(x):
    return None if x is None else unicodedata.normalize("NFKC", x).strip().casefold()


def _brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    norm = [(i, _norm(f), _norm(l), _norm(e)) for i, f, l, e in rows]
    for i, (a, fa, la, ea) in enumerate(norm):
        for b, fb, lb, eb in norm[i + 1:]:
            if (ea and ea == eb) or (fa and la and fa == fb and la == lb):
                union(a, b)
    groups: dict = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return sorted((i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g)


def test_components_follow_long_chains(spark):
    # A path 1-2-3-...-1000 and a separate pair: each must end up labelled by its smallest node.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 1000)] + [(5000, 5001)], "src long, dst long")
    nodes = edges.selectExpr("src AS node").union(edges.selectExpr("dst AS node")).distinct()
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == 1 for i in range(1, 1001)) and got[5000] == got[5001] == 5000
