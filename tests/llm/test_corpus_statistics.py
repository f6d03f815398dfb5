"""Collocations, whitening and personal data against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from changestream.llm import personal_data, whitening

# Made up for the tests, personal data included.
PERSONAL = [
    None,
    "",
    "a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 256.1.1.1 25.1.1.300 @@a@b.c@d.e",
    "+1 (222) 333-4444 +123456789012345678 +12 +1-----2",
    "4111 1111 1111 1111 4111-1111-1111-1112 411111111111111, +4111111111111111",
    "é𝒳 a@b.co ü 5105105105105100 \n",
    "a@b" + ".c" * 2_000 + " 1.2.3.4 " * 1_500,
    "Write to Xanthippe, x.moor@example.com, or call. Anyone may write.",
    "Ask Xanthippe (x.moor@example.com) for the list.",
    "The list is kept by Xanthippe: x.moor@example.com",
    "Thanks, Xanthippe!",
    *["Anyone may call or write for the list."] * 5,
    *[f"Anyone may write for the list, number {k}." for k in range(40)],
]
FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def entities(text: str | None) -> list[tuple]:
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text or ""):
            if valid(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def test_personal_data(spark):
    rows = [(i, t, "clash") for i, t in enumerate(PERSONAL)] + [(None, PERSONAL[2], "no id"), (2, PERSONAL[2], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in personal_data.find_personal_data(docs).collect()]
    assert len(got) == len(rows) and {i for i, _ in got} == {i for i, *_ in rows}
    for i, spans in got:
        text = PERSONAL[2 if i is None else i] or ""
        assert [s for s in spans if s[2] != "term"] == entities(text)
        # Only the name stands near one address in several texts and nearly nowhere else.
        assert [text[s[0] : s[3]] for s in spans if s[2] == "term"] == re.findall("Xanthippe", text)
    clean = {(r.doc_id, r.word): r.text for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == len(rows)
    assert clean[8, "clash"] in ("Ask X. ([email]) for the list.", "Ask  ([email]) for the list.")
    assert clean[2, "clash"] == "[email][email] x@y [ip].[ip] 999.1.1.1 [ip] 256.1.1.1 25.1.1.300 @@[email]@d.e"
    assert clean[0, "clash"] is None and clean[1, "clash"] == "" and clean[12, "clash"] == PERSONAL[12]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_common_words_near_entities_are_not_joined_with_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(personal_data, "run_folder", lambda *_: str(tmp_path))
    texts = [f"anyone may write, {k}" for k in range(1_000)] + [f"anyone may write to x@example.com, {k}" for k in range(5)]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == len(texts)
    assert sum(spark.read.parquet(str(table)).count() for table in tmp_path.iterdir()) < 100


@pytest.mark.parametrize("components", [2, 32])
def test_whitening(spark, components):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    odd = [None, [], [float("nan")] * 6, [None] * 6, [float("inf")] + [0.0] * 5]
    rows = [(k, v.tolist(), k) for k, v in enumerate([*good, good[0]])] + [(-k, v, 0) for k, v in enumerate(odd, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, index long").repartition(5)
    projected, explained, error = whitening.whiten(table, components=components)
    got = np.array([r.whitened for r in projected.orderBy("vec_id").collect()])
    x = np.array([*good, good[0]], dtype=float)
    centred = x - x.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / len(x))
    variance, directions = variance[::-1], directions[:, ::-1]
    want = (centred @ directions / np.sqrt(variance))[:, :components]
    assert got.shape == want.shape and np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(explained, (variance / variance.sum())[:components]) and error < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(table)[0].collect()] == [[], []]
    assert whitening.whiten(table.limit(0))[0].count() == 0


def phrases_by_brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    often = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    found = defaultdict(list)
    for (lang, p), a in often.items():
        longer = [b for (other, q), b in often.items() if other == lang and len(q) > len(p)
                  and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if any(100 * b >= 80 * a for b in longer):
            continue
        cuts = [(f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return sorted(
        (lang, rank, p.decode(), -a, l, r, n[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)
    )
