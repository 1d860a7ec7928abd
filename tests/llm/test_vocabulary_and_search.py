"""Source divergence, spelling variants and nearest neighbours against brute force, on small made-up tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from keystep.llm import divergence, neighbours, spelling
from keystep.llm.divergence import skyband, source_divergence
from keystep.llm.neighbours import nearest_neighbours, plant_forest
from keystep.llm.spelling import spelling_forms

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def divergence_by_definition(rows, min_docs, smoothing, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in docs:
        kept = [t for t in docs[lang] if docs[lang][t] >= min_docs]

        def chances(n):
            total = sum(n[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10**9 * (n[t] + smoothing) // total for t in kept}

        own = {s: chances(n) for (x, s), n in counts.items() if x == lang}
        whole = chances(sum((n for (x, _), n in counts.items() if x == lang), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            marks = sorted((whole[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t])[:top]
            for part, ranked in (("pair", pairs), ("term", marks)):
                found += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def test_divergence_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 3)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    rng = random.Random(3)
    words = ["Éclair", "éclair", "tea", "TEA", "zoë", "milk", "Ox", "ox2ox", "a", "日本", "rye", "fig", "plum", "pear", "kiwi"]
    rows = []
    for i in range(400):
        source = rng.choice(["web", "web", "web", "news", "mail", "", None, "x,y", "Ünder"])
        own = words[hash_of(source) % 5 :]
        rows.append((rng.choice(["en", "en", "fr", None]), source, " ".join(rng.choices(own, k=rng.randrange(30)))))
    # A language with no frequent term, a source without text, repeated rows and one long text.
    rows += [("xx", "web", "rare"), ("xx", "mail", None), ("en", "silent", None), ("en", "silent", "12 34"), rows[0], rows[0], ("en", "web", "tea milk\n" * 20_000)]
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "lang string, source string, text string, n long, term string")
    got = sorted(map(tuple, source_divergence(docs.repartition(5), min_docs=20, smoothing=5, top=4).collect()))
    assert got == divergence_by_definition(rows, 20, 5, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def hash_of(source) -> int:
    return zlib.crc32((source or "").encode())


def test_skyband_keeps_what_fewer_than_k_dominate(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 7)
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 12, 200), rng.integers(0, 12, 200)
    want = [i for i in range(200) if ((high[:i] >= high[i]) & (low[:i] <= low[i])).sum() < 3]
    assert skyband(high, low, 3).tolist() == want


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_ROWS", 5)
    monkeypatch.setattr(spelling, "HELD_WORDS", 100)
    rng = random.Random(5)
    stems = ["colour", "centre", "travelled", "façade", "aaaaa", "aaaaaa", "aaaaaaa", "listen", "silent", "tinsel"]
    rows = []
    for i in range(300):
        words = []
        for stem in rng.choices(stems, weights=range(1, 11), k=40):
            at, kind = rng.randrange(len(stem)), rng.randrange(12)
            words.append({0: stem[:at] + stem[at + 1 :], 1: stem[:at] + "é" + stem[at + 1 :], 2: stem[:at] + "o" + stem[at:]}.get(kind, stem))
        rows.append((i, " ".join(words).title() if i % 3 else "-".join(words)))
    rows += [(None, "colour color"), (7, None), (8, ""), (9, "1 2 ..."), rows[0], rows[0], (10, "colour " * 50_000), (11, "b" * 100_000), (12, "b" * 100_000), (13, "b" * 99_999 + "c")]

    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            number = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if number % 7 == 0:
                run = run[: number % len(run)] + run[number % len(run) + 1 :]
            n[run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if v != w and abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    want = sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, word string, n int")
    assert sorted(map(tuple, spelling_forms(docs.repartition(6), slip_rate=7).collect())) == want
    assert len(form) > 10 and any(root(w) != form[w] for w in form)
    assert spelling_forms(docs.limit(0)).count() == 0


def clustered(rng, n: int, dims: int) -> np.ndarray:
    return rng.normal(size=(n // 20, dims))[rng.integers(0, n // 20, n)] + 0.5 * rng.normal(size=(n, dims))


def true_neighbours(ids, vectors, query: int, k: int) -> list[tuple[float, int]]:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units @ units[query]
    return sorted((-round(c, 12), i) for c, i in zip(cosines, ids) if i != ids[query])[:k]


def test_neighbours_reach_the_recall_asked_for(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 50)
    vectors = clustered(np.random.default_rng(2), 4000, 24)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=5, leaf_rows=32, target_recall=0.95).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 4000, 20)) and all([x[0] for x in found] == [1, 2, 3, 4, 5] for found in got.values())
    true = {q: true_neighbours(range(4000), vectors, q, 5) for q in got}
    met = sum(len({x[1] for x in got[q]} & {i for _, i in true[q]}) for q in got)
    assert met >= 0.9 * 5 * len(got)
    for q, found in got.items():
        for _, i, score in found:
            assert score == pytest.approx(vectors[q] @ vectors[i] / np.linalg.norm(vectors[q]) / np.linalg.norm(vectors[i]), abs=1e-12)


def test_neighbour_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [3.0, 4.0]) for i in range(10, 40)]
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0])]
    rest = [(50, [4.0, 3.0]), (51, [1e300, 1e300]), (52, [1e-300, 0.0]), (60, [1.0]), (61, [-2.0]), (70, [1.0, 2.0, 3.0]), *same[:3]]
    schema = "vec_id long, embedding array<double>"
    rows = spark.createDataFrame(odd + same + rest, schema).selectExpr("*", "1 AS query", "'x' AS leaf")
    got = defaultdict(list)
    for r in nearest_neighbours(rows, rows, k=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 9)))
    assert got[11] == [(10, 1.0), (12, 1.0), (13, 1.0)] and got[39] == [(10, 1.0), (11, 1.0), (12, 1.0)]
    assert got[51] == [(10, 0.989949494), (11, 0.989949494), (12, 0.989949494)]
    assert got[52] == [(50, 0.8), (51, 0.707106781), (10, 0.6)]
    assert got[60] == [(61, -1.0)] and 70 not in got and not {1, 2, 3, 4, 5, 6, None} & {*got}
    assert nearest_neighbours(rows.limit(0), rows, k=3).count() == 0


def test_forest_visits_every_leaf_once_and_its_own_first():
    vectors = np.random.default_rng(4).normal(size=(300, 3))
    forest = plant_forest(vectors, trees=3, depth=5)
    leaves = forest.leaves(vectors)
    assert np.bincount(leaves[:, 0], minlength=32).max() <= 12
    other = np.array([0.3, -0.2, 0.9])  # on none of the cuts
    order = list(forest.visits(other))
    assert len({*order}) == 96 == len(order) and {*order[:3]} == {*enumerate(forest.leaves(other[None])[0].tolist())}
