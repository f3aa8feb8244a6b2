"""Sketches, periodic runs and ranked search against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsentry.llm import periodic_runs, ranked_search, sketches

WORDS = "river Stone cloud-7 window gården letter market silver winter bridge".split()


def sentence(rng: random.Random, n: int, kinds: int = 100) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(kinds)) for _ in range(n))


# --- sketches --------------------------------------------------------------------------------------------------------

def shingles(text):
    w = (text or "").encode().split()
    return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def pairs(spark):
    """Short and long texts beside others that share a part of them, with empty, blank and null texts."""
    rng = random.Random(2)
    rows = [(None, None), ("", " \n"), (None, "a"), ("a b", "a b"), ("a b", "a c"), ("a b c d e", "a b c d e f")]
    for n in (20, 90, 600, 5000):
        for share in (0, 0.3, 0.5, 0.9, 1):
            text = sentence(rng, n)
            cut = int(len(text) * share)
            rows.append((text, text[:cut] + sentence(rng, n)[cut:]))
    df = spark.createDataFrame([(i, a, b, a, b) for i, (a, b) in enumerate(rows)], "id long, a string, b string, x string, y string")
    return sketches.sketch_texts(df, "x", "y")


def test_sketches_estimate_likeness_containment_and_size(pairs):
    x, y = F.col("x"), F.col("y")
    out = pairs.select("a", "b", "x", sketches.resemblance(x, y).alias("r"), sketches.containment(x, y).alias("c"),
                       sketches.distinct_shingles(x).alias("n"), sketches.as_text(x).alias("text")).collect()
    for row in out:
        a, b = shingles(row.a), shingles(row.b)
        r = len(a & b) / len(a | b) if a | b else 1
        c = len(a & b) / len(a) if a else 1
        exact = max(len(a), len(b)) < sketches.SKETCH_SIZE
        assert row.r == pytest.approx(r, abs=1e-9 if exact else 0.15)
        assert row.c == pytest.approx(c, abs=1e-9 if len(a | b) < sketches.SKETCH_SIZE else 0.3)
        assert row.n == pytest.approx(len(a), rel=1e-9 if len(a) < sketches.SKETCH_SIZE else 0.3)
        assert len(row.text) == 16 * len(row.x) and row.x == sorted(set(row.x))


def test_sketches_of_parts_merge_to_the_sketch_of_the_whole(spark):
    rng = random.Random(3)
    texts = [(i % 3, sentence(rng, 80)) for i in range(30)] + [(3, None), (4, "one two"), (4, "one two")]
    parts = sketches.sketch_texts(spark.createDataFrame(texts, "key int, text string"), "text")
    got = {r.key: r.text for r in sketches.merge_sketches(parts, ["key"], "text").collect()}
    want = {k: np.unique(np.concatenate([sketches.shingle_hashes(t) for j, t in texts if j == k])).tolist()[:128] for k in (0, 1, 2, 4)}
    assert got == want


# --- periodic runs ---------------------------------------------------------------------------------------------------

def slow_runs(w, min_length, min_periods):
    found = []
    for q in range(1, len(w) // 2 + 1):
        same = [w[i] == w[i + q] for i in range(len(w) - q)] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                stretch = w[start: i + q]
                shorter = any(all(stretch[j] == stretch[j + p] for j in range(len(stretch) - p)) for p in range(1, q))
                if i > start and len(stretch) >= max(min_length, min_periods * q) and not shorter:
                    found.append((start, len(stretch), q))
                start = i + 1
    return sorted(found)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (1, 3), (10, 2)])
def test_runs_equal_brute_force(limits):
    rng = random.Random(4)
    for _ in range(400):
        w = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(50))]
        if w and rng.random() < 0.5:
            a, p = rng.randrange(len(w)), rng.randint(1, 6)
            w = [w[min(a + (i - a) % p, len(w) - 1)] if i >= a else w[i] for i in range(len(w))]
        assert periodic_runs.periodic_runs(np.array(w, np.int64), *limits) == slow_runs(w, *limits)


def test_texts_lose_their_repetitions(spark):
    long = "x y z " * 20_000
    rows = [(1, "go  on " * 5 + "home\n", "own"), (2, None, "own"), (3, " ", None), (4, "a b c", "own"), (5, long, "own"), (4, "a b c", "own")]
    out = periodic_runs.collapse_runs(spark.createDataFrame(rows, "id int, text string, runs string"))
    assert out.columns == ["id", "runs", "collapsed"]
    got = sorted((r.id, [tuple(x) for x in r.runs], r.collapsed) for r in out.collect())
    assert got == [(1, [(0, 10, 2)], "go on home"), (2, [], ""), (3, [], ""), (4, [], "a b c"), (4, [], "a b c"), (5, [(0, 60_000, 3)], "x y z")]
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "id int, text string")).count() == 0


# --- ranked search ---------------------------------------------------------------------------------------------------

def slow_search(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda t: [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in term.findall(t or "")]
    bags = [(i, Counter(split(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in queries:
        scores = []
        for i, b in bags:
            m = 10 + 90 * b.total() * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 8 * m)) for t in set(split(text)))
            scores.append((-s, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=str)


def test_sequential_reads_stop_at_the_right_documents(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = np.random.default_rng(5)
    for _ in range(500):
        n, k = int(rng.integers(1, 60)), int(rng.integers(1, 8))
        ids, total, lists = rng.permutation(n) * 3, np.zeros(n, np.int64), []
        for _ in range(int(rng.integers(1, 5))):
            docs = rng.permutation(n)[: rng.integers(1, n + 1)]
            scores = np.sort(rng.integers(0, rng.choice([3, 1000]), len(docs)))[::-1]
            lists.append((docs, scores))
            total[docs] += scores
        want = [i for i in np.lexsort((ids, -total))[:k] if total[i] > 0]
        top, found = ranked_search.best_documents(lists, ids, k)
        assert top.tolist() == want and found.tolist() == total[want].tolist()


@pytest.mark.parametrize("part, block", [(2_000_000, 500_000), (1, 20)])
def test_search_equals_brute_force(spark, monkeypatch, part, block):
    """In one part and one block of queries, and in several."""
    monkeypatch.setattr(ranked_search.query_blocks, "__defaults__", (block,))
    monkeypatch.setattr(ranked_search, "PART_POSTINGS", part)
    rng = random.Random(6)
    docs = [(i, sentence(rng, rng.randrange(60), 4)) for i in range(400)]
    docs += [(400 + i, docs[9][1].upper()) for i in range(20)] + [(9, docs[9][1]), (500, None), (None, docs[9][1]), (501, "— ..."), (502, "É é")]
    queries = [(i, sentence(rng, rng.randint(1, 12), 5)) for i in range(5)] + [(20, docs[9][1]), (21, None), (22, "zzz"), (None, "é É river1")]
    d, q = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    got = sorted((tuple(r) for r in ranked_search.search(d, q).collect()), key=str)
    assert got == slow_search([d for d in docs if d[0] is not None], queries, 10)


def test_search_without_documents_or_queries(spark):
    d, q = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for docs, queries in ((d.limit(0), q), (d, q.limit(0)), (d.where("false"), q.where("false"))):
        out = ranked_search.search(docs, queries)
        assert out.count() == 0 and out.columns == ["item_id", "rank", "doc_id", "score"]
