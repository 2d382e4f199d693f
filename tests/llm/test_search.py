"""Vector search and ranked word search against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import ranking, vectors


def top_vectors(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for q, a in usable:
        if q % 3 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
            yield from ((q, n + 1, i, max(-2**63, min(2**63 - 1, -s))) for n, (s, i) in enumerate(scored[:k]))


def test_best_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 70)
    random = np.random.default_rng(2)
    centres = random.normal(size=(5, 40))
    rows = [(i, (centres[i % 5] + random.normal(scale=.2, size=40)).astype(np.float32).tolist()) for i in range(200)]
    rows += [(i, rows[7][1]) for i in range(200, 230)]  # many equal vectors
    odd = [None, [], [], [1.0, None], [float("nan")] * 40, [float("inf")] * 40, [0.0] * 40, [3e30] * 40, [-1e9] * 40, [0.5], [0.25]]
    rows += [(i + 300, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, size int")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    for k in (1, 5):
        found = {tuple(r) for r in vectors.top_matches(table, F.col("vec_id") % 3 == 0, k).collect()}
        assert found == set(top_vectors(rows, k))
    assert vectors.top_matches(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def top_documents(docs, items, k):
    words = lambda t: re.findall(ranking.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    for item, text in items:
        found = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n // total
            found.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text) if c[w]), i))
        yield from ((item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in found if x[0] < 0 and x[1] is not None)[:k]))


def test_ranked_documents_match_brute_force(spark, odd_docs, no_docs):
    random = np.random.default_rng(4)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "éa", "x9"]
    share = 1 / np.arange(1, 64)
    text = lambda n: "".join(w + g for w, g in zip(random.choice(vocabulary, n, p=share / share.sum()), random.choice([" ", ", ", "-", "\n", "_"], n)))
    docs = [(i, str(text(random.integers(1, 120)))) for i in range(700)]
    docs += [(i + 700, docs[3][1].upper()) for i in range(20)] + [(None, docs[5][1]), (900, None), (901, ""), (902, "?!"), (903, "only here")]
    items = [(k, str(text(random.integers(1, 30)))) for k in range(12)] + [(50, None), (51, "unknown"), (52, "only"), (53, docs[5][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, query int").repartition(2)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, query int")
    found = {tuple(r) for r in ranking.search(ranking.build_index(table), asked).collect()}
    assert found == set(top_documents(docs, items, 10))
    assert ranking.search(ranking.build_index(no_docs), asked).count() == 0
    assert ranking.search(ranking.build_index(odd_docs), asked.limit(0)).count() == 0


def test_pruned_search_finds_the_same_documents():
    random = np.random.default_rng(6)
    lengths = random.integers(5, 200, 3000)
    impact = lambda count, words: 1_000_000_000 * count // (1000 * count + 8 * words)

    def postings(share):
        docs = np.flatnonzero(random.random(3000) < share)
        counts = random.integers(1, 9, len(docs))
        starts = list(range(0, len(docs), 16))
        rows = {"last": np.array([docs[s:s + 16][-1] for s in starts]), "most": np.array([counts[s:s + 16].max() for s in starts]),
                "least": np.array([lengths[docs[s:s + 16]].min() for s in starts]), "packed": [False] * len(starts),
                "postings": [np.column_stack((docs[s:s + 16], counts[s:s + 16])).astype("<u4").tobytes() for s in starts]}
        return docs, counts, ranking.Postings(rows, 0, len(starts), impact)

    lists = [(int(w), *postings(share)) for w, share in ((6000, .005), (900, .1), (300, .3), (200, .5), (20, .9), (5, .9))]
    scores = np.zeros(3000, np.int64)
    for w, docs, counts, _ in lists:
        scores[docs] += w * impact(counts, lengths[docs])
    found, got = ranking.search_segment([(w, p) for w, _, _, p in lists], lengths, 10, 0)
    best = sorted((-s, i) for i, s in enumerate(scores.tolist()))[:10]
    assert sorted(zip((-got).tolist(), found.tolist()))[:10] == best
    assert sum(len(p.blocks) for *_, p in lists) < sum(len(p.last) for *_, p in lists)
