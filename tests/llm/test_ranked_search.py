"""Ranked search against scores of every document worked out one by one. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
from eventlens.llm.ranked_search import Range, search, search_items, terms


def ranking(texts, query, results):
    counts = {i: Counter(terms(text)) for i, text in texts if text}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    scores = Counter()
    for term in set(terms(query)):
        docs = [i for i, c in counts.items() if term in c]
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(docs) + 1)))
        for i in docs:
            length = 50 + 50 * sum(counts[i].values()) * n // total
            scores[i] += weight * (10**9 * counts[i][term] // (1000 * counts[i][term] + 20 * length))
    best = sorted((-score, i) for i, score in scores.items() if score)[:results]
    return [(rank, i, -score) for rank, (score, i) in enumerate(best, 1)]


def test_terms_are_letters_and_digits():
    assert terms("Ab-c_d 1É²x ΟΔΌΣ.A b") == [t.encode() for t in ("ab", "c", "d", "1É²x", "ΟΔΌΣ", "a b")]
    assert terms(None) == terms("") == terms(" .-") == []


def test_search_equals_scoring_every_document(spark, docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.choice([1, 3, 20, 60]))) for _ in range(400)]
    texts += [None, "", ".", texts[0], texts[0], "w1 " * 30_000]
    queries = [" ".join(rng.sample(words, k)) for k in (1, 2, 5, 30)] + [None, "", "unknown", "W1 w1 w59"]
    table = docs(*texts)
    found = search(table, queries, 20).collect()
    for i, query in enumerate(queries):
        assert sorted((r.rank, r.doc_id, r.score) for r in found if r.query == i) == ranking(enumerate(texts), query, 20), query
    items = spark.createDataFrame([("a", "w1 w5"), ("a", "w1 w5"), (None, "w7"), ("b", None)], "item_id string, text string")
    rows = search_items(table, items).collect()
    assert {r.item_id for r in rows} == {"a", None} and sum(r.item_id == "a" for r in rows) == 50
    assert search_items(table.where("false"), items).count() == search_items(table, items.where("false")).count() == 0


def test_no_document_that_can_reach_the_limit_is_skipped():
    rng = np.random.default_rng(6)
    for _ in range(300):
        n_docs, n_terms = int(rng.integers(1, 200)), int(rng.integers(1, 12))
        shares = rng.integers(1, 100, (n_docs, n_terms)) * rng.integers(1, 50, n_terms) * (rng.random((n_docs, n_terms)) < rng.random(n_terms) ** 3)
        owners, numbers = np.nonzero(shares)
        part = Range(np.arange(n_docs), owners, numbers, shares[owners, numbers])
        totals = shares.sum(axis=1)
        for limit in (0, 1, int(np.median(totals)), int(totals.max()), int(totals.max()) + 1):
            places, scores = part.best(range(n_terms), limit)
            expected = np.flatnonzero(totals >= max(limit, 1))
            assert places.tolist() == expected.tolist() and scores.tolist() == totals[expected].tolist()
