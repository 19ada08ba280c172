"""Ranked lexical search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from demandcast.llm.lexical_search import BestDocuments, Queries, ranked_documents, terms_of
from tests.llm.samples import ODD, documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERMS.findall((text or "").translate(LOWER)))


def every_score(docs, items, count):
    held = [(doc_id, terms(text)) for doc_id, text, _ in docs]
    n, length = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    df = Counter(term for _, t in held for term in t)
    best = []
    for item, text in items:
        scores = []
        for doc_id, own in held:
            m = 75 + (25 * sum(own.values()) * n) // length
            weight = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            score = sum(times * weight(t) * ((10**9 * own[t]) // (1000 * own[t] + 12 * m)) for t, times in terms(text).items() if own[t])
            if score > 0:
                scores.append((-score, doc_id))
        best += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(best)


def test_same_as_scoring_every_document(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(60)] + ["ÀÉ", "the", "The", "a1"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 300]))), "a") for i in range(600)]
    docs += [(1000 + i, docs[7][1], "a") for i in range(30)] + ODD  # ties, and odd rows
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)] + [(50, ""), (51, None), (52, "unheard-of!"), (53, docs[9][1] * 3)]
    frame = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, query string")
    for blocks in ({}, {"block_chars": 300}):  # all items at once, and in several blocks
        found = ranked_documents(documents(spark, docs).repartition(5), frame, count=7, **blocks).collect()
        assert sorted(map(tuple, found)) == every_score(docs, items, 7)


def test_nothing_to_search(spark):
    none, some = documents(spark, []), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_documents(none, some).count() == 0
    assert ranked_documents(documents(spark, ODD), some.where("false")).count() == 0


def test_short_vectors_are_passed_over():
    queries = Queries.of([["one two"], ["three"]])
    queries.weights = np.array([10, 5, 7])
    best = BestDocuments(queries, 1, np.array([1, 1]))
    read = []
    best._search_bucket = lambda query, *_: read.append(query)
    best.least[:] = 1000, 60
    best.search(np.array([1]), np.array([20.0]), np.array([1]), np.array([2]), np.array([9]))
    assert read == []  # 20 times a query's length stays below what its best documents score
    best.least[:] = 1000, 50
    best.search(np.array([1]), np.array([20.0]), np.array([1]), np.array([2]), np.array([9]))
    assert read == [1]


def test_long_texts_come_in_stretches(monkeypatch):
    monkeypatch.setattr("demandcast.llm.lexical_search._STRETCH", 10)
    text = "A few words, and averyverylongone; then more."
    assert [t.decode() for part in terms_of(text) for t in part] == ["a", "few", "words", "and", "averyverylongone", "then", "more"]
    assert len([*terms_of(text)]) > 2 and [*terms_of(None)] == []
