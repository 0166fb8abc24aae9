"""Ranked matches against a score of every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import lexical_search
from loanbook.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERIES = "item_id long, text string, score long"
DOCS = "doc_id long, text string, rank int, norm string"


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked(docs, queries, k):
    """Every document scored for every query, by definition."""
    held = [(i, terms(text)) for i, text, *_ in docs]
    n, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    for item, text, *_ in queries:
        found = []
        for i, c in held:
            damping = 25 + 75 * c.total() * n // total if total else 0
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * damping))
                for term, times in terms(text).items()
                if c[term]
            )
            if score > 0 and i is not None:
                found.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))


@pytest.fixture(scope="module")
def tables():
    """Made-up texts: common and rare words, copies that tie, odd characters, nulls and a long text."""
    rng = random.Random(3)
    words = [f"W{int(rng.paretovariate(0.6)) % 900}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200]))) for _ in range(400)]
    texts += [texts[7]] * 15 + ["", None, " \n", "Ünï w1 É-w2_w3\x7fw4", "w1 " * 5000, " ".join(words * 5)]
    docs = [(i, text, 0, "x") for i, text in enumerate(texts)] + [(None, "w1 w2 w3", 0, "x")]
    queries = [(i, rng.choice(texts[:400])[:300], 0) for i in range(40)]
    queries += [(50, None, 0), (51, "", 0), (52, "unknown words", 0), (53, "ünï w1 É w2", 0), (54, "w1 w1 w1 W2", 0), (None, "w5 w6", 0)]
    return docs, queries


@pytest.mark.parametrize(("k", "block_terms", "bucket"), [(10, 200_000, 4096), (3, 60, 16)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, tables, k, block_terms, bucket):
    docs, queries = tables
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    found = ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES), k, block_terms)
    assert {tuple(row) for row in found.collect()} == set(ranked(docs, queries, k))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, ""), (1, "a b", 0, ""), (2, "b c", 0, "")], DOCS)
    queries = spark.createDataFrame([(9, "a", 0), (9, "a", 0)], QUERIES)
    found = ranked_documents(docs, queries).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank)] == [(9, 1, 1), (9, 2, 1)]
    assert ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_documents(docs, queries.limit(0)).count() == 0


def test_short_vectors_are_skipped(monkeypatch):
    """Once ten long vectors hold every term of the query, weak matches can't enter the result."""
    searched = []
    search = lexical_search.Bucket.search

    def seen(self, *query):
        searched.append(len(self.ids))
        search(self, *query)

    def batch(ids, norm, impacts):
        lists = pa.array([list(range(len(impacts)))] * len(ids), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([norm] * len(ids)), lists, pa.array([impacts] * len(ids))], ["doc_id", "norm", "terms", "impacts"])

    long, short = batch(list(range(20)), 14.2, [10, 10]), batch(list(range(20, 90)), 1.4, [1, 1])
    monkeypatch.setattr(lexical_search.Bucket, "search", seen)
    (found,) = lexical_search._search(iter([long, short]), [{0: 1, 1: 1}], [0], 2, 10)
    assert searched == [20]
    assert np.array_equal(found.column("doc_id").to_numpy(), np.arange(10)) and set(found.column("score").to_pylist()) == {20}
