"""Runs of every period against a search of all periods."""

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from loanbook.llm import periodic_runs
from loanbook.llm.periodic_runs import run_report


def all_runs(words):
    """Stretches in which words `period` apart are equal, for every period; the smallest counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with loops of all lengths, loops that overlap, and loops whose own words repeat."""
    rng = random.Random(5)

    def some(n, of=400):
        return [f"w{rng.randrange(of)}" for _ in range(n)]

    texts = []
    for period in [*range(1, 35), 47, 64, 65, 100, 129]:
        loop = some(period)
        times = rng.choice([2.9, 3, 3.4, 7])
        texts.append(some(rng.randrange(9)) + (loop * 8)[: max(int(period * times), rng.choice([23, 24, 40]))] + some(rng.randrange(30)))
    a, b = some(20), some(33)
    texts += [(a + a + b + b) * 4, a * 5 + b * 4 + a * 3, ["x"] * 500, (["x"] * 30 + ["y"]) * 6, some(3000, of=2), some(2000, of=3)]
    texts += [[], ["one"], ["é", "ü"] * 20]
    return [" ".join(words) for words in texts] + [None, " \n\t", "cat\x0bsun\n " * 40]


@pytest.mark.parametrize("batch_words", [400_000, 100])
def test_runs_equal_a_search_of_all_periods(spark, monkeypatch, texts, batch_words):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", batch_words)
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[3], "x"), (None, "a b " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    of = {row.doc_id: row for row in found}
    report = {row.doc_id: row for row in run_report(docs).collect()}
    for i, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(run) for run in of[i].runs] == runs, text[:200]
        lost = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(word for k, word in enumerate(words) if k not in lost)
        assert of[i].collapsed == left
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        row = report[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *(best or (None,) * 3))
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(left.encode()).hexdigest()
    assert run_report(docs.limit(0)).count() == 0


def test_a_word_repeated_a_million_times_is_one_run():
    words = np.full(1_000_000, 7, np.uint64)
    assert periodic_runs.find_runs(words, np.array([len(words)])) == [[(0, len(words), 1)]]
