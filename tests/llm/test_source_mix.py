"""Targets and block quotas against their definitions, and the mix against its promises."""

import heapq
import random

import pytest

from loanbook.llm.source_mix import highest_quotients, mix_report, mix_sources, source_targets


def brute_targets(sizes, weights):
    """Give every source its share by weight; close those that are full; share the rest again."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    rest = float(sum(sizes.values()))
    while rest > 1e-6 and open_:
        share = rest / sum(weights[s] for s in open_)
        for s in open_:
            target[s] += share * weights[s]
        rest = sum(max(target[s] - 3 * sizes[s], 0) for s in open_)
        full = {s for s in open_ if target[s] >= 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in full}
        open_ -= full
    return target


def test_targets_share_again_what_full_sources_leave(spark):
    sizes, weights = {"a": 10, "b": 5000, "c": 70, "d": 0, "e": 900}, {"a": 5, "b": 2, "c": 1, "d": 5, "e": 2}
    sources = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
    found = {r.source: r.target for r in source_targets(sources).collect()}
    assert found == pytest.approx(brute_targets(sizes, weights))


@pytest.mark.parametrize("seed", range(4))
def test_quotas_go_to_the_highest_quotients(spark, seed):
    rng = random.Random(seed)
    claims = [(i, rng.choice([0.2, 1.0, 3.7, 3.7, rng.uniform(0, 400)]), 10**6) for i in range(60)]
    blocks = round(sum(claim for _, claim, _ in claims))
    has, order = [0] * len(claims), [(-claim, i) for i, claim, _ in claims]
    heapq.heapify(order)
    for _ in range(blocks):
        i = order[0][1]
        has[i] += 1
        heapq.heapreplace(order, (-claims[i][1] / (2 * has[i] + 1), i))
    found = highest_quotients(spark.createDataFrame(claims, "row int, claim double, most long"), blocks, ["row"])
    assert [r.quota for r in sorted(found.collect(), key=lambda r: r.row)] == has


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: one source with most words, small sources, nulls, empty and very long texts, repeated rows."""
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", "z", None]), "w " * rng.choice([1, 30, 300, 900]), 1) for i in range(600)]
    rows += [(600, "tiny", "one two\x1cthree\tfour\n", 1), (601, "a", "w " * 50_000, 1), (602, "b", None, 1), (603, None, "", 1), (604, "empty", " ", 1)]
    rows += [rows[0]] * 30 + [(None, "b", "w w", 1)] * 3
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target int")


def test_mix_keeps_to_targets_and_limits(spark, docs):
    rows = docs.collect()
    found = mix_report(docs).collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((r.doc_id or -1, len((r.text or "").replace("\x1c", "_").split())) for r in rows)
    sizes = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = brute_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for source in names:
        mine = [r for r in found if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) for r in mine)
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 128
    assert all(r.taken <= 3 * r.size for r in found)
    for r in found:
        ends = 0
        for part in r.parts:
            assert part.start >= ends and part.length > 0 and 1 <= part.times <= 3
            ends = part.start + part.length
        assert ends <= r.size


def test_reruns_agree_under_any_partitioning(docs):
    def rows(frame):
        return sorted(map(str, mix_sources(frame, shard_words=20_000).collect()))

    first = rows(docs)
    assert first == rows(docs.repartition(5)) != sorted(map(str, mix_sources(docs, shard_words=20_000, seed=1).collect()))


def test_nothing_to_mix(docs):
    assert mix_report(docs.limit(0)).count() == 0
    assert [(r.taken, r.target) for r in mix_report(docs.where("doc_id = 604")).collect()] == [(0, 0.0)]
