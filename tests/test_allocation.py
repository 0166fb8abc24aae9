import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.operators import allocation as alloc
from loanbook.plans import allocation as plan


def _chi2_p(counts):
    from math import erf, sqrt

    counts = np.asarray(counts, dtype=float)
    exp = counts.sum() / len(counts)
    stat = ((counts - exp) ** 2 / exp).sum()
    k = len(counts) - 1
    # Wilson-Hilferty normal approximation of the chi-square upper tail.
    z = ((stat / k) ** (1 / 3) - (1 - 2 / (9 * k))) / sqrt(2 / (9 * k))
    return 0.5 * (1 - erf(z / sqrt(2)))


def test_allocation_one_agent_per_loan_and_uniform(spark, mid_book):
    df = plan.agent_allocation(spark, mid_book)
    loans = spark.read.parquet(f"{mid_book}/loans.parquet")
    assert df.count() == loans.count() == df.select("loan_id").distinct().count()
    agents = spark.read.parquet(f"{mid_book}/agents.parquet").select("agent_id").distinct()
    assert df.join(agents, "agent_id", "left_anti").count() == 0
    counts = [r.n for r in df.groupBy("agent_id").agg(F.count("*").alias("n")).collect()]
    full = counts + [0] * (agents.count() - len(counts))
    assert _chi2_p(full) > 0.001


def test_allocation_same_under_repartitioning(spark, small_book):
    a = {(r.loan_id, r.agent_id) for r in plan.agent_allocation(spark, small_book).collect()}
    loans = spark.read.parquet(f"{small_book}/loans.parquet").repartition(7).select("loan_id")
    agents = spark.read.parquet(f"{small_book}/agents.parquet").dropDuplicates(["agent_id"]).repartition(3)
    b = {(r.loan_id, r.agent_id) for r in alloc.assign_agents(loans, agents, plan.DEFAULT_SEED).collect()}
    assert a == b


def test_caseloads_distinct_and_sized(spark):
    agents = spark.range(1, 1201).withColumnRenamed("id", "agent_id")
    loans = spark.range(1, 301).withColumnRenamed("id", "loan_id")
    cl = alloc.caseloads(agents, loans, 42)
    sizes = [r.n for r in cl.groupBy("agent_id").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 1200 and min(sizes) >= 5 and max(sizes) <= 15
    assert abs(np.mean(sizes) - 10) < 0.5
    assert cl.count() == cl.distinct().count()
    per_loan = [r.n for r in cl.groupBy("loan_id").agg(F.count("*").alias("n")).collect()]
    assert _chi2_p(per_loan + [0] * (300 - len(per_loan))) > 0.001


def test_caseload_larger_than_book(spark):
    agents = spark.range(1, 4).withColumnRenamed("id", "agent_id")
    loans = spark.range(1, 4).withColumnRenamed("id", "loan_id")
    got = alloc.caseloads(agents, loans, 1).groupBy("agent_id").count().collect()
    assert sorted(r["count"] for r in got) == [3, 3, 3]


def test_audit_sample_exact_and_reproducible(spark, small_book):
    a = plan.loan_audit_sample(spark, small_book, n=50, seed=3).collect()
    b = plan.loan_audit_sample(spark, small_book, n=50, seed=3).collect()
    c = plan.loan_audit_sample(spark, small_book, n=50, seed=4).collect()
    assert len(a) == 50 and len({r.loan_id for r in a}) == 50
    assert {r.loan_id for r in a} == {r.loan_id for r in b} != {r.loan_id for r in c}
    n = spark.read.parquet(f"{small_book}/loans.parquet").count()
    assert len(plan.loan_audit_sample(spark, small_book, n=10 * n).collect()) == n


def test_sample_numbered_path_equals_top_n(spark, monkeypatch):
    df = spark.range(1, 5001).withColumnRenamed("id", "k")
    for n in (1, 37, 2500, 4999):
        top = {r.k for r in alloc.sample_exact(df, n, "k", 9).collect()}
        monkeypatch.setattr(alloc, "TOP_N_ROWS", 0)
        numbered = {r.k for r in alloc.sample_exact(df.repartition(5), n, "k", 9).collect()}
        monkeypatch.setattr(alloc, "TOP_N_ROWS", 100_000)
        assert len(top) == n and top == numbered
