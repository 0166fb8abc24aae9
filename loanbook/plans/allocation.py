"""Allocation jobs: the agent-loan bridge, agent caseloads and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import allocation as alloc
from loanbook.session import job_dir
from loanbook.sources.book import Book

DEFAULT_SEED = 42


def agent_allocation(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """One uniformly drawn agent per loan with the agent's attributes, written as
    its own bridge table (the agents table is left unchanged) and read back."""
    book = Book(spark, book_dir)
    agents = book.agents.select("agent_id", "agent_name", "branch_id", "role", "experience_years", "agent_status")
    bridge = alloc.assign_agents(book.loans.select("loan_id"), agents, seed)
    cols = ["loan_id", "agent_id", "agent_name", "branch_id", "role", "experience_years", "agent_status"]
    out_dir = out_dir or job_dir(spark, "agent_allocation")
    bridge.select(*cols).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*cols)


def agent_caseloads(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED, lo: int = 5, hi: int = 15) -> DataFrame:
    """A caseload of lo..hi distinct loans per agent, drawn under a seed."""
    book = Book(spark, book_dir)
    return alloc.caseloads(book.agents.select("agent_id"), book.loans.select("loan_id"), seed, lo, hi)


def loan_audit_sample(spark: SparkSession, book_dir: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, loans) loans drawn without replacement under a seed."""
    loans = Book(spark, book_dir).loans.select("loan_id", "product_type", "current_dpd")
    return alloc.sample_exact(loans, n, "loan_id", seed)
