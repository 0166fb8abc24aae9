"""Agent allocation, caseloads and exact samples, reproducible under any partitioning.

Every random choice is a keyed hash draw (`loanbook.functions.draws`), so the
same seed and input give the same rows on any cluster shape. Choosing "the
i-th agent" or "the j-th loan" joins on a dense 0-based index built by the
distributed `sequential_ids`, never by collecting keys to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.draws import uniform, uniform_int
from loanbook.operators.keys import sequential_ids

# Largest dimension broadcast to every task when joining on a drawn index.
BROADCAST_ROWS = 2_000_000
# Largest sample taken by a single top-n merge rather than distributed numbering.
TOP_N_ROWS = 100_000


def dense_index(df: DataFrame, key: str, name: str = "_idx") -> DataFrame:
    """0-based gap-free index in `key` order (the key must be unique)."""
    return sequential_ids(df, [F.col(key).asc()], name).withColumn(name, F.col(name) - 1)


def _join_on_index(left: DataFrame, indexed: DataFrame, rows: int, on: str = "_idx") -> DataFrame:
    right = F.broadcast(indexed) if rows <= BROADCAST_ROWS else indexed
    return left.join(right, on)


def assign_agents(loans: DataFrame, agents: DataFrame, seed: int) -> DataFrame:
    """Exactly one uniformly drawn agent per loan, with the agent's attributes.

    `agents` must hold one row per agent; every agent is eligible and load is
    not balanced. The agent count is the size check for the broadcast.
    """
    n = agents.count()
    if n == 0:
        raise ValueError("no agents to assign loans to")
    indexed = dense_index(agents, "agent_id")
    draws = loans.select(
        "loan_id", F.floor(uniform(seed, "agent", "loan_id") * F.lit(float(n))).cast("long").alias("_idx")
    )
    return _join_on_index(draws, indexed, n).drop("_idx")


def _floyd_sample(n_total: int, k: F.Column, seed: int, key: F.Column) -> F.Column:
    """k distinct indexes of 0..n_total-1, uniformly at random (Floyd's algorithm).

    For j from n_total-k to n_total-1, draw t uniform in 0..j; keep t unless
    already chosen, else keep j. Each k-subset is equally likely.
    """
    start = F.lit(n_total) - k
    seq = F.when(k > 0, F.sequence(start.cast("long"), F.lit(n_total - 1).cast("long"))).otherwise(
        F.array().cast("array<long>")
    )

    def step(acc, j):
        t = F.floor(uniform(seed, "pick", key, j) * (j + 1).cast("double")).cast("long")
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    return F.aggregate(seq, F.array().cast("array<long>"), step)


def caseloads(agents: DataFrame, loans: DataFrame, seed: int, lo: int = 5, hi: int = 15) -> DataFrame:
    """lo..hi distinct loans per agent (all loans if fewer exist), drawn uniformly
    without replacement and independently per agent. A loan may get several
    agents or none. Never forms agents x loans: each agent draws its indexes,
    which join the dense loan index."""
    n = loans.count()
    indexed = dense_index(loans.select("loan_id"), "loan_id")
    k = F.least(uniform_int(seed, "caseload", lo, hi, "agent_id"), F.lit(n))
    picks = agents.select("agent_id", F.explode(_floyd_sample(n, k, seed, F.col("agent_id"))).alias("_idx"))
    return _join_on_index(picks, indexed, n).select("agent_id", "loan_id")


def sample_exact(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each with equal chance.

    Rows are ordered by a keyed uniform draw (then `key`) and the first n kept.
    Rows above a draw threshold sized for about 1.1 n + 100 rows are dropped
    first; if at least n survive, they hold the first n rows of the whole order,
    else the full set is used. A small n then takes a top-n of the candidates; a
    large n numbers them with the distributed `sequential_ids`, so no task ever
    merges more than the candidates of a small sample.
    """
    total = df.count()
    if n >= total:
        return df
    ranked = df.withColumn("_u", uniform(seed, "sample", key))
    cut = min(1.0, 1.1 * n / total + 100.0 / total)
    cand = ranked.where(F.col("_u") < F.lit(cut))
    base = cand if cand.count() >= n else ranked
    if n <= TOP_N_ROWS:
        return base.orderBy("_u", key).limit(n).drop("_u")
    numbered = sequential_ids(base, [F.col("_u").asc(), F.col(key).asc()], "_rank")
    return numbered.where(F.col("_rank") <= n).drop("_u", "_rank")
