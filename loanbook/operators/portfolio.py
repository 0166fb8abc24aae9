"""Portfolio measures over a set of loans: health, ageing, slices, repayment behaviour.

Measures cover the rows passed in; filter to the live book (`live_loans`) first
for a portfolio view. Grouping keys such as product or branch are few and
skewed, so every measure is a plain aggregate with map-side partial
aggregation; shares are taken with a window over the aggregated rows only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.buckets import dpd_bucket


def live_loans(loans: DataFrame) -> DataFrame:
    """Loans whose canonical status is Active."""
    return loans.where(F.col("loan_status") == "Active")


def _money_sum(col: Column) -> Column:
    return F.sum(col).cast("decimal(28,2)")


def health_measures(dpd: str = "current_dpd", balance: str = "outstanding_principal") -> list[Column]:
    d, b = F.col(dpd), F.col(balance)
    return [
        F.count(F.lit(1)).alias("loans"),
        F.count_if(d > 0).alias("delinquent_loans"),
        F.count_if(d >= 90).alias("npa_loans"),
        _money_sum(b).alias("total_balance"),
    ]


def portfolio_health(loans: DataFrame, by: Sequence[str] = ("branch_id",)) -> DataFrame:
    """Loans, delinquent loans, clean percentage, NPA loans, total and delinquent balance."""
    d, b = F.col("current_dpd"), F.col("outstanding_principal")
    out = loans.groupBy(*by).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(d > 0).alias("delinquent_loans"),
        F.count_if(d == 0).alias("_clean"),
        F.count(d).alias("_known"),
        F.count_if(d >= 90).alias("npa_loans"),
        _money_sum(b).alias("total_balance"),
        _money_sum(F.when(d > 0, b)).alias("delinquent_balance"),
    )
    return out.select(
        *by,
        "loans",
        "delinquent_loans",
        F.when(F.col("_known") > 0, F.col("_clean") * 100.0 / F.col("_known")).alias("clean_pct"),
        "npa_loans",
        "total_balance",
        F.coalesce("delinquent_balance", F.lit(0).cast("decimal(28,2)")).alias("delinquent_balance"),
    )


def dpd_aging(loans: DataFrame, by: Sequence[str] = ("product_type",)) -> DataFrame:
    """Count, balance and share of each reported DPD bucket within each group."""
    agg = loans.withColumn("dpd_bucket", dpd_bucket("current_dpd")).groupBy(*by, "dpd_bucket").agg(
        F.count(F.lit(1)).alias("loans"), _money_sum(F.col("outstanding_principal")).alias("balance")
    )
    w = Window.partitionBy(*by)
    group_bal = F.sum("balance").over(w)
    return agg.select(
        *by,
        "dpd_bucket",
        "loans",
        "balance",
        (F.col("loans") / F.sum("loans").over(w)).alias("loan_share"),
        F.when(group_bal != 0, F.col("balance").cast("double") / group_bal.cast("double")).alias("balance_share"),
    )


def portfolio_slices(enriched: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Health measures for every grouping set of the cube over `dims`, with
    grouping_id bits set for rolled-up columns (first dimension highest)."""
    return enriched.cube(*dims).agg(F.grouping_id().cast("int").alias("grouping_id"), *health_measures())


def agent_slices(enriched: DataFrame, worked: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Health measures for every grouping set of the cube over `dims` and agent_id, each
    loan counted once in every row. `worked`: (loan_id, agent_id), repeats allowed; a
    loan that nobody worked belongs to the null agent.

    Only the agent can occur more than once for a loan. So rows that keep the agent come
    from distinct pairs of loan and agent, and all subtotals over agents from the loans
    themselves; neither needs a distinct count.
    """
    pairs = enriched.join(worked.where(F.col("agent_id").isNotNull()).distinct(), "loan_id", "left")
    kept = [[*some, "agent_id"] for size in range(len(dims) + 1) for some in combinations(dims, size)]
    measures = [F.grouping_id().cast("int").alias("grouping_id"), *health_measures()]
    by_agent = pairs.groupingSets(kept, *dims, "agent_id").agg(*measures)
    # One more column, always rolled up, sets the lowest bit.
    subtotals = portfolio_slices(enriched, dims).withColumns({"agent_id": F.lit(None).cast("long"), "grouping_id": F.col("grouping_id") * 2 + 1})
    return by_agent.unionByName(subtotals)


def borrower_exposure(loans: DataFrame) -> DataFrame:
    """Per customer: loans, delinquent loans, worst DPD, balance, the part that is behind, and
    the clean part endangered because the same customer is behind on another loan."""
    behind, balance = F.coalesce(F.col("current_dpd") > 0, F.lit(False)), F.col("outstanding_principal")
    sums = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(behind).alias("delinquent_loans"),
        F.max("current_dpd").alias("worst_dpd"),
        _money_sum(balance).alias("total_balance"),
        _money_sum(F.when(behind, balance).otherwise(0)).alias("delinquent_balance"),
    )
    clean = F.when(F.col("delinquent_loans") > 0, F.col("total_balance") - F.col("delinquent_balance")).otherwise(0)
    return sums.withColumn("endangered_balance", clean.cast("decimal(28,2)"))


def repayment_behaviour(
    instalments_by_loan: DataFrame, loans: DataFrame, as_of: dt.date, by: Sequence[str] = ("product_type",)
) -> DataFrame:
    """Shares of instalments due by as_of paid on time, late, partly or not at all,
    mean delay of full payments and paid-to-due ratio.

    `instalments_by_loan` holds each instalment once, partitioned by loan; it is
    reduced to one row per loan before the join with the loan attributes.
    """
    day = F.lit(as_of)
    paid_by = F.coalesce(F.col("payment_date") <= day, F.lit(False))
    full = paid_by & F.coalesce(F.col("amount_paid") >= F.col("amount_due"), F.lit(False))
    on_time = full & (F.col("payment_date") <= F.col("due_date"))
    late = full & (F.col("payment_date") > F.col("due_date"))
    partial = paid_by & ~full
    due = instalments_by_loan.where(F.col("due_date") <= day)
    per_loan = due.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(late).alias("late"),
        F.count_if(partial).alias("partial"),
        F.count_if(~paid_by).alias("unpaid"),
        F.sum(F.when(full, F.datediff("payment_date", "due_date"))).alias("delay_sum"),
        F.sum(F.when(paid_by, F.col("amount_paid"))).alias("paid"),
        F.sum("amount_due").alias("owed"),
    )
    joined = per_loan.join(loans.select("loan_id", *by), "loan_id", "left")
    g = joined.groupBy(*by).agg(
        F.sum("due").alias("due"),
        F.sum("on_time").alias("on_time"),
        F.sum("late").alias("late"),
        F.sum("partial").alias("partial"),
        F.sum("unpaid").alias("unpaid"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("paid").alias("paid"),
        F.sum("owed").alias("owed"),
    )
    n = F.col("due")
    full_n = F.col("on_time") + F.col("late")
    return g.select(
        *by,
        "due",
        (F.col("on_time") / n).alias("on_time_share"),
        (F.col("late") / n).alias("late_share"),
        (F.col("partial") / n).alias("partial_share"),
        (F.col("unpaid") / n).alias("unpaid_share"),
        F.when(full_n > 0, F.col("delay_sum") / full_n).alias("mean_delay_days"),
        F.when(
            F.col("owed") != 0, F.coalesce(F.col("paid"), F.lit(0)).cast("double") / F.col("owed").cast("double")
        ).alias("paid_to_due"),
    )


def dpd_quantiles(loans: DataFrame, by: Sequence[str] = ("product_type",), accuracy: int = 10000) -> DataFrame:
    """Loans and approximate 50th, 90th and 99th percentiles of reported DPD.

    Greenwald-Khanna sketches merge across partitions; with `accuracy` 10,000
    each returned value is an actual DPD whose rank is within 0.01% of the
    requested one.
    """
    q = F.percentile_approx("current_dpd", [0.5, 0.9, 0.99], accuracy)
    out = loans.where(F.col("current_dpd").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("loans"), q.alias("q")
    )
    return out.select(
        *by,
        "loans",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
