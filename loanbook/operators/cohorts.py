"""Cohort curves: how the loans disbursed in one month turn delinquent as they age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def ever_delinquent(loans: DataFrame, snapshots: DataFrame, thresholds: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Per disbursement month and months on book, the loans of the cohort and the
    share that has ever been at or above each DPD threshold.

    Snapshots are read once. Each loan is reduced to the ages at which it was seen
    and the age at which it first reached each threshold; a running sum over the few
    rows of a cohort does the rest. The latest snapshot of a day counts. Snapshots
    from before the disbursement month, or of unknown loans, are ignored.
    """
    latest = snapshots.groupBy("loan_id", F.to_date("snapshot_ts").alias("day")).agg(F.max_by("dpd", "snapshot_ts").alias("dpd"))
    cohort = loans.select("loan_id", F.trunc("disbursement_date", "month").alias("cohort_month"))
    aged = latest.join(cohort, "loan_id").withColumn("age", month_number("day") - month_number("cohort_month")).where("age >= 0")
    per_loan = aged.groupBy("loan_id", "cohort_month").agg(
        F.collect_set("age").alias("ages"), *[F.min(F.when(F.col("dpd") >= t, F.col("age"))).alias(f"first_{t}") for t in thresholds]
    )
    reached = (
        per_loan.withColumn("months_on_book", F.explode("ages"))
        .groupBy("cohort_month", "months_on_book")
        .agg(*[F.count_if(F.col("months_on_book") == F.col(f"first_{t}")).alias(f"new_{t}") for t in thresholds])
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("loans"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_on_book")
    shares = [(F.sum(f"new_{t}").over(so_far) / F.col("loans")).alias(f"ever_{t}_share") for t in thresholds]
    return reached.join(sizes, "cohort_month").select("cohort_month", "months_on_book", "loans", *shares)
