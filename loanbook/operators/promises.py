"""Promises to pay judged against contacts and actual payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.collections import promise_keys
from loanbook.operators.intervals import block_table, day_number, interval_blocks, levels_for, lookup, point_blocks

EPOCH = "1970-01-01"


def promise_candidates(contacts: DataFrame, promises: DataFrame) -> DataFrame:
    """Contacts whose result is a promise to pay, flagged `connected` and
    `recorded` (a promise of the same loan and known agent made that day)."""
    ptp = contacts.where(F.coalesce(F.col("result") == "PTP", F.lit(False)))
    return ptp.join(promise_keys(promises), ["loan_id", "agent_id", "contact_date"], "left").select(
        "contact_id",
        "loan_id",
        "agent_id",
        F.col("contact_date").alias("created_date"),
        F.coalesce(F.col("outcome") == "Connected", F.lit(False)).alias("connected"),
        F.coalesce(F.col("recorded"), F.lit(False)).alias("recorded"),
    )


def window_levels(promises: DataFrame) -> int:
    """Levels that tile the longest promise window (created_date .. promised_date)."""
    longest = promises.agg(F.max(F.datediff("promised_date", "created_date") + 1)).first()[0]
    return levels_for(longest or 1)


def credit_payments(promises: DataFrame, instalments: DataFrame, as_of: dt.date, levels: int | None = None) -> DataFrame:
    """Credit each payment to one eligible promise and judge every promise.

    A payment (an instalment paid by as_of with a positive amount) is eligible
    for a promise of its loan when created_date <= payment_date <= promised_date,
    and is credited in full to the eligible promise with the earliest promised
    date, then creation date, then id.

    No payment-promise pairs are formed. Each promise window is cut into its
    canonical power-of-two day blocks, and the best promise per (loan, level,
    block) is kept by an aggregate that combines map-side. A payment day lies in
    exactly one block per level, and the windows containing it are exactly those
    with a canonical block containing it, so the best of its blocks' promises is
    its promise. Payments meet one row per block key, so the work is payments
    times levels however many promises a loan has.
    `levels` must cover the longest window (`window_levels`); it is measured on
    `promises` when not given.
    Columns: the promise columns plus credited_amount and matched_status.
    """
    day = F.lit(as_of)
    pay = instalments.where(
        F.col("payment_date").isNotNull() & (F.col("payment_date") <= day) & (F.col("amount_paid") > 0)
    ).select("loan_id", "instalment_id", day_number("payment_date", EPOCH).alias("_d"), "amount_paid")
    pr = promises.where(
        F.col("created_date").isNotNull() & F.col("promised_date").isNotNull() & (F.col("created_date") <= F.col("promised_date"))
    ).select(
        "loan_id", "ptp_id", "created_date", "promised_date",
        day_number("created_date", EPOCH).alias("_c"), day_number("promised_date", EPOCH).alias("_q"),
    )
    levels = levels or window_levels(promises)
    rank = F.struct("promised_date", "created_date", "ptp_id")
    best = block_table(pr.select("loan_id", "_c", "_q", rank.alias("r")), "loan_id", interval_blocks(F.col("_c"), F.col("_q"), levels), [F.min("r").alias("r")])
    points = lookup(pay, "loan_id", point_blocks(F.col("_d"), levels), best)
    credited = (
        points.groupBy("loan_id", "instalment_id")
        .agg(F.min("r").alias("r"), F.first("amount_paid").alias("amount_paid"))
        .groupBy("loan_id", F.col("r.ptp_id").alias("ptp_id"))
        .agg(F.sum("amount_paid").alias("credited"))
    )
    out = promises.join(credited, ["loan_id", "ptp_id"], "left").withColumn(
        "credited_amount", F.coalesce(F.col("credited"), F.lit(0)).cast("decimal(28,2)")
    )
    status = (
        F.when(F.col("credited_amount") >= F.col("promised_amount"), "Kept")
        .when(F.col("promised_date") >= day, "Open")
        .otherwise("Broken")
    )
    return out.drop("credited").withColumn("matched_status", status)
