"""Synthetic loan books at any size, reproducible under any partitioning.

Tables are generated from `spark.range` or from existing frames with column
specs; every value is a keyed hash draw (seed, purpose, natural key), so the
same seed and input give the same rows on any cluster, and child rows come
from `explode(sequence(1, k))` with draws keyed by parent and position.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.buckets import dpd_bucket, payment_status
from loanbook.functions.draws import uniform, uniform_int, weighted_choice
from loanbook.operators.allocation import BROADCAST_ROWS, dense_index

# Largest number of copies of one row that a single task re-expands.
COPY_CHUNK = 100_000


@dataclass(frozen=True)
class Choice:
    """A category drawn with the given weights (equal when none are given)."""

    values: Sequence
    weights: Sequence[float] | None = None


@dataclass(frozen=True)
class IntRange:
    """An integer uniform over lo..hi inclusive."""

    lo: int
    hi: int


@dataclass(frozen=True)
class RealRange:
    """A real number uniform over lo to hi."""

    lo: float
    hi: float


@dataclass(frozen=True)
class DateRange:
    """start plus a whole number of days uniform over lo..hi inclusive."""

    start: dt.date
    lo: int
    hi: int


def spec_column(spec, seed: int, name: str, key: Column) -> Column:
    if isinstance(spec, Choice):
        weights = spec.weights or [1.0] * len(spec.values)
        return weighted_choice(uniform(seed, name, key), list(spec.values), list(weights))
    if isinstance(spec, IntRange):
        return uniform_int(seed, name, spec.lo, spec.hi, key)
    if isinstance(spec, RealRange):
        return F.lit(float(spec.lo)) + uniform(seed, name, key) * F.lit(float(spec.hi - spec.lo))
    if isinstance(spec, DateRange):
        return F.date_add(F.lit(spec.start), uniform_int(seed, name, spec.lo, spec.hi, key))
    if isinstance(spec, Column):
        return spec
    return F.lit(spec)


def synth_table(spark: SparkSession, n: int, columns: dict, seed: int, key: str = "id") -> DataFrame:
    """`n` rows keyed 1..n with one column per spec."""
    base = spark.range(1, n + 1).withColumnRenamed("id", key)
    return base.select(key, *[spec_column(s, seed, name, F.col(key)).alias(name) for name, s in columns.items()])


def synth_conditional(df: DataFrame, cases: list[tuple[Column, dict]], seed: int, key: Sequence[str]) -> DataFrame:
    """Columns whose distribution depends on the row: the first case whose
    condition holds supplies the specs; rows matching no case get nulls."""
    keys = [F.col(k) for k in key]
    k = F.concat_ws("|", *keys)
    names = list(dict.fromkeys(n for _, specs in cases for n in specs))
    out = {}
    for name in names:
        expr = F.lit(None)
        for cond, specs in reversed(cases):
            if name in specs:
                expr = F.when(cond, spec_column(specs[name], seed, name, k)).otherwise(expr)
        out[name] = expr
    return df.withColumns(out)


def synth_children(parent: DataFrame, key: str, lo: int, hi: int, seed: int, child: str = "child_no") -> DataFrame:
    """lo..hi child rows per parent (uniform), numbered 1..k, inheriting the parent's columns."""
    k = uniform_int(seed, f"{child}:count", lo, hi, key)
    return parent.withColumn(child, F.explode(F.when(k >= 1, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>"))))


def shifted(col: Column, seed: int, purpose: str, lo: int, hi: int, *keys: str | Column) -> Column:
    """col plus a whole number uniform over lo..hi, floored at zero."""
    return F.greatest(F.lit(0), col + uniform_int(seed, purpose, lo, hi, *keys))


def scaled(col: Column, seed: int, purpose: str, lo: float, hi: float, *keys: str | Column) -> Column:
    """An amount times a real factor uniform over lo to hi, to two places."""
    factor = spec_column(RealRange(lo, hi), seed, purpose, F.concat_ws("|", *keys))
    return F.round(col.cast("double") * factor, 2).cast("decimal(18,2)")


def synth_foreign_key(df: DataFrame, parent: DataFrame, parent_key: str, seed: int, key: Sequence[str], out: str) -> DataFrame:
    """Give each row a uniformly chosen existing parent key (dense-index join)."""
    n = parent.select(parent_key).distinct().count()
    idx = dense_index(parent.select(parent_key).distinct(), parent_key)
    k = F.concat_ws("|", *[F.col(c) for c in key])
    draws = df.withColumn("_idx", F.floor(uniform(seed, out, k) * F.lit(float(n))).cast("long"))
    right = F.broadcast(idx) if n <= BROADCAST_ROWS else idx
    return draws.join(right.withColumnRenamed(parent_key, out), "_idx").drop("_idx")


def occurrence(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Number identical copies of a row 1..c, so copies draw apart while the
    multiset of draws does not depend on partitioning.

    Copies are counted with a map-side combined aggregate, never gathered into
    one task. A row repeated at most `chunk` times is re-expanded where its count
    lands; a row repeated more often is cut into ranges of `chunk` copy numbers
    that are hashed over a fixed number of partitions (a fixed count, so adaptive
    execution cannot coalesce the tiny range rows back into one task) and
    expanded there.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    few = counted.where(F.col("_c") <= chunk).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), "_c")).alias("_copy"))
    many = counted.where(F.col("_c") > chunk).withColumn(
        "_range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / chunk).cast("long")))
    )
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lo = F.col("_range") * chunk + 1
    hi = F.least(F.col("_c"), (F.col("_range") + 1) * chunk)
    spread = many.repartition(parts, *cols, "_range").select(*cols, F.explode(F.sequence(lo, hi)).alias("_copy"))
    return few.unionByName(spread)


def payment_behaviour(instalments: DataFrame, dpd: str, seed: int) -> DataFrame:
    """Synthetic status and delay per instalment by the loan's reported DPD:
    DPD <= 0 Paid on time; 1-30 Paid .6 / Partial .4 with 1-19 days delay;
    above 30 Missed .7 / Partial .3 with 15-59 days. Missed has no payment date
    and a Paid row reports delay 0."""
    d = F.col(dpd)
    cases = [
        (d <= 0, {"status": Choice(("Paid",)), "delay": IntRange(0, 0)}),
        ((d >= 1) & (d <= 30), {"status": Choice(("Paid", "Partial"), (0.6, 0.4)), "delay": IntRange(1, 19)}),
        (d > 30, {"status": Choice(("Missed", "Partial"), (0.7, 0.3)), "delay": IntRange(15, 59)}),
    ]
    out = synth_conditional(instalments, cases, seed, ["instalment_id"])
    out = out.withColumn("status", F.col("status").cast("string")).withColumn("delay", F.col("delay").cast("int"))
    return out.withColumns(
        {
            "payment_date": F.when(F.col("status") != "Missed", F.date_add("due_date", F.col("delay"))),
            "reported_delay": F.when(F.col("status") == "Paid", F.lit(0)).otherwise(F.col("delay")),
        }
    )


def dpd_history(loans: DataFrame, seed: int, start: dt.date, months: int = 6, lo: int = -15, hi: int = 19) -> DataFrame:
    """A months-long synthetic DPD history per loan with a reported DPD: the DPD
    shifted by a uniform lo..hi per loan and month, floored at zero."""
    rows = loans.where(F.col("current_dpd").isNotNull()).select(
        "loan_id", "current_dpd", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("m")
    )
    dpd = shifted(F.col("current_dpd"), seed, "dpd_shift", lo, hi, "loan_id", "m")
    return rows.select(
        "loan_id", F.add_months(F.lit(start), F.col("m")).alias("as_of_date"), dpd.cast("int").alias("dpd")
    ).withColumn("dpd_bucket", dpd_bucket("dpd"))


#: Days from due date to payment with their weights; the longest means that nothing was paid.
DELAYS = Choice((0, 2, 5, 10, 30, 60), (2, 1, 1, 1, 1, 1))
UNPAID_DELAY = 60


def repayment_history(loans: DataFrame, seed: int, lo: int = 6, hi: int = 24, step_days: int = 30) -> DataFrame:
    """lo..hi repayments per loan (loan_id, disbursement_date, emi_amount), `step_days` apart.
    Payment date, amount and status follow from a drawn delay."""
    rows = synth_children(loans, "loan_id", lo, hi, seed, "repayment_no")
    key = F.concat_ws("|", "loan_id", "repayment_no")
    rows = rows.withColumns(
        {
            "due_date": F.date_add("disbursement_date", (F.col("repayment_no") - 1) * step_days),
            "days_delay": spec_column(DELAYS, seed, "days_delay", key).cast("int"),
            "payment_channel": spec_column(Choice(("UPI", "Cash", "Bank Transfer")), seed, "payment_channel", key),
        }
    )
    paid = F.col("days_delay") < UNPAID_DELAY
    return rows.select(
        "loan_id",
        "due_date",
        F.when(paid, F.date_add("due_date", F.col("days_delay"))).alias("payment_date"),
        F.col("emi_amount").alias("amount_due"),
        F.when(paid, F.col("emi_amount")).otherwise(0).cast("decimal(18,2)").alias("amount_paid"),
        "days_delay",
        payment_status("days_delay").alias("payment_status"),
        "payment_channel",
    )


def promise_outcomes(contacts: DataFrame, seed: int, kept_share: float = 1 / 3) -> DataFrame:
    """A promise for each contact (contact_id, loan_id, agent_id, created_date): promised for
    1 to 15 days later, and paid on that day or broken."""
    key = F.col("contact_id")
    kept = F.col("ptp_status") == "Kept"
    return contacts.select(
        "contact_id",
        "loan_id",
        "agent_id",
        "created_date",
        F.date_add("created_date", uniform_int(seed, "promised_in", 1, 15, key)).alias("promised_date"),
        uniform_int(seed, "promised_amount", 2_000, 15_000, key).cast("decimal(18,2)").alias("promised_amount"),
        spec_column(Choice(("Kept", "Broken"), (kept_share, 1 - kept_share)), seed, "ptp_status", key).alias("ptp_status"),
    ).withColumn("payment_date", F.when(kept, F.col("promised_date")))


def resolved_loans(loans: DataFrame, seed: int, as_of: dt.date) -> DataFrame:
    """A resolution for each loan (loan_id, outstanding_principal), up to half a year back,
    that recovers a drawn part of the principal."""
    key = F.col("loan_id")
    return loans.select(
        "loan_id",
        spec_column(Choice(("Regularised", "Settlement", "Write-off")), seed, "resolution_type", key).alias("resolution_type"),
        F.date_sub(F.lit(as_of), uniform_int(seed, "resolved_days_back", 30, 180, key)).alias("resolution_date"),
        scaled(F.col("outstanding_principal"), seed, "recovered_part", 0.3, 1.0, "loan_id").alias("recovered_amount"),
        uniform_int(seed, "resolution_tat_days", 15, 120, key).alias("resolution_tat_days"),
    )
