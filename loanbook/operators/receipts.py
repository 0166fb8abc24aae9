"""Money received: promises paid, recoveries over time, payments credited to contacts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.collections import latest_contacts, ratio

MONEY = "decimal(28,2)"


def payments_by_contact(payments: DataFrame, contacts: DataFrame, within_days: int) -> DataFrame:
    """Payments per agent and channel of the contact that each is credited to: the
    loan's latest in `contacts`, if at most `within_days` days before the payment.
    Payments without such a contact share the row with neither agent nor channel.

    `payments`: loan_id, day, amount. `contacts`: loan_id, contact_ts, contact_id,
    agent_id, channel."""
    daily = payments.groupBy("loan_id", "day").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    # One row per loan and day on both sides, so a busy loan is small here too.
    found = daily.join(latest_contacts(daily, contacts), ["loan_id", "day"])
    days = F.datediff("day", F.to_date("contact.contact_ts"))
    contact = F.when(days <= within_days, F.col("contact"))
    credited = found.select("loan_id", "payments", "amount", contact["agent_id"].alias("agent_id"), contact["channel"].alias("channel"), F.when(days <= within_days, days).alias("days"))
    return credited.groupBy("agent_id", "channel").agg(
        F.sum("payments").alias("payments"),
        F.count_distinct("loan_id").alias("loans"),
        F.sum("amount").cast(MONEY).alias("amount"),
        (F.sum(F.col("days") * F.col("payments")) / F.sum(F.when(F.col("days").isNotNull(), F.col("payments")))).alias("mean_days"),
    )


def paid_rates(judged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Promises paid, unpaid and open by the money received, with the paid rate beside
    the rate that agents reported for the same settled promises.

    `judged` has matched_status and credited_amount (`operators.promises`) and ptp_status."""
    status, reported = F.col("matched_status"), F.col("ptp_status")
    settled = status != "Open"
    out = judged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("promises"),
        F.count_if(status == "Kept").alias("paid"),
        F.count_if(status == "Broken").alias("unpaid"),
        F.count_if(status == "Open").alias("open"),
        F.count_if(settled & (reported == "Kept")).alias("_kept"),
        F.count_if(settled & reported.isin("Kept", "Broken")).alias("_reported"),
        F.sum("credited_amount").cast(MONEY).alias("received"),
    )
    paid_rate = ratio(F.col("paid"), F.col("paid") + F.col("unpaid"))
    return out.select(*by, "promises", "paid", "unpaid", "open", paid_rate.alias("paid_rate"), ratio("_kept", "_reported").alias("reported_rate"), "received")


def recovery_trend(resolutions: DataFrame, loans: DataFrame, by: str, last_month: dt.date) -> DataFrame:
    """Recovered amount, principal of the resolved loans and their ratio, per value of
    the loan column `by` and month, and to date. Months without a resolution are
    included, from the first one on. A loan's principal counts once in a month and
    once to date, however often the loan is resolved."""
    monthly = resolutions.groupBy("loan_id", F.trunc("resolution_date", "month").alias("month")).agg(F.sum("recovered_amount").alias("recovered"))
    first = F.col("month") == F.min("month").over(Window.partitionBy("loan_id"))
    known = monthly.withColumn("first", first).join(loans.select("loan_id", by, F.col("outstanding_principal").alias("owed")), "loan_id", "left")
    sums = known.groupBy(by, "month").agg(F.sum("recovered").alias("recovered"), F.sum("owed").alias("outstanding"), F.sum(F.when(F.col("first"), F.col("owed"))).alias("new"))
    months = sums.groupBy(by).agg(F.min("month").alias("start")).select(by, F.explode(F.expr(f"sequence(start, date'{last_month}', interval 1 month)")).alias("month"))
    zero = F.lit(0).cast(MONEY)
    amounts = ("recovered", "outstanding", "new")
    full = sums.unionByName(months, allowMissingColumns=True).groupBy(by, "month").agg(*[F.coalesce(F.sum(c), zero).cast(MONEY).alias(c) for c in amounts])
    so_far = Window.partitionBy(by).orderBy("month")
    to_date = full.withColumn("recovered_to_date", F.sum("recovered").over(so_far).cast(MONEY)).withColumn("outstanding_to_date", F.sum("new").over(so_far).cast(MONEY))
    return to_date.select(
        by,
        "month",
        "recovered",
        "outstanding",
        ratio("recovered", "outstanding").alias("recovery_rate"),
        "recovered_to_date",
        "outstanding_to_date",
        ratio("recovered_to_date", "outstanding_to_date").alias("rate_to_date"),
    )
