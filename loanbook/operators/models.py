"""Learned propensities: bucket roll next month, and keeping a promise to pay.

Features are built point in time with Spark joins and aggregates: every
feature of a row dated D uses only facts dated on or before D (payments by D,
contacts up to D, promises already due by D). Month-end features explode each
fact only to the fixed month ends whose window holds it; per-promise features
are running totals over the days of a loan, so no row is paired with every fact of it.
The models are Spark ML logistic regressions on standardised features, trained
and scored in a distributed way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.buckets import bucket_rank, dpd_bucket
from loanbook.functions.text import is_value
from loanbook.operators.delinquency import dpd_history
from loanbook.sources.tables import written


def _pipeline(numeric: Sequence[str], categorical: Sequence[str], label: str = "label") -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        encoded.append(f"{c}_oh")
    stages.append(VectorAssembler(inputCols=list(numeric), outputCol="_num", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True))
    stages.append(VectorAssembler(inputCols=["_num_s", *encoded], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01))
    return Pipeline(stages=stages)


def _fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.fillna(0.0, subset=list(cols))


def contact_window_at(contacts: DataFrame, dates: Sequence[dt.date], days: int = 30) -> DataFrame:
    """Attempts and connected attempts of each loan in (D - days, D] for each D.

    Each contact is exploded only to the few dates whose window holds it.
    """
    arr = F.array(*[F.lit(d) for d in dates])
    cd = F.col("contact_date")
    rows = contacts.select(
        "loan_id",
        is_value("outcome", "Connected").alias("conn"),
        F.explode(F.filter(arr, lambda d: (cd > F.date_sub(d, days)) & (cd <= d))).alias("as_of_date"),
    )
    return rows.groupBy("loan_id", "as_of_date").agg(
        F.count(F.lit(1)).alias("attempts_30d"), F.count_if("conn").alias("connected_30d")
    )


def promise_history_at(promises: DataFrame, dates: Sequence[dt.date], days: int = 90) -> DataFrame:
    """Kept and broken promises of each loan falling due in (D - days, D], as known
    on D: one paid only later still counts as broken."""
    arr = F.array(*[F.lit(d) for d in dates])
    pd_ = F.col("promised_date")
    rows = promises.select(
        "loan_id",
        "ptp_status",
        "paid_date",
        F.explode(F.filter(arr, lambda d: (pd_ > F.date_sub(d, days)) & (pd_ <= d))).alias("as_of_date"),
    )
    kept = (F.col("ptp_status") == "Kept") & F.coalesce(F.col("paid_date") <= F.col("as_of_date"), F.lit(False))
    return rows.groupBy("loan_id", "as_of_date").agg(
        F.count_if(kept).alias("kept_90d"), F.count_if(F.col("ptp_status").isNotNull() & ~kept).alias("broken_90d")
    )


ROLL_NUMERIC = (
    "from_dpd", "from_rank", "prev_change", "derived_dpd", "overdue", "outstanding", "months_on_book",
    "attempts_30d", "connected_30d", "kept_90d", "broken_90d",
)


def roll_features(
    pairs_or_rows: DataFrame, loans: DataFrame, instalments: DataFrame, contacts: DataFrame, promises: DataFrame,
    month_ends: Sequence[dt.date],
) -> DataFrame:
    """Features of a loan at a month end D (`as_of_date`): reported DPD and bucket
    at D, the change from the month before, DPD and overdue amount derived from
    payments made by D, months on book, contacts in the 30 days to D and promises
    falling due in the 90 days to D."""
    derived = dpd_history(loans, instalments, month_ends, with_overdue=True).select(
        "loan_id", "as_of_date", F.col("dpd").alias("derived_dpd"), F.col("overdue_amount").cast("double").alias("overdue")
    )
    cw = contact_window_at(contacts, month_ends)
    ph = promise_history_at(promises, month_ends)
    terms = loans.select("loan_id", "product_type", "disbursement_date")
    out = (
        pairs_or_rows.join(derived, ["loan_id", "as_of_date"], "left")
        .join(cw, ["loan_id", "as_of_date"], "left")
        .join(ph, ["loan_id", "as_of_date"], "left")
        .join(terms, "loan_id", "left")
        .withColumn("months_on_book", F.months_between("as_of_date", "disbursement_date"))
        .withColumn("product_type", F.coalesce("product_type", F.lit("unknown")))
    )
    return _fill(out, ROLL_NUMERIC)


def monthly_rows(snapshots: DataFrame) -> DataFrame:
    """One row per loan and calendar month (its latest date) with the DPD change
    from the loan's previous month and the month-end date of the row's month."""
    s = snapshots.repartition("loan_id").withColumn("month", F.trunc("as_of_date", "month"))
    latest = F.max_by(F.struct("as_of_date", "dpd", "outstanding_amount"), F.col("as_of_date"))
    m = s.groupBy("loan_id", "month").agg(latest.alias("m")).select("loan_id", "month", "m.*")
    w = Window.partitionBy("loan_id").orderBy("month")
    prev_ok = F.lag("month").over(w) == F.add_months("month", -1)
    return m.select(
        "loan_id",
        "month",
        F.col("as_of_date").alias("snapshot_date"),
        F.last_day("month").alias("as_of_date"),
        F.col("dpd").alias("from_dpd"),
        F.col("outstanding_amount").cast("double").alias("outstanding"),
        F.when(prev_ok, F.col("dpd") - F.lag("dpd").over(w)).alias("prev_change"),
        F.lead("month").over(w).alias("next_month"),
        F.lead("dpd").over(w).alias("next_dpd"),
    ).withColumn("from_rank", bucket_rank(dpd_bucket("from_dpd")))


def roll_propensity(
    snapshots: DataFrame, loans: DataFrame, instalments: DataFrame, contacts: DataFrame, promises: DataFrame,
    train_until: dt.date, score_date: dt.date, month_ends: Sequence[dt.date],
) -> DataFrame:
    """Probability that each loan's bucket worsens in the month after
    `score_date`, learned from monthly pairs ending on or before `train_until`.

    The features of both are computed once and written, as fitting reads them many times."""
    rows = monthly_rows(snapshots).where(F.col("from_dpd").isNotNull())
    consecutive = (F.col("next_month") == F.add_months("month", 1)) & F.col("next_dpd").isNotNull()
    worse = (bucket_rank(dpd_bucket("next_dpd")) > F.col("from_rank")).cast("double")
    labelled = rows.withColumn("label", F.when(consecutive, worse))
    train = F.col("label").isNotNull() & (F.add_months("month", 1) <= F.trunc(F.lit(train_until), "month"))
    score = F.col("snapshot_date") == F.lit(score_date)
    features = written(roll_features(labelled.where(train | score), loans, instalments, contacts, promises, month_ends), "roll_features")
    model = _pipeline(ROLL_NUMERIC, ["product_type"]).fit(features.where(train))
    return model.transform(features.where(score)).select("loan_id", vector_to_array("probability")[1].alias("roll_probability"))


PTP_NUMERIC = (
    "promised_amount", "lead_days", "amount_to_emi", "loan_amount", "tenure_months", "reported_dpd",
    "earlier_kept", "earlier_broken", "attempts_30d", "connected_30d", "paid_90d", "unpaid_90d", "days_since_payment",
)

#: What happens on one day of a loan, as whole numbers.
DAY_FACTS = ("asked", "dpd", "attempts", "connected", "judged", "kept", "due", "unpaid", "last_paid")


def loan_days(promises: DataFrame, history: DataFrame, snapshots: DataFrame, contacts: DataFrame, instalments: DataFrame) -> DataFrame:
    """What was known of a loan on each day (`created_date`) that one of `promises` was made.

    Facts are counted per loan and day first, combined map-side, so a loan has at most
    one row per calendar day however many facts it holds. Running totals over these
    days then give every feature in one pass.
    """
    due, paid = F.col("due_date"), F.col("payment_date")
    late = F.coalesce(paid > due, F.lit(True))
    forgotten = F.date_add(due, 90)  # from here on an instalment is no longer recent
    end = F.when(paid < forgotten, paid).otherwise(forgotten)
    kept = (F.col("ptp_status") == "Kept") & F.col("paid_date").isNotNull()
    known = F.date_add("promised_date", 1)  # a promise is judged from the day after it fell due

    def event(day: Column, **values: Column | int) -> Column:
        fields = [F.lit(values.get(c)).cast("int").alias(c) for c in DAY_FACTS]
        return F.struct(F.unix_date(day).alias("day"), *fields)

    def events(rows: DataFrame, *each: Column) -> DataFrame:
        return rows.select("loan_id", F.inline(F.array(*each))).where("day is not null")

    paid_day = F.unix_date(paid)
    facts = [
        events(promises, event(F.col("created_date"), asked=1)),
        events(snapshots, event(F.col("as_of_date"), dpd=F.coalesce("dpd", F.lit(0)))),
        events(contacts, event(F.col("contact_date"), attempts=1, connected=F.coalesce(is_value("outcome", "Connected"), F.lit(False)))),
        # Kept from the day it was paid, broken until then.
        events(
            history.where("ptp_status is not null and promised_date is not null"),
            event(known, judged=1),
            event(F.when(kept, F.greatest(known, "paid_date")), kept=1),
        ),
        # Unpaid from the due date to the payment; a payment counts once its instalment is due.
        events(
            instalments.where("due_date is not null"),
            event(due, due=1, unpaid=late, last_paid=F.when(~late, paid_day)),
            event(F.when(late, end), unpaid=-1),
            event(F.when(late, paid), last_paid=paid_day),
        ),
    ]
    totals = [(F.max if c in ("asked", "dpd", "last_paid") else F.sum)(c).alias(c) for c in DAY_FACTS]
    days = reduce(DataFrame.unionByName, facts).groupBy("loan_id", "day").agg(*totals)

    in_order = Window.partitionBy("loan_id").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unpaid = F.coalesce(F.sum("unpaid").over(so_far), F.lit(0))
    earlier_kept = F.coalesce(F.sum("kept").over(so_far), F.lit(0))
    return days.select(
        "loan_id",
        F.date_from_unix_date("day").alias("created_date"),
        "asked",
        F.last("dpd", ignorenulls=True).over(so_far).alias("reported_dpd"),
        earlier_kept.alias("earlier_kept"),
        (F.coalesce(F.sum("judged").over(so_far), F.lit(0)) - earlier_kept).alias("earlier_broken"),
        F.sum("attempts").over(in_order.rangeBetween(-29, 0)).alias("attempts_30d"),
        F.sum("connected").over(in_order.rangeBetween(-29, 0)).alias("connected_30d"),
        (F.coalesce(F.sum("due").over(in_order.rangeBetween(-89, 0)), F.lit(0)) - unpaid).alias("paid_90d"),
        unpaid.alias("unpaid_90d"),
        F.date_from_unix_date(F.max("last_paid").over(so_far)).alias("last_paid"),
    ).where("asked = 1").drop("asked")


def ptp_features(
    promises: DataFrame, history: DataFrame, loans: DataFrame, snapshots: DataFrame, contacts: DataFrame, instalments: DataFrame
) -> DataFrame:
    """Features of each promise from facts dated on or before its creation date.

    Each fact table must hold a fact once; `history` are the promises that earlier
    ones are counted from. See `loan_days` for how the facts are read.
    """
    extra = [c for c in ("label",) if c in promises.columns]
    p = promises.select("ptp_id", "loan_id", "created_date", "promised_date", F.col("promised_amount").cast("double"), *extra)
    terms = loans.select(
        "loan_id", "product_type", F.col("loan_amount").cast("double"), F.col("tenure_months").cast("double"),
        F.col("emi_amount").cast("double").alias("emi"),
    )
    out = (
        p.join(terms, "loan_id", "left")
        .join(loan_days(p, history, snapshots, contacts, instalments), ["loan_id", "created_date"], "left")
        .withColumn("lead_days", F.datediff("promised_date", "created_date"))
        .withColumn("amount_to_emi", F.col("promised_amount") / F.when(F.col("emi") > 0, F.col("emi")))
        .withColumn("days_since_payment", F.coalesce(F.datediff("created_date", "last_paid"), F.lit(999)))
        .withColumn("product_type", F.coalesce("product_type", F.lit("unknown")))
    )
    return _fill(out, PTP_NUMERIC)


def ptp_keep_propensity(
    promises: DataFrame, loans: DataFrame, snapshots: DataFrame, contacts: DataFrame, instalments: DataFrame,
    train_before: dt.date, score_from: dt.date, score_to: dt.date,
) -> DataFrame:
    """Probability that each promise created in [score_from, score_to] is kept,
    learned from labelled promises created before `train_before`.

    The features of both are computed once and written, as fitting reads them many times."""
    labelled = promises.withColumn("label", F.when(F.col("ptp_status").isin("Kept", "Broken"), (F.col("ptp_status") == "Kept").cast("double")))
    train = F.col("label").isNotNull() & (F.col("created_date") < F.lit(train_before))
    score = F.col("created_date").between(F.lit(score_from), F.lit(score_to))
    features = written(ptp_features(labelled.where(train | score), promises, loans, snapshots, contacts, instalments), "promise_features")
    model = _pipeline(PTP_NUMERIC, ["product_type"]).fit(features.where(train))
    return model.transform(features.where(score)).select("ptp_id", vector_to_array("probability")[1].alias("keep_probability"))
