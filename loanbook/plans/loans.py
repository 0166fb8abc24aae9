"""Per-loan and per-instalment jobs: classification, payment status, features at the report date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.buckets import (
    bucket_rank,
    delinquency_bucket,
    dpd_bucket,
    npa_status,
    payment_status,
    risk_segment,
)
from loanbook.functions.text import norm
from loanbook.operators import loan_features as lf
from loanbook.operators.delinquency import dpd_at
from loanbook.plans.sqltext import PRODUCTS, bucket_sql, canon_sql, is_sql, settled_sql
from loanbook.sources.book import Book

REPORT_DATE = dt.date(2024, 1, 31)
_AS_OF = f"DATE '{REPORT_DATE.isoformat()}'"
SECURED_PRODUCTS = ("Gold Loan", "LAP")


def loan_classification(spark: SparkSession, book_dir: str) -> DataFrame:
    """Reported DPD under the three bucket schemes, NPA status, delinquency flag and
    the collateral value of secured products."""
    loans = Book(spark, book_dir).loans
    dpd = F.col("current_dpd")
    secured = norm("product_type").isin([p.lower() for p in SECURED_PRODUCTS])
    return loans.select(
        "loan_id",
        "product_type",
        "current_dpd",
        risk_segment(dpd).alias("risk_segment"),
        dpd_bucket(dpd).alias("dpd_bucket"),
        bucket_rank(dpd_bucket(dpd)).alias("dpd_rank"),
        delinquency_bucket(dpd).alias("delinquency_bucket"),
        npa_status(dpd).alias("npa_status"),
        (dpd > 0).alias("is_delinquent"),
        secured.alias("secured"),
        F.when(secured, F.col("collateral_value")).alias("secured_collateral"),
    )


LOAN_CLASSIFICATION_SQL = f"""
SELECT loan_id, {canon_sql('product_type', PRODUCTS)} AS product_type, current_dpd,
  CASE WHEN current_dpd > -1 AND current_dpd <= 0 THEN 'Current' WHEN current_dpd > 0 AND current_dpd <= 30 THEN 'Bucket1'
       WHEN current_dpd > 30 AND current_dpd <= 60 THEN 'Bucket2' WHEN current_dpd > 60 AND current_dpd <= 999 THEN 'Bucket3' END AS risk_segment,
  {bucket_sql('current_dpd')} AS dpd_bucket,
  CAST(CASE WHEN current_dpd IS NULL THEN NULL WHEN current_dpd <= 0 THEN 0 WHEN current_dpd <= 30 THEN 1
       WHEN current_dpd <= 60 THEN 2 WHEN current_dpd <= 90 THEN 3 ELSE 4 END AS INTEGER) AS dpd_rank,
  CASE WHEN current_dpd IS NULL THEN NULL WHEN current_dpd <= 30 THEN '0-30' WHEN current_dpd <= 60 THEN '31-60'
       WHEN current_dpd <= 90 THEN '61-90' ELSE '90+' END AS delinquency_bucket,
  CASE WHEN current_dpd IS NULL THEN NULL WHEN current_dpd >= 90 THEN 'NPA' ELSE 'Active' END AS npa_status,
  current_dpd > 0 AS is_delinquent,
  lower(trim(product_type)) IN ('gold loan', 'lap') AS secured,
  CASE WHEN lower(trim(product_type)) IN ('gold loan', 'lap') THEN collateral_value END AS secured_collateral
FROM loans
"""


def instalment_payment_status(spark: SparkSession, book_dir: str, missing_delay: int = 60) -> DataFrame:
    """Every instalment classed On-time, Late or Missed from its payment delay
    (an unpaid instalment counts as `missing_delay` days late), beside the
    reported status and delay."""
    inst = Book(spark, book_dir).instalments
    delay = F.coalesce(F.datediff("payment_date", "due_date"), F.lit(missing_delay))
    return inst.select(
        "instalment_id",
        "loan_id",
        "due_date",
        delay.alias("delay_days"),
        payment_status(delay).alias("derived_status"),
        F.col("payment_status").alias("reported_status"),
        F.col("days_delayed").alias("reported_delay"),
        F.coalesce(F.col("days_delayed") != delay, F.lit(False)).alias("delay_mismatch"),
    )


INSTALMENT_PAYMENT_STATUS_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM instalments),
d AS (SELECT *, CAST(coalesce(date_diff('day', due_date, payment_date), 60) AS INTEGER) AS delay_days FROM i)
SELECT instalment_id, loan_id, due_date, delay_days,
       CASE WHEN delay_days <= 0 THEN 'On-time' WHEN delay_days <= 30 THEN 'Late' ELSE 'Missed' END AS derived_status,
       {canon_sql('payment_status', ('Paid', 'Partial', 'Missed', 'Due'))} AS reported_status,
       days_delayed AS reported_delay,
       coalesce(days_delayed <> delay_days, false) AS delay_mismatch
FROM d
"""


def missed_emi_count(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE, days: int = 90) -> DataFrame:
    """Per loan: instalments due in the `days` up to as_of with nothing paid by then."""
    book = Book(spark, book_dir)
    lately = F.col("due_date").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of))
    due = book.facts("instalments", {c: c for c in ("due_date", "payment_date", "amount_due")}, lately)
    missed = lf.missed_emis(due, as_of, days)
    return book.loans.select("loan_id").join(missed, "loan_id", "left").select(
        "loan_id",
        F.coalesce("missed_emi_count", F.lit(0)).alias("missed_emi_count_90d"),
        F.coalesce("missed_amount", F.lit(0)).cast("decimal(28,2)").alias("missed_amount"),
    )


_MISSED_COND = f"i.due_date > {_AS_OF} - INTERVAL 90 DAY AND i.due_date <= {_AS_OF} AND NOT coalesce(i.payment_date <= {_AS_OF}, false)"

MISSED_EMI_COUNT_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM instalments)
SELECT l.loan_id,
       CAST(count(i.instalment_id) FILTER (WHERE {_MISSED_COND}) AS INTEGER) AS missed_emi_count_90d,
       CAST(coalesce(sum(i.amount_due) FILTER (WHERE {_MISSED_COND}), 0) AS DECIMAL(28,2)) AS missed_amount
FROM loans l LEFT JOIN i ON i.loan_id = l.loan_id
GROUP BY l.loan_id
"""


def loan_payment_dates(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per loan at as_of: last payment date, days since it, next due date and the
    oldest due date still unpaid."""
    book = Book(spark, book_dir)
    dates = lf.payment_dates(book.raw("instalments"), as_of)
    return book.loans.select("loan_id").join(dates, "loan_id", "left").select(
        "loan_id",
        "last_payment_date",
        F.datediff(F.lit(as_of), "last_payment_date").alias("days_since_payment"),
        "next_due_date",
        "oldest_unpaid_due",
    )


LOAN_PAYMENT_DATES_SQL = f"""
SELECT l.loan_id,
       max(i.payment_date) FILTER (WHERE i.payment_date <= {_AS_OF}) AS last_payment_date,
       CAST(date_diff('day', max(i.payment_date) FILTER (WHERE i.payment_date <= {_AS_OF}), {_AS_OF}) AS INTEGER) AS days_since_payment,
       min(i.due_date) FILTER (WHERE i.due_date > {_AS_OF}) AS next_due_date,
       min(i.due_date) FILTER (WHERE i.due_date <= {_AS_OF} AND NOT coalesce(i.payment_date <= {_AS_OF}, false)) AS oldest_unpaid_due
FROM loans l LEFT JOIN instalments i ON i.loan_id = l.loan_id
GROUP BY l.loan_id
"""


def dpd_reconciliation(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Reported current DPD against DPD derived from the instalments at as_of."""
    book = Book(spark, book_dir)
    derived = dpd_at(book.loans, book.raw("instalments"), as_of)
    rep, der = F.col("reported_dpd"), F.col("derived_dpd")
    return (
        book.loans.select("loan_id", F.col("current_dpd").alias("reported_dpd"))
        .join(derived, "loan_id", "left")
        .select(
            "loan_id",
            "reported_dpd",
            "derived_dpd",
            (rep - der).alias("difference"),
            dpd_bucket(rep).alias("reported_bucket"),
            dpd_bucket(der).alias("derived_bucket"),
            (dpd_bucket(rep) == dpd_bucket(der)).alias("same_bucket"),
        )
    )


_DERIVED_AT_SQL = f"""derived AS (
  SELECT l.loan_id,
         CAST(coalesce(date_diff('day', min(i.due_date) FILTER (WHERE i.due_date <= {_AS_OF} AND NOT {settled_sql('i', _AS_OF)}), {_AS_OF}), 0) AS INTEGER) AS derived_dpd
  FROM loans l LEFT JOIN instalments i ON i.loan_id = l.loan_id
  GROUP BY l.loan_id
)"""

DPD_RECONCILIATION_SQL = f"""
WITH {_DERIVED_AT_SQL}
SELECT l.loan_id, l.current_dpd AS reported_dpd, d.derived_dpd, l.current_dpd - d.derived_dpd AS difference,
       {bucket_sql('l.current_dpd')} AS reported_bucket, {bucket_sql('d.derived_dpd')} AS derived_bucket,
       {bucket_sql('l.current_dpd')} = {bucket_sql('d.derived_dpd')} AS same_bucket
FROM loans l JOIN derived d ON d.loan_id = l.loan_id
"""


def ptp_break_rate(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per loan: kept and broken promises due by as_of and the broken share."""
    book = Book(spark, book_dir)
    outcomes = lf.promise_outcomes(book.promises, as_of)
    return book.loans.select("loan_id").join(outcomes, "loan_id", "left").select(
        "loan_id",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("broken", F.lit(0)).alias("broken"),
        "ptp_break_rate",
    )


_PROMISE_COUNTS_SQL = f"""pc AS (
  SELECT l.loan_id,
         count(p.ptp_id) FILTER (WHERE p.promised_date <= {_AS_OF} AND {is_sql('p.ptp_status', 'Kept')}) AS kept,
         count(p.ptp_id) FILTER (WHERE p.promised_date <= {_AS_OF} AND {is_sql('p.ptp_status', 'Broken')}) AS broken
  FROM loans l LEFT JOIN (SELECT DISTINCT * FROM promises) p ON p.loan_id = l.loan_id
  GROUP BY l.loan_id
)"""

PTP_BREAK_RATE_SQL = f"""
WITH {_PROMISE_COUNTS_SQL}
SELECT loan_id, kept, broken, broken / nullif(kept + broken, 0) AS ptp_break_rate FROM pc
"""


def last_contact_gap(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per loan: days since the latest connected contact and since any attempt, as of as_of."""
    book = Book(spark, book_dir)
    rec = lf.contact_recency(book.raw("contacts"), as_of)
    day = F.lit(as_of)
    return book.loans.select("loan_id").join(rec, "loan_id", "left").select(
        "loan_id",
        "last_connected_date",
        F.datediff(day, "last_connected_date").alias("gap_days"),
        "last_attempt_date",
        F.datediff(day, "last_attempt_date").alias("attempt_gap_days"),
    )


LAST_CONTACT_GAP_SQL = f"""
WITH r AS (
  SELECT l.loan_id,
         max(CAST(c.contact_ts AS DATE)) FILTER (WHERE CAST(c.contact_ts AS DATE) <= {_AS_OF} AND {is_sql('c.outcome', 'Connected')}) AS last_connected_date,
         max(CAST(c.contact_ts AS DATE)) FILTER (WHERE CAST(c.contact_ts AS DATE) <= {_AS_OF}) AS last_attempt_date
  FROM loans l LEFT JOIN contacts c ON c.loan_id = l.loan_id
  GROUP BY l.loan_id
)
SELECT loan_id, last_connected_date, CAST(date_diff('day', last_connected_date, {_AS_OF}) AS INTEGER) AS gap_days,
       last_attempt_date, CAST(date_diff('day', last_attempt_date, {_AS_OF}) AS INTEGER) AS attempt_gap_days
FROM r
"""


def no_promise_accounts(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Delinquent loans (reported DPD > 0) with no promise to pay running on as_of."""
    book = Book(spark, book_dir)
    running = lf.running_promises(book.raw("promises"), as_of)
    return (
        book.loans.where(F.col("current_dpd") > 0)
        .select("loan_id", "current_dpd")
        .join(running, "loan_id", "left")
        .where(~F.coalesce("promise_running", F.lit(False)))
        .select("loan_id", "current_dpd", "last_promised_date")
    )


NO_PROMISE_ACCOUNTS_SQL = f"""
SELECT l.loan_id, l.current_dpd,
       (SELECT max(p.promised_date) FROM promises p WHERE p.loan_id = l.loan_id AND p.created_date <= {_AS_OF}) AS last_promised_date
FROM loans l
WHERE l.current_dpd > 0
  AND NOT EXISTS (SELECT 1 FROM promises p WHERE p.loan_id = l.loan_id AND p.created_date <= {_AS_OF} AND p.promised_date >= {_AS_OF})
"""
