"""Risk jobs at the report date: account risk table, early warnings, watchlist, escalation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import risk
from loanbook.plans.sqltext import is_sql, settled_sql, snapshots_cte
from loanbook.session import job_dir
from loanbook.sources.book import Book, midnight

REPORT_DATE = dt.date(2024, 1, 31)
PREVIOUS_MONTH_END = dt.date(2023, 12, 31)
_AS_OF = f"DATE '{REPORT_DATE.isoformat()}'"


def signals(book: Book, as_of: dt.date, loans: DataFrame | None = None) -> DataFrame:
    """Every input of scores and warnings at `as_of`, per loan. `loans` (loan_id,
    branch_id, current_dpd) are those of the book if not given. Of the facts, only what
    lies before the end of `as_of` and the columns that count are read."""
    day = F.lit(as_of)
    instalments = book.facts("instalments", {c: c for c in ("due_date", "payment_date", "amount_due", "amount_paid")}, F.col("due_date") <= day)
    promised = (F.col("created_date") <= day) | (F.col("promised_date") <= day)
    promises = book.facts("promises", {c: c for c in ("created_date", "promised_date", "ptp_status")}, promised)
    contacts = book.facts("contacts", {"contact_date": F.to_date("contact_ts"), "outcome": "outcome"}, F.col("contact_ts") < midnight(as_of + dt.timedelta(days=1)))
    return risk.loan_signals(book.loans if loans is None else loans, instalments, promises, contacts, as_of)


def account_risk_table(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Per loan at as_of: reported DPD and segment, missed EMIs in 90 days, promise
    break rate, contact gap, weighted score and priority flag. Written as a
    table and returned as read back."""
    table = risk.account_risk(signals(Book(spark, book_dir), as_of), as_of)
    out_dir = out_dir or job_dir(spark, "account_risk_table")
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir)


def signals_sql(day: str, loans: str = "loans") -> str:
    """Signals, score and flags of `loans` at a day, as common table expressions."""
    return f"""inst AS (
  SELECT l.loan_id,
         min(i.due_date) FILTER (WHERE i.due_date <= {day} AND NOT {settled_sql('i', day)}) AS oldest_unsettled,
         CAST(count(i.instalment_id) FILTER (WHERE i.due_date > {day} - INTERVAL 90 DAY AND i.due_date <= {day}
               AND NOT coalesce(i.payment_date <= {day}, false)) AS INTEGER) AS missed
  FROM {loans} l LEFT JOIN (SELECT DISTINCT * FROM instalments) i ON i.loan_id = l.loan_id GROUP BY 1
),
prom AS (
  SELECT l.loan_id,
         count(p.ptp_id) FILTER (WHERE p.promised_date <= {day} AND {is_sql('p.ptp_status', 'Kept')}) AS kept,
         count(p.ptp_id) FILTER (WHERE p.promised_date <= {day} AND {is_sql('p.ptp_status', 'Broken')}) AS broken,
         coalesce(bool_or(p.created_date <= {day} AND p.promised_date >= {day}), false) AS running,
         coalesce(bool_or(p.promised_date > {day} - INTERVAL 30 DAY AND p.promised_date <= {day}
                          AND {is_sql('p.ptp_status', 'Broken')}), false) AS recent_broken
  FROM {loans} l LEFT JOIN (SELECT DISTINCT * FROM promises) p ON p.loan_id = l.loan_id GROUP BY 1
),
cont AS (
  SELECT l.loan_id,
         max(CAST(c.contact_ts AS DATE)) FILTER (WHERE CAST(c.contact_ts AS DATE) <= {day} AND {is_sql('c.outcome', 'Connected')}) AS last_connected,
         count(c.contact_id) FILTER (WHERE CAST(c.contact_ts AS DATE) > {day} - INTERVAL 30 DAY AND CAST(c.contact_ts AS DATE) <= {day}) AS wc,
         count(c.contact_id) FILTER (WHERE CAST(c.contact_ts AS DATE) > {day} - INTERVAL 30 DAY AND CAST(c.contact_ts AS DATE) <= {day}
                                     AND {is_sql('c.outcome', 'Connected')}) AS wconn
  FROM {loans} l LEFT JOIN (SELECT DISTINCT * FROM contacts) c ON c.loan_id = l.loan_id GROUP BY 1
),
sig AS (
  SELECT l.loan_id, l.branch_id, l.current_dpd, i.oldest_unsettled, i.missed, p.kept, p.broken, p.running, p.recent_broken,
         p.broken / nullif(p.kept + p.broken, 0) AS break_rate, c.last_connected, c.wc, c.wconn,
         CAST(floor(0.6::DOUBLE * l.current_dpd + 10.0::DOUBLE * i.missed + 20.0::DOUBLE * coalesce(p.broken / nullif(p.kept + p.broken, 0), 0)) AS INTEGER) AS score
  FROM {loans} l JOIN inst i ON i.loan_id = l.loan_id JOIN prom p ON p.loan_id = l.loan_id JOIN cont c ON c.loan_id = l.loan_id
),
flags AS (
  SELECT *, CAST(coalesce(date_diff('day', oldest_unsettled, {day}), 0) AS INTEGER) AS derived_dpd,
         coalesce(date_diff('day', oldest_unsettled, {day}), 0) > 5 AS past_grace,
         (wc - wconn) >= 3 AS failed_contacts,
         wc > 0 AND wconn / nullif(wc, 0) < 0.3 AS low_contactability,
         coalesce(current_dpd > 0, false) AND NOT running AS no_promise,
         recent_broken AS broken_promise,
         missed > 0 AS missed_emi,
         CASE WHEN score > -1 AND score <= 30 THEN 'Low' WHEN score > 30 AND score <= 60 THEN 'Medium'
              WHEN score > 60 AND score <= 999 THEN 'High' END AS priority_flag
  FROM sig
)"""


_SIGNALS_SQL = signals_sql(_AS_OF)

ACCOUNT_RISK_TABLE_SQL = f"""
WITH {_SIGNALS_SQL}
SELECT loan_id, current_dpd,
  CASE WHEN current_dpd > -1 AND current_dpd <= 0 THEN 'Current' WHEN current_dpd > 0 AND current_dpd <= 30 THEN 'Bucket1'
       WHEN current_dpd > 30 AND current_dpd <= 60 THEN 'Bucket2' WHEN current_dpd > 60 AND current_dpd <= 999 THEN 'Bucket3' END AS risk_segment,
  missed AS missed_emi_count_90d, break_rate AS ptp_break_rate,
  CAST(date_diff('day', last_connected, {_AS_OF}) AS INTEGER) AS last_contact_gap_days,
  score AS risk_score, priority_flag
FROM flags
"""


def early_warning_signals(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per loan at as_of: six early-warning flags and their count."""
    return risk.warning_flags(signals(Book(spark, book_dir), as_of), as_of)


EARLY_WARNING_SIGNALS_SQL = f"""
WITH {_SIGNALS_SQL}
SELECT loan_id, derived_dpd, past_grace, failed_contacts, low_contactability, no_promise, broken_promise, missed_emi,
       CAST(past_grace::INT + failed_contacts::INT + low_contactability::INT + no_promise::INT + broken_promise::INT + missed_emi::INT AS INTEGER) AS signal_count
FROM flags
"""


def early_watchlist(
    spark: SparkSession, book_dir: str, from_date: dt.date = PREVIOUS_MONTH_END, to_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Loans current on `from_date` and 1-30 DPD on `to_date` (reported snapshots),
    ranked by account risk score at `to_date`, highest first."""
    book = Book(spark, book_dir)
    s = book.snapshots.where(F.col("as_of_date").isin(F.lit(from_date), F.lit(to_date)))
    moved = (
        s.groupBy("loan_id")
        .agg(
            F.max(F.when(F.col("as_of_date") == F.lit(from_date), F.col("dpd"))).alias("before"),
            F.max(F.when(F.col("as_of_date") == F.lit(to_date), F.col("dpd"))).alias("dpd"),
        )
        .where((F.col("before") <= 0) & F.col("dpd").between(1, 30))
    )
    scores = risk.account_risk(signals(book, to_date), to_date).select("loan_id", "risk_score")
    return risk.watchlist_rank(moved.join(scores, "loan_id", "left").select("loan_id", "dpd", "risk_score"))


EARLY_WATCHLIST_SQL = f"""
WITH {snapshots_cte()}, {_SIGNALS_SQL},
m AS (
  SELECT loan_id, max(dpd) FILTER (WHERE as_of_date = DATE '2023-12-31') AS before,
         max(dpd) FILTER (WHERE as_of_date = {_AS_OF}) AS dpd
  FROM conformed GROUP BY 1
)
SELECT m.loan_id, m.dpd, f.score AS risk_score,
       CAST(row_number() OVER (ORDER BY f.score DESC NULLS LAST, m.loan_id) AS INTEGER) AS rank
FROM m LEFT JOIN flags f ON f.loan_id = m.loan_id
WHERE m.before <= 0 AND m.dpd BETWEEN 1 AND 30
"""


def escalation_queue(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE, k: int = 100) -> DataFrame:
    """Unresolved loans at 1-59 DPD with High priority or at least two warnings,
    top `k` per branch by risk score."""
    book = Book(spark, book_dir)
    return risk.escalation_queue(signals(book, as_of), book.resolutions, as_of, k=k)


ESCALATION_QUEUE_SQL = f"""
WITH {_SIGNALS_SQL},
c AS (
  SELECT branch_id, loan_id, current_dpd, score AS risk_score,
         CAST(past_grace::INT + failed_contacts::INT + low_contactability::INT + no_promise::INT + broken_promise::INT + missed_emi::INT AS INTEGER) AS signal_count,
         priority_flag
  FROM flags
  WHERE current_dpd BETWEEN 1 AND 59
    AND loan_id NOT IN (SELECT loan_id FROM resolutions WHERE resolution_date <= {_AS_OF} AND loan_id IS NOT NULL)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY risk_score DESC NULLS LAST, loan_id) AS rn
  FROM c WHERE priority_flag = 'High' OR signal_count >= 2
)
SELECT branch_id, loan_id, current_dpd, risk_score, signal_count, CAST(rn AS INTEGER) AS rank FROM r WHERE rn <= 100
"""
