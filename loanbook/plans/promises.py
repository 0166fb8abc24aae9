"""Promise-to-pay jobs: candidates from contacts and judgement against payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import is_value
from loanbook.operators.promises import credit_payments, promise_candidates, window_levels
from loanbook.plans.sqltext import canon_sql, is_sql
from loanbook.sources.book import Book

REPORT_DATE = dt.date(2024, 1, 31)
_AS_OF = f"DATE '{REPORT_DATE.isoformat()}'"


def promises_from_contacts(spark: SparkSession, book_dir: str) -> DataFrame:
    """Contacts whose result is a promise to pay, as promise candidates, flagged
    when no promise was ever recorded for them."""
    book = Book(spark, book_dir)
    columns = {"agent_id": "agent_id", "contact_date": F.to_date("contact_ts"), "outcome": "outcome", "result": "result"}
    # Keys of promises ignore repeats, so promises need no de-duplication.
    return promise_candidates(book.facts("contacts", columns, is_value("result", "PTP")), book.raw("promises"))


PROMISES_FROM_CONTACTS_SQL = f"""
WITH k AS (SELECT DISTINCT loan_id, agent_id, created_date FROM promises WHERE agent_id IS NOT NULL)
SELECT c.contact_id, c.loan_id, c.agent_id, CAST(c.contact_ts AS DATE) AS created_date,
       {is_sql('c.outcome', 'Connected')} AS connected, k.loan_id IS NOT NULL AS recorded
FROM (SELECT DISTINCT * FROM contacts) c
LEFT JOIN k ON k.loan_id = c.loan_id AND k.agent_id = c.agent_id AND k.created_date = CAST(c.contact_ts AS DATE)
WHERE {is_sql('c.result', 'PTP')}
"""


def promise_payment_match(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each promise judged against actual instalment payments: Kept if covered in
    its window, Open while pending, else Broken; beside the reported status."""
    book = Book(spark, book_dir)
    paid = (F.col("payment_date") <= F.lit(as_of)) & (F.col("amount_paid") > 0)
    payments = book.facts("instalments", {"payment_date": "payment_date", "amount_paid": "amount_paid"}, paid)
    judged = credit_payments(book.promises, payments, as_of, levels=window_levels(book.raw("promises")))
    return judged.select(
        "ptp_id",
        "loan_id",
        "promised_date",
        "promised_amount",
        "credited_amount",
        "matched_status",
        F.col("ptp_status").alias("reported_status"),
        F.coalesce(F.col("matched_status") == F.col("ptp_status"), F.lit(False)).alias("agrees"),
    )


PROMISE_PAYMENT_MATCH_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM promises),
y AS (SELECT DISTINCT * FROM instalments WHERE payment_date IS NOT NULL AND payment_date <= {_AS_OF} AND amount_paid > 0),
e AS (
  SELECT y.instalment_id, y.amount_paid, p.ptp_id,
         row_number() OVER (PARTITION BY y.instalment_id ORDER BY p.promised_date, p.created_date, p.ptp_id) AS rn
  FROM y JOIN p ON p.loan_id = y.loan_id AND p.created_date <= y.payment_date AND y.payment_date <= p.promised_date
),
cr AS (SELECT ptp_id, sum(amount_paid) AS credited FROM e WHERE rn = 1 GROUP BY 1),
j AS (
  SELECT p.ptp_id, p.loan_id, p.promised_date, p.promised_amount,
         CAST(coalesce(cr.credited, 0) AS DECIMAL(28,2)) AS credited_amount,
         {canon_sql('p.ptp_status', ('Kept', 'Broken'))} AS reported_status
  FROM p LEFT JOIN cr ON cr.ptp_id = p.ptp_id
)
SELECT ptp_id, loan_id, promised_date, promised_amount, credited_amount,
       CASE WHEN credited_amount >= promised_amount THEN 'Kept' WHEN promised_date >= {_AS_OF} THEN 'Open' ELSE 'Broken' END AS matched_status,
       reported_status,
       coalesce(reported_status = CASE WHEN credited_amount >= promised_amount THEN 'Kept' WHEN promised_date >= {_AS_OF} THEN 'Open' ELSE 'Broken' END, false) AS agrees
FROM j
"""
