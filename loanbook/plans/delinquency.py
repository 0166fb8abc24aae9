"""Jobs on derived days past due: history, transitions, reconciliation, closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.delinquency import (
    dpd_history,
    history_transitions,
    month_ends,
    transition_counts,
)
from loanbook.plans.sqltext import bucket_sql, dates_sql, settled_sql
from loanbook.session import job_dir
from loanbook.sources.book import Book

# The book is reported at this month end; six month ends of history lead up to it.
REPORT_DATE = dt.date(2024, 1, 31)
HISTORY_MONTH_ENDS = month_ends(dt.date(2023, 8, 31), REPORT_DATE)


def monthly_transition_matrix(spark: SparkSession, book_dir: str, dates=HISTORY_MONTH_ENDS) -> DataFrame:
    """Bucket-to-bucket moves of derived DPD between consecutive month ends.

    Columns: from_bucket, to_bucket, transitions, probability (per from-bucket,
    probabilities sum to 1).
    """
    book = Book(spark, book_dir)
    pairs = history_transitions(book.raw("loans"), book.raw("instalments"), dates)
    return transition_counts(pairs).select("from_bucket", "to_bucket", "transitions", "probability")


_HISTORY_CTE = f"""month_ends(as_of_date) AS (VALUES {dates_sql(HISTORY_MONTH_ENDS)}),
inst AS (SELECT DISTINCT * FROM instalments),
history AS (
  SELECT l.loan_id, m.as_of_date,
         CAST(COALESCE(date_diff('day',
              min(i.due_date) FILTER (WHERE i.due_date <= m.as_of_date AND NOT {settled_sql('i', 'm.as_of_date')}),
              m.as_of_date), 0) AS INTEGER) AS dpd,
         CAST(COALESCE(sum(CASE WHEN i.payment_date <= m.as_of_date AND i.amount_paid IS NOT NULL
                                THEN i.amount_due - i.amount_paid ELSE i.amount_due END)
              FILTER (WHERE i.due_date <= m.as_of_date AND NOT {settled_sql('i', 'm.as_of_date')}), 0)
              AS DECIMAL(18,2)) AS overdue_amount
  FROM loans l JOIN month_ends m ON l.disbursement_date <= m.as_of_date
  LEFT JOIN inst i ON i.loan_id = l.loan_id
  GROUP BY l.loan_id, m.as_of_date
)"""

MONTHLY_TRANSITION_MATRIX_SQL = f"""
WITH {_HISTORY_CTE},
pairs AS (
  SELECT {bucket_sql('f.dpd')} AS from_bucket, {bucket_sql('t.dpd')} AS to_bucket
  FROM history f JOIN history t
    ON f.loan_id = t.loan_id AND t.as_of_date = last_day(f.as_of_date + INTERVAL 1 MONTH)
)
SELECT from_bucket, to_bucket, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS probability
FROM pairs GROUP BY from_bucket, to_bucket
"""


def current_dpd_history(
    spark: SparkSession, book_dir: str, dates=HISTORY_MONTH_ENDS, out_dir: str | None = None
) -> DataFrame:
    """Derived DPD, bucket, overdue amount and delinquent flag per loan and month end,
    written as a history table partitioned by as_of_date and returned as read back.

    Columns: loan_id, as_of_date, dpd, dpd_bucket, overdue_amount, delinquent.
    """
    book = Book(spark, book_dir)
    hist = dpd_history(book.raw("loans"), book.raw("instalments"), dates, with_overdue=True)
    out_dir = out_dir or job_dir(spark, "current_dpd_history")
    hist.write.mode("overwrite").partitionBy("as_of_date").parquet(out_dir)
    return spark.read.schema(hist.schema).parquet(out_dir).select(*hist.columns)


CURRENT_DPD_HISTORY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT loan_id, as_of_date, dpd, {bucket_sql('dpd')} AS dpd_bucket, overdue_amount, dpd > 0 AS delinquent
FROM history
"""
