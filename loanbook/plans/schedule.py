"""Schedule and calendar jobs: EMI schedules, month-end spines, the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import schedule as sch
from loanbook.sources.book import Book

REPORT_DATE = dt.date(2024, 1, 31)


def emi_schedule_monthly(spark: SparkSession, book_dir: str) -> DataFrame:
    """Each loan's instalments by calendar month with truncated EMI and a 70/30 split."""
    return sch.schedule_monthly(Book(spark, book_dir).loans)


EMI_SCHEDULE_MONTHLY_SQL = """
WITH s AS (
  SELECT loan_id, CAST(n AS INTEGER) AS instalment_no, CAST(disbursement_date + to_months(CAST(n AS INTEGER)) AS DATE) AS due_date,
         CAST(CAST(round(loan_amount * 100) AS BIGINT) // (tenure_months * 100) AS DECIMAL(18,2)) AS emi
  FROM loans, range(1, CASE WHEN tenure_months >= 1 THEN tenure_months + 1 ELSE 1 END) t(n)
  WHERE tenure_months >= 1
)
SELECT loan_id, instalment_no, due_date, emi,
       CAST(floor(CAST(emi AS DOUBLE) * 0.7::DOUBLE) AS DECIMAL(18,2)) AS principal_due,
       CAST(floor(CAST(emi AS DOUBLE) * 0.3::DOUBLE) AS DECIMAL(18,2)) AS interest_due,
       CAST(emi - floor(CAST(emi AS DOUBLE) * 0.7::DOUBLE) - floor(CAST(emi AS DOUBLE) * 0.3::DOUBLE) AS DECIMAL(18,2)) AS residue
FROM s
"""


def emi_schedule_fixed_days(spark: SparkSession, book_dir: str) -> DataFrame:
    """Each loan's instalments in 30-day steps from disbursement with EMI rounded to two places."""
    return sch.schedule_fixed_days(Book(spark, book_dir).loans)


EMI_SCHEDULE_FIXED_DAYS_SQL = """
SELECT loan_id, CAST(n AS INTEGER) AS instalment_no, CAST(disbursement_date + CAST(30 * (n - 1) AS INTEGER) AS DATE) AS due_date,
       CAST((CAST(round(loan_amount * 100) AS BIGINT) * 2 + tenure_months) // (2 * tenure_months) AS DECIMAL(18,2)) / 100 AS amount_due
FROM loans, range(1, CASE WHEN tenure_months >= 1 THEN tenure_months + 1 ELSE 1 END) t(n)
WHERE tenure_months >= 1
"""


def loan_month_spine(spark: SparkSession, book_dir: str, last: dt.date = REPORT_DATE) -> DataFrame:
    """One row per loan and month end from its disbursement month through `last`."""
    return sch.month_spine(Book(spark, book_dir).loans, last)


LOAN_MONTH_SPINE_SQL = """
SELECT loan_id, CAST(last_day(date_trunc('month', disbursement_date) + to_months(CAST(k AS INTEGER))) AS DATE) AS as_of_date,
       CAST(k AS INTEGER) AS months_on_book
FROM loans, range(0, date_diff('month', date_trunc('month', disbursement_date), DATE '2024-01-01') + 1) t(k)
WHERE disbursement_date <= DATE '2024-01-31'
"""


def date_dimension(spark: SparkSession, book_dir: str) -> DataFrame:
    """A calendar row for every day spanned by the book's fact dates."""
    book = Book(spark, book_dir)
    inst, snap, cont = book.raw("instalments"), book.raw("snapshots"), book.raw("contacts")
    prom, res = book.raw("promises"), book.raw("resolutions")
    span = sch.date_span(
        [
            (inst, "due_date"),
            (inst, "payment_date"),
            (snap, "snapshot_ts"),
            (cont, "contact_ts"),
            (prom, "created_date"),
            (prom, "promised_date"),
            (prom, "paid_date"),
            (res, "resolution_date"),
        ]
    )
    return sch.calendar(span)


DATE_DIMENSION_SQL = """
WITH d AS (
  SELECT due_date AS d FROM instalments UNION ALL SELECT payment_date FROM instalments
  UNION ALL SELECT CAST(snapshot_ts AS DATE) FROM snapshots UNION ALL SELECT CAST(contact_ts AS DATE) FROM contacts
  UNION ALL SELECT created_date FROM promises UNION ALL SELECT promised_date FROM promises
  UNION ALL SELECT paid_date FROM promises UNION ALL SELECT resolution_date FROM resolutions
),
s AS (SELECT CAST(g AS DATE) AS date FROM (SELECT min(d) lo, max(d) hi FROM d), generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(isodow(date) AS INTEGER) AS iso_weekday,
       CAST(date_trunc('month', date) AS DATE) AS month_start, date = last_day(date) AS is_month_end,
       isodow(date) IN (6, 7) AS is_weekend
FROM s
"""
