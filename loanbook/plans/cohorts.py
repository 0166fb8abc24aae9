"""Cohort jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.cohorts import ever_delinquent
from loanbook.plans.sqltext import snapshots_cte
from loanbook.sources.book import Book


def vintage_delinquency(spark: SparkSession, book_dir: str) -> DataFrame:
    """Share of loans ever 30+, 60+ and 90+ DPD by disbursement month and months on book."""
    book = Book(spark, book_dir)
    return ever_delinquent(book.raw("loans"), book.raw("snapshots"))


def _ever_sql(threshold: int) -> str:
    reached = f"SELECT count(DISTINCT s.loan_id) FROM s WHERE s.cohort_month = g.cohort_month AND s.age <= g.age AND s.dpd >= {threshold}"
    return f"({reached}) / n.loans AS ever_{threshold}_share"


VINTAGE_DELINQUENCY_SQL = f"""
WITH {snapshots_cte()},
l AS (SELECT loan_id, CAST(date_trunc('month', disbursement_date) AS DATE) AS cohort_month FROM loans),
s AS (
  SELECT l.*, c.dpd, CAST(datediff('month', l.cohort_month, c.as_of_date) AS INTEGER) AS age
  FROM conformed c JOIN l ON l.loan_id = c.loan_id WHERE datediff('month', l.cohort_month, c.as_of_date) >= 0
),
n AS (SELECT cohort_month, count(*) AS loans FROM l GROUP BY 1),
g AS (SELECT DISTINCT cohort_month, age FROM s)
SELECT g.cohort_month, g.age AS months_on_book, n.loans, {_ever_sql(30)}, {_ever_sql(60)}, {_ever_sql(90)}
FROM g JOIN n ON n.cohort_month = g.cohort_month
"""
