"""Portfolio jobs over the live book: health per branch, ageing, slices, repayment, quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import portfolio as pf
from loanbook.operators.loan_features import instalments_by_loan
from loanbook.plans.sqltext import PRODUCTS, bucket_sql, canon_sql, is_sql
from loanbook.sources.book import Book, midnight

REPORT_DATE = dt.date(2024, 1, 31)
_AS_OF = f"DATE '{REPORT_DATE.isoformat()}'"
_LIVE = is_sql("loan_status", "Active")
_PRODUCT = canon_sql("product_type", PRODUCTS)


def portfolio_health(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per branch of the live book: loans, delinquent loans, clean percentage, NPA
    loans, total and delinquent outstanding balance."""
    return pf.portfolio_health(pf.live_loans(Book(spark, book_dir).loans), by=["branch_id"])


PORTFOLIO_HEALTH_SQL = f"""
SELECT branch_id, count(*) AS loans,
       count(*) FILTER (WHERE current_dpd > 0) AS delinquent_loans,
       100.0 * count(*) FILTER (WHERE current_dpd = 0) / nullif(count(current_dpd), 0) AS clean_pct,
       count(*) FILTER (WHERE current_dpd >= 90) AS npa_loans,
       CAST(sum(outstanding_principal) AS DECIMAL(28,2)) AS total_balance,
       CAST(coalesce(sum(outstanding_principal) FILTER (WHERE current_dpd > 0), 0) AS DECIMAL(28,2)) AS delinquent_balance
FROM loans WHERE {_LIVE}
GROUP BY branch_id
"""


def dpd_aging(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per product of the live book: count, balance and share of each reported DPD bucket."""
    return pf.dpd_aging(pf.live_loans(Book(spark, book_dir).loans), by=["product_type"])


DPD_AGING_SQL = f"""
WITH a AS (
  SELECT {_PRODUCT} AS product_type, {bucket_sql('current_dpd')} AS dpd_bucket, count(*) AS loans,
         CAST(sum(outstanding_principal) AS DECIMAL(28,2)) AS balance
  FROM loans WHERE {_LIVE} GROUP BY 1, 2
)
SELECT product_type, dpd_bucket, loans, balance,
       loans / sum(loans) OVER (PARTITION BY product_type) AS loan_share,
       CAST(balance AS DOUBLE) / nullif(CAST(sum(balance) OVER (PARTITION BY product_type) AS DOUBLE), 0) AS balance_share
FROM a
"""


def portfolio_slices(spark: SparkSession, book_dir: str) -> DataFrame:
    """Health measures for every combination of product, branch region and branch
    type, with all subtotals and the grand total (grouping_id 7)."""
    book = Book(spark, book_dir)
    # Branches are a fixed-size dimension; the planner broadcasts it by size.
    branches = book.branches.select("branch_id", "region", "branch_type")
    enriched = pf.live_loans(book.loans).join(branches, "branch_id", "left")
    out = pf.portfolio_slices(enriched, ["product_type", "region", "branch_type"])
    return out.select(
        "product_type", "region", "branch_type", "grouping_id", "loans", "delinquent_loans", "npa_loans", "total_balance"
    )


PORTFOLIO_SLICES_SQL = f"""
WITH e AS (
  SELECT {canon_sql('l.product_type', PRODUCTS)} AS product_type, b.region, b.branch_type, l.current_dpd, l.outstanding_principal
  FROM loans l LEFT JOIN (SELECT DISTINCT branch_id, region, branch_type FROM branches) b ON b.branch_id = l.branch_id
  WHERE {is_sql('l.loan_status', 'Active')}
)
SELECT product_type, region, branch_type, CAST(GROUPING(product_type, region, branch_type) AS INTEGER) AS grouping_id,
       count(*) AS loans, count(*) FILTER (WHERE current_dpd > 0) AS delinquent_loans,
       count(*) FILTER (WHERE current_dpd >= 90) AS npa_loans,
       CAST(sum(outstanding_principal) AS DECIMAL(28,2)) AS total_balance
FROM e GROUP BY CUBE (product_type, region, branch_type)
"""


def agent_portfolio_slices(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Health measures for every combination of product, branch region and the agents who
    contacted a loan, with all subtotals, in which each loan counts once."""
    book = Book(spark, book_dir)
    enriched = pf.live_loans(book.loans).join(book.branches.select("branch_id", "region"), "branch_id", "left")
    worked = book.raw("contacts").where(F.col("contact_ts") < midnight(as_of + dt.timedelta(days=1))).select("loan_id", "agent_id")
    out = pf.agent_slices(enriched, worked, ["product_type", "region"])
    return out.select("product_type", "region", "agent_id", "grouping_id", "loans", "delinquent_loans", "npa_loans", "total_balance")


AGENT_PORTFOLIO_SLICES_SQL = f"""
WITH e AS (
  SELECT l.loan_id, {canon_sql('l.product_type', PRODUCTS)} AS product_type, b.region, w.agent_id, l.current_dpd, l.outstanding_principal
  FROM loans l LEFT JOIN (SELECT DISTINCT branch_id, region FROM branches) b ON b.branch_id = l.branch_id
  LEFT JOIN (SELECT DISTINCT loan_id, agent_id FROM contacts WHERE agent_id IS NOT NULL AND CAST(contact_ts AS DATE) <= DATE '{REPORT_DATE}') w ON w.loan_id = l.loan_id
  WHERE {is_sql('l.loan_status', 'Active')}
),
g AS (
  SELECT product_type, region, agent_id, CAST(GROUPING(product_type, region, agent_id) AS INTEGER) AS grouping_id,
         list_distinct(list({{'id': loan_id, 'dpd': current_dpd, 'owed': outstanding_principal}})) AS held
  FROM e GROUP BY CUBE (product_type, region, agent_id)
)
SELECT product_type, region, agent_id, grouping_id, len(held) AS loans, len(list_filter(held, lambda x: x.dpd > 0)) AS delinquent_loans,
       len(list_filter(held, lambda x: x.dpd >= 90)) AS npa_loans, CAST(list_sum(list_transform(held, lambda x: x.owed)) AS DECIMAL(28,2)) AS total_balance
FROM g
"""


def borrower_exposure(spark: SparkSession, book_dir: str) -> DataFrame:
    """Exposure of each borrower over all live loans, with the segment of known customers."""
    book = Book(spark, book_dir)
    out = pf.borrower_exposure(pf.live_loans(book.loans)).join(book.customers.select("customer_id", "customer_segment"), "customer_id", "left")
    return out.select(
        "customer_id", "customer_segment", "loans", "delinquent_loans", "worst_dpd", "total_balance", "delinquent_balance", "endangered_balance"
    )


BORROWER_EXPOSURE_SQL = f"""
WITH s AS (
  SELECT customer_id, count(*) AS loans, count(*) FILTER (WHERE current_dpd > 0) AS delinquent_loans, max(current_dpd) AS worst_dpd,
         CAST(sum(outstanding_principal) AS DECIMAL(28,2)) AS total_balance,
         CAST(coalesce(sum(outstanding_principal) FILTER (WHERE current_dpd > 0), 0) AS DECIMAL(28,2)) AS delinquent_balance
  FROM loans WHERE {is_sql('loan_status', 'Active')} GROUP BY 1
)
SELECT s.customer_id, {canon_sql('c.customer_segment', ('Prime', 'Near-Prime', 'Sub-Prime'))} AS customer_segment, loans, delinquent_loans, worst_dpd,
       total_balance, delinquent_balance,
       CAST(CASE WHEN delinquent_loans > 0 THEN total_balance - delinquent_balance ELSE 0 END AS DECIMAL(28,2)) AS endangered_balance
FROM s LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM customers) c ON c.customer_id IS NOT DISTINCT FROM s.customer_id
"""


def repayment_behaviour(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per product: shares of instalments due by as_of paid on time, late, partly or
    not at all, mean delay and paid-to-due ratio."""
    book = Book(spark, book_dir)
    return pf.repayment_behaviour(instalments_by_loan(book.raw("instalments").where(F.col("due_date") <= F.lit(as_of))), book.loans, as_of, by=["product_type"])


REPAYMENT_BEHAVIOUR_SQL = f"""
WITH i AS (
  SELECT i.*, {canon_sql('l.product_type', PRODUCTS)} AS product_type,
         coalesce(i.payment_date <= {_AS_OF}, false) AS paid_by,
         coalesce(i.payment_date <= {_AS_OF}, false) AND coalesce(i.amount_paid >= i.amount_due, false) AS full_paid
  FROM (SELECT DISTINCT * FROM instalments) i LEFT JOIN loans l ON l.loan_id = i.loan_id
  WHERE i.due_date <= {_AS_OF}
)
SELECT product_type, count(*) AS due,
       count(*) FILTER (WHERE full_paid AND payment_date <= due_date) / count(*) AS on_time_share,
       count(*) FILTER (WHERE full_paid AND payment_date > due_date) / count(*) AS late_share,
       count(*) FILTER (WHERE paid_by AND NOT full_paid) / count(*) AS partial_share,
       count(*) FILTER (WHERE NOT paid_by) / count(*) AS unpaid_share,
       avg(date_diff('day', due_date, payment_date)) FILTER (WHERE full_paid) AS mean_delay_days,
       CAST(coalesce(sum(amount_paid) FILTER (WHERE paid_by), 0) AS DOUBLE) / nullif(CAST(sum(amount_due) AS DOUBLE), 0) AS paid_to_due
FROM i GROUP BY product_type
"""


def approx_dpd_quantiles(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per product of the live book: loans and approximate median, 90th and 99th
    percentile of reported DPD."""
    return pf.dpd_quantiles(pf.live_loans(Book(spark, book_dir).loans), by=["product_type"])
