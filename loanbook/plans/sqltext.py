"""Shared fragments of the reference SQL texts (DuckDB dialect over raw tables)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable


def bucket_sql(expr: str) -> str:
    """Five-way DPD bucket of a SQL expression."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} <= 0 THEN '0' WHEN {expr} <= 30 THEN '1-30' "
        f"WHEN {expr} <= 60 THEN '31-60' WHEN {expr} <= 90 THEN '61-90' ELSE '90+' END"
    )


def canon_sql(expr: str, domain: Iterable[str]) -> str:
    """Canonical spelling of a category, trimmed value when outside the domain."""
    arms = " ".join(f"WHEN lower(trim({expr})) = '{v.lower()}' THEN '{v}'" for v in domain)
    return f"CASE {arms} ELSE trim({expr}) END"


def is_sql(expr: str, value: str) -> str:
    """Null-safe, trimmed, case-insensitive category test."""
    return f"coalesce(lower(trim({expr})) = '{value.lower()}', false)"


def dates_sql(dates: Iterable[dt.date]) -> str:
    return ", ".join(f"(DATE '{d.isoformat()}')" for d in dates)


def settled_sql(alias: str, day: str) -> str:
    """An instalment row is settled at `day`: paid by then in full."""
    return (
        f"({alias}.payment_date IS NOT NULL AND {alias}.payment_date <= {day} "
        f"AND {alias}.amount_paid IS NOT NULL AND {alias}.amount_paid >= {alias}.amount_due)"
    )


PRODUCTS = ("Gold Loan", "MSME Loan", "Personal Loan", "LAP")
LOAN_STATUSES = ("Active", "Closed", "Write-off")


def snapshots_cte() -> str:
    """Snapshots conformed to the latest row per loan and calendar date."""
    return """conformed AS (
  SELECT loan_id, as_of_date, dpd, trim(dpd_bucket) AS reported_bucket, outstanding_amount, snapshot_ts
  FROM (
    SELECT *, CAST(snapshot_ts AS DATE) AS as_of_date,
           row_number() OVER (PARTITION BY loan_id, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) AS rn
    FROM snapshots
  ) WHERE rn = 1
)"""


def monthly_pairs_cte() -> str:
    """Pairs of one loan's non-null-dpd rows in consecutive calendar months."""
    return f"""monthly AS (
  SELECT * FROM (
    SELECT *, date_trunc('month', as_of_date) AS month,
           row_number() OVER (PARTITION BY loan_id, date_trunc('month', as_of_date) ORDER BY as_of_date DESC) AS mrn
    FROM conformed
  ) WHERE mrn = 1
),
pairs AS (
  SELECT f.loan_id, f.as_of_date AS from_date, t.as_of_date AS to_date,
         {bucket_sql('f.dpd')} AS from_bucket, {bucket_sql('t.dpd')} AS to_bucket,
         f.dpd AS from_dpd, t.dpd AS to_dpd, f.outstanding_amount AS from_outstanding
  FROM monthly f JOIN monthly t
    ON f.loan_id = t.loan_id AND t.month = f.month + INTERVAL 1 MONTH
  WHERE f.dpd IS NOT NULL AND t.dpd IS NOT NULL
)"""
