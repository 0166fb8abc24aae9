"""A monthly scorecard of portfolio health and collections for every branch."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.buckets import bucket_rank, dpd_bucket
from loanbook.operators.collections import ratio
from loanbook.session import job_dir
from loanbook.sources.book import Book, midnight

FIRST_MONTH, LAST_MONTH = dt.date(2023, 8, 1), dt.date(2024, 1, 1)


def _month(column: str) -> Column:
    return F.trunc(column, "month").alias("month")


def _health(book: Book, first: dt.date, after: dt.date) -> DataFrame:
    """Counts of loans by DPD, and by bucket against the month before."""
    before = (first - dt.timedelta(days=1)).replace(day=1)
    ts = F.col("snapshot_ts")
    rows = book.raw("snapshots").where((ts >= midnight(before)) & (ts < midnight(after)))
    monthly = rows.groupBy("loan_id", _month("snapshot_ts")).agg(F.max_by("dpd", "snapshot_ts").alias("dpd"))
    in_order = Window.partitionBy("loan_id").orderBy("month")
    rank = bucket_rank(dpd_bucket("dpd"))
    last = F.when(F.lag("month").over(in_order) == F.add_months("month", -1), F.lag(rank).over(in_order))
    known = F.col("dpd").isNotNull()
    return monthly.withColumn("last", last).select(
        "loan_id",
        "month",
        (F.col("dpd") > 0).cast("int").alias("delinquent_loans"),
        (F.col("dpd") <= 0).cast("int").alias("clean"),
        known.cast("int").alias("known"),
        (rank > F.col("last")).cast("int").alias("worse"),
        (known & F.col("last").isNotNull()).cast("int").alias("followed"),
    )


def _contacts(book: Book, during: Column) -> DataFrame:
    """Contacts by loan, agent and day; agent days are told apart after branches are known."""
    connected = F.coalesce(F.col("outcome") == "Connected", F.lit(False))
    columns = {"agent_id": "agent_id", "day": F.to_date("contact_ts"), "connected": connected, "promised": connected & F.coalesce(F.col("result") == "PTP", F.lit(False))}
    return book.facts("contacts", columns, during).groupBy("loan_id", "agent_id", "day").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if("connected").alias("connected"), F.count_if("promised").alias("promised")
    )


def branch_kpi_scorecard(
    spark: SparkSession, book_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH, out_dir: str | None = None
) -> DataFrame:
    """Eight KPIs per month and branch, all combinations, from summed counts. Written as a
    table and returned as read back. Facts belong to the branch of their loan."""
    book = Book(spark, book_dir)
    after = (last + dt.timedelta(days=31)).replace(day=1)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    loans = book.loans.select("loan_id", "branch_id", "outstanding_principal")
    branch_of = loans.select("loan_id", "branch_id")
    grid = branch_of.select("branch_id").distinct().select("branch_id", F.explode(months).alias("month"))

    health = _health(book, first, after).join(branch_of, "loan_id").drop("loan_id")
    ts = F.col("contact_ts")
    days = _contacts(book, (ts >= midnight(first)) & (ts < midnight(after))).join(branch_of, "loan_id").groupBy("branch_id", "agent_id", "day")
    days = days.agg(*[F.sum(name).alias(name) for name in ("contacts", "connected", "promised")])
    by_agent = F.col("agent_id").isNotNull()
    contacts = days.select("branch_id", _month("day"), "contacts", "connected", "promised", F.when(by_agent, F.col("contacts")).alias("agent_contacts"), by_agent.cast("int").alias("agent_days"))

    resolved = (F.col("resolution_date") >= F.lit(first)) & (F.col("resolution_date") < F.lit(after))
    facts = book.facts("resolutions", {"month": _month("resolution_date"), "recovered_amount": "recovered_amount", "tat_days": "tat_days"}, resolved)
    # A loan resolved twice in a month owes its principal once.
    per_loan = facts.groupBy("loan_id", "month").agg(F.sum("recovered_amount").alias("recovered"), F.sum("tat_days").alias("tat_days"), F.count("tat_days").alias("resolutions"))
    resolutions = per_loan.join(loans, "loan_id").withColumn("recovered", F.coalesce("recovered", F.lit(0))).withColumnRenamed("outstanding_principal", "owed").drop("loan_id")

    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [grid, health, contacts, resolutions])
    sums = stacked.groupBy("month", "branch_id").agg(*[F.sum(name).alias(name) for name in stacked.columns if name not in ("month", "branch_id")])
    table = sums.where(F.col("month") >= F.lit(first)).select(
        "month",
        "branch_id",
        F.coalesce("delinquent_loans", F.lit(0)).cast("long").alias("delinquent_loans"),
        ratio(100 * F.col("clean"), "known").alias("clean_pct"),
        ratio(F.coalesce("worse", F.lit(0)), "followed").alias("roll_rate"),
        ratio("connected", "contacts").alias("contact_rate"),
        ratio("promised", "connected").alias("ptp_conversion_rate"),
        ratio("agent_contacts", "agent_days").alias("contacts_per_agent_day"),
        ratio("recovered", "owed").alias("recovery_rate"),
        ratio("tat_days", "resolutions").alias("avg_resolution_days"),
    )
    out_dir = out_dir or job_dir(spark, "branch_kpi_scorecard")
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir)


BRANCH_KPI_SCORECARD_SQL = """
WITH g AS (SELECT branch_id, CAST(m AS DATE) AS month FROM (SELECT DISTINCT branch_id FROM loans), generate_series(DATE '2023-08-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT DISTINCT ON (loan_id, month) loan_id, CAST(date_trunc('month', snapshot_ts) AS DATE) AS month, dpd,
         CASE WHEN dpd <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2 WHEN dpd <= 90 THEN 3 WHEN dpd > 90 THEN 4 END AS bucket
  FROM snapshots ORDER BY loan_id, month, snapshot_ts DESC
),
h AS (
  SELECT l.branch_id, s.month, count(*) FILTER (WHERE s.dpd > 0) AS delinquent, count(*) FILTER (WHERE s.dpd <= 0) AS clean, count(s.dpd) AS known,
         count(*) FILTER (WHERE s.bucket > p.bucket) AS worse, count(*) FILTER (WHERE s.bucket IS NOT NULL AND p.bucket IS NOT NULL) AS followed
  FROM s JOIN loans l USING (loan_id) LEFT JOIN s p ON p.loan_id = s.loan_id AND p.month = s.month - INTERVAL 1 MONTH GROUP BY 1, 2
),
c AS (
  SELECT l.branch_id, CAST(date_trunc('month', c.contact_ts) AS DATE) AS month, count(*) AS contacts,
         count(*) FILTER (WHERE lower(trim(c.outcome)) = 'connected') AS connected,
         count(*) FILTER (WHERE lower(trim(c.outcome)) = 'connected' AND lower(trim(c.result)) = 'ptp') AS promised,
         count(c.agent_id) AS by_agent, count(DISTINCT CASE WHEN c.agent_id IS NOT NULL THEN (c.agent_id, CAST(c.contact_ts AS DATE)) END) AS agent_days
  FROM (SELECT DISTINCT * FROM contacts) c JOIN loans l USING (loan_id) GROUP BY 1, 2
),
r AS (
  SELECT l.branch_id, q.month, sum(q.recovered) AS recovered, sum(l.outstanding_principal) AS owed, sum(q.tat) AS tat, sum(q.n) AS n
  FROM (SELECT loan_id, CAST(date_trunc('month', resolution_date) AS DATE) AS month, sum(coalesce(recovered_amount, 0)) AS recovered, sum(tat_days) AS tat, count(tat_days) AS n
        FROM (SELECT DISTINCT * FROM resolutions) GROUP BY 1, 2) q JOIN loans l USING (loan_id) GROUP BY 1, 2
)
SELECT g.month, g.branch_id, coalesce(h.delinquent, 0) AS delinquent_loans, 100 * h.clean / nullif(h.known, 0) AS clean_pct, h.worse / nullif(h.followed, 0) AS roll_rate,
       c.connected / nullif(c.contacts, 0) AS contact_rate, c.promised / nullif(c.connected, 0) AS ptp_conversion_rate, c.by_agent / nullif(c.agent_days, 0) AS contacts_per_agent_day,
       CAST(r.recovered AS DOUBLE) / nullif(CAST(r.owed AS DOUBLE), 0) AS recovery_rate, r.tat / nullif(r.n, 0) AS avg_resolution_days
FROM g LEFT JOIN h ON h.branch_id IS NOT DISTINCT FROM g.branch_id AND h.month = g.month
       LEFT JOIN c ON c.branch_id IS NOT DISTINCT FROM g.branch_id AND c.month = g.month
       LEFT JOIN r ON r.branch_id IS NOT DISTINCT FROM g.branch_id AND r.month = g.month
"""
