"""Collections jobs: contact and promise KPIs, funnel, recoveries, agents, branches, channels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import collections as col
from loanbook.plans.sqltext import PRODUCTS, canon_sql, is_sql
from loanbook.session import job_dir
from loanbook.sources.book import Book, canonicalise, midnight

REPORT_DATE = dt.date(2024, 1, 31)
ACTIVITY_START = dt.date(2023, 11, 1)
_AS_OF = f"DATE '{REPORT_DATE.isoformat()}'"
_PRODUCT = canon_sql("l.product_type", PRODUCTS)
CHANNELS = ("Call", "SMS", "Visit", "WhatsApp")
RESOLUTION_TYPES = ("Regularised", "Settlement", "Write-off", "Restructured")

_CONTACTS = "(SELECT DISTINCT * FROM contacts)"
_PROMISES = "(SELECT DISTINCT * FROM promises)"
_RESOLUTIONS = "(SELECT DISTINCT * FROM resolutions)"
_CONNECTED = is_sql("c.outcome", "Connected")
_PTP = is_sql("c.result", "PTP")


def _product_of(book: Book) -> DataFrame:
    return book.loans.select("loan_id", "product_type")


def _month(c: str):
    return F.trunc(F.col(c), "month").alias("month")


def contact_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per product and month: attempts, connected, contact rate, right-party contacts and rate."""
    book = Book(spark, book_dir)
    connected = F.coalesce(F.col("outcome") == "Connected", F.lit(False))
    flags = {"month": F.trunc("contact_ts", "month"), "connected": connected, "rpc": connected & F.coalesce("right_party", F.lit(False))}
    per_loan = book.facts("contacts", flags).groupBy("loan_id", "month").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("connected").alias("connected"), F.count_if("rpc").alias("rpc")
    )
    g = per_loan.join(_product_of(book), "loan_id", "left").groupBy("product_type", "month").agg(
        F.sum("attempts").alias("attempts"), F.sum("connected").alias("connected"), F.sum("rpc").alias("rpc")
    )
    return g.select(
        "product_type",
        "month",
        "attempts",
        "connected",
        col.ratio("connected", "attempts").alias("contact_rate"),
        "rpc",
        col.ratio("rpc", "attempts").alias("rpc_rate"),
    )


CONTACT_RATE_SQL = f"""
SELECT {_PRODUCT} AS product_type, CAST(date_trunc('month', c.contact_ts) AS DATE) AS month,
       count(*) AS attempts, count(*) FILTER (WHERE {_CONNECTED}) AS connected,
       count(*) FILTER (WHERE {_CONNECTED}) / count(*) AS contact_rate,
       count(*) FILTER (WHERE {_CONNECTED} AND coalesce(c.right_party, false)) AS rpc,
       count(*) FILTER (WHERE {_CONNECTED} AND coalesce(c.right_party, false)) / count(*) AS rpc_rate
FROM {_CONTACTS} c LEFT JOIN loans l ON l.loan_id = c.loan_id
GROUP BY 1, 2
"""


def ptp_conversion_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per agent and month: connected contacts, those ending in a promise, and the share."""
    c = Book(spark, book_dir).contacts.where(F.col("agent_id").isNotNull()).withColumn(
        "month", F.trunc("contact_date", "month")
    )
    return col.ptp_conversion(c, ["agent_id", "month"])


PTP_CONVERSION_RATE_SQL = f"""
SELECT c.agent_id, CAST(date_trunc('month', c.contact_ts) AS DATE) AS month,
       count(*) FILTER (WHERE {_CONNECTED}) AS connected,
       count(*) FILTER (WHERE {_CONNECTED} AND {_PTP}) AS promised,
       count(*) FILTER (WHERE {_CONNECTED} AND {_PTP}) / count(*) FILTER (WHERE {_CONNECTED}) AS conversion_rate
FROM {_CONTACTS} c WHERE c.agent_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE {_CONNECTED}) > 0
"""


def ptp_success_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per product and month of promised date: promises, kept, broken and success rate."""
    book = Book(spark, book_dir)
    p = book.promises.select("loan_id", _month("promised_date"), "ptp_status")
    per_loan = p.groupBy("loan_id", "month").agg(
        F.count(F.lit(1)).alias("promises"),
        F.count_if(F.col("ptp_status") == "Kept").alias("kept"),
        F.count_if(F.col("ptp_status") == "Broken").alias("broken"),
    )
    g = per_loan.join(_product_of(book), "loan_id", "left").groupBy("product_type", "month").agg(
        F.sum("promises").alias("promises"), F.sum("kept").alias("kept"), F.sum("broken").alias("broken")
    )
    return g.withColumn("success_rate", col.ratio(F.col("kept"), F.col("kept") + F.col("broken")))


PTP_SUCCESS_RATE_SQL = f"""
SELECT {_PRODUCT} AS product_type, CAST(date_trunc('month', p.promised_date) AS DATE) AS month,
       count(*) AS promises,
       count(*) FILTER (WHERE {is_sql('p.ptp_status', 'Kept')}) AS kept,
       count(*) FILTER (WHERE {is_sql('p.ptp_status', 'Broken')}) AS broken,
       count(*) FILTER (WHERE {is_sql('p.ptp_status', 'Kept')})
         / nullif(count(*) FILTER (WHERE {is_sql('p.ptp_status', 'Kept')} OR {is_sql('p.ptp_status', 'Broken')}), 0) AS success_rate
FROM {_PROMISES} p LEFT JOIN loans l ON l.loan_id = p.loan_id
GROUP BY 1, 2
"""


def collections_funnel(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per product: loans attempted, connected, promising on a connected contact and
    keeping such a promise, with step conversion rates."""
    book = Book(spark, book_dir)
    # The flags ignore repeats, so contacts need no de-duplication.
    contacts = canonicalise(book.raw("contacts"), "contacts").withColumn("contact_date", F.to_date("contact_ts"))
    flags = col.funnel_flags(contacts, book.promises).join(_product_of(book), "loan_id", "left")
    return col.funnel(flags, ["product_type"])


_KEPT_KEYS_SQL = f"""kept_keys AS (
  SELECT DISTINCT loan_id, agent_id, created_date FROM promises
  WHERE agent_id IS NOT NULL AND {is_sql('ptp_status', 'Kept')}
)"""

COLLECTIONS_FUNNEL_SQL = f"""
WITH {_KEPT_KEYS_SQL},
c AS (
  SELECT c.*, {_CONNECTED} AS conn, {_CONNECTED} AND {_PTP} AS prom,
         {_CONNECTED} AND {_PTP} AND k.loan_id IS NOT NULL AS kept
  FROM {_CONTACTS} c LEFT JOIN kept_keys k
    ON k.loan_id = c.loan_id AND k.agent_id = c.agent_id AND k.created_date = CAST(c.contact_ts AS DATE)
),
f AS (SELECT loan_id, bool_or(conn) AS conn, bool_or(prom) AS prom, bool_or(kept) AS kept FROM c GROUP BY loan_id)
SELECT {_PRODUCT} AS product_type, count(*) AS attempted,
       count(*) FILTER (WHERE conn) AS connected, count(*) FILTER (WHERE prom) AS promised,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE conn) / count(*) AS connect_rate,
       count(*) FILTER (WHERE prom) / nullif(count(*) FILTER (WHERE conn), 0) AS promise_rate,
       count(*) FILTER (WHERE kept) / nullif(count(*) FILTER (WHERE prom), 0) AS keep_rate
FROM f LEFT JOIN loans l ON l.loan_id = f.loan_id
GROUP BY 1
"""


def recovery_rate(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per resolution type: resolutions, resolved loans, recovered amount and its
    ratio to the outstanding principal of the resolved loans."""
    book = Book(spark, book_dir)
    columns = {c: c for c in ("resolution_type", "recovered_amount")}
    res = book.facts("resolutions", columns, F.col("resolution_date") <= F.lit(as_of))
    out = col.recovery(res, book.loans, ["resolution_type"])
    return out.select("resolution_type", "resolutions", "resolved_loans", "recovered", "outstanding", "recovery_rate")


RECOVERY_RATE_SQL = f"""
WITH r AS (
  SELECT {canon_sql('resolution_type', RESOLUTION_TYPES)} AS resolution_type, loan_id, recovered_amount
  FROM {_RESOLUTIONS} WHERE resolution_date <= {_AS_OF}
),
per_loan AS (SELECT resolution_type, loan_id, count(*) AS n, sum(recovered_amount) AS rec FROM r GROUP BY 1, 2)
SELECT resolution_type, sum(n) AS resolutions, count(*) AS resolved_loans,
       CAST(coalesce(sum(rec), 0) AS DECIMAL(28,2)) AS recovered,
       CAST(coalesce(sum(l.outstanding_principal), 0) AS DECIMAL(28,2)) AS outstanding,
       CAST(coalesce(sum(rec), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(l.outstanding_principal), 0) AS DOUBLE), 0) AS recovery_rate
FROM per_loan p LEFT JOIN loans l ON l.loan_id = p.loan_id
GROUP BY 1
"""


def avg_resolution_days(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per month and resolution type: resolutions, mean and longest turnaround in days."""
    columns = {"month": F.trunc("resolution_date", "month"), "resolution_type": "resolution_type", "tat_days": "tat_days"}
    res = Book(spark, book_dir).facts("resolutions", columns, F.col("resolution_date") <= F.lit(as_of))
    return col.resolution_days(res, ["month", "resolution_type"])


AVG_RESOLUTION_DAYS_SQL = f"""
SELECT CAST(date_trunc('month', resolution_date) AS DATE) AS month,
       {canon_sql('resolution_type', RESOLUTION_TYPES)} AS resolution_type,
       count(*) AS resolutions, avg(tat_days) AS avg_tat_days, max(tat_days) AS max_tat_days
FROM {_RESOLUTIONS} WHERE resolution_date <= {_AS_OF}
GROUP BY 1, 2
"""


def agent_productivity(
    spark: SparkSession, book_dir: str, start: dt.date = ACTIVITY_START, end: dt.date = REPORT_DATE
) -> DataFrame:
    """Per agent, idle ones included: attempts, distinct accounts, active days,
    attempts per active day and promises taken between start and end."""
    book = Book(spark, book_dir)
    during = (F.col("contact_ts") >= midnight(start)) & (F.col("contact_ts") < midnight(end + dt.timedelta(days=1)))
    c = book.facts("contacts", {"agent_id": "agent_id", "contact_date": F.to_date("contact_ts")}, during)
    p = book.facts("promises", {"agent_id": "agent_id"}, F.col("created_date").between(F.lit(start), F.lit(end)))
    return col.agent_productivity(book.agents, c, p)


AGENT_PRODUCTIVITY_SQL = f"""
WITH a AS (SELECT DISTINCT agent_id, {canon_sql('agent_status', ('Active', 'Inactive'))} AS agent_status FROM agents),
c AS (
  SELECT agent_id, count(*) AS attempts, count(DISTINCT loan_id) AS distinct_accounts,
         count(DISTINCT CAST(contact_ts AS DATE)) AS active_days
  FROM {_CONTACTS} WHERE CAST(contact_ts AS DATE) BETWEEN DATE '{ACTIVITY_START}' AND {_AS_OF} GROUP BY 1
),
p AS (
  SELECT agent_id, count(*) AS promises FROM {_PROMISES}
  WHERE created_date BETWEEN DATE '{ACTIVITY_START}' AND {_AS_OF} GROUP BY 1
)
SELECT a.agent_id, a.agent_status, coalesce(c.attempts, 0) AS attempts,
       coalesce(c.distinct_accounts, 0) AS distinct_accounts, coalesce(c.active_days, 0) AS active_days,
       c.attempts / nullif(c.active_days, 0) AS attempts_per_active_day, coalesce(p.promises, 0) AS promises
FROM a LEFT JOIN c ON c.agent_id = a.agent_id LEFT JOIN p ON p.agent_id = a.agent_id
"""


def branch_performance(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Collection KPIs per agent's branch, recomputed from counts."""
    book = Book(spark, book_dir)
    contacts = book.facts("contacts", {"agent_id": "agent_id", "outcome": "outcome"})
    promises = book.facts("promises", {c: c for c in ("agent_id", "promised_date", "ptp_status")})
    return col.branch_performance(book.agents, contacts, promises, as_of)


BRANCH_PERFORMANCE_SQL = f"""
WITH a AS (SELECT DISTINCT agent_id, branch_id FROM agents),
c AS (
  SELECT a.branch_id, c.agent_id, count(*) AS attempts, count(*) FILTER (WHERE {_CONNECTED}) AS connected
  FROM {_CONTACTS} c LEFT JOIN a ON a.agent_id = c.agent_id GROUP BY 1, 2
),
p AS (
  SELECT a.branch_id,
         count(*) FILTER (WHERE p.promised_date <= {_AS_OF} AND ({is_sql('p.ptp_status', 'Kept')} OR {is_sql('p.ptp_status', 'Broken')})) AS promises_due,
         count(*) FILTER (WHERE p.promised_date <= {_AS_OF} AND {is_sql('p.ptp_status', 'Kept')}) AS kept
  FROM {_PROMISES} p LEFT JOIN a ON a.agent_id = p.agent_id GROUP BY 1
),
cb AS (SELECT branch_id, count(agent_id) AS agents, sum(attempts) AS attempts, sum(connected) AS connected FROM c GROUP BY 1),
k AS (SELECT branch_id FROM cb UNION SELECT branch_id FROM p)
SELECT k.branch_id, coalesce(cb.agents, 0) AS agents, coalesce(cb.attempts, 0) AS attempts,
       coalesce(cb.connected, 0) AS connected, cb.connected / nullif(cb.attempts, 0) AS contact_rate,
       coalesce(p.promises_due, 0) AS promises_due, coalesce(p.kept, 0) AS kept,
       p.kept / nullif(p.promises_due, 0) AS ptp_success_rate
FROM k LEFT JOIN cb ON cb.branch_id IS NOT DISTINCT FROM k.branch_id
       LEFT JOIN p ON p.branch_id IS NOT DISTINCT FROM k.branch_id
"""


def channel_effectiveness(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per contact channel at attempt grain: connect, promise and kept rates."""
    book = Book(spark, book_dir)
    contacts = book.facts("contacts", {"contact_date": F.to_date("contact_ts")} | {c: c for c in ("agent_id", "channel", "outcome", "result")})
    return col.channel_effectiveness(contacts, canonicalise(book.raw("promises"), "promises"))


CHANNEL_EFFECTIVENESS_SQL = f"""
WITH {_KEPT_KEYS_SQL},
c AS (
  SELECT {canon_sql('c.channel', CHANNELS)} AS channel, {_CONNECTED} AS conn, {_PTP} AS ptp,
         {_PTP} AND k.loan_id IS NOT NULL AS kept
  FROM {_CONTACTS} c LEFT JOIN kept_keys k
    ON k.loan_id = c.loan_id AND k.agent_id = c.agent_id AND k.created_date = CAST(c.contact_ts AS DATE)
)
SELECT channel, count(*) AS attempts, count(*) FILTER (WHERE conn) AS connected,
       count(*) FILTER (WHERE ptp) AS ptp, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE conn) / count(*) AS connect_rate,
       count(*) FILTER (WHERE ptp) / count(*) AS ptp_rate,
       count(*) FILTER (WHERE kept) / nullif(count(*) FILTER (WHERE ptp), 0) AS kept_rate
FROM c GROUP BY 1
"""


def agent_interaction_count(spark: SparkSession, book_dir: str) -> DataFrame:
    """Contact rows per agent, reported as accounts handled (interactions, not
    distinct loans); idle agents are absent."""
    c = Book(spark, book_dir).contacts.where(F.col("agent_id").isNotNull())
    return c.groupBy("agent_id").agg(F.count(F.lit(1)).alias("total_accounts_handled"))


AGENT_INTERACTION_COUNT_SQL = """
SELECT agent_id, count(DISTINCT contact_id) AS total_accounts_handled
FROM contacts WHERE agent_id IS NOT NULL GROUP BY 1
"""


def approx_distinct_accounts(spark: SparkSession, book_dir: str) -> DataFrame:
    """Approximate distinct loans each agent contacted per month (HLL sketches)."""
    c = Book(spark, book_dir).raw("contacts").where(F.col("agent_id").isNotNull())
    c = c.withColumn("month", F.trunc(F.to_date("contact_ts"), "month"))
    return col.approx_distinct(c, ["agent_id", "month"], "loan_id").withColumnRenamed("approx", "approx_accounts")


def agent_kpi_summary(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Per agent and month: contacts, distinct loans, contact rate, promise success
    rate, recoveries, recovery rate and mean resolution days. Written as a table
    partitioned by month and returned as read back."""
    book = Book(spark, book_dir)
    resolved = book.facts("resolutions", {c: c for c in ("resolution_date", "recovered_amount", "tat_days")}, F.col("resolution_date") <= F.lit(as_of))
    attributed = col.attribute_resolutions(resolved, book.raw("contacts"))
    contacted = F.col("agent_id").isNotNull() & (F.col("contact_ts") < midnight(as_of + dt.timedelta(days=1)))
    contacts = book.facts("contacts", {"agent_id": "agent_id", "contact_date": F.to_date("contact_ts"), "outcome": "outcome"}, contacted)
    due = F.col("agent_id").isNotNull() & (F.col("promised_date") <= F.lit(as_of))
    promises = book.facts("promises", {c: c for c in ("agent_id", "promised_date", "ptp_status")}, due)
    kpis = col.agent_kpis(contacts, promises, attributed, book.loans, as_of)
    out_dir = out_dir or job_dir(spark, "agent_kpi_summary")
    kpis.write.mode("overwrite").partitionBy("month").parquet(out_dir)
    back = spark.read.schema(kpis.schema).parquet(out_dir)
    return back.select(*kpis.columns)


AGENT_KPI_SUMMARY_SQL = f"""
WITH c AS (SELECT *, CAST(contact_ts AS DATE) AS cdate FROM {_CONTACTS}),
p AS (SELECT * FROM {_PROMISES} WHERE agent_id IS NOT NULL AND promised_date <= {_AS_OF}),
r AS (SELECT * FROM {_RESOLUTIONS} WHERE resolution_date <= {_AS_OF}),
ra AS (
  SELECT r.*, (SELECT c.agent_id FROM c WHERE c.loan_id = r.loan_id AND c.agent_id IS NOT NULL AND c.cdate <= r.resolution_date
               ORDER BY c.contact_ts DESC, c.contact_id DESC LIMIT 1) AS agent_id
  FROM r
),
cm AS (
  SELECT agent_id, CAST(date_trunc('month', cdate) AS DATE) AS month, count(*) AS contacts,
         count(DISTINCT loan_id) AS distinct_accounts, count(*) FILTER (WHERE {is_sql('outcome', 'Connected')}) AS connected
  FROM c WHERE agent_id IS NOT NULL AND cdate <= {_AS_OF} GROUP BY 1, 2
),
pm AS (
  SELECT agent_id, CAST(date_trunc('month', promised_date) AS DATE) AS month,
         count(*) FILTER (WHERE {is_sql('ptp_status', 'Kept')}) AS kept,
         count(*) FILTER (WHERE {is_sql('ptp_status', 'Kept')} OR {is_sql('ptp_status', 'Broken')}) AS decided
  FROM p GROUP BY 1, 2
),
rm AS (
  SELECT ra.agent_id, CAST(date_trunc('month', ra.resolution_date) AS DATE) AS month, count(*) AS resolutions,
         sum(ra.recovered_amount) AS recovered, sum(l.outstanding_principal) AS owed, sum(ra.tat_days) AS tat_sum
  FROM ra LEFT JOIN loans l ON l.loan_id = ra.loan_id WHERE ra.agent_id IS NOT NULL GROUP BY 1, 2
),
k AS (SELECT agent_id, month FROM cm UNION SELECT agent_id, month FROM pm UNION SELECT agent_id, month FROM rm)
SELECT k.agent_id, k.month, coalesce(cm.contacts, 0) AS total_accounts_handled,
       coalesce(cm.distinct_accounts, 0) AS distinct_accounts,
       cm.connected / nullif(cm.contacts, 0) AS contact_rate,
       pm.kept / nullif(pm.decided, 0) AS ptp_success_rate,
       CAST(coalesce(rm.recovered, 0) AS DECIMAL(28,2)) AS recovery_amount,
       CAST(coalesce(rm.recovered, 0) AS DOUBLE) / nullif(CAST(rm.owed AS DOUBLE), 0) AS recovery_rate,
       rm.tat_sum / nullif(rm.resolutions, 0) AS avg_resolution_days
FROM k LEFT JOIN cm ON cm.agent_id = k.agent_id AND cm.month = k.month
       LEFT JOIN pm ON pm.agent_id = k.agent_id AND pm.month = k.month
       LEFT JOIN rm ON rm.agent_id = k.agent_id AND rm.month = k.month
"""


def star_enrich(spark: SparkSession, book_dir: str) -> DataFrame:
    """Every contact row, repeats included, with loan, customer, agent and branch
    attributes; missing matches give nulls and never drop a row.

    The customer segment is joined to loans first (both at loan grain), then
    contacts join the enriched loans on loan_id. Agents with their branch
    region form one small dimension joined on agent_id; the planner
    broadcasts it by size and adaptive execution splits the dialer's skewed
    partition when it cannot.
    """
    book = Book(spark, book_dir)
    customers = book.customers.select("customer_id", "customer_segment")
    loans = book.loans.select("loan_id", "product_type", "branch_id", "customer_id").join(
        customers, "customer_id", "left"
    )
    regions = book.branches.select(F.col("branch_id").alias("agent_branch_id"), F.col("region").alias("agent_region"))
    agents = book.agents.select(
        "agent_id", F.col("role").alias("agent_role"), F.col("branch_id").alias("agent_branch_id")
    ).join(regions, "agent_branch_id", "left")
    contacts = book.raw("contacts").select("contact_id", "loan_id", "agent_id", F.to_date("contact_ts").alias("contact_date"))
    out = contacts.join(loans, "loan_id", "left").join(agents, "agent_id", "left")
    return out.select(
        "contact_id",
        "loan_id",
        "agent_id",
        "contact_date",
        "product_type",
        "branch_id",
        "customer_segment",
        "agent_role",
        "agent_branch_id",
        "agent_region",
    )


STAR_ENRICH_SQL = f"""
WITH a AS (SELECT DISTINCT agent_id, {canon_sql('role', ('Telecaller', 'Field', 'Field Officer', 'Dialer'))} AS agent_role, branch_id FROM agents),
cu AS (SELECT DISTINCT customer_id, customer_segment FROM customers)
SELECT c.contact_id, c.loan_id, c.agent_id, CAST(c.contact_ts AS DATE) AS contact_date,
       {_PRODUCT} AS product_type, l.branch_id, cu.customer_segment,
       a.agent_role, a.branch_id AS agent_branch_id, b.region AS agent_region
FROM contacts c
LEFT JOIN loans l ON l.loan_id = c.loan_id
LEFT JOIN cu ON cu.customer_id = l.customer_id
LEFT JOIN a ON a.agent_id = c.agent_id
LEFT JOIN branches b ON b.branch_id = a.branch_id
"""
