"""Jobs on money received: paid promises, recovery over time, payments by contact, KPI slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.collections import latest_contacts, ratio
from loanbook.operators.promises import credit_payments, window_levels
from loanbook.operators.receipts import MONEY, paid_rates, payments_by_contact, recovery_trend
from loanbook.plans.collections import midnight
from loanbook.plans.promises import PROMISE_PAYMENT_MATCH_SQL
from loanbook.plans.sqltext import PRODUCTS, canon_sql, is_sql
from loanbook.sources.book import Book, canonicalise

REPORT_DATE = dt.date(2024, 1, 31)
CREDITED_FROM = dt.date(2023, 11, 16)
CREDIT_DAYS = 15
CHANNELS = ("Call", "SMS", "Visit", "WhatsApp")
_AS_OF = f"DATE '{REPORT_DATE}'"
_PRODUCT = canon_sql("l.product_type", PRODUCTS)


def ptp_paid_rate(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Promise success by money received, per product and month, beside the reported rate."""
    book = Book(spark, book_dir)
    promises = book.facts("promises", {c: c for c in ("created_date", "promised_date", "promised_amount", "ptp_status")})
    paid = (F.col("payment_date") <= F.lit(as_of)) & (F.col("amount_paid") > 0)
    payments = book.facts("instalments", {"payment_date": "payment_date", "amount_paid": "amount_paid"}, paid)
    judged = credit_payments(promises, payments, as_of, levels=window_levels(book.raw("promises")))
    judged = judged.withColumn("month", F.trunc("promised_date", "month")).join(book.loans.select("loan_id", "product_type"), "loan_id", "left")
    return paid_rates(judged, ["product_type", "month"])


PTP_PAID_RATE_SQL = f"""
WITH m AS ({PROMISE_PAYMENT_MATCH_SQL})
SELECT {_PRODUCT} AS product_type, CAST(date_trunc('month', promised_date) AS DATE) AS month, count(*) AS promises,
       count(*) FILTER (WHERE matched_status = 'Kept') AS paid, count(*) FILTER (WHERE matched_status = 'Broken') AS unpaid,
       count(*) FILTER (WHERE matched_status = 'Open') AS open,
       count(*) FILTER (WHERE matched_status = 'Kept') / nullif(count(*) FILTER (WHERE matched_status <> 'Open'), 0) AS paid_rate,
       count(*) FILTER (WHERE matched_status <> 'Open' AND reported_status = 'Kept')
         / nullif(count(*) FILTER (WHERE matched_status <> 'Open' AND reported_status IN ('Kept', 'Broken')), 0) AS reported_rate,
       CAST(sum(credited_amount) AS DECIMAL(28,2)) AS received
FROM m LEFT JOIN loans l ON l.loan_id = m.loan_id GROUP BY 1, 2
"""


def recovery_rate_trend(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Recovery rate per product, month by month and to date."""
    book = Book(spark, book_dir)
    resolved = book.facts("resolutions", {"resolution_date": "resolution_date", "recovered_amount": "recovered_amount"}, F.col("resolution_date") <= F.lit(as_of))
    return recovery_trend(resolved, book.loans, "product_type", as_of.replace(day=1))


RECOVERY_RATE_TREND_SQL = f"""
WITH r AS (
  SELECT {_PRODUCT} AS product_type, CAST(date_trunc('month', r.resolution_date) AS DATE) AS month, r.loan_id, r.recovered_amount, l.outstanding_principal
  FROM (SELECT DISTINCT * FROM resolutions) r LEFT JOIN loans l ON l.loan_id = r.loan_id WHERE r.resolution_date <= {_AS_OF}
),
g AS (
  SELECT product_type, CAST(unnest(generate_series(min(month), date_trunc('month', {_AS_OF}), INTERVAL 1 MONTH)) AS DATE) AS month FROM r GROUP BY 1
),
o AS (
  SELECT g.product_type, g.month,
    (SELECT coalesce(sum(recovered_amount), 0) FROM r WHERE r.product_type IS NOT DISTINCT FROM g.product_type AND r.month = g.month) AS recovered,
    (SELECT coalesce(sum(p), 0) FROM (SELECT DISTINCT loan_id, outstanding_principal AS p FROM r WHERE r.product_type IS NOT DISTINCT FROM g.product_type AND r.month = g.month)) AS outstanding,
    (SELECT coalesce(sum(recovered_amount), 0) FROM r WHERE r.product_type IS NOT DISTINCT FROM g.product_type AND r.month <= g.month) AS recovered_to_date,
    (SELECT coalesce(sum(p), 0) FROM (SELECT DISTINCT loan_id, outstanding_principal AS p FROM r WHERE r.product_type IS NOT DISTINCT FROM g.product_type AND r.month <= g.month)) AS outstanding_to_date
  FROM g
)
SELECT product_type, month, recovered, outstanding, CAST(recovered AS DOUBLE) / nullif(CAST(outstanding AS DOUBLE), 0) AS recovery_rate,
       recovered_to_date, outstanding_to_date, CAST(recovered_to_date AS DOUBLE) / nullif(CAST(outstanding_to_date AS DOUBLE), 0) AS rate_to_date
FROM o
"""


def contact_payment_attribution(
    spark: SparkSession, book_dir: str, start: dt.date = CREDITED_FROM, end: dt.date = REPORT_DATE, within_days: int = CREDIT_DAYS
) -> DataFrame:
    """Overdue payments per agent and channel of the last connected contact before them."""
    book = Book(spark, book_dir)
    overdue = F.col("payment_date").between(F.lit(start), F.lit(end)) & (F.col("payment_date") > F.col("due_date")) & (F.col("amount_paid") > 0)
    payments = book.facts("instalments", {"day": "payment_date", "amount": "amount_paid"}, overdue)
    ts = F.col("contact_ts")
    near = (ts >= midnight(start - dt.timedelta(days=within_days))) & (ts < midnight(end + dt.timedelta(days=1)))
    reached = canonicalise(book.raw("contacts"), "contacts").where(near & (F.col("outcome") == "Connected"))
    return payments_by_contact(payments, reached.select("loan_id", "contact_ts", "contact_id", "agent_id", "channel"), within_days)


CONTACT_PAYMENT_ATTRIBUTION_SQL = f"""
WITH y AS (
  SELECT DISTINCT instalment_id, loan_id, payment_date, amount_paid FROM instalments
  WHERE payment_date BETWEEN DATE '{CREDITED_FROM}' AND {_AS_OF} AND payment_date > due_date AND amount_paid > 0
),
c AS (
  SELECT DISTINCT contact_id, loan_id, agent_id, {canon_sql('channel', CHANNELS)} AS channel, contact_ts, CAST(contact_ts AS DATE) AS day
  FROM contacts WHERE {is_sql('outcome', 'Connected')}
),
e AS (
  SELECT y.*, c.agent_id, c.channel, c.day,
         row_number() OVER (PARTITION BY y.instalment_id ORDER BY c.contact_ts DESC NULLS LAST, c.contact_id DESC) AS rn
  FROM y LEFT JOIN c ON c.loan_id = y.loan_id AND y.payment_date - c.day BETWEEN 0 AND {CREDIT_DAYS}
)
SELECT agent_id, channel, count(*) AS payments, count(DISTINCT loan_id) AS loans, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS amount,
       avg(payment_date - day) AS mean_days
FROM e WHERE rn = 1 GROUP BY 1, 2
"""


def collections_slices(spark: SparkSession, book_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Contact, promise and recovery KPIs for every combination of product, region and
    agent, with all subtotals. Facts are reduced to loan and agent, then to the finest
    slice, before the subtotals multiply rows."""
    book = Book(spark, book_dir)
    counts = ("attempts", "connected", "kept", "broken")
    until = F.col("contact_ts") < midnight(as_of + dt.timedelta(days=1))
    contacts = book.facts("contacts", {"agent_id": "agent_id", "hit": F.coalesce(F.col("outcome") == "Connected", F.lit(False))}, until)
    promises = book.facts("promises", {"agent_id": "agent_id", "ptp_status": "ptp_status"}, F.col("promised_date") <= F.lit(as_of))
    resolved = book.facts("resolutions", {"day": "resolution_date", "recovered_amount": "recovered_amount"}, F.col("resolution_date") <= F.lit(as_of))
    daily = resolved.groupBy("loan_id", "day").agg(F.sum("recovered_amount").alias("recovered"))
    by_agent = latest_contacts(daily, book.raw("contacts").where(until).select("loan_id", "contact_ts", "contact_id", "agent_id"))
    facts = [
        contacts.groupBy("loan_id", "agent_id").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("hit").alias("connected")),
        promises.groupBy("loan_id", "agent_id").agg(F.count_if(F.col("ptp_status") == "Kept").alias("kept"), F.count_if(F.col("ptp_status") == "Broken").alias("broken")),
        daily.join(by_agent, ["loan_id", "day"]).select("loan_id", F.col("contact.agent_id").alias("agent_id"), "recovered"),
    ]
    events = facts[0].unionByName(facts[1], allowMissingColumns=True).unionByName(facts[2], allowMissingColumns=True)
    regions = book.branches.select("branch_id", "region")
    places = book.loans.select("loan_id", "product_type", "branch_id").join(regions, "branch_id", "left").drop("branch_id")
    sums = [*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce(F.sum("recovered"), F.lit(0)).cast(MONEY).alias("recovered")]
    slices = ["product_type", "region", "agent_id"]
    finest = events.join(places, "loan_id", "left").groupBy(*slices).agg(*sums)
    out = finest.cube(*slices).agg(F.grouping_id().cast("int").alias("grouping_id"), *sums)
    success = ratio(F.col("kept"), F.col("kept") + F.col("broken"))
    return out.select(*slices, "grouping_id", "attempts", "connected", ratio("connected", "attempts").alias("contact_rate"), "kept", "broken", success.alias("ptp_success_rate"), "recovered")


COLLECTIONS_SLICES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM contacts WHERE CAST(contact_ts AS DATE) <= {_AS_OF}),
e AS (
  SELECT loan_id, agent_id, 1 AS attempts, CAST({is_sql('outcome', 'Connected')} AS INTEGER) AS connected, 0 AS kept, 0 AS broken, 0 AS recovered FROM c
  UNION ALL
  SELECT loan_id, agent_id, 0, 0, CAST({is_sql('ptp_status', 'Kept')} AS INTEGER), CAST({is_sql('ptp_status', 'Broken')} AS INTEGER), 0
  FROM (SELECT DISTINCT * FROM promises) WHERE promised_date <= {_AS_OF}
  UNION ALL
  SELECT loan_id, (SELECT c.agent_id FROM c WHERE c.loan_id = r.loan_id AND CAST(c.contact_ts AS DATE) <= r.resolution_date
                   ORDER BY c.contact_ts DESC, c.contact_id DESC LIMIT 1), 0, 0, 0, 0, recovered_amount
  FROM (SELECT DISTINCT * FROM resolutions) r WHERE resolution_date <= {_AS_OF}
),
s AS (SELECT e.*, {_PRODUCT} AS product_type, b.region FROM e LEFT JOIN loans l ON l.loan_id = e.loan_id LEFT JOIN branches b ON b.branch_id = l.branch_id)
SELECT product_type, region, agent_id, CAST(grouping(product_type, region, agent_id) AS INTEGER) AS grouping_id,
       sum(attempts) AS attempts, sum(connected) AS connected, sum(connected) / nullif(sum(attempts), 0) AS contact_rate,
       sum(kept) AS kept, sum(broken) AS broken, sum(kept) / nullif(sum(kept) + sum(broken), 0) AS ptp_success_rate,
       CAST(coalesce(sum(recovered), 0) AS DECIMAL(28,2)) AS recovered
FROM s GROUP BY CUBE (product_type, region, agent_id)
"""
