"""Work queues over time, and how well the signals behind them foretold trouble."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.buckets import priority_flag
from loanbook.operators import queues, risk
from loanbook.operators.collections import ratio
from loanbook.plans.risk import REPORT_DATE, signals, signals_sql
from loanbook.plans.sqltext import snapshots_cte
from loanbook.sources.book import Book, midnight

#: Month ends at which queues were drawn up, the one before them first.
BEFORE = dt.date(2023, 10, 31)
DRAWN_UP = (dt.date(2023, 11, 30), dt.date(2023, 12, 31))
FLAGS = ("past_grace", "failed_contacts", "low_contactability", "no_promise", "broken_promise", "missed_emi")


def _loans_at(book: Book, day: dt.date) -> DataFrame:
    """All loans with the DPD of their snapshot on `day` in place of the present one."""
    then = book.dpd_on([day]).select("loan_id", F.col("dpd").alias("current_dpd"))
    return book.loans.select("loan_id", "branch_id").join(then, "loan_id", "left")


def _escalated(book: Book, dates: Sequence[dt.date]) -> DataFrame:
    """(loan_id, step) of the escalation queues drawn up at `dates`."""
    resolutions = book.raw("resolutions")
    lists = [risk.escalation_queue(signals(book, day, _loans_at(book, day)), resolutions, day).select("loan_id", F.lit(step).alias("step")) for step, day in enumerate(dates)]
    return reduce(DataFrame.unionByName, lists)


def _watched(book: Book, dates: Sequence[dt.date]) -> DataFrame:
    """(loan_id, step) of loans that fell behind by up to 30 days between one of `dates` and the next."""
    dpd = book.dpd_on(dates).groupBy("loan_id").agg(*[F.max(F.when(F.col("as_of_date") == F.lit(day), F.col("dpd"))).alias(f"d{i}") for i, day in enumerate(dates)])
    fell = [F.when((F.col(f"d{i}") <= 0) & F.col(f"d{i + 1}").between(1, 30), F.lit(i)) for i in range(len(dates) - 1)]
    return dpd.select("loan_id", F.explode(F.array_compact(F.array(*fell))).alias("step"))


def _contacts_between(book: Book, after: dt.date, until: dt.date) -> DataFrame:
    during = (F.col("contact_ts") >= midnight(after + dt.timedelta(days=1))) & (F.col("contact_ts") < midnight(until + dt.timedelta(days=1)))
    return book.facts("contacts", {"contact_date": F.to_date("contact_ts"), "outcome": "outcome"}, during)


def collector_queue_coverage(spark: SparkSession, book_dir: str, dates: Sequence[dt.date] = DRAWN_UP, before: dt.date = BEFORE, days: int = 3) -> DataFrame:
    """Per list and branch: loans that entered the escalation queue or the early watchlist,
    and how many of them were called, and reached, within `days` days."""
    book = Book(spark, book_dir)
    listed = _escalated(book, dates).withColumn("list", F.lit("escalation")).unionByName(_watched(book, [before, *dates]).withColumn("list", F.lit("watchlist")))
    contacts = _contacts_between(book, dates[0], dates[-1] + dt.timedelta(days=days))
    entered = queues.contacted_within(queues.entries(listed, dates), contacts, days)
    counts = (
        entered.join(book.loans.select("loan_id", "branch_id"), "loan_id")
        .groupBy("list", "branch_id")
        .agg(F.count(F.lit(1)).alias("entered"), F.count_if("attempted").alias("attempted"), F.count_if("connected").alias("connected"))
    )
    return counts.withColumn("coverage", ratio("attempted", "entered"))


def collector_queue_dwell(spark: SparkSession, book_dir: str, dates: Sequence[dt.date] = (*DRAWN_UP, REPORT_DATE)) -> DataFrame:
    """Per branch: stays in the escalation queue, days to the first contact, and stays that
    ended or still last without one. Stays that begin on the last date are too young to count."""
    book = Book(spark, book_dir)
    stays = queues.stays(_escalated(book, dates), dates).where(F.col("began_on") < F.lit(dates[-1]))
    called = queues.first_contacts(stays, _contacts_between(book, dates[0], dates[-1]))
    missed = F.col("days").isNull()
    return (
        called.join(book.loans.select("loan_id", "branch_id"), "loan_id")
        .groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count("days").alias("contacted"),
            F.count_if(missed & F.col("ended_on").isNotNull()).alias("left_uncontacted"),
            F.count_if(missed & F.col("ended_on").isNull()).alias("waiting"),
            F.avg("days").alias("mean_days"),
            F.median("days").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def early_warning_backtest(spark: SparkSession, book_dir: str, dates: Sequence[dt.date] = (*DRAWN_UP, REPORT_DATE), severe_dpd: int = 60) -> DataFrame:
    """How well each warning at one month end foretold that a loan would be `severe_dpd`
    days past due at the next: precision, recall and lift over all month ends but the last."""
    book = Book(spark, book_dir)
    cases = []
    for day, later in zip(dates, dates[1:]):
        at = signals(book, day, _loans_at(book, day))
        _, flags, count = risk.flag_columns(day)
        score = risk.risk_score(F.col("current_dpd"), F.coalesce("missed_emi_count_90d", F.lit(0)), F.col("ptp_break_rate"))
        told = flags | {"two_or_more": count >= 2, "high_priority": F.coalesce(priority_flag(score) == "High", F.lit(False))}
        next_dpd = book.dpd_on([later]).where("dpd is not null").select("loan_id", (F.col("dpd") >= severe_dpd).alias("severe"))
        cases.append(at.where(F.col("current_dpd") < severe_dpd).join(next_dpd, "loan_id").select("severe", *[flag.alias(name) for name, flag in told.items()]))
    names = [*FLAGS, "two_or_more", "high_priority"]
    sums = [F.struct(F.lit(n).alias("signal"), F.count_if(F.col(n)).alias("flagged"), F.count_if(F.col(n) & F.col("severe")).alias("hits")) for n in names]
    totals = reduce(DataFrame.unionByName, cases).agg(F.count(F.lit(1)).alias("cases"), F.count_if("severe").alias("all_severe"), F.array(*sums).alias("s"))
    rows = totals.select("cases", "all_severe", F.inline("s")).withColumn("precision", ratio("hits", "flagged"))
    base = ratio("all_severe", "cases")
    return rows.select("signal", "flagged", F.col("hits").alias("severe"), "precision", ratio("hits", "all_severe").alias("recall"), ratio("precision", base).alias("lift"))


def _at_sql(day: dt.date, select: str) -> str:
    """`select` over the signals and flags that loans had on `day`."""
    then = f"(SELECT l.* REPLACE (s.dpd AS current_dpd) FROM loans l LEFT JOIN (SELECT * FROM conformed WHERE as_of_date = DATE '{day}') s USING (loan_id))"
    signals = signals_sql(f"DATE '{day}'", then)
    return f"SELECT * FROM (WITH {signals} {select})"


_COUNT_SQL = "past_grace::INT + failed_contacts::INT + low_contactability::INT + no_promise::INT + broken_promise::INT + missed_emi::INT"


def _escalated_sql(dates: Sequence[dt.date]) -> str:
    return "\nUNION ALL ".join(
        _at_sql(day, f"""SELECT loan_id, {step} AS step FROM flags
          WHERE current_dpd BETWEEN 1 AND 59 AND (priority_flag = 'High' OR {_COUNT_SQL} >= 2)
            AND loan_id NOT IN (SELECT loan_id FROM resolutions WHERE resolution_date <= DATE '{day}')
          QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY score DESC NULLS LAST, loan_id) <= 100""")
        for step, day in enumerate(dates)
    )


COLLECTOR_QUEUE_COVERAGE_SQL = f"""
WITH {snapshots_cte()},
d AS (SELECT step, day FROM (VALUES (0, DATE '2023-11-30'), (1, DATE '2023-12-31')) v(step, day)),
w AS (
  SELECT n.loan_id, d.step FROM d JOIN conformed n ON n.as_of_date = d.day
  JOIN conformed b ON b.loan_id = n.loan_id AND b.as_of_date = CASE d.step WHEN 0 THEN DATE '2023-10-31' ELSE DATE '2023-11-30' END
  WHERE b.dpd <= 0 AND n.dpd BETWEEN 1 AND 30
),
q AS ({_escalated_sql(DRAWN_UP)}),
e AS (
  SELECT list, loan_id, day FROM (
    SELECT list, loan_id, min(step) AS step FROM (SELECT 'escalation' AS list, * FROM q UNION ALL SELECT 'watchlist', * FROM w) GROUP BY 1, 2
  ) JOIN d USING (step)
),
a AS (
  SELECT e.list, e.loan_id, count(c.contact_id) > 0 AS attempted, count(*) FILTER (WHERE lower(trim(c.outcome)) = 'connected') > 0 AS connected
  FROM e LEFT JOIN contacts c ON c.loan_id = e.loan_id AND CAST(c.contact_ts AS DATE) BETWEEN e.day + 1 AND e.day + 3
  GROUP BY 1, 2
)
SELECT list, branch_id, count(*) AS entered, count(*) FILTER (WHERE attempted) AS attempted, count(*) FILTER (WHERE connected) AS connected,
       count(*) FILTER (WHERE attempted) / count(*) AS coverage
FROM a JOIN loans USING (loan_id) GROUP BY 1, 2
"""

COLLECTOR_QUEUE_DWELL_SQL = f"""
WITH {snapshots_cte()},
d AS (SELECT step, day FROM (VALUES (0, DATE '2023-11-30'), (1, DATE '2023-12-31'), (2, DATE '2024-01-31')) v(step, day)),
q AS ({_escalated_sql((*DRAWN_UP, REPORT_DATE))}),
b AS (SELECT * FROM q WHERE step < 2 AND NOT EXISTS (SELECT 1 FROM q p WHERE p.loan_id = q.loan_id AND p.step = q.step - 1)),
s AS (
  SELECT b.loan_id, b.step, (SELECT min(d.step) FROM d WHERE d.step > b.step AND NOT EXISTS (SELECT 1 FROM q WHERE q.loan_id = b.loan_id AND q.step = d.step)) AS ended
  FROM b
),
f AS (
  SELECT s.loan_id, s.ended, min(CAST(c.contact_ts AS DATE)) - f.day AS days
  FROM s JOIN d f ON f.step = s.step LEFT JOIN d t ON t.step = s.ended
  LEFT JOIN contacts c ON c.loan_id = s.loan_id AND CAST(c.contact_ts AS DATE) > f.day AND CAST(c.contact_ts AS DATE) <= coalesce(t.day, DATE '2024-01-31')
  GROUP BY s.loan_id, s.step, s.ended, f.day
)
SELECT branch_id, count(*) AS stays, count(days) AS contacted, count(*) FILTER (WHERE days IS NULL AND ended IS NOT NULL) AS left_uncontacted,
       count(*) FILTER (WHERE days IS NULL AND ended IS NULL) AS waiting, avg(days) AS mean_days, median(days) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM f JOIN loans USING (loan_id) GROUP BY 1
"""

_CASES_SQL = "\nUNION ALL ".join(
    _at_sql(day, f"""SELECT f.*, {_COUNT_SQL} >= 2 AS two_or_more, coalesce(priority_flag = 'High', false) AS high_priority, s.dpd >= 60 AS is_severe
      FROM flags f JOIN conformed s ON s.loan_id = f.loan_id AND s.as_of_date = DATE '{later}' WHERE f.current_dpd < 60 AND s.dpd IS NOT NULL""")
    for day, later in zip(DRAWN_UP, (DRAWN_UP[1], REPORT_DATE))
)
EARLY_WARNING_BACKTEST_SQL = f"""
WITH {snapshots_cte()}, c AS ({_CASES_SQL}), t AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_severe) AS bad FROM c),
s AS ({" UNION ALL ".join(f"SELECT '{n}' AS signal, count(*) FILTER (WHERE {n}) AS flagged, count(*) FILTER (WHERE {n} AND is_severe) AS severe FROM c" for n in (*FLAGS, "two_or_more", "high_priority"))})
SELECT signal, flagged, severe, severe / nullif(flagged, 0) AS "precision", severe / nullif(bad, 0) AS recall,
       severe / nullif(flagged, 0) / nullif(bad / nullif(n, 0), 0) AS lift
FROM s, t
"""
