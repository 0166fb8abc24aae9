"""Status history: daily files merged one by one into dated periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import canonical
from loanbook.operators.history import dated_history, event_pieces, joined_periods
from loanbook.plans.sqltext import bucket_sql, canon_sql
from loanbook.schemas import DOMAINS
from loanbook.session import job_dir
from loanbook.sources.book import Book
from loanbook.sources.versions import KeyedTable

EVENTS = "event_id long, loan_id long, event_time timestamp_ntz, batch_date date, dpd int, loan_status string"
PIECES = "loan_id long, month date, valid_from timestamp_ntz, dpd_bucket string, loan_status string, events long"


def _month(time: str) -> Column:
    return F.trunc(time, "month")


class StatusHistory:
    """The stored history in `history_dir`: events by month, and each month's periods.

    A file rewrites the months of its events, so a late one revises the periods around it.
    Files may come in any order, and again.
    """

    def __init__(self, spark: SparkSession, history_dir: str):
        self._events = KeyedTable(spark, f"{history_dir}/events", EVENTS, _month("event_time"), "loan_id")
        self._pieces = KeyedTable(spark, f"{history_dir}/periods", PIECES, F.col("month"), "loan_id")

    def merge(self, file: DataFrame) -> None:
        """Add the events of one status file. An event counts once, as in its earliest file."""
        columns = self._events.read(set()).columns
        values = F.struct(*columns[1:])
        rows = file.withColumn("loan_status", canonical("loan_status", DOMAINS["status_feed"]["loan_status"])).select(*columns)
        months = self._events.merge(rows, lambda stored, new: stored.unionByName(new).groupBy("event_id").agg(F.min_by(values, "batch_date").alias("e")).select("event_id", "e.*"))
        pieces = event_pieces(self._events.read(months)).withColumn("month", _month("valid_from"))
        self._pieces.replace(joined_periods(pieces, ("month",)), months)

    def read(self) -> DataFrame:
        return dated_history(self._pieces.read().drop("month"))


def loan_status_history(spark: SparkSession, book_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge the status feed, one daily file after another, into a dated history of each
    loan's DPD bucket and status."""
    history = StatusHistory(spark, history_dir or job_dir(spark, "loan_status_history"))
    feed = Book(spark, book_dir).raw("status_feed")
    for (day,) in sorted(feed.select("batch_date").distinct().collect(), key=str):
        history.merge(feed.where(F.col("batch_date").eqNullSafe(F.lit(day))))
    return history.read()


LOAN_STATUS_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (event_id) * FROM status_feed ORDER BY event_id, batch_date),
e AS (SELECT DISTINCT ON (loan_id, event_time) * FROM once ORDER BY loan_id, event_time, event_id DESC),
k AS (
  SELECT loan_id, event_time, {canon_sql('loan_status', DOMAINS['status_feed']['loan_status'])} AS loan_status,
         last_value(dpd IGNORE NULLS) OVER (PARTITION BY loan_id ORDER BY event_time) AS known
  FROM e
),
b AS (SELECT *, {bucket_sql('known')} AS dpd_bucket FROM k),
n AS (
  SELECT *, row_number() OVER w = 1 OR dpd_bucket IS DISTINCT FROM lag(dpd_bucket) OVER w OR loan_status IS DISTINCT FROM lag(loan_status) OVER w AS begins
  FROM b WINDOW w AS (PARTITION BY loan_id ORDER BY event_time)
),
p AS (SELECT *, sum(begins::INT) OVER (PARTITION BY loan_id ORDER BY event_time) AS period FROM n),
g AS (
  SELECT loan_id, period, min(event_time) AS valid_from, any_value(dpd_bucket) AS dpd_bucket, any_value(loan_status) AS loan_status, count(*) AS events
  FROM p GROUP BY 1, 2
)
SELECT loan_id, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to, dpd_bucket, loan_status, events FROM g
"""
