"""Table jobs: replacement in place, CSV export and scan, loan-master upsert, month-end close."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.buckets import dpd_bucket
from loanbook.functions.text import canonical
from loanbook.operators.delinquency import dpd_history
from loanbook.plans.delinquency import HISTORY_MONTH_ENDS, _HISTORY_CTE
from loanbook.plans.sqltext import bucket_sql, canon_sql
from loanbook.schemas import BOOK_TABLES, DOMAINS, SCHEMAS
from loanbook.session import job_dir
from loanbook.sources.book import Book, canonicalise, read_table, table_path
from loanbook.sources.layouts import Source, read_layout
from loanbook.sources.tables import CSV_OPTIONS, CSV_ROWS_PER_FILE, replace_table, write_partition
from loanbook.sources.versions import current_path, publish_folder


def clean_agents(agents: DataFrame) -> DataFrame:
    """One row per agent id with the role in canonical spelling."""
    return agents.dropDuplicates(["agent_id"]).withColumn("role", canonical("role", DOMAINS["agents"]["role"]))


def agent_table_replace(spark: SparkSession, book_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace a stored agents table in place with its cleaned copy (repeats
    removed, roles canonical), in one step, so a failure leaves the old table whole.

    Without `table_dir`, the book's agents are first stored as a table of this
    run's own, which is then replaced.
    """
    if table_dir is None:
        table_dir = f"{job_dir(spark, 'agent_table_replace')}/agents"
        Book(spark, book_dir).raw("agents").write.parquet(table_dir)
    return replace_table(spark, table_dir, clean_agents, schema=SCHEMAS["agents"])


AGENT_TABLE_REPLACE_SQL = f"""
SELECT DISTINCT ON (agent_id) agent_id, agent_name, branch_id,
       {canon_sql('role', DOMAINS['agents']['role'])} AS role, experience_years, agent_status, joining_date
FROM agents ORDER BY agent_id
"""


def export_csv(spark: SparkSession, book_dir: str, csv_dir: str, tables=BOOK_TABLES, compression: str = "none") -> DataFrame:
    """Write every table as CSV with a header, quoted where needed, empty fields for
    nulls and microsecond timestamps. All tables appear together, as one new version of
    `csv_dir`, once the last is complete. Returns rows per table as read back.
    With `compression` ("gzip"), files take about a sixth of the space."""
    book = Book(spark, book_dir)

    def write(folder: str) -> None:
        for t in tables:
            book.raw(t).write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE, compression=compression).csv(f"{folder}/{t}")

    folder = publish_folder(spark, csv_dir, write)
    counts = [read_csv(spark, f"{folder}/{t}", t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in tables]
    return reduce(DataFrame.unionByName, counts)


def read_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one exported CSV folder with the table's declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[table]).options(**CSV_OPTIONS).option("multiLine", "true").csv(folder)


def csv_book_export(spark: SparkSession, book_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Export every book table to its own CSV folder; rows written per table."""
    return export_csv(spark, book_dir, csv_dir or job_dir(spark, "csv_book_export"))


CSV_BOOK_EXPORT_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in BOOK_TABLES)


def scan_csv(spark: SparkSession, book_dir: str, csv_dir: str, tables=BOOK_TABLES) -> DataFrame:
    """Read exported CSV folders back with declared schemas and check each equals
    its source table as a multiset: every distinct row occurs as often in both.
    Both sides are counted together, so each is read and shuffled once."""
    book = Book(spark, book_dir)
    folder = current_path(spark, csv_dir)
    rows = []
    for t in tables:
        back, src = read_csv(spark, f"{folder}/{t}", t), book.raw(t)
        sides = back.withColumns({"_back": F.lit(1), "_src": F.lit(0)}).unionByName(src.withColumns({"_back": F.lit(0), "_src": F.lit(1)}))
        copies = sides.groupBy(*src.columns).agg(F.sum("_back").alias("_back"), F.sum("_src").alias("_src"))
        found = copies.agg(F.coalesce(F.sum("_back"), F.lit(0)).alias("n"), F.count_if(F.col("_back") != F.col("_src")).alias("different")).first()
        rows.append((t, found.n, found.different == 0))
    return spark.createDataFrame(rows, "table_name string, rows long, equal boolean")


def csv_book_scan(spark: SparkSession, book_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Export the book to CSV (unless `csv_dir` already holds an export), read it
    back with declared schemas and confirm each table round-trips intact."""
    if csv_dir is None:
        csv_dir = job_dir(spark, "csv_book_scan")
        export_csv(spark, book_dir, csv_dir, compression="gzip")
    return scan_csv(spark, book_dir, csv_dir)


CSV_BOOK_SCAN_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows, true AS equal FROM {t}" for t in BOOK_TABLES)


def ingest_generator_files(spark: SparkSession, csv_dir: str, layout: dict[str, Source], book_dir: str) -> DataFrame:
    """Load CSV files of another layout into the folder `book_dir` as the canonical book
    that every job reads, categories in canonical spelling. Returns rows per table."""
    counts = []
    for table, rows in read_layout(spark, csv_dir, layout).items():
        canonicalise(rows, table).write.parquet(table_path(book_dir, table))
        counts.append(read_table(spark, book_dir, table).agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def latest_events(status_feed: DataFrame) -> DataFrame:
    """Each loan's latest feed event (greatest event_time, then event_id). Of the
    copies of one event, the one in the earliest daily file counts, so the
    ordering key ends with the batch date reversed; no separate de-duplication
    pass is needed."""
    first_copy = F.datediff(F.lit("1970-01-01"), F.col("batch_date"))
    latest = F.max_by(
        F.struct("event_time", "event_id", "dpd", "outstanding", "loan_status"), F.struct("event_time", "event_id", first_copy)
    )
    return status_feed.groupBy("loan_id").agg(latest.alias("e")).select(
        "loan_id",
        F.col("e.event_time").alias("event_time"),
        F.col("e.event_id").alias("event_id"),
        F.col("e.dpd").alias("event_dpd"),
        F.col("e.outstanding").alias("event_outstanding"),
        F.col("e.loan_status").alias("event_status"),
    )


def with_event_columns(loans: DataFrame) -> DataFrame:
    """A loan extract as a master to merge feeds into: the last event applied to each
    loan, none so far, and the DPD values the extract came with."""
    return loans.withColumns(
        {
            "last_event_time": F.lit(None).cast("timestamp_ntz"),
            "last_event_id": F.lit(None).cast("long"),
            "extract_dpd": F.col("current_dpd"),
            "extract_max_dpd": F.col("max_dpd_ever"),
        }
    )


def apply_status_feed(master: DataFrame, status_feed: DataFrame) -> DataFrame:
    """`master` updated from each loan's latest event in `status_feed`, if it is later
    than the one already applied. So daily files may come one by one, late, or twice:
    the master ends as if the whole feed had been applied at once."""
    joined = master.join(latest_events(status_feed), "loan_id", "left")
    stored = F.struct("last_event_time", "last_event_id")
    newer = F.col("event_time").isNotNull() & (F.col("last_event_time").isNull() | (F.struct("event_time", "event_id") > stored))
    new_dpd = F.when(newer, F.coalesce("event_dpd", "extract_dpd")).otherwise(F.col("current_dpd"))
    updated = {
        "current_dpd": new_dpd,
        "max_dpd_ever": F.greatest(F.col("extract_max_dpd"), new_dpd),
        "outstanding_principal": F.when(newer, F.col("event_outstanding")).otherwise(F.col("outstanding_principal")),
        "loan_status": canonical(F.when(newer, F.col("event_status")).otherwise(F.col("loan_status")), DOMAINS["loans"]["loan_status"]),
        "last_event_time": F.when(newer, F.col("event_time")).otherwise(F.col("last_event_time")),
        "last_event_id": F.when(newer, F.col("event_id")).otherwise(F.col("last_event_id")),
    }
    return joined.withColumns(updated).select(*master.columns)


def loan_status_upsert(spark: SparkSession, book_dir: str, master_dir: str | None = None) -> DataFrame:
    """Merge each loan's latest status-feed event into a stored loan master
    (replaced in one step), twice to show the merge is idempotent; returns the
    updated columns of the master as read back."""
    book = Book(spark, book_dir)
    if master_dir is None:
        master_dir = f"{job_dir(spark, 'loan_status_upsert')}/loans"
        with_event_columns(book.raw("loans")).write.parquet(master_dir)
    feed = book.raw("status_feed")
    for _ in range(2):
        master = replace_table(spark, master_dir, lambda t: apply_status_feed(t, feed))
    return master.select("loan_id", "current_dpd", "max_dpd_ever", "outstanding_principal", "loan_status", "last_event_time")


LOAN_STATUS_UPSERT_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC, batch_date ASC) AS rn FROM status_feed
  ) WHERE rn = 1
)
SELECT l.loan_id,
       CASE WHEN e.loan_id IS NULL THEN l.current_dpd ELSE coalesce(e.dpd, l.current_dpd) END AS current_dpd,
       greatest(l.max_dpd_ever, CASE WHEN e.loan_id IS NULL THEN l.current_dpd ELSE coalesce(e.dpd, l.current_dpd) END) AS max_dpd_ever,
       CASE WHEN e.loan_id IS NULL THEN l.outstanding_principal ELSE e.outstanding END AS outstanding_principal,
       {canon_sql('CASE WHEN e.loan_id IS NULL THEN l.loan_status ELSE e.loan_status END', DOMAINS['loans']['loan_status'])} AS loan_status,
       e.event_time AS last_event_time
FROM loans l LEFT JOIN e ON e.loan_id = l.loan_id
"""


def close_month(loans: DataFrame, instalments: DataFrame, month_end: dt.date, history_dir: str) -> None:
    """Write month end `month_end`'s derived DPD of every loan into the history
    table, replacing only that month's partition."""
    rows = dpd_history(loans, instalments, [month_end], with_overdue=False).select("loan_id", "as_of_date", "dpd", "dpd_bucket")
    write_partition(rows, history_dir, "as_of_date")


def month_end_close(spark: SparkSession, book_dir: str, history_dir: str | None = None, month_ends=HISTORY_MONTH_ENDS) -> DataFrame:
    """Close each month end in an arbitrary order, closing one month twice, and
    return the history table: exactly one row per loan and month end."""
    book = Book(spark, book_dir)
    history_dir = history_dir or job_dir(spark, "month_end_close")
    order = list(reversed(month_ends)) + [month_ends[len(month_ends) // 2]]
    loans, inst = book.raw("loans"), book.raw("instalments")
    for d in order:
        close_month(loans, inst, d, history_dir)
    schema = "loan_id long, dpd int, dpd_bucket string, as_of_date date"
    return spark.read.schema(schema).parquet(history_dir).select("loan_id", "as_of_date", "dpd", "dpd_bucket")


MONTH_END_CLOSE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT loan_id, as_of_date, dpd, {bucket_sql('dpd')} AS dpd_bucket FROM history
"""
