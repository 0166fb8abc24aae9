"""Loading the loan book and conforming it to the canonical model.

Raw tables arrive as the operational systems export them: exact repeated rows,
categories in varying case and spacing, snapshots taken at several times on one
day. `Book` reads each table once with its declared schema and offers conformed
views (one row per key, canonical spelling) that every analytic builds on.
Nothing is collected; every view is a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import canonical
from loanbook.schemas import DOMAINS, SCHEMAS


def table_path(book_dir: str, name: str) -> str:
    return f"{book_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, book_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(book_dir, name))


def midnight(day: dt.date) -> Column:
    """The start of a day, to compare timestamps with."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def canonicalise(df: DataFrame, table: str) -> DataFrame:
    """Rewrite every domain column of `table` in canonical spelling."""
    cols = {c: canonical(c, dom) for c, dom in DOMAINS.get(table, {}).items() if c in df.columns}
    return df.withColumns(cols) if cols else df


def dedupe_by_loan(df: DataFrame, key: str) -> DataFrame:
    """One row per loan and `key`.

    Repeats of a fact row are exact copies. De-duplicating on the pair plans a
    partial aggregate before the exchange, so copies collapse map-side and a row
    repeated millions of times, or one loan holding a large share of the facts,
    never reaches a single task whole. Later per-loan aggregates combine
    map-side again; joins on a hot loan are split by adaptive skew-join handling.
    """
    return df.dropDuplicates(["loan_id", key])


def conform_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per loan and calendar date: the latest snapshot of the day.

    Grouping (rather than a window) keeps partial aggregation, so a loan with
    many snapshots never lands whole in one task before it is reduced.
    """
    latest = F.max_by(
        F.struct("snapshot_ts", "dpd", "dpd_bucket", "outstanding_amount"), F.col("snapshot_ts")
    )
    return (
        snapshots.withColumn("as_of_date", F.to_date("snapshot_ts"))
        .groupBy("loan_id", "as_of_date")
        .agg(latest.alias("s"))
        .select(
            "loan_id",
            "as_of_date",
            F.col("s.snapshot_ts").alias("snapshot_ts"),
            F.col("s.dpd").alias("dpd"),
            F.trim(F.col("s.dpd_bucket")).alias("reported_bucket"),
            F.col("s.outstanding_amount").alias("outstanding_amount"),
        )
    )


#: Natural key of each fact table; rows with equal keys are copies.
FACT_KEYS = {
    "instalments": "instalment_id",
    "contacts": "contact_id",
    "promises": "ptp_id",
    "resolutions": "resolution_id",
    "status_feed": "event_id",
}


class Book:
    """The ten tables of one loan book, raw and conformed.

    Conformed views drop exact repeats (one row per natural key) and spell
    categories canonically; they are what the analytics take as input.
    """

    def __init__(self, spark: SparkSession, book_dir: str):
        self.spark = spark
        self.book_dir = book_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.book_dir, name)

    def facts(self, table: str, columns: dict[str, str | Column], where: Column | None = None) -> DataFrame:
        """loan_id, the key and `columns` of the rows of a fact table that meet `where`,
        one row per key, with categories in canonical spelling.

        Filter and columns come before repeats collapse, so both reach the scan and
        only what a job needs is shuffled. Compare timestamp columns themselves, not
        their dates, for the filter to skip row groups; reduce categories to flags
        for repeats to collapse by hashing.
        """
        rows = canonicalise(self.raw(table), table)
        rows = rows if where is None else rows.where(where)
        chosen = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
        return dedupe_by_loan(rows.select("loan_id", FACT_KEYS[table], *chosen), FACT_KEYS[table])

    def dpd_on(self, dates: Iterable[dt.date]) -> DataFrame:
        """(loan_id, as_of_date, dpd) of each loan's latest snapshot on these dates."""
        dates = sorted(dates)
        span = (F.col("snapshot_ts") >= midnight(dates[0])) & (F.col("snapshot_ts") < midnight(dates[-1] + dt.timedelta(days=1)))
        rows = conform_snapshots(self.raw("snapshots").where(span & F.to_date("snapshot_ts").isin(*map(F.lit, dates))))
        return rows.select("loan_id", "as_of_date", "dpd")

    @cached_property
    def branches(self) -> DataFrame:
        return canonicalise(self.raw("branches").dropDuplicates(["branch_id"]), "branches")

    @cached_property
    def agents(self) -> DataFrame:
        return canonicalise(self.raw("agents").dropDuplicates(["agent_id"]), "agents")

    @cached_property
    def customers(self) -> DataFrame:
        return canonicalise(self.raw("customers").dropDuplicates(["customer_id"]), "customers")

    @cached_property
    def loans(self) -> DataFrame:
        # Loans are unique by loan_id at the source; only spelling is conformed.
        return canonicalise(self.raw("loans"), "loans")

    @cached_property
    def instalments(self) -> DataFrame:
        return canonicalise(dedupe_by_loan(self.raw("instalments"), "instalment_id"), "instalments")

    @cached_property
    def snapshots(self) -> DataFrame:
        return conform_snapshots(self.raw("snapshots"))

    @cached_property
    def contacts(self) -> DataFrame:
        return canonicalise(dedupe_by_loan(self.raw("contacts"), "contact_id"), "contacts").withColumn(
            "contact_date", F.to_date("contact_ts")
        )

    @cached_property
    def promises(self) -> DataFrame:
        return canonicalise(dedupe_by_loan(self.raw("promises"), "ptp_id"), "promises")

    @cached_property
    def resolutions(self) -> DataFrame:
        return canonicalise(dedupe_by_loan(self.raw("resolutions"), "resolution_id"), "resolutions")

    @cached_property
    def status_feed(self) -> DataFrame:
        return canonicalise(dedupe_by_loan(self.raw("status_feed"), "event_id"), "status_feed")
