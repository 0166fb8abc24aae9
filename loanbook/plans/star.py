"""The star schema that dashboards read: four dimensions and six fact tables.

Every fact row carries keys of its loan's customer and branch, of its own agent and
of its date. Keys that are null or that no dimension row has point to an extra
row, 'unknown', so that a dashboard's inner joins lose no fact. A loan's keys are
resolved once, in a table of one row per loan, before the facts look them up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.schedule import calendar, date_span
from loanbook.session import job_dir
from loanbook.sources.book import Book, canonicalise
from loanbook.sources.versions import publish_folder

UNKNOWN = -1


@dataclass(frozen=True)
class Fact:
    """A fact table: its source, the columns that tell its rows apart, and its date."""

    source: str
    row_key: tuple[str, ...]
    date: str
    by_agent: bool = False


FACTS = {
    "fact_loan_account": Fact("loans", ("loan_id",), "disbursement_date"),
    "fact_repayment": Fact("instalments", ("instalment_id",), "due_date"),
    "fact_dpd_snapshot": Fact("snapshots", ("loan_id", "snapshot_ts"), "snapshot_ts"),
    "fact_collection_contact": Fact("contacts", ("contact_id",), "contact_ts", by_agent=True),
    "fact_ptp": Fact("promises", ("ptp_id",), "created_date", by_agent=True),
    "fact_resolution": Fact("resolutions", ("resolution_id",), "resolution_date"),
}
#: Dimension: its key column and the column that names a row.
DIMENSIONS = {"customer": ("customer_id", "customer_segment"), "branch": ("branch_id", "branch_name"), "agent": ("agent_id", "agent_name")}


def dimension(rows: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key, and the row 'unknown'."""
    known = rows.where(F.col(key).isNotNull()).dropDuplicates([key])
    unknown = rows.sparkSession.createDataFrame([(UNKNOWN, "unknown")], f"{key} long, {name} string")
    return known.unionByName(unknown, allowMissingColumns=True)


def resolved(rows: DataFrame, column: str, dimension_keys: DataFrame, key: str, alias: str) -> DataFrame:
    """`rows` with `alias`, the value of `column` if the dimension has it, else that of 'unknown'."""
    found = dimension_keys.select(F.col(key).alias(column), F.col(key).alias(alias))
    return rows.join(found, column, "left").fillna(UNKNOWN, [alias])


def star_schema_build(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star schema of a book as one new version of `out_dir`. Returns, per table,
    its rows and how many of them point to 'unknown'."""
    book = Book(spark, book_dir)

    def write(folder: str) -> None:
        sources = {"customer": "customers", "branch": "branches", "agent": "agents"}
        keys = {}
        for name, (key, label) in DIMENSIONS.items():
            dimension(canonicalise(book.raw(sources[name]), sources[name]), key, label).write.parquet(f"{folder}/dim_{name}")
            keys[name] = spark.read.parquet(f"{folder}/dim_{name}").select(key)
        calendar(date_span([(book.raw(fact.source), fact.date) for fact in FACTS.values()])).write.parquet(f"{folder}/dim_date")

        loans = book.raw("loans").select("loan_id", "customer_id", "branch_id").dropDuplicates(["loan_id"])
        loans = resolved(resolved(loans, "customer_id", keys["customer"], "customer_id", "customer_key"), "branch_id", keys["branch"], "branch_id", "branch_key")
        loan_keys = loans.select("loan_id", "customer_key", "branch_key")
        for name, fact in FACTS.items():
            rows = canonicalise(book.raw(fact.source).dropDuplicates(list(fact.row_key)), fact.source)
            rows = rows.join(loan_keys, "loan_id", "left").fillna(UNKNOWN, ["customer_key", "branch_key"])
            if fact.by_agent:
                rows = resolved(rows, "agent_id", keys["agent"], "agent_id", "agent_key")
            rows.withColumn("date_key", F.to_date(fact.date)).write.parquet(f"{folder}/{name}")

    folder = publish_folder(spark, out_dir or job_dir(spark, "star_schema"), write)
    return _report(spark, folder)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    reports = []
    for name in [*(f"dim_{name}" for name in DIMENSIONS), "dim_date", *FACTS]:
        table = spark.read.parquet(f"{folder}/{name}")
        unknown = [(F.count_if(F.col(f"{d}_key") == UNKNOWN) if f"{d}_key" in table.columns else F.lit(None).cast("long")).alias(f"unknown_{d}") for d in DIMENSIONS]
        reports.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), *unknown))
    return reduce(DataFrame.unionByName, reports)


def _fact_sql(name: str, fact: Fact) -> str:
    key = ", ".join(fact.row_key)
    own = "" if fact.source == "loans" else "LEFT JOIN (SELECT DISTINCT loan_id, customer_id, branch_id FROM loans) l ON l.loan_id = f.loan_id"
    loan = "f" if fact.source == "loans" else "l"
    agent = "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = f.agent_id))" if fact.by_agent else "CAST(NULL AS BIGINT)"
    return f"""SELECT '{name}' AS table_name, count(*) AS row_count,
      count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = {loan}.customer_id)) AS unknown_customer,
      count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = {loan}.branch_id)) AS unknown_branch, {agent} AS unknown_agent
      FROM (SELECT DISTINCT ON ({key}) * FROM {fact.source}) f {own}"""


_DATES = "\nUNION ALL ".join(f"SELECT CAST({fact.date} AS DATE) AS d FROM {fact.source}" for fact in FACTS.values())
STAR_SCHEMA_BUILD_SQL = "\nUNION ALL ".join(
    [
        *(
            f"SELECT 'dim_{name}' AS table_name, count(DISTINCT {key}) + 1 AS row_count, CAST(NULL AS BIGINT) AS unknown_customer, CAST(NULL AS BIGINT) AS unknown_branch, CAST(NULL AS BIGINT) AS unknown_agent FROM {table}"
            for (name, (key, _)), table in zip(DIMENSIONS.items(), ("customers", "branches", "agents"))
        ),
        f"SELECT 'dim_date', max(d) - min(d) + 1, NULL, NULL, NULL FROM ({_DATES})",
        *(_fact_sql(name, fact) for name, fact in FACTS.items()),
    ]
)
