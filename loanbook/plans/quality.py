"""Quality jobs: rule violations over the raw book, and the clean ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.quality import conform_clean, flag_rows, validation_counts
from loanbook.plans.sqltext import bucket_sql, is_sql
from loanbook.schemas import BOOK_TABLES, DOMAINS, FACT_TABLES, MONTH_COLUMN, REQUIRED, SCHEMAS
from loanbook.session import job_dir
from loanbook.sources.book import Book


def validate_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """Violations of each data-quality rule over the raw loan book."""
    book = Book(spark, book_dir)
    return validation_counts({t: book.raw(t) for t in BOOK_TABLES})


def _lower_list(dom) -> str:
    return ", ".join(f"'{v.lower()}'" for v in dom)


def _validate_sql() -> str:
    parts = []
    for t in BOOK_TABLES:
        first = SCHEMAS[t].fields[0].name
        parts.append(
            f"SELECT 'repeated_key:{t}' AS rule, count(*) - count(DISTINCT {first}) - CAST(coalesce(max(CAST({first} IS NULL AS INT)), 0) AS BIGINT) AS violations FROM {t}"
        )
        for c, dom in DOMAINS.get(t, {}).items():
            canon = ", ".join(f"'{v}'" for v in dom)
            parts.append(f"SELECT 'unclean_text:{t}.{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({canon})) FROM {t}")
            parts.append(f"SELECT 'bad_domain:{t}.{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND lower(trim({c})) NOT IN ({_lower_list(dom)})) FROM {t}")
    for t in FACT_TABLES:
        parts.append(
            f"SELECT 'orphan_loan:{t}', count(*) FROM {t} x WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = x.loan_id)"
        )
    parts.append("SELECT 'orphan_customer', count(*) FROM loans x WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = x.customer_id)")
    for t in ("contacts", "promises"):
        parts.append(
            f"SELECT 'orphan_agent:{t}', count(*) FROM {t} x WHERE x.agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = x.agent_id)"
        )
    parts.append(
        f"SELECT 'stale_bucket', count(*) FILTER (WHERE dpd IS NOT NULL AND dpd_bucket IS NOT NULL AND dpd_bucket <> {bucket_sql('dpd')}) FROM snapshots"
    )
    parts.append(
        "SELECT 'promise_without_connected_contact', count(DISTINCT ptp_id) FROM promises p WHERE NOT EXISTS ("
        f"SELECT 1 FROM contacts c WHERE c.loan_id = p.loan_id AND c.agent_id = p.agent_id AND CAST(c.contact_ts AS DATE) = p.created_date AND {is_sql('c.outcome', 'Connected')})"
    )
    return "SELECT rule, CAST(violations AS BIGINT) AS violations FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


VALIDATE_BOOK_SQL = _validate_sql()


def ingest_loan_book(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ten raw tables with declared schemas, drop exact repeats,
    quarantine unusable rows with their reasons and write clean tables in
    canonical spelling (facts partitioned by month). Returns counts per table.

    Layout under `out_dir`: `<table>/` clean rows and `_quarantine/<table>/`
    rejected rows with `_reason`. Each table's flagged rows are checkpointed
    once, so the two writes and the counts read the same materialised rows.
    """
    book = Book(spark, book_dir)
    out_dir = out_dir or job_dir(spark, "ingest_loan_book")
    loan_ids = book.raw("loans").select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    stats = []
    for t in BOOK_TABLES:
        raw = book.raw(t)
        rows_read = raw.count()
        flagged = flag_rows(t, raw.distinct(), loan_ids).checkpoint()
        clean = conform_clean(t, flagged.where(F.col("_reason").isNull()).drop("_reason"))
        writer = clean.write.mode("overwrite")
        if t in MONTH_COLUMN:
            writer = writer.partitionBy("month")
        writer.parquet(f"{out_dir}/{t}")
        flagged.where(F.col("_reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/_quarantine/{t}")
        c = flagged.agg(
            F.count(F.lit(1)).alias("distinct_rows"), F.count_if(F.col("_reason").isNotNull()).alias("quarantined")
        ).collect()[0]
        stats.append((t, rows_read, rows_read - c.distinct_rows, c.quarantined, c.distinct_rows - c.quarantined))
    schema = "table_name string, rows_read long, rows_repeated long, rows_quarantined long, rows_written long"
    return spark.createDataFrame(stats, schema)


def _ingest_sql() -> str:
    parts = []
    for t in BOOK_TABLES:
        conds = [f"{c} IS NULL" for c in REQUIRED[t]]
        conds += [f"({c} IS NOT NULL AND lower(trim({c})) NOT IN ({_lower_list(dom)}))" for c, dom in DOMAINS.get(t, {}).items()]
        if t in FACT_TABLES:
            conds.append("loan_id IS NULL OR loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)")
        bad = " OR ".join(f"({c})" for c in conds)
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_repeated, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {bad}) AS rows_quarantined"
        )
    body = "\nUNION ALL ".join(parts)
    return (
        "SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_repeated AS BIGINT) AS rows_repeated, "
        "CAST(rows_quarantined AS BIGINT) AS rows_quarantined, CAST(rows_read - rows_repeated - rows_quarantined AS BIGINT) AS rows_written "
        f"FROM (\n{body}\n)"
    )


INGEST_LOAN_BOOK_SQL = _ingest_sql()
