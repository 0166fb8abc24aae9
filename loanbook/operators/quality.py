"""Data-quality rules over the raw book, and the ingest that applies them.

`validation_counts` states every rule as one aggregate per table (plus one
anti-join per reference), so each table is scanned once for all its column
rules. `flag_rows` gives each distinct raw row the reasons it cannot be loaded;
the ingest writes the clean rows and quarantines the rest with their reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.buckets import dpd_bucket
from loanbook.functions.text import canonical, in_domain, is_canonical, is_value
from loanbook.schemas import BOOK_TABLES, DOMAINS, FACT_TABLES, MONTH_COLUMN, REQUIRED


def _rule_rows(agg_row: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (rule, violations) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg_row.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, violations)")


def _orphans(child: DataFrame, key: str, parent_keys: DataFrame, rule: str) -> DataFrame:
    """Rows of `child` whose `key` is null or missing from `parent_keys`. Rows are
    counted per key first (combined map-side), so a key holding a large share of
    the rows reaches the anti-join as one row."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(parent_keys, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def validation_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations of every rule over the raw tables: one row per rule."""
    parts = []
    for t in BOOK_TABLES:
        df = raw[t]
        first = df.columns[0]
        aggs: list[Column] = [
            F.coalesce(
                F.count(F.lit(1))
                - F.count_distinct(F.col(first))
                - F.max(F.col(first).isNull().cast("int")).cast("long"),
                F.lit(0).cast("long"),
            ).alias(f"repeated_key:{t}")
        ]
        for c, dom in DOMAINS.get(t, {}).items():
            present = F.col(c).isNotNull()
            aggs.append(F.count_if(present & ~is_canonical(c, dom)).alias(f"unclean_text:{t}.{c}"))
            aggs.append(F.count_if(present & ~in_domain(c, dom)).alias(f"bad_domain:{t}.{c}"))
        names = [f"repeated_key:{t}"] + [n for c in DOMAINS.get(t, {}) for n in (f"unclean_text:{t}.{c}", f"bad_domain:{t}.{c}")]
        if t == "snapshots":
            aggs.append(F.count_if(F.col("dpd").isNotNull() & F.col("dpd_bucket").isNotNull() & (F.col("dpd_bucket") != dpd_bucket("dpd"))).alias("stale_bucket"))
            names.append("stale_bucket")
        parts.append(_rule_rows(df.agg(*aggs), names))

    loan_ids = raw["loans"].select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    for t in FACT_TABLES:
        parts.append(_orphans(raw[t], "loan_id", loan_ids, f"orphan_loan:{t}"))

    customer_ids = raw["customers"].select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    parts.append(_orphans(raw["loans"], "customer_id", customer_ids, "orphan_customer"))
    agent_ids = raw["agents"].select("agent_id").where(F.col("agent_id").isNotNull()).distinct()
    for t in ("contacts", "promises"):
        parts.append(_orphans(raw[t].where(F.col("agent_id").isNotNull()), "agent_id", agent_ids, f"orphan_agent:{t}"))

    connected = (
        raw["contacts"].where(is_value("outcome", "Connected"))
        .select("loan_id", "agent_id", F.to_date("contact_ts").alias("created_date"))
        .distinct()
    )
    unmatched = raw["promises"].select("ptp_id", "loan_id", "agent_id", "created_date").join(
        connected, ["loan_id", "agent_id", "created_date"], "left_anti"
    )
    parts.append(
        unmatched.agg(F.count_distinct("ptp_id").alias("violations")).select(
            F.lit("promise_without_connected_contact").alias("rule"), "violations"
        )
    )
    return reduce(DataFrame.unionByName, parts).select("rule", F.col("violations").cast("long"))


def flag_rows(table: str, distinct_rows: DataFrame, loan_ids: DataFrame | None) -> DataFrame:
    """Distinct raw rows with `_reason`: null when the row can be loaded, else the
    failed checks (missing required value, unknown loan, value outside domain)."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED[table]]
    reasons += [
        F.when(F.col(c).isNotNull() & ~in_domain(c, dom), F.lit(f"domain:{c}")) for c, dom in DOMAINS.get(table, {}).items()
    ]
    df = distinct_rows
    if loan_ids is not None and table in FACT_TABLES:
        known = loan_ids.select("loan_id", F.lit(True).alias("_known"))
        df = df.join(known, "loan_id", "left")
        reasons.append(F.when(F.col("_known").isNull(), F.lit("orphan:loan_id")))
    reason = F.concat_ws(";", *reasons)
    return df.select(*distinct_rows.columns, F.when(reason != "", reason).alias("_reason"))


def conform_clean(table: str, clean: DataFrame) -> DataFrame:
    """Clean rows in canonical category spelling, with the month partition column
    for fact tables."""
    cols = {c: canonical(c, dom) for c, dom in DOMAINS.get(table, {}).items()}
    out = clean.withColumns(cols) if cols else clean
    if table in MONTH_COLUMN:
        out = out.withColumn("month", F.trunc(F.to_date(F.col(MONTH_COLUMN[table])), "month"))
    return out
