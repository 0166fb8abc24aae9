"""Row expansion: instalment schedules, month-end spines and the calendar dimension.

Every expansion is a `Generate` over the row it expands (`explode(sequence)`),
so it runs inside the scan's stage with no shuffle. Counts of zero or below are
guarded first, because `sequence(1, 0)` counts down instead of being empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Principal and interest shares of the EMI.
EMI_SHARES = (0.7, 0.3)


def _numbers(n_col: str) -> F.Column:
    n = F.col(n_col)
    return F.explode(F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")))


def schedule_monthly(loans: DataFrame, shares: Sequence[float] = EMI_SHARES) -> DataFrame:
    """Instalments 1..tenure, due that many calendar months after disbursement
    (clamped to month end). EMI is the amount over the tenure truncated to whole
    rupees; principal and interest are each truncated in double precision, and
    the residue is what truncation leaves over."""
    rows = loans.select("loan_id", "disbursement_date", "loan_amount", "tenure_months", _numbers("tenure_months").alias("instalment_no"))
    emi = F.floor(F.col("loan_amount") / F.col("tenure_months")).cast("decimal(18,2)")
    p_share, i_share = (F.lit(float(s)) for s in shares)
    out = rows.select(
        "loan_id",
        F.col("instalment_no").cast("int"),
        F.add_months("disbursement_date", F.col("instalment_no")).alias("due_date"),
        emi.alias("emi"),
    )
    out = out.withColumn("principal_due", F.floor(F.col("emi").cast("double") * p_share).cast("decimal(18,2)")).withColumn(
        "interest_due", F.floor(F.col("emi").cast("double") * i_share).cast("decimal(18,2)")
    )
    return out.withColumn("residue", (F.col("emi") - F.col("principal_due") - F.col("interest_due")).cast("decimal(18,2)"))


def schedule_fixed_days(loans: DataFrame, step_days: int = 30) -> DataFrame:
    """Instalments 1..tenure every `step_days` days from disbursement (the first on
    the disbursement day), amount rounded half-up to two places."""
    rows = loans.select("loan_id", "disbursement_date", "loan_amount", "tenure_months", _numbers("tenure_months").alias("instalment_no"))
    return rows.select(
        "loan_id",
        F.col("instalment_no").cast("int"),
        F.date_add("disbursement_date", (F.col("instalment_no") - 1) * step_days).alias("due_date"),
        F.round(F.col("loan_amount") / F.col("tenure_months"), 2).cast("decimal(18,2)").alias("amount_due"),
    )


def month_spine(loans: DataFrame, last: dt.date) -> DataFrame:
    """One row per loan and month end from its disbursement month to `last`'s month."""
    first = F.trunc("disbursement_date", "month")
    months = F.months_between(F.trunc(F.lit(last), "month"), first).cast("int")
    rows = loans.select(
        "loan_id",
        first.alias("_first"),
        F.explode(F.when(months >= 0, F.sequence(F.lit(0), months)).otherwise(F.array().cast("array<int>"))).alias("months_on_book"),
    )
    return rows.select(
        "loan_id", F.last_day(F.add_months("_first", F.col("months_on_book"))).alias("as_of_date"), F.col("months_on_book").cast("int")
    )


def calendar(span: DataFrame) -> DataFrame:
    """A row per day from `first` to `last` of a one-row span frame, with calendar attributes."""
    days = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    iso = ((F.dayofweek(d) + 5) % 7) + 1
    return days.select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        iso.alias("iso_weekday"),
        F.trunc(d, "month").alias("month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        iso.isin(6, 7).alias("is_weekend"),
    )


def date_span(columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Earliest and latest non-null date over (frame, date column) pairs. Pairs of
    the same frame share one scan: each frame is reduced to one row by partial
    aggregation over all its columns before the union."""
    by_frame: dict[int, tuple[DataFrame, list[str]]] = {}
    for df, c in columns:
        by_frame.setdefault(id(df), (df, []))[1].append(c)
    parts = []
    for df, cols in by_frame.values():
        aggs = [a for c in cols for a in (F.min(F.to_date(F.col(c))), F.max(F.to_date(F.col(c))))]
        row = df.agg(*aggs)
        lows, highs = row.columns[0::2], row.columns[1::2]
        lo = F.least(*lows) if len(lows) > 1 else F.col(lows[0])
        hi = F.greatest(*highs) if len(highs) > 1 else F.col(highs[0])
        parts.append(row.select(lo.alias("lo"), hi.alias("hi")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(F.min("lo").alias("first"), F.max("hi").alias("last")).where(F.col("first").isNotNull())
