"""DPD migration over reported month-end snapshots.

Input is the conformed snapshot table (`loanbook.sources.book.conform_snapshots`):
one row per loan and calendar date. Every operator here works per loan, so the
snapshots are hash-partitioned by loan once and each window below reuses that
partitioning; a loan's rows are bounded by its months on book, so no window
partition can grow with the book.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.buckets import BUCKETS, bucket_rank, dpd_bucket

MOVEMENTS = ("stayed", "rolled", "improved", "cured")


def by_loan(snapshots: DataFrame) -> DataFrame:
    """Hash-partition conformed snapshots by loan for the per-loan windows."""
    return snapshots.repartition("loan_id")


def movement(from_bucket: Column, to_bucket: Column) -> Column:
    """'stayed' same bucket, 'rolled' worse, 'cured' to '0' from worse, else 'improved'."""
    fr, tr = bucket_rank(from_bucket), bucket_rank(to_bucket)
    return (
        F.when(fr.isNull() | tr.isNull(), F.lit(None).cast("string"))
        .when(fr == tr, "stayed")
        .when(tr > fr, "rolled")
        .when(tr == 0, "cured")
        .otherwise("improved")
    )


def monthly_pairs(snapshots: DataFrame) -> DataFrame:
    """Pairs of one loan's rows in consecutive calendar months, both with a DPD.

    A month with several dates is represented by its latest date; a pair across
    a missing month is dropped. Columns: loan_id, from_date, to_date, from_dpd,
    to_dpd, from_bucket, to_bucket, from_outstanding, dpd_change, movement.
    """
    s = by_loan(snapshots).withColumn("month", F.trunc("as_of_date", "month"))
    latest = F.max_by(F.struct("as_of_date", "dpd", "outstanding_amount"), F.col("as_of_date"))
    monthly = s.groupBy("loan_id", "month").agg(latest.alias("m")).select("loan_id", "month", "m.*")
    w = Window.partitionBy("loan_id").orderBy("month")
    paired = monthly.select(
        "loan_id",
        F.lag("month").over(w).alias("prev_month"),
        "month",
        F.lag("as_of_date").over(w).alias("from_date"),
        F.col("as_of_date").alias("to_date"),
        F.lag("dpd").over(w).alias("from_dpd"),
        F.col("dpd").alias("to_dpd"),
        F.lag("outstanding_amount").over(w).alias("from_outstanding"),
    ).where(
        (F.col("prev_month") == F.add_months("month", -1))
        & F.col("from_dpd").isNotNull()
        & F.col("to_dpd").isNotNull()
    )
    return paired.select(
        "loan_id",
        "from_date",
        "to_date",
        "from_dpd",
        "to_dpd",
        dpd_bucket("from_dpd").alias("from_bucket"),
        dpd_bucket("to_dpd").alias("to_bucket"),
        "from_outstanding",
        (F.col("to_dpd") - F.col("from_dpd")).alias("dpd_change"),
    ).withColumn("movement", movement(F.col("from_bucket"), F.col("to_bucket")))


def roll_rates(pairs: DataFrame, by: Sequence[str] = ("to_date",)) -> DataFrame:
    """Per group and from-bucket: counts of each movement, roll and cure rates by
    count, and the rolled share of opening balance."""
    rolled = F.col("movement") == "rolled"
    bal = F.sum("from_outstanding")
    out = pairs.groupBy(*by, "from_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(rolled).alias("rolled"),
        F.count_if(F.col("movement") == "stayed").alias("stayed"),
        F.count_if(F.col("movement") == "improved").alias("improved"),
        F.count_if(F.col("movement") == "cured").alias("cured"),
        F.sum(F.when(rolled, F.col("from_outstanding"))).alias("_rolled_bal"),
        bal.alias("_bal"),
    )
    return out.select(
        *by,
        "from_bucket",
        "loans",
        "rolled",
        "stayed",
        "improved",
        "cured",
        (F.col("rolled") / F.col("loans")).alias("roll_rate"),
        (F.col("cured") / F.col("loans")).alias("cure_rate"),
        F.when(
            F.col("_bal") != 0, F.coalesce(F.col("_rolled_bal"), F.lit(0)).cast("double") / F.col("_bal").cast("double")
        ).alias("balance_roll_rate"),
    )


def bucket_runs(snapshots: DataFrame) -> DataFrame:
    """First date and length so far of each row's unbroken run in one bucket.

    Runs follow the loan's rows in date order, ignoring calendar gaps; a row
    with a null bucket has no run and breaks the one before it.
    """
    s = by_loan(snapshots).withColumn("dpd_bucket", dpd_bucket("dpd"))
    w = Window.partitionBy("loan_id").orderBy("as_of_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("dpd_bucket").over(w)
    s = s.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_start", F.col("dpd_bucket").isNotNull() & (prev.isNull() | (prev != F.col("dpd_bucket")))
    )
    s = s.withColumn("_start_rn", F.max(F.when(F.col("_start"), F.col("_rn"))).over(running)).withColumn(
        "_start_date", F.max(F.when(F.col("_start"), F.col("as_of_date"))).over(running)
    )
    has = F.col("dpd_bucket").isNotNull()
    return s.select(
        "loan_id",
        "as_of_date",
        "dpd_bucket",
        F.when(has, F.col("_start_date")).alias("bucket_entry_date"),
        F.when(has, F.col("_rn") - F.col("_start_rn") + 1).cast("int").alias("periods_in_bucket"),
    )


def running_max_dpd(snapshots: DataFrame) -> DataFrame:
    """Worst non-null DPD of each loan up to and including each date."""
    w = Window.partitionBy("loan_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_loan(snapshots).select("loan_id", "as_of_date", "dpd", F.max("dpd").over(w).alias("max_dpd_to_date"))


def dpd_trend(snapshots_with_group: DataFrame, by: Sequence[str] = ("product_type",)) -> DataFrame:
    """Per date and group: loans, delinquent count and share, mean DPD, and the
    change of share and mean since the group's previous date."""
    agg = snapshots_with_group.groupBy("as_of_date", *by).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("dpd") > 0).alias("delinquent"),
        F.count("dpd").alias("_known"),
        F.avg("dpd").alias("mean_dpd"),
    )
    agg = agg.withColumn(
        "delinquent_share", F.when(F.col("_known") > 0, F.col("delinquent") / F.col("_known"))
    )
    # The window runs over the aggregated series: one row per date and group.
    w = Window.partitionBy(*by).orderBy("as_of_date")
    return agg.select(
        "as_of_date",
        *by,
        "loans",
        "delinquent",
        "delinquent_share",
        "mean_dpd",
        (F.col("delinquent_share") - F.lag("delinquent_share").over(w)).alias("share_change"),
        (F.col("mean_dpd") - F.lag("mean_dpd").over(w)).alias("mean_dpd_change"),
    )


def pooled_matrix(pairs: DataFrame) -> DataFrame:
    """Pooled transition probabilities over all pairs; a bucket never left keeps
    itself with probability 1. At most 25 rows."""
    counts = pairs.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("from_bucket")
    p = counts.select("from_bucket", "to_bucket", (F.col("n") / F.sum("n").over(w)).alias("p"))
    spark = pairs.sparkSession
    buckets = spark.createDataFrame([(b,) for b in BUCKETS], "from_bucket string")
    stay = buckets.join(p.select("from_bucket").distinct(), "from_bucket", "left_anti").select(
        "from_bucket", F.col("from_bucket").alias("to_bucket"), F.lit(1.0).alias("p")
    )
    return p.unionByName(stay)


def project_mix(start_counts: DataFrame, matrix: DataFrame, steps: int = 6) -> DataFrame:
    """Expected loans and share per bucket after 0..steps applications of the matrix.

    `start_counts` has (bucket, n); `matrix` has (from_bucket, to_bucket, p) with
    rows summing to 1, so the total is preserved. Both are at most 25 rows: one
    global aggregate gathers them into a single row as a dense 5x5 matrix and a
    start vector, and the steps are vector-matrix products written with array
    functions, so the whole projection runs in one JVM expression with no join.
    """
    n = len(BUCKETS)
    tagged = start_counts.select(
        F.lit(None).cast("int").alias("i"), bucket_rank("bucket").alias("j"), F.col("n").cast("double").alias("v")
    ).unionByName(
        matrix.select(bucket_rank("from_bucket").alias("i"), bucket_rank("to_bucket").alias("j"), F.col("p").cast("double").alias("v"))
    )
    gathered = tagged.agg(
        F.collect_list(F.when(F.col("i").isNull() & F.col("j").isNotNull(), F.struct("j", "v"))).alias("start"),
        F.collect_list(F.when(F.col("i").isNotNull() & F.col("j").isNotNull(), F.struct("i", "j", "v"))).alias("cells"),
    )
    idx = F.sequence(F.lit(0), F.lit(n - 1))

    def entry(arr: Column, match) -> Column:
        return F.coalesce(F.aggregate(F.filter(arr, match), F.lit(0.0), lambda acc, e: acc + e["v"]), F.lit(0.0))

    dense = gathered.select(
        F.transform(idx, lambda j: entry(F.col("start"), lambda e: e["j"] == j)).alias("v0"),
        F.transform(idx, lambda i: F.transform(idx, lambda j: entry(F.col("cells"), lambda e: (e["i"] == i) & (e["j"] == j)))).alias("m"),
    )

    def step(v: Column) -> Column:
        return F.transform(idx, lambda j: F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + v[i] * F.col("m")[i][j]))

    months = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.array(F.col("v0")),
        lambda acc, _: F.concat(acc, F.array(step(F.element_at(acc, -1)))),
    )
    labels = F.array(*[F.lit(b) for b in BUCKETS])
    per_month = dense.select(F.posexplode(months).alias("months_ahead", "vec")).withColumn(
        "total", F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x)
    )
    return per_month.select(
        "months_ahead",
        F.posexplode("vec").alias("rank", "expected_loans"),
        "total",
    ).select(
        "months_ahead",
        F.element_at(labels, F.col("rank") + 1).alias("bucket"),
        "expected_loans",
        F.when(F.col("total") > 0, F.col("expected_loans") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )


def _hitting_times(pdf: pd.DataFrame, target: str, horizon: int) -> pd.DataFrame:
    idx = {b: i for i, b in enumerate(BUCKETS)}
    n = len(BUCKETS)
    p = np.zeros((n, n))
    for r in pdf.itertuples(index=False):
        p[idx[r.from_bucket], idx[r.to_bucket]] = r.p
    t = idx[target]
    p[t, :] = 0.0
    p[t, t] = 1.0
    within = np.linalg.matrix_power(p, horizon)[:, t]
    # The target is certain, however slow, from a bucket that leads only to buckets
    # from which it can be reached.
    leads = (p > 0) | np.eye(n, dtype=bool)
    leads = np.linalg.matrix_power(leads.astype(float), n) > 0
    sure = [i for i in range(n) if i != t and leads[leads[i], t].all()]
    times = {}
    if sure:
        q = p[np.ix_(sure, sure)]
        sol = np.linalg.solve(np.eye(len(sure)) - q, np.ones(len(sure)))
        times = {i: float(v) for i, v in zip(sure, sol)}
    rows = [
        (b, times.get(idx[b]), float(within[idx[b]])) for b in BUCKETS if b != target
    ]
    return pd.DataFrame(rows, columns=["bucket", "expected_months", f"reach_within_{horizon}"])


def months_to_bucket(matrix: DataFrame, target: str = "90+", horizon: int = 12) -> DataFrame:
    """Expected monthly steps to first reach `target` (absorbing) from each other
    bucket, null unless reached with certainty; and the chance of being there
    within `horizon` steps. The 25-row matrix is solved in one Arrow batch."""
    schema = f"bucket string, expected_months double, reach_within_{horizon} double"
    return matrix.groupBy(F.lit(1).alias("_g")).applyInPandas(
        lambda pdf: _hitting_times(pdf, target, horizon), schema=schema
    )
