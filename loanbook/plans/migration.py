"""Jobs on reported month-end snapshots: buckets, migration, roll rates, trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.buckets import dpd_bucket
from loanbook.operators import migration as mig
from loanbook.operators.delinquency import transition_counts
from loanbook.plans.sqltext import PRODUCTS, bucket_sql, canon_sql, monthly_pairs_cte, snapshots_cte
from loanbook.sources.book import Book

REPORT_DATE = dt.date(2024, 1, 31)

_PRODUCT_SQL = canon_sql("l.product_type", PRODUCTS)


def snapshot_buckets(spark: SparkSession, book_dir: str) -> DataFrame:
    """Snapshots conformed to one row per loan and date, with the bucket recomputed
    from DPD and a flag where the reported bucket is stale."""
    s = Book(spark, book_dir).snapshots.withColumn("dpd_bucket", dpd_bucket("dpd"))
    stale = F.coalesce(F.col("reported_bucket") != F.col("dpd_bucket"), F.lit(False))
    return s.select(
        "loan_id", "as_of_date", "dpd", "reported_bucket", "dpd_bucket", stale.alias("stale"), "outstanding_amount"
    )


SNAPSHOT_BUCKETS_SQL = f"""
WITH {snapshots_cte()}
SELECT loan_id, as_of_date, dpd, reported_bucket, {bucket_sql('dpd')} AS dpd_bucket,
       coalesce(reported_bucket <> {bucket_sql('dpd')}, false) AS stale, outstanding_amount
FROM conformed
"""


def dpd_migration(spark: SparkSession, book_dir: str) -> DataFrame:
    """Each loan's move between consecutive monthly snapshots: buckets, DPD change
    and movement (rolled, stayed, improved or cured)."""
    pairs = mig.monthly_pairs(Book(spark, book_dir).snapshots)
    return pairs.select("loan_id", "from_date", "to_date", "from_bucket", "to_bucket", "dpd_change", "movement")


_MOVEMENT_SQL = """CASE
  WHEN from_bucket = to_bucket THEN 'stayed'
  WHEN array_position(['0','1-30','31-60','61-90','90+'], to_bucket) > array_position(['0','1-30','31-60','61-90','90+'], from_bucket) THEN 'rolled'
  WHEN to_bucket = '0' THEN 'cured'
  ELSE 'improved' END"""

DPD_MIGRATION_SQL = f"""
WITH {snapshots_cte()}, {monthly_pairs_cte()}
SELECT loan_id, from_date, to_date, from_bucket, to_bucket, to_dpd - from_dpd AS dpd_change,
       {_MOVEMENT_SQL} AS movement
FROM pairs
"""


def _with_product(book: Book, df: DataFrame) -> DataFrame:
    products = book.loans.select("loan_id", "product_type")
    return df.join(products, "loan_id", "left")


def transition_matrix(spark: SparkSession, book_dir: str) -> DataFrame:
    """Pooled bucket-to-bucket counts and probabilities per product over all
    monthly pairs of reported snapshots."""
    book = Book(spark, book_dir)
    pairs = _with_product(book, mig.monthly_pairs(book.snapshots))
    out = transition_counts(pairs, by=["product_type"])
    return out.select("product_type", "from_bucket", "to_bucket", "transitions", "probability")


TRANSITION_MATRIX_SQL = f"""
WITH {snapshots_cte()}, {monthly_pairs_cte()}
SELECT {_PRODUCT_SQL} AS product_type, p.from_bucket, p.to_bucket, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY {_PRODUCT_SQL}, p.from_bucket) AS probability
FROM pairs p LEFT JOIN loans l ON l.loan_id = p.loan_id
GROUP BY 1, 2, 3
"""


def roll_rates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per month and starting bucket: movement counts, roll and cure rates and the
    balance-weighted roll rate."""
    return mig.roll_rates(mig.monthly_pairs(Book(spark, book_dir).snapshots), by=["to_date"])


ROLL_RATES_SQL = f"""
WITH {snapshots_cte()}, {monthly_pairs_cte()},
moves AS (SELECT *, {_MOVEMENT_SQL} AS movement FROM pairs)
SELECT to_date, from_bucket, count(*) AS loans,
       count(*) FILTER (WHERE movement = 'rolled') AS rolled,
       count(*) FILTER (WHERE movement = 'stayed') AS stayed,
       count(*) FILTER (WHERE movement = 'improved') AS improved,
       count(*) FILTER (WHERE movement = 'cured') AS cured,
       count(*) FILTER (WHERE movement = 'rolled') / count(*) AS roll_rate,
       count(*) FILTER (WHERE movement = 'cured') / count(*) AS cure_rate,
       CAST(coalesce(sum(from_outstanding) FILTER (WHERE movement = 'rolled'), 0) AS DOUBLE)
         / CAST(nullif(sum(from_outstanding), 0) AS DOUBLE) AS balance_roll_rate
FROM moves GROUP BY to_date, from_bucket
"""


def bucket_entry_date(spark: SparkSession, book_dir: str) -> DataFrame:
    """First date of each snapshot's unbroken run in its bucket, and the run length so far."""
    return mig.bucket_runs(Book(spark, book_dir).snapshots)


BUCKET_ENTRY_DATE_SQL = f"""
WITH {snapshots_cte()},
b AS (
  SELECT loan_id, as_of_date, {bucket_sql('dpd')} AS dpd_bucket,
         row_number() OVER (PARTITION BY loan_id ORDER BY as_of_date) AS rn
  FROM conformed
),
s AS (
  SELECT *, dpd_bucket IS NOT NULL AND (lag(dpd_bucket) OVER (PARTITION BY loan_id ORDER BY as_of_date) IS NULL
            OR lag(dpd_bucket) OVER (PARTITION BY loan_id ORDER BY as_of_date) <> dpd_bucket) AS start
  FROM b
),
r AS (
  SELECT *, max(CASE WHEN start THEN rn END) OVER (PARTITION BY loan_id ORDER BY as_of_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_rn,
            max(CASE WHEN start THEN as_of_date END) OVER (PARTITION BY loan_id ORDER BY as_of_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_date
  FROM s
)
SELECT loan_id, as_of_date, dpd_bucket,
       CASE WHEN dpd_bucket IS NOT NULL THEN start_date END AS bucket_entry_date,
       CAST(CASE WHEN dpd_bucket IS NOT NULL THEN rn - start_rn + 1 END AS INTEGER) AS periods_in_bucket
FROM r
"""


def max_dpd_to_date(spark: SparkSession, book_dir: str) -> DataFrame:
    """Worst DPD shown so far at every snapshot date beside the reported lifetime maximum."""
    book = Book(spark, book_dir)
    running = mig.running_max_dpd(book.snapshots)
    reported = book.loans.select("loan_id", F.col("max_dpd_ever").alias("reported_max"))
    return running.join(reported, "loan_id", "left").select(
        "loan_id",
        "as_of_date",
        "dpd",
        "max_dpd_to_date",
        "reported_max",
        (F.col("max_dpd_to_date") > F.col("reported_max")).alias("exceeds_reported"),
    )


MAX_DPD_TO_DATE_SQL = f"""
WITH {snapshots_cte()},
r AS (
  SELECT loan_id, as_of_date, dpd,
         max(dpd) OVER (PARTITION BY loan_id ORDER BY as_of_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_dpd_to_date
  FROM conformed
)
SELECT r.loan_id, r.as_of_date, r.dpd, r.max_dpd_to_date, l.max_dpd_ever AS reported_max,
       r.max_dpd_to_date > l.max_dpd_ever AS exceeds_reported
FROM r LEFT JOIN loans l ON l.loan_id = r.loan_id
"""


def dpd_trend(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per snapshot date and product: delinquent share and mean DPD with the change
    since the product's previous snapshot date."""
    book = Book(spark, book_dir)
    return mig.dpd_trend(_with_product(book, book.snapshots), by=["product_type"])


DPD_TREND_SQL = f"""
WITH {snapshots_cte()},
a AS (
  SELECT c.as_of_date, {_PRODUCT_SQL} AS product_type, count(*) AS loans,
         count(*) FILTER (WHERE c.dpd > 0) AS delinquent,
         count(*) FILTER (WHERE c.dpd > 0) / nullif(count(c.dpd), 0) AS delinquent_share,
         avg(c.dpd) AS mean_dpd
  FROM conformed c LEFT JOIN loans l ON l.loan_id = c.loan_id
  GROUP BY 1, 2
)
SELECT as_of_date, product_type, loans, delinquent, delinquent_share, mean_dpd,
       delinquent_share - lag(delinquent_share) OVER (PARTITION BY product_type ORDER BY as_of_date) AS share_change,
       mean_dpd - lag(mean_dpd) OVER (PARTITION BY product_type ORDER BY as_of_date) AS mean_dpd_change
FROM a
"""


def roll_forward_projection(spark: SparkSession, book_dir: str, start_date: dt.date = REPORT_DATE, steps: int = 6) -> DataFrame:
    """The bucket mix 0..steps months ahead under the pooled monthly transition matrix,
    starting from the mix of reported DPD on `start_date`."""
    snaps = Book(spark, book_dir).snapshots
    start = snaps.where((F.col("as_of_date") == F.lit(start_date)) & F.col("dpd").isNotNull()).withColumn(
        "bucket", dpd_bucket("dpd")
    )
    matrix = mig.pooled_matrix(mig.monthly_pairs(snaps))
    counts = start.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    proj = mig.project_mix(counts, matrix, steps)
    return proj.select(F.col("months_ahead").cast("int"), "bucket", "share", "expected_loans")


def months_to_npa(spark: SparkSession, book_dir: str, horizon: int = 12) -> DataFrame:
    """Expected months for a loan in each bucket to first reach 90+, from the pooled
    monthly transition chain, and the chance of reaching it within `horizon` months."""
    matrix = mig.pooled_matrix(mig.monthly_pairs(Book(spark, book_dir).snapshots))
    return mig.months_to_bucket(matrix, "90+", horizon)
