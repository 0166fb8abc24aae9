import numpy as np
import pytest

from loanbook.plans import models as plan
from tests.oracle import run_sql


def _auc(scores, labels):
    scores, labels = np.asarray(scores, float), np.asarray(labels, int)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


ACTUAL_ROLL = """
WITH c AS (SELECT * FROM (SELECT *, CAST(snapshot_ts AS DATE) d, row_number() OVER (PARTITION BY loan_id, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) rn FROM snapshots) WHERE rn = 1),
b AS (SELECT loan_id, d, CASE WHEN dpd <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2 WHEN dpd <= 90 THEN 3 ELSE 4 END AS r FROM c WHERE dpd IS NOT NULL)
SELECT x.loan_id, CAST(y.r > x.r AS INT) AS rolled FROM b x JOIN b y ON x.loan_id = y.loan_id AND x.d = DATE '2023-12-31' AND y.d = DATE '2024-01-31'
"""


@pytest.mark.parametrize("book", ["mid_book"])
def test_roll_model_auc(spark, request, book):
    book_dir = request.getfixturevalue(book)
    scored = plan.roll_propensity_model(spark, book_dir).toPandas()
    assert scored.loan_id.is_unique and scored.roll_probability.between(0, 1).all()
    truth = run_sql(book_dir, ACTUAL_ROLL).merge(scored, on="loan_id")
    assert _auc(truth.roll_probability, truth.rolled) >= 0.65


@pytest.mark.parametrize("book", ["mid_book"])
def test_ptp_model_auc(spark, request, book):
    book_dir = request.getfixturevalue(book)
    scored = plan.ptp_keep_propensity(spark, book_dir).toPandas()
    assert scored.ptp_id.is_unique and scored.keep_probability.between(0, 1).all()
    truth = run_sql(book_dir, """SELECT DISTINCT ptp_id, CAST(lower(trim(ptp_status)) = 'kept' AS INT) AS kept FROM promises
        WHERE created_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND lower(trim(ptp_status)) IN ('kept', 'broken')""")
    truth = truth.merge(scored, on="ptp_id")
    assert _auc(truth.keep_probability, truth.kept) >= 0.60


def _pairwise_promise_features(p, snapshots, promises, contacts):
    """The snapshot, earlier-promise and contact features by brute-force pair joins."""
    from pyspark.sql import functions as F

    from loanbook.functions.text import is_value

    snap = (
        p.alias("p").join(snapshots.alias("s"), (F.col("p.loan_id") == F.col("s.loan_id")) & (F.col("s.as_of_date") <= F.col("p.created_date")))
        .groupBy("p.ptp_id").agg(F.max_by("s.dpd", "s.as_of_date").alias("reported_dpd"))
    )
    kept = (F.col("e.ptp_status") == "Kept") & F.coalesce(F.col("e.paid_date") <= F.col("p.created_date"), F.lit(False))
    earlier = (
        p.alias("p").join(promises.alias("e"), (F.col("p.loan_id") == F.col("e.loan_id")) & (F.col("e.promised_date") < F.col("p.created_date")))
        .groupBy("p.ptp_id")
        .agg(F.count_if(kept).alias("earlier_kept"), F.count_if(F.col("e.ptp_status").isNotNull() & ~kept).alias("earlier_broken"))
    )
    cont = (
        p.alias("p").join(
            contacts.alias("c"),
            (F.col("p.loan_id") == F.col("c.loan_id")) & (F.col("c.contact_date") <= F.col("p.created_date"))
            & (F.col("c.contact_date") > F.date_sub(F.col("p.created_date"), 30)),
        )
        .groupBy("p.ptp_id")
        .agg(F.count(F.lit(1)).alias("attempts_30d"), F.count_if(is_value("c.outcome", "Connected")).alias("connected_30d"))
    )
    cols = ["reported_dpd", "earlier_kept", "earlier_broken", "attempts_30d", "connected_30d"]
    out = p.select("ptp_id").join(snap, "ptp_id", "left").join(earlier, "ptp_id", "left").join(cont, "ptp_id", "left")
    return out.select("ptp_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
def test_ptp_features_equal_pairwise_joins(spark, request, book):
    from pyspark.sql import functions as F

    from loanbook.operators.models import ptp_features
    from loanbook.sources.book import Book

    b = Book(spark, request.getfixturevalue(book))
    recent = b.promises.where("created_date >= '2024-01-01'")
    got = ptp_features(recent, b.promises, b.loans, b.snapshots, b.contacts, b.instalments)
    cols = ["reported_dpd", "earlier_kept", "earlier_broken", "attempts_30d", "connected_30d"]
    got = got.select("ptp_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    want = _pairwise_promise_features(recent, b.snapshots, b.promises, b.contacts)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_history_counts_promises_as_known_on_the_day(spark):
    import datetime as dt

    from loanbook.operators.models import promise_history_at

    day = dt.date(2023, 12, 31)
    rows = [(1, "Kept", dt.date(2023, 12, 20), dt.date(2023, 12, 21)), (1, "Kept", dt.date(2023, 12, 25), dt.date(2024, 1, 5)), (1, "Broken", dt.date(2023, 12, 1), None)]
    got = promise_history_at(spark.createDataFrame(rows, "loan_id long, ptp_status string, promised_date date, paid_date date"), [day]).first()
    assert (got.kept_90d, got.broken_90d) == (1, 2)


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
def test_instalment_features_equal_pairwise_joins(spark, request, book):
    from pyspark.sql import functions as F

    from loanbook.operators.models import ptp_features
    from loanbook.sources.book import Book

    b = Book(spark, request.getfixturevalue(book))
    cols = ["paid_90d", "unpaid_90d", "days_since_payment"]
    got = ptp_features(b.promises, b.promises, b.loans, b.snapshots, b.contacts, b.instalments).select("ptp_id", *[F.col(c).cast("int") for c in cols])
    paid = F.coalesce(F.col("payment_date") <= F.col("created_date"), F.lit(False))
    recent = F.col("due_date") > F.date_sub("created_date", 90)
    due = b.instalments.select("loan_id", "due_date", "payment_date")
    want = (
        b.promises.join(due, "loan_id").where("due_date <= created_date").groupBy("ptp_id", "created_date")
        .agg(F.count_if(recent & paid).alias("paid_90d"), F.count_if(recent & ~paid).alias("unpaid_90d"), F.max(F.when(paid, F.col("payment_date"))).alias("last"))
        .withColumn("days_since_payment", F.datediff("created_date", "last"))
    )
    none = {"paid_90d": 0, "unpaid_90d": 0, "days_since_payment": 999}
    want = b.promises.select("ptp_id").join(want, "ptp_id", "left").select("ptp_id", *[F.coalesce(F.col(c), F.lit(none[c])).cast("int").alias(c) for c in cols])
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize(("model", "features"), [("ptp_keep_propensity", "promise_features"), ("roll_propensity_model", "roll_features")])
def test_models_read_features_computed_once(spark, small_book, model, features):
    scored = getattr(plan, model)(spark, small_book)
    assert scored.inputFiles() and all(f"/{features}-" in file for file in scored.inputFiles())
