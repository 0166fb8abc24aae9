import datetime as dt

import pytest
from pyspark.sql import functions as F
from loanbook.plans import delinquency as plan
from tests.oracle import assert_frames_match, run_sql


def _golden(spark):
    """Four loans owing 1000 on the 10th of January to April 2024 (worked by hand)."""
    loans = spark.createDataFrame(
        [(i, dt.date(2023, 12, 10)) for i in (1, 2, 3, 4)], "loan_id long, disbursement_date date"
    )
    rows = []
    iid = 0
    due = [dt.date(2024, m, 10) for m in (1, 2, 3, 4)]
    for loan in (1, 2, 3, 4):
        for k, d in enumerate(due):
            iid += 1
            paid, pdate = None, None
            if loan == 1:
                paid, pdate = 1000, d
            elif loan == 3 and k < 2:
                paid, pdate = 1000, dt.date(2024, 2, 15)
            elif loan == 3 and k == 2:
                paid, pdate = 1000, d
            elif loan == 4:
                paid, pdate = (400 if k == 1 else 1000), d
            rows.append((iid, loan, d, 1000, paid, pdate))
    inst = spark.createDataFrame(
        rows, "instalment_id long, loan_id long, due_date date, amount_due int, amount_paid int, payment_date date"
    ).withColumns({"amount_due": F.col("amount_due").cast("decimal(18,2)"), "amount_paid": F.col("amount_paid").cast("decimal(18,2)")})
    # An exact repeat must not change anything.
    return loans, inst.unionByName(inst.filter("instalment_id = 6"))


GOLDEN_DATES = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
def test_transition_matrix_matches_sql(spark, book, request):
    book_dir = request.getfixturevalue(book)
    df = plan.monthly_transition_matrix(spark, book_dir)
    assert_frames_match(df, run_sql(book_dir, plan.MONTHLY_TRANSITION_MATRIX_SQL))
    sums = df.groupBy("from_bucket").agg(F.sum("probability").alias("p")).collect()
    assert all(abs(r.p - 1) < 1e-9 for r in sums)


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
def test_dpd_history_matches_sql(spark, book, request):
    book_dir = request.getfixturevalue(book)
    assert_frames_match(plan.current_dpd_history(spark, book_dir), run_sql(book_dir, plan.CURRENT_DPD_HISTORY_SQL))
