import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.functions.buckets import BUCKETS
from loanbook.plans import migration as plan
from tests.oracle import run_sql

POOLED_SQL = """
WITH {snap}, {pairs}
SELECT from_bucket, to_bucket, count(*) AS n FROM pairs GROUP BY 1, 2
"""


def _matrix(book_dir):
    from loanbook.plans.sqltext import monthly_pairs_cte, snapshots_cte

    pdf = run_sql(book_dir, POOLED_SQL.format(snap=snapshots_cte(), pairs=monthly_pairs_cte()))
    idx = {b: i for i, b in enumerate(BUCKETS)}
    m = np.zeros((5, 5))
    for r in pdf.itertuples():
        m[idx[r.from_bucket], idx[r.to_bucket]] = r.n
    for i in range(5):
        if m[i].sum() == 0:
            m[i, i] = 1
    return m / m.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
def test_projection_against_numpy(spark, request, book):
    book_dir = request.getfixturevalue(book)
    p = _matrix(book_dir)
    start = run_sql(book_dir, """
        SELECT dpd FROM (SELECT dpd, row_number() OVER (PARTITION BY loan_id, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) rn
        FROM snapshots WHERE CAST(snapshot_ts AS DATE) = DATE '2024-01-31') WHERE rn = 1 AND dpd IS NOT NULL""")
    d = start["dpd"].to_numpy()
    counts = np.array([(d <= 0).sum(), ((d > 0) & (d <= 30)).sum(), ((d > 30) & (d <= 60)).sum(),
                       ((d > 60) & (d <= 90)).sum(), (d > 90).sum()], dtype=float)
    got = {(r.months_ahead, r.bucket): (r.share, r.expected_loans) for r in plan.roll_forward_projection(spark, book_dir).collect()}
    vec = counts.copy()
    for k in range(7):
        for i, b in enumerate(BUCKETS):
            assert got[(k, b)][1] == pytest.approx(vec[i], rel=1e-9, abs=1e-9)
            assert got[(k, b)][0] == pytest.approx(vec[i] / counts.sum(), rel=1e-9, abs=1e-12)
        vec = vec @ p
    for k in range(7):
        assert sum(got[(k, b)][0] for b in BUCKETS) == pytest.approx(1.0)


def test_months_to_npa_against_numpy(spark, small_book):
    p = _matrix(small_book)
    p[4] = 0
    p[4, 4] = 1
    q = p[:4, :4]
    t = np.linalg.solve(np.eye(4) - q, np.ones(4))
    within = np.linalg.matrix_power(p, 12)[:4, 4]
    got = {r.bucket: r for r in plan.months_to_npa(spark, small_book).collect()}
    assert set(got) == set(BUCKETS[:4])
    for i, b in enumerate(BUCKETS[:4]):
        assert got[b].expected_months == pytest.approx(t[i], rel=1e-6)
        assert got[b].reach_within_12 == pytest.approx(within[i], rel=1e-9)
        assert got[b].expected_months >= 1


def test_migration_laws(spark, small_book):
    tm = plan.transition_matrix(spark, small_book)
    sums = tm.groupBy("product_type", "from_bucket").agg(F.sum("probability").alias("p")).collect()
    assert all(abs(r.p - 1) < 1e-9 for r in sums)
    mx = plan.max_dpd_to_date(spark, small_book)
    assert mx.where("dpd IS NOT NULL AND max_dpd_to_date < dpd").count() == 0


def test_slow_but_certain_chain_has_an_expected_time():
    import pandas as pd

    from loanbook.operators.migration import _hitting_times

    # 0.2% a month leave bucket 0; after that each month moves one bucket on: 500 + 3 months.
    steps = [("0", "0", 0.998), ("0", "1-30", 0.002), ("1-30", "31-60", 1.0), ("31-60", "61-90", 1.0), ("61-90", "90+", 1.0)]
    got = _hitting_times(pd.DataFrame(steps, columns=["from_bucket", "to_bucket", "p"]), "90+", 12).set_index("bucket")
    assert round(got.expected_months["0"], 6) == 503
    steps[4] = ("61-90", "61-90", 1.0)
    assert _hitting_times(pd.DataFrame(steps, columns=["from_bucket", "to_bucket", "p"]), "90+", 12).expected_months.isna().all()
