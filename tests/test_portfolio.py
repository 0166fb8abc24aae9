import numpy as np
import pytest

from loanbook.plans import portfolio as plan
from tests.oracle import run_sql


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
def test_quantile_ranks_within_bound(spark, request, book):
    book_dir = request.getfixturevalue(book)
    exact = run_sql(book_dir, f"""
        SELECT {plan._PRODUCT} AS product_type, current_dpd FROM loans
        WHERE {plan._LIVE} AND current_dpd IS NOT NULL""")
    got = plan.approx_dpd_quantiles(spark, book_dir).collect()
    assert {r.product_type for r in got} == set(exact.product_type)
    for r in got:
        vals = np.sort(exact.loc[exact.product_type == r.product_type, "current_dpd"].to_numpy())
        n = len(vals)
        assert r.loans == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            # some rank of v (1-based lo+1 .. hi) falls inside (q +/- 0.01) * n
            assert lo + 1 <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n - 1


def test_slices_add_up(spark, small_book):
    rows = plan.portfolio_slices(spark, small_book).collect()
    total = [r for r in rows if r.grouping_id == 7]
    assert len(total) == 1
    for gid in range(8):
        part = [r for r in rows if r.grouping_id == gid]
        assert sum(r.loans for r in part) == total[0].loans
