import pytest

from loanbook.plans import collections as plan
from tests.oracle import run_sql


@pytest.mark.parametrize("book", ["mid_book", "odd_book"])
def test_approx_distinct_accounts_within_error(spark, request, book):
    book_dir = request.getfixturevalue(book)
    exact = run_sql(book_dir, """
        SELECT agent_id, CAST(date_trunc('month', contact_ts) AS DATE) AS month, count(DISTINCT loan_id) AS n
        FROM contacts WHERE agent_id IS NOT NULL GROUP BY 1, 2""")
    truth = {(r.agent_id, r.month.date() if hasattr(r.month, "date") else r.month): r.n for r in exact.itertuples()}
    got = {(r.agent_id, r.month): r.approx_accounts for r in plan.approx_distinct_accounts(spark, book_dir).collect()}
    assert set(got) == set(truth)
    for k, n in truth.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_funnel_never_grows(spark, small_book):
    for r in plan.collections_funnel(spark, small_book).collect():
        assert r.attempted >= r.connected >= r.promised >= r.kept


def test_branch_rates_are_ratios_of_sums(spark, small_book):
    rows = plan.branch_performance(spark, small_book).collect()
    assert sum(r.attempts for r in rows) == run_sql(small_book, "SELECT count(DISTINCT contact_id) n FROM contacts").n[0]
