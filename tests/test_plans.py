"""Jobs over a few months or columns read no more of the large fact tables than that."""

import re

import pytest

from loanbook.plans import collections, loans, promises, queues, risk

#: Job, fact table, column filtered in its scans, columns that no scan may read.
PRUNED = [
    (risk.early_warning_signals, "contacts", "contact_ts", {"remarks", "channel", "agent_id"}),
    (risk.early_warning_signals, "instalments", "due_date", {"principal_due", "payment_channel"}),
    (risk.escalation_queue, "contacts", "contact_ts", {"remarks", "duration_sec"}),
    (queues.early_warning_backtest, "snapshots", "snapshot_ts", {"loan_status"}),
    (loans.missed_emi_count, "instalments", "due_date", {"amount_paid", "payment_channel"}),
    (collections.branch_performance, "contacts", None, {"remarks", "contact_ts", "channel"}),
    (collections.channel_effectiveness, "contacts", None, {"remarks", "duration_sec"}),
    (promises.promises_from_contacts, "contacts", None, {"remarks", "channel"}),
    (promises.promise_payment_match, "instalments", "payment_date", {"payment_channel", "amount_due"}),
]


#: A column that only this table has, to tell its scans from others.
ONLY_IN = {"contacts": "contact_id", "instalments": "instalment_id", "snapshots": "snapshot_ts"}


@pytest.mark.parametrize(("job", "table", "filtered", "unread"), PRUNED, ids=lambda value: getattr(value, "__name__", ""))
def test_filters_and_columns_reach_the_scan(spark, small_book, job, table, filtered, unread):
    plan = job(spark, small_book)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(rf"FileScan parquet (\[[^\]]*\b{ONLY_IN[table]}#.*)", plan)
    assert scans
    for scan in scans:
        columns = set(re.findall(r"(\w+)#", scan.split("]")[0]))
        assert not columns & unread
        assert filtered is None or re.search(rf"DataFilters: \[[^\]]*{filtered}", scan)
