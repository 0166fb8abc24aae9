"""Dated status periods: hand-worked, and the same for any order of files."""

import datetime as dt
import random
from itertools import groupby

import pytest

from loanbook.plans.history import LOAN_STATUS_HISTORY_SQL, StatusHistory, loan_status_history
from loanbook.schemas import SCHEMAS
from tests.oracle import assert_frames_match, run_sql


def event(event_id, loan, time, day, dpd, status="Active"):
    return (event_id, loan, time, day, dpd, None, status)


def brute(events):
    """Periods of each loan by walking through its events."""
    first = {}
    for e in sorted(events, key=lambda e: e[3]):
        first.setdefault(e[0], e)
    periods = []
    for loan, mine in groupby(sorted(first.values(), key=lambda e: (e[1], e[2], e[0])), key=lambda e: e[1]):
        last = {e[2]: e for e in mine}
        known, state = None, ()
        for time, e in last.items():
            known = e[4] if e[4] is not None else known
            bucket = None if known is None else "0" if known <= 0 else "1-30" if known <= 30 else "31-60" if known <= 60 else "61-90" if known <= 90 else "90+"
            if state == (bucket, e[6].strip().capitalize()):
                periods[-1][-1] += 1
            else:
                if state:
                    periods[-1][2] = time
                state = (bucket, e[6].strip().capitalize())
                periods.append([loan, time, None, *state, 1])
    return sorted(periods, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_files_gives_the_same_history(spark, tmp_path, seed):
    """Made-up events over three months, some late, sent twice, at one time, or without a DPD."""
    rng = random.Random(seed)
    start, files = dt.datetime(2024, 1, 25), {}
    for event_id in range(150):
        time = start + dt.timedelta(hours=12 * rng.randrange(130))
        day = time.date() + dt.timedelta(days=rng.choice([1, 1, 1, 9]))
        dpd = rng.choice([None, None, 0, 0, 5, 31, 95])
        row = event(event_id, event_id % 4, time, day, dpd, rng.choice(["Active", "Active", " ACTIVE", "Closed"]))
        for sent in {day, day + dt.timedelta(days=rng.choice([0, 0, 0, 3]))}:
            files.setdefault(sent.isocalendar()[1], []).append((*row[:3], sent, *row[4:]))
    history = StatusHistory(spark, str(tmp_path))
    names = list(files)
    rng.shuffle(names)
    for name in [*names, names[0]]:
        history.merge(spark.createDataFrame(files[name], SCHEMAS["status_feed"]))
    found = sorted([list(r) for r in history.read().collect()], key=str)
    assert found == brute([row for file in files.values() for row in file])


def test_a_late_event_splits_a_period_and_another_joins_it(spark, tmp_path):
    history, days = StatusHistory(spark, str(tmp_path)), [dt.datetime(2024, 1, day) for day in range(1, 8)]

    def merge(*events):
        history.merge(spark.createDataFrame([event(i, 1, days[day], days[6].date(), dpd) for i, day, dpd in events], SCHEMAS["status_feed"]))
        return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.dpd_bucket, r.events) for r in history.read().orderBy("valid_from").collect()]

    assert merge((1, 0, 10), (2, 4, 12)) == [(1, None, "1-30", 2)]
    assert merge((3, 2, 0)) == [(1, 3, "1-30", 1), (3, 5, "0", 1), (5, None, "1-30", 1)]
    # A later event at the same time counts instead of the one that split the period.
    assert merge((4, 2, 11)) == [(1, None, "1-30", 3)]


def test_history_matches_sql(spark, small_book, odd_book):
    for book in (small_book, odd_book):
        assert_frames_match(loan_status_history(spark, book), run_sql(book, LOAN_STATUS_HISTORY_SQL))
