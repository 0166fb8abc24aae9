"""Stream jobs over made-up landing files: late, repeated and revised rows, and restarts."""

import datetime as dt
import os
import time
from decimal import Decimal

import pytest

from loanbook.schemas import SCHEMAS
from loanbook.streaming import feeds

DAY = dt.date(2024, 3, 20)


def day(k):
    return DAY + dt.timedelta(days=k)


def at(k, hour=9):
    return dt.datetime.combine(day(k), dt.time(hour))


@pytest.fixture
def land(spark, tmp_path):
    """Writes the rows of one daily file into the landing folder, each later than the one before."""
    clock = [time.time() - 1000]

    def landed(table, rows):
        folder = tmp_path / "written" / str(clock[0])
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(str(folder))
        (tmp_path / "landing").mkdir(exist_ok=True)
        (file,) = folder.glob("*.parquet")
        target = tmp_path / "landing" / f"{clock[0]}.parquet"
        file.rename(target)
        clock[0] += 1
        os.utime(target, (clock[0], clock[0]))

    return landed


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint")


def payment(i, instalment, amount, k, sent):
    return (i, instalment, 1, Decimal(amount), at(k), "UPI", day(sent))


def revision(i, status, k, sent, paid=None):
    return (i, 1, None, day(0), day(5), Decimal(100), status, None, paid and Decimal(paid), at(k), day(sent))


def status(i, loan, k, sent, dpd, hour=9):
    return (i, loan, at(k, hour), day(sent), dpd, Decimal(10), "active")


def test_daily_counts_are_revised_and_closed_days_are_final(spark, land, folders, tmp_path):
    landing, out, checkpoint = folders
    land("status_feed", [status(1, 1, 0, 1, 5), status(2, 2, 0, 1, 0), status(3, 3, 0, 1, None), status(4, 1, 1, 2, 0)])

    def run():
        feeds.stream_portfolio_health(spark, landing, out, checkpoint)
        feeds.stream_watermarked_health(spark, landing, str(tmp_path / "closed"), str(tmp_path / "closed-checkpoint"), "3 days")
        live = {(r.day, r.loans, r.delinquent, r.clean) for r in feeds.read_portfolio_health(spark, out).collect()}
        return live, {tuple(r) for r in spark.read.schema("day date, loans long, delinquent long, clean long").parquet(str(tmp_path / "closed")).collect()}

    live, closed = run()
    assert live == {(day(0), 3, 1, 1), (day(1), 1, 0, 1)} and not closed
    land("status_feed", [status(5, 1, 0, 2, 0, hour=20), status(1, 1, 0, 2, 5)])
    land("status_feed", [status(6, 9, 8, 9, 70)])
    live, _ = run()
    assert live == {(day(0), 3, 0, 2), (day(1), 1, 0, 1), (day(8), 1, 1, 0)}
    land("status_feed", [status(7, 9, 20, 21, 70)])
    live, closed = run()
    assert closed == live - {(day(20), 1, 1, 0)}
