"""Model jobs: roll propensity for next month and promise keep propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import models
from loanbook.operators.delinquency import month_ends
from loanbook.sources.book import Book

TRAIN_UNTIL = dt.date(2023, 12, 31)
REPORT_DATE = dt.date(2024, 1, 31)


def roll_propensity_model(spark: SparkSession, book_dir: str, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """Learn from monthly snapshot pairs ending by `train_until` the chance that a
    loan's bucket worsens next month, and score every loan with a DPD on
    `train_until` for the following month."""
    book = Book(spark, book_dir)
    first = book.raw("snapshots").agg(F.min(F.to_date("snapshot_ts"))).first()[0] or train_until
    ends = month_ends(min(first, train_until), train_until)
    return models.roll_propensity(
        book.snapshots, book.loans, book.instalments, book.contacts, book.promises, train_until, train_until, ends
    )


def ptp_keep_propensity(spark: SparkSession, book_dir: str, score_from: dt.date = dt.date(2024, 1, 1), score_to: dt.date = REPORT_DATE) -> DataFrame:
    """Learn which promises are kept from labelled promises created before
    `score_from`, and score the promises created from `score_from` to `score_to`."""
    book = Book(spark, book_dir)
    return models.ptp_keep_propensity(
        book.promises, book.loans, book.snapshots, book.contacts, book.instalments, score_from, score_from, score_to
    )
