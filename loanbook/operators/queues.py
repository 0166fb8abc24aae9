"""Work queues over time: who entered, how long loans stayed, and whether anyone called.

A queue is given as rows (loan_id, step) for each list it was drawn up in, where step
numbers the dates of the lists. Each loan is listed at most once a step, so what a
task holds of one loan is bounded by the number of lists. Contacts meet only the loans
that were listed, and combine map-side into one row per loan and entry.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _date_of(step: Column, dates: Sequence[dt.date]) -> Column:
    """The date of a step; null beyond the last."""
    return F.try_element_at(F.array(*map(F.lit, dates)), step + 1)


def entries(listed: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """(list, loan_id, entered_on): the first date at which each loan is on a list."""
    first = listed.groupBy("list", "loan_id").agg(F.min("step").alias("step"))
    return first.select("list", "loan_id", _date_of(F.col("step"), dates).alias("entered_on"))


def contacted_within(entered: DataFrame, contacts: DataFrame, days: int) -> DataFrame:
    """`entered` with `attempted` and `connected`: any contact, and any that reached the
    borrower, in the `days` days after the entry. `contacts`: loan_id, contact_date, outcome."""
    soon = F.datediff("contact_date", "entered_on").between(1, days)
    reached = F.bool_or(F.coalesce(F.col("outcome") == "Connected", F.lit(False)))
    answers = contacts.join(entered, "loan_id").where(soon).groupBy("list", "loan_id").agg(F.lit(True).alias("attempted"), reached.alias("connected"))
    return entered.join(answers, ["list", "loan_id"], "left").fillna(False, ["attempted", "connected"])


def stays(listed: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """(loan_id, began_on, ended_on) for every unbroken stay in the queue. It ends on the
    next date whose list lacks the loan; the last stay may be open, with a null end."""
    before = F.lag("step").over(Window.partitionBy("loan_id").orderBy("step"))
    run = F.sum(F.when(before == F.col("step") - 1, 0).otherwise(1)).over(Window.partitionBy("loan_id").orderBy("step"))
    runs = listed.withColumn("run", run).groupBy("loan_id", "run").agg(F.min("step").alias("first"), F.max("step").alias("last"))
    return runs.select("loan_id", _date_of(F.col("first"), dates).alias("began_on"), _date_of(F.col("last") + 1, dates).alias("ended_on"))


def first_contacts(stays: DataFrame, contacts: DataFrame) -> DataFrame:
    """`stays` with `days`, from the first day to the first contact after it and within the stay."""
    inside = (F.col("contact_date") > F.col("began_on")) & (F.col("ended_on").isNull() | (F.col("contact_date") <= F.col("ended_on")))
    first = contacts.join(stays, "loan_id").where(inside).groupBy("loan_id", "began_on").agg(F.min("contact_date").alias("first"))
    return stays.join(first, ["loan_id", "began_on"], "left").withColumn("days", F.datediff("first", "began_on")).drop("first")
