"""Dated periods of a loan's DPD bucket and status, joined from pieces.

A period is a stretch of events with the same bucket and status. `joined_periods`
takes periods of any length, down to single events, and joins neighbours that agree. It
gives the same result however the events were grouped before, so a history can be kept
month by month and joined when it is read. A bucket that is not known yet, because
the month began without a DPD, is null and takes that of the period before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.buckets import dpd_bucket


def event_pieces(events: DataFrame) -> DataFrame:
    """One piece per loan and event time; of several events at one time the greatest id counts."""
    last = F.max_by(F.struct("dpd", "loan_status"), "event_id")
    once = events.groupBy("loan_id", "event_time").agg(last.alias("e"))
    return once.select("loan_id", F.col("event_time").alias("valid_from"), dpd_bucket("e.dpd").alias("dpd_bucket"), "e.loan_status", F.lit(1).cast("long").alias("events"))


def joined_periods(pieces: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """loan_id, `within`, valid_from, dpd_bucket, loan_status and events of the periods
    that `pieces` (same columns) make up, for each loan and value of `within`."""
    loan = ["loan_id", *within]
    in_order = Window.partitionBy(*loan).orderBy("valid_from")
    known = pieces.withColumn("dpd_bucket", F.last("dpd_bucket", ignorenulls=True).over(in_order))
    state = F.struct("dpd_bucket", "loan_status")
    begins = ~F.lag(state).over(in_order).eqNullSafe(state)
    numbered = known.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
    return (
        numbered.groupBy(*loan, "period")
        .agg(F.min("valid_from").alias("valid_from"), F.first("dpd_bucket").alias("dpd_bucket"), F.first("loan_status").alias("loan_status"), F.sum("events").alias("events"))
        .drop("period")
    )


def dated_history(pieces: DataFrame) -> DataFrame:
    """The whole history of every loan: periods without gaps, the last one open."""
    until = F.lead("valid_from").over(Window.partitionBy("loan_id").orderBy("valid_from"))
    return joined_periods(pieces).withColumn("valid_to", until).select("loan_id", "valid_from", "valid_to", "dpd_bucket", "loan_status", "events")
