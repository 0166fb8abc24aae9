"""Delinquency labelling rules.

Three bucket schemes are in use across loan books and all three are offered:
the five-way DPD bucket used by the analytics, a four-way delinquency bucket
that lumps current loans into 0-30, and a right-closed risk segment that ends
at 999. A null DPD always gives a null label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-way DPD buckets, best to worst; the position is the bucket's rank.
BUCKETS = ("0", "1-30", "31-60", "61-90", "90+")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dpd_bucket(dpd: str | Column) -> Column:
    """<=0 '0', <=30 '1-30', <=60 '31-60', <=90 '61-90', else '90+'."""
    d = _c(dpd)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= 0, "0")
        .when(d <= 30, "1-30")
        .when(d <= 60, "31-60")
        .when(d <= 90, "61-90")
        .otherwise("90+")
    )


def bucket_rank(bucket: str | Column) -> Column:
    """Rank 0 (current) to 4 (90+) of a five-way bucket label."""
    b = _c(bucket)
    expr = F.lit(None).cast("int")
    for rank, label in reversed(list(enumerate(BUCKETS))):
        expr = F.when(b == label, F.lit(rank)).otherwise(expr)
    return expr


def delinquency_bucket(dpd: str | Column) -> Column:
    """<=30 '0-30', <=60 '31-60', <=90 '61-90', else '90+'."""
    d = _c(dpd)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= 30, "0-30")
        .when(d <= 60, "31-60")
        .when(d <= 90, "61-90")
        .otherwise("90+")
    )


def _right_closed(value: Column, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]]; null outside all bins."""
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((value > lo) & (value <= hi), F.lit(label)).otherwise(expr)
    return expr


# Risk segment bins of reported DPD: (-1,0], (0,30], (30,60], (60,999].
RISK_SEGMENT_EDGES = (-1, 0, 30, 60, 999)
RISK_SEGMENT_LABELS = ("Current", "Bucket1", "Bucket2", "Bucket3")

# Priority bins of the risk score: (-1,30], (30,60], (60,999].
PRIORITY_EDGES = (-1, 30, 60, 999)
PRIORITY_LABELS = ("Low", "Medium", "High")


def risk_segment(dpd: str | Column, edges=RISK_SEGMENT_EDGES, labels=RISK_SEGMENT_LABELS) -> Column:
    return _right_closed(_c(dpd), tuple(edges), tuple(labels))


def priority_flag(score: str | Column, edges=PRIORITY_EDGES, labels=PRIORITY_LABELS) -> Column:
    return _right_closed(_c(score), tuple(edges), tuple(labels))


def npa_status(dpd: str | Column, threshold: int = 90) -> Column:
    """'NPA' at or above the threshold, else 'Active' (so 90 is NPA yet in '61-90')."""
    d = _c(dpd)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(d >= threshold, "NPA").otherwise("Active")


def payment_status(delay: str | Column, late_limit: int = 30) -> Column:
    """Delay <= 0 'On-time', <= late_limit 'Late', else 'Missed'."""
    d = _c(delay)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= 0, "On-time")
        .when(d <= late_limit, "Late")
        .otherwise("Missed")
    )
