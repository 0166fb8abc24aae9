"""Column expressions shared by the operators: DPD buckets, category spelling,
keyed random draws and business-key formats. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from loanbook.functions.buckets import (
    BUCKETS,
    bucket_rank,
    delinquency_bucket,
    dpd_bucket,
    npa_status,
    payment_status,
    priority_flag,
    risk_segment,
)
from loanbook.functions.draws import uniform, uniform_int, weighted_choice
from loanbook.functions.text import canonical, is_canonical, norm

__all__ = [
    "BUCKETS",
    "bucket_rank",
    "canonical",
    "delinquency_bucket",
    "dpd_bucket",
    "is_canonical",
    "norm",
    "npa_status",
    "payment_status",
    "priority_flag",
    "risk_segment",
    "uniform",
    "uniform_int",
    "weighted_choice",
]
