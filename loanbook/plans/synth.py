"""Synthetic data jobs: loans, payment behaviour, agents, contacts and DPD history.

Sizes follow the book passed in (its loan count), so the generated volume
grows with the data; every draw is keyed, so a seed reproduces the rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.draws import uniform_int
from loanbook.functions.text import is_value
from loanbook.operators import synth as sy
from loanbook.operators.allocation import sample_exact
from loanbook.operators.keys import sequential_ids
from loanbook.sources.book import Book

DEFAULT_SEED = 42
REPORT_DATE = dt.date(2024, 1, 31)

# Star-layout loan columns: products, amount range, tenures, disbursement window,
# DPD values with weights 2/9 for 0 and 1/9 each for the rest, status weights.
STAR_LOAN_SPECS = {
    "product_type": sy.Choice(("Personal Loan", "Gold Loan", "MSME Loan")),
    "loan_amount": sy.IntRange(50_000, 499_999),
    "tenure_months": sy.Choice((12, 24, 36, 48)),
    "disbursement_date": sy.DateRange(dt.date(2020, 1, 1), 0, 1200),
    "current_dpd": sy.Choice((0, 5, 15, 30, 45, 60, 90, 120), (2, 1, 1, 1, 1, 1, 1, 1)),
    "loan_status": sy.Choice(("Active", "Closed", "Write-off"), (2, 1, 1)),
}


def synth_loans(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many synthetic loans as the book holds, from fixed ranges and weights."""
    n = Book(spark, book_dir).raw("loans").count()
    df = sy.synth_table(spark, n, STAR_LOAN_SPECS, seed, key="loan_id")
    return df.select(
        "loan_id",
        F.col("product_type").cast("string"),
        F.col("loan_amount").cast("decimal(18,2)"),
        F.col("tenure_months").cast("int"),
        "disbursement_date",
        F.col("current_dpd").cast("int"),
        F.col("loan_status").cast("string"),
    )


def synth_payment_behaviour(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A synthetic payment status and delay for every instalment, distributed by
    the loan's reported DPD."""
    book = Book(spark, book_dir)
    inst = book.instalments.select("instalment_id", "loan_id", "due_date")
    with_dpd = inst.join(book.loans.select("loan_id", "current_dpd"), "loan_id", "left")
    out = sy.payment_behaviour(with_dpd, "current_dpd", seed)
    return out.select("instalment_id", "current_dpd", "status", "delay", "payment_date", "reported_delay")


def synth_agent_for_contacts(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A uniformly drawn existing agent for every contact row (repeats included)."""
    book = Book(spark, book_dir)
    rows = sy.occurrence(book.raw("contacts").select("contact_id", "loan_id", "contact_ts"))
    key = ["contact_id", "loan_id", "contact_ts", "_copy"]
    out = sy.synth_foreign_key(rows, book.agents, "agent_id", seed, key, "synthetic_agent_id")
    return out.select("contact_id", "synthetic_agent_id")


def synth_contact_children(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """1-6 synthetic contact attempts per loan within the 90 days before as_of."""
    loans = Book(spark, book_dir).raw("loans").select("loan_id")
    kids = sy.synth_children(loans, "loan_id", 1, 6, seed)
    key = F.concat_ws("|", "loan_id", "child_no")
    return kids.select(
        "loan_id",
        F.col("child_no").cast("int"),
        F.date_sub(F.lit(as_of), uniform_int(seed, "days_back", 1, 90, key)).alias("contact_date"),
        sy.spec_column(sy.Choice(("Call", "Visit", "SMS")), seed, "channel", key).alias("channel"),
        sy.spec_column(sy.Choice(("Connected", "No Answer", "Switched Off")), seed, "outcome", key).alias("outcome"),
    )


def synth_dpd_history(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED, start: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """A six-month synthetic DPD history per loan around its reported DPD."""
    return sy.dpd_history(Book(spark, book_dir).raw("loans"), seed, start)


def synth_repayments(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """6 to 24 synthetic repayments per loan, numbered by loan and due date."""
    loans = Book(spark, book_dir).raw("loans").select("loan_id", "disbursement_date", "emi_amount")
    rows = sy.repayment_history(loans, seed)
    numbered = sequential_ids(rows, [F.col("loan_id").asc(), F.col("due_date").asc()], "repayment_id")
    return numbered.select("repayment_id", *rows.columns)


def synth_promises(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A synthetic promise and its outcome for every contact that ended in a promise to pay."""
    columns = {"agent_id": "agent_id", "created_date": F.to_date("contact_ts")}
    return sy.promise_outcomes(Book(spark, book_dir).facts("contacts", columns, is_value("result", "PTP")), seed)


def synth_resolutions(spark: SparkSession, book_dir: str, seed: int = DEFAULT_SEED, share: float = 0.3, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Synthetic resolutions of a share of the loans, drawn without replacement."""
    loans = Book(spark, book_dir).raw("loans").select("loan_id", "outstanding_principal")
    rows = sy.resolved_loans(sample_exact(loans, math.floor(share * loans.count()), "loan_id", seed), seed, as_of)
    return sequential_ids(rows, [F.col("loan_id").asc()], "resolution_id").select("resolution_id", *rows.columns)
