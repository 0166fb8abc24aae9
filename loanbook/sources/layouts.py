"""Loan books exported as CSV in two other layouts, read as the canonical tables.

The operational layout has text keys (`BR001`, `LN0000001`) and one file per business
process; the star layout has whole-number keys, dimensions and facts. For each canonical
table a layout names its file and states every column it can supply as an expression
over the file's text columns. Columns that a layout lacks are null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.schemas import SCHEMAS

#: Instalments are sorted in parts of about this many rows (some 50 MB), which fit in a
#: task's memory, so that sorting needs no disk however large the book.
SORTED_ROWS = 250_000


@dataclass(frozen=True)
class Source:
    """A CSV file and the canonical columns it supplies."""

    file: str
    columns: dict[str, str]


def _number(key: str) -> str:
    """The number in a key like BR001."""
    return f"regexp_extract({key}, '[0-9]+', 0)"


def _same(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


OPERATIONAL = {
    "branches": Source("branch_master", {"branch_id": _number("branch_id"), "branch_code": "branch_id"} | _same("branch_name", "region", "state")),
    "agents": Source(
        "collection_agents",
        {"agent_id": _number("agent_id"), "branch_id": _number("branch_id"), "agent_status": "if(lower(active_flag) = 'true', 'Active', 'Inactive')"}
        | _same("agent_name", "role", "joining_date"),
    ),
    "loans": Source(
        "loan_accounts",
        {
            "loan_id": _number("account_id"),
            "account_no": "account_id",
            "customer_id": _number("customer_id"),
            "branch_id": _number("branch_id"),
            "max_dpd_ever": "max_historical_dpd",
            "loan_status": "'Active'",  # the file's status tells only whether the loan performs
        }
        | _same("product_type", "loan_amount", "outstanding_principal", "interest_rate", "emi_amount", "tenure_months", "disbursement_date", "current_dpd", "collateral_value"),
    ),
    "instalments": Source(
        "repayment_schedule",
        {
            "instalment_id": "xxhash64(schedule_id)",
            "loan_id": _number("account_id"),
            "amount_due": "emi_due",
            "amount_paid": "case payment_status when 'Paid' then emi_due when 'Missed' then '0' end",  # parts paid are not recorded
        }
        | _same("due_date", "principal_due", "interest_due", "payment_date", "payment_status", "days_delayed"),
    ),
    "snapshots": Source("dpd_history", {"loan_id": _number("account_id"), "snapshot_ts": "as_of_date"} | _same("dpd", "dpd_bucket")),
    "contacts": Source(
        "collection_interactions",
        {
            "contact_id": "xxhash64(interaction_id)",
            "loan_id": _number("account_id"),
            "agent_id": _number("agent_id"),
            "contact_ts": "interaction_date",
            "channel": "contact_type",
            "outcome": "contact_outcome",
            "result": "discussion_result",
            "logged_at": "interaction_date",
        },
    ),
    "promises": Source(
        "promise_to_pay",
        {
            "ptp_id": "xxhash64(ptp_id)",
            "loan_id": _number("account_id"),
            "agent_id": _number("agent_id"),
            "created_date": "ptp_created_date",
            "promised_date": "ptp_date",
            "promised_amount": "ptp_amount",
            "ptp_status": "ptp_status",
            "paid_date": "actual_payment_date",
            "paid_amount": "actual_payment_amount",
        },
    ),
}

STAR = {
    "branches": Source("dim_branch", {"branch_code": "concat('BR', lpad(branch_id, 3, '0'))"} | _same("branch_id", "branch_name", "city", "state", "region", "branch_type")),
    "agents": Source("dim_agent", _same("agent_id", "agent_name", "branch_id", "role", "experience_years", "agent_status")),
    "customers": Source(
        "dim_customer",
        _same("customer_id", "customer_age", "gender", "employment_type", "monthly_income", "credit_score", "city", "state", "region", "customer_segment"),
    ),
    "loans": Source(
        "fact_loan_account",
        {"loan_id": "loan_account_id", "account_no": "concat('LN', lpad(loan_account_id, 10, '0'))"}
        | _same("customer_id", "product_type", "loan_amount", "outstanding_principal", "interest_rate", "tenure_months", "emi_amount")
        | _same("disbursement_date", "current_dpd", "max_dpd_ever", "loan_status"),
    ),
    "instalments": Source(
        "fact_repayment",
        {
            "instalment_id": "repayment_id",
            "loan_id": "loan_account_id",
            "days_delayed": "days_delay",
            "payment_status": "if(payment_status = 'Missed', 'Missed', 'Paid')",  # on time and late are both paid in full
        }
        | _same("due_date", "amount_due", "amount_paid", "payment_date", "payment_channel"),
    ),
    "snapshots": Source("fact_dpd_snapshot", {"loan_id": "loan_account_id", "snapshot_ts": "snapshot_date"} | _same("dpd", "dpd_bucket", "outstanding_amount")),
    "contacts": Source(
        "fact_collection_contact",
        {
            "loan_id": "loan_account_id",
            "contact_ts": "contact_date",
            "channel": "contact_type",
            "outcome": "contact_outcome",
            "right_party": "right_party_contact",
            "result": "if(remarks = 'PTP taken', 'PTP', remarks)",
            "logged_at": "contact_date",
        }
        | _same("contact_id", "agent_id", "remarks"),
    ),
    "promises": Source(
        "fact_ptp",
        {
            "loan_id": "loan_account_id",
            "created_date": "ptp_date",
            "promised_date": "promised_payment_date",
            "paid_date": "actual_payment_date",
            "paid_amount": "if(ptp_status = 'Kept', promised_amount, '0')",
        }
        | _same("ptp_id", "agent_id", "promised_amount", "ptp_status"),
    ),
    "resolutions": Source(
        "fact_resolution",
        {"loan_id": "loan_account_id", "tat_days": "resolution_tat_days"} | _same("resolution_id", "resolution_type", "resolution_date", "recovered_amount"),
    ),
}


def _typed(table: str, supplied: dict[str, str]) -> list:
    """Every column of a canonical table; dates may carry a time, whole numbers a fraction of zero."""
    columns = []
    for field in SCHEMAS[table].fields:
        value, kind = F.expr(supplied.get(field.name, "null")).cast("string"), field.dataType.simpleString()
        steps = {"date": ["timestamp_ntz", "date"], "int": ["decimal(38,6)", "int"], "bigint": ["decimal(38,6)", "bigint"]}.get(kind, [kind])
        for step in steps:
            value = value.try_cast(step)
        columns.append(value.alias(field.name))
    return columns


def read_layout(spark: SparkSession, csv_dir: str, layout: dict[str, Source]) -> dict[str, DataFrame]:
    """The canonical tables in the CSV files (or folders) `<csv_dir>/<file>.csv` of a layout.
    Instalments are numbered by due date within their loan. Tables without a file are empty."""
    tables = {}
    for table, schema in SCHEMAS.items():
        source = layout.get(table)
        if source is None:
            tables[table] = spark.createDataFrame([], schema)
            continue
        rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{csv_dir}/{source.file}.csv")
        tables[table] = rows.select(*_typed(table, source.columns))
    instalments = tables["instalments"]
    parts = max(spark.sparkContext.defaultParallelism, instalments.count() // SORTED_ROWS + 1)
    in_order = Window.partitionBy("loan_id").orderBy("due_date", "instalment_id")
    tables["instalments"] = instalments.repartition(parts, "loan_id").withColumn("instalment_no", F.row_number().over(in_order))
    return tables
