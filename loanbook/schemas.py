"""Declared schemas, category domains and fill promises of the raw loan-book tables.

Every reader in the library uses these schemas instead of inferring types, so a
column of all-"0" buckets stays text and timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
BIG_MONEY = T.DecimalType(28, 2)

# Table order used by every multi-table report.
BOOK_TABLES = (
    "branches",
    "agents",
    "customers",
    "loans",
    "instalments",
    "snapshots",
    "contacts",
    "promises",
    "resolutions",
    "status_feed",
)

# Fact tables that reference a loan.
FACT_TABLES = ("instalments", "snapshots", "contacts", "promises", "resolutions", "status_feed")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(
        ("branch_id", T.LongType()),
        ("branch_code", T.StringType()),
        ("branch_name", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("region", T.StringType()),
        ("branch_type", T.StringType()),
        ("opened_date", T.DateType()),
    ),
    "agents": _schema(
        ("agent_id", T.LongType()),
        ("agent_name", T.StringType()),
        ("branch_id", T.LongType()),
        ("role", T.StringType()),
        ("experience_years", T.IntegerType()),
        ("agent_status", T.StringType()),
        ("joining_date", T.DateType()),
    ),
    "customers": _schema(
        ("customer_id", T.LongType()),
        ("customer_age", T.IntegerType()),
        ("gender", T.StringType()),
        ("employment_type", T.StringType()),
        ("monthly_income", MONEY),
        ("credit_score", T.IntegerType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("region", T.StringType()),
        ("customer_segment", T.StringType()),
    ),
    "loans": _schema(
        ("loan_id", T.LongType()),
        ("account_no", T.StringType()),
        ("customer_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("product_type", T.StringType()),
        ("loan_amount", MONEY),
        ("outstanding_principal", MONEY),
        ("interest_rate", T.DoubleType()),
        ("tenure_months", T.IntegerType()),
        ("emi_amount", MONEY),
        ("disbursement_date", T.DateType()),
        ("current_dpd", T.IntegerType()),
        ("max_dpd_ever", T.IntegerType()),
        ("loan_status", T.StringType()),
        ("collateral_value", MONEY),
        ("updated_at", T.TimestampNTZType()),
    ),
    "instalments": _schema(
        ("instalment_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("instalment_no", T.IntegerType()),
        ("due_date", T.DateType()),
        ("amount_due", MONEY),
        ("principal_due", MONEY),
        ("interest_due", MONEY),
        ("amount_paid", MONEY),
        ("payment_date", T.DateType()),
        ("payment_status", T.StringType()),
        ("days_delayed", T.IntegerType()),
        ("payment_channel", T.StringType()),
    ),
    "snapshots": _schema(
        ("loan_id", T.LongType()),
        ("snapshot_ts", T.TimestampNTZType()),
        ("dpd", T.IntegerType()),
        ("dpd_bucket", T.StringType()),
        ("outstanding_amount", MONEY),
    ),
    "contacts": _schema(
        ("contact_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("agent_id", T.LongType()),
        ("contact_ts", T.TimestampNTZType()),
        ("channel", T.StringType()),
        ("outcome", T.StringType()),
        ("right_party", T.BooleanType()),
        ("result", T.StringType()),
        ("duration_sec", T.IntegerType()),
        ("remarks", T.StringType()),
        ("logged_at", T.TimestampNTZType()),
    ),
    "promises": _schema(
        ("ptp_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("agent_id", T.LongType()),
        ("created_date", T.DateType()),
        ("promised_date", T.DateType()),
        ("promised_amount", MONEY),
        ("ptp_status", T.StringType()),
        ("paid_date", T.DateType()),
        ("paid_amount", MONEY),
    ),
    "resolutions": _schema(
        ("resolution_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("resolution_type", T.StringType()),
        ("resolution_date", T.DateType()),
        ("recovered_amount", MONEY),
        ("tat_days", T.IntegerType()),
    ),
    "status_feed": _schema(
        ("event_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("event_time", T.TimestampNTZType()),
        ("batch_date", T.DateType()),
        ("dpd", T.IntegerType()),
        ("outstanding", MONEY),
        ("loan_status", T.StringType()),
    ),
    "promise_feed": _schema(
        ("ptp_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("agent_id", T.LongType()),
        ("created_date", T.DateType()),
        ("promised_date", T.DateType()),
        ("promised_amount", MONEY),
        ("ptp_status", T.StringType()),
        ("paid_date", T.DateType()),
        ("paid_amount", MONEY),
        ("updated_at", T.TimestampNTZType()),
        ("batch_date", T.DateType()),
    ),
    "payment_feed": _schema(
        ("payment_id", T.LongType()),
        ("instalment_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("amount", MONEY),
        ("paid_at", T.TimestampNTZType()),
        ("payment_channel", T.StringType()),
        ("batch_date", T.DateType()),
    ),
}

# Canonical spelling of every category column that has a fixed domain.
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "branches": {
        "region": ("North", "South", "East", "West"),
        "branch_type": ("Urban", "Semi-Urban", "Rural"),
    },
    "agents": {
        "role": ("Telecaller", "Field", "Field Officer", "Dialer"),
        "agent_status": ("Active", "Inactive"),
    },
    "customers": {
        "gender": ("M", "F", "X"),
        "customer_segment": ("Prime", "Near-Prime", "Sub-Prime"),
    },
    "loans": {
        "product_type": ("Gold Loan", "MSME Loan", "Personal Loan", "LAP"),
        "loan_status": ("Active", "Closed", "Write-off"),
    },
    "instalments": {
        "payment_status": ("Paid", "Partial", "Missed", "Due"),
        "payment_channel": ("UPI", "NACH", "Cash", "Bank Transfer"),
    },
    "snapshots": {
        "dpd_bucket": ("0", "1-30", "31-60", "61-90", "90+"),
    },
    "contacts": {
        "channel": ("Call", "SMS", "Visit", "WhatsApp"),
        "outcome": ("Connected", "No Answer", "Switched Off"),
        "result": ("PTP", "Paid", "Dispute", "Call back", "Refused", "No Response"),
    },
    "promises": {
        "ptp_status": ("Kept", "Broken"),
    },
    "resolutions": {
        "resolution_type": ("Regularised", "Settlement", "Write-off", "Restructured"),
    },
    "status_feed": {
        "loan_status": ("Active", "Closed", "Write-off"),
    },
    "promise_feed": {
        "ptp_status": ("Open", "Kept", "Broken"),
    },
    "payment_feed": {
        "payment_channel": ("UPI", "NACH", "Cash", "Bank Transfer"),
    },
}

# Columns each table promises to fill; a null there makes the row unusable.
REQUIRED: dict[str, tuple[str, ...]] = {
    "branches": ("branch_id", "branch_code", "branch_name", "state", "region", "branch_type", "opened_date"),
    "agents": ("agent_id", "agent_name", "role", "experience_years", "agent_status", "joining_date"),
    "customers": ("customer_id", "employment_type", "state", "region", "customer_segment"),
    "loans": (
        "loan_id",
        "account_no",
        "customer_id",
        "product_type",
        "loan_amount",
        "outstanding_principal",
        "tenure_months",
        "emi_amount",
        "disbursement_date",
        "loan_status",
        "updated_at",
    ),
    "instalments": (
        "instalment_id",
        "loan_id",
        "instalment_no",
        "due_date",
        "amount_due",
        "principal_due",
        "interest_due",
        "payment_status",
    ),
    "snapshots": ("loan_id", "snapshot_ts", "outstanding_amount"),
    "contacts": ("contact_id", "loan_id", "contact_ts", "channel", "logged_at"),
    "promises": ("ptp_id", "loan_id", "created_date", "promised_date", "promised_amount"),
    "resolutions": ("resolution_id", "loan_id", "resolution_type", "resolution_date", "tat_days"),
    "status_feed": ("event_id", "loan_id", "event_time", "batch_date", "outstanding", "loan_status"),
}

# Columns that identify a row: repeated rows with equal keys are copies.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "branches": ("branch_id",),
    "agents": ("agent_id",),
    "customers": ("customer_id",),
    "loans": ("loan_id",),
    "instalments": ("instalment_id",),
    "snapshots": ("loan_id", "snapshot_ts"),
    "contacts": ("contact_id",),
    "promises": ("ptp_id",),
    "resolutions": ("resolution_id",),
    "status_feed": ("batch_date", "event_id"),
}

# Date column that partitions each fact table by month when written.
MONTH_COLUMN: dict[str, str] = {
    "instalments": "due_date",
    "snapshots": "snapshot_ts",
    "contacts": "contact_ts",
    "promises": "created_date",
    "resolutions": "resolution_date",
    "status_feed": "batch_date",
}
