"""Hand-worked cases, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from loanbook.operators.cohorts import ever_delinquent
from loanbook.operators.collections import agent_kpis, channel_effectiveness, funnel_flags
from loanbook.operators.receipts import paid_rates, payments_by_contact, recovery_trend

CONTACTS = "loan_id long, contact_ts timestamp_ntz, contact_id long, agent_id long, channel string"


def _at(day, hour=9, month=1):
    return dt.datetime(2024, month, day, hour)


def test_payment_goes_to_the_latest_contact_in_reach(spark):
    contacts = spark.createDataFrame(
        [(1, _at(2), 10, 7, "Call"), (1, _at(5), 11, 8, "SMS"), (1, _at(5), 12, 9, "Visit"), (1, _at(5), 12, 9, "Visit"), (2, _at(1), 13, 7, "Call"), (3, _at(20), 14, None, "Call")],
        CONTACTS,
    )
    payments = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 4), Decimal(10)),  # contact 10, two days before
            (1, dt.date(2024, 1, 5), Decimal(20)),  # contact 12: same time as 11, larger id
            (1, dt.date(2024, 1, 9), Decimal(30)),  # contact 12 again, four days before
            (2, dt.date(2024, 1, 17), Decimal(40)),  # its only contact is 16 days old
            (3, dt.date(2024, 1, 19), Decimal(50)),  # its only contact comes later
            (3, dt.date(2024, 1, 20), Decimal(60)),  # contact 14, agent unknown
        ],
        "loan_id long, day date, amount decimal(18,2)",
    )
    got = {(r.agent_id, r.channel): (r.payments, r.loans, r.amount, r.mean_days) for r in payments_by_contact(payments, contacts, 15).collect()}
    assert got == {(7, "Call"): (1, 1, 10, 2.0), (9, "Visit"): (2, 1, 50, 2.0), (None, None): (2, 2, 90, None), (None, "Call"): (1, 1, 60, 0.0)}


def test_recovery_trend_counts_principal_once_to_date(spark):
    loans = spark.createDataFrame([(1, "LAP", Decimal(100)), (2, "LAP", Decimal(300))], "loan_id long, product_type string, outstanding_principal decimal(18,2)")
    resolved = [(1, dt.date(2023, 10, 5), Decimal(20)), (1, dt.date(2023, 10, 9), None), (1, dt.date(2023, 12, 1), Decimal(30)), (2, dt.date(2023, 12, 2), Decimal(50))]
    rows = recovery_trend(spark.createDataFrame(resolved, "loan_id long, resolution_date date, recovered_amount decimal(18,2)"), loans, "product_type", dt.date(2024, 1, 1))
    got = [tuple(r)[2:] for r in rows.orderBy("month").collect()]
    assert got == [(20, 100, 0.2, 20, 100, 0.2), (0, 0, None, 20, 100, 0.2), (80, 400, 0.2, 100, 400, 0.25), (0, 0, None, 100, 400, 0.25)]


def test_paid_and_reported_rates_differ(spark):
    judged = spark.createDataFrame(
        [("Kept", "Broken", Decimal(5)), ("Broken", "Kept", Decimal(1)), ("Broken", "Kept", Decimal(0)), ("Broken", None, Decimal(0)), ("Open", "Kept", Decimal(2))],
        "matched_status string, ptp_status string, credited_amount decimal(18,2)",
    )
    assert tuple(paid_rates(judged, []).first()) == (5, 1, 3, 1, 0.25, 2 / 3, 8)


def test_ever_delinquent_keeps_what_was_reached(spark):
    loans = spark.createDataFrame([(1, dt.date(2023, 10, 20)), (2, dt.date(2023, 10, 1))], "loan_id long, disbursement_date date")
    seen = [
        (1, dt.datetime(2023, 9, 30, 20), 95),  # before disbursement
        (1, dt.datetime(2023, 10, 31, 9), 70),  # replaced later that day
        (1, dt.datetime(2023, 10, 31, 20), 0),
        (1, dt.datetime(2023, 11, 30, 20), 65),
        (2, dt.datetime(2023, 12, 31, 20), None),
        (9, dt.datetime(2023, 12, 31, 20), 99),  # unknown loan
    ]
    rows = ever_delinquent(loans, spark.createDataFrame(seen, "loan_id long, snapshot_ts timestamp_ntz, dpd int"))
    assert [tuple(r)[1:] for r in rows.orderBy("months_on_book").collect()] == [(0, 2, 0.0, 0.0, 0.0), (1, 2, 0.5, 0.5, 0.0), (2, 2, 0.5, 0.5, 0.0)]


def _contacts_and_promises(spark):
    day = dt.date(2024, 1, 5)
    contacts = [
        (1, 1, 7, day, "Call", "Connected", "PTP"),  # kept
        (2, 1, 7, day, "SMS", "No Answer", "PTP"),  # promise recorded without a connection
        (3, 2, 8, day, "Call", "Connected", "PTP"),  # the promise was made to another agent
        (4, 3, None, day, "Call", None, None),
    ]
    promises = [(1, 7, day, dt.date(2024, 1, 9), "Kept"), (2, 7, day, dt.date(2024, 1, 9), "Kept")]
    return (
        spark.createDataFrame(contacts, "contact_id long, loan_id long, agent_id long, contact_date date, channel string, outcome string, result string"),
        spark.createDataFrame(promises, "loan_id long, agent_id long, created_date date, promised_date date, ptp_status string"),
    )


def test_funnel_and_channels(spark):
    contacts, promises = _contacts_and_promises(spark)
    flags = {r.loan_id: (r.attempted, r.connected, r.promised, r.kept) for r in funnel_flags(contacts, promises).collect()}
    assert flags == {1: (True, True, True, True), 2: (True, True, True, False), 3: (True, False, False, False)}
    channels = {r.channel: (r.attempts, r.connected, r.ptp, r.kept) for r in channel_effectiveness(contacts, promises).collect()}
    assert channels == {"Call": (3, 2, 2, 1), "SMS": (1, 0, 1, 1)}


def test_agent_kpis_count_a_loan_resolved_twice_once(spark):
    contacts, promises = _contacts_and_promises(spark)
    loans = spark.createDataFrame([(1, Decimal(200))], "loan_id long, outstanding_principal decimal(18,2)")
    resolved = [(1, dt.date(2024, 1, 10), Decimal(30), 4, 7), (1, dt.date(2024, 1, 20), Decimal(20), 8, 7)]
    attributed = spark.createDataFrame(resolved, "loan_id long, resolution_date date, recovered_amount decimal(18,2), tat_days int, agent_id long")
    row = agent_kpis(contacts, promises, attributed, loans, dt.date(2024, 1, 31)).where("agent_id = 7").first()
    assert tuple(row)[2:] == (2, 1, 0.5, 1.0, 50, 0.25, 6.0)
