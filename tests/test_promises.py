import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.operators.promises import credit_payments

AS_OF = dt.date(2024, 1, 31)


def _brute_force(promises, payments, as_of):
    credited = {}
    for inst_id, loan, pay_date, amount in payments:
        if pay_date is None or pay_date > as_of or amount is None or amount <= 0:
            continue
        eligible = [
            (p[3], p[2], p[0])
            for p in promises
            if p[1] is not None and p[1] == loan and p[2] is not None and p[3] is not None and p[2] <= pay_date <= p[3]
        ]
        if eligible:
            ptp = min(eligible)[2]
            credited[ptp] = credited.get(ptp, Decimal(0)) + amount
    out = {}
    for ptp_id, loan, created, promised, promised_amount in promises:
        c = credited.get(ptp_id, Decimal(0))
        if c >= promised_amount:
            status = "Kept"
        elif promised is not None and promised >= as_of:
            status = "Open"
        else:
            status = "Broken"
        out[ptp_id] = (c, status)
    return out


def test_credit_payments_matches_brute_force(spark):
    # Made-up promises and payments: one loan holds most rows, windows of 0 to 400 days,
    # windows that end before they start, null dates and payments after the as-of date.
    rng = random.Random(7)
    base = dt.date(2023, 1, 1)
    promises, payments = [], []
    for i in range(1, 401):
        loan = 1 if i % 3 else rng.randint(2, 6)
        created = base + dt.timedelta(days=rng.randint(0, 390))
        promised = created + dt.timedelta(days=rng.choice([0, 1, 3, 7, 30, 90, 400, -5]))
        if i % 50 == 0:
            created = None
        promises.append((i, loan, created, promised, Decimal(rng.randint(1, 40) * 100)))
    for j in range(1, 601):
        loan = 1 if j % 4 else rng.randint(2, 7)
        paid = base + dt.timedelta(days=rng.randint(-20, 420))
        if j % 97 == 0:
            paid = None
        payments.append((j, loan, paid, Decimal(rng.randint(0, 30) * 50)))
    pr = spark.createDataFrame(
        promises, "ptp_id long, loan_id long, created_date date, promised_date date, promised_amount decimal(18,2)"
    )
    inst = spark.createDataFrame(payments, "instalment_id long, loan_id long, payment_date date, amount_paid decimal(18,2)")
    got = {r.ptp_id: (r.credited_amount, r.matched_status) for r in credit_payments(pr, inst, AS_OF).collect()}
    assert got == _brute_force(promises, payments, AS_OF)


def test_credit_payments_window_edges(spark):
    # Payments exactly on the creation and promised dates are eligible; the earliest
    # promised date wins, then the earliest creation date, then the lower id.
    d = dt.date
    promises = [
        (1, 10, d(2024, 1, 1), d(2024, 1, 10), Decimal("100")),
        (2, 10, d(2024, 1, 5), d(2024, 1, 10), Decimal("100")),
        (3, 10, d(2024, 1, 1), d(2024, 1, 10), Decimal("100")),
        (4, 10, d(2024, 1, 10), d(2024, 1, 20), Decimal("50")),
    ]
    payments = [(1, 10, d(2024, 1, 1), Decimal("60")), (2, 10, d(2024, 1, 10), Decimal("60")), (3, 10, d(2024, 1, 20), Decimal("50"))]
    pr = spark.createDataFrame(promises, "ptp_id long, loan_id long, created_date date, promised_date date, promised_amount decimal(18,2)")
    inst = spark.createDataFrame(payments, "instalment_id long, loan_id long, payment_date date, amount_paid decimal(18,2)")
    got = {r.ptp_id: (r.credited_amount, r.matched_status) for r in credit_payments(pr, inst, AS_OF).collect()}
    assert got == {1: (Decimal("120.00"), "Kept"), 2: (Decimal("0.00"), "Broken"), 3: (Decimal("0.00"), "Broken"), 4: (Decimal("50.00"), "Kept")}


def test_attribute_resolutions_matches_brute_force(spark):
    from loanbook.operators.collections import attribute_resolutions

    # Made-up contacts and resolutions: loan 1 holds most contacts, several share a
    # timestamp, some have no agent, and some dates are missing.
    rng = random.Random(11)
    base = dt.datetime(2023, 1, 1, 9, 0)
    contacts = []
    for cid in range(1, 501):
        loan = 1 if cid % 5 else rng.randint(2, 5)
        ts = base + dt.timedelta(days=rng.randint(0, 300), hours=rng.choice([0, 0, 3]))
        agent = None if cid % 17 == 0 else rng.randint(1, 9)
        contacts.append((cid, loan, agent, None if cid % 61 == 0 else ts))
    resolutions = []
    for rid in range(1, 41):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(-10, 320))
        resolutions.append((rid, rng.choice([1, 1, 2, 3, 4, 6]), None if rid % 13 == 0 else day))
    c = spark.createDataFrame(contacts, "contact_id long, loan_id long, agent_id long, contact_ts timestamp").withColumn(
        "contact_date", F.to_date("contact_ts")
    )
    r = spark.createDataFrame(resolutions, "resolution_id long, loan_id long, resolution_date date")
    got = {row.resolution_id: row.agent_id for row in attribute_resolutions(r, c).collect()}
    want = {}
    for rid, loan, day in resolutions:
        cands = [(ts, cid, agent) for cid, cl, agent, ts in contacts if cl == loan and agent is not None and ts is not None and day is not None and ts.date() <= day]
        want[rid] = max(cands)[2] if cands else None
    assert got == want
