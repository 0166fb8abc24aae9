import math

from pyspark.sql import functions as F

from loanbook.plans import synth as plan


def _within(share, p, n, k=4.0):
    return abs(share - p) <= k * math.sqrt(p * (1 - p) / n) + 1e-12


def test_synth_loans_ranges_and_weights(spark, mid_book):
    df = plan.synth_loans(spark, mid_book)
    n = spark.read.parquet(f"{mid_book}/loans.parquet").count()
    assert df.count() == n and df.select("loan_id").distinct().count() == n
    r = df.agg(F.min("loan_amount"), F.max("loan_amount"), F.min("disbursement_date"), F.max("disbursement_date")).collect()[0]
    assert 50_000 <= float(r[0]) and float(r[1]) <= 499_999
    for col, weights in (("loan_status", {"Active": 0.5, "Closed": 0.25, "Write-off": 0.25}),
                         ("current_dpd", {0: 2 / 9, **{v: 1 / 9 for v in (5, 15, 30, 45, 60, 90, 120)}})):
        counts = {row[col]: row["count"] for row in df.groupBy(col).count().collect()}
        assert set(counts) == set(weights)
        for v, p in weights.items():
            assert _within(counts[v] / n, p, n)
    again = plan.synth_loans(spark, mid_book)
    assert df.exceptAll(again).count() == 0


def test_payment_behaviour_rules(spark, small_book):
    df = plan.synth_payment_behaviour(spark, small_book)
    bad = df.where(
        ((F.col("current_dpd") <= 0) & ((F.col("status") != "Paid") | (F.col("delay") != 0)))
        | ((F.col("current_dpd").between(1, 30)) & (~F.col("status").isin("Paid", "Partial") | ~F.col("delay").between(1, 19)))
        | ((F.col("current_dpd") > 30) & (~F.col("status").isin("Missed", "Partial") | ~F.col("delay").between(15, 59)))
        | ((F.col("status") == "Missed") & F.col("payment_date").isNotNull())
        | ((F.col("status") == "Paid") & (F.col("reported_delay") != 0))
    )
    assert bad.count() == 0
    assert df.where(F.col("current_dpd").isNull() & F.col("status").isNotNull()).count() == 0


def test_contact_children_and_agents(spark, small_book):
    kids = plan.synth_contact_children(spark, small_book)
    k = kids.groupBy("loan_id").agg(F.max("child_no").alias("k"), F.count("*").alias("n"))
    assert k.where("k != n OR k < 1 OR k > 6").count() == 0
    assert kids.where("contact_date < date'2023-11-02' OR contact_date > date'2024-01-30'").count() == 0
    syn = plan.synth_agent_for_contacts(spark, small_book)
    contacts = spark.read.parquet(f"{small_book}/contacts.parquet")
    agents = spark.read.parquet(f"{small_book}/agents.parquet").select(F.col("agent_id").alias("synthetic_agent_id")).distinct()
    assert syn.count() == contacts.count()
    assert syn.join(agents, "synthetic_agent_id", "left_anti").count() == 0


def test_dpd_history_bounds(spark, small_book):
    df = plan.synth_dpd_history(spark, small_book)
    loans = spark.read.parquet(f"{small_book}/loans.parquet").select("loan_id", "current_dpd")
    j = df.join(loans, "loan_id")
    assert j.where("dpd < 0 OR dpd > current_dpd + 19 OR (dpd < current_dpd - 15)").count() == 0
    assert df.groupBy("loan_id").count().where("count != 6").count() == 0


def test_occurrence_numbers_heavy_copies_in_ranges(spark):
    from loanbook.operators.synth import occurrence

    # One row repeated 23 times (split into ranges of 5), one pair, a single and a null-keyed pair.
    rows = [(1, "a")] * 23 + [(2, "b")] * 2 + [(3, "c")] + [(None, None)] * 2
    df = spark.createDataFrame(rows, "k long, v string")
    for parts in (1, 7):
        out = occurrence(df.repartition(parts), chunk=5)
        got = sorted((r.k if r.k is not None else -1, r._copy) for r in out.collect())
        want = sorted([(1, i) for i in range(1, 24)] + [(2, 1), (2, 2), (3, 1), (-1, 1), (-1, 2)])
        assert got == want


def test_agent_draws_repeatable_under_any_partitioning(spark, small_book):
    a = plan.synth_agent_for_contacts(spark, small_book)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = plan.synth_agent_for_contacts(spark, small_book)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _shares(df, column, expected):
    """Every value of `column` occurs, and about as often as expected."""
    counts = {row[column]: row["count"] for row in df.groupBy(column).count().collect()}
    n = sum(counts.values())
    assert set(counts) == set(expected)
    assert all(_within(counts[value] / n, p, n) for value, p in expected.items())


def test_repayments_follow_from_the_delay(spark, mid_book):
    df = plan.synth_repayments(spark, mid_book).cache()
    n = df.count()
    ids = df.orderBy("loan_id", "due_date").select("repayment_id").collect()
    assert [r.repayment_id for r in ids] == list(range(1, n + 1))
    _shares(df, "days_delay", {0: 2 / 7, 2: 1 / 7, 5: 1 / 7, 10: 1 / 7, 30: 1 / 7, 60: 1 / 7})
    _shares(df, "payment_channel", dict.fromkeys(("UPI", "Cash", "Bank Transfer"), 1 / 3))
    _shares(df.groupBy("loan_id").count().withColumnRenamed("count", "k"), "k", dict.fromkeys(range(6, 25), 1 / 19))
    status = F.when(F.col("days_delay") == 0, "On-time").when(F.col("days_delay") <= 30, "Late").otherwise("Missed")
    paid = F.col("days_delay") < 60
    wrong = (
        (F.col("payment_status") != status)
        | (F.col("payment_date").isNull() == paid)
        | (F.datediff("payment_date", "due_date") != F.col("days_delay"))
        | (F.col("amount_paid") != F.when(paid, F.col("amount_due")).otherwise(0))
    )
    assert df.where(wrong).count() == 0


def test_promises_are_kept_on_their_day_or_broken(spark, mid_book):
    df = plan.synth_promises(spark, mid_book).cache()
    wanted = spark.read.parquet(f"{mid_book}/contacts.parquet").where("lower(trim(result)) = 'ptp'").select("contact_id").distinct()
    assert df.count() == wanted.count() == df.select("contact_id").distinct().count()
    _shares(df, "ptp_status", {"Kept": 1 / 3, "Broken": 2 / 3})
    _shares(df.withColumn("lead", F.datediff("promised_date", "created_date")), "lead", dict.fromkeys(range(1, 16), 1 / 15))
    assert df.where(~F.col("promised_amount").between(2000, 15000)).count() == 0
    paid_on = F.when(F.col("ptp_status") == "Kept", F.col("promised_date"))
    assert df.where(~F.col("payment_date").eqNullSafe(paid_on)).count() == 0


def test_resolutions_recover_a_part_of_the_principal(spark, mid_book):
    df = plan.synth_resolutions(spark, mid_book)
    loans = spark.read.parquet(f"{mid_book}/loans.parquet").select("loan_id", "outstanding_principal")
    rows = df.join(loans, "loan_id").collect()
    assert sorted(r.resolution_id for r in rows) == list(range(1, math.floor(0.3 * loans.count()) + 1))
    part = [float(r.recovered_amount) / float(r.outstanding_principal) for r in rows if r.outstanding_principal > 1000]
    assert min(part) > 0.2999 and max(part) < 1.0001 and abs(sum(part) / len(part) - 0.65) < 4 * 0.7 / math.sqrt(12 * len(part))
    _shares(df, "resolution_type", dict.fromkeys(("Regularised", "Settlement", "Write-off"), 1 / 3))
    assert df.exceptAll(plan.synth_resolutions(spark, mid_book)).count() == 0
