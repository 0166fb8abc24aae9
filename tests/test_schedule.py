import datetime as dt

from pyspark.sql import functions as F

from loanbook.operators import schedule as sch


def _loan(spark, amount, tenure, disb=dt.date(2023, 1, 31)):
    return spark.createDataFrame([(1, disb, float(amount), tenure)], "loan_id long, disbursement_date date, loan_amount double, tenure_months int").withColumn(
        "loan_amount", F.col("loan_amount").cast("decimal(18,2)")
    )


def test_monthly_dates_and_split(spark):
    rows = sch.schedule_monthly(_loan(spark, 15600, 12)).orderBy("instalment_no").collect()
    assert [r.due_date for r in rows[:3]] == [dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]
    r = rows[0]
    assert (float(r.emi), float(r.principal_due), float(r.interest_due), float(r.residue)) == (1300, 909, 390, 1)


def test_fixed_days(spark):
    rows = sch.schedule_fixed_days(_loan(spark, 100.02, 12)).orderBy("instalment_no").collect()
    assert [r.due_date for r in rows[:3]] == [dt.date(2023, 1, 31), dt.date(2023, 3, 2), dt.date(2023, 4, 1)]
    assert float(rows[0].amount_due) == 8.34


def test_zero_tenure_gives_no_rows(spark):
    assert sch.schedule_monthly(_loan(spark, 1000, 0)).count() == 0
    assert sch.schedule_fixed_days(_loan(spark, 1000, None)).count() == 0
