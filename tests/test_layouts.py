"""Loan books in other CSV layouts become books that the usual jobs can read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.plans import delinquency, portfolio, risk, tables
from loanbook.sources import layouts
from loanbook.sources.book import Book
from loanbook.sources.layouts import OPERATIONAL, STAR

# Made-up files: one loan with an unpaid instalment, one contact that brought a promise.
OPERATIONAL_FILES = {
    "branch_master": "branch_id,branch_name,region,state\nBR007,Branch_7,South,TN\n",
    "collection_agents": "agent_id,agent_name,role,branch_id,joining_date,active_flag\nAG003,A. Nobody,Telecaller,BR007,2022-05-01,True\n",
    "loan_accounts": "account_id,customer_id,product_type,loan_amount,outstanding_principal,interest_rate,emi_amount,tenure_months,disbursement_date,branch_id,current_dpd,max_historical_dpd,collateral_value\n"
    "LN0000012,CUST0000044,Gold Loan,100000,70000,12.5,8500,12,2023-11-15,BR007,15,20,95000.5\n",
    "repayment_schedule": "schedule_id,account_id,due_date,emi_due,principal_due,interest_due,payment_status,payment_date,days_delayed\n"
    "aaaa-2,LN0000012,2024-01-15,8500,5950,2550,Missed,,40\naaaa-1,LN0000012,2023-12-15,8500,5950,2550,Paid,2023-12-15 00:00:00,0\n",
    "dpd_history": "dpd_record_id,account_id,as_of_date,dpd,dpd_bucket,bucket_entry_date\nb,LN0000012,2024-01-31,15,1-30,2024-01-31\n",
    "collection_interactions": "interaction_id,account_id,agent_id,interaction_date,contact_type,contact_outcome,discussion_result\nc,LN0000012,AG003,2024-01-20,call,Connected,PTP\n",
    "promise_to_pay": "ptp_id,account_id,agent_id,ptp_date,ptp_amount,ptp_created_date,ptp_status,actual_payment_date,actual_payment_amount\nd,LN0000012,AG003,2024-01-25,8500,2024-01-20,Broken,,0\n",
}
STAR_FILES = {
    "dim_branch": "branch_id,branch_name,city,state,region,branch_type\n7,Branch_7,,TN,South,Urban\n",
    "dim_agent": "agent_id,agent_name,branch_id,role,experience_years,agent_status\n3,A. Nobody,7,Telecaller,4,Active\n",
    "dim_customer": "customer_id,customer_age,gender,employment_type,monthly_income,credit_score,city,state,region,customer_segment\n44,30,F,Salaried,50000,700,,TN,South,Prime\n",
    "fact_loan_account": "loan_account_id,customer_id,product_type,disbursement_date,loan_amount,outstanding_principal,emi_amount,tenure_months,interest_rate,current_dpd,max_dpd_ever,delinquency_bucket,loan_status\n"
    "12,44,Gold Loan,2023-11-15 00:00:00,100000,70000.0,8500.0,12,12.5,15,30,0-30,Active\n",
    "fact_repayment": "repayment_id,loan_account_id,due_date,payment_date,amount_due,amount_paid,days_delay,payment_status,payment_channel\n"
    "2,12,2024-01-15 00:00:00,,8500.0,0.0,60,Missed,UPI\n1,12,2023-12-15 00:00:00,2023-12-15 00:00:00,8500.0,8500.0,0,On-time,Cash\n",
    "fact_dpd_snapshot": "snapshot_date,loan_account_id,dpd,dpd_bucket,outstanding_amount\n2024-01-31 18:22:10.123456,12,15,0-30,69000.5\n",
    "fact_collection_contact": 'contact_id,loan_account_id,agent_id,contact_date,contact_type,contact_outcome,right_party_contact,remarks\n5,12,3,2024-01-20 10:00:00.5,Call,Connected,True,"PTP taken"\n',
    "fact_ptp": "ptp_id,loan_account_id,agent_id,ptp_date,promised_amount,promised_payment_date,actual_payment_date,ptp_status\n9,12,3,2024-01-20 10:00:00,8500,2024-01-25 10:00:00,,Broken\n",
    "fact_resolution": "resolution_id,loan_account_id,resolution_type,resolution_date,recovered_amount,resolution_tat_days\n",
}


@pytest.mark.parametrize(("layout", "files"), [(OPERATIONAL, OPERATIONAL_FILES), (STAR, STAR_FILES)], ids=["operational", "star"])
def test_jobs_run_on_a_book_from_another_layout(spark, tmp_path, layout, files):
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    book_dir = str(tmp_path / "book")
    counts = {r.table_name: r.rows for r in tables.ingest_generator_files(spark, str(tmp_path), layout, book_dir).collect()}
    assert {t: counts[t] for t in ("loans", "instalments", "snapshots", "contacts", "promises", "status_feed")} == {
        "loans": 1, "instalments": 2, "snapshots": 1, "contacts": 1, "promises": 1, "status_feed": 0,
    }
    book = Book(spark, book_dir)
    loan, contact = book.loans.first(), book.contacts.first()
    assert (loan.loan_id, loan.customer_id, loan.disbursement_date, loan.loan_status) == (12, 44, dt.date(2023, 11, 15), "Active")
    assert (contact.agent_id, contact.contact_date, contact.channel, contact.result) == (3, dt.date(2024, 1, 20), "Call", "PTP")
    assert [(r.instalment_no, r.payment_status, int(r.amount_paid)) for r in book.instalments.orderBy("due_date").collect()] == [(1, "Paid", 8500), (2, "Missed", 0)]
    health = portfolio.portfolio_health(spark, book_dir).collect()
    assert sum(r.delinquent_loans for r in health) == 1
    row = risk.early_warning_signals(spark, book_dir).first()
    assert (row.derived_dpd, row.broken_promise, row.missed_emi) == (16, True, True)
    assert delinquency.current_dpd_history(spark, book_dir).where("dpd > 0").count() == 1


def test_instalments_are_sorted_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layouts, "SORTED_ROWS", 20)
    # Made-up instalments: 200 loans with four each, latest first.
    lines = [f"{loan * 10 + n},{loan},2024-0{9 - n}-15,,100,0,0,Missed,UPI" for n in range(1, 5) for loan in range(200)]
    header = STAR_FILES["fact_repayment"].splitlines()[0]
    (tmp_path / "fact_repayment.csv").write_text("\n".join([header, *lines]) + "\n")
    rows = layouts.read_layout(spark, str(tmp_path), {"instalments": STAR["instalments"]})["instalments"].withColumn("part", F.spark_partition_id()).collect()
    assert {(r.instalment_id, r.instalment_no) for r in rows} == {(loan * 10 + n, 5 - n) for n in range(1, 5) for loan in range(200)}
    assert len({r.part for r in rows}) > 30
