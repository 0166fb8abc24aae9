"""Key jobs: business codes with UUID-shaped row keys, gap-free instalment numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.keys import padded_code, sequential_ids, uuid_key
from loanbook.sources.book import Book


def business_keys(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per loan: LN, CUST and BR codes zero-padded to 7, 7 and 3 digits, and a
    stable UUID-shaped row key derived from the loan id alone."""
    loans = Book(spark, book_dir).loans
    return loans.select(
        "loan_id",
        padded_code("LN", "loan_id", 7).alias("loan_code"),
        padded_code("CUST", "customer_id", 7).alias("customer_code"),
        padded_code("BR", "branch_id", 3).alias("branch_code"),
        uuid_key("loan", "loan_id").alias("row_key"),
    )


BUSINESS_KEYS_SQL = """
SELECT loan_id, 'LN' || CASE WHEN length(CAST(loan_id AS VARCHAR)) < 7 THEN lpad(CAST(loan_id AS VARCHAR), 7, '0') ELSE CAST(loan_id AS VARCHAR) END AS loan_code,
       'CUST' || CASE WHEN length(CAST(customer_id AS VARCHAR)) < 7 THEN lpad(CAST(customer_id AS VARCHAR), 7, '0') ELSE CAST(customer_id AS VARCHAR) END AS customer_code,
       CASE WHEN branch_id IS NULL THEN NULL ELSE 'BR' || CASE WHEN length(CAST(branch_id AS VARCHAR)) < 3 THEN lpad(CAST(branch_id AS VARCHAR), 3, '0') ELSE CAST(branch_id AS VARCHAR) END END AS branch_code,
       substr(md5('loan|' || CAST(loan_id AS VARCHAR)), 1, 8) || '-' || substr(md5('loan|' || CAST(loan_id AS VARCHAR)), 9, 4) || '-' ||
       substr(md5('loan|' || CAST(loan_id AS VARCHAR)), 13, 4) || '-' || substr(md5('loan|' || CAST(loan_id AS VARCHAR)), 17, 4) || '-' ||
       substr(md5('loan|' || CAST(loan_id AS VARCHAR)), 21, 12) AS row_key
FROM loans
"""


def instalment_sequence_ids(spark: SparkSession, book_dir: str) -> DataFrame:
    """Gap-free ids 1..N over distinct instalments in loan, instalment number, id order."""
    inst = Book(spark, book_dir).instalments.select("instalment_id", "loan_id", "instalment_no")
    order = [F.col("loan_id").asc_nulls_first(), F.col("instalment_no").asc_nulls_first(), F.col("instalment_id").asc_nulls_first()]
    return sequential_ids(inst, order, "seq_id")


INSTALMENT_SEQUENCE_IDS_SQL = """
SELECT instalment_id, loan_id, instalment_no, row_number() OVER (ORDER BY loan_id NULLS FIRST, instalment_no NULLS FIRST, instalment_id NULLS FIRST) AS seq_id
FROM (SELECT DISTINCT instalment_id, loan_id, instalment_no FROM instalments)
"""
