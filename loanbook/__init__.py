"""loanbook: delinquency and collections analytics for a lender's loan book on Spark.

Operators are plain functions from DataFrames to DataFrames (`loanbook.operators`),
built from column rules in `loanbook.functions` and fed by the readers and
writers in `loanbook.sources`. `loanbook.plans` composes them into named jobs
over a folder of book tables, and `loanbook.streaming` runs the daily feeds.
"""

__version__ = "0.1.0"
