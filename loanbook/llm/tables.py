"""Reading input tables and cutting long plans at written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources.tables import shuffles_removed, written

__all__ = ["read_table", "shuffles_removed", "written"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
