"""Writes that must never leave a table empty or partial.

`replace_table` rebuilds a table from itself: the new rows are written in full as a
version of their own, and only then does the table's pointer move to them, in one
rename. Wherever the job stops, a reader finds the old table or the new one, whole.
The old version is kept, as the library never deletes data it did not create in the
same run.

`write_partition` replaces exactly one value of a partition column with dynamic
partition overwrite, so a rerun of one month leaves the other months as they are.

`written` cuts a long plan at a table of its own that lasts as long as the application.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import job_dir
from loanbook.sources.versions import current_path, publish_folder

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: A CSV file whose values may hold line breaks is read whole by one task, so files are
#: cut at this many rows (about 60 MB of contacts), however large the table.
CSV_ROWS_PER_FILE = 500_000


def replace_table(
    spark: SparkSession, path: str, build: Callable[[DataFrame], DataFrame], schema=None, fmt: str = "parquet"
) -> DataFrame:
    """Replace the table at `path` with `build(table)`; returns the table as read back.

    Later readers must ask `versions.current_path` for the folder to read."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    new = build(reader.load(current_path(spark, path)))
    folder = publish_folder(spark, path, lambda target: new.write.format(fmt).save(target))
    return spark.read.format(fmt).schema(new.schema).load(folder)


def write_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Append or replace only the partition values present in `df`."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs in this block remove their shuffle files when they end, not when the
    plan is garbage-collected."""
    before = spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    The plan starts afresh from files that every executor can read, so neither a
    lost executor nor a second use computes `df` again, and the shuffle files behind
    it can go. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)
