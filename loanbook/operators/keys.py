"""Business keys and gap-free numbering.

`sequential_ids` numbers rows 1..N in a total order without funnelling them
through one task (which `row_number()` over an unpartitioned window does): rows
are range-partitioned and sorted, each row's position inside its partition is
taken from `monotonically_increasing_id`, and partition offsets come from the
per-partition counts, a table with one row per partition joined by broadcast.
The tagged rows are checkpointed to the shared folder first, so recomputation
after a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import shared_dir

_POSITION_BITS = 33


def sequential_ids(df: DataFrame, order: Sequence[Column], id_col: str = "seq_id", partitions: int | None = None) -> DataFrame:
    """Add `id_col` = 1..N following `order`, which must be a total order (end it
    with a unique key) so that the numbering is the same under any partitioning."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .checkpoint()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def padded_code(prefix: str, col: str | Column, width: int) -> Column:
    """Prefix plus the number zero-padded to at least `width` digits; wider
    numbers keep every digit; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"{prefix}%0{width}d", c))


def uuid_key(namespace: str, *cols: str | Column) -> Column:
    """A UUID-shaped key (8-4-4-4-12 lower-case hex) from md5 of the natural key:
    stable across runs and partitionings, distinct for distinct keys."""
    h = F.md5(F.concat_ws("|", F.lit(namespace), *[F.col(c) if isinstance(c, str) else c for c in cols]))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)
