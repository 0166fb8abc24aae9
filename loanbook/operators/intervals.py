"""Per-key lookups over day ranges without forming pairs.

A day range of one key (a loan) is answered from power-of-two blocks of days:
block j at level l covers days j*2^l .. (j+1)*2^l - 1. Facts are aggregated
into the blocks that contain them (one per level, combined map-side), and a
query reads the few blocks that tile its range (at most two per level). Every
query row meets at most one aggregated row per block key, so the work is rows
times levels however many facts one key holds, and the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_number(col: str | Column, origin) -> Column:
    """Whole days from `origin` (a date, date string or column) to the date `col`."""
    c = F.col(col) if isinstance(col, str) else col
    o = origin if isinstance(origin, Column) else F.lit(origin)
    return F.datediff(c, o).cast("long")


def levels_for(span_days: int) -> int:
    """Levels needed to tile any range within `span_days` days."""
    return max(1, int(span_days).bit_length())


def point_blocks(x: Column, levels: int) -> Column:
    """The block containing day `x` at each level, as an array of (level, block)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(levels - 1)),
        lambda lv: F.struct(lv.alias("level"), F.floor(x / F.pow(F.lit(2.0), lv)).cast("long").alias("block")),
    )


def interval_blocks(c: Column, q: Column, levels: int) -> Column:
    """Disjoint blocks tiling days c .. q inclusive (empty when q < c): a block is
    kept when it lies inside the range and its parent does not, so there are at
    most two per level."""

    def inside(level: int) -> tuple[Column, Column]:
        size = float(2**level)
        return F.ceil(c / size).cast("long"), (F.floor((q + 1) / size) - 1).cast("long")

    blocks = []
    for level in range(levels):
        lo, hi = inside(level)
        plo, phi = inside(level + 1)
        for j in (lo, hi):
            keep = (j >= lo) & (j <= hi) & ~((j >= 2 * plo) & (j <= 2 * phi + 1))
            blocks.append(F.when(keep, F.struct(F.lit(level).alias("level"), j.alias("block"))))
    return F.array_distinct(F.filter(F.array(*blocks), lambda b: b.isNotNull()))


def block_table(facts: DataFrame, key: str, blocks: Column, aggs: list[Column]) -> DataFrame:
    """Aggregate `facts` into (key, level, block) with `aggs`; `blocks` gives each
    fact row its array of (level, block)."""
    return (
        facts.withColumn("_b", F.explode(blocks))
        .groupBy(key, F.col("_b.level").alias("level"), F.col("_b.block").alias("block"))
        .agg(*aggs)
    )


def lookup(queries: DataFrame, key: str, blocks: Column, table: DataFrame, how: str = "inner") -> DataFrame:
    """Each query row once per block it reads, joined to that block's aggregate.
    With how="left", rows reading no filled block are kept once with nulls."""
    explode = F.explode_outer if how == "left" else F.explode
    rows = queries.withColumn("_b", explode(blocks)).withColumn("level", F.col("_b.level")).withColumn("block", F.col("_b.block")).drop("_b")
    return rows.join(table, [key, "level", "block"], how)
