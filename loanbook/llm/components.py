"""Connected components of a graph of links, by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then its
smaller neighbours to the smallest of those. The graph becomes a set of stars,
one per component, in a number of rounds that grows with the logarithm of its
size. Every step is an aggregate and a join; no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import written


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """links: (a, b) with a > b. Link neighbours of each node to its smallest neighbour."""
    if larger:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        low = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        moved = around.where("other > node").join(low, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two id columns a, b), where
    component is the smallest id that can be reached. Links of a node to itself
    and repeated links change nothing; such lone nodes have no row."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs, state = written(pairs, "links"), None
    while True:
        seen = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        pairs = written(_stars(_stars(pairs, larger=True), larger=False), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
