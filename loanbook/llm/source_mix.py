"""A training mix that takes a weighted share of its words from every source.

Sources share the mix by weight. A source too small for its share gives each of its
documents at most a few times, and the others take over what it lacks by weight.

The mix is made of blocks of equal size. Each source is split into shards, and each
shard into blocks. Blocks of the mix go to the shards one by one, always to the one
with the highest quotient: the blocks it should have, divided by one more than twice
the blocks it has got (the rule of Sainte-Laguë). A shard's quota then takes each of its
blocks equally often, and the rest falls on blocks drawn by a seeded hash.

Quotients are only ranked near the end: rounding a shard's claim is known to miss the
highest quotients by little, so all blocks below that are given at once, and
the ranked rows are a few per shard, whatever the size of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import written
from loanbook.operators.keys import sequential_ids

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_TIMES = 3
BLOCK_WORDS = 128
SHARD_WORDS = 1_000_000


def source_targets(sources: DataFrame, most_times: int = MOST_TIMES) -> DataFrame:
    """Add `target` to `sources` (source_size, weight): shares of all sizes by weight,
    none above `most_times` its source's size. What that cuts off is shared again."""
    most = most_times * F.col("source_size")
    level, total = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while total:
        full = most <= level * F.col("weight")
        given, weights = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weights or (total - (given or 0)) / weights <= level:
            break
        level = (total - (given or 0)) / weights
    return sources.withColumn("target", F.least(most.cast("double"), level * F.col("weight")))


def highest_quotients(claims: DataFrame, blocks: int, order: list[str]) -> DataFrame:
    """Add `quota` to `claims` (claim, most): `blocks` blocks, each given to the row with
    the highest claim / (2 * blocks it has + 1), ties by `order`, and to none above `most`.

    Claims add up to about `blocks`. With n rows, a quota then differs from its claim by
    at most half a block and the row's share of n / 2 blocks."""
    rows, total = claims.agg(F.count(F.lit(1)), F.sum("claim")).first()
    if not total:
        return claims.withColumn("quota", F.lit(0).cast("long"))
    fair = F.col("claim") * (blocks / total)
    apart = F.ceil(F.col("claim") * (rows / total / 2)) + 2
    sure = claims.withColumn("sure", F.least("most", F.greatest(F.floor(fair) - apart, F.lit(0)))).withColumn("last", F.least("most", F.floor(fair) + apart))
    left = blocks - sure.agg(F.sum("sure")).first()[0]
    open_blocks = sure.where("last > sure").select(*order, "claim", F.explode(F.sequence("sure", F.col("last") - 1)).alias("has"))
    quotient = F.col("claim") / (2 * F.col("has") + 1)
    ranked = sequential_ids(open_blocks, [quotient.desc(), *map(F.col, order), F.col("has")], "rank")
    won = ranked.where(F.col("rank") <= left).groupBy(*order).agg(F.count(F.lit(1)).alias("won"))
    return sure.join(won, order, "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "last", "won")


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = WEIGHTS,
    most_times: int = MOST_TIMES,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """What a mix as large as `docs` (doc_id, source, text) takes of every row: doc_id,
    source, size in words, the source's `source_size` and `target`, and `parts`, an array
    of (start, length, times) in words. A part taken no time at all is left out.

    Sources get `weights` in turn, by name, null last. Null and empty texts have size 0
    and no parts. Repeated rows are documents of their own. The same rows, settings and
    seed give the same mix however the rows are partitioned.
    """

    def drawn(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size"), F.xxhash64("text").alias("text_key"))
    # Repeated rows are numbered, so that they can go to different shards.
    repeated = read.groupBy(*read.columns).agg(F.count(F.lit(1)).alias("copies"))
    sizes = written(repeated.select(*read.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")), "document-sizes")

    numbered = sequential_ids(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [F.col("source").asc_nulls_last()], "source_id")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_id") - 1) % len(weights) + 1).cast("int"))
    sources = written(source_targets(written(numbered.withColumn("weight", weight), "sources"), most_times), "source-targets")

    shards = F.ceil(F.col("source_size") / shard_words)
    placed = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).drop(sources.source)
    placed = written(placed.withColumn("shard", F.when(F.col("size") > 0, F.pmod(drawn("doc_id", "text_key", "copy"), shards))), "placed-documents")
    place = ["source_id", "shard"]
    claims = placed.where("size > 0").groupBy(*place).agg(F.sum("size").alias("words"), F.first(F.col("target") / F.col("source_size")).alias("times"))
    claims = claims.withColumn("blocks", F.greatest(F.round(F.col("words") / block_words), F.lit(1)).cast("long"))
    claims = written(claims.withColumn("claim", F.col("blocks") * F.col("times")).withColumn("most", F.col("blocks") * most_times), "block-claims")
    quotas = highest_quotients(claims, round(claims.agg(F.sum("claim")).first()[0] or 0), place)

    blocks = quotas.select(*place, "words", "blocks", "quota", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    turn = F.row_number().over(Window.partitionBy(*place).orderBy(drawn(*place, "block"), "block"))
    times = F.expr("quota div blocks") + F.when(turn <= F.col("quota") % F.col("blocks"), 1).otherwise(0)
    begin, end = F.expr("block * words div blocks"), F.expr("(block + 1) * words div blocks")
    blocks = blocks.select(*place, "block", begin.alias("begin"), end.alias("end"), times.alias("times"))

    row = ["doc_id", "text_key", "copy"]
    before = Window.partitionBy(*place).orderBy(drawn("text_key", "copy", "doc_id"), *row).rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.where("size > 0").withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    laid = laid.join(claims.select(*place, "words", "blocks"), place)
    # The block of a word is the last one that begins at or before it.
    first, last = F.expr("((at + 1) * blocks - 1) div words"), F.expr("((at + size) * blocks - 1) div words")
    cut = laid.select(*place, *row, "size", "at", F.explode(F.sequence(first, last)).alias("block")).join(blocks, [*place, "block"]).where("times > 0")
    start = F.greatest(F.col("begin") - F.col("at"), F.lit(0))
    part = F.struct(start.alias("start"), (F.least(F.col("end") - F.col("at"), F.col("size")) - start).alias("length"), F.col("times").cast("long").alias("times"))
    parts = cut.groupBy("source_id", *row).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    same = [F.col(f"d.{name}").eqNullSafe(F.col(f"p.{name}")) for name in ("source_id", *row)]
    out = placed.alias("d").join(parts.alias("p"), same, "left")
    return out.select("d.doc_id", "d.source", "d.size", "d.source_size", "d.target", F.coalesce("p.parts", F.array()).alias("parts"))


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every row of `docs`, repeats counted."""
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["length"] * part["times"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "parts")
