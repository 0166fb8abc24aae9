"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. In each of several independent trees,
documents descend from the root by their minwise shingle under the node's hash
function, so that similar sets tend to take the same path. Nodes small enough
are compared exhaustively on minwise sketches; larger ones branch again. A pair
that one tree parts is found by another. There are enough trees to miss a pair of
similarity 0.8 in fewer than one case in 100,000 even where a shared template keeps
nodes large and the pair must stay together through every branching.

What the trees find are only candidates. They are joined into groups, each text
of a group is read once, and links are confirmed on the full shingle sets, where
documents already known to be connected need no further comparison. A group too
large for a task is compared in pairs of blocks.

Documents with equal sets are one document throughout, so thousands of copies
cost as much as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import components
from loanbook.llm.streams import groups
from loanbook.llm.tables import written
from loanbook.llm.words import MIX, WordHashes, grams, mixed, texts

DEPTH = 4
MISSED = 1e-5  # share of pairs of similarity 0.8 that all trees may part
TREES = math.ceil(math.log(MISSED) / math.log(1 - 0.8**DEPTH))
NODE_DOCUMENTS = 64
SKETCH = TREES * DEPTH  # minwise hashes per document, which also choose its paths
# Share of equal sketch values that makes a candidate: over four standard
# deviations below what a pair of similarity 0.8 has.
SKETCH_SHARE = 0.57
BLOCK_SHINGLES = 2_000_000

_RNG = np.random.default_rng(20240131)
_FACTORS = _RNG.integers(0, 2**32, SKETCH, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, SKETCH, dtype=np.uint32)


def shingles(text: bytes, width: int, memo: WordHashes) -> np.ndarray:
    """Distinct runs of `width` words, hashed and sorted; a shorter text is one run."""
    hashes = memo.of(text.lower().split())
    if not len(hashes):
        return hashes
    return np.unique(grams(hashes, min(width, len(hashes))) ^ np.uint64(min(width, len(hashes))))


def minwise(shingle_hashes: np.ndarray) -> np.ndarray:
    low = shingle_hashes.astype(np.uint32)
    least = np.full(SKETCH, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 4096):
        least = np.minimum(least, (_FACTORS[:, None] * low[None, start : start + 4096] + _SHIFTS[:, None]).min(axis=1))
    return least


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch, values in texts(batches):
            sizes, keys, sketches = [], [], []
            for text in values:
                found = shingles(text, width, memo)
                sizes.append(len(found))
                keys.append(np.array([found.sum(), mixed(found * MIX + np.uint64(1)).sum()], np.uint64).tobytes() if len(found) else None)
                sketches.append(minwise(found).view(np.int32) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return run


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of 0..n-1 by the links (left, right)."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        open_links = root[left] != root[right]
        left, right = left[open_links], right[open_links]
    while (root != root[root]).any():
        root = root[root]
    return root


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all documents of each node on their sketches; link each to its group's first."""
    for table in groups(batches, ["tree", "node"]):
        node = table["node"].to_numpy()
        tree = table["tree"].to_numpy()
        doc, size = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
        left, right = [], []
        for gap in range(1, len(node)):
            first = np.flatnonzero((node[gap:] == node[:-gap]) & (tree[gap:] == tree[:-gap]))
            if not len(first):
                break
            alike = (sketch[first] == sketch[first + gap]).mean(axis=1) >= SKETCH_SHARE
            left.append(first[alike])
            right.append(first[alike] + gap)
        if left:
            root = _roots(len(node), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[root[linked]])], ["a", "b"])


def confirmed_links(sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links that connect the same documents as all pairs whose Jaccard similarity
    is at least `threshold`. Pairs already connected are not compared."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    tokens, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(tokens), np.int32)
    root, links = np.arange(len(order)), []
    for i in range(1, len(order)):
        # Sets smaller than `threshold` times this one cannot be similar enough.
        low = np.searchsorted(sizes, -(-int(sizes[i]) * threshold.numerator // threshold.denominator))
        others = low + np.flatnonzero(root[low:i] != root[i])
        if not len(others):
            continue
        marked[flat[starts[i] : starts[i + 1]]] = 1
        if len(others) * 2 > i - low:
            common = np.add.reduceat(marked[flat[starts[low] : starts[i]]], starts[low:i] - starts[low])[others - low]
        else:
            common = np.array([marked[flat[starts[j] : starts[j + 1]]].sum() for j in others])
        marked[flat[starts[i] : starts[i + 1]]] = 0
        union = sizes[others] + sizes[i] - common
        for j in others[common * threshold.denominator >= union * threshold.numerator]:
            if root[j] != root[i]:
                links.append((order[i], order[j]))
                root[root == root[i]] = root[j]
    return links


def _confirm(width: int, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for table in groups(batches, ["block"], target=1):
            docs = table["doc_id"].to_pylist()
            links = confirmed_links([shingles(text, width, memo) for text in table["text"].to_pylist()], threshold)
            yield pa.RecordBatch.from_arrays([pa.array([docs[i] for i, _ in links], pa.int64()), pa.array([docs[j] for _, j in links], pa.int64())], ["a", "b"])

    return run


def _candidate_links(sets: DataFrame) -> DataFrame:
    """(a, b) links between documents that shared a small node and look alike, or
    that no tree could part within DEPTH branchings."""

    def step(level: int) -> Column:
        return F.element_at("sketch", F.col("tree") * DEPTH + level + 1)

    place = sets.select("doc_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    place = place.select("doc_id", "tree", step(0).cast("long").alias("node"))
    found = None
    for level in range(DEPTH):
        full = place.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first")).where("size > 1")
        shared = written(place.join(full, ["tree", "node"]), "tree-nodes")
        small = shared.where(F.col("size") <= NODE_DOCUMENTS).join(sets, "doc_id").select("tree", "node", "doc_id", "n_shingles", "sketch")
        links = small.repartition("tree", "node").sortWithinPartitions("tree", "node", "doc_id").mapInArrow(_compare_nodes, "a long, b long")
        found = links if found is None else found.unionByName(links)
        large = shared.where(F.col("size") > NODE_DOCUMENTS)
        if large.isEmpty():
            return found
        if level + 1 < DEPTH:
            place = large.join(sets, "doc_id").select("doc_id", "tree", F.xxhash64("node", step(level + 1)).alias("node"))
    return found.unionByName(large.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def near_duplicates(docs: DataFrame, *, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group `docs` (doc_id, text) whose sets of `width`-word shingles, A-Z in lower
    case, have a Jaccard similarity of at least `threshold`, directly or over others.

    Returns, per row: doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (this is that document). Null and empty texts, and rows
    without a doc_id, are linked with nothing. Repeated rows share a result.
    """
    exact = Fraction(str(threshold))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketched = written(source.mapInArrow(_sketches(width), "doc_id long, n_shingles long, set_key binary, sketch array<int>"), "shingle-sketches")
    usable = sketched.where("doc_id is not null and set_key is not null")
    sets = written(usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "shingle-sets")

    candidates = components(_candidate_links(sets))
    members = candidates.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j")))
    placed = members.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", F.explode(pairs).alias("pair"))
    placed = placed.select("doc_id", F.xxhash64("component", "pair.i", "pair.j").alias("block"))
    confirmed = (
        placed.join(source, "doc_id")
        .repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(_confirm(width, exact), "a long, b long")
    )
    classes = components(confirmed).select(F.col("node").alias("first_id"), "component")
    of_set = sets.select("set_key", F.col("doc_id").alias("first_id")).join(classes, "first_id", "left").select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    return (
        sketched.drop("sketch")
        .join(of_set, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
