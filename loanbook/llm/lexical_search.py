"""Best documents for each query text by weighted term matches.

Every document becomes a sparse vector over the terms of the queries: a term's
weight times its saturated frequency. A score is the inner product of that vector
with the query's term counts, so the search is for the largest inner products:

1. Vectors are written in order of falling length, which makes buckets of norms.
2. The bucket of the longest vectors is searched first. The k-th best score that
   a query finds there is a floor: whatever scores less can't be in its result.
3. Length of query times length of vector bounds a score from above (Cauchy and
   Schwarz). Buckets whose longest vector stays below a query's floor are skipped,
   and those too short for every query are not even read.
4. Inside a bucket, the largest value of each coordinate bounds what a query's
   terms can add. Only documents that reach the floor with the terms that can
   matter are scored in full, in integers.

Queries are taken in blocks of a bounded number of terms, each against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import written
from loanbook.llm.words import texts

#: A-Z in lower case, other letters, digits and bytes beyond ASCII as they are, the rest blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))

BLOCK_TERMS = 200_000
BUCKET = 4096
LONGEST_SHARE = 0.05

COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
VECTORS = "doc_id long, norm double, terms array<int>, impacts array<long>"
FOUND = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds those of the vocabulary."""
    for batch, values in texts(batches):
        sizes, found = [], []
        for text in values:
            terms = terms_of(text)
            sizes.append(len(terms))
            found.append(np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms)))
        known = [ids[ids >= 0] for ids in found]
        rows = np.repeat(np.arange(len(known)), [len(ids) for ids in known])
        cells, counts = np.unique(rows * len(vocabulary) + np.concatenate(known), return_counts=True)
        per_row = np.bincount(cells // len(vocabulary), minlength=len(known))
        columns = [_lists((cells % len(vocabulary)).astype(np.int32), per_row), _lists(counts.astype(np.int32), per_row)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *columns], ["doc_id", "n_terms", "terms", "counts"])


def _vectors(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    """Weight times saturated frequency for each term of a document, and the vector's length."""
    for batch in batches:
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        per_row = np.diff(terms.offsets.to_numpy())
        # In Python's integers, as the product may pass 64 bits in a very large corpus.
        damping = np.array([25 + 75 * n * documents // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
        ids = terms.flatten().to_numpy()
        impacts = weights[ids] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, per_row)))
        rows = np.repeat(np.arange(len(per_row)), per_row)
        norm = np.sqrt(np.bincount(rows, weights=impacts.astype(float) ** 2, minlength=len(per_row)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(norm), _lists(ids, per_row), _lists(impacts, per_row)], ["doc_id", "norm", "terms", "impacts"])


class Best:
    """The k best documents found so far for one query."""

    def __init__(self, k: int, least: int):
        self.k, self.floor = k, least
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.floor = max(self.floor, int(self.scores[-1]))


class Bucket:
    """Vectors of about the same length, by term."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids = batch.column("doc_id").to_numpy()
        terms = batch.column("terms").flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(batch.column("terms").offsets.to_numpy()))[order]
        self.impacts = batch.column("impacts").flatten().to_numpy()[order]
        self.ends = np.searchsorted(terms[order], np.arange(width + 1))
        held = np.flatnonzero(np.diff(self.ends))
        self.largest = np.zeros(width, np.int64)
        self.largest[held] = np.maximum.reduceat(self.impacts, self.ends[held])

    def add(self, scores: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Add what these terms of a query score to the scores of the bucket's documents."""
        for term, count in zip(terms, times, strict=True):
            span = slice(self.ends[term], self.ends[term + 1])
            scores[self.rows[span]] += count * self.impacts[span]

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
        most = times * self.largest[terms]
        least = max(best.floor, 1)
        if most.sum() < least:
            return
        order = np.argsort(-most)
        terms, times, rest = terms[order], times[order], most.sum() - np.cumsum(most[order])
        # Terms from this place on can't lift a document to the floor by themselves.
        split = min(int(np.searchsorted(-rest, -least, side="right")) + 1, len(terms))
        scores = np.zeros(len(self.ids), np.int64)
        self.add(scores, terms[:split], times[:split])
        near = np.flatnonzero(scores + rest[split - 1] >= least)
        if len(near):
            self.add(scores, terms[split:], times[split:])
            near = near[scores[near] >= least]
            best.add(scores[near], self.ids[near])


def _search(batches: Iterator[pa.RecordBatch], queries: list[dict[int, int]], floors: list[int], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Best documents of every query among these vectors; scores below a query's floor don't count."""
    best = [Best(k, least) for least in floors]
    terms = [np.fromiter(query, np.int64, len(query)) for query in queries]
    times = [np.fromiter(query.values(), np.int64, len(query)) for query in queries]
    lengths = [_length(query) for query in queries]
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET):
            rows = batch.slice(start, BUCKET)
            longest = rows.column("norm").to_numpy().max() * (1 + 1e-9)
            asking = [q for q, length in enumerate(lengths) if length * longest >= best[q].floor]
            bucket = Bucket(rows, width) if asking else None
            for q in asking:
                bucket.search(terms[q], times[q], best[q])
    sizes = [len(b.ids) for b in best]
    columns = [np.repeat(np.arange(len(best), dtype=np.int32), sizes), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "doc_id", "score"])


def _length(query: dict[int, int]) -> float:
    return sum(times**2 for times in query.values()) ** 0.5


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(queries: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Queries in blocks of about `size` terms; the driver holds one block at a time."""
    block, held = [], 0
    for row in queries.toLocalIterator():
        terms = Counter(terms_of(row.text or b""))
        if block and held + len(terms) > size:
            yield block
            block, held = [], 0
        block.append((row.item_id, terms))
        held += len(terms)
    if block:
        yield block


def _ranked_block(source: DataFrame, block: list[tuple], k: int) -> DataFrame:
    spark = source.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    items = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "query int, item_id long")
    nothing = items.join(spark.createDataFrame([], FOUND + ", rank int"), "query")
    if not vocabulary:
        return nothing
    counted = written(source.mapInArrow(partial(_term_counts, vocabulary=vocabulary), COUNTS), "term-counts")
    documents, all_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    if not documents:
        return nothing
    held_by = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = count
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in held_by], np.int64)

    usable = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    vectors = usable.mapInArrow(partial(_vectors, weights=weights, documents=documents, all_terms=all_terms), VECTORS)
    # The id splits ties, so that many copies of one text don't land in one task.
    vectors = written(vectors.repartitionByRange(F.desc("norm"), "doc_id").sortWithinPartitions(F.desc("norm"), "doc_id"), "term-vectors")
    queries = [{vocabulary[term]: times for term, times in terms.items()} for _, terms in block]

    def search(part: DataFrame, floors: list[int]) -> DataFrame:
        return _top(part.mapInArrow(partial(_search, queries=queries, floors=floors, width=len(vocabulary), k=k), FOUND), k)

    cut = (vectors.approxQuantile("norm", [1 - LONGEST_SHARE], 0.01) or [0.0])[0]
    first = written(search(vectors.where(F.col("norm") >= cut), [0] * len(block)), "longest-vectors")
    floors = [0] * len(block)
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    shortest = min(least / _length(query) for least, query in zip(floors, queries, strict=True) if query) * (1 - 1e-9)
    others = search(vectors.where((F.col("norm") < cut) & (F.col("norm") >= shortest)), floors)
    return items.join(_top(first.drop("rank").unionByName(others.drop("rank")), k), "query")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score of the `k` documents that score highest for
    each row of `queries` (item_id, text) among `docs` (doc_id, text).

    Equal scores rank by doc_id. Null and empty texts hold no term: such documents
    are never found, such queries find nothing. Documents without a doc_id count in
    the statistics but can't be named in a result. Repeated documents are ranked
    one by one; equal rows of `queries` are answered once.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    answers = [written(_ranked_block(source, block, k).select("item_id", "rank", "doc_id", "score"), "ranked-documents") for block in _blocks(asked, block_terms)]
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, answers)
