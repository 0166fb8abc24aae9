"""Finding where long runs of words or bytes repeat in a corpus.

Comparing every run of a corpus with every other moves many times its size. So
runs are first told apart by anchors. An anchor is the short gram with the
smallest hash in a run; it depends on the run's content alone, so equal runs have
equal anchors, and neighbouring runs mostly share one. Only runs whose anchor
occurs at least twice can repeat. A fragment holds all runs around one anchor.

Most fragments are copies of each other as a whole. A hash of each settles those:
all but the first copy repeat from end to end. Only first copies whose anchor also
stands in other fragments are cut out of their texts. Those with equal anchors meet
in one task, which sorts their suffixes.

An anchor that occurs very often (a licence line in a third of all documents)
would bring too many fragments to one task. Its runs are told apart by their full
length instead, and Spark finds the first document of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.streams import groups
from loanbook.llm.tables import written
from loanbook.llm.words import MIX, grams, mixed, texts

#: Occurrences up to which an anchor's fragments meet in one task.
GROUP_FRAGMENTS = 4_000
_SEGMENT = 1 << 18  # runs handled at once

# Gives the units of a text (words or bytes) as hashes.
Units = Callable[[bytes], np.ndarray]


def anchors(hashes: np.ndarray, run: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first run, number of runs) of each anchor, in text order, from the
    hashes of all grams.

    A run's anchor is the leftmost of its grams with the smallest hash."""
    reach = run - gram + 1
    runs = len(hashes) - reach + 1
    keys, firsts, counts = [], [], []
    for start in range(0, max(runs, 0), _SEGMENT):
        stop = min(runs, start + _SEGMENT)
        part = hashes[start : stop + reach - 1]
        low = (part & np.uint64(~((1 << 20) - 1) & (2**64 - 1))) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        n = stop - start
        low = np.minimum(low[:n], low[reach - width : reach - width + n])
        at = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        keys.append(part[at[new]])
        firsts.append(new + start)
        counts.append(np.diff(np.append(new, n)))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def _anchor_hashes(units: Callable[[], Units], run: int, gram: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_of = units()
        for _, values in texts(batches, rows=256):
            keys = np.concatenate([anchors(grams(units_of(text), gram), run, gram)[0] for text in values])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["anchor"])

    return work


def _fragments_of(units: np.ndarray, run: int, gram: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text, and a hash of the whole fragment around each: grams laid
    end to end cover it, the last ones flush with its end."""
    hashes = grams(units, gram)
    keys, firsts, counts = anchors(hashes, run, gram)
    last = firsts + counts + (run - gram - 1)
    whole = counts.astype(np.uint64)
    for at in range(0, 2 * run - gram, gram):
        whole = whole * MIX + hashes[np.minimum(firsts + at, last)]
    return keys, whole, firsts, counts


PLACES = "anchor long, whole long, first long, runs long, again boolean, doc_id long"


def _find_fragments(units: Callable[[], Units], run: int, gram: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_of = units()
        for batch, values in texts(batches, rows=256):
            found = [_fragments_of(units_of(text), run, gram) for text in values]
            row = np.repeat(np.arange(len(found)), [len(keys) for keys, *_ in found])
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
            key, whole, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
            again = np.ones(len(row), bool)  # the same fragment also stands earlier in the text
            again[np.unique(mixed(whole) + row.astype(np.uint64) * MIX, return_index=True)[1]] = False
            columns = [key.view(np.int64), whole.view(np.int64), first, count, again, doc.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor", "whole", "first", "runs", "again", "doc_id"])

    return work


def _cut_fragments(cut: Callable[[bytes], Callable[[int, int], bytes]], run: int):
    """The fragments around rare anchors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in texts(batches, rows=64):
            rows: list[tuple] = []
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), values, batch.column("places").to_pylist(), strict=True):
                own = [x for x in places if x["seen"] <= GROUP_FRAGMENTS]
                if own:
                    piece = cut(text)
                    rows += [(x["anchor"], doc, x["first"], piece(x["first"], x["first"] + x["runs"] + run - 1)) for x in own]
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
                whole = pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "first", "fragment"])
                for at in range(0, whole.num_rows, 20_000):
                    yield whole.slice(at, 20_000)

    return work


def _single_runs(units: Callable[[], Units], run: int):
    """The runs around frequent anchors, by a hash of their full length, and whether
    each also starts earlier in its text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_of = units()
        for batch, values in texts(batches, rows=64):
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), values, batch.column("places").to_pylist(), strict=True):
                own = [np.arange(x["first"], x["first"] + x["runs"]) for x in places if x["seen"] > GROUP_FRAGMENTS]
                if own:
                    first = np.sort(np.concatenate(own))
                    hashes = grams(units_of(text), run)[first].view(np.int64)
                    again = np.ones(len(first), bool)
                    again[np.unique(hashes, return_index=True)[1]] = False
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(first), doc)), pa.array(first), pa.array(again)], ["run", "doc_id", "first", "again"])

    return work


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


# For the fragments of some whole anchor groups: a class for each run, equal for equal runs.
Classify = Callable[[list[bytes]], list[np.ndarray]]


def _match_fragments(classify: Classify, run: int, same_document: bool, target: int):
    """Stretches of runs that also start earlier."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["anchor"], target):
            number: dict[bytes, int] = {}
            fragment = np.fromiter((number.setdefault(x, len(number)) for x in table["fragment"].to_pylist()), np.int64, table.num_rows)
            classes = classify(list(number))
            sizes = np.fromiter(map(len, classes), np.int64, len(classes))
            begin = np.cumsum(sizes) - sizes
            flat = np.concatenate(classes)
            doc, first = table["doc_id"].to_numpy(), table["first"].to_numpy()
            of_row = np.repeat(np.arange(len(doc)), sizes[fragment])
            offset = np.arange(len(of_row)) - np.repeat(np.cumsum(sizes[fragment]) - sizes[fragment], sizes[fragment])
            kind, place = flat[begin[fragment[of_row]] + offset], first[of_row] + offset
            order = np.lexsort((place, doc[of_row], kind))
            head = np.append(True, np.diff(kind[order]) != 0)
            earliest = order[np.flatnonzero(head)][np.cumsum(head) - 1]
            later = np.zeros(len(of_row), bool)
            later[order] = doc[of_row[earliest]] < doc[of_row[order]]
            if same_document:
                later[order] |= (doc[of_row[earliest]] == doc[of_row[order]]) & (place[earliest] < place[order])
            # Rows touch end to end here, so a stretch must also end with its row.
            spaced = np.zeros(len(of_row) + len(doc), bool)
            spaced[np.arange(len(of_row)) + of_row] = later
            start, stop = runs_of(spaced)
            row = of_row[start - np.searchsorted(np.cumsum(sizes[fragment]) + np.arange(len(doc)), start, side="left")]
            low = first[row] + offset[start - row]
            yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(low), pa.array(low + stop - start + run - 1)], ["doc_id", "start", "stop"])

    return work


def _judged(rows: DataFrame, keys: list[str], same_document: bool) -> DataFrame:
    """`rows` with `later`, whether an equal one (by `keys`) starts earlier, and
    `copies`, how many are equal. Hot keys are combined before they are shuffled."""
    # Counting over the columns that the join needs too lets both sides share one shuffle.
    shared = [name for name in rows.columns if name not in (*keys, "doc_id") and (same_document or name != "again")]
    first = rows.groupBy(*keys).agg(F.min("doc_id").alias("earliest"), F.expr(f"count({', '.join(shared)})").alias("copies"))
    later = F.col("earliest") < F.col("doc_id")
    return rows.join(first, keys).withColumn("later", later | F.col("again") if same_document else later)


def _span(runs: Column, run: int) -> list[Column]:
    return [F.col("doc_id"), F.col("first").alias("start"), (F.col("first") + runs + (run - 1)).alias("stop")]


def repeated_spans(
    docs: DataFrame,
    *,
    units: Callable[[], Units],
    cut: Callable[[bytes], Callable[[int, int], bytes]],
    classify: Classify,
    run: int,
    gram: int,
    same_document: bool,
    target: int,
) -> DataFrame:
    """Texts that hold runs of `run` units which also start in a document with a
    smaller doc_id (or, with `same_document`, earlier in the same one): doc_id,
    text (binary) and spans (start, stop), the units those runs cover. Spans may
    overlap. Rows without doc_id or text have none."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")
    repeated = source.mapInArrow(_anchor_hashes(units, run, gram), "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1")
    places = source.mapInArrow(_find_fragments(units, run, gram), PLACES).join(repeated, "anchor")
    # A fragment that all rows of its anchor share has nothing else to be compared with.
    judged = _judged(places, ["anchor", "whole"], same_document).where("later or copies < seen")
    settled = written(judged.select("doc_id", "first", "runs", "seen", "later", F.when(~F.col("later"), F.col("anchor")).alias("anchor")), "repeat-places")

    undecided = settled.where("not later").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "first", "runs", "seen")).alias("places"))
    candidates = source.join(undecided, "doc_id")
    compared = (
        candidates.mapInArrow(_cut_fragments(cut, run), "anchor long, doc_id long, first long, fragment binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "first")
        .mapInArrow(_match_fragments(classify, run, same_document, target), "doc_id long, start long, stop long")
    )
    single = candidates.where(F.exists("places", lambda x: x["seen"] > GROUP_FRAGMENTS)).mapInArrow(_single_runs(units, run), "run long, doc_id long, first long, again boolean")
    frequent = _judged(single, ["run"], same_document).where("later").select(*_span(F.lit(1), run))
    spans = settled.where("later").select(*_span(F.col("runs"), run)).unionByName(compared).unionByName(frequent)
    return source.join(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "doc_id")


def spans_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and stops of the spans of each row."""
    spans = batch.column("spans")
    start, stop = (column.to_numpy() for column in spans.values.flatten())
    edges = spans.offsets.to_pylist()
    return ((start[a:b], stop[a:b]) for a, b in pairwise(edges))


def covered(size: int, spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which of `size` units some span covers."""
    start, stop = (np.bincount(places, minlength=size + 1) for places in spans)
    return np.cumsum(start - stop)[:size] > 0
