"""Stretches of a text that repeat themselves over and over, and the text without them.

A run is a stretch of words with a smallest period (words one period apart are
identical) that spans at least three periods and 24 words, and can't be extended.

Both ends of a run of period q overlap when it is laid over itself q words later.
That overlap has a guaranteed length, so some gram of that length must occur twice,
q words apart. Lags are taken in classes: up to 16, up to 32, up to 64, and so on.
The grams of a class are as long as its largest lag, which every run of the class
guarantees. Grams no shorter than the period can't recur sooner than one period
later inside the run, so only neighbouring occurrences need a look: as many pairs
as words in every class, however often a gram repeats. Each pair is a seed on the
diagonal of its lag and is extended both ways, word by word. What has been covered
on a diagonal is remembered, and seeds inside it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import WordHashes, grams, texts

MIN_WORDS = 24
MIN_PERIODS = 3
SHORTEST_GRAM = 16
BATCH_WORDS = 400_000

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _seeds(words: np.ndarray, document: np.ndarray, gram: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place) of neighbouring occurrences of a gram in one document, `least` to `gram` words apart."""
    keys = grams(words, gram)
    order = np.argsort(keys, kind="stable")
    places, later = order[:-1], order[1:]
    lags = later - places
    near = np.flatnonzero((lags >= least) & (lags <= gram))
    near = near[keys[places[near]] == keys[later[near]]]
    near = near[document[places[near]] == document[later[near] + gram - 1]]
    lags, places = lags[near], places[near]
    by_lag = np.lexsort((places, lags))
    return lags[by_lag], places[by_lag]


def _reach(same: np.ndarray) -> int:
    """How many leading values are true."""
    end = int(np.argmin(same)) if len(same) else 0
    return len(same) if len(same) and same[end] else end


def _extended(words: np.ndarray, place: int, lag: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around `place`, within low and high, whose words equal those `lag` later."""
    start, end, step = place, place, 64
    while end < high - lag:
        stop = min(end + step, high - lag)
        reach = _reach(words[end:stop] == words[end + lag : stop + lag])
        end += reach
        if end < stop:
            break
        step *= 2
    step = 64
    while start > low:
        stop = max(start - step, low)
        reach = _reach((words[stop:start] == words[stop + lag : start + lag])[::-1])
        start -= reach
        if start > stop:
            break
        step *= 2
    return start, end


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of every document, by start and period.
    `words` are the numbered words of documents of these sizes, one after another."""
    ends = np.cumsum(sizes)
    document = np.repeat(np.arange(len(sizes)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    gram, least = SHORTEST_GRAM, 1
    while True:
        # Only documents with room for a run of this class take part from here on.
        room = sizes[document] >= max(MIN_WORDS, MIN_PERIODS * least)
        if not room.all():
            words, document = words[room], document[room]
            ends = np.cumsum(np.bincount(document, minlength=len(sizes)))
        if len(words) <= gram:
            return [sorted(found) for found in runs]
        lags, places = _seeds(words, document, gram, least)
        at, covered = 0, {}
        while at < len(lags):
            lag, place = int(lags[at]), int(places[at])
            if place >= covered.get(lag, 0):
                owner = document[place]
                low, high = int(ends[owner] - sizes[owner]), int(ends[owner])
                start, end = _extended(words, place, lag, low, high)
                covered[lag] = end
                length = end - start + lag
                if length >= max(MIN_WORDS, MIN_PERIODS * lag):
                    runs[owner].append((start - low, length, lag))
            # The next seed of this lag beyond what is covered, or the next lag.
            last = np.searchsorted(lags, lag, side="right")
            at += int(np.searchsorted(places[at:last], covered[lag]))
        gram, least = gram * 2, gram + 1


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """Words outside all runs, and the first period of each run unless another run covers it."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _found(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()

    def rows(part: pa.RecordBatch, split: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(words) for words in split], np.int64)
        runs = find_runs(np.concatenate([memo.of(words) for words in split]), sizes)
        shorter = [b" ".join(without_repeats(words, found)).decode(errors="replace") for words, found in zip(split, runs, strict=True)]
        structs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
        return pa.RecordBatch.from_arrays([*(part.column(name) for name in keep), pa.array(structs, _RUN), pa.array(shorter)], [*keep, "runs", "collapsed"])

    for batch, values in texts(batches):
        split, begun, held = [], 0, 0
        for row, text in enumerate(values):
            split.append(text.split())
            held += len(split[-1])
            if held >= BATCH_WORDS or row == len(values) - 1:
                yield rows(batch.slice(begun, row + 1 - begun), split)
                split, begun, held = [], row + 1, 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, `runs` (start, length and period in words, by start and period) and
    `collapsed`, the words that are left when each run keeps only its first period,
    joined by one space, for every row of `docs` (doc_id, text).

    Null and empty texts have no runs and collapse to an empty text. Repeated rows
    and null ids each get their own result row; other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(partial(_found, keep=["doc_id"]), f"doc_id long, {RUNS}")


def _more_periodic(a: Column, b: Column) -> Column:
    """Order of runs: most periods first, compared without rounding, then start and period."""
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    first = (left > right) | ((left == right) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))
    return F.when(first, -1).otherwise(1)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with most periods, and digests of all runs and of the
    collapsed text, for every row of `docs` (doc_id, text)."""
    top = F.when(F.size("runs") > 0, F.array_sort("runs", _more_periodic)[0])
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return (
        periodic_runs(docs)
        .withColumn("top", top)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("top.start").alias("start"),
            F.col("top.length").alias("length"),
            F.col("top.period").alias("period"),
            F.expr("1000 * top.length div top.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
