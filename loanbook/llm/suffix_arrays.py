"""Removal of byte strings that repeat anywhere in a corpus, by external induced sorting.

The suffixes that can repeat are gathered into shards. In a shard, the suffixes at
the starts of rising stretches are sorted first, recursively by the names of those
stretches; the order of all others is induced from them. A scanned suffix passes
its rank on to the suffix one character longer through a priority queue ordered by
that character. Scanning follows the sort order, so within one character the queue
is first in, first out, and its tuples can wait in a file: only the tuples being
scanned are in memory, whatever the shard's size. Each tuple carries the length of
the common prefix with its neighbour, so strings that repeat show as soon as the
order is known.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.repeats import covered, repeated_spans, runs_of, spans_of
from loanbook.llm.words import MIX, texts

MIN_BYTES = 100
ANCHOR_BYTES = 40  # long enough not to repeat by chance
QUEUE_BYTES = 48_000_000

_CODES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


class SuffixQueue:
    """Tuples (position, common prefix) by first character, in the order of arrival.
    Beyond `memory` bytes they wait in a file that goes with the queue."""

    def __init__(self, memory: int) -> None:
        self.memory, self.held, self.file = memory, 0, None
        self.parts: dict[int, list] = defaultdict(list)

    def push(self, symbol: int, positions: np.ndarray, common: np.ndarray) -> None:
        self.parts[symbol].append((positions, common))
        self.held += positions.nbytes + common.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts.values():
            for i, (positions, common) in enumerate(parts):
                if isinstance(positions, np.ndarray):
                    parts[i] = (self.file.tell(), len(positions))
                    self.file.write(positions.tobytes() + common.tobytes())
        self.held = 0

    def _load(self, part: tuple) -> tuple[np.ndarray, np.ndarray]:
        if isinstance(part[0], np.ndarray):
            self.held -= part[0].nbytes + part[1].nbytes
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(4 * part[1]), np.int32), np.frombuffer(self.file.read(part[1]), np.uint8)

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._load(part) for part in self.parts.pop(symbol, [])]
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.uint8)
        return np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])


class _Minima:
    """Smallest of values[low..high] for many ranges at once."""

    def __init__(self, values: np.ndarray) -> None:
        rows = [values]
        while len(values) >> len(rows):
            half = 1 << (len(rows) - 1)
            row = rows[-1].copy()
            np.minimum(row[:-half], row[half:], out=row[:-half])
            rows.append(row)
        self.rows = np.stack(rows)

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        return np.minimum(self.rows[level, low], self.rows[level, high - (1 << level) + 1])


class Shard:
    """A text to sort: its symbols end with a 0 that occurs nowhere else."""

    def __init__(self, text: bytes, depth: int, memory: int = QUEUE_BYTES) -> None:
        self.depth, self.memory = depth, memory
        self.symbols = np.append(np.frombuffer(text, np.uint8).astype(np.uint16) + 1, np.uint16(0))
        n = len(self.symbols)
        change = np.append(np.flatnonzero(np.diff(self.symbols.astype(np.int32))), n - 1)
        sizes = np.diff(np.append(-1, change))
        self.stretch = (np.repeat(change, sizes) - np.arange(n) + 1).clip(max=depth).astype(np.uint8)  # equal symbols from here on
        rising = np.append(self.symbols[change[:-1]] < self.symbols[change[:-1] + 1], True)
        self.rises = np.repeat(rising, sizes)
        self.samples = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]).astype(np.int32) + 1
        self.present = np.flatnonzero(np.bincount(self.symbols))

    def _pass_on(self, queue: SuffixQueue, since: np.ndarray, positions: np.ndarray, common: np.ndarray, rising: bool) -> None:
        """Queue the suffixes one longer than those scanned. `since` has, per symbol,
        the smallest common prefix scanned since its last suffix was queued."""
        before = positions - 1
        fit = np.flatnonzero((before >= 0) & (self.rises[before] == rising))
        symbol = self.symbols[before[fit]]
        order = np.argsort(symbol, kind="stable")
        fit, symbol = fit[order], symbol[order]
        minima = _Minima(common)
        first = np.append(True, symbol[1:] != symbol[:-1])[: len(fit)]
        low = np.where(first, 0, np.append(0, fit[:-1] + 1)[: len(fit)])
        carried = minima(low, fit)
        heads = np.flatnonzero(first)
        carried[heads] = np.minimum(carried[heads], since[symbol[heads]])
        carried = np.minimum(carried + 1, self.depth).astype(np.uint8)
        np.minimum(since, common.min(), out=since)
        ends = np.append(heads[1:], len(fit))
        for head, end in zip(heads.tolist(), ends.tolist(), strict=False):
            own = int(symbol[head])
            queue.push(own, before[fit[head:end]], carried[head:end])
            after = fit[end - 1] + 1
            since[own] = common[after:].min(initial=self.depth)

    def _border(self, left: np.ndarray, right: np.ndarray) -> int:
        """Common prefix of a falling and a rising suffix with the same first symbol."""
        return int(min(self.stretch[left], self.stretch[right]))

    def induce(self, samples: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, with the common prefix of each and the one before,
        from the sorted `samples` and theirs."""
        falling: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        starts = np.searchsorted(self.symbols[samples], np.arange(int(self.present[-1]) + 2))
        queue, since = SuffixQueue(self.memory), np.zeros(258, np.uint8)
        for symbol in self.present.tolist():
            levels = []
            while len((level := queue.pop(symbol))[0]):
                if not levels:
                    level[1].flags.writeable or (level := (level[0], level[1].copy()))
                    level[1][0] = 0
                levels.append(level)
                self._pass_on(queue, since, *level, rising=False)
            falling[symbol] = tuple(np.concatenate(x) for x in zip(*levels, strict=True)) if levels else (np.zeros(0, np.int32), np.zeros(0, np.uint8))
            own, shared = samples[starts[symbol] : starts[symbol + 1]], common[starts[symbol] : starts[symbol + 1]].copy()
            if len(own):
                shared[0] = self._border(falling[symbol][0][-1], own[0]) if levels else 0
                self._pass_on(queue, since, own, shared, rising=False)

        queue, since = SuffixQueue(self.memory), np.zeros(258, np.uint8)
        parts = []
        for symbol in reversed(self.present.tolist()):
            levels = []
            while len((level := queue.pop(symbol))[0]):
                if not levels:
                    level = (level[0], level[1].copy())
                    level[1][0] = 0
                levels.append(level)
                self._pass_on(queue, since, *level, rising=True)
            down, shared = falling[symbol]
            if levels:
                up, up_shared = (np.concatenate(x) for x in zip(*levels, strict=True))
                border = self._border(down[-1], up[-1]) if len(down) else 0
                parts.append((up[::-1], np.append(np.uint8(border), up_shared[:0:-1])))
            if len(down):
                back = np.append(np.uint8(self._border(down[-1], up[-1]) if levels else 0), shared[:0:-1])
                self._pass_on(queue, since, down[::-1], back, rising=True)
                parts.append((down, shared))
        parts.reverse()
        return np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])

    def _named(self) -> np.ndarray:
        """Ranks of the stretches between samples, in text order."""
        by_symbol = self.samples[np.argsort(self.symbols[self.samples], kind="stable")]
        order, _ = self.induce(by_symbol, np.zeros(len(by_symbol), np.uint8))
        number = np.full(len(self.symbols), -1, np.int64)
        number[self.samples] = np.arange(len(self.samples))
        sorted_samples = np.append(len(self.samples) - 1, number[order][number[order] >= 0])
        # Equal stretches have equal hashes and lengths.
        power = np.cumprod(np.full(len(self.symbols), MIX))
        inverse = np.cumprod(np.full(len(self.symbols), np.uint64(pow(int(MIX), -1, 1 << 64))))
        total = np.append(np.uint64(0), np.cumsum(self.symbols * power))
        stop = np.append(self.samples[1:] + 1, len(self.symbols))
        content = (total[stop] - total[self.samples]) * inverse[self.samples]
        size = stop - self.samples
        left, right = sorted_samples[:-1], sorted_samples[1:]
        names = np.zeros(len(self.samples), np.int64)
        names[sorted_samples] = np.append(0, np.cumsum((content[left] != content[right]) | (size[left] != size[right])))
        return names

    def _ranked(self, names: np.ndarray, reach: int) -> np.ndarray:
        """Ranks of the samples by their first `depth` characters: names of pairs of
        names, recursively. A stretch has at least two characters."""
        if 2 * reach >= self.depth + 2 or names.max() + 1 == len(names):
            return names
        after = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
        return self._ranked(np.unique(names * (len(names) + 1) + after, return_inverse=True)[1], 2 * reach)

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all suffixes, ordered by their first `depth` bytes, and the
        length of the prefix each has in common with the one before, up to `depth`."""
        samples = self.samples[np.argsort(self._ranked(self._named(), 1), kind="stable")]
        padded = np.concatenate([self.symbols.astype(np.uint8) - np.uint8(1), np.zeros(self.depth + 8, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        common = np.zeros(len(samples), np.int64)
        open_pairs = np.arange(1, len(samples))
        for at in range(0, self.depth, 8):
            differ = blocks[samples[open_pairs - 1] + at] ^ blocks[samples[open_pairs] + at]
            lowest = np.where(differ == 0, 64, np.frexp((differ & (~differ + np.uint64(1))).astype(np.float64))[1] - 1)
            common[open_pairs] += lowest // 8
            open_pairs = open_pairs[differ == 0]
        room = len(self.symbols) - 1 - np.maximum(samples, np.append(0, samples[:-1]))
        return self.induce(samples, np.minimum(common, np.minimum(room, self.depth)).astype(np.uint8))


def _strings(run: int):
    def classify(fragments: list[bytes]) -> list[np.ndarray]:
        order, common = Shard(b"".join(fragments), run).sort()
        kind = np.zeros(len(order) + 1, np.int64)
        kind[order] = np.cumsum(common < run)
        ends = np.cumsum([len(fragment) for fragment in fragments])
        return [kind[end - len(fragment) : end - run + 1] for fragment, end in zip(fragments, ends.tolist(), strict=True)]

    return classify


def _units():
    return lambda text: _CODES[np.frombuffer(text, np.uint8)]


def _cut(text: bytes):
    return lambda start, stop: text[start:stop]


REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, values in texts(batches, rows=256):
        rows = []
        for text, spans in zip(values, spans_of(batch), strict=True):
            gone = covered(len(text), spans)
            rows.append((len(text), int(gone.sum()), len(runs_of(gone)[0]), np.frombuffer(text, np.uint8)[~gone].tobytes()))
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def shortened_texts(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The texts of `docs` (doc_id, text) that lose bytes: doc_id, n_bytes, n_removed,
    n_spans and kept, the UTF-8 bytes that remain (a cut may split a character).

    A byte is removed if it lies in `min_bytes` bytes that also start earlier: in a
    document with a smaller doc_id, or earlier in the same text. Null texts and rows
    without a doc_id lose nothing; a repeated row is the same document.
    """
    found = repeated_spans(docs, units=_units, cut=_cut, classify=_strings(min_bytes), run=min_bytes, gram=ANCHOR_BYTES, same_document=True, target=30_000)
    return found.dropDuplicates(["doc_id"]).mapInArrow(_remove, REPORT)


def byte_report(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """For every row of `docs`: doc_id, n_bytes, n_removed, n_spans and the digest of what is kept."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in texts(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, values), pa.int64()), pa.array([sha256(x).hexdigest() for x in values])], ["doc_id", "n_bytes", "whole"])

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(digests, "doc_id long, n_bytes long, whole string")
    changed = shortened_texts(docs, min_bytes=min_bytes).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("after"))
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_removed", "n_spans")]
    return whole.join(changed, "doc_id", "left").select("doc_id", "n_bytes", *counts, F.coalesce("after", "whole").alias("kept_sha256"))
