"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

The suffixes that can repeat are split by their prefixes into groups that fit in
memory: by an anchor of ten words where that is rare enough, by the full passage
length where it is not. Each group's suffix tree is grown from the root in levels
that double in depth: suffixes in one node share their first 1, 2, 4, ... words.
A node as deep as the shortest passage that holds several suffixes is a repeat;
neighbouring ones overlap into the maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.repeats import covered, repeated_spans, spans_of
from loanbook.llm.words import WordHashes, texts

MIN_WORDS = 50
ANCHOR_WORDS = 10
SPACE = " \t\n\x0b\x0c\r"


def tree_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """Node of the suffix tree at `depth` words that each suffix passes through.
    `words` are numbered words; only suffixes with `depth` words have a node."""
    level, node = 1, words
    reached, passed = 0, None
    while level <= depth:
        if depth & level:
            # Go on from the nodes reached so far by the next `level` words.
            n = len(words) - reached - level + 1
            passed = node[:n] if passed is None else _children(passed[:n], node[reached : reached + n])
            reached += level
        if level * 2 <= depth:
            node = _children(node[:-level], node[level:])
        level *= 2
    return passed


def _children(parent: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Numbers of the nodes below `parent` along the edges `label`."""
    return np.unique(parent * (label.max(initial=0) + 1) + label, return_inverse=True)[1]


def _passages(run: int):
    def classify(fragments: list[bytes]) -> list[np.ndarray]:
        number: dict[bytes, int] = {}
        split = [fragment.split() for fragment in fragments]
        words = np.fromiter((number.setdefault(word, len(number)) for own in split for word in own), np.int64)
        node, start, found = tree_nodes(words, run), 0, []
        for own in split:
            found.append(node[start : start + len(own) - run + 1])
            start += len(own)
        return found

    return classify


def _units():
    memo = WordHashes()
    return lambda text: memo.of(text.split())


def _cut(text: bytes):
    words = text.split()
    return lambda start, stop: b" ".join(words[start:stop])


def without_spans(text: bytes, spans: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, int]:
    """`text` without the words that `spans` cover and the white space after them,
    and the number of those words."""
    import re

    words = list(re.finditer(rb"[^ \t\n\x0b\x0c\r]+", text))
    gone = covered(len(words), spans)
    kept, at = [], 0
    for i in np.flatnonzero(gone):
        kept.append(text[at : words[i].start()])
        at = words[i + 1].start() if i + 1 < len(words) else len(text)
    return b"".join([*kept, text[at:]]), int(gone.sum())


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, values in texts(batches, rows=256):
        done = [without_spans(text, spans) for text, spans in zip(values, spans_of(batch), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.decode(errors="replace") for t, _ in done]), pa.array([n for _, n in done], pa.int64())], ["doc_id", "text", "n_removed"])


def shortened_documents(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents of `docs` (doc_id, text) that lose words: doc_id, text without
    them, n_removed.

    A word is removed if it lies in `min_words` consecutive words that also start in a
    document with a smaller doc_id, so the first copy of a passage stays. Null texts
    and rows without a doc_id lose nothing and take nothing from others; a repeated
    row is the same document.
    """
    found = repeated_spans(docs, units=_units, cut=_cut, classify=_passages(min_words), run=min_words, gram=ANCHOR_WORDS, same_document=False, target=4_000)
    return found.dropDuplicates(["doc_id"]).mapInArrow(_remove, "doc_id long, text string, n_removed long")


def word_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and kept_sha256: the digest of all words joined by single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch, values in texts(batches):
            split = [text.split() for text in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in split], pa.int64()), pa.array([sha256(b" ".join(x)).hexdigest() for x in split])], ["doc_id", "n_words", "kept_sha256"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, n_words long, kept_sha256 string")


def deduplication_report(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """For every row of `docs`: doc_id, n_words before, n_removed and the digest of what is kept."""
    shorter = shortened_documents(docs, min_words=min_words)
    after = word_digests(shorter.select("doc_id", "text")).select("doc_id", F.col("kept_sha256").alias("after"))
    changed = shorter.select("doc_id", "n_removed").join(after, "doc_id")
    return word_digests(docs).join(changed, "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("after", "kept_sha256").alias("kept_sha256"))
