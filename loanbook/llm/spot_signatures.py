"""Document fingerprints from spot signatures.

Common words are spread evenly over prose but rare in menus and boilerplate. So
each common word is an anchor, and the chain of content words that follows it is a
signature. A document's fingerprint is the set of its signatures. An edit changes
only the chains it touches, and unrelated documents share next to none.

Fingerprints are compared by their exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from loanbook.llm.words import MEMO_WORDS, grams, texts

# Common words of English, French, German and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from has he in is it of on or that the this to was with "
    "au dans de des du en est et la le les ne par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el los las lo no para por se su una y".split()
)
CHAIN = 3
#: Prose has a whole chain in fewer words than this.
WORDS_PER_CHAIN = 50
_EDGES = b".,;:!?\"'()[]{}*#$%&|<>-"


class _Words(dict):
    """Hash of each word without case and outer punctuation; odd for anchors, even for others."""

    anchors = frozenset(word.encode() for word in ANCHORS)

    def __missing__(self, word: bytes) -> int:
        plain = word.decode(errors="replace").lower().encode().strip(_EDGES) or word
        value = self[word] = xxhash.xxh64_intdigest(plain) & ~1 | (plain in self.anchors)
        return value


def signatures(text: bytes, words: _Words) -> np.ndarray:
    """Sorted distinct signatures of a text, as 32-bit hashes. A text with few whole
    chains for its length, as in a language without anchors that quotes one with them,
    takes every word as an anchor; one that is still too short is a single signature."""
    if len(words) > MEMO_WORDS:
        words.clear()
    split = text.split()
    if not split:
        return np.zeros(0, np.uint32)
    hashes = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    anchor = (hashes & np.uint64(1)).astype(bool)
    content, spots = np.flatnonzero(~anchor), np.flatnonzero(anchor)
    chains = grams(hashes[content], CHAIN)
    after = np.searchsorted(content, spots)
    whole = after < len(chains)
    found = hashes[spots[whole]] ^ chains[after[whole]]
    if len(found) * WORDS_PER_CHAIN < len(split):
        found = grams(hashes, min(CHAIN + 1, len(hashes)))
    return np.unique((found >> np.uint64(32)).astype(np.uint32))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; two empty ones are alike."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / (len(left) + len(right) - common)


def fingerprinted(rows: DataFrame, text: str, *others: str, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns `keep`, the fingerprint of column `text`, and for each column of `others` its
    fingerprint and likeness to the first: fingerprint, <other>_fingerprint,
    near_<other>. A fingerprint is the hexadecimal signatures in order, eight digits
    each. Null texts count as empty, whose fingerprint is the empty string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch, values in texts(batches, text):
            first = [signatures(value, words) for value in values]
            columns = {name: batch.column(name) for name in ("doc_id", *keep)} | {"fingerprint": pa.array([x.astype(">u4").tobytes().hex() for x in first])}
            for other in others:
                second = [signatures(value or b"", words) for value in batch.column(other).to_pylist()]
                columns[f"{other}_fingerprint"] = pa.array([x.astype(">u4").tobytes().hex() for x in second])
                columns[f"near_{other}"] = pa.array([likeness(a, b) for a, b in zip(first, second, strict=True)], pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    more = "".join(f", {other}_fingerprint string, near_{other} double" for other in others)
    source = rows.select(rows["doc_id"].cast("long").alias("doc_id"), *keep, *[rows[name].cast("binary").alias(name) for name in (text, *others)])
    kept = "".join(f", {name} {rows.schema[name].dataType.simpleString()}" for name in keep)
    return source.mapInArrow(run, f"doc_id long{kept}, fingerprint string{more}")
