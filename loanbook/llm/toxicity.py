"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, each with a learned vector, so a
misspelling or inflection that training never saw still shares most vectors with
the forms it did see. Vectors are averaged over a span of words and a linear
softmax on the average gives the span's probability. A few toxic words in a long
text would vanish in an average over all of it, so a text scores as its most
toxic span, in training as in use.

Vectors and softmax are trained together, in numpy, on a bounded sample of
labelled texts. Scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import MEMO_WORDS, texts

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
FACTOR = np.uint32(0x9E3779B1)
DIMENSIONS = 8
SHORTEST, LONGEST = 3, 5  # n-grams, in bytes, of a word between its boundary marks
SPAN_WORDS = 24

#: Texts per class that training reads at most.
SAMPLE_PER_CLASS = 1_000
EPOCHS = 6
AVERAGED_EPOCHS = 2  # first epochs, in which every span of a text counts
BATCH = 32
LEARNING_RATE = 0.1


def _ngrams(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram that starts at each byte of
    the marked, lower-cased words laid end to end, and whether it lies in one word."""
    text = np.frombuffer(b"".join([b"<" + word + b">" for word in words]).lower(), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))  # bytes up to the word's end
    code = np.zeros(len(text), np.uint32)
    for length in range(1, min(LONGEST, len(text)) + 1):
        reach = len(text) - length + 1
        code = (code[:reach] + text[length - 1 :] + np.uint32(length)) * FACTOR
        if length >= SHORTEST:
            yield (code ^ (code >> np.uint32(15))) * FACTOR >> np.uint32(32 - BUCKET_BITS), room[:reach] >= length


def word_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every n-gram."""
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    found = [(owner[: len(inside)][inside], bucket[inside].astype(np.int64)) for bucket, inside in _ngrams(words)]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


@dataclass(frozen=True)
class ToxicityModel:
    """Per n-gram, what it adds to the log-odds of a span before averaging."""

    weights: np.ndarray
    bias: float

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Weight and number of n-grams of each word."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
        starts = np.append(0, ends[:-1])
        total, count = np.zeros(ends[-1], np.float32), np.zeros(ends[-1], np.float32)
        for bucket, inside in _ngrams(words):
            total[: len(inside)] += self.weights[bucket] * inside
            count[: len(inside)] += inside
        return np.add.reduceat(total, starts), np.add.reduceat(count, starts)


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of several runs, one after another."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def _run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of rows; every run has at least one."""
    return np.add.reduceat(values, np.concatenate([[0], np.cumsum(sizes)[:-1]]))


def train(samples: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Fit vectors and softmax together by adaptive gradient steps on small batches of texts."""
    number: dict[bytes, int] = {}
    split = [text.split() for text in samples]
    ids = [np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words)) for words in split]
    usable = np.array([i for i, own in enumerate(ids) if len(own)], np.int64)
    if len(set(toxic[usable].tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if toxic.any() else -4.0)
    owner, bucket = word_ngrams(list(number))
    order = np.argsort(owner, kind="stable")
    bucket, in_word = bucket[order], np.bincount(owner, minlength=len(number))
    word_start = np.concatenate([[0], np.cumsum(in_word)[:-1]])

    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full_like(x, 1e-8) for x in (vectors, softmax, bias)]
    toxic_share = toxic[usable].mean()
    balance = np.where(toxic == 1, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
    for epoch in range(EPOCHS):
        for batch in np.array_split(rng.permutation(usable), -(-len(usable) // BATCH)):
            tokens = np.concatenate([ids[i] for i in batch])
            words, own = np.unique(tokens, return_inverse=True)
            spans = np.concatenate([np.diff(np.append(np.arange(0, len(ids[i]), SPAN_WORDS), len(ids[i]))) for i in batch])
            doc = np.repeat(np.arange(len(batch)), [-(-len(ids[i]) // SPAN_WORDS) for i in batch])
            grams = bucket[_flat(word_start[words], in_word[words])]
            size = _run_sums(in_word[tokens], spans)[:, None].astype(np.float32)
            mean = _run_sums(_run_sums(vectors[grams], in_word[words])[own], spans) / size
            logits = mean @ softmax + bias
            odds = logits[:, 1] - logits[:, 0]
            if epoch < AVERAGED_EPOCHS:
                weight = 1 / np.bincount(doc)[doc]
            else:  # the most toxic span of each text speaks for it
                by_odds = np.lexsort((odds, doc))
                weight = np.zeros(len(doc))
                weight[by_odds[np.append(np.diff(doc[by_odds]) > 0, True)]] = 1
            share = np.exp(logits - logits.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            share[np.arange(len(doc)), toxic[batch][doc]] -= 1
            error = (share * (weight * balance[batch][doc])[:, None] / len(batch)).astype(np.float32)
            of_token = np.repeat(error @ softmax.T / size, spans, axis=0)
            of_word = np.stack([np.bincount(own, column, len(words)) for column in of_token.T], axis=1)
            of_gram = np.repeat(of_word, in_word[words], axis=0)
            slopes = np.stack([np.bincount(grams, column, BUCKETS) for column in of_gram.T], axis=1), mean.T @ error, error.sum(axis=0)
            for value, slope, total in zip((vectors, softmax, bias), slopes, seen, strict=True):
                total += slope**2
                value -= (LEARNING_RATE * slope / np.sqrt(total)).astype(np.float32)
    direction = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel(vectors @ direction, float(bias[1] - bias[0]))


class _Vocabulary(dict):
    """Numbers for words as they appear, and the words still to be weighed."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        self.new.append(word)
        return value


class Scorer:
    """Scores texts, remembering the words it has weighed while they are few."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known, self.weights, self.counts = _Vocabulary(), np.zeros(0), np.zeros(0)

    def __call__(self, values: list[bytes]) -> np.ndarray:
        if len(self.known) > MEMO_WORDS:
            self._forget()
        split = [text.split() for text in values]
        ids = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        if self.known.new:
            weights, counts = self.model.words(self.known.new)
            self.weights, self.counts = np.concatenate([self.weights, weights]), np.concatenate([self.counts, counts])
            self.known.new = []
        odds = np.full(len(values), self.model.bias)
        for i, own in enumerate(ids):
            if len(own):
                starts = np.arange(0, len(own), SPAN_WORDS)
                spans = np.add.reduceat(self.weights[own], starts) / np.maximum(np.add.reduceat(self.counts[own], starts), 1)
                odds[i] += spans.max()
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on labelled `docs`: at most `per_class` texts of either class, chosen
    by a hash of their id. `labels` has doc_id and toxic (0 or 1; null is skipped)."""
    ids = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    picked = [ids.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (0, 1)]
    sample = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id").toArrow()
    rows = rows.sort_by("doc_id")
    return train([bytes(text or b"") for text in rows["text"].to_pylist()], rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`; nothing but its text counts.
    Null and empty texts get the score of a text without evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch, values in texts(batches, rows=256):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(values))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of `docs`, whole, whose score is below `threshold`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                # As bytes, which need not be valid UTF-8.
                values = [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]
                yield part.filter(pa.array(score(values) < threshold))

    return docs.mapInArrow(run, docs.schema)
