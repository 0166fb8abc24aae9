"""Drawn segmentations against all segmentations of short words."""

import os
from collections import Counter, defaultdict
from math import prod, sqrt

import pytest

from loanbook.llm.segmentation import Vocabulary, decoded, sample_segmentations


def segmentations(text, pieces):
    """Every way to cut `text` into pieces."""
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            for rest in segmentations(text[end:], pieces):
                yield (pieces[text[:end]], *rest)


@pytest.mark.parametrize("sharpness", [1.5, 0.7])
def test_draws_are_as_frequent_as_their_weights(spark, sharpness):
    vocabulary = Vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", sharpness)
    pieces = {text.decode(): i for i, text in enumerate(vocabulary.text) if text and i not in vocabulary.byte.values()}
    words, n = [" nation", "nationally", "a", " cats", "über"], 4000
    docs = spark.createDataFrame([(i, word) for i in range(n) for word in words], "doc_id long, text string")
    drawn = defaultdict(Counter)
    for row in sample_segmentations(docs, sharpness=sharpness).collect():
        drawn[row.text.decode()][tuple(row.pieces)] += 1
    for word in words:
        weights = {cut: prod(vocabulary.weight[list(cut)]) for cut in segmentations(word, pieces)}
        assert drawn[word].keys() <= weights.keys()
        for cut, weight in weights.items():
            share = weight / sum(weights.values())
            assert abs(drawn[word][cut] / n - share) < 5 * sqrt(share * (1 - share) / n) + 1 / n


def test_unknown_characters_and_words_without_pieces(spark):
    texts = ["▁", "a▁b\nc", "\x00\x01", "日本語のテキスト" * 300, "🙂" * 40 + "x", "w" * 5000, " " * 300, "", None]
    rows = decoded(sample_segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()
    assert {r.doc_id: r.decoded.decode() for r in rows} == {i: text or "" for i, text in enumerate(texts)}
    assert decoded(sample_segmentations(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
