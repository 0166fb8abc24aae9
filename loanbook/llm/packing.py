"""Packing of documents into fixed windows with lexically related neighbours.

Documents become token ids, each ended by one separator. Whole windows of a long
document stand alone. What is left of each is packed by retrieval: a seed opens a
window, an inverted index scored with BM25 returns its nearest unused
neighbours, and they fill the window in that order. The last one is cut at the
window's end and its rest seeds the next window, so windows are full.

The index is sharded. Documents are ordered by the minwise hash of their tokens,
which brings relatives together, and each task cuts its part of that order into
shards that fit in memory. Term statistics come from all documents; they are one
number per entry of the tokenizer's vocabulary.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import written
from loanbook.llm.words import texts

WINDOW = 1024
SEPARATOR = 0
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
SHARD_TOKENS = 2_000_000
QUERY_TERMS = 12
K1, B = 1.2, 0.75
MEMO_PIECES = 400_000

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Coarser pieces at whose borders SPLIT always splits too. Words are told apart
# from a stop or comma after them, so that fewer different pieces occur.
_PIECES = re.compile(r" ?[^\W\d_]+(?=[\s.,])|[.,](?=\s)| ?\S+|\s+(?!\S)|\s+")
# Python counts these as white space, the tokenizer doesn't.
_ODD_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")
# Marks the borders of pieces while a column of texts is cut.
_CUT = "\x1f"
# Texts that can't be cut at every space and line break: three white-space characters
# in a row, or two at the end, are split by what follows them.
_UNEVEN = rf"[\t-\r\x{{85}}\pZ]{{3}}|[\t-\r\x{{85}}\pZ]{{2}}$|{_CUT}|{re.escape(END_OF_TEXT)}"


class PieceTokens(dict):
    """Token ids of recurring pieces of text, as packed 16-bit numbers."""

    def __init__(self, ranks_file: str) -> None:
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = array("H", self.encoding.encode_ordinary(piece)).tobytes()
        if len(piece) < 40:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MEMO_PIECES:
            self.clear()
        if END_OF_TEXT in text:  # one token of its own wherever it stands
            end = array("H", [END_OF_TEXT_ID]).tobytes()
            return end.join(map(self.encode, text.split(END_OF_TEXT)))
        if any(space in text for space in _ODD_SPACES):
            return array("H", self.encoding.encode_ordinary(text)).tobytes()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))

    def encode_all(self, values: list[str]) -> list[bytes]:
        """`encode` of many texts, with each different piece in them looked up once."""
        if len(self) > MEMO_PIECES:
            self.clear()
        column = pa.array(values, pa.string())
        uneven = pc.match_substring_regex(column, _UNEVEN)
        cut = pc.replace_substring(pc.if_else(uneven, "", column), " ", f"{_CUT} ")
        cut = pc.replace_substring(cut, "\n", f"{_CUT}\n{_CUT}")
        cut = pc.replace_substring_regex(cut, rf"([\pL\pN])([.,]){_CUT}", rf"\1{_CUT}\2{_CUT}")
        pieces = pc.split_pattern(cut, _CUT)
        words = pieces.values.dictionary_encode()
        known = pa.array(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.binary())
        ids = known.take(words.indices).cast(pa.large_binary())
        borders = np.frombuffer(ids.buffers()[1], np.int64)[pieces.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        spans = zip(values, uneven.to_pylist(), borders, borders[1:], strict=False)
        return [self.encode(text) if own else bytes(data[start:end]) for text, own, start, end in spans]


@lru_cache(maxsize=1)
def piece_tokens(ranks_file: str) -> PieceTokens:
    """One memo per worker process, which outlives its tasks."""
    return PieceTokens(ranks_file)


def ranks_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _tokenize(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = piece_tokens(path), np.array([SEPARATOR], np.uint16).tobytes()
        order = np.random.default_rng(5).permutation(1 << 16)
        for batch, values in texts(batches, rows=1024):
            ids = [own + end for own in tokens.encode_all([text.decode(errors="replace") for text in values])]
            place = [int(order[np.frombuffer(own, np.uint16)[:-1]].min(initial=1 << 16)) for own in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(place, pa.int32())], ["doc_id", "ids", "place"])

    return run


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents each token is in, over one task's documents."""
    count, last = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    for batch in batches:
        for own in batch.column("ids").to_pylist():
            ids = np.frombuffer(own, np.uint16)
            places = np.arange(len(ids))
            last[ids] = places
            count[ids[last[ids] == places]] += 1  # each token once, where it stands last
    held = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(count[held])], ["token", "documents"])


class Shard:
    """BM25 index over the documents of one shard."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray, mean_size: float) -> None:
        self.n = n = len(ids)
        sizes = np.fromiter(map(len, ids), np.int64, n)
        keys, tf = np.unique(np.concatenate(ids).astype(np.int64) * n + np.repeat(np.arange(n), sizes), return_counts=True)
        token, self.doc = keys // n, keys % n
        self.weight = (rarity[token] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[self.doc] / mean_size))).astype(np.float32)
        self.start = np.searchsorted(token, np.arange(len(rarity) + 1))
        # The terms that say most about each document, to query with.
        order = np.lexsort((-self.weight, self.doc))
        rank = np.arange(len(order)) - np.searchsorted(self.doc[order], self.doc[order])
        top = order[rank < QUERY_TERMS]
        self.terms = np.split(token[top], np.cumsum(np.bincount(self.doc[top], minlength=n))[:-1])

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with `seed`, best first."""
        spans = [slice(self.start[t], self.start[t + 1]) for t in self.terms[seed]]
        if not spans:
            return np.zeros(0, np.int64)
        score = np.bincount(np.concatenate([self.doc[x] for x in spans]), np.concatenate([self.weight[x] for x in spans]), self.n)
        score[used] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def packing_order(ids: list[np.ndarray], rarity: np.ndarray, mean_size: float, window: int, filled: int) -> Iterator[int]:
    """Document numbers in the order in which they fill windows, the first of which
    already holds `filled` tokens. The document that is cut at a window's end opens
    the next one, and its neighbours follow."""
    index = Shard(ids, rarity, mean_size)
    used = np.zeros(len(ids), bool)
    for seed in range(len(ids)):
        doc, queue = seed, None
        while doc is not None and not used[doc]:
            used[doc] = True
            yield doc
            filled += len(ids[doc])
            if queue is None or filled >= window:
                queue = iter(index.neighbours(doc, used))
            filled %= window
            doc = next((x for x in queue if not used[x]), None)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    docs, ids, tokens = [], [], 0
    for batch in batches:
        for doc, own in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            docs.append(doc)
            ids.append(np.frombuffer(own, np.uint16))
            tokens += len(ids[-1])
            if tokens >= SHARD_TOKENS:
                yield docs, ids
                docs, ids, tokens = [], [], 0
    if docs:
        yield docs, ids


def _pack(rarity: np.ndarray, mean_size: float, window: int):
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Full windows of pieces (doc_id, start, ids, doc_tokens). What is left at
        the end is cut at powers of two, which need no padding."""
        held, filled = [], 0

        def cut(pieces: list[tuple], room: int) -> tuple[list[tuple], list[tuple]]:
            """The first `room` tokens of `pieces`, and the rest."""
            for i, (doc, start, ids, size) in enumerate(pieces):
                if len(ids) >= room:
                    rest = [(doc, start + room, ids[room:], size)] if len(ids) > room else []
                    return [*pieces[:i], (doc, start, ids[:room], size)], rest + pieces[i + 1 :]
                room -= len(ids)
            return pieces, []

        for docs, ids in _shards(batches):
            for i in packing_order(ids, rarity, mean_size, window, filled):
                held.append((docs[i], 0, ids[i], len(ids[i])))
                filled += len(ids[i])
                while filled >= window:
                    full, held = cut(held, window)
                    filled -= window
                    yield full
        while filled:
            size = 1 << (filled.bit_length() - 1)
            part, held = cut(held, size)
            filled -= size
            yield part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

        for pieces in sequences(batches):
            offset = 0
            for doc, start, ids, size in pieces:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), size, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) > 2000:
                yield batch()
                rows = []
        if rows:
            yield batch()

    return run


def pack_documents(docs: DataFrame, *, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of `window` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (packed little-endian 32-bit), doc_tokens, sequence_id and offset
    in the sequence. Every token of every row is in exactly one piece. Null and
    empty texts are a lone separator. A sequence is either full or as long as a
    power of two. `tokenizer_dir` holds the vocabulary file and defaults to the
    environment variable TOKENIZER_DIR.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    tokens = written(source.mapInArrow(_tokenize(ranks_path(tokenizer_dir)), "doc_id long, ids binary, place int"), "token-ids")
    n, mean_size = tokens.agg(F.count(F.lit(1)), F.avg(F.octet_length("ids") / 2)).first()
    counts = tokens.select("ids").mapInArrow(_document_counts, "token int, documents long").groupBy("token").agg(F.sum("documents").alias("documents")).toArrow()
    rarity = np.zeros(1 << 16, np.float32)
    held = counts["documents"].to_numpy()
    rarity[counts["token"].to_numpy()] = np.log(1 + (n - held + 0.5) / (held + 0.5))
    rarity[SEPARATOR] = 0
    return (
        tokens.repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id", "ids")
        .select("doc_id", "ids")
        .mapInArrow(_pack(rarity, mean_size or 1.0, window), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )
