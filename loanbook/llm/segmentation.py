"""Sampled SentencePiece segmentations that decode to the exact text.

A text is first split into words, only where no vocabulary piece holds the two
characters beside the split, so every piece can be drawn wherever it occurs.
A word can be cut into vocabulary pieces in many ways. The ways form a lattice.
Forward filtering sums the probability of every path that ends at each character;
backward sampling then walks from the word's end to its start and picks each piece
in proportion. Draws are hashes of the row's key and the place in the text, so a
row is always cut the same way, whatever partition it is in.

A model that stores merge order has no piece probabilities. Piece frequencies
follow Zipf's law, so the piece of rank r gets weight 1 / (r + 1), to the power
`sharpness`. Characters outside the vocabulary are spelled in byte pieces.

White space is part of the pieces, and a space mark that stands in the text itself
is spelled in bytes, so decoding loses nothing.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from loanbook.llm.words import MIX, mixed, texts

MARK = "▁"
SHARPNESS = 1.5
MEMO_NODES = 1_000_000
BATCH_CHARS = 300_000
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
RESCALED_EVERY = 32  # characters; between two, a path's weight stays above the smallest float


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Vocabulary:
    """Pieces with their weights, and lookups by the hash of a run of characters."""

    def __init__(self, model_file: str, sharpness: float) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.byte = {int(piece[3:5], 16): i for i, piece in enumerate(pieces) if model.is_byte(i)}
        plain = [i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        spelled = {i: pieces[i].replace(MARK, " ") for i in plain}
        self.text = [b""] * len(pieces)
        for i, text in spelled.items():
            self.text[i] = text.encode()
        for value, i in self.byte.items():
            self.text[i] = bytes([value])
        self.weight = np.zeros(len(pieces))
        ranked = sorted(plain, key=lambda i: -model.get_score(i))
        self.weight[ranked] = np.arange(1.0, len(ranked) + 1) ** -sharpness
        self.longest = max(map(len, spelled.values()))

        inside = np.unique([self.pair(*codes_of(text[at : at + 2])) for text in spelled.values() for at in range(len(text) - 1)])
        self.joined = np.zeros(1 << 22, bool)
        self.joined[inside] = True
        codes, sizes = codes_of("".join(spelled.values())), np.fromiter(map(len, spelled.values()), np.int64, len(spelled))
        ids, starts, keys, found = np.array(plain), np.cumsum(sizes) - sizes, np.zeros(len(plain), np.uint64), []
        for size in range(1, self.longest + 1):
            reached = sizes >= size
            ids, starts, sizes = ids[reached], starts[reached], sizes[reached]
            keys = self.longer(keys[reached], codes[starts + size - 1])
            found.append((keys, np.where(sizes == size, ids, -1)))
        keys, pieces = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((-pieces, keys))  # where a prefix is a piece itself, that comes first
        self.prefixes, first = np.unique(keys[order], return_index=True)
        self.piece = pieces[order][first]
        self.begun = np.zeros(1 << 22, bool)
        self.begun[self.prefixes & np.uint64((1 << 22) - 1)] = True

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """A slot for two neighbouring characters; sharing one only makes words longer."""
        return (first.astype(np.int64) * 40503 + second) & ((1 << 22) - 1)

    @staticmethod
    def longer(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Hashes of runs with one more character at their end."""
        return mixed(keys + codes.astype(np.uint64) + np.uint64(1))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these runs begin a piece, and the pieces those are (-1: none yet)."""
        likely = np.flatnonzero(self.begun[keys & np.uint64((1 << 22) - 1)])
        place = np.minimum(np.searchsorted(self.prefixes, keys[likely]), len(self.prefixes) - 1)
        begins = self.prefixes[place] == keys[likely]
        return likely[begins], self.piece[place[begins]]


    def spelled(self, counts: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same words with the pieces of its bytes in place of each unknown character."""
        unknown = np.flatnonzero(piece < 0)
        written = [chr(-code - 1).encode() for code in piece[unknown].tolist()]
        sizes = np.ones(len(piece), np.int64)
        sizes[unknown] = np.fromiter(map(len, written), np.int64, len(written))
        places = ranges((np.cumsum(sizes) - sizes)[unknown], sizes[unknown])
        longer = np.repeat(piece, sizes)
        longer[places] = np.fromiter(map(self.byte.__getitem__, b"".join(written)), np.int64, len(places))
        return np.add.reduceat(sizes, np.cumsum(counts) - counts), longer


class Lattice:
    """Edges of the segmentation lattices of all words met so far.

    A node stands behind every character of a word. The edges into a node lie next to
    each other, with the running share of probability. Node 0 stands for the start of
    every word."""

    def __init__(self, model_file: str, sharpness: float) -> None:
        self.vocabulary = Vocabulary(model_file, sharpness)
        self.text = self.vocabulary.text
        self.clear()

    def clear(self) -> None:
        self.share, self.piece, self.source = array("d"), array("i"), array("i")
        self.first = array("i", [0])  # the first edge into each node
        self.count = 1
        self.ends: dict[int, int] = {}

    def words(self, codes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of `codes` start, and the node at each one's end. `texts` are
        the places at which a text begins. Characters are parted where no piece holds both."""
        parted = np.ones(len(codes), bool)
        parted[1:] = ~self.vocabulary.joined[self.vocabulary.pair(codes[:-1], codes[1:])]
        parted[texts] = True
        starts = np.flatnonzero(parted)
        sizes = np.diff(starts, append=len(codes))
        # Sums of characters times falling powers, shifted back, hash a word alike at any place.
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), BACK)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
        rising = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), STEP)]))
        keys = mixed((sums[starts + sizes] - sums[starts]) * rising[starts] + sizes.astype(np.uint64))
        found, first, number = np.unique(keys, return_index=True, return_inverse=True)
        names = found.tolist()
        ends = np.fromiter(map(self.ends.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(ends < 0)
        if len(new):
            ends[new] = self._add(codes[ranges(starts[first[new]], sizes[first[new]])], sizes[first[new]])
            self.ends.update(zip(found[new].tolist(), ends[new].tolist(), strict=True))
        return starts, ends[number]

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, last character, piece) of every piece inside the words that end at `ends`.
        All runs grow by one character at a time while they still begin some piece."""
        start, keys, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for size in range(1, self.vocabulary.longest + 1):
            inside = start + size <= ends[start]
            start, keys = start[inside], keys[inside]
            keys = self.vocabulary.longer(keys, codes[start + size - 1])
            begins, piece = self.vocabulary.find(keys)
            start, keys = start[begins], keys[begins]
            whole = piece >= 0
            found.append((start[whole], start[whole] + size - 1, piece[whole]))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _add(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Filter the lattices of new words, all at once: the sums of path weights move
        ahead by one character of every word at a time. Returns the words' end nodes."""
        word_end = np.cumsum(sizes)
        begin, end = np.repeat(word_end - sizes, sizes), np.repeat(word_end, sizes)
        start, last, piece = self._edges(codes, end)
        weight = self.vocabulary.weight[piece]
        # A character that ends no piece is spelled in bytes later.
        alone = np.flatnonzero(np.bincount(last, minlength=len(codes)) == 0)
        start, last = np.concatenate([start, alone]), np.concatenate([last, alone])
        piece, weight = np.concatenate([piece, -codes[alone].astype(np.int64) - 1]), np.concatenate([weight, np.full(len(alone), 1e-6)])
        place = last - begin[last]
        by_last = last << 8 | 255 - (last - start)  # no piece has over 255 characters
        order = np.argsort(place << 40 | by_last)
        start, last, piece, weight, by_last = start[order], last[order], piece[order], weight[order], by_last[order]
        steps = np.searchsorted(place[order], np.arange(sizes.max() + 1))

        passed = np.zeros(len(codes) + 1)  # weight of all paths up to each character; the last entry is a word's start
        passed[-1] = 1.0
        before = np.where(start > begin[start], start - 1, len(codes))
        share = np.empty(len(start))
        for step, (low, high) in enumerate(zip(steps[:-1], steps[1:], strict=True)):
            flow = passed[before[low:high]] * weight[low:high]
            firsts = np.flatnonzero(np.diff(last[low:high], prepend=-1))
            total = np.add.reduceat(flow, firsts)
            here = last[low:high][firsts]
            passed[here] = total
            share[low:high] = flow / np.repeat(total, np.diff(firsts, append=high - low))
            if step % RESCALED_EVERY == RESCALED_EVERY - 1:
                # Shares depend only on the ratios of the weights within reach of a piece.
                for back in range(min(self.vocabulary.longest, step + 1)):
                    passed[here - back] /= total
        order = np.argsort(by_last)
        last, share = last[order], np.cumsum(share[order])
        firsts = np.flatnonzero(np.diff(last, prepend=-1))
        share -= np.repeat(np.concatenate([[0.0], share[firsts[1:] - 1]]), np.diff(firsts, append=len(last)))
        share[np.append(firsts[1:], len(last)) - 1] = 1.0
        source = before[order]
        self.first.frombytes((firsts + len(self.share)).astype(np.int32).tobytes())
        self.share.frombytes(share.tobytes())
        self.piece.frombytes(piece[order].astype(np.int32).tobytes())
        self.source.frombytes(np.where(source == len(codes), 0, source + self.count).astype(np.int32).tobytes())
        self.count += len(codes)
        return self.count - len(codes) + word_end - 1

    def sample(self, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces of each word, and the pieces of all words in text order, drawn
        from their ends to their starts."""
        share = np.frombuffer(self.share)
        first, piece, source = (np.frombuffer(column, np.int32) for column in (self.first, self.piece, self.source))
        word, node, found, counts = np.arange(len(ends)), ends, [], np.zeros(len(ends), np.int64)
        while len(node):
            draw = (mixed(seeds[word] + np.uint64(len(found) * int(MIX) % 2**64)) >> np.uint64(11)) * 2.0**-53
            edge = first[node]
            beyond = np.flatnonzero(share[edge] <= draw)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[share[edge[beyond]] <= draw[beyond]]
            found.append((word, piece[edge]))
            counts[word] += 1
            node = source[edge]
            word, node = word[node > 0], node[node > 0]
        behind, drawn = np.cumsum(counts), np.zeros(int(counts.sum()), np.int64)
        for step, (word, pieces) in enumerate(found, 1):
            drawn[behind[word] - step] = pieces
        return counts, drawn


@lru_cache(maxsize=1)
def spelling_of(model_file: str) -> list[bytes]:
    """What each piece spells."""
    return Vocabulary(model_file, 1.0).text


@lru_cache(maxsize=1)
def lattice_of(model_file: str, sharpness: float) -> Lattice:
    """One per worker process, which outlives its tasks."""
    return Lattice(model_file, sharpness)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the characters of their texts, about BATCH_CHARS at a time."""
    for batch, values in texts(batches):
        held, chars, begun = [], 0, 0
        for row, text in enumerate(values, 1):
            held.append(codes_of(text.decode(errors="replace")))
            chars += len(held[-1])
            if chars >= BATCH_CHARS or row == len(values):
                yield batch.slice(begun, row - begun), held
                held, chars, begun = [], 0, row


def _encode(model_file: str, sharpness: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model_file, sharpness)
        for batch, held in _parts(batches):
            if lattice.count > MEMO_NODES:
                lattice.clear()
            codes, sizes = np.concatenate(held), np.fromiter(map(len, held), np.int64, len(held))
            begins = np.cumsum(sizes) - sizes
            starts, ends = lattice.words(codes, begins[sizes > 0]) if len(codes) else (begins[:0], begins[:0])
            keys = np.array([key if key is not None else -1 for key in batch.column("doc_id").to_pylist()], np.int64).view(np.uint64)
            row = np.repeat(np.arange(len(held)), sizes)[starts] if len(codes) else starts
            counts, piece = lattice.sample(ends, mixed(mixed(keys + np.uint64(seed))[row] + (starts - begins[row]).astype(np.uint64) * MIX))
            if (piece < 0).any():
                counts, piece = lattice.vocabulary.spelled(counts, piece)
            edges = np.concatenate([[0], np.cumsum(np.bincount(row, weights=counts, minlength=len(held)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges), pa.array(piece, pa.int32())), batch.column("text")], ["doc_id", "pieces", "text"])

    return run


def sample_segmentations(docs: DataFrame, *, model_file: str | None = None, sharpness: float = SHARPNESS, seed: int = 0) -> DataFrame:
    """doc_id, pieces (ids of a sampled segmentation) and text (binary) of every row.

    `model_file` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    Null and empty texts have no pieces. Rows with equal keys and texts, and all rows
    without a key and with equal texts, are cut alike."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(_encode(path, sharpness, seed), "doc_id long, pieces array<int>, text binary")


def decoded(segmented: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """`segmented` (any columns, with pieces) and `decoded`, the UTF-8 text its pieces spell."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = spelling_of(path)
        letters = np.frombuffer(b"".join(spelling), np.uint8)
        sizes = np.fromiter(map(len, spelling), np.int64, len(spelling))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                pieces = part.column("pieces").fill_null([]) if part.column("pieces").null_count else part.column("pieces")
                ids, ends = pieces.flatten().to_numpy(), np.cumsum(np.diff(pieces.offsets.to_numpy()))
                edges = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], ends])].astype(np.int32)
                whole = letters[ranges(starts[ids], sizes[ids])]
                spelled = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(edges), pa.py_buffer(whole)])
                yield pa.RecordBatch.from_arrays([*part.columns, spelled], [*part.schema.names, "decoded"])

    return segmented.mapInArrow(run, StructType([*segmented.schema.fields, StructField("decoded", BinaryType())]))
