"""Document quality from repetition inside a document and lines shared across documents.

Boilerplate shows in lines that many documents of one host carry. Every line is
normalised and hashed, the distinct documents that hold it are counted per host,
and lines above a fixed number are taken out, however large the host is. A document that loses more than
half of its words this way is depleted and rejected, as are documents that are
short or mostly repetition.

Copies of a document would make each of its lines look like boilerplate. So a
line's documents are told apart by a hash of their whole normalised text: exact
copies count once, and every different text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import written
from loanbook.llm.words import WordHashes, grams, texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_LINE_DOCUMENTS = 20
MIN_KEPT_SHARE = 0.5

PROFILE = (
    "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " text_key long, lines array<struct<line: long, words: long>>"
)
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words inside runs of `width` words that occur at least twice in the text."""
    runs = grams(hashes, width)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    repeated = np.zeros(len(runs), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for shift in range(width):
        covered[shift : shift + len(runs)] |= repeated
    return int(covered.sum())


def line_profile(lines: list[bytes]) -> tuple[int, list[dict]]:
    """Hash of the whole normalised text, and its distinct normalised lines with their words."""
    words: dict[int, int] = {}
    whole = xxhash.xxh64()
    for line in lines:
        parts = line.lower().split()
        plain = b" ".join(parts)
        whole.update(plain + b"\n")
        key = xxhash.xxh64_intdigest(plain)
        words[key] = words.get(key, 0) + len(parts)
    keys = np.fromiter([whole.intdigest(), *words], np.uint64, len(words) + 1).view(np.int64).tolist()
    return keys[0], [{"line": line, "words": count} for line, count in zip(keys[1:], words.values(), strict=True)]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()
    for batch, values in texts(batches):
        rows: list[list] = [[] for _ in range(7)]
        for text in values:
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.strip()]
            row = (
                len(words),
                len(text.translate(None, SPACES).decode(errors="replace")),
                len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(memo.of(words)),
                *line_profile(lines),
            )
            for column, value in zip(rows, row, strict=True):
                column.append(value)
        counts = [pa.array(column, pa.int64()) for column in rows[:6]]
        names = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_key", "lines"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *counts, pa.array(rows[6], _LINES)], names)


def _line_profiles(docs: DataFrame, host: str) -> DataFrame:
    """Counts and lines of every row of `docs`, numbered by `row`."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host), F.lit("")).alias("host"), F.col("text").cast("binary").alias("text"))
    return written(source.mapInArrow(_profiles, PROFILE).withColumn("row", F.monotonically_increasing_id()), "line-profiles")


def _shared_lines(lines: DataFrame, min_line_documents: int) -> DataFrame:
    """(host, line) of the lines that more than `min_line_documents` different documents of a host hold."""
    counts = lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    return counts.where(F.col("documents") > min_line_documents).select("host", "line")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        shorter = []
        for text, gone in zip(rows["text"], rows["gone"], strict=True):
            gone = set(gone)
            lines = (text or b"").split(b"\n")
            keys = np.fromiter((xxhash.xxh64_intdigest(b" ".join(line.lower().split())) for line in lines), np.uint64, len(lines)).view(np.int64).tolist()
            shorter.append(b"\n".join(line for line, key in zip(lines, keys, strict=True) if key not in gone).decode(errors="replace"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shorter)], ["doc_id", "text"])


def quality_verdicts(
    docs: DataFrame,
    *,
    host: str = "source",
    min_line_documents: int = MIN_LINE_DOCUMENTS,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """One row per row of `docs` (doc_id, text and a host column) with its counts,
    `base_failed`, the words in boilerplate lines and `kept`.

    A line is boilerplate on a host if more than `min_line_documents` distinct
    documents there hold it. Null texts count as empty and fail for lack of words;
    null hosts form one host; a repeated row gets its own, equal result row.
    """
    return _judged(_line_profiles(docs, host), min_line_documents, min_kept_share).drop("row", "boilerplate")


def _judged(profiles: DataFrame, min_line_documents: int, min_kept_share: float) -> DataFrame:
    """Verdicts with `row` and `boilerplate`, the hashes of the lines that go."""
    lines = profiles.select("row", "host", "text_key", F.inline("lines"))
    lost = lines.join(_shared_lines(lines, min_line_documents), ["host", "line"]).groupBy("row").agg(F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    depleted = F.col("n_words") - F.col("boilerplate_words") < min_kept_share * F.col("n_words")
    return (
        profiles.drop("text_key", "lines")
        .join(lost, "row", "left")
        .fillna(0, ["boilerplate_words"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
    )


def cleaned_documents(
    docs: DataFrame,
    *,
    host: str = "source",
    min_line_documents: int = MIN_LINE_DOCUMENTS,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> tuple[DataFrame, DataFrame]:
    """What `quality_verdicts` comes to, by doc_id: the documents that are rejected, and
    (doc_id, text) of those that stay without the boilerplate lines they held.

    Empty lines are never boilerplate, and rows without a doc_id are in neither."""
    verdicts = written(_judged(_line_profiles(docs, host), min_line_documents, min_kept_share).where("doc_id is not null"), "line-verdicts")
    rejected = verdicts.where("not kept").select("doc_id")
    gone = verdicts.where("kept and boilerplate is not null").groupBy("doc_id").agg(F.first("boilerplate").alias("gone"))
    texts_of = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).dropDuplicates(["doc_id"])
    return rejected, texts_of.join(gone, "doc_id").mapInArrow(_without_lines, "doc_id long, text string")
