"""Named jobs `job(spark, folder) -> DataFrame` over a folder of text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.lexical_search import ranked_documents
from loanbook.llm.line_quality import quality_verdicts
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.packing import pack_documents
from loanbook.llm.segmentation import decoded, sample_segmentations
from loanbook.llm.source_mix import mix_report
from loanbook.llm.suffix_arrays import byte_report
from loanbook.llm.suffix_trees import deduplication_report
from loanbook.llm.tables import read_table
from loanbook.llm.toxicity import fit_toxicity, score_toxicity
from loanbook.llm.web_archive import archived_pages

TOXIC_SCORE = 0.5


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles agree to 85 percent, with the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, threshold=0.85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of all ids is held out of training to
    measure accuracy."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 50 words that an earlier document holds go."""
    return deduplication_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that start earlier in the corpus go."""
    return byte_report(read_table(spark, folder, "documents"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the exact text."""
    both = decoded(sample_segmentations(read_table(spark, folder, "documents")))
    lossless = F.col("decoded") == F.coalesce("text", F.lit(b""))
    return both.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), lossless.alias("lossless"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC files and read back, one row per record."""
    return archived_pages(read_table(spark, folder, "pages"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mix_report(read_table(spark, folder, "documents"))
