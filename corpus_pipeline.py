"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with the
same columns; the last returns the pieces of packed sequences. Rows without a
doc_id cannot be matched with a verdict and pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.line_quality import cleaned_documents
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.packing import pack_documents
from loanbook.llm.suffix_trees import shortened_documents
from loanbook.llm.tables import read_table, written
from loanbook.llm.toxicity import fit_toxicity, without_toxic

#: Score from which a document is rejected. Above 0.5, so that clean documents stay.
REJECTED_SCORE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not call toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")), REJECTED_SCORE)


def _with_texts(docs: DataFrame, shorter: DataFrame) -> DataFrame:
    """`docs` with the texts of `shorter` (doc_id, text) in place of their own."""
    changed = shorter.select("doc_id", F.col("text").alias("_shorter"))
    text = F.coalesce("_shorter", "text")
    length = F.when(F.col("_shorter").isNull(), F.col("n_chars")).otherwise(F.char_length("_shorter")).cast(docs.schema["n_chars"].dataType)
    return docs.join(changed, "doc_id", "left").withColumns({"text": text, "n_chars": length}).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, not mostly repetition and not mostly boilerplate,
    without the lines that many documents of their source share."""
    rejected, shorter = cleaned_documents(docs)
    return _with_texts(docs.join(rejected, "doc_id", "left_anti"), shorter).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; repeated rows become one."""
    others = near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one holds."""
    return _with_texts(docs, shortened_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in full training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
