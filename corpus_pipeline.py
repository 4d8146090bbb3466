"""From raw documents to a weighted training corpus.

Poor documents go first, then lines that repeat earlier ones, near copies of
documents, and documents that hold benchmark items; what is left gets the rate
at which a training run should see it.  Each stage's result is written to the
shared checkpoint folder and read back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.decontaminate import contaminated
from repsales.llm.lines import remove_repeated_lines
from repsales.llm.mixing import mix_to_targets
from repsales.llm.quality import keep_good
from repsales.llm.simhash import near_duplicates
from repsales.llm.tables import read, stored, unused_name, with_row_ids


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read(spark, data_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that resemble an earlier line; ``n_chars`` follows the text."""
    cleaned = remove_repeated_lines(docs).select(*docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near copies.

    Rows are told apart even if they share an id or have none: of a row that
    occurs twice one stays, and documents without an id come last in a group.
    """
    row_id = unused_name(docs, "row_id")
    rows = with_row_ids(docs, row_id)
    found = near_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias(row_id))
    return rows.join(first, row_id, "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, with or without an id."""
    row_id = unused_name(docs, "row_id")
    rows = with_row_ids(docs, row_id)
    leaks = contaminated(rows.select(F.col(row_id).alias("doc_id"), "text"), read(spark, data_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(row_id)).distinct(), row_id, "left_anti").select(*docs.columns)


def with_mixing_rates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the rate that brings the corpus to its target weights."""
    return mix_to_targets(docs, read(spark, data_dir, "labels"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing to target weights", with_mixing_rates),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
