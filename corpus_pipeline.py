"""Cleaning of a text corpus for training, stage by stage.

Each stage takes (spark, documents, folder of tables) and works on all that the one before
it kept. ``run`` stores every stage's result as Parquet and reads it again for the next, so
a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastelens.llm import contamination, line_dedup, near_duplicates, packing, quality_rules
from tastelens.llm.queries import corpus_table
from tastelens.session import ensure_checkpoint_dir
from tastelens.sources.tables import stage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines and reject documents of poor quality."""
    return quality_rules.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that near-equal an earlier one."""
    ensure_checkpoint_dir(spark)
    return line_dedup.drop_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ensure_checkpoint_dir(spark)
    return near_duplicates.keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold too much of a benchmark."""
    return contamination.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, packing.read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", new_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "_"))
    return docs
