"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import table_path
from . import contamination, language, licenses, line_dedup, near_duplicates, packing, quality_model
from . import periodic_runs, token_counts, whitening
from . import quality_rules as rules

TOKEN_LIMIT = 4096


# A fixed quarter of the documents, which no model learns from.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus; jobs that cut their lineage need the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(folder, name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line and document measures of every document, and whether it is kept."""
    return rules.measure_quality(corpus_table(spark, folder, "documents")).drop("clean_text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(corpus_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = contamination.find_contamination(corpus_table(spark, folder, "documents"),
                                             corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4,096 tokens."""
    return packing.pack(corpus_table(spark, folder, "documents"),
                        packing.read_tokenizer("word_bpe_49k.json"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that near-equal earlier ones, and where those are."""
    return line_dedup.find_repeated_lines(corpus_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan_licenses(corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = corpus_table(spark, folder, "documents").withColumn("held_out", F.expr(HELD_OUT))
    model = language.train(docs.where("NOT held_out"))
    return language.identify(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = corpus_table(spark, folder, "labels").where(f"NOT ({HELD_OUT})").select("doc_id", "quality")
    model = quality_model.train(docs.join(labels, "doc_id"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each."""
    whitened = whitening.whiten(corpus_table(spark, folder, "embeddings"))
    return (whitened.select("vec_id", "n", "deviation", "identity_error",
                            F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
                    "c.whitened", "c.explained", "identity_error"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether they exceed one window."""
    counts = token_counts.count_tokens(corpus_table(spark, folder, "documents"),
                                       token_counts.read_vocabulary("piece_bpe_32k.model"),
                                       prefixes=False)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document in short: how many, the strongest one, and checksums of the
    list of runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period),
                                                   F.lit("\n")))
    return periodic_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
