"""Streaming jobs over the scraped review files, run until the input is drained.

Store, result table and checkpoint live at stable paths derived from the input
folder, so running a job again resumes from its checkpoint instead of starting
over: rows already processed are neither lost nor counted twice.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_path, stable_output_path
from ..sources.tables import table_path, write_parquet
from ..streaming import reviews as streaming
from ..streaming import taste
from .models import fit_taste_forest, model_data_of
from .text import word_tables


def _key(base_dir: str) -> str:
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def review_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream scraped rows into the review store keyed by review id; return the store."""
    root = stable_output_path(spark, "review_store", _key(base_dir))
    rows = streaming.review_stream(spark, table_path(base_dir, "hotel_reviews"))
    query = streaming.upsert_reviews(rows, root + "/store", root + "/checkpoint")
    streaming.run_to_end(query)
    return streaming.read_store(spark, root + "/store")


def scraped_star_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-hotel counts of distinct scraped reviews by star."""
    root = stable_output_path(spark, "star_count_snapshots", _key(base_dir))
    rows = streaming.review_stream(spark, table_path(base_dir, "hotel_reviews"))
    query = streaming.star_count_stream(rows, root + "/table", root + "/checkpoint")
    streaming.run_to_end(query)
    return streaming.latest_counts(spark, root + "/table").select(
        "hotel_name", "scraped", "s5", "s4", "s3", "s2", "s1")


def saved_taste_model(spark: SparkSession, base_dir: str, folder: str) -> str:
    """The taste model kept in ``folder``, fitted and saved there if there is none yet."""
    if not (found := streaming.complete_snapshots(spark, folder)):
        data = model_data_of(spark, base_dir)
        forest, train, _ = fit_taste_forest(data)
        out = new_output_path(spark, "stream_model")
        forest.save(out + "/forest")
        write_parquet(train.select("review_id"), out + "/training_ids")
        # Written last, so that only a complete model is ever found.
        spark.createDataFrame([(out + "/forest", data.folder, out + "/training_ids")],
                              "forest string, features string, training_ids string") \
            .coalesce(1).write.parquet(f"{folder}/batch=0/try={uuid.uuid4().hex}")
        found = streaming.complete_snapshots(spark, folder)
    return found[0]


def taste_stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score arriving reviews with the saved taste model; return each hotel's taste counts."""
    root = stable_output_path(spark, "taste_stream", _key(base_dir))
    scorer = taste.TasteScorer.load(spark, saved_taste_model(spark, base_dir, root + "/model"),
                                    word_tables(spark, base_dir))
    rows = streaming.review_stream(spark, table_path(base_dir, "hotel_reviews"))
    streaming.run_to_end(taste.taste_stream(rows, scorer, root + "/table", root + "/checkpoint"))
    return taste.hotel_taste(spark, root + "/table")
