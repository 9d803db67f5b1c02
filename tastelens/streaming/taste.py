"""Scoring of reviews with a saved taste model as they arrive, and taste counts per hotel.

Each micro-batch stores its scored reviews, then a new snapshot of all hotels' counts: the
previous snapshot plus what the batch adds. Both are written under the batch's number, each try in
a folder of its own, and only complete folders are read. A job that stops anywhere can thus be
started again: what is complete stays, and nothing is counted twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import embed, impact, models, text
from ..operators.reviews import validate_ratings
from .reviews import complete_snapshots

SCORED = ["review_id", "hotel_name", "review_rating", "is_scored", "y_predicted", "y_probability"]
COUNTS = ["reviews", "rating_sum", "scored_reviews", "taste_reviews"]


@dataclass
class TasteScorer:
    """A saved taste forest with what it needs to read new reviews."""
    forest: RandomForestClassificationModel
    embedding: Word2VecModel
    space: models.FeatureSpace
    training_ids: DataFrame
    words: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, saved: str, words: dict[str, DataFrame]) -> TasteScorer:
        """Load the parts that the one-row table at ``saved`` lists by their folders."""
        row = spark.read.parquet(saved).first()
        return cls(RandomForestClassificationModel.load(row["forest"]),
                   Word2VecModel.load(row["features"] + "/embedding_model"),
                   models.feature_space(spark.read.parquet(row["features"] + "/vocabulary")),
                   spark.read.parquet(row["training_ids"]), words)

    def score(self, reviews: DataFrame) -> DataFrame:
        """Predictions for reviews with distinct ids; ``is_scored`` is false for training rows."""
        w = self.words
        cleaned = text.length_features(text.with_clean_text(
            reviews, w["stop_words"], w["word_tags"], w["lemmas"]))
        features = embed.embed(text.with_sentiment(cleaned, w["sentiment_lexicon"]), self.embedding)
        scored = models.class_one_probability(self.forest.transform(self.space.transform(features)))
        known = self.training_ids.select("review_id", F.lit(False).alias("is_scored")).distinct()
        return (scored.join(known, "review_id", "left")
                .withColumn("is_scored", F.coalesce("is_scored", F.lit(True))).select(*SCORED))


def hotel_counts(scored: DataFrame) -> DataFrame:
    """Per hotel: reviews, the sum of their ratings, scored reviews and taste reviews."""
    return scored.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_rating").alias("rating_sum"),
        F.count_if("is_scored").alias("scored_reviews"),
        F.count_if(F.col("is_scored") & impact.is_taste()).alias("taste_reviews"))


def taste_stream(rows: DataFrame, scorer: TasteScorer, table: str, checkpoint: str,
                 available_now: bool = True):
    """Score each new review id once and keep the counts of its hotel current.

    ``table`` gets the folders ``scored`` and ``counts``.
    """
    spark = rows.sparkSession

    def publish(df: DataFrame, folder: str, name: str) -> None:
        df.write.parquet(f"{folder}/batch={name}/try={uuid.uuid4().hex}")

    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if not complete_snapshots(spark, table + "/scored", name):
            publish(scorer.score(batch), table + "/scored", name)
        if not complete_snapshots(spark, table + "/counts", name):
            # Empty batches have no rows but keep their schema.
            new = hotel_counts(spark.read.parquet(
                complete_snapshots(spark, table + "/scored", name)[0]))
            if before := complete_snapshots(spark, table + "/counts"):
                new = new.unionByName(spark.read.parquet(before[-1])).groupBy("hotel_name").agg(
                    *[F.sum(c).alias(c) for c in COUNTS])
            publish(new, table + "/counts", name)

    unique = validate_ratings(rows).select(
        "review_id", "hotel_name", "review_title", "review_text", "review_rating").dropDuplicates(
        ["review_id"])
    writer = unique.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scored(spark: SparkSession, table: str) -> DataFrame:
    """All reviews scored so far, once each."""
    return spark.read.parquet(*complete_snapshots(spark, table + "/scored")).select(*SCORED)


def hotel_taste(spark: SparkSession, table: str) -> DataFrame:
    """Each hotel's reviews, mean rating and taste share as of the last complete batch."""
    latest = spark.read.parquet(complete_snapshots(spark, table + "/counts")[-1])
    return latest.select(
        "hotel_name", "reviews", (F.col("rating_sum") / F.col("reviews")).alias("mean_rating"),
        "scored_reviews", "taste_reviews",
        F.try_divide("taste_reviews", "scored_reviews").alias("taste_share"))
