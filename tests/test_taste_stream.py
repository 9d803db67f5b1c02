"""Reviews scored as they arrive, over several runs, against one batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from tastelens.plans import streams
from tastelens.plans.text import word_tables
from tastelens.session import new_output_path
from tastelens.streaming import reviews as streaming
from tastelens.streaming import taste


def test_scores_and_counts_survive_restarts(spark, data_root):
    folder = str(data_root / "sf0.001")
    root = new_output_path(spark, "taste_stream_test")
    saved = streams.saved_taste_model(spark, folder, root + "/model")
    assert streams.saved_taste_model(spark, folder, root + "/model") == saved  # not fitted again
    scorer = taste.TasteScorer.load(spark, saved, word_tables(spark, folder))
    table = spark.read.parquet(folder + "/hotel_reviews.parquet")
    # Reviews arrive in two parts that overlap, the second one after a restart.
    for part in ("pmod(review_id, 3) < 2", "pmod(review_id, 3) > 0"):
        table.where(part).coalesce(1).write.mode("append").parquet(root + "/in")
        rows = streaming.review_stream(spark, root + "/in")
        streaming.run_to_end(taste.taste_stream(rows, scorer, root + "/out", root + "/progress"))
    scored = taste.read_scored(spark, root + "/out").cache()
    valid = table.where("review_rating < 5.1 AND average_rating < 5.1").dropDuplicates(["review_id"])
    assert scored.count() == scored.select("review_id").distinct().count() == valid.count()
    batch = scorer.score(valid)
    assert scored.exceptAll(batch).isEmpty()
    found = {r["hotel_name"]: r for r in taste.hotel_taste(spark, root + "/out").collect()}
    expected = {r["hotel_name"]: r for r in taste.hotel_counts(batch).withColumn(
        "mean_rating", F.col("rating_sum") / F.col("reviews")).collect()}
    assert found.keys() == expected.keys()
    for hotel, row in expected.items():
        assert all(found[hotel][c] == row[c] for c in
                   ("reviews", "mean_rating", "scored_reviews", "taste_reviews"))
    training = scorer.training_ids.count()
    assert sum(r["reviews"] - r["scored_reviews"] for r in expected.values()) == training
