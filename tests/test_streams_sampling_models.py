"""Streaming restarts, sampling properties and model sanity on planted signals."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastelens.operators import models, sampling
from tastelens.session import new_output_path
from tastelens.sources.tables import HOTEL_REVIEWS
from tastelens.streaming import reviews as streaming


def _rows(ids, hotel="H", rating=4.0):
    return [(i, 0, "u", dt.datetime(2024, 3, 1) - dt.timedelta(days=i % 5), hotel, "t",
             f"text {i}", rating if i % 4 else 5.0, None, 10, 4.0, 1, 1, 1, 1, 1, None)
            for i in ids]


def _run_once(spark, src, root):
    """One drain-and-stop run of both stream jobs over the files now in ``src``."""
    rows = spark.readStream.schema(HOTEL_REVIEWS).parquet(src + "/*")
    streaming.run_to_end(streaming.upsert_reviews(rows, root + "/store", root + "/ckpt"))
    streaming.run_to_end(streaming.star_count_stream(rows, root + "/table", root + "/ckpt2"))


def test_stream_jobs_resume_without_loss_or_duplicates(spark):
    root = new_output_path(spark, "stream_test")
    src = root + "/in"
    # Overlapping batches and an exact repeat inside the last one.
    batches = [list(range(0, 30)), list(range(20, 60)), list(range(50, 80)) + [3, 3]]
    for i, ids in enumerate(batches):
        spark.createDataFrame(_rows(ids), HOTEL_REVIEWS).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{src}/part{i}")
        _run_once(spark, src, root)
    ids = [r[0] for r in streaming.read_store(spark, root + "/store")
           .select("review_id").collect()]
    assert sorted(ids) == list(range(80))
    counts = streaming.latest_counts(spark, root + "/table").first()
    assert counts["scraped"] == 80
    assert counts["s5"] == sum(1 for i in range(80) if i % 4 == 0)
    assert counts["s4"] == 80 - counts["s5"]


def test_stream_reads_a_single_file_and_a_folder_of_part_files(spark):
    root = new_output_path(spark, "stream_parts")
    table = root + "/hotel_reviews.parquet"
    for ids in (range(40), range(30, 70)):  # stopped after the first run, then restarted
        spark.createDataFrame(_rows(ids), HOTEL_REVIEWS).repartition(4) \
            .write.mode("append").parquet(table)
        streaming.run_to_end(streaming.upsert_reviews(
            streaming.review_stream(spark, table), root + "/store", root + "/ckpt"))
    found = [r[0] for r in streaming.read_store(spark, root + "/store").select("review_id").collect()]
    assert sorted(found) == list(range(70))
    part = spark.read.parquet(table).inputFiles()[0]
    query = streaming.star_count_stream(streaming.review_stream(spark, part), root + "/table",
                                        root + "/ckpt2")
    streaming.run_to_end(query)
    ids = spark.read.parquet(part).select("review_id").distinct().count()
    assert streaming.latest_counts(spark, root + "/table").first()["scraped"] == ids


def test_incomplete_snapshot_is_not_read(spark):
    root = new_output_path(spark, "snapshots")
    for batch, success in ((0, "true"), (1, "false")):
        spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", success)
        spark.range(batch + 1).write.parquet(f"{root}/batch={batch:012d}/try=a")
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert streaming.latest_counts(spark, root).count() == 1


def test_split_sizes_are_exact_and_disjoint(spark):
    sample = spark.createDataFrame([(i, i % 2) for i in range(1188)], "review_id long, label int")
    split = sampling.seeded_split(sample).cache()
    counts = dict(split.groupBy("split").count().collect())
    assert counts == {"train": 831, "test": 357}
    again = sampling.seeded_split(sample.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())


def test_balanced_sample_takes_first_ids_per_label(spark):
    cohort = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100, 0, -1)],
                                   "review_id long, taste int")
    out = sampling.balanced_sample(cohort, "taste", n=5).collect()
    by_label = {l: sorted((r["sample_pos"], r["review_id"]) for r in out if r["label"] == l)
                for l in (0, 1)}
    assert by_label[1] == [(1, 3), (2, 6), (3, 9), (4, 12), (5, 15)]
    assert by_label[0] == [(1, 1), (2, 2), (3, 4), (4, 5), (5, 7)]


def test_training_sample_reads_deduplicated_reviews_once_stored(spark):
    from tastelens.plans import models as jobs
    from tastelens.plans.labelling import labelled_reviews
    # Made-up reviews of two hotels: a month of bad ones, and rows that repeat or lack a value.
    rows = [(i, i % 3, "u", dt.datetime(2024, 3, 1), f"H{i % 2}", "t", f"text {i}", float(1 + i % 5),
             f"Date of stay: {'May' if i % 7 else 'June'} 2023", 100, 4.0, 50, 20, 15, 10, 5, "#1 of 9 hotels")
            for i in range(60)]
    odd = [{6: None}, {6: ""}, {4: None}, {7: None}, {8: None}, {9: None}, {16: None}, {0: None}, {0: 7}, {6: "text 9"}]
    rows += [tuple(change.get(c, 60 + i if c == 0 else v) for c, v in enumerate(rows[i]))
             for i, change in enumerate(odd)] + rows[:5]
    folder = new_output_path(spark, "sample_test")
    spark.createDataFrame(rows, HOTEL_REVIEWS).write.parquet(folder + "/hotel_reviews.parquet")
    sample = jobs.balanced_training_sample(spark, folder)
    assert "hashpartitioning(review_text" not in sample._jdf.queryExecution().executedPlan().toString()
    found = sorted(map(tuple, sample.collect()), key=str)
    assert found == sorted(map(tuple, jobs.taste_sample(labelled_reviews(spark, folder)).collect()), key=str)
    assert {label for _, label, _ in found} == {0, 1}


def test_scoring_subset_is_repeatable_and_near_a_fifth(spark):
    reviews = spark.range(20000).withColumnRenamed("id", "review_id")
    a = {r[0] for r in sampling.scoring_subset(reviews).collect()}
    b = {r[0] for r in sampling.scoring_subset(reviews.repartition(3)).collect()}
    assert a == b
    assert abs(len(a) - 4000) <= 4 * math.sqrt(0.16 * 20000)


def test_forest_beats_majority_on_planted_signal(spark):
    rng = random.Random(2)
    rows = [(i, int(x > 0.6), Vectors.dense([x, rng.random()]))
            for i, x in ((i, rng.random()) for i in range(500))]
    df = spark.createDataFrame(rows, ["review_id", "label", "features"])
    model = models.fit_forest_classifier(df.where("review_id < 350"), trees=20)
    scored = models.class_one_probability(model.transform(df.where("review_id >= 350")))
    acc, pos = scored.select(
        F.avg((F.col("y_predicted") == F.col("label")).cast("double")),
        F.avg(F.col("label").cast("double"))).first()
    assert acc > max(pos, 1 - pos) + 0.1


def test_f_scores_match_pearson(spark):
    rng = random.Random(4)
    rows = [(i, i % 2, float(i % 2) * 3 + rng.random(), rng.random(), 0.2, 0.3, 0.5, 0.0)
            for i in range(50)]
    df = spark.createDataFrame(rows, "review_id long, label int, nb_chars double, "
                                     "nb_words double, neg double, neu double, pos double, "
                                     "compound double")
    tfidf = spark.createDataFrame([(i, "aa", 1.0) for i in range(0, 50, 2)],
                                  "review_id long, term string, tfidf double")
    catalog = models.feature_catalog(spark.createDataFrame([("zz",), ("aa",)], "term string"))
    scores = {r["feature"]: r["f_score"] for r in
              models.univariate_f_scores(df, tfidf, catalog).collect()}
    import numpy as np
    y = np.array([r[1] for r in rows], dtype=float)
    x = np.array([r[2] for r in rows])
    r = np.corrcoef(x, y)[0, 1]
    assert scores["nb_chars"] == pytest.approx(r * r / (1 - r * r) * 48, rel=1e-9)
    assert scores["neg"] is None and scores["word_zz"] is None
    # "aa" is present exactly on label-0 rows: perfectly correlated, F undefined.
    assert scores["word_aa"] is None


def test_vectors_of_a_sample_shuffle_no_reviews(spark):
    from tastelens.operators.models import FeatureSpace
    from tastelens.plans.models import ModelData
    every = spark.range(50).withColumnRenamed("id", "review_id")
    labels = every.selectExpr("review_id", "'A' AS hotel_name", "3.0D AS review_rating", "4.0D AS average_rating",
                              "9L AS num_reviews", "1.0D AS std_hotels", "4.0D AS mu_hotels",
                              "'good stay' AS review_text")
    features = every.selectExpr("review_id", "'good stay' AS review_clean", "9L AS nb_chars", "2L AS nb_words",
                                "0D AS neg", "1D AS neu", "0D AS pos", "0D AS compound",
                                "array(0D, 0D, 0D, 0D, 0D) AS embedding")
    data = ModelData(spark, labels.select("review_id", "review_text"), labels.drop("review_text"), features,
                     None, FeatureSpace(["good"], [1.0]), "")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = data.vectors(spark.createDataFrame([(3, 1), (7, 0)], "review_id long, label int"))
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert {(r["review_id"], r["label"], r["review_text"]) for r in found.collect()} == {
            (3, 1, "good stay"), (7, 0, "good stay")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
