"""What the fitted taste models are worth, and all reports drawn from their own predictions."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate, hotels, impact, models
from ..session import new_output_path
from ..sources.tables import stage, write_parquet
from . import impact as reports
from .models import SVM_C, SVM_GAMMA, fit_taste_forest, model_data_of, taste_detection
from .reviews import review_table

DETAILS_AT_A_TIME = 8


def model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the taste forest and the taste machine for their training and test rows."""
    forest, train, test = fit_taste_forest(model_data_of(spark, base_dir))
    machine = models.fit_kernel_svm(train, SVM_C, SVM_GAMMA)
    rows = train.unionByName(test)
    by_forest = models.class_one_probability(forest.transform(rows))
    by_machine = machine.score(rows).withColumn("y_predicted", (F.col("margin") > 0).cast("int"))
    columns = ["split", "review_id", F.col("label").cast("int").alias("label"),
               "y_predicted", "y_probability"]
    return (by_forest.select(F.lit("forest").alias("model"), *columns)
            .unionByName(by_machine.select(F.lit("svm").alias("model"), *columns)))


def taste_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the taste models and evaluate their predictions on training and test rows.

    The predictions, the confusion matrices, the reports per class and the points of the ROC and
    precision-recall curves are stored in one folder, each with its model and split.
    """
    out = new_output_path(spark, "model_evaluation")
    write_parquet(model_predictions(spark, base_dir), out + "/predictions")
    stored = spark.read.parquet(out + "/predictions")
    details = {"confusion": evaluate.confusion_counts, "classes": evaluate.classification_report,
               "roc": evaluate.roc_points, "precision_recall": evaluate.precision_recall_points}

    def write_detail(model: str, split: str, name: str) -> None:
        rows = stored.where((F.col("model") == model) & (F.col("split") == split))
        write_parquet(details[name](rows), f"{out}/{name}/model={model}/split={split}")

    # Each detail takes several small jobs; side by side they keep the cluster busy.
    with ThreadPoolExecutor(DETAILS_AT_A_TIME) as pool:
        list(pool.map(lambda detail: write_detail(*detail),
                      itertools.product(("forest", "svm"), ("train", "test"), details)))
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in details}
    areas = (tables["roc"].groupBy("model", "split").agg(F.first("auc").alias("roc_auc"))
             .join(tables["precision_recall"].groupBy("model", "split").agg(
                 F.first("average_precision").alias("average_precision")), ["model", "split"]))
    counts = stored.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if((F.col("label") == label) & (F.col("y_predicted") == predicted)).alias(name)
          for name, label, predicted in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))])
    both = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    found = (counts.join(areas, ["model", "split"], "left")
             .withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("rows"))
             .withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp")))
             .withColumn("recall", _ratio(F.col("tp"), both[0]))
             .withColumn("f1", _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))))
    for name in ("roc_auc", "average_precision"):
        found = found.withColumn(name, F.when((both[0] > 0) & (both[1] > 0), F.col(name)))
    forest = found.where("model = 'forest'").select("split", F.col("accuracy").alias("before"))
    gain = F.when((F.col("model") == "svm") & (F.col("before") != 0),
                  100 * (F.col("accuracy") - F.col("before")) / F.col("before"))
    return found.join(forest, "split").select(
        "model", "split", "rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
        "roc_auc", "average_precision", gain.alias("gain_pct"))


def _ratio(part, whole):
    return F.when(whole == 0, F.lit(0.0)).otherwise(part / whole)


def taste_result_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all reviews with the taste model and draw every report from those predictions.

    Each report is stored in one folder. Returns one row per hotel with the figures that a reader
    looks up first.
    """
    scored = taste_detection(spark, base_dir)
    reviews = stage(review_table(spark, base_dir), "review_table")  # most reports read it
    out = new_output_path(spark, "taste_results")
    for name, report in (("taste_prevalence", reports.taste_prevalence),
                         ("taste_share_by_hotel", reports.taste_share_by_hotel),
                         ("taste_share_by_class", reports.taste_share_by_class),
                         ("sample_uplift", reports.sample_uplift),
                         ("uplift_by_class", reports.uplift_by_class)):
        write_parquet(report(scored), f"{out}/{name}")
    write_parquet(reports.taste_by_month(scored, reviews), out + "/taste_by_month")
    changed = reports.rating_impact(spark, scored, reviews)
    write_parquet(reports.impact_summary(changed), out + "/impact_summary")
    reports.most_probable_taste(spark, scored)

    taste = impact.is_taste()
    counts = scored.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("scored_reviews"), F.count_if(taste).alias("taste_reviews"),
        *[F.count_if(taste & (F.col("review_rating") == k)).alias(f"taste_{k}") for k in (1, 2, 3)])
    uplift = spark.read.parquet(out + "/sample_uplift").select("hotel_name", "uplift")
    moved = impact.rating_impact(hotels.hotel_profile(reviews), scored, all_hotels=True)
    found = moved.drop("taste_reviews").join(counts, "hotel_name", "left").join(
        uplift, "hotel_name", "left")
    return found.select(
        "hotel_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]],
        "uplift", "old_mu", "new_mu", "diff_to_old")
