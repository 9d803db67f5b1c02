"""Model jobs: training cohorts, splits, feature ranking, forests, the taste SVM,
scoring every review, and the end-to-end run from fetched pages to rating impact.

Text features are computed once per job and saved; models train on the bounded
balanced sample (at most a few thousand rows per label), while scoring runs as a
narrow map over every review.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import labels, models, sampling
from ..operators.text import term_vocabulary
from ..session import new_output_path
from ..sources.tables import read_table, stage, write_csv, write_parquet
from . import impact as impact_plan
from .ingest import ingest_reviews, parsed_pages
from .reviews import review_table
from .text import clean_review_text, save_features, word_tables

TASTE_LABEL = "taste_diff_dummy"
BAD_LABEL = "bad_review_dummy"


@dataclass
class ModelData:
    """Stored reviews, their labels and text features, and the feature space of one job."""
    spark: SparkSession
    reviews: DataFrame
    labels: DataFrame  # without the texts
    features: DataFrame
    vocabulary: DataFrame
    space: models.FeatureSpace
    folder: str  # of the stored features, vocabulary and embedding model

    @property
    def labelled(self) -> DataFrame:
        """The labels with the text of each review."""
        return self.labels.join(self.reviews.select("review_id", "review_text"), "review_id")

    @property
    def catalog(self) -> DataFrame:
        """Names and numbers of the features, in the order of their vectors."""
        return models.feature_catalog(self.vocabulary)

    def vectors(self, ids: DataFrame) -> DataFrame:
        """Feature vectors (and the labelled columns) of the reviews in ``ids``, a bounded sample.

        The sample is sent to where the reviews are, so none of the others are shuffled."""
        labelled = self.labels.select(
            "review_id", "hotel_name", "review_rating", "average_rating", "num_reviews",
            "std_hotels", "mu_hotels").join(F.broadcast(ids), "review_id")
        rows = self.reviews.select("review_id", "review_text").join(F.broadcast(labelled), "review_id")
        return self.space.transform(self.features.join(F.broadcast(rows), "review_id"))


def model_data(spark: SparkSession, reviews: DataFrame,
               words: dict[str, DataFrame]) -> ModelData:
    """Label and featurize stored reviews once; both are saved, and later steps read the stored
    tables instead of recomputing their lineage."""
    out = new_output_path(spark, "labelled")
    # Labels need no texts, which would be shuffled with them by hotel and by month.
    write_parquet(labels.label_reviews(reviews.drop("review_title", "review_text")), out)
    features, vocab, folder = save_features(spark, reviews, words)
    return ModelData(spark, reviews, spark.read.parquet(out), features, vocab, models.feature_space(vocab), folder)


def model_data_of(spark: SparkSession, base_dir: str) -> ModelData:
    # Stored once: labels and features read the table several times.
    reviews = stage(review_table(spark, base_dir), "review_table")
    return model_data(spark, reviews, word_tables(spark, base_dir))


def taste_sample(labelled: DataFrame, label: str = TASTE_LABEL,
                 n: int = sampling.SAMPLE_PER_LABEL, extra=None) -> DataFrame:
    """The balanced sample, cached: it is bounded by ``2·n`` rows and read many times."""
    cohort = sampling.training_cohort(labelled, extra)
    return sampling.balanced_sample(cohort, label, n).cache()


def high_variance_sample(labelled: DataFrame) -> DataFrame:
    """The balanced sample of reviews more than one star below their hotel's average."""
    gap = (F.col("average_rating") - F.col("review_rating")) > 1
    return taste_sample(labelled, TASTE_LABEL, n=5000, extra=gap)


# --- sampling queries ---------------------------------------------------------

def balanced_training_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    # Stored once: hotel and month figures and both labels' rows read the table. Of a text, only
    # whether there is one matters to the sample.
    reviews = stage(review_table(spark, base_dir).drop("review_title").withColumn(
        "review_text", F.when(F.col("review_text").isNotNull(), True)), "sample_reviews")
    return taste_sample(labels.label_reviews(reviews))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    sample = balanced_training_sample(spark, base_dir)
    return sampling.seeded_split(sample).select("review_id", "label", "split")


def scoring_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.scoring_subset(review_table(spark, base_dir))


def feature_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and positions of the model features."""
    return models.feature_catalog(term_vocabulary(clean_review_text(spark, base_dir)))


def univariate_feature_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    data = model_data_of(spark, base_dir)
    sample = taste_sample(data.labelled)
    rows = data.features.join(F.broadcast(sample), "review_id").cache()
    weights = rows.select("review_id", F.explode("terms").alias("term", "tfidf"))
    scores = models.univariate_f_scores(rows, weights, data.catalog)
    return models.rank_features(scores).select("feature", "f_score", "rank")


# --- fitted models -------------------------------------------------------------

def split_vectors(data: ModelData, sample: DataFrame):
    split = sampling.seeded_split(sample)
    rows = data.vectors(split.select("review_id", "label", "split")).cache()
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fit_taste_forest(data: ModelData, label: str = TASTE_LABEL, trees: int = 90):
    train, test = split_vectors(data, taste_sample(data.labelled, label))
    model = models.fit_forest_classifier(train, trees=trees, seed=sampling.SEED)
    return model, train, test


def taste_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """90-tree forest on the taste label; held-out predictions; model saved."""
    data = model_data_of(spark, base_dir)
    model, _, test = fit_taste_forest(data)
    model.save(new_output_path(spark, "taste_forest"))
    scored = models.class_one_probability(model.transform(test))
    return scored.select("review_id", "label", "y_predicted", "y_probability")


def forest_feature_importance(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    data = model_data_of(spark, base_dir)
    model, _, _ = fit_taste_forest(data)
    imp = models.importances(model, data.space, spark)
    top = imp.orderBy(F.col("importance").desc(), F.col("feature_index")).limit(k)
    order = Window.orderBy(F.col("importance").desc(), F.col("feature_index"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "feature",
                      "importance")


def taste_forest_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    data = model_data_of(spark, base_dir)
    train, test = split_vectors(data, taste_sample(data.labelled))
    model = models.fit_forest_regressor(train, trees=250, seed=sampling.SEED)
    return model.transform(test).select(
        "review_id", "label", F.least(F.greatest(F.col("prediction"), F.lit(0.0)),
                                      F.lit(1.0)).alias("prediction"))


SVM_C, SVM_GAMMA = 5000.0, 1e-4


def taste_kernel_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final taste model on held-out rows; the fitted model is saved."""
    data = model_data_of(spark, base_dir)
    train, test = split_vectors(data, taste_sample(data.labelled))
    svm = models.fit_kernel_svm(train, SVM_C, SVM_GAMMA)
    svm.save(new_output_path(spark, "taste_svm"), spark)
    scored = svm.score(test)
    return scored.select("review_id", "label", "margin",
                         F.when(F.col("margin") > 0, 1).otherwise(0).alias("y_predicted"),
                         "y_probability")


FEATURE_COUNTS = [100, 1000, 2500, 3000, None]  # None keeps every feature
TREE_COUNTS = [50, 100, 150, 200, 250, 300]


def feature_count_search(spark: SparkSession, base_dir: str, folds: int = 5,
                         parallelism: int = 4) -> DataFrame:
    """Cross-validated MSE of the taste forest regressor for each (top-k, trees) pair.

    Folds split the balanced sample. In each fold the features are ranked by their F
    statistic on that fold's training part only, the k best are kept, and forests of
    every size are scored on the held-out part; ``neg_mse`` is minus the mean over
    folds. A k at or above the feature count keeps every feature, so such settings
    share their fits. Fits of different folds run as concurrent Spark jobs.
    """
    data = model_data_of(spark, base_dir)
    sample = sampling.stratified_folds(taste_sample(data.labelled), folds)
    rows = data.vectors(sample.select("review_id", "label", "fold")).cache()
    n_features, catalog = len(data.space.names), data.catalog

    def effective(k):
        return n_features if k is None else min(k, n_features)

    def run_fold(f: int) -> dict[int, dict[int, float]]:
        train = rows.where(F.col("fold") != f)
        test = rows.where(F.col("fold") == f)
        weights = train.select("review_id", F.explode("terms").alias("term", "tfidf"))
        ranked = models.rank_features(models.univariate_f_scores(train, weights, catalog))
        order = [r["feature_index"] for r in
                 ranked.orderBy("rank").select("feature_index").collect()]
        out = {}
        for k in sorted({effective(k) for k in FEATURE_COUNTS}):
            tr, te = train.select("label", "features"), test.select("label", "features")
            if k < n_features:
                tr, te = models.keep_features(tr, order[:k]), models.keep_features(te, order[:k])
            out[k] = models.forest_regressor_mse_by_size(tr, te, TREE_COUNTS, seed=sampling.SEED)
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        per_fold = list(pool.map(run_fold, range(folds)))
    rows.unpersist()
    results = []
    for k in FEATURE_COUNTS:
        for trees in TREE_COUNTS:
            mse = [fold[effective(k)][trees] for fold in per_fold]
            results.append(("all" if k is None else str(k), trees, -sum(mse) / len(mse)))
    ranked = sorted(range(len(results)), key=lambda i: (-results[i][2], i))
    rank_of = {i: r + 1 for r, i in enumerate(ranked)}
    return spark.createDataFrame(
        [(k, t, m, rank_of[i]) for i, (k, t, m) in enumerate(results)],
        "k string, trees int, neg_mse double, rank int")


# --- scoring and end-to-end -----------------------------------------------------------

SCORED_COLUMNS = ["review_id", "y_predicted", "y_probability", "hotel_name", "average_rating",
                  "review_rating", "review_text", "std_hotels", "mu_hotels", "num_reviews"]


def detect_taste(data: ModelData) -> tuple[DataFrame, models.KernelSVM]:
    """Fit the taste SVM on the training rows and score every other review (lazy)."""
    split = sampling.seeded_split(taste_sample(data.labelled))
    train_ids = split.where(F.col("split") == "train").select("review_id")
    train = data.vectors(split.where(F.col("split") == "train")
                         .select("review_id", "label")).cache()
    svm = models.fit_kernel_svm(train, SVM_C, SVM_GAMMA)
    # The training ids are bounded by the per-label sample cap.
    others = data.features.join(F.broadcast(train_ids), "review_id", "left_anti")
    # Features are scored where they are; only the scores travel to the reviews.
    scored = svm.score(data.space.transform(others)).select("review_id", "y_probability")
    out = scored.join(data.labels, "review_id").join(
        data.reviews.select("review_id", "review_text"), "review_id").withColumn(
        "y_predicted", F.when(F.col("y_probability") > 0.5, 1).otherwise(0))
    return out.select(*SCORED_COLUMNS), svm


def taste_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, sample, split, fit the taste SVM and score every non-training review."""
    data = model_data_of(spark, base_dir)
    scored, svm = detect_taste(data)
    out = new_output_path(spark, "taste_detection")
    svm.save(out + "/model", spark)
    write_parquet(scored, out + "/scored")
    stored = spark.read.parquet(out + "/scored").select(*SCORED_COLUMNS)
    write_csv(stored, out + "/scored_csv")
    return stored


def bad_review_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest predicting a bad (below 3.1 stars) review from its text features alone."""
    data = model_data_of(spark, base_dir)
    model, _, test = fit_taste_forest(data, label=BAD_LABEL)
    scored = models.class_one_probability(model.transform(test))
    return scored.select("review_id", "label", "y_predicted", "y_probability")


def high_variance_taste_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest and SVM on reviews more than one star below their hotel's average."""
    data = model_data_of(spark, base_dir)
    train, test = split_vectors(data, high_variance_sample(data.labelled))
    forest = models.fit_forest_classifier(train, trees=90, seed=sampling.SEED)
    f_scored = models.class_one_probability(forest.transform(test)).select(
        F.lit("forest").alias("model"), "review_id", "label", "y_predicted", "y_probability")
    svm = models.fit_kernel_svm(train, SVM_C, SVM_GAMMA)
    s_scored = svm.score(test).select(
        F.lit("svm").alias("model"), "review_id", "label",
        F.when(F.col("y_probability") > 0.5, 1).otherwise(0).alias("y_predicted"),
        "y_probability")
    return f_scored.unionByName(s_scored)


def hotel_rating_impact_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched pages → review table → features and labels → taste SVM → rating impact."""
    pages = read_table(spark, base_dir, "hotel_pages")
    out = new_output_path(spark, "impact_run")
    write_parquet(ingest_reviews(parsed_pages(pages)), out + "/reviews")
    reviews = spark.read.parquet(out + "/reviews")
    data = model_data(spark, reviews, word_tables(spark, base_dir))
    scored, svm = detect_taste(data)
    svm.save(out + "/model", spark)
    write_parquet(scored, out + "/scored")
    stored = spark.read.parquet(out + "/scored")
    return impact_plan.rating_impact(spark, stored, reviews)
