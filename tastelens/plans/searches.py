"""Cross-validated searches for the settings of the models.

A search space names a kind of model, its training rows and lists of values; every combination is
a candidate. All candidates of a space share the work: support vector machines share the kernel
features of each gamma and are fitted for all penalties and folds in the same passes over the
rows, and the trees of all forests are spread over the cluster in one job.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import kernel_svm, sampling, tree_growth
from ..session import new_output_path
from ..sources.tables import write_parquet
from .models import (BAD_LABEL, SVM_C, SVM_GAMMA, high_variance_sample, model_data_of, split_vectors,
                     taste_sample)


@dataclass
class SearchSpace:
    """Settings to compare on ``rows`` of ``review_id``, ``label`` and ``features``.

    ``model`` is 'svm' (values ``c``, ``gamma`` and optionally ``kernel``), 'forest' or
    'regressor' (values of :class:`~tastelens.operators.tree_growth.ForestSettings`). ``fixed``
    holds settings that all candidates share. Regressors are scored by R squared, others by
    accuracy; both are means over the folds.
    """
    name: str
    model: str
    rows: DataFrame
    values: dict[str, list]
    folds: int = 5
    fixed: dict | None = None

    def candidates(self) -> list[dict]:
        return [dict(zip(self.values, c)) for c in itertools.product(*self.values.values())]


def score_forests(rows: DataFrame, settings: list[tree_growth.ForestSettings],
                  regression: bool = False) -> list[float]:
    """Mean score of each setting over the folds of ``rows``."""
    sample = tree_growth.binned_sample(rows)
    found = tree_growth.held_out_predictions(sample, settings, rows.sparkSession, sampling.SEED)
    label, prediction = F.col("label"), F.col("prediction")
    if regression:
        score = 1 - F.try_divide(F.sum((prediction - label) ** 2), F.var_pop(label) * F.count(label))
    else:
        score = F.avg(((prediction > 0.5) == (label > 0.5)).cast("double"))
    per_fold = found.groupBy("candidate", "fold").agg(score.alias("score"))
    means = {r["candidate"]: r["score"] for r in
             per_fold.groupBy("candidate").agg(F.avg("score").alias("score")).collect()}
    return [means[i] for i in range(len(settings))]


def score_candidates(space: SearchSpace, candidates: list[dict]) -> list[float]:
    """Mean score of each candidate over label-stratified folds of the space's rows."""
    rows = sampling.stratified_folds(space.rows, space.folds).cache()
    settings = [{**(space.fixed or {}), **c} for c in candidates]
    if space.model == "svm":
        kernels = list(dict.fromkeys((s.get("kernel", "rbf"), s["gamma"]) for s in settings))
        penalties = list(dict.fromkeys(s["c"] for s in settings))
        found = {(k, g, c): score for k, g, c, score in
                 kernel_svm.cross_validate(rows, kernels, penalties)}
        scores = [found[s.get("kernel", "rbf"), s["gamma"], s["c"]] for s in settings]
    else:
        scores = score_forests(rows, [tree_growth.ForestSettings(**s) for s in settings],
                               space.model == "regressor")
    rows.unpersist()
    # Equal candidates must tie, in whatever order their scores were summed up.
    return [round(score, 12) for score in scores]


def refit(space: SearchSpace, candidate: dict):
    """Fit a candidate on all rows of its space and save it; returns the fitted model: a kernel
    machine, or the stored table of a forest's nodes."""
    settings, spark = {**(space.fixed or {}), **candidate}, space.rows.sparkSession
    path = new_output_path(spark, f"search_{space.name}")
    if space.model == "svm":
        machine = kernel_svm.fit_kernel_svm(space.rows, **settings)
        machine.save(path, spark)
        return machine
    sample = tree_growth.binned_sample(space.rows.withColumn("fold", F.lit(0)))
    write_parquet(tree_growth.fit_forest(sample, tree_growth.ForestSettings(**settings), spark,
                                         sampling.SEED), path)
    return spark.read.parquet(path)


def search(spark: SparkSession, spaces: list[SearchSpace]) -> DataFrame:
    """One row per space and candidate, ranked by score; the best of each space is refitted on
    all its rows and saved."""
    found = []
    for space in spaces:
        candidates = space.candidates()
        scores = score_candidates(space, candidates)
        order = sorted(range(len(candidates)), key=lambda i: (-scores[i], i))
        refit(space, candidates[order[0]])
        found += [(space.name, ",".join(f"{k}={v}" for k, v in candidates[i].items()), scores[i],
                   rank) for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(
        found, "space string, candidate string, mean_score double, rank int")


def model_space_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search the machine for hotels whose guests disagree, and the taste regressor."""
    data = model_data_of(spark, base_dir)
    high_variance, _ = split_vectors(data, high_variance_sample(data.labelled))
    taste, _ = split_vectors(data, taste_sample(data.labelled))
    return search(spark, [
        SearchSpace("high_variance_svm", "svm", high_variance,
                    {"c": [0.1, 1, 10, 100, 500, 1000], "gamma": [1, 0.1, 0.01, 0.001, 0.0001]}),
        SearchSpace("taste_regressor", "regressor", taste,
                    {"trees": [250, 500, 1000], "min_leaf": [1, 2, 3, 4], "min_split": [8, 10, 12]},
                    folds=4, fixed={"bootstrap": False, "subset": "all", "max_depth": 30}),
    ])


def svm_grid_search(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Mean accuracy of the taste machine for each (C, gamma); the best is refitted and saved."""
    data = model_data_of(spark, base_dir)
    train, _ = split_vectors(data, taste_sample(data.labelled))
    space = SearchSpace("taste_svm", "svm", train,
                        {"c": [1000.0, SVM_C, 10000.0], "gamma": [1e-3, SVM_GAMMA]}, folds)
    candidates = space.candidates()
    scores = score_candidates(space, candidates)
    ranked = sorted(zip(candidates, scores), key=lambda r: (-r[1], r[0]["c"], -r[0]["gamma"]))
    refit(space, ranked[0][0])
    return spark.createDataFrame(
        [(c["c"], c["gamma"], score, i + 1, i == 0) for i, (c, score) in enumerate(ranked)],
        "c double, gamma double, mean_accuracy double, rank int, is_best boolean")


FOREST_SPACE = {
    "trees": [int(round(100 + i * 400 / 9)) for i in range(10)],
    "max_depth": [1, 5, 10, 20, 30],
    "min_leaf": [1, 2, 3, 4],
    "bootstrap": [True, False],
    "impurity": ["gini", "entropy"],
    "feature_subset": ["sqrt", "auto"],
}


def sample_forest_candidates(n: int = 30, seed: int = sampling.SEED) -> list[dict]:
    """``n`` distinct settings drawn from the forest search space with a fixed seed."""
    keys = list(FOREST_SPACE)
    grid = list(itertools.product(*(FOREST_SPACE[k] for k in keys)))
    picks = random.Random(seed).sample(grid, n)
    return [dict(zip(keys, p)) for p in picks]


def forest_random_search(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Mean accuracy of 30 sampled forest settings; the best is refitted and saved.

    For classifiers, 'auto' means the square root of the number of features, as 'sqrt' does.
    """
    data = model_data_of(spark, base_dir)
    train, _ = split_vectors(data, taste_sample(data.labelled))
    sampled = sample_forest_candidates()
    candidates = [{k: v for k, v in c.items() if k != "feature_subset"} for c in sampled]
    space = SearchSpace("taste_forest", "forest", train, {}, folds, {"subset": "sqrt"})
    scores = score_candidates(space, candidates)
    order = sorted(range(len(sampled)), key=lambda i: (-scores[i], i))
    refit(space, candidates[order[0]])
    ranks = {i: rank for rank, i in enumerate(order, 1)}
    return spark.createDataFrame(
        [(i, *(c[k] for k in FOREST_SPACE), scores[i], ranks[i]) for i, c in enumerate(sampled)],
        "candidate_id int, trees int, max_depth int, min_leaf int, bootstrap boolean, "
        "impurity string, feature_subset string, mean_accuracy double, rank int")


def bad_review_svm_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the machine that best tells bad reviews from good ones, over two kinds of kernel.

    The best candidate is refitted, saved and tried on the test rows; its errors there are stored.
    """
    data = model_data_of(spark, base_dir)
    train, test = split_vectors(data, taste_sample(data.labelled, BAD_LABEL))
    space = SearchSpace("bad_review_svm", "svm", train, {
        "kernel": ["rbf", "sigmoid"], "c": [100.0, 500.0, 1000.0, 2500.0, 5000.0],
        "gamma": [0.1, 0.01, 0.001, 0.0001]})
    candidates = space.candidates()
    scores = score_candidates(space, candidates)
    ranked = sorted(zip(candidates, scores),
                    key=lambda r: (-r[1], r[0]["kernel"], r[0]["c"], -r[0]["gamma"]))
    scored = refit(space, ranked[0][0]).score(test).select(
        "review_id", "hotel_name", "review_rating", F.col("label").cast("int").alias("label"),
        F.when(F.col("margin") > 0, 1).otherwise(0).alias("y_predicted"), "y_probability").cache()
    accuracy = scored.agg(F.avg((F.col("label") == F.col("y_predicted")).cast("double"))).first()[0]
    write_parquet(scored.where("label != y_predicted"), new_output_path(spark, "bad_review_errors"))
    scored.unpersist()
    return spark.createDataFrame(
        [(c["kernel"], c["c"], c["gamma"], score, i + 1, None if i else accuracy)
         for i, (c, score) in enumerate(ranked)],
        "kernel string, c double, gamma double, mean_accuracy double, rank int, test_accuracy double")
