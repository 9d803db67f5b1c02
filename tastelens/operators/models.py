"""Model features, univariate ranking, forests and the kernel SVM.

Feature vectors are assembled by JVM transformers: the TF-IDF part comes from a
``CountVectorizerModel`` over the fixed vocabulary, scaled by the idf weights and
L2-normalised, which reproduces the TF-IDF table exactly. Only model-sized values
reach the driver: the vocabulary and the idf weights.

The kernel SVM is in :mod:`tastelens.operators.kernel_svm`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, Normalizer,
                                VectorAssembler, VectorSlicer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tree_growth
from .ordering import number_rows
from .text import extract_terms

DENSE_FEATURES = ["nb_chars", "nb_words", "neg", "neu", "pos", "compound"]
EMBED_FEATURES = [f"embedding_{i}" for i in range(5)]
SEED = 77


@dataclass
class FeatureSpace:
    """The ordered model features: lengths, sentiment, embedding, then every term."""
    vocabulary: list[str]
    idf: list[float]

    @property
    def names(self) -> list[str]:
        return DENSE_FEATURES + EMBED_FEATURES + ["word_" + t for t in self.vocabulary]

    def pipeline(self) -> PipelineModel:
        """Fitted transformers from a features row (see :func:`feature_inputs`) to a vector."""
        stages = [
            CountVectorizerModel.from_vocabulary(self.vocabulary or ["\u0000"],
                                                 inputCol="_terms", outputCol="_tf"),
            ElementwiseProduct(scalingVec=Vectors.dense(self.idf or [0.0]),
                               inputCol="_tf", outputCol="_tfidf_raw"),
            Normalizer(p=2.0, inputCol="_tfidf_raw", outputCol="_tfidf"),
            VectorAssembler(inputCols=DENSE_FEATURES + ["_embedding", "_tfidf"],
                            outputCol="features"),
        ]
        return PipelineModel(stages)

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the ``features`` vector to rows of the features table."""
        prepared = features.withColumns({
            "_terms": extract_terms(F.col("review_clean")),
            "_embedding": array_to_vector(F.col("embedding")),
        })
        out = self.pipeline().transform(prepared)
        return out.drop("_terms", "_embedding", "_tf", "_tfidf_raw", "_tfidf")


def feature_space(vocabulary: DataFrame) -> FeatureSpace:
    """Collect the (model-sized) vocabulary in ascending binary term order."""
    rows = vocabulary.select("term", "idf").orderBy("term").collect()
    return FeatureSpace([r["term"] for r in rows], [float(r["idf"]) for r in rows])


def feature_catalog(vocabulary: DataFrame) -> DataFrame:
    """(feature_index, feature, source) of every model feature.

    Terms are numbered in binary order by partition counts, so the vocabulary may have any size.
    """
    sources = ["length"] * 2 + ["sentiment"] * 4 + ["embedding"] * 5
    fixed = vocabulary.sparkSession.createDataFrame(
        list(zip(range(len(sources)), DENSE_FEATURES + EMBED_FEATURES, sources)),
        "feature_index int, feature string, source string")
    terms = number_rows(vocabulary.select("term").orderBy("term"), "place")
    return fixed.unionByName(terms.select(
        (F.col("place") + len(sources)).cast("int").alias("feature_index"),
        F.concat(F.lit("word_"), "term").alias("feature"), F.lit("tfidf").alias("source")))


def univariate_f_scores(rows: DataFrame, tfidf: DataFrame, catalog: DataFrame,
                        label: str = "label", id_col: str = "review_id") -> DataFrame:
    """F = r²/(1 - r²)·(n - 2) of every non-embedding feature against the label.

    Dense features use column aggregates; each term uses sums over the rows where it
    is non-zero (absent terms are 0), so the work follows the sparse entries.
    """
    y = F.col(label).cast("double")
    n_y = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"),
                   F.sum(y * y).alias("syy"))
    dense = rows.select(y.alias("y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("feature_index"), F.col(c).cast("double").alias("x"))
        for i, c in enumerate(DENSE_FEATURES)])).alias("f")).select("y", "f.*")
    dense_sums = dense.groupBy("feature_index").agg(
        F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"))
    vocab = catalog.where("source = 'tfidf'").select(
        F.expr("substr(feature, 6)").alias("term"), "feature_index")
    sparse = (tfidf.join(rows.select(id_col, y.alias("y")), id_col)
              .groupBy("term").agg(F.sum("tfidf").alias("sx"),
                                   F.sum(F.col("tfidf") * F.col("tfidf")).alias("sxx"),
                                   F.sum(F.col("tfidf") * F.col("y")).alias("sxy")))
    term_sums = vocab.join(sparse, "term", "left").select(
        "feature_index", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("sx", "sxx", "sxy")])
    sums = dense_sums.unionByName(term_sums)
    n, sy, syy = (n_y.select(c).scalar() for c in ("n", "sy", "syy"))
    cov = n * F.col("sxy") - F.col("sx") * sy
    var_x = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_y = n * syy - sy * sy
    r2 = F.when((var_x > 1e-12 * n * n) & (var_y > 0), cov * cov / (var_x * var_y))
    f = F.when(r2 < 1, r2 / (1 - r2) * (n - 2))
    return sums.select("feature_index", f.alias("f_score")).join(
        catalog.select("feature_index", "feature"), "feature_index")


def rank_features(scores: DataFrame) -> DataFrame:
    """Rank by F descending (constant features last), ties by feature index."""
    ordered = scores.orderBy(F.col("f_score").desc_nulls_last(), "feature_index")
    return number_rows(ordered, "rank").withColumn("rank", (F.col("rank") + 1).cast("int"))


# --- forests -----------------------------------------------------------------

def fit_forest_classifier(train: DataFrame, trees: int = 90, seed: int = SEED,
                          max_depth: int = 12, min_leaf: int = 1, impurity: str = "gini",
                          subset: str = "sqrt", bootstrap: bool = True):
    rf = RandomForestClassifier(numTrees=trees, seed=seed, maxDepth=max_depth,
                                minInstancesPerNode=min_leaf, impurity=impurity,
                                featureSubsetStrategy=subset, bootstrap=bootstrap,
                                labelCol="label", featuresCol="features")
    return rf.fit(train)


@dataclass
class ForestRegressor:
    """A fitted forest as the stored table of its nodes."""
    nodes: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean of all trees."""
        return tree_growth.score_forest(df, self.nodes)


def _training_sample(train: DataFrame) -> tree_growth.BinnedSample:
    return tree_growth.binned_sample(train.withColumn("fold", F.lit(0)))


def _grow_regressor(sample: tree_growth.BinnedSample, spark, trees: int, seed: int, max_depth: int,
                    subset: str) -> ForestRegressor:
    settings = tree_growth.ForestSettings(trees, max_depth, subset=subset)
    return ForestRegressor(tree_growth.fit_forest(sample, settings, spark, seed))


def fit_forest_regressor(train: DataFrame, trees: int = 250, seed: int = SEED,
                         max_depth: int = 8, subset: str = "all") -> ForestRegressor:
    """A forest on a bounded training sample of ``label`` and ``features``."""
    return _grow_regressor(_training_sample(train), train.sparkSession, trees, seed, max_depth, subset)


def forest_regressor_mse_by_size(train: DataFrame, test: DataFrame, sizes: list[int],
                                 block: int = 50, seed: int = SEED, max_depth: int = 8,
                                 subset: str = "all") -> dict[int, float]:
    """Test mean squared error of a forest regressor of each size in ``sizes``.

    A forest predicts the mean of its trees, and its trees are independent bootstrap
    fits. So a forest of ``j·block`` trees is ``j`` forests of ``block`` trees, each
    with its own seed, whose predictions are averaged: every size comes from the
    trees of the largest one, instead of fitting each size from scratch.
    """
    if any(s <= 0 or s % block for s in sizes):
        raise ValueError(f"sizes must be positive multiples of {block}: {sizes}")
    sample = _training_sample(train)
    scored = test.select(F.col("label").cast("double").alias("label"), "features")
    for b in range(max(sizes) // block):
        model = _grow_regressor(sample, train.sparkSession, block, seed + b, max_depth, subset)
        scored = model.transform(scored).withColumnRenamed("prediction", f"_p{b}")
    aggs = []
    for size in sizes:
        j = size // block
        mean_pred = sum((F.col(f"_p{b}") for b in range(j)), F.lit(0.0)) / j
        aggs.append(F.avg((mean_pred - F.col("label")) ** 2).alias(f"mse_{size}"))
    row = scored.agg(*aggs).first()
    return {size: float(row[f"mse_{size}"]) for size in sizes}


def keep_features(df: DataFrame, indices: list[int]) -> DataFrame:
    """Replace the ``features`` vector by its entries at ``indices`` (in index order)."""
    slicer = VectorSlicer(inputCol="features", outputCol="_kept", indices=sorted(indices))
    return slicer.transform(df).drop("features").withColumnRenamed("_kept", "features")


def class_one_probability(scored: DataFrame) -> DataFrame:
    """``y_probability`` (class 1) and ``y_predicted`` = 1 exactly when it exceeds 0.5."""
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumns({"y_probability": prob,
                               "y_predicted": F.when(prob > 0.5, 1).otherwise(0)})


def importances(model, space: FeatureSpace, spark) -> DataFrame:
    """Normalised impurity importance of every feature, with its name."""
    imp = model.featureImportances.toArray()
    rows = [(i, space.names[i], float(imp[i]) if i < len(imp) else 0.0)
            for i in range(len(space.names))]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double")
