"""Forest sizes scored from blocks of trees, and keeping the top-ranked features."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastelens.operators import models


@pytest.fixture(scope="module")
def frames(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        x = [rng.random() for _ in range(4)]
        label = 1.0 if x[0] + 0.3 * rng.random() > 0.65 else 0.0
        rows.append((i, label, Vectors.dense(x)))
    schema = T.StructType([T.StructField("review_id", T.LongType()),
                           T.StructField("label", T.DoubleType()),
                           T.StructField("features", VectorUDT())])
    df = spark.createDataFrame(rows, schema)
    return df.where(F.col("review_id") % 4 != 0).cache(), df.where(F.col("review_id") % 4 == 0)


def _mse(pairs):
    return sum((p - y) ** 2 for p, y in pairs) / len(pairs)


def test_block_sizes_match_forests_averaged_by_hand(frames):
    train, test = frames
    got = models.forest_regressor_mse_by_size(train, test, [10, 20], block=10, seed=3,
                                              max_depth=4)
    preds = []
    for seed in (3, 4):
        fit = models.fit_forest_regressor(train, trees=10, seed=seed, max_depth=4)
        preds.append({r["review_id"]: (r["prediction"], r["label"])
                      for r in fit.transform(test).collect()})
    one = [preds[0][i] for i in preds[0]]
    two = [((preds[0][i][0] + preds[1][i][0]) / 2, preds[0][i][1]) for i in preds[0]]
    assert got[10] == pytest.approx(_mse(one), rel=1e-12)
    assert got[20] == pytest.approx(_mse(two), rel=1e-12)


def test_block_sizes_must_be_multiples(frames):
    train, test = frames
    with pytest.raises(ValueError):
        models.forest_regressor_mse_by_size(train, test, [15], block=10)


def test_keep_features_takes_entries_in_index_order(spark):
    df = spark.createDataFrame([(1.0, Vectors.dense([10.0, 11.0, 12.0, 13.0])),
                                (0.0, Vectors.sparse(4, [3], [7.0]))],
                               T.StructType([T.StructField("label", T.DoubleType()),
                                             T.StructField("features", VectorUDT())]))
    kept = models.keep_features(df, [3, 1]).collect()
    assert [list(r["features"].toArray()) for r in kept] == [[11.0, 13.0], [0.0, 7.0]]
