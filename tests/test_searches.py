"""Shared tree growth, many kernel machines at a time, and searches over both."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastelens.operators import tree_growth
from tastelens.operators.tree_growth import ForestSettings
from tastelens.plans import searches


@pytest.fixture(scope="module")
def rows(spark):
    """Label 1 where the first of four features is large, some features sparse."""
    rng = np.random.default_rng(1)
    x = rng.random((300, 4)) * (rng.random((300, 4)) < [1, 0.5, 0.5, 0.1])
    data = []
    for i, v in enumerate(x.tolist()):
        vector = Vectors.dense(v) if i % 2 else Vectors.sparse(4, [(j, a) for j, a in enumerate(v) if a])
        data.append((i, int(v[0] > 0.6), i % 5, vector))
    return spark.createDataFrame(data, ["review_id", "label", "fold", "features"]).cache()


def dense(rows):
    return np.array([r["features"].toArray() for r in rows.collect()])


def test_trees_keep_their_limits_and_find_the_planted_split(rows):
    sample = tree_growth.binned_sample(rows)
    rng = np.random.default_rng(2)
    everything = np.ones((1, 300))
    for settings in (ForestSettings(1, bootstrap=False, subset="all"),
                     ForestSettings(1, bootstrap=False, subset="all", min_leaf=20),
                     ForestSettings(1, bootstrap=False, subset="all", min_split=150, impurity="entropy"),
                     ForestSettings(1, bootstrap=False, subset="all", max_depth=1)):
        predicted, nodes = tree_growth.grow(sample, everything, settings, rng)
        root = nodes[nodes["node"] == 0].iloc[0]
        assert root["feature"] == 0 and 0.5 < root["bound"] < 0.7
        assert np.abs(predicted[0] - sample.labels).mean() < 0.1
        # Rows that reach each node, by going down the table.
        x, reached = dense(rows), {0: np.arange(300)}
        for node in nodes.itertuples():
            at = reached[node.node]
            assert node.value == pytest.approx(sample.labels[at].mean())
            if node.feature >= 0:
                right = x[at, node.feature] > node.bound
                reached[node.left], reached[node.right] = at[~right], at[right]
                assert min(right.sum(), (~right).sum()) >= settings.min_leaf
                assert len(at) >= settings.min_split
        assert settings.max_depth > 1 or len(nodes) == 3


def test_stored_forest_predicts_as_it_did_when_grown(spark, rows):
    sample = tree_growth.binned_sample(rows)
    settings = ForestSettings(1, bootstrap=False, subset="all", min_leaf=5)
    predicted, _ = tree_growth.grow(sample, np.ones((1, 300)), settings, np.random.default_rng(0))
    nodes = tree_growth.fit_forest(sample, settings, spark, 0)
    scored = tree_growth.score_forest(rows, nodes).orderBy("review_id").toPandas()
    assert np.allclose(scored["prediction"], predicted[0])
    forest = tree_growth.fit_forest(sample, ForestSettings(120), spark, 0)
    scored = tree_growth.score_forest(rows, forest).toPandas()
    assert ((scored["prediction"] > 0.5) == (scored["label"] == 1)).mean() > 0.98


def test_full_trees_are_spread_over_tasks_and_grown_like_sampled_ones(spark, rows):
    sample = tree_growth.binned_sample(rows)
    nodes = tree_growth.fit_forest(sample, ForestSettings(40, 8, subset="all"), spark, 0)
    assert {r["block"] for r in nodes.select("block").distinct().collect()} == {0, 10, 20, 30}
    scored = tree_growth.score_forest(rows, nodes).toPandas()
    assert ((scored["prediction"] - scored["label"]) ** 2).mean() < 0.02


def test_a_sample_too_large_for_one_task_is_refused(rows, monkeypatch):
    monkeypatch.setattr(tree_growth, "MOST_BYTES", 1000)
    with pytest.raises(ValueError, match="too many"):
        tree_growth.binned_sample(rows)


def test_search_ranks_all_candidates_and_saves_the_best(spark, rows, monkeypatch):
    refitted = []
    monkeypatch.setattr(searches, "refit", lambda space, candidate, plain=searches.refit:
                        refitted.append((space.name, candidate, plain(space, candidate))))
    found = searches.search(spark, [
        searches.SearchSpace("machine", "svm", rows, {"c": [0.001, 100], "gamma": [1, 0.01]}, 3),
        searches.SearchSpace("trees", "regressor", rows, {"trees": [5, 10], "min_leaf": [1, 150]}, 4,
                             {"bootstrap": False, "subset": "all"})]).toPandas()
    assert found.groupby("space")["rank"].apply(sorted).tolist() == [[1, 2, 3, 4]] * 2
    best = found[found["rank"] == 1].set_index("space")
    assert best["candidate"].tolist() == ["c=100,gamma=1", "trees=5,min_leaf=1"]
    assert (best["mean_score"] > 0.8).all()
    # Leaves as large as half of all rows leave nothing to split: no better than the mean.
    assert found[found["candidate"].str.endswith("=150")]["mean_score"].max() < 0.05
    assert [name for name, _, _ in refitted] == ["machine", "trees"] and refitted[1][2].count() > 2


def test_forest_candidates_are_scored_on_unseen_rows(rows):
    noise = rows.withColumn("label", (F.xxhash64("review_id") % 2 == 0).cast("int"))
    scores = searches.score_forests(noise, [ForestSettings(30), ForestSettings(30, max_depth=1)])
    assert all(0.35 < s < 0.65 for s in scores)
    assert searches.score_forests(rows, [ForestSettings(30)])[0] > 0.9
