"""Evaluation of fitted models and the reports drawn from their predictions, on made-up rows."""

from __future__ import annotations

import datetime
import math

import pytest
from tastelens.plans import evaluation


def test_evaluation_of_known_predictions(spark, monkeypatch):
    # (label, predicted, probability) of the test rows; training rows are all right.
    test = {"forest": [(1, 1, 0.9), (0, 0, 0.1), (1, 0, 0.3), (0, 0, 0.2)],
            "svm": [(1, 1, 0.8), (0, 0, 0.1), (1, 1, 0.7), (0, 1, 0.75)]}
    rows = [(m, "test", i, *r) for m, found in test.items() for i, r in enumerate(found)]
    rows += [(m, "train", i, 0, 0, 0.2) for m in test for i in range(3)]
    monkeypatch.setattr(evaluation, "model_predictions", lambda *_: spark.createDataFrame(
        rows, "model string, split string, review_id long, label int, y_predicted int, "
              "y_probability double"))
    found = {(r["model"], r["split"]): r for r in evaluation.taste_model_evaluation(spark, "").collect()}
    assert len(found) == 4
    forest, svm = found["forest", "test"], found["svm", "test"]
    assert (forest.tn, forest.fp, forest.fn, forest.tp) == (2, 0, 1, 1)
    assert (svm.tn, svm.fp, svm.fn, svm.tp) == (1, 1, 0, 2)
    assert forest.roc_auc == 1.0 and svm.roc_auc == pytest.approx(0.75)
    assert forest.average_precision == 1.0 and svm.average_precision == pytest.approx(5 / 6)
    assert svm.f1 == pytest.approx(0.8) and svm.gain_pct == 0.0 and forest.gain_pct is None
    train = found["svm", "train"]
    assert train.roc_auc is None and train.recall == 0.0 and train.accuracy == 1.0
