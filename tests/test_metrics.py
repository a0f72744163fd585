"""Metrics agree with MLlib's evaluator and with their definitions."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tiertext.operators import metrics as mx

PAIRS = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]


def test_worked_example(spark):
    df = spark.createDataFrame(PAIRS, "actual double, predicted double")
    s = mx.summary(df).first()
    assert s["accuracy"] == pytest.approx(0.5)
    assert s["weighted_precision"] == pytest.approx(0.416667, abs=1e-6)
    assert s["weighted_f1"] == pytest.approx(0.452381, abs=1e-6)
    for metric, key in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                        ("f1", "weighted_f1"), ("weightedRecall", "weighted_recall")]:
        ev = MulticlassClassificationEvaluator(labelCol="actual", predictionCol="predicted",
                                               metricName=metric)
        assert s[key] == pytest.approx(ev.evaluate(df), abs=1e-12), metric


def test_confusion_matrix_is_square_with_zero_cells(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("c", "a")], "actual string, predicted string")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in mx.confusion_matrix(df).collect()}
    assert len(cells) == 9 and sum(cells.values()) == 3
    assert cells[("a", "a")] == 1 and cells[("b", "b")] == 0 and cells[("c", "a")] == 1


def test_accuracy_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "actual string, predicted string")
    row = mx.accuracy(df).first()
    assert row["n_pairs"] == 0 and row["accuracy"] is None
