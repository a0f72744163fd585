"""Saved models reload identically; article documents and stores round-trip."""

from __future__ import annotations

import os

import pytest

from tiertext.operators import store
from tiertext.operators.classifiers import HierarchicalClassifier

# Made-up posts for the test.
POSTS = [
    ("m1", "radio", "antennas", "dipole antenna tuning coax"),
    ("m2", "radio", "antennas", "yagi antenna gain coax"),
    ("m3", "radio", "shortwave", "shortwave receiver night band"),
    ("m4", "garden", "roses", "roses pruning bloom"),
    ("m5", "garden", "compost", "compost worms bin"),
    ("m6", "garden", "roses", None),
]


def _posts(spark):
    return spark.createDataFrame(POSTS, "message_id string, first_level_label string, "
                                        "second_level_label string, text string")


def test_model_roundtrip_scores_identically(spark, scratch_dir):
    fitted = HierarchicalClassifier(["the"], 10, 5).fit(_posts(spark))
    path = os.path.join(scratch_dir, "model")
    store.save(spark, fitted, path)
    loaded = store.load(spark, path)
    cols = ["message_id", "predicted_parent", "parent_probability", "predicted_child",
            "child_probability"]
    a = sorted(fitted.transform(_posts(spark)).select(*cols).collect())
    b = sorted(loaded.transform(_posts(spark)).select(*cols).collect())
    assert a == b
    for r in a:
        assert r["predicted_child"] in {p[2] for p in POSTS if p[1] == r["predicted_parent"]}


def test_save_refuses_an_existing_path(spark, scratch_dir):
    fitted = HierarchicalClassifier(["the"], 10, 5).fit(_posts(spark))
    path = os.path.join(scratch_dir, "model")
    store.save(spark, fitted, path)
    before = sorted(os.listdir(path))
    with pytest.raises(FileExistsError):
        store.save(spark, fitted, path)
    assert sorted(os.listdir(path)) == before


def test_pipeline_stages(spark, scratch_dir):
    from pyspark.ml import Pipeline

    from tiertext.operators.ml import HierarchicalNaiveBayes, TextClassifierModel

    est = HierarchicalNaiveBayes(stopWords=["the"], vocabSize=10, childVocabSize=5,
                                 childOverrides='{"garden": [2.0, 3]}')
    assert est.copy().getOrDefault("childVocabSize") == 5
    model = Pipeline(stages=[est]).fit(_posts(spark))
    cols = ["message_id", "predicted_parent", "predicted_child"]
    direct = HierarchicalClassifier(["the"], 10, 5, overrides={"garden": (2.0, 3)}).fit(_posts(spark))
    assert sorted(model.transform(_posts(spark)).select(*cols).collect()) == \
        sorted(direct.transform(_posts(spark)).select(*cols).collect())
    path = os.path.join(scratch_dir, "stage")
    model.stages[0].save(path)
    again = TextClassifierModel.load(path)
    assert sorted(again.transform(_posts(spark)).select(*cols).collect()) == \
        sorted(direct.transform(_posts(spark)).select(*cols).collect())


def test_flat_stage_matches_the_flat_classifier(spark):
    from pyspark.ml import Pipeline

    from tiertext.operators.classifiers import FlatClassifier
    from tiertext.operators.ml import FlatNaiveBayes

    cols = ["message_id", "predicted_parent", "predicted_child", "predicted_index"]
    staged = Pipeline(stages=[FlatNaiveBayes(stopWords=["the"], vocabSize=10)]).fit(_posts(spark))
    direct = FlatClassifier(["the"], 10).fit(_posts(spark))
    assert sorted(staged.transform(_posts(spark)).select(*cols).collect()) == \
        sorted(direct.transform(_posts(spark)).select(*cols).collect())
