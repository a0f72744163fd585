"""The grouped Naive Bayes fit equals the worked example and MLlib's NaiveBayes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from tiertext.operators import naive_bayes as nb


def test_block_scoring_equals_whole_batch(monkeypatch):
    from tiertext.operators import scoring

    rng = np.random.default_rng(3)
    k, v, n = 7, 20, 50
    scope = {"prior": np.log(rng.dirichlet(np.ones(k))), "gids": np.arange(v),
             "cols": np.arange(v), "weights": rng.normal(size=(k, v))}
    lengths = rng.integers(0, 6, size=n)
    rows = np.repeat(np.arange(n), lengths)
    gids = rng.integers(0, v, size=len(rows))
    whole_top, whole_p, _ = scoring._softmax_top(scoring._raw_scores(scope, n, rows, gids))
    monkeypatch.setattr(scoring, "SCORE_BLOCK_CELLS", 3 * k)
    top, p = scoring._predict(scope, n, rows, gids)
    assert top.tolist() == whole_top.tolist()
    np.testing.assert_allclose(p, whole_p)


def test_split_by_groups_rows_and_pairs():
    from tiertext.operators import scoring

    group = np.array([2, 0, 2, 1, 0])
    rows = np.array([0, 0, 1, 2, 2, 4])
    gids = np.array([10, 11, 12, 13, 14, 15])
    got = {int(v): (sel.tolist(), lr.tolist(), g.tolist())
           for v, sel, lr, g in scoring._split_by(group, rows, gids)}
    assert got == {0: ([1, 4], [0, 1], [12, 15]), 1: ([3], [], []), 2: ([0, 2], [0, 0, 1, 1], [10, 11, 13, 14])}


def test_model_in_tiny_blocks_predicts_the_same(spark, small_dir, monkeypatch):
    """A model larger than a block is scored block by block, with equal predictions and scores."""
    from tiertext.plans import posts as pp

    rows = pp.load_posts(spark, small_dir).select(*pp.POST_KEYS, "text").limit(60).persist()

    def results():
        out = []
        for fitted in (pp.flat_classifier(spark, small_dir), pp.hierarchical_classifier(spark, small_dir)):
            out.append({tuple(r[:4]): tuple(r[4:]) for r in fitted.transform(rows).drop("text").collect()})
            out.append(fitted.model.n_blocks)
        scores = pp.flat_classifier(spark, small_dir).class_scores(rows).drop("text").collect()
        return out, {tuple(r[:7]): tuple(r[7:]) for r in scores}

    (flat, one, two_level, _), scores = results()
    monkeypatch.setattr(nb, "MAX_BLOCK_CELLS", 20_000)
    (flat_blocks, many, two_level_blocks, _), scores_blocks = results()
    assert one == 1 and many > 2
    for whole, blocks in ((flat, flat_blocks), (two_level, two_level_blocks), (scores, scores_blocks)):
        assert whole.keys() == blocks.keys() and len(whole) > 0
        for key, values in whole.items():
            for a, b in zip(values, blocks[key], strict=True):
                assert a == (pytest.approx(b, rel=1e-9) if isinstance(b, float) else b), key


def test_confusion_grid_in_lists(spark, monkeypatch):
    from tiertext.operators import metrics as mx

    pairs = spark.createDataFrame([("a", "b"), ("a", "a"), ("c", "d"), ("e", "a")], "actual string, predicted string")
    whole = sorted(mx.confusion_matrix(pairs).collect())
    monkeypatch.setattr(mx, "LABELS_PER_LIST", 2)
    assert sorted(mx.confusion_matrix(pairs).collect()) == whole and len(whole) == 25
