"""Classifiers are compared on equal folds, and the best one is kept for scoring."""

from __future__ import annotations

import os
import random

import pytest
from tiertext.operators.normalize import with_terms

LABELS = ("parent", "child")


def test_estimator_selection_job(spark, small_dir):
    from tiertext.plans import posts as pp

    stops = pp.load_stop_words(spark, small_dir)
    few = {k: v for k, v in pp.default_candidates(stops).items() if k.startswith("nb")}
    rows = pp.estimator_selection(spark, small_dir, few).collect()
    total = pp.load_posts(spark, small_dir).where("second_level_label is not null").count()
    for name in few:
        assert sum(r.n_rows for r in rows if r.candidate == name) == total
    assert len({r.candidate for r in rows if r.chosen}) == 1
