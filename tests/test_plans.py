"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tiertext.operators.classifiers import labelled
from tiertext.operators import features as fx
from tiertext.operators import normalize as nz
from tiertext.plans import posts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _python_evals(plan: str) -> int:
    return len(re.findall(r"ArrowEvalPython", plan))


def test_term_statistics_stem_each_post_once(spark, mid_dir):
    docs = nz.with_term_bag(labelled(posts.load_posts(spark, mid_dir), posts.PARENT,
                                     posts.CHILD_LABEL), ["the"])
    stats = fx.leaf_term_stats(docs, posts.PARENT, posts.CHILD_LABEL, "bag")
    assert _python_evals(_plan(stats)) == 1


def test_classification_is_one_python_pass_and_reads_needed_columns(spark, mid_dir):
    plan = _plan(posts.hierarchical_classify(spark, mid_dir))
    assert _python_evals(plan) == 1
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "posted_at" not in scan


def test_vocabulary_ranking_is_salted(spark, mid_dir):
    plan = _plan(posts.vocabulary_topk(spark, mid_dir))
    assert "__bucket" in plan and "WindowGroupLimit" in plan
