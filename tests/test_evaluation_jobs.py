"""Reports on the two-level model against recomputation row by row."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from tiertext.plans import evaluation as ev
from tiertext.plans import posts as pp


def test_pushes_and_priors_add_up_to_the_score_differences(spark, mid_dir):
    fitted = pp.hierarchical_classifier(spark, mid_dir)
    root = fitted.model.scope("root")
    rows = fitted.predict(fitted.with_terms(pp.load_posts(spark, mid_dir).where("second_level_label is not null")))
    column = {t: i for i, t in enumerate(root.terms)}
    label = {c: i for i, c in enumerate(root.labels)}
    pushes, counts, gaps = defaultdict(float), Counter(), defaultdict(float)
    for r in rows.collect():
        one, other = r[pp.PARENT], r.predicted_parent
        if one == other:
            continue
        tf = Counter(t for t in r["__terms"] if t in column)
        raw = root.log_prior + sum((n * root.idf[column[t]] * root.log_likelihood[:, column[t]] for t, n in tf.items()), np.zeros(len(label)))
        gaps[one, other] += raw[label[other]] - raw[label[one]] - root.log_prior[label[other]] + root.log_prior[label[one]]
        for t, n in tf.items():
            theta = root.log_likelihood[:, column[t]]
            pushes[one, other, t] += n * root.idf[column[t]] * (theta[label[other]] - theta[label[one]])
            counts[one, other, t] += 1
    got = ev.misrouting_terms(spark, mid_dir).collect()
    assert got and {(r.parent, r.predicted_parent, r.term): (r.n_rows, pytest.approx(r.push, abs=1e-9)) for r in got} == \
        {k: (counts[k], v) for k, v in pushes.items()} and len(got) == len(pushes)
    sums = defaultdict(float)
    for r in got:
        sums[r.parent, r.predicted_parent] += r.push
    assert all(sums[k] == pytest.approx(v, abs=1e-6) for k, v in gaps.items())


def test_monthly_report_knows_only_earlier_posts(spark, small_dir):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    posts = pp.load_posts(spark, small_dir).where("second_level_label is not null")
    old = posts.where("unix_seconds(ingested_at) < %d" % start.timestamp())
    new = posts.where("unix_seconds(ingested_at) >= %d" % start.timestamp())
    leaves = {tuple(r) for r in old.select(pp.PARENT, pp.CHILD_LABEL).collect()}
    months = defaultdict(list)
    for r in pp.two_level_settings(spark, small_dir).fit(old).transform(new).selectExpr(
            "*", "unix_seconds(ingested_at) as at").collect():
        month = dt.datetime.fromtimestamp(r["at"], dt.timezone.utc).date().replace(day=1)
        right = r.predicted_parent == r[pp.PARENT]
        months[month].append(((r[pp.PARENT], r[pp.CHILD_LABEL]) not in leaves, right, right and r.predicted_child == r[pp.CHILD_LABEL]))
    want = {m: (len(x), *[sum(c) for c in zip(*x, strict=True)]) for m, x in months.items()}
    got = {r.month: (r.n_rows, r.n_new_leaf, round(r.parent_accuracy * r.n_rows, 6), round(r.child_accuracy * r.n_rows, 6))
           for r in ev.monthly_quality_report(spark, small_dir).collect()}
    assert got == want and want


def test_terms_of_a_very_long_misrouted_post_are_counted_in_one_pass(spark):
    terms = [f"t{i % 15_000}" for i in range(20_000)]
    scored = spark.createDataFrame([("a", "b", terms), ("a", "b", ["t1", "t1"]), ("a", "a", terms), ("a", "b", [])],
                                   "first_level_label string, predicted_parent string, __terms array<string>")
    start = time.monotonic()
    rows = {r.term: (r.parent, r.predicted_parent, r.n_rows, r.occurrences) for r in ev.misrouted_terms(scored).collect()}
    assert time.monotonic() - start < 20  # not the square of its length
    assert len(rows) == 15_000 and rows["t1"] == ("a", "b", 2, 4) and rows["t14999"] == ("a", "b", 1, 1)
