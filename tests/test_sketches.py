"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tiertext.plans import posts, sketches


def test_distinct_messages_within_two_percent(spark, mid_dir):
    exact = Counter()
    ids = {}
    for r in posts.load_posts(spark, mid_dir).select(
            "first_level_label", "second_level_label", "message_id").collect():
        key = (r[0], r[1])
        exact[key] += 1
        ids.setdefault(key, set()).add(r[2])
    for r in sketches.approx_distinct_messages_per_leaf(spark, mid_dir).collect():
        key = (r["first_level_label"], r["second_level_label"])
        assert r["n_rows"] == exact[key]
        true = len(ids[key])
        assert abs(r["est_messages"] - true) <= 0.02 * true


def test_distinct_terms_within_five_percent(spark, mid_dir):
    terms = {}
    rows = {}
    for r in posts.normalized_terms(spark, mid_dir).collect():
        key = (r["first_level_label"], r["second_level_label"])
        terms.setdefault(key, set()).update(r["terms"])
        rows[key] = rows.get(key, 0) + 1
    for r in sketches.approx_distinct_terms_per_leaf(spark, mid_dir).collect():
        key = (r["first_level_label"], r["second_level_label"])
        true = len(terms[key])
        assert r["n_rows"] == rows[key]
        assert abs(r["est_distinct_terms"] - true) <= 0.05 * true


def test_length_quantiles_within_one_percent_of_rank(spark, mid_dir):
    lengths = {}
    for r in posts.normalized_terms(spark, mid_dir).collect():
        lengths.setdefault(r["first_level_label"], []).append(len(r["terms"]))
    for r in sketches.approx_post_length_quantiles(spark, mid_dir).collect():
        values = np.sort(lengths[r["parent"]])
        n = len(values)
        assert r["n_rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in values
            ranks = np.nonzero(values == got)[0]
            target = q * n
            assert min(abs(ranks + 1 - target).min(), abs(ranks - target).min()) <= 0.01 * n + 1


def test_vocabulary_counts(spark, mid_dir):
    exact = Counter()
    for r in posts.normalized_terms(spark, mid_dir).collect():
        exact.update(r["terms"])
    got = {r["term"]: r["est_count"] for r in sketches.approx_vocabulary_topk(spark, mid_dir).collect()}
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    c_k = ranked[min(999, len(ranked) - 1)][1]
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.01 * exact[term]
        assert exact[term] >= 0.98 * c_k
    for term, count in ranked:
        if count >= 1.02 * c_k:
            assert term in got
