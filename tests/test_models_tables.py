"""Vocabulary, IDF, Naive Bayes fits and predictions over the stored posts agree with a
brute-force computation from the normalised terms."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tiertext.plans import posts

P, C = "first_level_label", "second_level_label"


def _terms(spark, data_dir):
    return posts.normalized_terms(spark, data_dir).collect()


def _vocab(docs, k):
    counts = Counter()
    for terms in docs:
        counts.update(terms)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    terms = [t for t, _ in ranked]
    df = Counter()
    for d in docs:
        df.update(set(d))
    n = len(docs)
    idf = np.array([np.log((n + 1) / (df[t] + 1)) for t in terms])
    return terms, dict(ranked), idf


def _nb(docs, labels, k, lam=1.0):
    terms, _, idf = _vocab(docs, k)
    col = {t: j for j, t in enumerate(terms)}
    classes = sorted(Counter(labels).items(), key=lambda kv: (-kv[1], kv[0]))
    names = [c for c, _ in classes]
    n_c = np.array([n for _, n in classes], dtype=float)
    s = np.zeros((len(names), len(terms)))
    row = {c: i for i, c in enumerate(names)}
    for d, lb in zip(docs, labels):
        for t in d:
            if t in col:
                s[row[lb], col[t]] += idf[col[t]]
    prior = np.log((n_c + lam) / (n_c.sum() + len(names) * lam))
    theta = np.log((s + lam) / (s.sum(axis=1, keepdims=True) + len(terms) * lam))
    return names, terms, idf, prior, theta


def _scores(doc, terms, idf, prior, theta):
    col = {t: j for j, t in enumerate(terms)}
    x = np.zeros(len(terms))
    for t in doc:
        if t in col:
            x[col[t]] += idf[col[t]]
    return prior + theta @ x


@pytest.fixture(scope="module")
def rows(spark, mid_dir):
    return _terms(spark, mid_dir)


def test_vocabulary_and_idf(spark, mid_dir, rows):
    terms, counts, idf = _vocab([r["terms"] for r in rows], 1000)
    got = {r["term"]: (r["term_index"], r["term_count"])
           for r in posts.vocabulary_topk(spark, mid_dir).collect()}
    assert got == {t: (i, counts[t]) for i, t in enumerate(terms)}
    got_idf = {r["term"]: r["idf"] for r in posts.idf_weights(spark, mid_dir).collect()}
    assert got_idf == pytest.approx(dict(zip(terms, idf)), abs=1e-12)


def test_flat_fit_and_predictions(spark, mid_dir, rows):
    t_rows = [r for r in rows if r[C] is not None]
    labels = [(r[P], r[C]) for r in t_rows]
    names, terms, idf, prior, theta = _nb([r["terms"] for r in t_rows], labels, 1000)
    fit = posts.naive_bayes_fit(spark, mid_dir).collect()
    assert len(fit) == len(names) * len(terms)
    col = {t: j for j, t in enumerate(terms)}
    for r in fit:
        i = names.index((r["parent_label"], r["child_label"]))
        assert r["label_index"] == i
        assert r["log_prior"] == pytest.approx(prior[i], abs=1e-9)
        assert r["log_likelihood"] == pytest.approx(theta[i, col[r["term"]]], abs=1e-9)
    pred = posts.flat_classify(spark, mid_dir).collect()
    assert len(pred) == len(rows)
    by_key = Counter()
    for r in rows:
        raw = _scores(r["terms"], terms, idf, prior, theta)
        top = np.sort(raw)[-2:] if len(raw) > 1 else raw
        near_tie = len(raw) > 1 and abs(top[1] - top[0]) <= 1e-9 * max(1.0, abs(top[1]))
        by_key[(r["message_id"], r["ingested_at"], None if near_tie else names[int(np.argmax(raw))])] += 1
    got = Counter()
    for r in pred:
        key_any = (r["message_id"], r["ingested_at"], None)
        if by_key[key_any]:
            got[key_any] += 1
        else:
            got[(r["message_id"], r["ingested_at"], (r["predicted_parent"], r["predicted_child"]))] += 1
    assert got == by_key


def test_hierarchical_fit(spark, mid_dir, rows):
    t_rows = [r for r in rows if r[C] is not None]
    fit = posts.hierarchical_fit(spark, mid_dir).collect()
    scopes = {}
    for r in fit:
        scopes.setdefault((r["scope_kind"], r["scope_parent"]), []).append(r)
    names, terms, _, prior, theta = _nb([r["terms"] for r in t_rows], [r[P] for r in t_rows], 1000)
    col = {t: j for j, t in enumerate(terms)}
    root = scopes.pop(("root", None))
    assert len(root) == len(names) * len(terms)
    for r in root:
        i = names.index(r["label"])
        assert r["label_index"] == i
        assert r["log_likelihood"] == pytest.approx(theta[i, col[r["term"]]], abs=1e-9)
    parents = {r[P] for r in t_rows}
    assert {p for _, p in scopes} <= parents
    for p in parents:
        sub = [r for r in t_rows if r[P] == p]
        names, terms, _, prior, theta = _nb([r["terms"] for r in sub], [r[C] for r in sub], 500)
        got = scopes.get(("child", p), [])
        assert len(got) == len(names) * len(terms)
        col = {t: j for j, t in enumerate(terms)}
        for r in got:
            i = names.index(r["label"])
            assert r["log_prior"] == pytest.approx(prior[i], abs=1e-9)
            assert r["log_likelihood"] == pytest.approx(theta[i, col[r["term"]]], abs=1e-9)


def test_child_overrides(spark, mid_dir, rows):
    t_rows = [r for r in rows if r[C] is not None]
    fit = posts.hierarchical_fit_child_overrides(spark, mid_dir).collect()
    base = {(r["scope_kind"], r["scope_parent"], r["label"], r["term"]): r["log_likelihood"]
            for r in posts.hierarchical_fit(spark, mid_dir).collect()}
    by_parent = {}
    for r in fit:
        by_parent.setdefault(r["scope_parent"], []).append(r)
    for parent, (lam, k) in posts.CHILD_OVERRIDES.items():
        sub = [r for r in t_rows if r[P] == parent]
        names, terms, _, prior, theta = _nb([r["terms"] for r in sub], [r[C] for r in sub], k, lam)
        got = by_parent[parent]
        assert len({r["term"] for r in got}) == len(terms) <= k
        col = {t: j for j, t in enumerate(terms)}
        for r in got:
            i = names.index(r["label"])
            assert r["log_prior"] == pytest.approx(prior[i], abs=1e-9)
            assert r["log_likelihood"] == pytest.approx(theta[i, col[r["term"]]], abs=1e-9)
    for r in fit:
        if r["scope_parent"] not in posts.CHILD_OVERRIDES:
            key = (r["scope_kind"], r["scope_parent"], r["label"], r["term"])
            assert r["log_likelihood"] == pytest.approx(base[key], abs=1e-12)


def test_per_parent_quality(spark, mid_dir, rows):
    from tiertext.plans import evaluation

    t_rows = [r for r in rows if r[C] is not None]
    got = {r["parent"]: r for r in evaluation.per_parent_quality(spark, mid_dir).collect()}
    for parent in {r[P] for r in t_rows}:
        sub = [r for r in t_rows if r[P] == parent]
        names, terms, idf, prior, theta = _nb([r["terms"] for r in sub], [r[C] for r in sub], 500)
        correct, ties = 0, 0
        for r in sub:
            raw = _scores(r["terms"], terms, idf, prior, theta)
            top = np.sort(raw)[-2:]
            if len(raw) > 1 and abs(top[1] - top[0]) <= 1e-9 * max(1.0, abs(top[1])):
                ties += 1
            correct += names[int(np.argmax(raw))] == r[C]
        assert got[parent]["n_rows"] == len(sub)
        assert abs(got[parent]["accuracy"] - correct / len(sub)) <= ties / len(sub) + 1e-12
