"""Choosing a classifier by cross-validation.

A candidate is any classifier with ``fold_scores`` and ``fit_bags``: the flat Naive
Bayes with its settings, or any MLlib estimator in an ``EstimatorClassifier``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def compared(docs: DataFrame, bag_col: str, candidates: dict, n_folds: int) -> tuple[DataFrame, str]:
    """Score every candidate on the same folds; also gives the name of the best one.

    ``docs`` has the labels, the bag of terms and ``fold`` (0 to n_folds - 1).
    Returns rows (candidate, fold, n_rows, weighted_f1, chosen), also for empty
    folds.  The highest mean F1 over folds with rows wins, of equal ones the first.
    """
    scores = {}
    for name, classifier in candidates.items():
        rows = classifier.fold_scores(docs, bag_col, n_folds).collect()  # a row for each fold
        scores[name] = {r.fold: (r.n_rows, r.weighted_f1) for r in rows if r.n_rows}
    means = {name: sum(f1 for _, f1 in of.values()) / max(len(of), 1) for name, of in scores.items()}
    best = max(means, key=means.get)
    table = [(name, fold, *of.get(fold, (0, None)), name == best) for name, of in scores.items() for fold in range(n_folds)]
    return docs.sparkSession.createDataFrame(
        table, "candidate string, fold int, n_rows long, weighted_f1 double, chosen boolean"), best


def selected(docs: DataFrame, bag_col: str, candidates: dict, n_folds: int, path: str) -> DataFrame:
    """Compare the candidates, fit the best one on all rows and save it under the new ``path``."""
    docs = docs.persist()
    try:
        report, best = compared(docs, bag_col, candidates, n_folds)
        candidates[best].fit_bags(docs, bag_col).save(docs.sparkSession, path)
        return report
    finally:
        docs.unpersist()
