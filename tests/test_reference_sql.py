"""Jobs whose result plain SQL can state give the same rows as DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from tiertext.plans import corpus, evaluation, posts

CASES = [
    (corpus.corpus_scan, corpus.CORPUS_SCAN_SQL),
    (corpus.path_labels, corpus.PATH_LABELS_SQL),
    (corpus.split_records, corpus.SPLIT_RECORDS_SQL),
    (corpus.corpus_counts, corpus.CORPUS_COUNTS_SQL),
    (posts.stopword_table, posts.STOPWORD_TABLE_SQL),
    (posts.label_index, posts.LABEL_INDEX_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.weighted_precision, evaluation.WEIGHTED_PRECISION_SQL),
    (evaluation.weighted_f1, evaluation.WEIGHTED_F1_SQL),
    (evaluation.per_class_metrics, evaluation.PER_CLASS_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
