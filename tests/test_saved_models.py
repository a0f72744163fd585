"""Saved pipelines give the results of the fitted ones, and the jobs on them match brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tiertext.operators.ml import FlatNaiveBayes, TermWeighting
from tiertext.plans import corpus, posts, saved_models


def test_saved_weights_equal_the_definition(spark, scratch_dir):
    texts = ["Cats chase cats", "dogs chase", "cats", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    path = os.path.join(scratch_dir, "weights")
    fitted = Pipeline(stages=[TermWeighting(vocabSize=2, outputCol="w")]).fit(docs)
    fitted.save(path)
    with pytest.raises(Exception, match="(?i)exists"):
        fitted.save(path)
    got = {r.n: {x.term: (x.tf, x.weight) for x in r.w} for r in PipelineModel.load(path).transform(docs).collect()}
    cat, chase = math.log(6 / 3), math.log(6 / 3)
    assert got == {0: {"cat": (2, 2 * cat), "chase": (1, chase)}, 1: {"chase": (1, chase)},
                   2: {"cat": (1, cat)}, 3: {}, 4: {}}


def test_unfitted_pipelines_are_saved_too(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pipeline")
    Pipeline(stages=[FlatNaiveBayes(vocabSize=7, stopWords=["a"])]).save(path)
    stage = Pipeline.load(path).getStages()[0]
    assert (stage.getOrDefault("vocabSize"), stage.getOrDefault("stopWords")) == (7, ["a"])


def test_same_text_has_the_weights_of_the_posts(spark, small_dir):
    """Records are weighted by the posts' vocabulary: terms, counts and IDF all agree."""
    idf = {r.term: r.idf for r in posts.idf_weights(spark, small_dir).collect()}
    from tiertext.operators.normalize import with_terms

    records = corpus.corpus_ingest(spark, small_dir)
    stops = posts.load_stop_words(spark, small_dir)
    want = {}
    for r in with_terms(records, stops, "text", "terms").collect():
        for term, tf in Counter(t for t in r.terms or [] if t in idf).items():
            want[r.file_id, r.record_no, term] = (tf, pytest.approx(tf * idf[term]))
    rows = saved_models.apply_saved_features(spark, small_dir).collect()
    assert len(rows) == len(want) > 0
    assert {(r.file_id, r.record_no, r.term): (r.tf, r.weight) for r in rows} == want


def test_label_audit_matches_single_predictions(spark, small_dir):
    files = {r.file_id: r.parent for r in corpus.path_labels(spark, small_dir).collect()}
    scored = posts.hierarchical_classifier(spark, small_dir).transform(corpus.corpus_ingest(spark, small_dir))
    topics = defaultdict(Counter)
    for r in scored.collect():
        topics[r.file_id][r.predicted_parent, r.predicted_child] += 1
    want = set()
    for file_id, parent in files.items():
        found = topics[file_id]
        (top_parent, top_child), n_top = min(found.items(), key=lambda x: (-x[1], x[0])) if found else ((None, None), 0)
        agreeing = sum(n for (p, _), n in found.items() if p == parent)
        want.add((file_id, parent, sum(found.values()), agreeing, top_parent, top_child, n_top))
    assert {tuple(r) for r in saved_models.corpus_label_audit(spark, small_dir).collect()} == want
