"""Laws the jobs promise, checked on the stored tables."""

from __future__ import annotations

from collections import Counter

from tests.helpers import duck
from tiertext.plans import corpus, evaluation, posts
from tiertext.sources import tables


def test_split_share(spark, data_root):
    d = f"{data_root}/sf0.1"
    rows = posts.train_validation_split(spark, d).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    total = sum(counts.values())
    assert total == tables.tagged_posts(spark, d).count()
    assert abs(counts["validation"] / total - 0.3) <= 0.02


def test_post_sample_quotas(spark, mid_dir):
    src = Counter((r[0], r[1]) for r in duck(mid_dir).sql(
        "SELECT first_level_label, second_level_label FROM tagged_posts "
        "WHERE second_level_label IS NOT NULL").fetchall())
    strata = Counter(p for p, _ in src)
    for per_class in (1000, 20, 3):
        got = Counter((r[0], r[1]) for r in posts.sample_per_class(spark, mid_dir, per_class).select(
            "first_level_label", "second_level_label").collect())
        for (p, c), n in src.items():
            assert got[(p, c)] == min(per_class // strata[p], n)
    got = Counter((r[0], r[1]) for r in posts.sample_per_subclass(spark, mid_dir, 5).select(
        "first_level_label", "second_level_label").collect())
    assert all(got[k] == min(5, n) for k, n in src.items())


def test_corpus_sample_quotas(spark, mid_dir):
    per_file = {r["file_id"]: r for r in corpus.records_per_file_table(spark, mid_dir).collect()}
    files_in_group = Counter(r["sample_group"] for r in per_file.values())
    for per_class in (1000, 4):
        got = Counter(r["file_id"] for r in corpus.load_sample_per_class(spark, mid_dir, per_class)
                      .select("file_id").collect())
        for fid, r in per_file.items():
            quota = per_class // files_in_group[r["sample_group"]]
            assert got[fid] == min(quota, r["n_records"])
    got = Counter(r["file_id"] for r in corpus.load_sample_per_subclass(spark, mid_dir, 3)
                  .select("file_id").collect())
    assert all(got[f] == min(3, r["n_records"]) for f, r in per_file.items())


def test_corpus_union_counts(spark, mid_dir):
    union = corpus.corpus_union(spark, mid_dir)
    n_records = corpus.split_records(spark, mid_dir).count()
    n_posts = tables.tagged_posts(spark, mid_dir).count()
    by_source = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    assert by_source == {"file": n_records, "post": n_posts}


def test_routing_and_misrouting(spark, mid_dir):
    fit = posts.hierarchical_fit(spark, mid_dir)
    children = {(r["scope_parent"], r["label"]) for r in
                fit.where("scope_kind = 'child'").select("scope_parent", "label").distinct().collect()}
    pred = posts.hierarchical_classify(spark, mid_dir).collect()
    assert len(pred) == tables.tagged_posts(spark, mid_dir).count()
    assert all((r["predicted_parent"], r["predicted_child"]) in children for r in pred)
    levels = {r["level"]: r for r in evaluation.hierarchical_evaluation(spark, mid_dir).collect()}
    assert levels["child"]["accuracy"] <= levels["parent"]["accuracy"]
    report = evaluation.misrouting_report(spark, mid_dir).collect()
    n = levels["parent"]["n"]
    assert sum(r["n_misrouted"] for r in report) == round(n * (1 - levels["parent"]["accuracy"]))
