"""Streams lose no row: late and future dates, and stores that outlive their stream.

All posts and pages are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
from tiertext.sources.tables import TAGGED_POSTS
from tiertext.streaming import jobs

HTML = '<div class="content__article-body"><p>{}</p></div>'


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_daily_counts_keep_late_posts(spark, scratch_dir):
    landing, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "out", "checkpoint"))
    now = dt.datetime(2026, 5, 1, 12)
    for days in (400, 0, -100, 0):
        post = ("<1@news.test>", "radio", "antennas", "text", now + dt.timedelta(days=days), now)
        jobs.daily_leaf_counts_stream(_land(spark, [post], TAGGED_POSTS, landing), out, checkpoint).awaitTermination()
    got = {r["day"]: r["n_posts"] for r in jobs.read_daily_counts(spark, out).collect()}
    assert got == {(now + dt.timedelta(days=d)).date(): n for d, n in ((400, 1), (0, 2), (-100, 1))}


def test_model_follows_the_posts_batch_by_batch(spark, scratch_dir):
    """After every batch, also across a restart, the model equals one trained on all posts so far.

    The posts are made up for the test.
    """
    from tiertext.operators.classifiers import HierarchicalClassifier

    schema = "first_level_label string, second_level_label string, text string"
    batches = [
        [("pets", "cats", "purr meow cats"), ("pets", "dogs", "bark dogs"), ("pets", None, "ignored words"),
         ("pets", "cats", "purr meow cats")],
        [("pets", None, "no labelled post at all"), ("pets", None, None)],
        [("tech", "code", "bug bug compile"), ("pets", "birds", "sing fly"), ("tech", "code", None)],
        [("tech", "misc", "bark compile"), ("pets", "dogs", "bark bark bark")],
    ]
    classifier = HierarchicalClassifier(["the"], root_vocab_size=4, child_vocab_size=3)
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))

    def parameters(fitted):
        return {(r.scope, r.label, r.label_index, r.term, round(r.log_prior, 9), round(r.log_likelihood, 9))
                for r in fitted.model.parameters().collect()}

    seen = []
    for posts in batches:
        rows = spark.createDataFrame(posts, schema).coalesce(1)
        rows.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        jobs.model_update_stream(stream, classifier, out, checkpoint).awaitTermination()
        seen += posts
        anew = parameters(classifier.fit(spark.createDataFrame(seen, schema)))
        assert parameters(jobs.latest_model(spark, out)) == anew and anew


def test_counts_that_a_later_batch_took_up_are_removed(spark, scratch_dir):
    """One run over several files, one file a batch; the posts are made up for the test."""
    from tiertext.operators.classifiers import FlatClassifier

    schema = "first_level_label string, second_level_label string, text string"
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    spark.createDataFrame([("a", str(i), f"word{chr(97 + i)}") for i in range(4)], schema).repartition(4).write.parquet(landing)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.model_update_stream(stream, FlatClassifier([], 10), out, checkpoint).awaitTermination()
    assert len(os.listdir(os.path.join(out, "counts"))) == 2
    assert len(jobs.latest_model(spark, out).model.scope("leaf").labels) == 4
