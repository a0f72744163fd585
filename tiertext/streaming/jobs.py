"""Structured Streaming versions of the ingest, scraping and scoring jobs.

Every job takes a streaming DataFrame (any source: a landing folder, a
message bus), an output folder and a checkpoint folder, and returns the
started ``StreamingQuery``.  Restarting with the same checkpoint resumes
after the last committed micro-batch, without loss or repeats:

* record and prediction streams are stateless and go to the file sink,
  whose commit log makes every micro-batch land exactly once;
* keyed stores (articles by URL, hits by id, counts by leaf and day) are
  written as one partition per micro-batch, named by the stream's own id and the
  batch number, overwritten if the batch is replayed after a failure; a stream
  with a new checkpoint never touches the partitions of an earlier one; reading the store merges the
  partitions (``read_*`` functions), so writing costs only the batch, never
  the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiertext.functions.html import ARTICLE_CLASS
from tiertext.operators import features as fx
from tiertext.operators import store
from tiertext.operators.classifiers import (BAG, FittedClassifier, FlatClassifier,
                                            HierarchicalClassifier, labelled)
from tiertext.operators.naive_bayes import fit_counts
from tiertext.operators.normalize import with_term_bag
from tiertext.plans.articles import merge_latest, page_articles, read_store, upsert_store
from tiertext.sources import corpus as cp
from tiertext.session import remove_folder, work_path
from tiertext.sources import search as sr

BATCH = "batch_id"


def _batch_key(df: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch: the stream's id, which its checkpoint keeps, and the batch number."""
    stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("a micro-batch can only be written from inside its stream")
    return f"{stream}-{batch_id}"


def _write_batch(df: DataFrame, out_path: str, batch_id: str) -> None:
    """Write one micro-batch's rows as its own partition, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{BATCH}={batch_id}")


def _start(stream: DataFrame, checkpoint: str, available_now: bool, name: str):
    w = stream.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(availableNow=True) if available_now else w


# ---- corpus files -> labelled records ----------------------------------------------------

def ingest_corpus_stream(files: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Cut arriving corpus files into labelled records and append them to ``out_path``."""
    recs = cp.labelled_records(files).select("file_id", "record_no", "parent", "child", "text")
    return (_start(recs, checkpoint, available_now, "corpus_ingest")
            .format("parquet").outputMode("append").start(out_path))


def read_records(spark: SparkSession, out_path: str) -> DataFrame:
    """The record table written by the ingest stream."""
    return spark.read.parquet(out_path)


# ---- search responses -> distinct hits ------------------------------------------------------

def search_hits_stream(responses: DataFrame, out_path: str, checkpoint: str,
                       quarantine_path: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Per arriving micro-batch: first sighting and response count of every hit id.

    A response arrives in exactly one micro-batch, so per-batch distinct
    response counts add up to the overall count; invalid responses are
    appended to ``quarantine_path``.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        key = _batch_key(df, batch_id)
        parsed = sr.parse_responses(df)
        if quarantine_path is not None:
            _write_batch(parsed.where(~F.col("valid")).select(*df.columns), quarantine_path, key)
        hits = sr.explode_hits(parsed, ["response_id", "requested_at"])
        part = hits.groupBy("id").agg(
            F.min(F.struct("requested_at", "response_id", "web_url")).alias("first"),
            F.countDistinct("response_id").alias("n_responses"))
        _write_batch(part, out_path, key)

    return _start(responses, checkpoint, available_now, "search_hits").foreachBatch(batch).start()


def read_hits(spark: SparkSession, out_path: str) -> DataFrame:
    """Merge the per-batch partials: earliest sighting overall, response counts summed."""
    parts = spark.read.parquet(out_path)
    return parts.groupBy("id").agg(F.min("first").alias("first"),
                                   F.sum("n_responses").alias("n_responses")).select(
        "id", F.col("first.requested_at").alias("first_seen"),
        F.col("n_responses").cast("long").alias("n_responses"),
        F.col("first.web_url").alias("web_url"))


# ---- fetched pages -> latest article per URL -------------------------------------------------

def article_store_stream(pages: DataFrame, out_path: str, checkpoint: str,
                         wanted_class: str = ARTICLE_CLASS,
                         available_now: bool = True) -> StreamingQuery:
    """Extract the articles of arriving pages; each batch keeps its latest per URL."""
    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_store(out_path, df, _batch_key(df, batch_id), wanted_class)

    return _start(pages, checkpoint, available_now, "article_store").foreachBatch(batch).start()


def read_article_store(spark: SparkSession, out_path: str) -> DataFrame:
    """The store: per URL the article of the latest successful fetch over all batches."""
    return read_store(spark, out_path)


# ---- posts -> predictions ----------------------------------------------------------------------

def score_posts_stream(posts: DataFrame, fitted: FittedClassifier, out_path: str,
                       checkpoint: str, keep: list[str],
                       available_now: bool = True) -> StreamingQuery:
    """Append the predictions of arriving posts with an already fitted classifier."""
    scored = fitted.transform(posts.select(*keep, fitted.text_col))
    cols = [c for c in scored.columns if c != fitted.text_col]
    return (_start(scored.select(*cols), checkpoint, available_now, "post_scoring")
            .format("parquet").outputMode("append").start(out_path))


# ---- labelled posts -> a classifier that keeps up with them ----------------------------------

def model_update_stream(posts: DataFrame, classifier: FlatClassifier | HierarchicalClassifier,
                        out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a classifier up to date with arriving labelled posts.

    What the model needs of old posts are counts per leaf and per leaf and term, and
    these add up.  So every micro-batch adds its own counts to those after the
    batch before, writes the sums, and fits the model from them; no post is read
    twice.  A replayed batch starts from the same earlier sums, so it counts once.
    After each batch ``latest_model`` gives a classifier equal to one trained on all
    posts so far.  Older models stay in ``out_path`` for those who still use them;
    counts that a later batch has taken up are removed.
    """
    spark, written = posts.sparkSession, []

    def folder(key: str) -> str:
        return f"{out_path.rstrip('/')}/counts/{key}"

    def batch(df: DataFrame, batch_id: int) -> None:
        docs = with_term_bag(labelled(df, classifier.parent_col, classifier.child_col),
                             classifier.stop_words, classifier.text_col, BAG)
        labels = (classifier.parent_col, classifier.child_col)
        counts = {"docs": fx.leaf_doc_counts(docs, *labels),
                  "terms": fx.leaf_term_stats(docs, *labels, BAG)}
        key, before = _batch_key(df, batch_id), _batch_key(df, batch_id - 1)
        for name, rows in counts.items():
            if batch_id:
                rows = fx.added_counts(rows.unionByName(df.sparkSession.read.parquet(f"{folder(before)}/{name}")))
            rows.write.mode("overwrite").parquet(f"{folder(key)}/{name}")
            counts[name] = df.sparkSession.read.parquet(f"{folder(key)}/{name}")
        fitted = classifier.fitted(fit_counts(counts["docs"], counts["terms"], classifier.settings()))
        # A replayed batch saves its model anew; the version written last names the one that counts.
        path = store.save(df.sparkSession, fitted, work_path(spark, f"{key}", f"{out_path.rstrip('/')}/models"))
        version = df.sparkSession.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
        _write_batch(version, f"{out_path.rstrip('/')}/versions", key)
        written.append(key)
        if len(written) > 2:
            remove_folder(spark, folder(written.pop(0)))

    return _start(posts, checkpoint, available_now, "model_update").foreachBatch(batch).start()


def latest_model(spark: SparkSession, out_path: str) -> FittedClassifier:
    """The classifier after the last finished micro-batch."""
    versions = spark.read.parquet(f"{out_path.rstrip('/')}/versions")
    return store.load(spark, versions.agg(F.max_by("path", "saved_at")).first()[0])


# ---- posts -> counts per leaf and day -------------------------------------------------------

def daily_leaf_counts_stream(posts: DataFrame, out_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Post counts per (parent, child, UTC day of posting).

    Every micro-batch writes the counts of its own posts and
    ``read_daily_counts`` adds them up.  The stream holds no state, so a post
    counts however late it arrives and whatever dates other posts carry.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86400).cast("int"))
        counts = (df.where(F.col("posted_at").isNotNull())
                  .groupBy("first_level_label", "second_level_label", day.alias("day"))
                  .agg(F.count(F.lit(1)).alias("n_posts")))
        _write_batch(counts, out_path, _batch_key(df, batch_id))

    return _start(posts, checkpoint, available_now, "daily_leaf_counts").foreachBatch(batch).start()


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Each key's count over all batches."""
    return (spark.read.parquet(out_path).groupBy("first_level_label", "second_level_label", "day")
            .agg(F.sum("n_posts").cast("long").alias("n_posts")))


# ---- fetched pages -> classified articles ------------------------------------------------------

def article_topics_stream(pages: DataFrame, fitted: FittedClassifier, out_path: str,
                          checkpoint: str, wanted_class: str = ARTICLE_CLASS,
                          available_now: bool = True) -> StreamingQuery:
    """Classify the articles of arriving pages with a fitted two-level classifier.

    Each batch keeps its latest fetch per URL, classifies that article and
    writes it as its own partition; ``read_article_topics`` keeps, per URL,
    the prediction made for its latest fetch over all batches.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        latest = merge_latest(None, page_articles(df, wanted_class,
                                                  ["url", "page_id", "fetched_at"]))
        scored = fitted.transform(latest, text_col="value").drop("value")
        _write_batch(scored, out_path, _batch_key(df, batch_id))

    return _start(pages, checkpoint, available_now, "article_topics").foreachBatch(batch).start()


def read_article_topics(spark: SparkSession, out_path: str) -> DataFrame:
    """Per URL the topics predicted for its latest successful fetch."""
    parts = spark.read.parquet(out_path).drop(BATCH)
    carry = [c for c in parts.columns if c not in ("url", "fetched_at", "page_id")]
    best = F.max(F.struct("fetched_at", "page_id", *carry)).alias("__b")
    return parts.groupBy("url").agg(best).select(
        "url", *[F.col(f"__b.{c}").alias(c) for c in ["page_id", "fetched_at", *carry]])
