"""Approximate statistics of the posts, for corpora too large to count exactly.

All of them are single aggregations whose per-task partial states are small
sketches (HyperLogLog++ for distinct counts, quantile summaries for
percentiles) merged after the shuffle, so a topic leaf holding a large share
of the posts costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.plans import posts as pp

PARENT, CHILD = "first_level_label", "second_level_label"
TOP_K = 1000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_TERMS_RSD = 0.01
DISTINCT_MESSAGES_RSD = 0.005
# Quantile summaries keep rank errors below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_topk(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent terms with their counts.

    Term counts come from the per-post bags with map-side combining, so the
    shuffle carries one row per distinct (task, term); the counts are
    therefore exact, which is within any stated error, and the top k is
    picked by the salted two-pass ranking.
    """
    vocab = pp.fit_vocabulary(pp.post_bags(spark, data_dir), k)
    return vocab.select("term", F.col("term_count").cast("double").alias("est_count"))


def approx_distinct_terms_per_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct terms of every (parent, child) leaf, null child kept."""
    bags = pp.post_bags(spark, data_dir)
    exploded = bags.select(PARENT, CHILD, F.posexplode_outer("bag").alias("__pos", "__t"))
    first_of_row = (F.col("__pos").isNull() | (F.col("__pos") == 0)).cast("long")
    return (exploded.groupBy(PARENT, CHILD)
            .agg(F.sum(first_of_row).alias("n_rows"),
                 F.approx_count_distinct(F.col("__t.term"), DISTINCT_TERMS_RSD)
                 .cast("double").alias("est_distinct_terms")))


def approx_distinct_messages_per_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct message ids of every leaf."""
    posts = pp.load_posts(spark, data_dir)
    return (posts.groupBy(PARENT, CHILD)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("message_id", DISTINCT_MESSAGES_RSD)
                 .cast("double").alias("est_messages")))


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent: rows, and approximate median and 90th percentile of post length in terms."""
    bags = pp.post_bags(spark, data_dir)
    length = F.aggregate("bag", F.lit(0).cast("long"), lambda acc, x: acc + x["tf"])
    lengths = bags.select(F.col(PARENT).alias("parent"), length.alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9], QUANTILE_ACCURACY)
    return (lengths.groupBy("parent").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
            .select("parent", "n_rows", F.col("__q")[0].cast("double").alias("p50"),
                    F.col("__q")[1].cast("double").alias("p90")))

