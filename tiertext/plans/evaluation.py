"""Evaluation jobs: metrics over label pairs and the quality of the two-level model.

The plain metric jobs score *stand-in pairs* taken from the posts
themselves: a post's header line ``Newsgroups: <group>`` names the group it
was posted to, and the part of the group name before its first dot is a
prediction of the parent topic that costs no model.  Comparing it with the
stored parent label measures how well the headers agree with the labels,
and exercises every metric on real, imperfect pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.functions.stemming import term_bag
from tiertext.operators import metrics as mx
from tiertext.operators.classifiers import TERMS, labelled
from tiertext.operators.features import explode_bag
from tiertext.operators.scoring import predict_by_scope
from tiertext.plans import posts as pp
from tiertext.session import stored
from tiertext.sources import tables

PARENT, CHILD = "first_level_label", "second_level_label"

# The first line of the text that starts with the group header (lines end at LF only).
GROUP_HEADER = r"(?md)^Newsgroups: ([^\n]*)"


def header_group_parent(text: Column) -> Column:
    """The header's group name up to its first dot, surrounding whitespace removed."""
    rest = F.regexp_extract(text, GROUP_HEADER, 1)
    return F.regexp_replace(F.substring_index(rest, ".", 1), r"^\s+|\s+$", "")


def header_pairs(posts: DataFrame) -> DataFrame:
    """(actual, predicted) parent labels of labelled posts that carry a group header."""
    has_header = F.col("text").rlike(r"(?md)^Newsgroups: ")
    return (posts.where(F.col(CHILD).isNotNull() & has_header)
            .select(F.col(PARENT).alias("actual"),
                    header_group_parent(F.col("text")).alias("predicted")))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_pairs(tables.tagged_posts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-group pairs counted by (actual, predicted) parent, zero cells included."""
    return mx.confusion_matrix(_pairs(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled posts whose group header names their stored parent."""
    return mx.accuracy(_pairs(spark, data_dir))


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per parent label, weighted by how many posts carry it."""
    return mx.summary(_pairs(spark, data_dir)).select("weighted_precision")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 per parent label, weighted by how many posts carry it."""
    return mx.summary(_pairs(spark, data_dir)).select("weighted_f1")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, predictions, precision, recall and F1 of every parent label."""
    return mx.per_class_metrics(_pairs(spark, data_dir))


# ---- the two-level model on the labelled posts -------------------------------------

def level_pairs(predictions: DataFrame, parent_col: str = PARENT, child_col: str = CHILD
                ) -> DataFrame:
    """Stack both levels' pairs: the parent, and the leaf as a (parent, child) pair.

    Leaf labels are compared as pairs, so a row routed to the wrong parent is
    always wrong at the child level.
    """
    def level(name: str, child: Column | None, predicted_child: Column | None) -> Column:
        none = F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("level"),
            F.struct(F.col(parent_col).alias("parent"), (none if child is None else child).alias("child"))
            .alias("actual"),
            F.struct(F.col("predicted_parent").alias("parent"),
                     (none if predicted_child is None else predicted_child).alias("child"))
            .alias("predicted"))

    both = F.array(level("parent", None, None),
                   level("child", F.col(child_col), F.col("predicted_child")))
    # One scan and one scoring pass; the outer generator keeps Spark from scoring a second time.
    return predictions.select(F.explode_outer(both).alias("x")).select("x.*")


def level_summary(predictions: DataFrame, parent_col: str = PARENT, child_col: str = CHILD
                  ) -> DataFrame:
    """n, accuracy and weighted precision of each level, in one grouped pass."""
    return summarise_levels(level_pairs(predictions, parent_col, child_col))


def summarise_levels(pairs: DataFrame) -> DataFrame:
    """n, accuracy and weighted precision of each level of ``level_pairs``."""
    return mx.summary(pairs, group_cols=["level"]).select("level", "n", "accuracy",
                                                          "weighted_precision")


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-level predictions for every labelled post (repeats kept)."""
    fitted = pp.hierarchical_classifier(spark, data_dir)
    posts = labelled(pp.load_posts(spark, data_dir), PARENT, CHILD)
    return fitted.transform(posts.select(*pp.POST_KEYS, "text"))


def hierarchical_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, accuracy and weighted precision of the two-level model at each level."""
    return level_summary(labelled_predictions(spark, data_dir))


def misrouting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true parent: rows, rows routed to a wrong parent, and right-parent wrong-child rows."""
    pred = labelled_predictions(spark, data_dir)
    wrong_parent = ~F.col("predicted_parent").eqNullSafe(F.col(PARENT))
    wrong_child = ~F.col("predicted_child").eqNullSafe(F.col(CHILD))
    return (pred.groupBy(F.col(PARENT).alias("parent"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(wrong_parent.cast("long")).alias("n_misrouted"),
                 F.sum((~wrong_parent & wrong_child).cast("long"))
                 .alias("n_child_wrong_routed_right"))
            .select("parent", "n_rows", "n_misrouted",
                    (F.col("n_misrouted") / F.col("n_rows")).alias("misrouted_share"),
                    "n_child_wrong_routed_right"))


def misrouted_terms(scored: DataFrame) -> DataFrame:
    """Posts with a term (``n_rows``) and its occurrences, for every wrong turn (parent, predicted_parent).

    Each post's terms are counted in one pass, so long posts cost no more for their length.
    """
    wrong = ~F.col("predicted_parent").eqNullSafe(F.col(PARENT))
    # Right posts have an empty bag instead of being filtered, which would score them twice.
    bag = term_bag(F.when(wrong, F.col(TERMS)))
    return (scored.select(F.col(PARENT).alias("parent"), "predicted_parent", explode_bag(bag))
            .where("term is not null").groupBy("parent", "predicted_parent", "term")
            .agg(F.count("*").alias("n_rows"), F.sum("tf").alias("occurrences")))


def misrouting_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that push labelled posts to a wrong parent topic, and how strongly.

    For every wrong turn (parent, predicted_parent) and root vocabulary term:
    ``push`` is what the term adds to the score of the predicted parent over that of
    the true one, summed over the posts; with the priors, the pushes add up to the
    whole difference of the scores.  A negative push speaks for the true parent.
    """
    fitted = pp.hierarchical_classifier(spark, data_dir)
    posts = labelled(pp.load_posts(spark, data_dir), PARENT, CHILD)
    scored = fitted.predict(fitted.with_terms(posts.select(PARENT, CHILD, "text")))
    counts = misrouted_terms(scored)
    root = fitted.model.parameters().where("scope_kind = 'root'").select("label", "term", "log_likelihood")
    idf = fitted.model.vocabulary.where("scope_kind = 'root'").select("term", "idf")
    own, other = (root.withColumnsRenamed({"label": label, "log_likelihood": name})
                  for label, name in (("parent", "own"), ("predicted_parent", "other")))
    push = F.col("occurrences") * F.col("idf") * (F.col("other") - F.col("own"))
    return (counts.join(idf, "term").join(own, ["parent", "term"]).join(other, ["predicted_parent", "term"])
            .select("parent", "predicted_parent", "term", "n_rows", push.alias("push")))


# Posts from this instant on are scored by the model of the posts before it.
REPORT_FROM = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def monthly_quality_report(spark: SparkSession, data_dir: str, start: dt.datetime = REPORT_FROM) -> DataFrame:
    """How well the two-level model of the posts before ``start`` does in each month since.

    Months are those of ``ingested_at`` in UTC.  A post of a leaf that had no posts
    before ``start`` counts as new, and its child prediction as wrong.
    """
    posts = labelled(pp.load_posts(spark, data_dir), PARENT, CHILD)
    before = F.col("ingested_at") < F.timestamp_seconds(F.lit(start.timestamp()))
    fitted = pp.two_level_settings(spark, data_dir).fit(posts.where(before))
    scored = fitted.transform(posts.where(~before).select(PARENT, CHILD, "ingested_at", "text"))
    known = (fitted.model.classes.where("scope_kind = 'child'")
             .select(F.col("scope_parent").alias(PARENT), F.col("label").alias(CHILD), F.lit(True).alias("known")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    right = F.col("predicted_parent").eqNullSafe(F.col(PARENT))
    both = right & F.col("predicted_child").eqNullSafe(F.col(CHILD))
    return (scored.join(known, [PARENT, CHILD], "left").groupBy(F.trunc(day, "month").alias("month"))
            .agg(F.count("*").alias("n_rows"), F.count_if(F.col("known").isNull()).alias("n_new_leaf"),
                 F.avg(right.cast("double")).alias("parent_accuracy"),
                 F.avg(both.cast("double")).alias("child_accuracy")))


# ---- reference SQL (DuckDB) over the stored tables, for tests --------------------------

HEADER_PAIRS_SQL = r"""
SELECT first_level_label AS actual,
       regexp_replace(split_part(regexp_extract(text, '(?m)^Newsgroups: ([^\n]*)', 1), '.', 1),
                      '^\s+|\s+$', '', 'g') AS predicted
FROM tagged_posts
WHERE second_level_label IS NOT NULL AND regexp_matches(text, '(?m)^Newsgroups: ')
"""

CONFUSION_MATRIX_SQL = f"""
WITH pairs AS ({HEADER_PAIRS_SQL}),
labels AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs),
counts AS (SELECT actual, predicted, count(*) AS n FROM pairs GROUP BY ALL)
SELECT a.label AS actual, p.label AS predicted, coalesce(c.n, 0) AS n
FROM labels a CROSS JOIN labels p
LEFT JOIN counts c ON c.actual = a.label AND c.predicted = p.label
"""

ACCURACY_SQL = f"""
WITH pairs AS ({HEADER_PAIRS_SQL})
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) > 0 THEN avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) END
         AS accuracy
FROM pairs
"""

PER_CLASS_METRICS_SQL = f"""
WITH pairs AS ({HEADER_PAIRS_SQL}),
labels AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs),
m AS (
  SELECT l.label,
         (SELECT count(*) FROM pairs WHERE actual = l.label) AS support,
         (SELECT count(*) FROM pairs WHERE predicted = l.label) AS n_predicted,
         (SELECT count(*) FROM pairs WHERE actual = l.label AND predicted = l.label) AS correct
  FROM labels l),
pr AS (
  SELECT label, support, n_predicted,
         CASE WHEN n_predicted > 0 THEN correct / n_predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall
  FROM m)
SELECT label, support, n_predicted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1
FROM pr
"""

WEIGHTED_PRECISION_SQL = f"""
WITH pcm AS ({PER_CLASS_METRICS_SQL})
SELECT sum(precision * support) / nullif(sum(support), 0) AS weighted_precision FROM pcm
"""

WEIGHTED_F1_SQL = f"""
WITH pcm AS ({PER_CLASS_METRICS_SQL})
SELECT sum(f1 * support) / nullif(sum(support), 0) AS weighted_f1 FROM pcm
"""


def per_level_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of each level of the two-level model over the labelled posts.

    Level 'parent' compares parent labels (child columns null); level 'child'
    compares (parent, child) leaves, so a misrouted post is an off-diagonal
    cell.  Zero cells are included; ``n`` sums to the labelled rows per level.
    """
    pairs = stored(level_pairs(labelled_predictions(spark, data_dir)), "level-pairs")
    m = mx.confusion_matrix(pairs, group_cols=["level"])
    return m.select("level", F.col("actual.parent").alias("actual_parent"),
                    F.col("actual.child").alias("actual_child"),
                    F.col("predicted.parent").alias("predicted_parent"),
                    F.col("predicted.child").alias("predicted_child"), "n")


def per_parent_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each parent's child model tells its children apart, routing aside.

    Every labelled post is scored by the child model of its *true* parent,
    so the figures isolate the child level from misrouting: per parent, the
    posts, the accuracy and the weighted F1 of the child predictions.
    """
    fitted = pp.hierarchical_classifier(spark, data_dir)
    posts = labelled(pp.load_posts(spark, data_dir), PARENT, CHILD)
    staged = fitted.with_terms(posts.select(PARENT, CHILD, "text"))
    scored = predict_by_scope(staged.select(PARENT, CHILD, TERMS), fitted.model, TERMS,
                              F.concat(F.lit("child:"), F.col(PARENT)))
    pairs = scored.select(F.col(PARENT).alias("parent"), F.col(CHILD).alias("actual"),
                          F.col("__pred.predicted_child").alias("predicted"))
    return mx.summary(pairs, group_cols=["parent"]).select(
        "parent", F.col("n").alias("n_rows"), "accuracy", "weighted_f1")
