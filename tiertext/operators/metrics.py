"""Classification metrics over (actual, predicted) label pairs.

Labels may be any comparable column (a string, or a struct such as a
(parent, child) leaf).  Every metric comes from one aggregation per label,
built by stacking each pair's actual side and predicted side into one
``(label, support, correct, predicted)`` row stream, so a single shuffle with
map-side partial aggregation gives all per-label counts however many pairs
there are.  Only the per-label table, one row per class, goes further.

Definitions (the usual multi-class ones):

* accuracy = correct pairs / pairs
* precision(c) = correct c / pairs predicted c, 0 when c is never predicted
* recall(c) = correct c / pairs with actual c
* F1(c) = 2 p r / (p + r), 0 when p + r = 0
* weighted means weight every label that occurs as actual by its share of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The labels of a grid's columns are generated in lists of about this length.
LABELS_PER_LIST = 5_000


def per_label_counts(pairs: DataFrame, actual: str = "actual",
                     predicted: str = "predicted", group_cols: list[str] | None = None
                     ) -> DataFrame:
    """One row per (group, label seen on either side): support, n_predicted and correct."""
    group_cols = group_cols or []
    correct = F.col(actual).eqNullSafe(F.col(predicted)).cast("long")
    sides = pairs.select(*group_cols, F.explode(F.array(
        F.struct(F.col(actual).alias("label"), F.lit(1).cast("long").alias("s"),
                 correct.alias("c"), F.lit(0).cast("long").alias("p")),
        F.struct(F.col(predicted).alias("label"), F.lit(0).cast("long").alias("s"),
                 F.lit(0).cast("long").alias("c"), F.lit(1).cast("long").alias("p")),
    )).alias("x"))
    return (sides.groupBy(*group_cols, F.col("x.label").alias("label"))
            .agg(F.sum("x.s").alias("support"), F.sum("x.p").alias("n_predicted"),
                 F.sum("x.c").alias("correct")))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def per_class_metrics(pairs: DataFrame, actual: str = "actual",
                      predicted: str = "predicted") -> DataFrame:
    """Support, predictions, precision, recall and F1 of every label."""
    c = per_label_counts(pairs, actual, predicted)
    p = _safe_ratio(F.col("correct"), F.col("n_predicted"))
    r = _safe_ratio(F.col("correct"), F.col("support"))
    out = c.select("label", "support", "n_predicted", p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def summary(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
            group_cols: list[str] | None = None) -> DataFrame:
    """Per group (one row without groups): n, accuracy and the weighted metrics."""
    group_cols = group_cols or []
    c = per_label_counts(pairs, actual, predicted, group_cols)
    p = _safe_ratio(F.col("correct"), F.col("n_predicted"))
    r = _safe_ratio(F.col("correct"), F.col("support"))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    n = F.sum("support")
    return c.groupBy(*group_cols).agg(
        n.cast("long").alias("n"),
        F.when(n > 0, F.sum("correct") / n).alias("accuracy"),
        F.when(n > 0, F.sum(p * F.col("support")) / n).alias("weighted_precision"),
        F.when(n > 0, F.sum(r * F.col("support")) / n).alias("weighted_recall"),
        F.when(n > 0, F.sum(f1 * F.col("support")) / n).alias("weighted_f1"),
    )


def accuracy(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted"
             ) -> DataFrame:
    """One row: number of pairs and the share with predicted = actual (null when none)."""
    ok = F.col(actual).eqNullSafe(F.col(predicted)).cast("long")
    return pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(ok).alias("__ok")).select(
        "n_pairs", F.when(F.col("n_pairs") > 0, F.col("__ok") / F.col("n_pairs"))
        .cast("double").alias("accuracy"))


def confusion_matrix(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     group_cols: list[str] | None = None) -> DataFrame:
    """Counts of every (actual, predicted) cell over the union of labels, zeros included.

    With ``group_cols`` there is one square grid per group.  Every label of a
    group meets the lists that hold the group's labels, and the observed counts
    are joined onto the cells; no row or task holds a whole grid.
    """
    group_cols = group_cols or []
    counts = (pairs.groupBy(*group_cols, F.col(actual).alias("actual"),
                            F.col(predicted).alias("predicted"))
              .agg(F.count(F.lit(1)).alias("n")))
    labels = per_label_counts(pairs, actual, predicted, group_cols).select(*group_cols, "label")
    widest = labels.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    lists = widest // LABELS_PER_LIST + 1
    axis = (labels.groupBy(*group_cols, F.pmod(F.xxhash64("label"), F.lit(lists)).alias("list"))
            .agg(F.collect_list(F.struct("label")).alias("axis")))
    grid = (labels.select(*group_cols, F.col("label").alias("actual"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lists - 1).cast("long"))).alias("list"))
            .join(axis, [*group_cols, "list"])
            .select(*group_cols, "actual", F.explode("axis").alias("x"))
            .select(*group_cols, "actual", F.col("x.label").alias("predicted")))
    keys = [grid[c].eqNullSafe(counts[c]) for c in group_cols]
    joined = grid.join(counts, keys + [grid["actual"].eqNullSafe(counts["actual"]),
                                       grid["predicted"].eqNullSafe(counts["predicted"])], "left")
    return joined.select(*[grid[c] for c in group_cols], grid["actual"], grid["predicted"],
                         F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n"))
