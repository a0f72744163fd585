"""End-to-end experiments: sample a corpus, split it, train, and report quality.

Each experiment is one entry point that takes a corpus (a whole-file scan
of one or more corpus roots, stored or live), an output folder and its
settings.  It draws the balanced sample, splits it about 70/30 at random,
fits vocabulary, IDF and Naive Bayes on the training side, cross-validates
the model by weighted F1 (one parameter point, so predictions are those of
the refit model), scores the validation side, and writes its reports to
the output folder: the fold scores, the confusion matrix of every level
(partitioned by level) and the fitted vocabulary or model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.operators import crossval as cv
from tiertext.operators import metrics as mx
from tiertext.operators import normalize as nz
from tiertext.operators import sampling as sp
from tiertext.operators import store
from tiertext.operators.classifiers import FlatClassifier, HierarchicalClassifier
from tiertext.operators.features import CHILD, LEAF, ROOT
from tiertext.plans import corpus as pc
from tiertext.sources import corpus as cp
from tiertext.plans.evaluation import level_pairs, summarise_levels
from tiertext.plans.posts import load_stop_words
from tiertext.session import ship_package, stored, work_path
from tiertext.sources import tables


@dataclass
class Settings:
    per_class: int = 1000
    seed: int = 42
    train_share: float = 0.7
    vocab_size: int = 1000
    child_vocab_size: int = 500
    smoothing: float = 1.0
    folds: int = 5


LABELS = ("parent", "child")


def prepare(files: DataFrame | str, settings: Settings) -> DataFrame:
    """Sampled, labelled records with their split side; records without a child are left out."""
    files = cp.as_scan(files)
    sample = pc.sample_corpus_per_class(files, settings.per_class, settings.seed)
    sample = sample.where(F.col("child").isNotNull())
    side = sp.split_column((settings.train_share, 1 - settings.train_share), settings.seed,
                           ["file_id", "record_no"])
    return sample.withColumn("split", side)


def _sizes(data: DataFrame) -> DataFrame:
    return data.agg(
        F.count(F.lit(1)).cast("double").alias("n_sample"),
        F.sum((F.col("split") == "train").cast("long")).cast("double").alias("n_train"),
        F.sum((F.col("split") == "validation").cast("long")).cast("double")
        .alias("n_validation"))


def _folds(fitted, bags: DataFrame, scopes: list[tuple[str, object, object]],
           settings: Settings) -> DataFrame:
    """Fold scores of the fitted scopes; ``scopes`` gives (scope key, label parent, label)."""
    parts = []
    for key, label_parent, label in scopes:
        parts.append(F.struct(key.alias("scope"), label_parent.alias("label_parent"),
                              label.alias("label")))
    per_scope = bags.select("file_id", "record_no", "bag", F.explode(F.array(*parts)).alias("s"))
    docs = per_scope.select(
        F.col("s.scope").alias("scope"), F.col("s.label_parent").alias("label_parent"),
        F.col("s.label").alias("label"),
        F.pmod(F.xxhash64(F.lit("fold"), F.lit(settings.seed), F.col("s.scope"), "file_id",
                          "record_no"), F.lit(settings.folds)).cast("int").alias("fold"), "bag")
    return cv.cross_validate(docs, fitted.model, settings.folds)


def _leaf_pairs(pred: DataFrame) -> DataFrame:
    return pred.select(
        F.struct(F.col("parent").alias("parent"), F.col("child").alias("child")).alias("actual"),
        F.struct(F.col("predicted_parent").alias("parent"),
                 F.col("predicted_child").alias("child")).alias("predicted"))


def _flat_matrix(matrix: DataFrame) -> DataFrame:
    return matrix.select(F.col("actual.parent").alias("actual_parent"),
                         F.col("actual.child").alias("actual_child"),
                         F.col("predicted.parent").alias("predicted_parent"),
                         F.col("predicted.child").alias("predicted_child"), "n")


def _metrics_rows(data: DataFrame, pairs: DataFrame) -> DataFrame:
    """(metric, value) rows: sample sizes, accuracy and weighted precision."""
    sizes = _sizes(data).select(F.expr(
        "stack(3, 'n_sample', n_sample, 'n_train', n_train, 'n_validation', n_validation) "
        "AS (metric, value)"))
    quality = mx.summary(pairs).select(F.expr(
        "stack(2, 'accuracy', accuracy, 'weighted_precision', weighted_precision) "
        "AS (metric, value)"))
    return sizes.unionByName(quality)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_flat(files: DataFrame | str, stop_words: list[str], out_dir: str,
             settings: Settings = Settings()) -> DataFrame:
    """Flat leaf classifier: (metric, value) rows; reports written under ``out_dir``.

    ``files`` is a corpus scan or the root path (or glob) of a corpus folder.
    """
    files = cp.as_scan(files)
    spark = files.sparkSession
    data = prepare(files, settings).persist()
    try:
        train = data.where(F.col("split") == "train")
        valid = data.where(F.col("split") == "validation")
        bags = nz.with_term_bag(train, stop_words, "text").persist()
        fitted = FlatClassifier(stop_words, settings.vocab_size, settings.smoothing,
                                *LABELS).fit_bags(bags, "bag")
        _write(_folds(fitted, bags, [(F.lit(f"{LEAF}:"), F.col("parent"), F.col("child"))],
                      settings), f"{out_dir}/folds")
        bags.unpersist()
        _write(fitted.model.vocabulary.select("term", "term_index", "term_count",
                                               "doc_freq", "idf"),
               f"{out_dir}/vocabulary")
        # The validation records are scored once; all reports come from the stored pairs.
        pairs = stored(_leaf_pairs(fitted.transform(valid)), "leaf-pairs")
        _write(_flat_matrix(mx.confusion_matrix(pairs)), f"{out_dir}/confusion_matrix")
        return _write(_metrics_rows(data, pairs), f"{out_dir}/metrics")
    finally:
        data.unpersist()


def _hierarchical_scopes():
    none = F.lit(None).cast("string")
    return [(F.lit(f"{ROOT}:"), none, F.col("parent")),
            (F.concat(F.lit(f"{CHILD}:"), F.col("parent")), none, F.col("child"))]


def run_hierarchical(files: DataFrame | str, stop_words: list[str], out_dir: str,
                     settings: Settings = Settings()) -> DataFrame:
    """Two-level classifier: one row per level; reports and model written under ``out_dir``.

    ``files`` is a corpus scan or the root path (or glob) of a corpus folder.
    """
    files = cp.as_scan(files)
    spark = files.sparkSession
    data = prepare(files, settings).persist()
    try:
        train = data.where(F.col("split") == "train")
        valid = data.where(F.col("split") == "validation")
        bags = nz.with_term_bag(train, stop_words, "text").persist()
        fitted = HierarchicalClassifier(stop_words, settings.vocab_size,
                                        settings.child_vocab_size, settings.smoothing,
                                        parent_col="parent", child_col="child") \
            .fit_bags(bags, "bag")
        _write(_folds(fitted, bags, _hierarchical_scopes(), settings), f"{out_dir}/folds")
        bags.unpersist()
        store.save(spark, fitted, f"{out_dir}/model")
        pairs = stored(level_pairs(fitted.transform(valid), "parent", "child"), "level-pairs")
        # Both levels' matrices in one grouped pass, one folder per level.
        matrix = mx.confusion_matrix(pairs, group_cols=["level"])
        matrix.select("level", F.col("actual.parent").alias("actual_parent"),
                      F.col("actual.child").alias("actual_child"),
                      F.col("predicted.parent").alias("predicted_parent"),
                      F.col("predicted.child").alias("predicted_child"), "n") \
            .write.mode("errorifexists").partitionBy("level").parquet(f"{out_dir}/confusion_matrix")
        return _write(summarise_levels(pairs), f"{out_dir}/levels")
    finally:
        data.unpersist()


def run_comparison(files: DataFrame | str, stop_words: list[str], out_dir: str,
                   settings: Settings = Settings()) -> DataFrame:
    """Flat and two-level classifiers on one sample and split, one row per (design, level).

    ``files`` is a corpus scan or the root path (or glob) of a corpus folder.
    """
    data = prepare(cp.as_scan(files), settings).persist()
    try:
        train = data.where(F.col("split") == "train")
        valid = data.where(F.col("split") == "validation")
        flat = FlatClassifier(stop_words, settings.vocab_size, settings.smoothing,
                              *LABELS).fit(train)
        hier = HierarchicalClassifier(stop_words, settings.vocab_size,
                                      settings.child_vocab_size, settings.smoothing,
                                      parent_col="parent", child_col="child").fit(train)
        cols = ["parent", "child", "predicted_parent", "predicted_child"]
        both = (flat.transform(valid).select(F.lit("flat").alias("design"), *cols)
                .unionByName(hier.transform(valid).select(F.lit("hierarchical").alias("design"),
                                                          *cols)))
        return _write(_design_levels(both), f"{out_dir}/comparison")
    finally:
        data.unpersist()


def _design_levels(both: DataFrame) -> DataFrame:
    """n, accuracy and weighted precision per (design, level), in one grouped pass."""
    leaf = F.struct(F.col("parent").alias("parent"), F.col("child").alias("child"))
    leaf_pred = F.struct(F.col("predicted_parent").alias("parent"),
                         F.col("predicted_child").alias("child"))
    levels = F.array(
        F.struct(F.lit("parent").alias("level"), F.col("parent").alias("a"),
                 F.col("predicted_parent").alias("p")),
        F.struct(F.lit("child").alias("level"), F.to_json(leaf).alias("a"),
                 F.to_json(leaf_pred).alias("p")))
    pairs = both.select("design", F.explode(levels).alias("x")).select(
        "design", F.col("x.level").alias("level"), F.col("x.a").alias("actual"),
        F.col("x.p").alias("predicted"))
    return mx.summary(pairs, group_cols=["design", "level"]).select(
        "design", "level", "n", "accuracy", "weighted_precision")


# ---- jobs over the stored corpus scan -------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    ship_package(spark)
    return tables.corpus_files(spark, data_dir), load_stop_words(spark, data_dir)


def flat_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat experiment over the stored corpus scan, reports under the work folder."""
    files, stops = _inputs(spark, data_dir)
    return run_flat(files, stops, work_path(spark, "flat-experiment"))


def hierarchical_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-level experiment over the stored corpus scan, reports under the work folder."""
    files, stops = _inputs(spark, data_dir)
    return run_hierarchical(files, stops, work_path(spark, "hierarchical-experiment"))


def flat_vs_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both designs on one sample and split of the stored corpus scan."""
    files, stops = _inputs(spark, data_dir)
    return run_comparison(files, stops, work_path(spark, "flat-vs-hierarchical"))
