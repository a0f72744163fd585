"""Jobs that save a fitted model and apply the loaded copy to the records of corpus files.

The models are ``pyspark.ml`` pipelines from raw text to the result, so a copy
needs nothing but its folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.operators.classifiers import labelled
from tiertext.operators.ml import HierarchicalNaiveBayes, TermWeighting
from tiertext.plans import posts as pp
from tiertext.session import spread, stored, work_path
from tiertext.sources import corpus as cp
from tiertext.sources import tables


def _saved_and_loaded(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new path and give back the copy that lies there."""
    model.save(path)
    return PipelineModel.load(path)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.labelled_records(spread(tables.corpus_files(spark, data_dir)))


def apply_saved_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """TF-IDF weights of corpus records with the vocabulary and IDF learned from the posts.

    The fitted weights are saved under ``path`` (default: a new folder) and loaded
    before they are applied, so a corpus never influences its own weights.
    """
    weighting = TermWeighting(stopWords=pp.load_stop_words(spark, data_dir), vocabSize=pp.VOCAB_SIZE)
    fitted = Pipeline(stages=[weighting]).fit(pp.load_posts(spark, data_dir))
    loaded = _saved_and_loaded(fitted, path or work_path(spark, "term-weights"))
    weighted = loaded.transform(_records(spark, data_dir).select("file_id", "record_no", "text"))
    # The outer generator keeps Spark from evaluating the text stages twice.
    return weighted.select("file_id", "record_no", F.inline_outer("term_weights")).where("term is not null")


def audit_labels(files: DataFrame, model: PipelineModel) -> DataFrame:
    """Per corpus file, how its records' predicted topics agree with the label in its name.

    Rows (file_id, parent, n_records, n_agreeing, top_parent, top_child, n_top); the
    top topic is the one given to most records, ties to the first in order.
    Every record's prediction is written under the work folder first.
    """
    records = cp.labelled_records(files).select("file_id", "record_no", "parent", "text")
    topics = stored(model.transform(records).select(
        "file_id", "record_no", "parent", "predicted_parent", "predicted_child"), "record-topics")
    agrees = F.col("predicted_parent").eqNullSafe(F.col("parent")).cast("long")
    per_topic = topics.groupBy("file_id", "predicted_parent", "predicted_child").agg(
        F.count("*").alias("n"), F.sum(agrees).alias("n_agreeing"))
    top = F.min(F.struct((-F.col("n")).alias("rank"), "predicted_parent", "predicted_child"))
    per_file = per_topic.groupBy("file_id").agg(
        F.sum("n").alias("n_records"), F.sum("n_agreeing").alias("n_agreeing"), top.alias("top"))
    none = F.lit(0).cast("long")
    return cp.path_labels(files).select("file_id", "parent").join(per_file, "file_id", "left").select(
        "file_id", "parent", F.coalesce("n_records", none).alias("n_records"),
        F.coalesce("n_agreeing", none).alias("n_agreeing"),
        F.col("top.predicted_parent").alias("top_parent"),
        F.col("top.predicted_child").alias("top_child"),
        F.coalesce(-F.col("top.rank"), none).alias("n_top"))


def corpus_label_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Check the topic labels of the stored corpus files with a saved two-level classifier.

    It is trained on the labelled posts and saved under ``path`` (default: a new
    folder); only the loaded copy scores.
    """
    classifier = HierarchicalNaiveBayes(
        parentCol=pp.PARENT, childCol=pp.CHILD_LABEL, stopWords=pp.load_stop_words(spark, data_dir),
        vocabSize=pp.VOCAB_SIZE, childVocabSize=pp.CHILD_VOCAB_SIZE)
    fitted = Pipeline(stages=[classifier]).fit(
        labelled(pp.load_posts(spark, data_dir), pp.PARENT, pp.CHILD_LABEL))
    loaded = _saved_and_loaded(fitted, path or work_path(spark, "topic-classifier"))
    return audit_labels(spread(tables.corpus_files(spark, data_dir)), loaded)
