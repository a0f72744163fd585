"""pyspark.ml stages: TF-IDF term weights, and the flat and the two-level classifier.

They have standard Params, copy like any MLlib stage, and save and load by
themselves or inside a ``Pipeline`` or ``PipelineModel``.  So everything from raw
text to prediction is one saved model.  What a stage has learned lies beside its
metadata as Parquet tables, written and read by Spark.  Saving to an existing path
is an error, unless ``write().overwrite()`` asks for it.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.operators import features as fx
from tiertext.operators import store
from tiertext.operators.classifiers import (FittedClassifier, FlatClassifier,
                                            HierarchicalClassifier)
from tiertext.operators.naive_bayes import to_pandas
from tiertext.operators.normalize import with_term_bag
from tiertext.session import stored


class _Writer(MLWriter):
    """Writes a fitted stage: its Params as metadata, then its tables."""

    def __init__(self, stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.save_tables(self.sparkSession, f"{path}/tables")


class _Reader(MLReader):
    """Reads what ``_Writer`` wrote."""

    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind()
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        stage.load_tables(self.sparkSession, f"{path}/tables")
        return stage


class _FittedStage(Model, MLWritable, MLReadable):
    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _TermWeightParams(Params):
    textCol = Param(Params._dummy(), "textCol", "text column",
                    typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "column for the term weights",
                      typeConverter=TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "stop words, matched ignoring case",
                      typeConverter=TypeConverters.toListString)
    vocabSize = Param(Params._dummy(), "vocabSize", "terms kept, the most frequent ones",
                      typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(textCol="text", outputCol="term_weights", stopWords=[], vocabSize=1000)


class TermWeighting(Estimator, _TermWeightParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a vocabulary and its inverse document frequencies from raw text."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "TermWeightsModel":
        bags = with_term_bag(dataset, self.getOrDefault("stopWords"), self.getOrDefault("textCol"), "bag")
        # All rows are one leaf.
        docs = bags.select(F.lit("").alias("parent"), F.lit("").alias("child"), "bag")
        terms = fx.scope_term_stats(fx.leaf_term_stats(docs, "parent", "child"), [fx.LEAF])
        n_docs = fx.scope_doc_counts(fx.leaf_doc_counts(docs, "parent", "child"), [fx.LEAF])
        vocabulary = fx.top_terms(terms, n_docs, self.getOrDefault("vocabSize")).select(
            "term", "term_index", "term_count", "doc_freq", "idf")
        return self._copyValues(TermWeightsModel(stored(vocabulary, "vocabulary")))


class TermWeightsModel(_FittedStage, _TermWeightParams):
    """Adds each text's vocabulary terms with their TF-IDF weights.

    ``outputCol`` is an array of (term, tf, weight) with weight = tf * idf, not
    normalised.  Other terms are ignored; a null text has no terms.  The vocabulary
    has at most ``vocabSize`` rows, so it is broadcast.
    """

    def __init__(self, vocabulary: DataFrame | None = None):
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOrDefault("outputCol")
        bags = with_term_bag(dataset, self.getOrDefault("stopWords"), self.getOrDefault("textCol"), out)
        return bags.withColumn(out, weighted_terms(dataset.sparkSession, self.vocabulary, F.col(out)))

    def copy(self, extra=None) -> "TermWeightsModel":
        that = super().copy(extra)
        that.vocabulary = self.vocabulary
        return that

    def save_tables(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.write.mode("errorifexists").parquet(path)

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.vocabulary = spark.read.parquet(path)


def weighted_terms(spark: SparkSession, vocabulary: DataFrame, bag: Column) -> Column:
    """The vocabulary terms of a bag of terms, each with its weight."""
    known = spark.sparkContext.broadcast(to_pandas(vocabulary.select("term", "idf").orderBy("term")))

    def weigh(bags: pa.Array) -> pa.Array:
        terms, idf = pa.array(known.value["term"], pa.string()), known.value["idf"].to_numpy()
        sizes = pc.fill_null(pc.list_value_length(bags), 0).to_numpy(zero_copy_only=False)
        found = bags.flatten()
        at = pc.index_in(found.field("term"), value_set=terms)
        kept = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
        rows = np.repeat(np.arange(len(sizes)), sizes)[kept]
        tf = found.field("tf").take(pa.array(kept))
        weight = tf.to_numpy(zero_copy_only=False) * idf[at.take(pa.array(kept)).to_numpy(zero_copy_only=False)]
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(sizes)))]).astype(np.int32)
        items = pa.StructArray.from_arrays([found.field("term").take(pa.array(kept)), tf, pa.array(weight, pa.float64())], ["term", "tf", "weight"])
        return pa.ListArray.from_arrays(pa.array(ends), items)

    return F.arrow_udf(weigh, "array<struct<term: string, tf: long, weight: double>>")(bag)


class _TextClassifierParams(Params):
    parentCol = Param(Params._dummy(), "parentCol", "parent label column",
                      typeConverter=TypeConverters.toString)
    childCol = Param(Params._dummy(), "childCol", "child label column",
                     typeConverter=TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "text column",
                    typeConverter=TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "stop words, matched ignoring case",
                      typeConverter=TypeConverters.toListString)
    vocabSize = Param(Params._dummy(), "vocabSize", "vocabulary size (root or flat model)",
                      typeConverter=TypeConverters.toInt)
    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(parentCol="first_level_label", childCol="second_level_label",
                         textCol="text", stopWords=[], vocabSize=1000, smoothing=1.0)


class FlatNaiveBayes(Estimator, _TextClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Naive Bayes over (parent, child) leaves, predicting the leaf in one step."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "TextClassifierModel":
        clf = FlatClassifier(self.getOrDefault("stopWords"), self.getOrDefault("vocabSize"),
                             self.getOrDefault("smoothing"), self.getOrDefault("parentCol"),
                             self.getOrDefault("childCol"), self.getOrDefault("textCol"))
        return TextClassifierModel(clf.fit(dataset))


class HierarchicalNaiveBayes(Estimator, _TextClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """A root model over parents and one child model per parent with its own vocabulary."""

    childVocabSize = Param(Params._dummy(), "childVocabSize", "vocabulary size of child models",
                           typeConverter=TypeConverters.toInt)
    childOverrides = Param(Params._dummy(), "childOverrides",
                           "JSON object: parent -> [smoothing, child vocabulary size]",
                           typeConverter=TypeConverters.toString)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(childVocabSize=500, childOverrides="{}")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "TextClassifierModel":
        overrides = {p: (float(v[0]), int(v[1]))
                     for p, v in json.loads(self.getOrDefault("childOverrides")).items()}
        clf = HierarchicalClassifier(
            self.getOrDefault("stopWords"), self.getOrDefault("vocabSize"),
            self.getOrDefault("childVocabSize"), self.getOrDefault("smoothing"),
            overrides=overrides, parent_col=self.getOrDefault("parentCol"),
            child_col=self.getOrDefault("childCol"), text_col=self.getOrDefault("textCol"))
        return TextClassifierModel(clf.fit(dataset))


class TextClassifierModel(_FittedStage):
    """A fitted flat or two-level classifier; ``transform`` appends its predictions."""

    def __init__(self, fitted: FittedClassifier | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        store.save(spark, self.fitted, path)

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.fitted = store.load(spark, path)

    def copy(self, extra=None) -> "TextClassifierModel":
        that = super().copy(extra)
        that.fitted = self.fitted
        return that
