"""Saving and loading fitted classifiers as Parquet tables.

A saved classifier is a folder of the model's three tables (``classes``,
``vocabulary`` with IDF, ``weights``), the stop list it normalises text
with, and a one-row ``meta`` table with its design.  The tables are copied by
Spark, so a model of any size can be saved.  Saving never overwrites:
an existing path is an error and is left as it was.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tiertext.operators import naive_bayes as nb
from tiertext.operators.classifiers import FittedClassifier
from tiertext.session import path_exists


def save(spark: SparkSession, fitted: FittedClassifier, path: str) -> str:
    """Write ``fitted`` under a new ``path``; raise if the path already exists."""
    path = path.rstrip("/")
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; a saved model is never overwritten")
    tables = {
        "classes": fitted.model.classes,
        "vocabulary": fitted.model.vocabulary,
        "weights": fitted.model.weights,
        "stop_words": spark.createDataFrame([(w,) for w in fitted.stop_words], "word string"),
        "meta": spark.createDataFrame([(fitted.design, fitted.text_col)],
                                      "design string, text_col string"),
    }
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{path}/{name}")
    return path


def load(spark: SparkSession, path: str) -> FittedClassifier:
    """Read a classifier written by ``save``."""
    path = path.rstrip("/")
    model = nb.NaiveBayesModel(spark.read.schema(nb.CLASS_SCHEMA).parquet(f"{path}/classes"),
                               spark.read.schema(nb.VOCAB_SCHEMA).parquet(f"{path}/vocabulary"),
                               spark.read.schema(nb.WEIGHT_SCHEMA).parquet(f"{path}/weights"))
    stops = sorted(r["word"] for r in spark.read.parquet(f"{path}/stop_words").collect())
    meta = spark.read.parquet(f"{path}/meta").first()
    return FittedClassifier(model, stops, meta["design"], meta["text_col"])
