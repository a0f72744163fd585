"""Flat and hierarchical text classifiers: fit on labelled text, predict on any text.

Both share the text stages of ``operators.normalize``.  A fitted classifier
keeps its stop list, so it normalises new text exactly as it normalised its
training text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.operators import crossval as cv
from tiertext.operators import naive_bayes as nb
from tiertext.operators.features import CHILD, LEAF, ROOT
from tiertext.operators.normalize import with_term_bag, with_terms
from tiertext.operators.scoring import Scorer, class_scores, predict_in_blocks

TERMS = "__terms"
BAG = "__bag"


@dataclass
class FlatClassifier:
    """Naive Bayes over leaves (parent, child pairs) in one step, with no routing."""
    stop_words: list[str]
    vocab_size: int = 1000
    smoothing: float = 1.0
    parent_col: str = "first_level_label"
    child_col: str = "second_level_label"
    text_col: str = "text"

    def fit(self, df: DataFrame) -> "FittedClassifier":
        docs = labelled(df, self.parent_col, self.child_col)
        return self.fit_bags(with_term_bag(docs, self.stop_words, self.text_col, BAG), BAG)

    def fit_bags(self, docs: DataFrame, bag_col: str) -> "FittedClassifier":
        """Fit on labelled rows whose text is already a bag of normalised terms."""
        return self.fitted(nb.fit(docs, self.settings(), self.parent_col, self.child_col, bag_col))

    def fold_scores(self, docs: DataFrame, bag_col: str, n_folds: int) -> DataFrame:
        """Rows and weighted F1 of each held-out fold (column ``fold`` of ``docs``)."""
        leaves = docs.select(F.lit(f"{LEAF}:").alias("scope"), F.col(self.parent_col).alias("label_parent"),
                             F.col(self.child_col).alias("label"), "fold", F.col(bag_col).alias("bag"))
        return cv.cross_validate(leaves, self.fit_bags(docs, bag_col).model, n_folds).drop("scope")

    def settings(self) -> list[nb.ScopeSettings]:
        return nb.flat_settings(self.vocab_size, self.smoothing)

    def fitted(self, model: nb.NaiveBayesModel) -> "FittedClassifier":
        return FittedClassifier(model, list(self.stop_words), "flat", self.text_col)


@dataclass
class HierarchicalClassifier:
    """A root model over parents and one child model per parent.

    Each child model has its own vocabulary and IDF learned from the rows whose
    true parent it is.  ``overrides`` maps a parent label to its own
    (smoothing, vocabulary size); parents absent from the data are ignored.
    """
    stop_words: list[str]
    root_vocab_size: int = 1000
    child_vocab_size: int = 500
    smoothing: float = 1.0
    child_smoothing: float | None = None
    overrides: dict[str, tuple[float, int]] = field(default_factory=dict)
    parent_col: str = "first_level_label"
    child_col: str = "second_level_label"
    text_col: str = "text"

    def settings(self) -> list[nb.ScopeSettings]:
        return nb.hierarchical_settings(self.root_vocab_size, self.child_vocab_size,
                                        self.smoothing, self.child_smoothing, self.overrides)

    def fit(self, df: DataFrame) -> "FittedClassifier":
        docs = labelled(df, self.parent_col, self.child_col)
        return self.fit_bags(with_term_bag(docs, self.stop_words, self.text_col, BAG), BAG)

    def fit_bags(self, docs: DataFrame, bag_col: str) -> "FittedClassifier":
        """Fit on labelled rows whose text is already a bag of normalised terms."""
        return self.fitted(nb.fit(docs, self.settings(), self.parent_col, self.child_col, bag_col))

    def fitted(self, model: nb.NaiveBayesModel) -> "FittedClassifier":
        return FittedClassifier(model, list(self.stop_words), "hierarchical", self.text_col)


def labelled(df: DataFrame, parent_col: str, child_col: str) -> DataFrame:
    """Rows usable for training: both labels present."""
    return df.where(F.col(parent_col).isNotNull() & F.col(child_col).isNotNull())


@dataclass
class FittedClassifier:
    model: nb.NaiveBayesModel
    stop_words: list[str]
    design: str  # "flat" or "hierarchical"
    text_col: str = "text"
    _scorer: Scorer | None = None

    def scorer(self, spark: SparkSession) -> Scorer:
        if self._scorer is None:
            self._scorer = Scorer(spark, self.model.scopes)
        return self._scorer

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the classifier to a new path; ``store.load`` reads it."""
        from tiertext.operators import store  # it builds on this module

        return store.save(spark, self, path)

    def with_terms(self, df: DataFrame, text_col: str | None = None) -> DataFrame:
        return with_terms(df, self.stop_words, text_col or self.text_col, TERMS)

    def transform(self, df: DataFrame, text_col: str | None = None) -> DataFrame:
        """Append predictions; the flat design adds ``predicted_parent``,
        ``predicted_child``, ``predicted_index`` and ``probability``, the
        hierarchical one ``predicted_parent``, ``parent_probability``,
        ``predicted_child`` and ``child_probability``."""
        return self.predict(self.with_terms(df, text_col)).drop(TERMS)

    def predict(self, staged: DataFrame) -> DataFrame:
        """As ``transform``, for rows that ``with_terms`` has given their terms; these stay."""
        if self.design == "flat":
            cols = ["predicted_parent", "predicted_child", "predicted_index", "probability"]
        else:
            cols = ["predicted_parent", "parent_probability", "predicted_child",
                    "child_probability"]
        if self.model.n_blocks > 1:
            out = self._predict_in_blocks(staged)
        else:
            scorer = self.scorer(staged.sparkSession)
            out = staged.withColumn("__pred", scorer.flat(TERMS, f"{LEAF}:") if self.design == "flat"
                                    else scorer.hierarchical(TERMS, f"{ROOT}:"))
        return out.select(*[c for c in out.columns if c != "__pred"],
                          *[F.col(f"__pred.{c}").alias(c) for c in cols])

    def _predict_in_blocks(self, staged: DataFrame) -> DataFrame:
        """Predictions of a model that is too large to be broadcast at once."""
        if self.design == "flat":
            return predict_in_blocks(staged, self.model, TERMS, F.lit(f"{LEAF}:"))
        routed = (predict_in_blocks(staged, self.model, TERMS, F.lit(f"{ROOT}:"))
                  .withColumnRenamed("__pred", "__root"))
        out = predict_in_blocks(routed, self.model, TERMS,
                                F.concat(F.lit(f"{CHILD}:"), F.col("__root.predicted_child")))
        return out.withColumn("__pred", F.struct(
            F.col("__root.predicted_child").alias("predicted_parent"),
            F.col("__root.probability").alias("parent_probability"),
            F.col("__pred.predicted_child").alias("predicted_child"),
            F.col("__pred.probability").alias("child_probability"))).drop("__root")

    def class_scores(self, df: DataFrame, text_col: str | None = None) -> DataFrame:
        """One row per (input row, class) of the flat model with raw score and probability."""
        scored = class_scores(self.with_terms(df, text_col), self.model, TERMS, f"{LEAF}:").drop(TERMS)
        classes = (self.model.classes.where(F.col("scope") == f"{LEAF}:")
                   .select("label_index", F.col("label_parent").alias("parent_label"),
                           F.col("label").alias("child_label")))
        return scored.join(classes, "label_index").select(
            *df.columns, "parent_label", "child_label", "label_index", "raw", "probability")
