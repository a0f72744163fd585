"""Multinomial Naive Bayes over TF-IDF weights, fitted for many scopes at once.

For a scope with K classes and a vocabulary of V terms, smoothing l:

    log_prior(c)         = ln((n_c + l) / (N + K * l))
    log_likelihood(c, t) = ln((S(c, t) + l) / (sum_t S(c, t) + V * l))
    S(c, t)              = summed TF-IDF weight of t over the documents of class c
                         = idf(t) * occurrences of t in class c

The flat model is the single ``leaf`` scope.  The hierarchical model is the
``root`` scope plus one ``child`` scope per parent, each with its own
vocabulary and IDF.  All scopes come out of one grouped fit over the shared
per-leaf term statistics, so the number of jobs does not grow with the number
of parents.

A model is three stored Spark tables: classes, vocabulary, and the weight of
every term that a class has.  A term that it lacks has weight 0, so the tables
grow with the distinct (class, term) pairs and not with their grid.  Nothing of
a fit passes through the driver, whatever the number of classes.  Scoring takes
the model into memory as arrays, whole if it is small and else class block by
class block (see ``operators.scoring``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiertext.operators import features as fx
from tiertext.operators.features import CHILD, LEAF, ROOT, SCOPE
from tiertext.operators.labels import index_labels
from tiertext.session import stored

# Most cells (classes x vocabulary) of a model that are broadcast at once for
# scoring: 20M doubles, about 160 MB.
MAX_BLOCK_CELLS = 20_000_000
# Classes are dealt to blocks in runs of at most this share of a block.
RUNS_PER_BLOCK = 16


@dataclass
class ScopeSettings:
    """Vocabulary size and smoothing of one scope kind, with per-parent overrides."""
    kind: str
    vocab_size: int
    smoothing: float = 1.0
    overrides: dict[str, tuple[float, int]] = field(default_factory=dict)


@dataclass
class ScopeModel:
    scope: str
    kind: str
    parent: str | None
    smoothing: float
    label_parents: list
    labels: list
    indices: np.ndarray
    n_docs: np.ndarray
    log_prior: np.ndarray
    terms: list
    term_count: np.ndarray
    doc_freq: np.ndarray
    idf: np.ndarray
    log_likelihood: np.ndarray  # K x V

    @property
    def n_classes(self) -> int:
        return len(self.labels)


CLASS_SCHEMA = T.StructType([
    T.StructField(SCOPE, T.StringType()), T.StructField("scope_kind", T.StringType()),
    T.StructField("scope_parent", T.StringType()), T.StructField("label_parent", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("label_index", T.IntegerType()),
    T.StructField("n_docs", T.LongType()), T.StructField("log_prior", T.DoubleType()),
    T.StructField("smoothing", T.DoubleType()), T.StructField("n_terms", T.LongType()),
    T.StructField("total_weight", T.DoubleType()),
])
VOCAB_SCHEMA = T.StructType([
    T.StructField(SCOPE, T.StringType()), T.StructField("scope_kind", T.StringType()),
    T.StructField("scope_parent", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("term_index", T.IntegerType()), T.StructField("term_count", T.LongType()),
    T.StructField("doc_freq", T.LongType()), T.StructField("idf", T.DoubleType()),
])
WEIGHT_SCHEMA = T.StructType([
    T.StructField(SCOPE, T.StringType()), T.StructField("label_index", T.IntegerType()),
    T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType()),
])


@dataclass
class NaiveBayesModel:
    """A fitted model as tables; see the schemas above for their columns."""
    classes: DataFrame
    vocabulary: DataFrame
    weights: DataFrame

    def parameters(self) -> DataFrame:
        """One row per (scope, class, vocabulary term): prior and likelihood."""
        grid = self.classes.join(self.vocabulary.select(SCOPE, "term"), SCOPE)
        weight = F.coalesce("weight", F.lit(0.0))
        theta = F.log((weight + F.col("smoothing"))
                      / (F.col("total_weight") + F.col("n_terms") * F.col("smoothing")))
        return (grid.join(self.weights, [SCOPE, "label_index", "term"], "left")
                .withColumn("log_likelihood", theta).drop("weight"))

    @cached_property
    def n_cells(self) -> int:
        """Cells of the grid of classes and vocabulary terms over all scopes."""
        return self.classes.agg(F.sum("n_terms")).first()[0] or 0

    @property
    def n_blocks(self) -> int:
        """Blocks of classes that scoring takes into memory one after another."""
        return 1 if self.n_cells <= MAX_BLOCK_CELLS else -(-2 * self.n_cells // MAX_BLOCK_CELLS)

    def block(self, number: int) -> dict[str, ScopeModel]:
        """The scopes with the classes of one block, as arrays.

        The classes of a scope are dealt out in short runs, so blocks hold about
        half of ``MAX_BLOCK_CELLS`` each.
        """
        if self.n_blocks == 1:
            return _arrays(self.classes, self.vocabulary, self.weights)
        run = F.floor(F.col("label_index") * F.col("n_terms") * RUNS_PER_BLOCK / MAX_BLOCK_CELLS)
        classes = self.classes.where(F.pmod(F.xxhash64(SCOPE, run), F.lit(self.n_blocks)) == number)
        return _arrays(classes, self.vocabulary.join(classes.select(SCOPE), SCOPE, "left_semi"),
                       self.weights.join(classes.select(SCOPE, "label_index"),
                                         [SCOPE, "label_index"], "left_semi"))

    @cached_property
    def scopes(self) -> dict[str, ScopeModel]:
        """All scopes as arrays, for models of one block."""
        if self.n_blocks > 1:
            raise ValueError(f"{self.n_cells} cells are more than one block of {MAX_BLOCK_CELLS}")
        return self.block(0)

    def scope(self, kind: str, parent: str | None = None) -> ScopeModel:
        return self.scopes[f"{kind}:{parent or ''}"]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small DataFrame through Arrow."""
    return df.toArrow().to_pandas()


def _none(x):
    """Pandas turns missing labels into NaN; the arrays keep them as None."""
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else x


def _arrays(classes: DataFrame, vocabulary: DataFrame, weights: DataFrame) -> dict[str, ScopeModel]:
    """The scopes of model tables, or of a block of them, with dense likelihoods."""
    terms_of = {s: g.sort_values("term_index") for s, g in to_pandas(vocabulary).groupby(SCOPE)}
    weights_of = dict(list(to_pandas(weights).groupby(SCOPE)))
    out = {}
    for scope, rows in to_pandas(classes).groupby(SCOPE):
        rows = rows.sort_values("label_index")
        vocab = terms_of.get(scope)
        terms = [] if vocab is None else list(vocab["term"])
        weight = np.zeros((len(rows), len(terms)))
        if (held := weights_of.get(scope)) is not None:
            row = np.searchsorted(rows["label_index"].to_numpy(), held["label_index"].to_numpy())
            weight[row, pd.Index(terms).get_indexer(held["term"])] = held["weight"].to_numpy()
        first, lam = rows.iloc[0], float(rows["smoothing"].iloc[0])
        total = rows["total_weight"].to_numpy()[:, None] + len(terms) * lam
        with np.errstate(divide="ignore"):
            theta = np.log((weight + lam) / total) if terms else weight
        numbers = {c: np.zeros(0) if vocab is None else vocab[c].to_numpy()
                   for c in ("term_count", "doc_freq", "idf")}
        out[scope] = ScopeModel(
            scope=scope, kind=first["scope_kind"], parent=_none(first["scope_parent"]), smoothing=lam,
            label_parents=[_none(x) for x in rows["label_parent"]],
            labels=[_none(x) for x in rows["label"]], indices=rows["label_index"].to_numpy(),
            n_docs=rows["n_docs"].to_numpy(), log_prior=rows["log_prior"].to_numpy(), terms=terms,
            log_likelihood=theta, **numbers)
    return out


def _per_scope(settings: list[ScopeSettings], attr: str) -> tuple[Column, float]:
    """An expression giving each scope its vocabulary size or smoothing."""
    expr = None
    largest = 0.0
    for s in settings:
        default = s.vocab_size if attr == "k" else s.smoothing
        largest = max(largest, default)
        value = F.lit(default)
        if s.overrides:
            pairs = []
            for parent, (smooth, k) in sorted(s.overrides.items()):
                v = k if attr == "k" else smooth
                largest = max(largest, v)
                pairs += [F.lit(parent), F.lit(v)]
            value = F.coalesce(F.create_map(*pairs)[F.col("scope_parent")], value)
        cond = F.col("scope_kind") == s.kind
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr, largest


def model_from_weights(class_docs: DataFrame, vocabulary: DataFrame, class_weights: DataFrame
                       ) -> NaiveBayesModel:
    """Store the model of every scope in ``class_docs``.

    ``class_docs`` has a row per class: scope, scope_kind, scope_parent,
    label_parent, label, n_docs and smoothing.  ``vocabulary`` must be stored.
    ``class_weights`` has scope, label_parent, label, term and weight, for the
    terms that a class has.
    """
    # A struct compares missing labels as equal, unlike a join on the columns themselves.
    name = F.struct("label_parent", "label").alias("class")
    indexed = index_labels(class_docs).withColumn("class", name)
    weights = stored(
        class_weights.select(SCOPE, name, "term", "weight")
        .join(indexed.select(SCOPE, "class", "label_index"), [SCOPE, "class"])
        .select(*WEIGHT_SCHEMA.names), "model-weights")
    totals = weights.groupBy(SCOPE, "label_index").agg(F.sum("weight").alias("total_weight"))
    sizes = vocabulary.groupBy(SCOPE).agg(F.count(F.lit(1)).alias("n_terms"))
    scope, lam = Window.partitionBy(SCOPE), F.col("smoothing")
    prior = F.log((F.col("n_docs") + lam)
                  / (F.sum("n_docs").over(scope) + F.count(F.lit(1)).over(scope) * lam))
    classes = (indexed.withColumn("log_prior", prior)
               .join(totals, [SCOPE, "label_index"], "left").join(sizes, SCOPE, "left")
               .withColumns({"total_weight": F.coalesce("total_weight", F.lit(0.0)),
                             "n_terms": F.coalesce("n_terms", F.lit(0))}))
    return NaiveBayesModel(stored(classes.select(*CLASS_SCHEMA.names), "model-classes"),
                           vocabulary, weights)


def fit_counts(leaf_docs: DataFrame, leaf_terms: DataFrame, settings: list[ScopeSettings]
               ) -> NaiveBayesModel:
    """Fit every scope of ``settings`` from counts per leaf.

    ``leaf_docs`` and ``leaf_terms`` are as ``features.leaf_doc_counts`` and
    ``features.leaf_term_stats`` give them.  Counts of several corpora add up to
    the counts of their union, so a model can grow without its old documents.
    """
    kinds = [s.kind for s in settings]
    k_col, max_k = _per_scope(settings, "k")
    vocabulary = stored(
        fx.top_terms(fx.scope_term_stats(leaf_terms, kinds), fx.scope_doc_counts(leaf_docs, kinds),
                     k_col, int(max_k)).select(*VOCAB_SCHEMA.names), "model-vocabulary")
    rows = fx.class_term_counts(leaf_terms, kinds)
    class_weights = (rows.join(vocabulary.select(SCOPE, "term", "idf"), [SCOPE, "term"])
                     .groupBy(SCOPE, "label_parent", "label", "term")
                     .agg((F.sum("occurrences") * F.first("idf")).alias("weight")))
    smoothing, _ = _per_scope(settings, "smoothing")
    class_docs = (fx.class_doc_counts(leaf_docs, kinds)
                  .withColumn("smoothing", smoothing.cast("double")))
    return model_from_weights(class_docs, vocabulary, class_weights)


def fit(docs: DataFrame, settings: list[ScopeSettings], parent_col: str = "parent",
        child_col: str = "child", bag_col: str = "bag") -> NaiveBayesModel:
    """Fit every scope of ``settings`` on ``docs``.

    ``docs`` has one row per training document with its two labels and its
    bag of normalised terms (``array<struct<term, tf>>``).  The text is read once,
    for the term statistics per leaf; all else works on those.
    """
    leaf_docs = fx.leaf_doc_counts(docs, parent_col, child_col).persist()
    leaf_terms = fx.leaf_term_stats(docs, parent_col, child_col, bag_col).persist()
    try:
        model = fit_counts(leaf_docs, leaf_terms, settings)
        if model.classes.isEmpty():
            raise ValueError("no labelled rows to fit on")
        return model
    finally:
        leaf_terms.unpersist()
        leaf_docs.unpersist()


def flat_settings(vocab_size: int = 1000, smoothing: float = 1.0) -> list[ScopeSettings]:
    """Settings of the flat model: one leaf scope."""
    return [ScopeSettings(LEAF, vocab_size, smoothing)]


def hierarchical_settings(root_vocab_size: int = 1000, child_vocab_size: int = 500,
                          smoothing: float = 1.0, child_smoothing: float | None = None,
                          overrides: dict[str, tuple[float, int]] | None = None
                          ) -> list[ScopeSettings]:
    """Root and child settings; ``overrides`` maps a parent to (smoothing, vocab size)."""
    return [ScopeSettings(ROOT, root_vocab_size, smoothing),
            ScopeSettings(CHILD, child_vocab_size,
                          smoothing if child_smoothing is None else child_smoothing,
                          dict(overrides or {}))]
