"""K-fold cross-validation of Naive Bayes scopes by weighted F1, in one pass.

Vocabulary and IDF of each scope are fitted on all of its rows before the
folds are cut (they are the refit model's features), so the fold models
differ only in their class counts and term sums.  Those are aggregated once
per (scope, class, term) with one sum for each fold; the model for held-out
fold f has the sums of the other folds.  All fold models are scopes of one
stored model, and every row is scored by that of its own (scope, fold) in a
single scoring pass.  Weighted F1 per (scope, fold) is one grouped
aggregation.  With one parameter point the refit on all rows is the plain
fit, which the caller keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiertext.operators import metrics as mx
from tiertext.operators.features import explode_bag
from tiertext.operators.naive_bayes import VOCAB_SCHEMA, NaiveBayesModel, model_from_weights
from tiertext.operators.scoring import predict_by_scope
from tiertext.session import stored

FOLDS = 5


def terms_of_bag(bag: Column) -> Column:
    """The term multiset of a bag of words as an array (order by term)."""
    return F.flatten(F.transform(bag, lambda x: F.array_repeat(x["term"], x["tf"].cast("int"))))


def _other_folds(rows: DataFrame, keys: list[str], value: Column, n_folds: int, name: str
                 ) -> DataFrame:
    """Per key and held-out fold, the sum of ``value`` over the other folds, where there is any."""
    sums = [F.sum(F.when(F.col("fold") != f, value)) for f in range(n_folds)]
    return (rows.groupBy(*keys).agg(F.array(*sums).alias("sums"))
            .select(*keys, F.posexplode("sums").alias("fold", name)).where(F.col(name).isNotNull())
            .withColumn("scope", fold_scope()).drop("fold"))


def fold_scope() -> Column:
    """The scope key of a row's held-out fold."""
    return F.concat_ws("|", "scope", F.col("fold").cast("string"))


def fold_models(docs: DataFrame, model: NaiveBayesModel, n_folds: int) -> NaiveBayesModel:
    """The models of every scope that lack one fold each, as scopes of one model."""
    scopes = model.classes.select("scope", "scope_kind", "scope_parent", "smoothing").distinct()
    labels = ["scope", "label_parent", "label"]
    class_docs = _other_folds(docs.join(scopes, "scope"), [*labels, "scope_kind", "scope_parent", "smoothing"],
                              F.lit(1).cast("long"), n_folds, "n_docs")
    folds = F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")
    vocabulary = stored(model.vocabulary.select("*", folds).withColumn("scope", fold_scope())
                        .select(*VOCAB_SCHEMA.names), "fold-vocabularies")
    terms = docs.select(*labels, "fold", explode_bag("bag")).where(F.col("term").isNotNull())
    in_vocab = terms.join(model.vocabulary.select("scope", "term", "idf"), ["scope", "term"])
    weights = _other_folds(in_vocab, [*labels, "term", "idf"], F.col("tf"), n_folds, "n").select(
        *labels, "term", (F.col("n") * F.col("idf")).alias("weight"))
    return model_from_weights(class_docs, vocabulary, weights)


def cross_validate(docs: DataFrame, model: NaiveBayesModel, n_folds: int = FOLDS
                   ) -> DataFrame:
    """Weighted F1 of every (scope, fold) of ``model``'s scopes.

    ``docs`` has one row per (document, scope it trains): ``scope`` (a scope of
    ``model``), ``label_parent``, ``label``, ``fold`` and ``bag``.
    Returns (scope, fold, n_rows, weighted_f1) for every scope and fold,
    n_rows 0 and weighted_f1 null for an empty fold.
    """
    folds = fold_models(docs, model, n_folds)
    rows = docs.select("scope", "fold", "label_parent", "label", terms_of_bag(F.col("bag")).alias("terms"))
    scored = predict_by_scope(rows, folds, "terms", fold_scope()).withColumnRenamed("__pred", "p")
    # Stored, so the metrics below do not score again.
    pairs = stored(scored.select(
        "scope", "fold",
        F.struct(F.col("label_parent").alias("p"), F.col("label").alias("c")).alias("actual"),
        F.struct(F.col("p.predicted_parent").alias("p"), F.col("p.predicted_child").alias("c"))
        .alias("predicted")), "fold-pairs")
    f1 = grouped_weighted_f1(pairs, ["scope", "fold"])
    grid = (model.classes.select("scope").distinct()
            .select("scope", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")))
    return (grid.join(f1, ["scope", "fold"], "left")
            .select("scope", F.col("fold").cast("int").alias("fold"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    "weighted_f1"))


def grouped_weighted_f1(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows and weighted F1 per group of (actual, predicted) pairs."""
    return mx.summary(pairs, group_cols=group_cols).select(
        *group_cols, F.col("n").alias("n_rows"), "weighted_f1")
