"""Jobs over the labelled posts table: text stages, features and classifiers.

Every job takes a SparkSession and the folder holding the stored tables, and
returns a DataFrame.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, NaiveBayes, OneVsRest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.functions import text as tx
from tiertext.operators import crossval as cv
from tiertext.operators import features as fx
from tiertext.operators import naive_bayes as nb
from tiertext.operators import normalize as nz
from tiertext.operators import sampling as sp
from tiertext.operators import store
from tiertext.operators.classifiers import (FlatClassifier, HierarchicalClassifier, labelled)
from tiertext.operators.features import CHILD, LEAF, ROOT
from tiertext.operators.estimators import EstimatorClassifier
from tiertext.operators.selection import selected
from tiertext.operators.labels import decode_labels, index_labels
from tiertext.session import ship_package, spread, stored, work_path
from tiertext.sources import tables

PARENT, CHILD_LABEL = "first_level_label", "second_level_label"
POST_KEYS = ["message_id", PARENT, CHILD_LABEL, "ingested_at"]
VOCAB_SIZE = 1000
CHILD_VOCAB_SIZE = 500


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled posts, spread over the cores when the stored table is one split."""
    ship_package(spark)
    return spread(tables.tagged_posts(spark, data_dir))


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop list as distinct lower-cased words (size-checked)."""
    return nz.stop_word_list(tables.stop_words(spark, data_dir))


# ---- text stages -------------------------------------------------------------

def stopword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of the stop-word list, compared exactly."""
    return nz.stopword_table(tables.stop_words(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text lower-cased and split at ASCII whitespace."""
    posts = load_posts(spark, data_dir)
    return posts.select(*POST_KEYS, tx.tokenize("text").alias("tokens"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tokens with punctuation removed from both ends."""
    posts = load_posts(spark, data_dir)
    return posts.select(*POST_KEYS, tx.strip_punctuation(tx.tokenize("text")).alias("tokens"))


def filter_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tokens made only of ASCII letters, apostrophes, colons and hyphens."""
    posts = load_posts(spark, data_dir)
    return posts.select(*POST_KEYS, tx.word_tokens("text").alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's word tokens without stop words (ignoring case)."""
    posts = load_posts(spark, data_dir)
    stops = load_stop_words(spark, data_dir)
    return nz.with_content_tokens(posts, stops).select(*POST_KEYS, "tokens")


def porter_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct content token with its Porter stem and the posts holding it."""
    posts = load_posts(spark, data_dir)
    stops = load_stop_words(spark, data_dir)
    return nz.token_stems(nz.with_content_tokens(posts, stops))


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts with their final term list in ``terms``."""
    posts = load_posts(spark, data_dir)
    return nz.with_terms(posts, load_stop_words(spark, data_dir))


def normalized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's final term list: the stems of its content tokens, in order."""
    return post_terms(spark, data_dir).select(*POST_KEYS, "terms")


# ---- vocabulary and weights over all posts -------------------------------------

def post_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts with their bag of final terms in ``bag``."""
    posts = load_posts(spark, data_dir)
    return nz.with_term_bag(posts, load_stop_words(spark, data_dir))


def fit_vocabulary(docs: DataFrame, k: int = VOCAB_SIZE) -> DataFrame:
    """Top-k terms over all rows of ``docs`` (with ``bag``) and their IDF."""
    leaf_terms = fx.leaf_term_stats(docs, PARENT, CHILD_LABEL, "bag")
    leaf_docs = fx.leaf_doc_counts(docs, PARENT, CHILD_LABEL)
    return fx.top_terms(fx.scope_term_stats(leaf_terms, [LEAF]),
                        fx.scope_doc_counts(leaf_docs, [LEAF]), k)


def vocabulary_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k terms with most occurrences over all posts, ranked."""
    vocab = fit_vocabulary(post_bags(spark, data_dir))
    return vocab.select("term", "term_index", "term_count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every vocabulary term over all posts."""
    vocab = fit_vocabulary(post_bags(spark, data_dir))
    return vocab.select("term", "doc_freq", "idf")


def _weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = post_bags(spark, data_dir).select(*POST_KEYS, "bag")
    # The vocabulary holds at most VOCAB_SIZE terms: it is fitted once, held as a
    # small table and broadcast to the pass that weights every post.
    fitted = nb.to_pandas(fit_vocabulary(docs).select("term", "idf"))
    vocab = F.broadcast(spark.createDataFrame(pa.Table.from_pandas(fitted, preserve_index=False)))
    bag = fx.with_bag(docs, "bag")
    return bag.join(vocab, "term").select(*POST_KEYS, "term", "tf",
                                          (F.col("tf") * F.col("idf")).alias("weight"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every vocabulary term in each post."""
    return _weighted_terms(spark, data_dir).select(*POST_KEYS, "term", "tf")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every vocabulary term in each post."""
    return _weighted_terms(spark, data_dir)


# ---- labels ---------------------------------------------------------------------

def label_dictionary(posts: DataFrame) -> DataFrame:
    """Label indices of the root, every parent and all leaves, over labelled rows."""
    leaf_docs = fx.leaf_doc_counts(labelled(posts, PARENT, CHILD_LABEL), PARENT, CHILD_LABEL)
    return index_labels(fx.class_doc_counts(leaf_docs, [ROOT, CHILD, LEAF]))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label indices at the root, inside each parent and over all leaves."""
    d = label_dictionary(load_posts(spark, data_dir))
    return d.select("scope_kind", "scope_parent", "label_parent", "label", "label_index",
                    "n_docs")


# ---- flat model -------------------------------------------------------------------

def flat_classifier(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE,
                    smoothing: float = 1.0):
    """The flat leaf classifier fitted on every labelled post."""
    posts = load_posts(spark, data_dir)
    est = FlatClassifier(load_stop_words(spark, data_dir), vocab_size, smoothing)
    return est.fit(posts)


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priors and likelihoods of the flat leaf model trained on all labelled posts."""
    model = flat_classifier(spark, data_dir).model
    params = model.parameters()
    return params.select(F.col("label_parent").alias("parent_label"),
                         F.col("label").alias("child_label"), "label_index", "log_prior",
                         "term", "log_likelihood")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score and probability of every leaf class for every post."""
    fitted = flat_classifier(spark, data_dir)
    posts = load_posts(spark, data_dir).select(*POST_KEYS, "text")
    return fitted.class_scores(posts).select(*POST_KEYS, "parent_label", "child_label",
                                             "label_index", "raw", "probability")


def flat_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat model's predicted leaf of every post."""
    fitted = flat_classifier(spark, data_dir)
    posts = load_posts(spark, data_dir).select(*POST_KEYS, "text")
    return fitted.transform(posts).select(*POST_KEYS, "predicted_parent", "predicted_child",
                                          "predicted_index", "probability")


# ---- hierarchical model ---------------------------------------------------------------

def two_level_settings(spark: SparkSession, data_dir: str,
                       overrides: dict[str, tuple[float, int]] | None = None
                       ) -> HierarchicalClassifier:
    """The two-level classifier with the stored stop list, not yet fitted."""
    return HierarchicalClassifier(load_stop_words(spark, data_dir), VOCAB_SIZE, CHILD_VOCAB_SIZE,
                                  1.0, overrides=dict(overrides or {}))


def hierarchical_classifier(spark: SparkSession, data_dir: str,
                            overrides: dict[str, tuple[float, int]] | None = None):
    """The two-level classifier fitted on every labelled post."""
    return two_level_settings(spark, data_dir, overrides).fit(load_posts(spark, data_dir))


def hierarchical_parameters(model: nb.NaiveBayesModel) -> DataFrame:
    params = model.parameters()
    return params.select("scope_kind", "scope_parent", "label", "label_index", "log_prior",
                         "term", "log_likelihood")


def hierarchical_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priors and likelihoods of the root model and of every parent's child model."""
    return hierarchical_parameters(hierarchical_classifier(spark, data_dir).model)


# Settings of the child-override job: parent -> (smoothing, child vocabulary size).
CHILD_OVERRIDES = {"radio": (0.8, 300), "garden": (2.0, 50)}


def hierarchical_fit_child_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-level model with its own smoothing and vocabulary size for chosen parents."""
    model = hierarchical_classifier(spark, data_dir, CHILD_OVERRIDES).model
    return hierarchical_parameters(model)


def per_parent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parent's own vocabulary (top 500 terms) with its IDF."""
    model = hierarchical_classifier(spark, data_dir).model
    vocab = model.vocabulary.where(F.col("scope_kind") == CHILD)
    return vocab.select(F.col("scope_parent").alias("parent"), "term", "term_index",
                        "term_count", "doc_freq", "idf")


HIER_COLUMNS = ["predicted_parent", "parent_probability", "predicted_child", "child_probability"]


def hierarchical_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted parent of every post, then its child from that parent's model."""
    fitted = hierarchical_classifier(spark, data_dir)
    posts = load_posts(spark, data_dir).select(*POST_KEYS, "text")
    return fitted.transform(posts).select(*POST_KEYS, *HIER_COLUMNS)




# ---- samples and splits of the posts ------------------------------------------------

POST_COLUMNS = ["message_id", PARENT, CHILD_LABEL, "text", "posted_at", "ingested_at"]
# Columns that decide a post's split side: its content and arrival, not its labels.
SPLIT_HASH_COLUMNS = ["message_id", "text", "posted_at", "ingested_at"]
SEED = 42


def sample_per_class(spark: SparkSession, data_dir: str, per_class: int = 1000,
                     seed: int = SEED) -> DataFrame:
    """Per parent, a budget of ``per_class`` posts shared equally among its child labels."""
    posts = labelled(load_posts(spark, data_dir), PARENT, CHILD_LABEL)
    return sp.sample_strata(posts, [PARENT], [PARENT, CHILD_LABEL], per_class, seed,
                            POST_COLUMNS).select(*POST_COLUMNS)


def sample_per_subclass(spark: SparkSession, data_dir: str, n: int = 100,
                        seed: int = SEED) -> DataFrame:
    """At most ``n`` random posts of every (parent, child) label pair."""
    posts = labelled(load_posts(spark, data_dir), PARENT, CHILD_LABEL)
    return sp.sample_per_stratum(posts, [PARENT, CHILD_LABEL], n, seed,
                                 POST_COLUMNS).select(*POST_COLUMNS)


def train_validation_split(spark: SparkSession, data_dir: str,
                           weights: tuple[float, float] = (0.7, 0.3),
                           seed: int = SEED) -> DataFrame:
    """Every post with ``split`` = 'train' (about 70%) or 'validation'."""
    posts = load_posts(spark, data_dir)
    return posts.select(*POST_COLUMNS,
                        sp.split_column(weights, seed, SPLIT_HASH_COLUMNS).alias("split"))


# ---- label decoding ------------------------------------------------------------------

def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every labelled post's leaf with the leaf dictionary, then decode it back."""
    posts = labelled(load_posts(spark, data_dir), PARENT, CHILD_LABEL)
    leaf = label_dictionary(posts).where(F.col("scope_kind") == LEAF)
    codes = leaf.select(F.col("label_parent").alias("__p"), F.col("label").alias("__c"),
                        "label_index")
    encoded = posts.join(codes, (posts[PARENT] == codes["__p"])
                         & (posts[CHILD_LABEL] == codes["__c"]), "left")
    decoded = decode_labels(encoded.select(*POST_KEYS, "label_index"), leaf, "label_index",
                            f"{LEAF}:")
    return decoded.select(*POST_KEYS, "label_index", "decoded_parent", "decoded_child")


# ---- cross-validation ------------------------------------------------------------------

FOLD_HASH_COLUMNS = ["message_id", "text", "posted_at", "ingested_at"]


def _materialised(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a small result under the work folder and read it back."""
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 5,
                   seed: int = SEED, path: str | None = None) -> DataFrame:
    """5-fold weighted F1 of the flat model; the model refitted on all rows is saved.

    It goes to ``path`` (default: a new folder).  The posts are stemmed once: the fit
    and the folds share one stored bag table.
    """
    stops = load_stop_words(spark, data_dir)
    posts = labelled(load_posts(spark, data_dir), PARENT, CHILD_LABEL)
    bags = stored(nz.with_term_bag(posts, stops).select(
        PARENT, CHILD_LABEL, sp.fold_column(n_folds, seed, FOLD_HASH_COLUMNS).alias("fold"),
        "bag"), "post-bags")
    fitted = FlatClassifier(stops, VOCAB_SIZE, 1.0).fit_bags(bags, "bag")
    fitted.save(spark, path or work_path(spark, "flat-model"))
    docs = bags.select(F.lit(f"{LEAF}:").alias("scope"), F.col(PARENT).alias("label_parent"),
                       F.col(CHILD_LABEL).alias("label"), "fold", "bag")
    result = cv.cross_validate(docs, fitted.model, n_folds)
    return _materialised(spark, result.select("fold", "n_rows", "weighted_f1"), "cv")


def hierarchical_cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 5,
                                seed: int = SEED) -> DataFrame:
    """5-fold weighted F1 of the root model and of every parent's child model."""
    stops = load_stop_words(spark, data_dir)
    posts = labelled(load_posts(spark, data_dir), PARENT, CHILD_LABEL)

    def trained(scope: Column, label: str) -> Column:
        """A scope that a post trains, with the post's label and fold there."""
        fold = F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), scope, *FOLD_HASH_COLUMNS), F.lit(n_folds))
        return F.struct(scope.alias("scope"), F.col(label).alias("label"), fold.cast("int").alias("fold"))

    # Each post trains two scopes: the root (its parent) and its parent's child model.
    # Folds depend on the text; they are stored in its place.
    bags = stored(nz.with_term_bag(posts, stops).select(
        PARENT, CHILD_LABEL, "bag",
        F.array(trained(F.lit(f"{ROOT}:"), PARENT),
                trained(F.concat(F.lit(f"{CHILD}:"), F.col(PARENT)), CHILD_LABEL)).alias("scopes")), "post-bags")
    fitted = HierarchicalClassifier(stops, VOCAB_SIZE, CHILD_VOCAB_SIZE, 1.0).fit_bags(bags, "bag")
    docs = bags.select("bag", F.explode("scopes").alias("s")).select(
        "s.scope", F.lit(None).cast("string").alias("label_parent"), "s.label", "s.fold", "bag")
    result = cv.cross_validate(docs, fitted.model, n_folds)
    kind = F.substring_index(F.col("scope"), ":", 1)
    parent = F.when(kind == CHILD, F.expr("substring(scope, length('child:') + 1)"))
    out = result.select(kind.alias("scope_kind"), parent.alias("scope_parent"), "fold",
                        "n_rows", "weighted_f1")
    return _materialised(spark, out, "hierarchical-cv")


# ---- saved models and previews -----------------------------------------------------------

def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the two-level model, save it to a new path, load it back and score all posts."""
    fitted = hierarchical_classifier(spark, data_dir)
    target = path or work_path(spark, "hierarchical-model")
    store.save(spark, fitted, target)
    loaded = store.load(spark, target)
    posts = load_posts(spark, data_dir).select(*POST_KEYS, "text")
    return loaded.transform(posts).select(*POST_KEYS, *HIER_COLUMNS)


PREVIEW_ROWS = 100
PREVIEW_WIDTH = 20


def preview(predictions: DataFrame, text_col: str = "text", width: int = PREVIEW_WIDTH
            ) -> Column:
    """A one-line prefix of the text: CR and LF removed, first ``width`` characters."""
    return F.substring(F.translate(F.col(text_col), "\r\n", ""), 1, width)


def prediction_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` posts by arrival with a text snippet, true and predicted leaf."""
    fitted = flat_classifier(spark, data_dir)
    order = [F.col(c).asc_nulls_last() for c in ("ingested_at", "message_id", PARENT,
                                                 CHILD_LABEL)]
    # The preview is a top-n report: only its rows are scored.
    first = load_posts(spark, data_dir).orderBy(*order).limit(n)
    scored = fitted.transform(first.select(*POST_KEYS, "text"))
    return scored.select("ingested_at", "message_id", preview(scored).alias("snippet"), PARENT,
                         CHILD_LABEL, "predicted_parent", "predicted_child")


# ---- other MLlib estimators over the same features ----------------------------------------

def estimator_classify(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    """Predict every post's leaf with ``estimator`` trained on all labelled posts."""
    posts = load_posts(spark, data_dir)
    clf = EstimatorClassifier(estimator, load_stop_words(spark, data_dir), VOCAB_SIZE)
    fitted = clf.fit(posts)
    return fitted.transform(posts.select(*POST_KEYS, "text")).select(
        *POST_KEYS, "predicted_parent", "predicted_child", "predicted_index")


# Binary models of a one-vs-rest classifier fitted at the same time.
OVR_PARALLELISM = 8


def default_candidates(stop_words: list[str]) -> dict:
    """Naive Bayes with two settings, and one-vs-rest over Naive Bayes."""
    one_vs_rest = OneVsRest(classifier=NaiveBayes(smoothing=0.8), parallelism=OVR_PARALLELISM)
    return {"nb_1.0": FlatClassifier(stop_words, 1000, 1.0), "nb_0.8": FlatClassifier(stop_words, 300, 0.8),
            "ovr_nb_0.8": EstimatorClassifier(one_vs_rest, stop_words, 300)}


def estimator_selection(spark: SparkSession, data_dir: str, candidates: dict | None = None,
                        path: str | None = None, n_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Compare classifiers on the labelled posts by cross-validation and keep the best one.

    The best candidate is fitted on all labelled posts and saved under ``path``
    (default: a new folder).
    """
    stops = load_stop_words(spark, data_dir)
    posts = labelled(load_posts(spark, data_dir), PARENT, CHILD_LABEL)
    bags = nz.with_term_bag(posts, stops).select(
        PARENT, CHILD_LABEL, sp.fold_column(n_folds, seed, FOLD_HASH_COLUMNS).alias("fold"), "bag")
    return selected(bags, "bag", candidates or default_candidates(stops), n_folds,
                    path or work_path(spark, "selected-classifier"))


def custom_estimator_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat classifier with one-vs-rest over Naive Bayes as its estimator."""
    # The binary models are independent, so several are fitted at once.
    ovr = OneVsRest(classifier=NaiveBayes(smoothing=1.0), parallelism=OVR_PARALLELISM)
    return estimator_classify(spark, data_dir, ovr)


def one_vs_rest_logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest logistic regression over the flat model's TF-IDF features."""
    lr = LogisticRegression(maxIter=20, regParam=0.01)
    # The binary models are independent, so several are fitted at once.
    return estimator_classify(spark, data_dir,
                              OneVsRest(classifier=lr, parallelism=OVR_PARALLELISM))


# ---- reference SQL (DuckDB) over the stored tables, for tests --------------------------------

STOPWORD_TABLE_SQL = "SELECT DISTINCT word FROM stop_words"

LABEL_INDEX_SQL = """
WITH t AS (SELECT * FROM tagged_posts WHERE second_level_label IS NOT NULL),
c AS (
  SELECT 'root' AS scope_kind, NULL::VARCHAR AS scope_parent, NULL::VARCHAR AS label_parent,
         first_level_label AS label, count(*) AS n_docs
  FROM t GROUP BY first_level_label
  UNION ALL
  SELECT 'child', first_level_label, NULL, second_level_label, count(*)
  FROM t GROUP BY first_level_label, second_level_label
  UNION ALL
  SELECT 'leaf', NULL, first_level_label, second_level_label, count(*)
  FROM t GROUP BY first_level_label, second_level_label)
SELECT scope_kind, scope_parent, label_parent, label,
       CAST(row_number() OVER (PARTITION BY scope_kind, scope_parent
                               ORDER BY n_docs DESC, label_parent, label) - 1 AS INTEGER)
         AS label_index,
       n_docs
FROM c
"""


def child_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms kept by the child vocabularies of two or more parents.

    A term that separates children inside several parents is a likely source
    of misrouting: its weight differs per parent.  One row per such term:
    the parents (sorted), their number, and the range of its IDF.
    """
    model = hierarchical_classifier(spark, data_dir).model
    vocab = model.vocabulary.where(F.col("scope_kind") == CHILD)
    return (vocab.groupBy("term")
            .agg(F.count(F.lit(1)).alias("n_parents"),
                 F.sort_array(F.collect_list("scope_parent")).alias("parents"),
                 F.min("idf").alias("min_idf"), F.max("idf").alias("max_idf"))
            .where(F.col("n_parents") >= 2))
