"""Term statistics, vocabularies, IDF and TF-IDF weights.

The expensive step is one aggregation of the normalised text into per-leaf
term statistics ``(parent, child, term, occurrences, n_docs)``.  Its map-side
partial aggregation shrinks each task's output to the distinct
(leaf, term) pairs it saw.  Every scope that a model needs (the whole
collection, one parent, or leaves) is then a cheap re-aggregation of that
table, so the text is read and normalised once however many scopes are
fitted.

A *scope* is one model's training population:

* ``root``  - all documents, classes are parent labels;
* ``child`` - the documents of one parent (``scope_parent``), classes are child labels;
* ``leaf``  - all documents, classes are (parent, child) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROOT, CHILD, LEAF = "root", "child", "leaf"
SCOPE = "scope"  # internal non-null key: kind and parent


def scope_key(kind: Column | str, parent: Column | None = None) -> Column:
    """The key of a scope: its kind and parent."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    parent = F.lit(None).cast("string") if parent is None else parent
    return F.concat(kind, F.lit(":"), F.coalesce(parent, F.lit("")))


def explode_bag(bag_col: str):
    """Generator of a bag's ``(term, tf)`` rows.

    The outer form is used (an empty bag gives one null row, which callers
    drop): an inner generator makes Spark infer a ``size(bag) > 0`` filter
    and push it below earlier stages, which would evaluate the Python
    stemming UDF a second time there.
    """
    return F.inline_outer(bag_col)


def with_bag(df: DataFrame, bag_col: str = "bag") -> DataFrame:
    """Explode each row's bag of words into ``(term, tf)``, one row per distinct term."""
    return (df.select("*", explode_bag(bag_col)).where(F.col("term").isNotNull())
            .drop(bag_col))


def leaf_doc_counts(docs: DataFrame, parent_col: str, child_col: str) -> DataFrame:
    """Documents per leaf, documents without any term included."""
    return (docs.groupBy(F.col(parent_col).alias("parent"), F.col(child_col).alias("child"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def leaf_term_stats(docs: DataFrame, parent_col: str, child_col: str,
                    bag_col: str = "bag") -> DataFrame:
    """Per leaf and term: total occurrences and the number of documents holding it.

    ``bag_col`` holds each document's distinct terms with their counts, so a
    document adds one row per distinct term; the partial aggregation before
    the shuffle cuts every task's output to its distinct (leaf, term) pairs.
    """
    bag = docs.select(F.col(parent_col).alias("parent"), F.col(child_col).alias("child"),
                      explode_bag(bag_col)).where(F.col("term").isNotNull())
    return (bag.groupBy("parent", "child", "term")
            .agg(F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("n_docs")))


def added_counts(counts: DataFrame) -> DataFrame:
    """Counts per leaf, or per leaf and term, of several corpora added up."""
    sums = [c for c in ("occurrences", "n_docs") if c in counts.columns]
    return (counts.groupBy(*[c for c in counts.columns if c not in sums])
            .agg(*[F.sum(c).alias(c) for c in sums]))


def _scope_columns(kind: str) -> tuple[Column, Column, Column, Column]:
    """(scope, scope_parent, label_parent, label) expressions over leaf columns."""
    if kind == ROOT:
        return (scope_key(ROOT), F.lit(None).cast("string"), F.lit(None).cast("string"),
                F.col("parent"))
    if kind == CHILD:
        return (scope_key(CHILD, F.col("parent")), F.col("parent"), F.lit(None).cast("string"),
                F.col("child"))
    if kind == LEAF:
        return (scope_key(LEAF), F.lit(None).cast("string"), F.col("parent"), F.col("child"))
    raise ValueError(f"unknown scope kind {kind!r}")


def scope_term_stats(leaf_terms: DataFrame, kinds: list[str]) -> DataFrame:
    """Term count and document frequency per scope."""
    parts = []
    for kind in kinds:
        scope, scope_parent, _, _ = _scope_columns(kind)
        parts.append(
            leaf_terms.groupBy(scope.alias(SCOPE), F.lit(kind).alias("scope_kind"),
                               scope_parent.alias("scope_parent"), "term")
            .agg(F.sum("occurrences").alias("term_count"), F.sum("n_docs").alias("doc_freq")))
    return _union(parts)


def scope_doc_counts(leaf_docs: DataFrame, kinds: list[str]) -> DataFrame:
    """Number of documents per scope."""
    parts = []
    for kind in kinds:
        scope, scope_parent, _, _ = _scope_columns(kind)
        parts.append(leaf_docs.groupBy(scope.alias(SCOPE), F.lit(kind).alias("scope_kind"),
                                       scope_parent.alias("scope_parent"))
                     .agg(F.sum("n_docs").alias("scope_docs")))
    return _union(parts)


def class_doc_counts(leaf_docs: DataFrame, kinds: list[str]) -> DataFrame:
    """Documents per class of each scope."""
    parts = []
    for kind in kinds:
        scope, scope_parent, label_parent, label = _scope_columns(kind)
        parts.append(leaf_docs.groupBy(scope.alias(SCOPE), F.lit(kind).alias("scope_kind"),
                                       scope_parent.alias("scope_parent"),
                                       label_parent.alias("label_parent"), label.alias("label"))
                     .agg(F.sum("n_docs").alias("n_docs")))
    return _union(parts)


def class_term_counts(leaf_terms: DataFrame, kinds: list[str]) -> DataFrame:
    """Occurrences of terms in the classes of each scope; the rows of one class are not yet added up."""
    parts = []
    for kind in kinds:
        scope, _, label_parent, label = _scope_columns(kind)
        parts.append(leaf_terms.select(scope.alias(SCOPE), label_parent.alias("label_parent"),
                                       label.alias("label"), "term", "occurrences"))
    return _union(parts)


# Terms of a scope are spread over this many buckets for the first top-k pass.
TOP_K_BUCKETS = 256


def top_terms(term_stats: DataFrame, scope_docs: DataFrame | None, k: int | Column,
              max_k: int | None = None) -> DataFrame:
    """The k most frequent terms of every scope with their IDF.

    Terms rank by total occurrences, then by term in code-point order; the
    0-based rank is ``term_index``.  ``idf = ln((N + 1) / (doc_freq + 1))`` with
    N the documents of the scope, empty ones included (without ``scope_docs``
    the IDF is left to the caller).  ``k`` may be a column (per-scope sizes);
    ``max_k`` is then the largest value.

    The ranking runs in two passes so that no task sorts a whole scope's
    vocabulary: first the top ``max_k`` inside each (scope, term bucket), then
    the top k of a scope among at most ``TOP_K_BUCKETS * max_k`` candidates.
    The result is exact, because a scope's top k terms are among the top k of
    the bucket each of them falls in.
    """
    bound = max_k if max_k is not None else k
    if not isinstance(bound, int):
        raise ValueError("max_k is required when k is a column")
    k_col = F.lit(k) if isinstance(k, int) else k
    by_count = [F.col("term_count").desc(), F.col("term").asc()]
    bucketed = term_stats.withColumn(
        "__bucket", F.pmod(F.xxhash64("term"), F.lit(TOP_K_BUCKETS)))
    first = (bucketed
             .withColumn("__rank", F.row_number().over(
                 Window.partitionBy(SCOPE, "__bucket").orderBy(*by_count)))
             .where(F.col("__rank") <= F.lit(bound)).drop("__rank", "__bucket"))
    ranked = (first.withColumn("__rank", F.row_number().over(
        Window.partitionBy(SCOPE).orderBy(*by_count)))
        .where(F.col("__rank") <= k_col))
    cols = [SCOPE, "scope_kind", "scope_parent", "term",
            (F.col("__rank") - 1).cast("int").alias("term_index"), "term_count", "doc_freq"]
    if scope_docs is None:
        return ranked.select(*cols)
    # One row per scope; Spark broadcasts it when its measured size allows.
    with_n = ranked.join(scope_docs.select(SCOPE, "scope_docs"), SCOPE)
    return with_n.select(
        SCOPE, "scope_kind", "scope_parent", "term",
        (F.col("__rank") - 1).cast("int").alias("term_index"),
        "term_count", "doc_freq",
        F.log((F.col("scope_docs") + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
