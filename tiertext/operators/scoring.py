"""Vectorised Naive Bayes scoring of term arrays.

The fitted model is broadcast and each Arrow batch of term arrays is scored
with numpy: terms are mapped to global term ids with one hash lookup per batch
(and to each scope's columns by a sorted search), and the scores of all classes
are one matrix product of the rows' term counts and the classes' weights.
Repeated terms add up naturally, so no per-row term counting is needed.
Rows are scored where they are, without a shuffle, and hierarchical routing
(root prediction, then the child model of the predicted parent) happens in the
same pass.

A model that is too large for one broadcast is scored block by block of its
classes.  Each pass gives every row the best class of the block and the log of
the block's summed scores; these two merge into the best class of all blocks
and its probability (``predict_in_blocks``, ``class_scores``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.operators.naive_bayes import NaiveBayesModel, ScopeModel
from tiertext.session import stored


def _payload(models: dict[str, ScopeModel]) -> dict:
    """Plain arrays describing every scope, ready to pickle and broadcast.

    Terms of all scopes share one global id space; each scope keeps only the
    sorted global ids of its own terms with their columns, so the payload
    grows with the model (classes x vocabulary per scope), never with the
    number of scopes times the union of vocabularies.
    """
    all_terms = sorted({t for m in models.values() for t in m.terms})
    index = {t: i for i, t in enumerate(all_terms)}
    scopes = {}
    for key, m in models.items():
        ids = np.array([index[t] for t in m.terms], dtype=np.int64)
        order = np.argsort(ids)
        weights = (m.log_likelihood * m.idf[None, :] if len(m.terms)
                   else np.zeros((m.n_classes, 0)))
        scopes[key] = {
            "gids": ids[order], "cols": order.astype(np.int64),
            "weights": np.ascontiguousarray(weights, dtype=np.float64),
            "prior": np.asarray(m.log_prior, dtype=np.float64),
            "labels": list(m.labels), "label_parents": list(m.label_parents),
            "indices": np.asarray(m.indices, dtype=np.int32),
        }
    return {"terms": all_terms, "scopes": scopes}


def _prepared(bc) -> dict:
    """The broadcast payload with its Arrow term array, built once per worker."""
    got = getattr(bc, "_tiertext_prepared", None)
    if got is None:
        payload = bc.value
        got = dict(payload)
        got["term_array"] = pa.array(payload["terms"], type=pa.string())
        bc._tiertext_prepared = got
    return got


def _pairs(arr: pa.Array, prepared: dict) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, row of each known term occurrence, global term id of it)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    lengths = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths.astype(np.int64))
    flat = arr.flatten()
    if len(flat) == 0 or len(prepared["terms"]) == 0:
        return n, rows[:0], np.zeros(0, dtype=np.int64)
    gid = pc.index_in(flat, value_set=prepared["term_array"])
    gid_np = pc.fill_null(gid, -1).to_numpy(zero_copy_only=False).astype(np.int64)
    keep = gid_np >= 0
    return n, rows[keep], gid_np[keep]


def _raw_scores(scope: dict, n: int, rows: np.ndarray, gids: np.ndarray) -> np.ndarray:
    raw = np.tile(scope["prior"], (n, 1))
    known, width = scope["gids"], scope["weights"].shape[1]
    if len(gids) and width:
        pos = np.minimum(np.searchsorted(known, gids), len(known) - 1)
        ok = known[pos] == gids
        cells = rows[ok] * width + scope["cols"][pos[ok]]
        counts = np.bincount(cells, minlength=n * width).reshape(n, width)
        raw += counts.astype(np.float64) @ scope["weights"].T
    return raw


# Largest score block (rows x classes, or rows x terms) held at once while predicting a batch.
SCORE_BLOCK_CELLS = 500_000


def _best(scope: dict, n: int, rows: np.ndarray, gids: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Top class of each row, its raw score, and the log of all classes' summed scores.

    ``rows`` is sorted, so a block of rows is a contiguous run of pairs; the
    block size keeps the arrays within ``SCORE_BLOCK_CELLS`` however many
    classes and terms the model has.
    """
    step = max(1, SCORE_BLOCK_CELLS // max(1, *scope["weights"].shape))
    top = np.zeros(n, dtype=np.int64)
    score, log_sum = np.full(n, np.nan), np.full(n, np.nan)
    for start in range(0, n, step):
        end = min(n, start + step)
        lo, hi = np.searchsorted(rows, [start, end])
        raw = _raw_scores(scope, end - start, rows[lo:hi] - start, gids[lo:hi])
        top[start:end], p, _ = _softmax_top(raw)
        if raw.shape[1]:
            score[start:end] = raw[np.arange(len(raw)), top[start:end]]
            log_sum[start:end] = score[start:end] - np.log(p)
    return top, score, log_sum


def _predict(scope: dict, n: int, rows: np.ndarray, gids: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Top class and its probability per row."""
    top, score, log_sum = _best(scope, n, rows, gids)
    return top, np.exp(score - log_sum)


def _softmax_top(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predicted index (lowest on ties), its probability, and all probabilities."""
    if raw.shape[1] == 0:
        n = raw.shape[0]
        return np.zeros(n, dtype=np.int64), np.full(n, np.nan), raw
    top = np.argmax(raw, axis=1)
    shifted = np.exp(raw - raw[np.arange(len(raw)), top][:, None])
    probs = shifted / shifted.sum(axis=1, keepdims=True)
    return top, probs[np.arange(len(raw)), top], probs


def _label_array(values: list, idx: np.ndarray) -> pa.Array:
    arr = np.asarray(values, dtype=object)
    return pa.array(arr[idx] if len(arr) else [None] * len(idx), type=pa.string())


FLAT_TYPE = ("predicted_index int, predicted_parent string, predicted_child string, "
             "probability double")
SCORES_TYPE = "label_index array<int>, raw array<double>, log_sum double"
PARTIAL_TYPE = ("predicted_index int, predicted_parent string, predicted_child string, "
                "score double, log_sum double")
HIER_TYPE = ("predicted_parent string, parent_probability double, predicted_child string, "
             "child_probability double")


def _flat_fn(bc, scope_key: str):
    def score(arr: pa.Array) -> pa.Array:
        prep = _prepared(bc)
        scope = prep["scopes"][scope_key]
        n, rows, gids = _pairs(arr, prep)
        top, top_p = _predict(scope, n, rows, gids)
        return pa.StructArray.from_arrays(
            [pa.array(top.astype(np.int32)), _label_array(scope["label_parents"], top),
             _label_array(scope["labels"], top), pa.array(top_p, type=pa.float64())],
            names=["predicted_index", "predicted_parent", "predicted_child", "probability"])
    return score


def _scores_fn(bc, scope_key: str):
    def score(arr: pa.Array) -> pa.Array:
        prep = _prepared(bc)
        scope = prep["scopes"][scope_key]
        n, rows, gids = _pairs(arr, prep)
        raw = _raw_scores(scope, n, rows, gids)
        top, p, _ = _softmax_top(raw)
        k = raw.shape[1]
        offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32)) if k else pa.array(np.zeros(n + 1, dtype=np.int32))
        log_sum = raw[np.arange(n), top] - np.log(p) if k else p
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(np.tile(scope["indices"], n))),
             pa.ListArray.from_arrays(offsets, pa.array(raw.reshape(-1), type=pa.float64())),
             pa.array(log_sum, type=pa.float64())], names=["label_index", "raw", "log_sum"])
    return score


def _split_by(group_of_row: np.ndarray, rows: np.ndarray, gids: np.ndarray):
    """Split a batch by a per-row group value, in O(n log n).

    Yields ``(value, row indices, local row of each pair, global id of each
    pair)`` for every group; pairs keep their row order, so local rows stay
    sorted as ``_predict`` needs.
    """
    n = len(group_of_row)
    if n == 0:
        return
    order = np.argsort(group_of_row, kind="stable")
    values, starts = np.unique(group_of_row[order], return_index=True)
    ends = np.append(starts[1:], n)
    rank = np.empty(n, dtype=np.int64)
    for s, e in zip(starts, ends):
        rank[order[s:e]] = np.arange(e - s)
    pair_group = group_of_row[rows]
    p_order = np.argsort(pair_group, kind="stable")
    p_sorted = pair_group[p_order]
    p_starts = np.searchsorted(p_sorted, values, "left")
    p_ends = np.searchsorted(p_sorted, values, "right")
    for v, s, e, ps, pe in zip(values, starts, ends, p_starts, p_ends):
        idx = p_order[ps:pe]
        yield v, order[s:e], rank[rows[idx]], gids[idx]


def _hier_fn(bc, root_key: str):
    def score(arr: pa.Array) -> pa.Array:
        prep = _prepared(bc)
        scopes = prep["scopes"]
        root = scopes[root_key]
        n, rows, gids = _pairs(arr, prep)
        top, top_p = _predict(root, n, rows, gids)
        parents = np.asarray(root["labels"], dtype=object)[top] if n else np.zeros(0, dtype=object)
        child_label = np.full(n, None, dtype=object)
        child_p = np.full(n, np.nan)
        for pi, sel, local_rows, local_gids in _split_by(top, rows, gids):
            scope = scopes.get(f"child:{root['labels'][pi]}")
            if scope is None or len(scope["labels"]) == 0:
                continue
            c_top, c_p = _predict(scope, len(sel), local_rows, local_gids)
            child_label[sel] = np.asarray(scope["labels"], dtype=object)[c_top]
            child_p[sel] = c_p
        return pa.StructArray.from_arrays(
            [pa.array(parents, type=pa.string()), pa.array(top_p, type=pa.float64()),
             pa.array(child_label, type=pa.string()),
             pa.array(child_p, type=pa.float64(), from_pandas=True)],
            names=["predicted_parent", "parent_probability", "predicted_child",
                   "child_probability"])
    return score


class Scorer:
    """Column functions that score a term-array column with broadcast scopes."""

    def __init__(self, spark: SparkSession, scopes: dict[str, ScopeModel]):
        self._bc = spark.sparkContext.broadcast(_payload(scopes))

    def flat(self, terms: str, scope_key: str = "leaf:") -> Column:
        return F.arrow_udf(_flat_fn(self._bc, scope_key), FLAT_TYPE)(F.col(terms))

    def scores(self, terms: str, scope_key: str = "leaf:") -> Column:
        return F.arrow_udf(_scores_fn(self._bc, scope_key), SCORES_TYPE)(F.col(terms))

    def hierarchical(self, terms: str, root_key: str = "root:") -> Column:
        return F.arrow_udf(_hier_fn(self._bc, root_key), HIER_TYPE)(F.col(terms))

    def by_scope(self, terms: str, scope_key: str) -> Column:
        """Best class of each row among those of the scope that its ``scope_key`` names.

        ``score`` and ``log_sum`` are null where these scopes lack the row's.
        """
        return F.arrow_udf(_by_scope_fn(self._bc), PARTIAL_TYPE)(F.col(terms), F.col(scope_key))

    def release(self) -> None:
        self._bc.unpersist()


def _by_scope_fn(bc):
    def score(arr: pa.Array, scope_keys: pa.Array) -> pa.Array:
        prep = _prepared(bc)
        n, rows, gids = _pairs(arr, prep)
        index = np.zeros(n, dtype=np.int32)
        parents, labels = np.full(n, None, dtype=object), np.full(n, None, dtype=object)
        best, log_sum = np.full(n, np.nan), np.full(n, np.nan)
        names, codes = np.unique(np.asarray(scope_keys.to_pylist(), dtype=object).astype(str),
                                 return_inverse=True)
        for code, sel, local_rows, local_gids in _split_by(codes, rows, gids):
            scope = prep["scopes"].get(str(names[code]))
            if scope is None or len(scope["labels"]) == 0:
                continue
            top, best[sel], log_sum[sel] = _best(scope, len(sel), local_rows, local_gids)
            index[sel] = scope["indices"][top]
            parents[sel] = np.asarray(scope["label_parents"], dtype=object)[top]
            labels[sel] = np.asarray(scope["labels"], dtype=object)[top]
        return pa.StructArray.from_arrays(
            [pa.array(index), pa.array(parents, type=pa.string()), pa.array(labels, type=pa.string()),
             pa.array(best, type=pa.float64(), from_pandas=True),
             pa.array(log_sum, type=pa.float64(), from_pandas=True)],
            names=["predicted_index", "predicted_parent", "predicted_child", "score", "log_sum"])
    return score


ROW, SCOPE_KEY = "__row", "__scope_key"


def _numbered(df: DataFrame, terms: str, scope: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` stored with a number for each row, and what the scorer needs of it."""
    rows = stored(df.withColumns({SCOPE_KEY: scope, ROW: F.monotonically_increasing_id()}), "rows-to-score")
    return rows.drop(SCOPE_KEY), rows.select(ROW, SCOPE_KEY, terms)


def _over_blocks(model: NaiveBayesModel, rows: DataFrame, scored) -> DataFrame:
    """``scored(scorer)`` of the rows for one block of the model after another."""
    parts = []
    for number in range(model.n_blocks):
        scorer = Scorer(rows.sparkSession, model.block(number))
        parts.append(stored(rows.select(ROW, scored(scorer).alias("s")).select(ROW, "s.*"), "block-scores"))
        scorer.release()
    return reduce(DataFrame.union, parts)


def predict_in_blocks(df: DataFrame, model: NaiveBayesModel, terms: str, scope: Column) -> DataFrame:
    """Add ``__pred``: the best class of each row in its scope, for a model of any size.

    A struct of predicted_index, predicted_parent, predicted_child and probability.
    """
    numbered, rows = _numbered(df, terms, scope)
    found = _over_blocks(model, rows, lambda scorer: scorer.by_scope(terms, SCOPE_KEY)).where("score is not null")
    best = F.struct("score", -F.col("predicted_index"), "predicted_index", "predicted_parent", "predicted_child")
    # One log-sum for each block; the best score is taken out before they are added up.
    merged = found.groupBy(ROW).agg(F.max(best).alias("b"), F.collect_list("log_sum").alias("sums"))
    total = F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("b.score")))
    return numbered.join(merged.select(ROW, F.struct(
        "b.predicted_index", "b.predicted_parent", "b.predicted_child", (1 / total).alias("probability")).alias("__pred")), ROW, "left").drop(ROW)


def predict_by_scope(df: DataFrame, model: NaiveBayesModel, terms: str, scope: Column) -> DataFrame:
    """As ``predict_in_blocks``; a model of one block is broadcast and the rows stay where they are."""
    if model.n_blocks > 1:
        return predict_in_blocks(df, model, terms, scope)
    keyed = df.withColumn(SCOPE_KEY, scope)
    p = Scorer(df.sparkSession, model.scopes).by_scope(terms, SCOPE_KEY)
    return keyed.withColumn("__pred", p).withColumn(
        "__pred", F.col("__pred").withField("probability", F.exp(F.col("__pred.score") - F.col("__pred.log_sum")))).drop(SCOPE_KEY)


def class_scores(df: DataFrame, model: NaiveBayesModel, terms: str, scope_key: str) -> DataFrame:
    """One row for each row of ``df`` and class of the scope: adds label_index, raw and probability."""
    if model.n_blocks == 1:
        scored = df.withColumn("__s", Scorer(df.sparkSession, model.scopes).scores(terms, scope_key))
        total = F.col("__s.log_sum")
        exploded = scored.select(*df.columns, total.alias("__total"), _classes("__s.label_index", "__s.raw"))
    else:
        numbered, rows = _numbered(df, terms, F.lit(scope_key))
        found = _over_blocks(model, rows, lambda scorer: scorer.scores(terms, scope_key))
        most = found.groupBy(ROW).agg(F.max("log_sum").alias("most"), F.collect_list("log_sum").alias("sums"))
        total = F.col("most") + F.log(F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("most"))))
        exploded = (found.select(ROW, _classes("label_index", "raw")).join(most.select(ROW, total.alias("__total")), ROW)
                    .join(numbered, ROW))
    return exploded.where("__c is not null").select(
        *df.columns, "__c.label_index", "__c.raw", F.exp(F.col("__c.raw") - F.col("__total")).alias("probability"))


def _classes(index: str, raw: str) -> Column:
    """One row for each class; the outer generator keeps Spark from evaluating the scorer twice."""
    return F.explode_outer(F.arrays_zip(F.col(index).alias("label_index"), F.col(raw).alias("raw"))).alias("__c")
