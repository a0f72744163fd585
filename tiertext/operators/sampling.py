"""Repeatable sampling and splitting of labelled rows.

Randomness comes from a seeded hash of each row's content and a purpose
string, never from ``rand()``: the same input and seed give the same sample
on any cluster and after any task retry, and the sample, the split and the
folds are independent of one another because they hash different purposes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiertext.operators.ranking import top_n_per_group


def row_hash(purpose: str, seed: int, cols: list[str]) -> Column:
    """A 64-bit hash of the named columns, the purpose and the seed."""
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)), *[F.col(c) for c in cols])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def sample_strata(df: DataFrame, group_cols: list[str], stratum_cols: list[str],
                  per_group: int, seed: int, hash_cols: list[str],
                  strata_counts: DataFrame | None = None) -> DataFrame:
    """Share each group's budget equally among its strata and draw without replacement.

    ``quota = floor(per_group / strata in the group)``; each stratum yields
    ``min(quota, its rows)`` rows, the ones with the smallest seeded hash.
    A short stratum's shortfall is not handed on, so a budget below the
    number of strata yields nothing for that group.  ``strata_counts`` (one
    row per stratum, with the group columns) defaults to the strata present
    in ``df``; pass it when empty strata must count too.

    Large strata are ranked in salted buckets first (``top_n_per_group``), so
    a stratum holding a large share of the rows never lands in one task.
    """
    strata = strata_counts if strata_counts is not None else \
        df.select(*group_cols, *stratum_cols).distinct()
    per = (strata.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n_strata"))
           .select(*group_cols, F.floor(F.lit(per_group) / F.col("__n_strata"))
                   .cast("long").alias("__quota")))
    h = row_hash("sample", seed, hash_cols)
    candidates = (df.withColumn("__h", h)
                  .join(per, [df[c].eqNullSafe(per[c]) for c in group_cols], "inner")
                  .drop(*[per[c] for c in group_cols])
                  .where(F.col("__quota") > 0))
    # Rows with equal hashes are identical rows, so either pick gives the same sample.
    order = [F.col("__h").asc()]
    ranked = top_n_per_group(candidates, stratum_cols, order, F.col("__quota"), per_group,
                             F.col("__h"), rank_col="__rank")
    return ranked.drop("__h", "__quota", "__rank")


def sample_per_stratum(df: DataFrame, stratum_cols: list[str], n: int, seed: int,
                       hash_cols: list[str]) -> DataFrame:
    """Keep ``min(n, rows)`` rows of every stratum, drawn without replacement."""
    h = row_hash("sample", seed, hash_cols)
    ranked = top_n_per_group(df.withColumn("__h", h), stratum_cols, [F.col("__h").asc()], n, n,
                             F.col("__h"), rank_col="__rank")
    return ranked.drop("__h", "__rank")


def split_column(weights: tuple[float, float], seed: int, hash_cols: list[str],
                 names: tuple[str, str] = ("train", "validation")) -> Column:
    """'train' for about ``weights[0]`` of the rows, 'validation' for the rest.

    The side of a row depends only on the hashed columns and the seed, so it
    does not depend on partitioning, order or labels not among ``hash_cols``.
    """
    share = weights[0] / (weights[0] + weights[1])
    u = unit_interval(row_hash("split", seed, hash_cols))
    return F.when(u < F.lit(share), F.lit(names[0])).otherwise(F.lit(names[1]))


def fold_column(n_folds: int, seed: int, hash_cols: list[str]) -> Column:
    """A fold number in ``0 .. n_folds-1`` from a seeded hash of the row."""
    return F.pmod(row_hash("fold", seed, hash_cols), F.lit(n_folds)).cast("int")
