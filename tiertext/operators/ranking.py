"""Exact per-group top-n that stays safe when one group holds a large share of rows.

A plain ``row_number() over (partition by g order by o) <= n`` sends every
row of a group to one task.  Here the rows of a group are first spread over
``buckets`` salt buckets; each (group, bucket) keeps its own top n, and the
final ranking of a group only sees at most ``buckets * n`` candidates.  The
result is exactly the plain window's, because each of a group's top n rows is
also among the top n of its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column],
                    n: int | Column, max_n: int, salt: Column,
                    rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows ranked ``1..n`` within each group by ``order``, with their rank.

    ``n`` may be a column (a per-row bound such as a quota); ``max_n`` is its
    largest possible value.  ``salt`` is any column that spreads a group's
    rows evenly (a hash of the row); ``order`` must be a total order within a
    group for the result to be repeatable.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    bucket = "__salt_bucket"
    first = (df.withColumn(bucket, F.pmod(salt, F.lit(buckets)))
             .withColumn("__r1", F.row_number().over(
                 Window.partitionBy(*group_cols, bucket).orderBy(*order)))
             .where((F.col("__r1") <= F.lit(max_n)) & (F.col("__r1") <= n_col))
             .drop("__r1", bucket))
    ranked = first.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n_col)
