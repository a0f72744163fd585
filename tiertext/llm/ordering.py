"""Running totals over tables of any size, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 5000


def even_blocks(df: DataFrame, rows: int = ROWS_PER_BLOCK) -> int:
    """How many blocks of about ``rows`` rows hold the table."""
    return df.count() // rows + 1


def running_total(df: DataFrame, groups: list[str], share: Column, value: Column, name: str, blocks: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row of its group.

    ``share`` orders the rows and lies in [0, 1).  It should be spread evenly,
    like a hash, because equal slices of it are summed apart; the slices'
    totals, one row each, are then added up.  So a group with most of the rows
    is spread over many tasks.
    """
    df = df.withColumn("_share", share).withColumn("_block", F.floor(F.col("_share") * blocks))
    within = Window.partitionBy(*groups, "_block").orderBy("_share").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(*groups, "_block").agg(F.sum(value).alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
            .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_block").alias("_of"), "_before"))
    same = F.col("_block") == F.col("_of")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (df.withColumn("_within", F.sum(value).over(within)).join(sums, same)
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_share", "_block", "_within", "_before", "_of", *[f"_{g}" for g in groups]))


def shuffled(*columns: str) -> Column:
    """A repeatable draw in [0, 1) from the named columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)
