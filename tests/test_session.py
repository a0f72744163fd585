"""Tables are spread over the cores by their rows, not by the splits planned for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiertext.session import spread


def filled_splits(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_rows_in_one_of_many_splits_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 100 * cores, 1, 2 * cores).where("id < 50")
    assert filled_splits(rows) == 1
    assert filled_splits(spread(rows)) >= cores
    assert sorted(r.id for r in spread(rows).collect()) == list(range(50))


def test_even_and_empty_tables_are_left_alone(spark):
    even = spark.range(0, 1000, 1, 2 * spark.sparkContext.defaultParallelism)
    for rows in (even, even.where("id < 0")):
        assert spread(rows) is rows
