"""Stratified samples and splits: quotas, repeatability and shares."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiertext.operators import sampling as sp


def _strata(spark):
    rows = [("g", s, i) for s, n in (("a", 10), ("b", 10), ("c", 1)) for i in range(n)]
    rows += [("g", "a", 0)]  # a repeated row is a separate candidate
    return spark.createDataFrame(rows, "grp string, stratum string, k int")


def test_budget_shared_among_strata(spark):
    df = _strata(spark)
    out = sp.sample_strata(df, ["grp"], ["grp", "stratum"], 10, 7, ["grp", "stratum", "k"])
    counts = {r["stratum"]: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert counts == {"a": 3, "b": 3, "c": 1}


def test_budget_below_strata_count_gives_nothing(spark):
    df = _strata(spark)
    assert sp.sample_strata(df, ["grp"], ["grp", "stratum"], 2, 7,
                            ["grp", "stratum", "k"]).count() == 0


def test_sample_is_repeatable_and_a_sub_multiset(spark):
    df = _strata(spark)
    a = sorted(sp.sample_per_stratum(df, ["stratum"], 4, 3, ["stratum", "k"]).collect())
    b = sorted(sp.sample_per_stratum(df.repartition(5), ["stratum"], 4, 3,
                                     ["stratum", "k"]).collect())
    assert a == b and len(a) == 9
    assert all(r in df.collect() for r in a)


def test_large_bound_returns_everything(spark):
    df = _strata(spark)
    assert sp.sample_per_stratum(df, ["stratum"], 100, 3, ["stratum", "k"]).count() == df.count()


def test_split_share_and_repeatability(spark):
    df = spark.range(20000).withColumn("v", F.col("id") * 7)
    side = sp.split_column((0.7, 0.3), 11, ["id", "v"])
    share = df.select(side.alias("s")).where(F.col("s") == "validation").count() / 20000
    assert abs(share - 0.3) < 0.02
    again = df.repartition(7).select("id", side.alias("s"))
    first = df.select("id", side.alias("s"))
    assert first.exceptAll(again).count() == 0
