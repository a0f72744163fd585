"""Comparisons among many edited copies of a text; all texts are made up of random words."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tiertext.llm.grouping import similar_groups
from tiertext.llm.near_duplicates import may_be_similar, shingle_traits, similarity


def test_copies_of_one_original_are_compared_with_it_only(spark):
    """Every copy shares buckets with the original (id 500) and is similar to it alone."""
    copies = [(b, i) for i in range(300) for b in {i % 3, i % 5 + 3}]
    members = spark.createDataFrame(copies + [(b, 500) for b in range(8)], "bucket int, id long")
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        return pairs.where("a = 500 or b = 500")

    assert dict(similar_groups(members, similar).collect()) == {i: 0 for i in [*range(300), 500]}
    assert sum(compared) == 300


def test_traits_rule_out_no_similar_pair(spark):
    draw = random.Random(2)
    base = [f"w{draw.randrange(1000)}" for _ in range(150)]
    texts = ["", "one two", "ha " * 200, "ha " * 190]
    for i in range(40):
        copy = base[:draw.randint(110, 150)]
        for _ in range(i // 4):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(50)}"
        texts.append(" ".join(copy))
    traits = shingle_traits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(traits) == len(texts)
    found = spark.createDataFrame(traits, "id long, traits struct<total: long, kinds: int, own: long, own_kinds: long>")
    pairs = found.alias("a").crossJoin(found.alias("b")).where("a.id < b.id").select(
        F.col("a.id"), F.col("b.id"), may_be_similar(F.col("a.traits"), F.col("b.traits"), 0.8)).collect()
    likeness = similarity(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1)))
    assert all(possible for (_, _, possible), s in zip(pairs, likeness, strict=True) if s >= 0.8)
    assert sum(s >= 0.8 for s in likeness) > 20
    assert sum(not possible for _, _, possible in pairs) > 200
