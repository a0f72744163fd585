"""The corpus pipeline keeps clean text, its columns and its word counts. All texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline as cp

WORDS = "the house stands near a river and people walk along its green banks every morning before work".split()


def documents(spark, n=80):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=120)), "en" if i % 5 else None, f"s{i % 3}", "mine") for i in range(n)]
    rows += [(1000, rows[3][1], "en", "s0", "mine"), (1001, "%$ x9#Q|" * 60, "en", "s1", "mine"), (1002, None, "en", None, None), (1003, "", None, "s1", "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keep string")


def labels(spark, ids):
    return spark.createDataFrame([(i, 1, 0) for i in ids], "doc_id long, quality int, toxic int")


def test_run_over_small_tables(spark, scratch_dir):
    documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    labels(spark, range(0, 80, 2)).write.parquet(f"{scratch_dir}/labels.parquet")
    out = cp.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in out}
    assert ids <= set(range(80)) and len(ids) > 70
    assert {r.keep for r in out} == {"mine"} and all(len(r.text.split()) == r.length <= r.padded_length for r in out)
