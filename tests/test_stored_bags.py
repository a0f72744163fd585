"""Cross-validation keeps the posts' bags and folds, not their texts. The posts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tiertext.plans import posts


@pytest.mark.parametrize("job", [posts.cross_validate, posts.hierarchical_cross_validate])
def test_folds_are_stored_without_text(spark, scratch_dir, monkeypatch, job):
    day = dt.datetime(2020, 1, 1)
    rows = [(f"m{i}", f"p{i % 2}", f"c{i % 4}", f"word{'abcd'[i % 4]} thing", day, day) for i in range(40)]
    spark.createDataFrame(rows, "message_id string, first_level_label string, second_level_label string, text string, "
                          "posted_at timestamp, ingested_at timestamp").write.parquet(f"{scratch_dir}/tagged_posts.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch_dir}/stop_words.parquet")
    kept, store = [], posts.stored
    monkeypatch.setattr(posts, "stored", lambda df, name: kept.append(df.columns) or store(df, name))
    folds = job(spark, scratch_dir).collect()
    assert len(kept) == 1 and "bag" in kept[0] and "text" not in kept[0]
    assert {r.fold for r in folds} == set(range(5)) and sum(r.n_rows for r in folds) in (40, 80)
