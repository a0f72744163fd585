"""Repeated passages of two texts; all texts are made up of random words."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from tiertext.llm.common import text_slices
from tiertext.llm.passages import BUCKETS, _seed_rows, passages, repeated_passages, seeds


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(100_000)}" for _ in range(n)]


def found(one: list[str], two: list[str]) -> list[tuple[int, float]]:
    """Words and identity of the passages, in the order of the text."""
    text, first_text = " ".join(one), " ".join(two)
    first = {}
    for _, at, code in zip(*(a.tolist() for a in seeds(pa.array([first_text]))), strict=True):
        first.setdefault(code, at)
    matches = [{"at": at, "first_at": first[code]}
               for _, at, code in zip(*(a.tolist() for a in seeds(pa.array([text]))), strict=True) if code in first]
    rows = sorted(passages(text, first_text, matches, 50, 0.8), key=lambda p: p["start"])
    return [(p["n_words"], p["identity"]) for p in rows]


@pytest.mark.parametrize(("size", "between"), [(60, 60), (60, 80), (300, 250), (300, 500)])
def test_passages_with_other_words_between_them_are_both_found(size, between):
    a, b = words(size, 1), words(size, 2)
    assert found(a + words(between, 3) + b, a + words(between, 4) + b) == [(size, 1.0), (size, 1.0)]


def test_short_runs_with_few_other_words_between_them_are_one_passage():
    a, b = words(30, 1), words(30, 2)
    assert found(a + words(10, 3) + b, a + words(10, 4) + b) == [(70, 60 / 70)]


def test_passages_with_every_tenth_word_changed_are_found():
    for seed in range(100):
        a = words(60, seed)
        b = [w if (i + seed) % 10 else f"x{i}" for i, w in enumerate(a)]
        (n_words, identity), = found(words(40, 200) + b + words(40, 201), words(30, 202) + a + words(50, 203))
        # Up to two words beyond a changed one, at an end, could be alike by chance.
        assert n_words >= 57 and identity >= 0.89


def test_a_word_inserted_near_the_end_does_not_cut_a_passage_short():
    a = words(52, 1)
    one = words(20, 2) + a[:4] + ["more"] + a[4:48] + a[49:] + words(20, 3)
    assert found(one, words(30, 4) + a + words(30, 5)) == [(52, 51 / 52)]


def test_a_passage_whose_halves_were_first_seen_apart_is_found(spark):
    a = words(85, 1)
    texts = [words(60, 2) + a[:46] + words(60, 3), words(60, 4) + a[39:] + words(60, 5),
             words(400, 6) + a + words(300, 7), words(10, 8) + a + words(20, 9), None, []]
    rows = [(i, None if t is None else " ".join(t)) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string")
    (found,) = repeated_passages(documents).collect()
    assert (found["doc_id"], found["first_doc_id"], found["n_words"], found["identity"]) == (3, 2, 85, 1.0)
    assert rows[3][1][found["start"]:found["end"]] == " ".join(a) == rows[2][1][found["first_start"]:found["first_end"]]
    assert repeated_passages(documents.limit(0)).count() == 0


def test_seeds_are_moved_in_few_rows_and_found_in_little_memory():
    texts = pa.array([" ".join(words(2000, i)) for i in range(600)])
    batch = pa.record_batch({"doc_id": pa.array(range(600)), "text": texts})
    tracemalloc.start()
    rows = list(_seed_rows([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60_000_000
    assert sum(len(r) for r in rows) <= BUCKETS * len(rows) and len(rows) < 4
    moved = sorted(seed for r in rows for row in r.to_pylist() for seed in zip(row["doc_id"], row["at"], row["seed"], strict=True))
    expected, start = [], 0
    for part in text_slices(texts):
        text, at, code = seeds(part)
        expected += zip((text + start).tolist(), at.tolist(), code.view("int64").tolist(), strict=True)
        start += len(part)
    assert moved == sorted(expected)
