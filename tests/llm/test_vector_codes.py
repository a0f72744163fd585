"""Vector codes against k-means by its definition."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tiertext.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows: list) -> dict:
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([v for _, v, _ in kept])
    codes, error, flat = [], np.zeros(len(kept), dtype=int), []
    for parts in np.split(points, 4, axis=1):
        book = parts[:256].copy()
        for step in range(5):
            squares = ((parts[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
            own = squares.argmin(axis=1)
            if step < 4:
                for e in set(own.tolist()):
                    members = parts[own == e]
                    book[e] = [int(s) // len(members) for s in members.sum(axis=0)]
        codes.append(own)
        error += squares.min(axis=1)
        flat += [str(x) for x in book.ravel()]
    of_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error, strict=True):
        of_label[label] += int(e)
    digest = hashlib.sha256(",".join(flat).encode()).hexdigest()
    return {i: ("".join(f"{c[n]:02x}" for c in codes), int(error[n]), of_label[label], digest) for n, (i, _, label) in enumerate(kept)}


@pytest.fixture(scope="module")
def odd_vectors() -> list:
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[rng.integers(30)] + 0.1 * rng.normal(size=8)).tolist(), int(i % 3)) for i in range(1500)]
    same = rng.normal(size=8).tolist()
    rows += [(3000 + i, same, None) for i in range(700)] + [(5 + 10_000 * i, [0.0] * 8, 9) for i in range(1, 4)]
    return rows + [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [1.0] * 7 + [math.nan], 1), (-4, [math.inf] * 8, None)]


def test_codes_match_brute_force(spark, odd_vectors):
    vectors = spark.createDataFrame([(*r, "mine") for r in odd_vectors], SCHEMA).repartition(5)
    got = vc.vector_codes(vectors).collect()
    want = brute_force(odd_vectors)
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want


def test_few_vectors_and_none(spark):
    few = [(i, [i / 8, 0.5, -0.25, float(i % 2)], 0) for i in range(5)]
    got = vc.vector_codes(spark.createDataFrame([(*r, "") for r in few], SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(few)
    assert vc.vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rings_leave_out_no_nearest_entry():
    rng = np.random.default_rng(4)
    entries = rng.integers(-9, 9, size=(200, 3))
    parts = rng.integers(-12, 12, size=(5000, 3))
    squares = ((parts[:, None, :] - entries[None]) ** 2).sum(axis=2)
    own = rng.integers(0, 200, size=5000)
    for start in (own, squares.argmin(axis=1)):
        assert (vc.Balls(entries).nearest(parts, start) == squares.argmin(axis=1)).all()
