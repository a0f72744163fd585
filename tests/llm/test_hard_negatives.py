"""Hard negatives against a search through all vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tiertext.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, pack int"


def brute_force(rows: list, is_anchor) -> set:
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, v, label in kept:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, w, other in kept if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and -80 * ps <= -100 * s[0] <= -100 * ps]
            out |= {(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fit[:5], 1)}
    return out


def odd_vectors() -> list:
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8)) / 3
    rows = [(i, (centres[rng.integers(12)] + 0.05 * rng.normal(size=8)).tolist(), int(rng.integers(4))) for i in range(1200)]
    same = centres[0].tolist()
    rows += [(2000 + i, same, i % 2) for i in range(500)] + [(5000, [0.0] * 8, 1), (5100, same, 77)]
    return rows + [(6000, None, 1), (6100, same, None), (6200, [1.0] * 7 + [None], 1), (6300, [math.nan] * 8, 2)]


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hn, "PACK_QUERIES", 20)
    monkeypatch.setattr(hn, "GROUP_BLOCKS", 4)
    vectors = spark.createDataFrame([(*r, "mine", 1) for r in odd_vectors()], SCHEMA)
    got = hn.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [tuple(r) for r in got.collect()]
    want = brute_force(odd_vectors(), lambda i: i % 50 == 0)
    assert len(rows) == len(want) > 300 and set(rows) == want


def test_far_blocks_are_not_read(spark, monkeypatch):
    """With vectors in distinct clusters, the windows of one cluster's anchors touch few blocks."""
    monkeypatch.setattr(hn, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    rows = [(i, (np.eye(16)[i % 16] + 0.01 * rng.normal(size=16)).tolist(), i // 16 % 2) for i in range(3200)]
    blocks = hn.candidate_blocks(spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA), F.col("vec_id") == 32)
    zones = [{"pack": r.pack, "low": r.low, "high": r.high} for r in blocks.select("pack", "low", "high").collect()]
    point = [math.floor(256 * float(np.float32(x))) for x in rows[32][1]]
    batch = hn.pa.record_batch({"queries": [1], "group": [0], "point": [[point]], "from": [[60_000]], "to": [[70_000]],
                                "zones": hn.pa.array([zones])})
    wanted = next(hn._choose([batch]))["block"][0].as_py()
    held = {r.pack for r in blocks.collect() if any(i % 16 == 0 for i in r.vec_id)}
    assert held <= set(wanted) and len(wanted) < len(zones) / 3


def test_curve_visits_neighbours_in_turn():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        places = hn.curve_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_no_vectors_and_no_anchors(spark):
    none = F.lit(None).cast("boolean")
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, [1.0], 1, "", 1), (2, [1.0], 2, "", 1)], SCHEMA), none).count() == 0
