"""Scoring a batch takes little memory, however many rows it has. The model is made up of random numbers."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tiertext.operators import scoring


def test_a_large_batch_is_scored_in_small_blocks():
    draw = np.random.default_rng(1)
    n, k, width = 10_000, 20, 1000
    scope = {"prior": np.zeros(k), "weights": draw.normal(size=(k, width)), "gids": np.arange(width), "cols": np.arange(width)}
    rows, gids = np.arange(n), draw.integers(0, width, n)
    tracemalloc.start()
    top, _, _ = scoring._best(scope, n, rows, gids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (top == scope["weights"].T[gids].argmax(axis=1)).all()
    assert peak < 20_000_000
