"""Training draws labels before texts. All words are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tiertext.llm import toxicity


def rows(n: int) -> list:
    rng = random.Random(3)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
        if i % 2:
            words[rng.randrange(30)] = "zzyrkle"
        out.append((i, " ".join(words)))
    return out


def test_held_out_documents_are_scored_right(spark):
    docs = spark.createDataFrame([*rows(600), (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(9000, None), (77_777, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, texts_per_class=150)
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(400, 600)]) > 0.95
    one_class = toxicity.train(docs, labels.where("toxic = 0"))
    assert set(one_class.score(pa.array(["zzyrkle", ""]))) == {0.5}


def test_runs_of_grams_give_the_same_model(monkeypatch):
    texts, labels = pa.array([t for _, t in rows(80)]), np.arange(80) % 2
    whole = toxicity.SubwordClassifier().fit(texts, labels)
    monkeypatch.setattr(toxicity, "TRAIN_GRAMS", 1000)
    assert np.allclose(toxicity.SubwordClassifier().fit(texts, labels).embedding, whole.embedding, atol=1e-6)
