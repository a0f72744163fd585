"""Fingerprints of documents and the pairs they find; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tiertext.llm.fingerprints import signatures, similar_documents


def test_content_words_far_from_an_anchor_count(spark):
    menu = "soup of day " + " ".join(f"dish{i}" for i in range(30))
    texts = [menu, menu.replace("dish20", "other"), "to the and", "to the of", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    marks = [set(r[0]) for r in rows.orderBy("id").select(signatures(F.col("text"))).collect()]
    assert len(marks[0]) == 12
    assert len(marks[0] - marks[1]) == 1
    assert marks[2] != marks[3] and len(marks[4]) == 1


def test_similar_documents_are_found_anywhere(spark):
    draw, texts = random.Random(5), []
    for _ in range(12):
        text = [draw.choice(["the", "of", *(f"w{i}" for i in range(200))]) for _ in range(draw.randrange(3, 150))]
        for edits in (0, 0, 1, 3, 8):
            copy = list(text)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(1000)}"
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    documents = spark.createDataFrame([*enumerate(texts), (len(texts), None), (len(texts) + 1, "")], "doc_id long, text string")
    marks = {r[0]: frozenset(r[1]) for r in documents.select("doc_id", signatures(F.coalesce("text", F.lit("")))).collect()}
    first = {}
    for i in sorted(marks):
        first.setdefault(marks[i], i)
    want = {(i, first[m]): 1.0 for i, m in marks.items() if first[m] < i}
    want |= {(i, j): len(one & two) / len(one | two) for one, i in first.items() for two, j in first.items()
             if j < i and len(one & two) / len(one | two) >= 0.6}
    got = similar_documents(documents, 0.6).collect()
    assert len(got) == len(want) > 20
    assert {(r.doc_id, r.other_id): r.likeness for r in got} == want
