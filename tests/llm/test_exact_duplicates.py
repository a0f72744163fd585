"""Equal documents and their index against brute force. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from tiertext.llm import exact_duplicates as ed
from tiertext.llm.cuckoo import CuckooFilter


def digest(n: int) -> bytes:
    return hashlib.sha256(str(n).encode()).digest()


def test_filter_finds_what_it_holds_through_growth_and_removal():
    found, rng, live = CuckooFilter(), random.Random(5), {}
    for step in range(6000):
        n = rng.randrange(3000)
        if n in live and rng.random() < 0.4:
            found.remove(digest(n))
            del live[n]
        elif n not in live:
            found.add([digest(n), step])
            live[n] = step
    assert all((found.find(digest(n)) or [None, None])[1] == live.get(n) for n in range(4000))
    again = CuckooFilter(found.entries)
    assert all((again.find(digest(n)) is not None) == (n in live) for n in range(4000))
    assert sum(e is not None for e in again.entries) == len(live)


def brute_force(rows: list) -> set:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    out = set()
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out |= {(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i, _ in members}
    return out


def odd_rows() -> list:
    rng = random.Random(7)
    rows = [(i, rng.choice("abcdefgh") + " " * rng.randrange(3) + rng.choice("xyzé\U0001f600")) for i in range(300)]
    # A hot text, nulls, empty and blank texts, a no-break space, a very long text, a missing id.
    rows += [(1000 + i, "the  same\ttext" if i % 7 else "thesame text") for i in range(600)]
    return rows + [(-5, None), (2000, ""), (2001, " \n"), (2002, "a b"), (2003, "ab"), (2004, "long " * 200_000), (None, "a  b  ")]


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in odd_rows()], "doc_id long, text string, group_size int, digest string")
    got = ed.equal_documents(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(odd_rows()) and set(rows) == brute_force(odd_rows())


def test_repeated_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    twice = ed.equal_documents(spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], schema)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in twice) == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert ed.equal_documents(spark.createDataFrame([], schema)).count() == 0


def test_documents_join_and_leave_the_index(spark):
    """After every change the index equals one that is built from the live documents."""
    def keys(rows):
        return ed.text_keys(spark.createDataFrame(rows, "doc_id long, text string"))

    def texts(index):
        return {tuple(r) for r in ed.live_texts(index).collect()}

    def anew(rows):
        return texts(ed.add_documents(ed.empty_index(spark, 3 * ed.KEYS_PER_SHARD), keys(rows)))

    rows = [(i, t) for i, t in odd_rows() if i is not None]
    index = ed.add_documents(ed.empty_index(spark, 3 * ed.KEYS_PER_SHARD), keys(rows[:400]))
    index = ed.add_documents(index, keys(rows[400:]))
    assert texts(index) == anew(rows)
    gone = spark.createDataFrame([(i,) for i, _ in rows if i % 3 == 0], "doc_id long")
    assert texts(ed.remove_documents(index, keys(rows), gone)) == anew([r for r in rows if r[0] % 3])
