"""Text preparation jobs against brute-force versions on small rows, odd ones included.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tiertext.llm import (
    fingerprints, mixing, near_duplicates, packing, passages, pii, toxicity, vectors, warc)
from tiertext.llm.grouping import components, similar_groups
from tiertext.session import work_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def frame(spark, texts: dict, source=lambda i: "s"):
    rows = [(i, t, "en", source(i), len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def copies() -> dict:
    """Ten texts with exact and edited copies, a shared passage, and odd rows."""
    rng, texts = random.Random(3), {}
    for i in range(10):
        texts[i] = " ".join(words(rng, 200))
    texts[20] = texts[3]
    edited = texts[4].split()
    edited[100] = "changed"
    texts[21] = " ".join(edited)
    edited[20] = "again"
    texts[22] = " ".join(edited)
    texts[23] = " ".join([*words(rng, 90), *texts[5].split()[40:110], *words(rng, 90)])
    texts |= {30: None, 31: "", 32: "one two", 33: "one two", 34: "ha " * 30_000}
    return texts


def jaccard(one: str, other: str) -> float:
    """Probability Jaccard similarity of shingle counts, by its definition."""
    def counts(text):
        w = text.lower().split() or [""]
        w += [None] * (5 - len(w))
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))

    v, w = counts(one or ""), counts(other or "")
    return sum(1 / sum(max(v[j] / v[i], w[j] / w[i]) for j in v | w) for i in v & w)


def test_similarity_is_exact(copies):
    pairs = [(4, 21), (21, 22), (5, 23), (1, 2), (32, 33), (30, 31), (34, 34), (31, 32)]
    got = near_duplicates.similarity(*(pa.array([copies[p[k]] or "" for p in pairs]) for k in (0, 1)))
    assert np.allclose(got, [jaccard(copies[a], copies[b]) for a, b in pairs])


def test_signatures_estimate_similarity(copies):
    rows = near_duplicates.signatures(pa.array([copies[4], copies[22], copies[1]]), 2000)
    assert abs((rows[0] == rows[1]).mean() - jaccard(copies[4], copies[22])) < 0.05
    assert (rows[0] == rows[2]).mean() < 0.01


def test_near_duplicate_classes(spark, copies):
    got = dict(near_duplicates.near_duplicates(frame(spark, copies)).collect())
    want = {i: i for i in copies} | {20: 3, 21: 4, 22: 4, 31: 30, 33: 32}
    assert got == want
    assert near_duplicates.near_duplicates(frame(spark, copies).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    rng.shuffle(links)
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_groups_lose_no_link_in_a_large_bucket(spark):
    """One bucket of two chains: only neighbours are similar, so no pivot stands for the rest."""
    members = spark.range(200).select(F.lit(1).alias("bucket"), "id")
    got = dict(similar_groups(members, lambda pairs: pairs.where("abs(a - b) = 1 and greatest(a, b) <> 75")).collect())
    assert got == {i: 0 if i < 75 else 75 for i in range(200)}


def test_repeated_passages(spark, copies):
    rows = {(r["doc_id"], r["first_doc_id"]): r for r in passages.repeated_passages(frame(spark, copies)).collect()}
    assert set(rows) == {(20, 3), (21, 4), (22, 4), (22, 21), (23, 5)}
    found = rows[23, 5]
    assert copies[23][found["start"]:found["end"]] == " ".join(copies[5].split()[40:110]) == copies[5][found["first_start"]:found["first_end"]]
    assert rows[22, 4]["n_words"] == 200 and rows[22, 4]["identity"] == pytest.approx(0.99)


def test_chains_match_quadratic_search():
    rng = random.Random(8)
    for _ in range(30):
        matches = sorted({(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(25)}, key=lambda m: (m[0], -m[1]))
        best = []
        for i, (x, y) in enumerate(matches):
            best.append(passages.SEED_WORDS + max([0.0] + [best[j] - passages.GAP_COST * (x - a + y - b) for j, (a, b) in enumerate(matches[:i]) if a < x and b < y]))
        chain = passages.chains(matches)[0]
        cost = sum(passages.GAP_COST * (c - a + d - b) for (a, b), (c, d) in zip(chain, chain[1:], strict=False))
        assert len(chain) * passages.SEED_WORDS - cost == pytest.approx(max(best))


def test_links_of_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8))
    rows = np.vstack([centres[rng.integers(0, 20, 400)] + rng.normal(0, 0.12, (400, 8)), np.repeat(centres[:1], 50, 0)]).astype(np.float32)
    table = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>")).collect()}
    assert [got[i]["n_links"] for i in range(450)] == near.sum(1).tolist()
    group = np.arange(450)
    for _ in range(450):
        group = np.minimum(group, np.where(near, group[None, :], 450).min(1))
    assert [got[i]["component_id"] for i in range(450)] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = {i: " ".join(words(rng, rng.randint(1, 60))) for i in range(300)} | {400: None, 401: ""}
    docs = frame(spark, texts, lambda i: [None, "a", "b", "é"][i % 4] if i % 3 else "hot")
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    rows = mixing.queue(sized).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    free = {s: target[s] / w for s, w in zip(["a", "b", "hot", "é", None], [5, 2, 1, 5, 2], strict=True) if target[s] < 2 * size[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_boundaries_are_optimal():
    from itertools import combinations
    rng = np.random.default_rng(1)
    lengths = np.unique(rng.integers(1, 100, 10))
    counts = rng.integers(1, 9, len(lengths))

    def padding(ends):
        return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts, strict=True))

    best = packing.best_boundaries(lengths, counts, lengths * counts, 3)
    assert padding(best) == min(padding([*c, lengths[-1]]) for c in combinations(lengths[:-1], 2))


def test_batches_keep_their_budget(spark):
    rows = [(i, (i * 37) % 200) for i in range(500)] + [(900, 5000), (901, None)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), 4, 1000).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in rows)
    filled = Counter((r["padded_length"], r["batch"]) for r in got)
    assert all(n * length <= 1000 or n == 1 for (length, _), n in filled.items())
    assert all((r["length"] or 0) <= r["padded_length"] for r in got)
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_fingerprints(spark, copies):
    texts = {i: t for i, t in copies.items() if i != 34}
    docs = frame(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = {r["doc_id"]: r for r in fingerprints.with_next(docs, ["text"], {"marks": fingerprints.signatures(F.col("text"))}).collect()}
    order = sorted(texts, reverse=True)
    assert {i: rows[i]["next"]["text"] for i in texts} == {i: texts[order[(k + 1) % len(order)]] or "" for k, i in enumerate(order)}
    assert rows[20]["marks"] == rows[3]["marks"] != rows[4]["marks"]
    one = spark.range(1).select(fingerprints.signatures(F.lit("The old house of red brick, the end")).alias("a"),
                                fingerprints.signatures(F.lit("the OLD house of red brick the start")).alias("b"))
    assert one.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] == pytest.approx(2 / 4)


def test_personal_data_and_its_places():
    text = "Mail ann.lee@example.org or ben (at) example (dot) com, host 10.0.0.7 not 999.1.1.1, card 4111 1111 1111 1111, +1 (438) 555-5817"
    found = {(s["kind"], text[s["start"]:s["end"]], s["disguised"]) for s in pii.find_all(text)}
    assert found == {("email", "ann.lee@example.org", False), ("email", "ben (at) example (dot) com", True), ("ip", "10.0.0.7", False),
                     ("card", "4111 1111 1111 1111", False), ("phone", "+1 (438) 555-5817", False)}
    spoken = "call plus one four three eight five five five five eight one seven now"
    assert [(s["kind"], spoken[s["start"]:s["end"]]) for s in pii.find_all(spoken)] == [("phone", spoken[5:-4])]
    assert [s["kind"] for s in pii.find_all("ann＠ехample.org")] == ["email"]
    assert pii.find_all("") == [] == pii.find_all("one day at noon, three of a kind")


def test_masking_keeps_columns(spark):
    docs = frame(spark, {1: "to a@b.org!", 2: None})
    rows = pii.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["to [EMAIL]!", None] and rows[0]["n_chars"] == 11


def test_archive_round_trip(spark):
    pages = [(5, "http://a/1", "<p>é</p>"), (3, "http://a/2", "<p>é</p>"), (4, None, None), (9, "http://b", ""), (7, "http://c", "x" * 200_000)]
    repeated = [(7, "http://d", "another page"), (5, "http://a/1", "<p>é</p>")]
    path = work_path(spark, "test-archive")
    schema = "page_id long, url string, html string"
    warc.write_archive(spark.createDataFrame(pages + repeated, schema), f"{path}-repeated")
    again = warc.read_archive(spark, f"{path}-repeated").select("page_id", F.decode("payload", "UTF-8")).collect()
    assert sorted(map(tuple, again)) == sorted((i, h or "") for i, _, h in pages + repeated)
    warc.write_archive(spark.createDataFrame(pages, schema), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = warc.read_archive(spark, path).withColumn("record", warc.warc_record(F.col("header"), F.col("payload"))).collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert {r["page_id"]: bytes(r["payload"]) for r in records} == html
    for r in records:
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(block) == int(fields["Content-Length"]) + 4
        assert dt.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").year >= 2025
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(html[r["page_id"]]).digest()).decode()
        assert fields.get("WARC-Refers-To") == {5: "<urn:page:3>", 9: "<urn:page:4>"}.get(r["page_id"])


def test_toxicity_on_held_out_texts():
    rng = random.Random(9)
    bad = ["zzyrkle", "quxxoff", "vlorpen"]

    def text(toxic):
        w = words(rng, 60)
        if toxic:
            w[rng.randrange(60)] = rng.choice(bad)
        return " ".join(w)

    labels = np.array([i % 2 for i in range(1500)])
    texts = pa.array([text(y) for y in labels])
    model = toxicity.SubwordClassifier().fit(texts.slice(0, 1200), labels[:1200])
    assert ((model.score(texts.slice(1200)) >= 0.5) == labels[1200:]).mean() > 0.9
    misspelt = " ".join([*words(rng, 20), "zzyrkles", *words(rng, 20)])
    assert model.score(pa.array([misspelt, "", "a"]))[0] > 0.5
