"""Near-duplicate documents by probability MinHash over weighted word shingles.

A document is the multiset of its five-word shingles.  Each shingle sends out
arrivals of a Poisson process whose rate is its count; every arrival falls on a
random component of the signature, and each component keeps the shingle that
arrived first.  A shingle stops as soon as all components have an earlier
arrival.  Two signatures agree in a component with a probability equal to the
documents' probability Jaccard similarity.

Bands of the signature put documents into buckets, and the exact similarity of
the whole texts decides which of the candidates are near duplicates.  Candidates
with too many shingles of their own to be similar are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiertext.llm.common import mix, read, stored, text_bytes, text_or_empty, text_slices
from tiertext.llm.grouping import shared_buckets, similar_groups
from tiertext.session import ship_package

SHINGLE_WORDS = 5
BANDS = 24
BAND_ROWS = 6
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word of all texts in a row, and the number of words of each.

    A text without words has one empty word.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    data, lengths = text_bytes(words.flatten())
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(initial=0) + 1, GOLDEN, dtype=np.uint64))
    terms = BYTE_CODES[data] * powers[np.arange(len(data)) - np.repeat(starts, lengths)]
    hashes = np.zeros(len(lengths), dtype=np.uint64)
    filled = lengths > 0
    if len(data):
        hashes[filled] = np.add.reduceat(terms, starts[filled])
    return mix(hashes), pc.list_value_length(words).to_numpy().astype(np.int64)


def by_text_and_code(text: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The order that puts equal codes of a text side by side; ``text`` holds small numbers."""
    bits = np.uint64(int(text.max(initial=0)).bit_length())
    if not bits:
        return np.argsort(code)
    return np.argsort((text.astype(np.uint64) << (np.uint64(64) - bits)) | (code >> bits))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of the distinct shingles, ordered by text; a shorter text is one shingle."""
    words, sizes = word_hashes(texts)
    padded = np.maximum(sizes, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(sizes)), padded)
    at = np.arange(len(text)) - (np.cumsum(padded) - padded)[text]
    source = np.where(at < sizes[text], (np.cumsum(sizes) - sizes)[text] + at, len(words))
    word = np.append(words, np.uint64(0))[source]
    count = max(len(word) - SHINGLE_WORDS + 1, 0)
    code = np.zeros(count, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        code = mix(code + GOLDEN) + word[i:count + i]
    whole = at[:count] <= padded[text[:count]] - SHINGLE_WORDS
    text, code = text[:count][whole], mix(code[whole])
    order = by_text_and_code(text, code)
    text, code = text[order], code[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[:len(text)])
    return text[first], code[first], np.diff(np.append(first, len(text)))


def signatures(texts: pa.Array, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A row for each text: the shingle that arrived first at each component."""
    text, code, weight = shingles(texts)
    first = np.full(len(texts) * size, np.inf)
    owner = np.zeros(len(first), dtype=np.uint64)
    time, going, sent, block = np.zeros(len(text)), np.arange(len(text)), 0, 1
    while len(going):
        draws = mix(code[going][:, None] + GOLDEN * np.arange(sent + 1, sent + block + 1, dtype=np.uint64))
        waits = -np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight[going][:, None]
        arrivals = time[going][:, None] + np.cumsum(waits, axis=1)
        slots = text[going][:, None] * size + (mix(draws) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slots.ravel(), arrivals.ravel())
        won = arrivals == first[slots]
        owner[slots[won]] = np.broadcast_to(code[going][:, None], won.shape)[won]
        time[going] = arrivals[:, -1]
        last = first.reshape(-1, size).max(axis=1)
        going = going[time[going] < last[text[going]]]
        sent, block = sent + block, min(2 * block, 64)
    return owner.reshape(-1, size)


@F.arrow_udf(T.ArrayType(T.LongType()))
def bands(texts: pa.Array) -> pa.Array:
    """The buckets of each text, one for each band."""
    found = [np.zeros((0, BANDS), dtype=np.uint64)]
    for part in text_slices(texts):
        rows = signatures(part).reshape(len(part), BANDS, BAND_ROWS)
        code = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(part), 1), dtype=np.uint64)
        for i in range(BAND_ROWS):
            code = mix(code + GOLDEN) + rows[:, :, i]
        found.append(code)
    codes = np.concatenate(found).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, codes.size + 1, BANDS, dtype=np.int32), codes.ravel())


def similarity(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Exact probability Jaccard similarity of each pair of texts.

    It is the sum over shared shingles i of 1 / sum_j max(v_j / v_i, w_j / w_i).
    Ordered by v / w, the maximum is the first term up to i and the second after it.
    """
    # A text that is in many pairs is cut into shingles once.
    coded = pa.concat_arrays([one, other]).dictionary_encode()
    owner, code, count = shingles(coded.dictionary)
    starts = np.searchsorted(owner, np.arange(len(coded.dictionary) + 1))
    which = coded.indices.to_numpy()
    sizes = np.diff(starts)[which]
    at = np.arange(sizes.sum()) + np.repeat(starts[which] - np.cumsum(sizes) + sizes, sizes)
    text, code, count = np.repeat(np.tile(np.arange(len(one)), 2), sizes), code[at], count[at]
    in_first = np.arange(len(at)) < sizes[:len(one)].sum()
    v, w = count * in_first, count * ~in_first
    order = by_text_and_code(text, code)
    text, code, v, w = text[order], code[order], v[order], w[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[:len(text)])
    text, v, w = text[first], np.add.reduceat(v, first), np.add.reduceat(w, first)
    order = np.lexsort((-(v / np.maximum(w, 1e-9)), text))
    text, v, w = text[order], v[order], w[order]
    start = np.searchsorted(text, text)
    sum_v, sum_w = np.append(0, np.cumsum(v)), np.append(0, np.cumsum(w))
    end = np.searchsorted(text, text, side="right")
    here = np.arange(len(text)) + 1
    shared = (v > 0) & (w > 0)
    term = 1 / ((sum_v[here] - sum_v[start])[shared] / v[shared] + (sum_w[end] - sum_w[here])[shared] / w[shared])
    return np.bincount(text[shared], term, minlength=len(one))


@F.arrow_udf(T.DoubleType())
def text_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """Similarity of each pair of texts, from 0 to 1."""
    found, start = [np.zeros(0)], 0
    for part in text_slices(one):
        found.append(similarity(part, other.slice(start, len(part))))
        start += len(part)
    return pa.array(np.concatenate(found))


def _shingle_rows(batches):
    for batch in batches:
        start = 0
        for texts in text_slices(batch["text"]):
            text, code, count = shingles(texts)
            ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch({"id": batch["doc_id"].slice(start, len(texts)),
                                   "codes": pa.ListArray.from_arrays(ends, code.view(np.int64)),
                                   "counts": pa.ListArray.from_arrays(ends, count.astype(np.int64))})
            start += len(texts)


def shingle_traits(texts: DataFrame) -> DataFrame:
    """How many shingles each text (doc_id, text) has, in all and different ones, and how many that no other text has."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(_shingle_rows, f"id {kind}, codes array<long>, counts array<long>"), "text-shingles")
    own = (rows.select("id", F.inline(F.arrays_zip("codes", "counts"))).groupBy("codes")
           .agg(F.count("*").alias("texts"), F.min("id").alias("id"), F.min("counts").alias("n")).where("texts = 1")
           .groupBy("id").agg(F.sum("n").alias("own"), F.count("*").alias("own_kinds")))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda acc, n: acc + n)
    return (rows.select("id", total.alias("total"), F.size("codes").alias("kinds")).join(own, "id", "left")
            .select("id", F.struct("total", "kinds", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("own", "own_kinds")]).alias("traits")))


def may_be_similar(one: Column, other: Column, threshold: float) -> Column:
    """False if two texts with these traits are surely less similar than ``threshold``.

    If at most a share s of one text's shingles and t of the other's are in both,
    the similarity is at most 1 / (1 / s + 1 / t - 1).
    """
    def shared(x: Column, y: Column) -> Column:
        return (x["total"] - F.greatest(x["own"], x["kinds"] - y["kinds"] + y["own_kinds"])).cast("double")

    s, t = shared(one, other), shared(other, one)
    most = (1 + 1 / threshold) * (1 + 1e-9)
    return (s > 0) & (t > 0) & (one["total"] * t + other["total"] * s <= most * s * t)


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document: rows (doc_id, class_id), the class being its smallest doc_id.

    Documents are in one class if a chain of similar documents joins them.
    Equal texts are first reduced to one, so that thousands of copies cost no
    more than one text.  Case and white space don't count.  Null texts are empty, and
    all empty texts are copies of each other.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    signed = stored(texts.select("doc_id", F.md5("text").alias("content"), bands("text").alias("bands")), "signatures")
    distinct = signed.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    members = shared_buckets(distinct.select("id", F.explode("bands").alias("bucket")))
    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    compared = stored(texts.join(candidates, "doc_id"), "candidate-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        sides = [compared.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
        # Pairs are dealt out by a, which has few pairs each; a pivot b may have very many.
        return (pairs.join(sides[1], "b").repartition("a").join(sides[0], "a")
                .where(text_similarity("text_a", "text_b") >= threshold).select("a", "b"))

    def traits(ids: DataFrame) -> DataFrame:
        return shingle_traits(compared.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"))

    groups = similar_groups(members, similar, traits, lambda one, other: may_be_similar(one, other, threshold))
    return (signed.select("doc_id", "content").join(distinct.select("content", "id"), "content")
            .join(groups, "id", "left").select("doc_id", F.coalesce("component", "id").alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    ship_package(spark)
    return near_duplicates(read(spark, data_dir, "documents"))
