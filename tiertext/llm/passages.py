"""Passages that repeat across documents, found by chaining shared seeds.

Seeds are word k-mers, thinned so that every stretch of WINDOW of them keeps one.
A seed's occurrences are matched with its first one, in the document with the
smallest id, so a passage in thousands of documents gives one match for each.
Where a document's seeds were first seen in different documents, they are matched
with the latest earlier document too: it may hold the passage as a whole.
The matches of two documents are chained in order, at a cost for gaps, with a
Fenwick tree.  Each chain is then aligned with the words of both texts, which
finds passages whose copies were edited, and parted where the texts are unlike.
Only the stretches around shared seeds are moved to be aligned, not whole texts.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tiertext.llm.common import mix, read, stored, text_or_empty, text_slices
from tiertext.llm.near_duplicates import GOLDEN, word_hashes
from tiertext.session import ship_package

SEED_WORDS = 6
WINDOW = 4
GAP_COST = 0.1
# Words kept on both sides of a stretch with shared seeds.  Copies that are alike enough share a seed much more often.
MARGIN = 100
DOCUMENTS_AT_ONCE = 200
# Seeds are moved in lists, one for each bucket of their hashes, which takes far fewer bytes than a row for each.
BUCKETS = 1024
SEEDS_AT_ONCE = 500_000
SKIP = 3
# Words passed over in both texts, fewest first.
JUMPS = sorted(((i, j) for i in range(SKIP + 1) for j in range(SKIP + 1) if i or j), key=lambda jump: (sum(jump), abs(jump[0] - jump[1])))
STRETCHES = T.ArrayType(T.StructType([
    T.StructField("first_doc_id", T.LongType()),
    *[T.StructField(name, T.IntegerType()) for name in ("low", "high", "first_low", "first_high")],
    T.StructField("matches", T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("first_at", T.IntegerType())])))]))
# Whether each code point is white space; the last entry stands for all greater ones.
SPACES = np.array([chr(point).isspace() for point in range(0x3002)])
PARTS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("text", T.StringType())]))


def seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of the seeds of all texts."""
    words, sizes = word_hashes(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[text]
    count = max(len(words) - SEED_WORDS + 1, 0)
    code = np.zeros(count, dtype=np.uint64)
    for i in range(SEED_WORDS):
        code = mix(code + GOLDEN) + words[i:count + i]
    code = mix(code)
    whole = at[:count] <= sizes[text[:count]] - SEED_WORDS
    whole[1:] &= code[1:] != code[:-1]
    order = np.where(whole, code, np.uint64(2**64 - 1))
    padded = np.append(order, np.full(WINDOW - 1, np.uint64(2**64 - 1)))
    if not count:
        return text[:0], at[:0], code
    picked = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).argmin(axis=1) + np.arange(count)
    picked = np.unique(picked[picked < count])
    picked = picked[whole[picked]]
    return text[picked], at[picked], code[picked]


def _bucketed(doc_id: pa.Array, at: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """The seeds in lists, one row for each bucket of hashes that has some."""
    bucket = (code % np.uint64(BUCKETS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    held = np.bincount(bucket, minlength=BUCKETS)
    filled = np.flatnonzero(held)
    ends = pa.array(np.append(0, np.cumsum(held[filled])).astype(np.int32))
    columns = {"doc_id": doc_id.take(pa.array(order)), "at": pa.array(at[order].astype(np.int32)), "seed": pa.array(code[order].view(np.int64))}
    return pa.record_batch({"bucket": filled.astype(np.int32)} | {name: pa.ListArray.from_arrays(ends, c) for name, c in columns.items()})


def _seed_rows(batches):
    doc_ids, places, codes, held = [], [], [], 0
    for batch in batches:
        start = 0
        for texts in text_slices(batch["text"]):
            text, at, code = seeds(texts)
            doc_ids.append(batch["doc_id"].take(pa.array(text + start)))
            places.append(at)
            codes.append(code)
            held += len(code)
            start += len(texts)
            if held >= SEEDS_AT_ONCE:
                yield _bucketed(pa.concat_arrays(doc_ids), np.concatenate(places), np.concatenate(codes))
                doc_ids, places, codes, held = [], [], [], 0
    if held:
        yield _bucketed(pa.concat_arrays(doc_ids), np.concatenate(places), np.concatenate(codes))


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Disjoint chains of matches that rise in both texts, best first.

    Every match scores its words, less a cost for the words skipped since the
    match before it.  The cost splits into a part of each match, so the best
    predecessor is the greatest value among the lower places of the other text,
    which a Fenwick tree of prefix maxima gives in logarithmic time.
    """
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    if all(x < next_x and y < next_y and GAP_COST * (next_x - x + next_y - y) < SEED_WORDS - GAP_COST
           for (x, y), (next_x, next_y) in pairwise(matches)):
        return [matches] if matches else []  # every match gains more than it costs to go on to it
    place = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree = [(0.0, -1)] * (len(place) + 1)
    score, before = [], []
    for i, (x, y) in enumerate(matches):
        best, k = (float("-inf"), -1), place[y] - 1
        while k:
            if tree[k][1] >= 0:
                best = max(best, tree[k])
            k &= k - 1
        joined = best[0] - GAP_COST * (x + y)
        score.append(SEED_WORDS + max(joined, 0.0))
        before.append(best[1] if joined > 0 else -1)
        value, k = (score[i] + GAP_COST * (x + y), i), place[y]
        while k < len(tree):
            if tree[k][1] < 0 or tree[k] < value:
                tree[k] = value
            k += k & -k
    used, found = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _beyond(one: list[str], two: list[str], x: int, y: int, step: int) -> list[tuple[int, int, int]]:
    """Runs of equal words from (x, y) on, or before it, as (x, y, words).

    Up to SKIP words may be changed, inserted or missing between two runs, if the
    words after them are alike again.
    """
    def alike(a: int, b: int) -> bool:
        if not (0 <= a < len(one) and 0 <= b < len(two) and one[a] == two[b]):
            return False
        places = [(a + i * step, b + i * step) for i in range(4)]
        inside = [one[a] == two[b] for a, b in places if 0 <= a < len(one) and 0 <= b < len(two)]
        return len(inside) > 1 and sum(inside) >= min(3, len(inside))

    runs = []
    while True:
        size = 0
        while 0 <= x < len(one) and 0 <= y < len(two) and one[x] == two[y]:
            x, y, size = x + step, y + step, size + 1
        if size:
            runs.append((x - size, y - size, size) if step > 0 else (x + 1, y + 1, size))
        jump = next(((i, j) for i, j in JUMPS if alike(x + i * step, y + j * step)), None)
        if jump is None:
            return runs if step > 0 else runs[::-1]
        x, y = x + jump[0] * step, y + jump[1] * step


def align(one: list[str], two: list[str], chain: list[tuple[int, int]], least_words: int) -> list[list[tuple[int, int, int]]]:
    """Runs of equal words, as (x, y, words), along a chain and beyond its ends.

    The chain is parted where as many words as a passage has are unlike.
    """
    x, y = chain[0]
    parts = [_beyond(one, two, x - 1, y - 1, -1)]
    for next_x, next_y in chain:
        if next_x <= x or next_y <= y:
            continue
        a, b = one[x:next_x], two[y:next_y]
        blocks = [(0, 0, len(a))] if a == b else [
            m for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks() if m[2]]
        if max(len(a), len(b)) - sum(m[2] for m in blocks) >= least_words:
            parts[-1] += _beyond(one, two, x, y, 1)
            parts.append(_beyond(one, two, next_x - 1, next_y - 1, -1))
        else:
            parts[-1] += [(x + i, y + j, size) for i, j, size in blocks]
        x, y = next_x, next_y
    parts[-1] += _beyond(one, two, x, y, 1)
    return [part for part in parts if part]


def alike_stretches(runs: list[tuple[int, int, int]], least_words: int, least_identity: float) -> list[tuple[int, int, int, int, float]]:
    """Start and end in both texts, and share of equal words, of the passages among the runs.

    The longest stretch that is alike enough comes first, without ends that are
    more unlike than alike; then what is left on both sides of it is searched.
    """
    x, y, size = np.array(runs, dtype=np.int64).T
    equal = np.append(0, np.cumsum(size))
    found, open_ranges = [], [(0, len(runs))]
    while open_ranges:
        low, high = open_ranges.pop()
        best = (0, low, low)
        for i in range(low, high):
            if x[high - 1] + size[high - 1] - x[i] <= max(best[0], least_words - 1):
                break
            words = x[i:high] + size[i:high] - x[i]
            longest = np.maximum(words, y[i:high] + size[i:high] - y[i])
            enough = np.flatnonzero(equal[i + 1:high + 1] - equal[i] >= least_identity * longest)
            if len(enough) and words[enough[-1]] > best[0]:
                best = (words[enough[-1]], i, i + enough[-1] + 1)
        if best[0] < least_words:
            continue
        _, i, j = best
        # Each run counts for its words, each gap before a run against them.
        gaps = np.maximum(x[i + 1:j] - x[i:j - 1] - size[i:j - 1], y[i + 1:j] - y[i:j - 1] - size[i:j - 1])
        before = equal[i:j] - equal[i] - np.append(0, np.cumsum(gaps))
        lowest = np.minimum.accumulate(before)
        last = int(np.argmax(before + size[i:j] - lowest))
        first = int(np.argmin(before[:last + 1]))
        i, j = i + first, i + last + 1
        start, end, other_start, other_end = (int(n) for n in (x[i], x[j - 1] + size[j - 1], y[i], y[j - 1] + size[j - 1]))
        identity = float(equal[j] - equal[i]) / max(end - start, other_end - other_start)
        if end - start >= least_words and identity >= least_identity:
            found.append((start, end, other_start, other_end, identity))
        open_ranges += [(low, i), (j, high)]
    return found


PASSAGES = T.ArrayType(T.StructType([
    T.StructField("first_doc_id", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("first_start", T.IntegerType()), T.StructField("first_end", T.IntegerType()),
    T.StructField("n_words", T.IntegerType()), T.StructField("identity", T.DoubleType())]))


def passages(text: str, first_text: str, matches: list[dict], least_words: int, least_identity: float) -> list[dict]:
    """Repeated passages of two texts, with their places in code points."""
    one, two = text.lower().split(), first_text.lower().split()
    found = []
    for chain in chains([(m["at"], m["first_at"]) for m in matches]):
        chain = [m for m in chain if not any(start <= m[0] < end for start, end, *_ in found)]
        for runs in align(one, two, chain, least_words) if chain else ():
            if sum(size for *_, size in runs) < least_identity * least_words:
                continue
            for passage in alike_stretches(runs, least_words, least_identity):
                known = sum(max(0, min(passage[1], end) - max(passage[0], start)) for start, end, *_ in found)
                if 2 * known <= passage[1] - passage[0]:
                    found.append(passage)
    if not found:
        return []
    (starts, ends), (first_starts, first_ends) = word_spans(text), word_spans(first_text)
    return [{"start": int(starts[start]), "end": int(ends[end - 1]),
             "first_start": int(first_starts[other_start]), "first_end": int(first_ends[other_end - 1]),
             "n_words": end - start, "identity": identity} for start, end, other_start, other_end, identity in found]


def stretches(seen: list[tuple]) -> list[tuple]:
    """The stretches of a document to align with earlier ones, from where its seeds were seen.

    Each seed has its place, then document and place of its first occurrence and of
    the latest earlier one, null if that is in the same document.  Places in a
    stretch count from its start; the ends are exclusive.
    """
    places, firsts, latest = {}, {}, {}
    for at, first, first_at, previous, previous_at in seen:
        if previous is None:
            previous, previous_at = first, first_at
        places.setdefault(first, set()).add((at, first_at))
        firsts.setdefault(previous, set()).add(first)
        latest.setdefault(previous, set()).add((at, previous_at))
    for doc_id, several in firsts.items():
        if len(several) > 1:
            places.setdefault(doc_id, set()).update(latest[doc_id])
    found = []
    for doc_id, matches in places.items():
        matches = sorted(matches)
        cuts = [i for i in range(1, len(matches)) if matches[i][0] - matches[i - 1][0] > 2 * MARGIN]
        for start, end in zip([0, *cuts], [*cuts, len(matches)], strict=True):
            ats, first_ats = zip(*matches[start:end], strict=True)
            low, first_low = max(0, ats[0] - MARGIN), max(0, min(first_ats) - MARGIN)
            found.append((doc_id, low, ats[-1] + SEED_WORDS + MARGIN, first_low, max(first_ats) + SEED_WORDS + MARGIN,
                          [(x - low, y - first_low) for x, y in matches[start:end]]))
    return found


@F.arrow_udf(STRETCHES)
def document_stretches(seen: pa.Array) -> pa.Array:
    """The stretches of each document, worked out for a few documents at a time to save memory."""
    kind = to_arrow_type(STRETCHES)
    found = [pa.array([], kind)]
    for start in range(0, len(seen), DOCUMENTS_AT_ONCE):
        part = seen.slice(start, DOCUMENTS_AT_ONCE)
        seeds_seen = part.flatten()
        columns = (pc.struct_field(seeds_seen, path).to_pylist() for path in (
            ["at"], ["first", "doc_id"], ["first", "at"], ["previous", "doc_id"], ["previous", "at"]))
        rows = zip(*columns, strict=True)
        found.append(pa.array([stretches(list(islice(rows, n))) for n in pc.list_value_length(part).to_pylist()], kind))
    return pa.concat_arrays(found)


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in code points."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    filled = np.zeros(len(points) + 2, dtype=np.int8)
    filled[1:-1] = ~SPACES[np.minimum(points, len(SPACES) - 1)]
    turns = np.diff(filled)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def part_of_text(text: str, spans: tuple[np.ndarray, np.ndarray], low: int, high: int) -> tuple[int, str]:
    """The code point where word ``low`` starts, and the text from there up to word ``high``."""
    starts, ends = spans
    start = int(starts[low])
    return start, text[start:ends[min(high, len(ends)) - 1]]


@F.arrow_udf(PARTS)
def first_parts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The parts of each text that the stretches ``wanted`` of later documents are to be aligned with."""
    kind, found, known, spans = to_arrow_type(PARTS), [], None, None
    for value, ranges in zip(texts, wanted, strict=True):
        text = value.as_py()
        if text != known:
            known, spans = text, word_spans(text)
        places = zip(*(pc.struct_field(ranges.values, name).to_pylist() for name in ("first_low", "first_high")), strict=True)
        parts = (part_of_text(text, spans, low, high) for low, high in places)
        found.append(pa.array([[{"start": start, "text": part} for start, part in parts]], kind))
    return pa.concat_arrays(found) if found else pa.array([], kind)


def repeated_passages(documents: DataFrame, least_words: int = 50, least_identity: float = 0.8) -> DataFrame:
    """Passages that an earlier document (by doc_id) has too.

    One row for each: doc_id, start and end (code points, the end exclusive),
    first_doc_id with the place there, n_words and identity, the share of equal
    words.  A passage in many documents is compared with the first of them, and
    with the latest earlier one if parts of it were first seen in different documents.
    Case and white space don't count.  Null and short texts have none.
    Ids are expected to be unique; equal rows count once.
    """
    def of_document(text: str, several: pa.Scalar) -> list[dict]:
        spans, found = word_spans(text), []
        columns = (pc.struct_field(several.values, path).to_pylist() for path in (
            ["first_doc_id"], ["low"], ["high"], ["there", "start"], ["there", "text"]))
        matches = (pc.struct_field(several.values, name).to_pylist() for name in ("at", "first_at"))
        for first_doc_id, low, high, first, there, ats, first_ats in zip(*columns, *matches, strict=True):
            start, here = part_of_text(text, spans, low, high)
            places = [{"at": at, "first_at": first_at} for at, first_at in zip(ats, first_ats, strict=True)]
            for p in passages(here, there, places, least_words, least_identity):
                found.append(p | {"first_doc_id": first_doc_id, "start": p["start"] + start, "end": p["end"] + start,
                                  "first_start": p["first_start"] + first, "first_end": p["first_end"] + first})
        return found

    @F.arrow_udf(PASSAGES)
    def find(text: pa.Array, several: pa.Array) -> pa.Array:
        return pa.array((of_document(a.as_py(), b) for a, b in zip(text, several, strict=True)), to_arrow_type(PASSAGES))

    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    place = F.struct("doc_id", "at")
    earlier = Window.partitionBy("bucket", "seed").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1)
    seen = (texts.mapInArrow(_seed_rows, "bucket int, doc_id array<long>, at array<int>, seed array<long>").repartition("bucket")
            .select("bucket", F.inline(F.arrays_zip("doc_id", "at", "seed")))
            .select("doc_id", "at", F.min(place).over(earlier).alias("first"), F.max(place).over(earlier).alias("previous"))
            .where("first is not null")
            .withColumn("previous", F.when(F.col("previous.doc_id") != F.col("first.doc_id"), F.col("previous"))))
    shared = stored(seen.groupBy("doc_id").agg(F.collect_list(F.struct("at", "first", "previous")).alias("seen"))
                    .select("doc_id", F.explode(document_stretches("seen")).alias("stretch")).select("doc_id", "stretch.*"), "shared-stretches")
    # Both joins read the texts in the same form, so they are shuffled once.  A text meets its stretches in
    # lists: a row for each stretch would repeat long texts very often.  Stretches of a passage with very many
    # copies are in a list for every few splits they are stored in.
    whole = texts.select(F.col("doc_id").alias("text_id"), "text")
    there = (shared.withColumn("split", F.expr("spark_partition_id() div 8")).groupBy("first_doc_id", "split")
             .agg(F.collect_list(F.struct("doc_id", "low", "high", "first_low", "first_high", F.col("matches.at").alias("at"),
                                         F.col("matches.first_at").alias("first_at"))).alias("wanted"))
             .join(whole, F.col("first_doc_id") == F.col("text_id"))
             .select("first_doc_id", F.inline(F.arrays_zip("wanted", first_parts("text", "wanted").alias("there")))))
    # Dealt out before they are gathered: copies of a passage lie side by side here, which packs well.
    return (there.select("wanted.*", "first_doc_id", "there").repartition("doc_id").groupBy("doc_id")
            .agg(F.collect_list(F.struct("first_doc_id", "low", "high", "at", "first_at", "there")).alias("several"))
            .join(whole, F.col("doc_id") == F.col("text_id"))
            .select("doc_id", F.inline(find("text", "several")))
            .select("doc_id", "start", "end", "first_doc_id", "first_start", "first_end", "n_words", "identity").distinct())


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repeated passages of the documents."""
    ship_package(spark)
    return repeated_passages(read(spark, data_dir, "documents"))
