"""Equal documents, found with an index of cuckoo filters that documents can join and leave.

Texts are equal if they are identical without whitespace.  Only digests are
shuffled.  The index is a table with a row for each shard: the slots of a cuckoo
filter in order, each with the digest, the number of its live documents and the
one that stays.  A shard holds about ``KEYS_PER_SHARD`` distinct texts and grows
by itself.  Every batch of rows sends one row for each distinct digest, so a text
with very many copies is no burden to its shard.

The same text always has the same SHA-256 digest, and a hit of the filter counts
only if the whole digest agrees.  Null text is the empty text.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.llm.common import read, stored, text_or_empty, with_totals
from tiertext.llm.cuckoo import CuckooFilter
from tiertext.session import ship_package

KEYS_PER_SHARD = 8192
WHITESPACE = " \t\n\v\f\r"
ENTRY = "struct<digest: binary, size: long, n_chars: long, doc_id: long>"
CHANGE = "shard long, digest binary, size long, n_chars long, doc_id long"


def text_keys(docs: DataFrame) -> DataFrame:
    """For each row its doc_id, the digest of its text without whitespace, and its length in code points."""
    text = text_or_empty()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(F.translate(text, WHITESPACE, ""), 256)).alias("digest"),
                       F.char_length(text).cast("long").alias("n_chars"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def empty_index(spark: SparkSession, keys: int) -> DataFrame:
    """An index without documents, with enough shards for about ``keys`` distinct texts."""
    return spark.range(keys // KEYS_PER_SHARD + 1).select(
        F.col("id").alias("shard"), F.lit(None).cast(f"array<{ENTRY}>").alias("entries"))


def _combined(batches):
    """One row for each distinct digest of a batch: its rows, and the document of it that stays."""
    for batch in batches:
        best_first = pa.Table.from_batches([batch]).sort_by([("n_chars", "descending"), ("doc_id", "ascending")])
        of_group = pc.ScalarAggregateOptions(skip_nulls=False)
        groups = best_first.group_by(["shard", "digest"], use_threads=False).aggregate(
            [([], "count_all"), ("n_chars", "first", of_group), ("doc_id", "first", of_group)])
        yield from groups.rename_columns(["shard", "digest", "size", "n_chars", "doc_id"]).to_batches()


def _order(n_chars: int, doc_id: int | None) -> tuple:
    """The document with the least order stays; a null id comes last."""
    return -n_chars, doc_id is None, doc_id or 0


def _changed(key: tuple, shard: pa.Table, changes: pa.Table) -> pa.Table:
    """A shard after its changes: rows without a size take digests out, the others then bring documents in."""
    held = shard["entries"].to_pylist()[0]
    found = CuckooFilter([e and list(e.values()) for e in held] if held else None)
    rows = list(zip(*(changes[c].to_pylist() for c in ("digest", "size", "n_chars", "doc_id")), strict=True))
    for digest, size, _, _ in rows:
        if size is None:
            found.remove(digest)
    for digest, size, n_chars, doc_id in rows:
        if size is None:
            continue
        if entry := found.find(digest):
            entry[1] += size
            if _order(n_chars, doc_id) < _order(*entry[2:]):
                entry[2:] = n_chars, doc_id
        else:
            found.add([digest, size, n_chars, doc_id])
    names = ("digest", "size", "n_chars", "doc_id")
    kind = pa.list_(pa.struct([("digest", pa.binary()), ("size", pa.int64()), ("n_chars", pa.int64()), ("doc_id", pa.int64())]))
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()),
                     "entries": pa.array([[e and dict(zip(names, e, strict=True)) for e in found.entries]], kind)})


def _apply(index: DataFrame, changes: DataFrame) -> DataFrame:
    out = index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_changed, index.schema)
    return stored(out, "duplicate-index")


def add_documents(index: DataFrame, keys: DataFrame) -> DataFrame:
    """The index after the documents of ``keys`` (see ``text_keys``) have joined it."""
    rows = keys.select(_shard(index.count()).alias("shard"), "digest", "n_chars", "doc_id")
    return _apply(index, rows.mapInArrow(_combined, CHANGE))


def remove_documents(index: DataFrame, keys: DataFrame, gone: DataFrame) -> DataFrame:
    """The index after documents have left it.

    ``keys`` holds the keys of all documents in the index, ``gone`` the doc_id of
    those that leave.  The digests of these are taken out; documents that still
    have such a text join again, so the next best one stays.
    """
    shard = _shard(index.count()).alias("shard")
    gone = gone.select("doc_id").distinct()
    touched = keys.join(gone, "doc_id", "left_semi").select("digest").distinct()
    out = touched.select(shard, "digest", *[F.lit(None).cast("long").alias(c) for c in ("size", "n_chars", "doc_id")])
    left = keys.join(gone, "doc_id", "left_anti").join(touched, "digest", "left_semi")
    return _apply(index, out.union(left.select(shard, "digest", "n_chars", "doc_id").mapInArrow(_combined, CHANGE)))


def live_texts(index: DataFrame) -> DataFrame:
    """Each distinct text of the index: digest, group_size and keep_id."""
    entries = index.select(F.explode("entries").alias("e")).where("e is not null")
    return entries.select("e.digest", F.col("e.size").alias("group_size"), F.col("e.doc_id").alias("keep_id"))


def equal_documents(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the document of its group of equal texts that stays.

    Rows (doc_id, keep_id, group_size, kept, text_sha256).  The longest original
    text stays, of equally long ones that with the smallest doc_id; a null id
    comes last.  Rows that repeat a doc_id count as documents of their own, and are
    all kept if that id stays.  Other columns of ``docs`` are not read.
    """
    keys = stored(text_keys(docs), "text-keys")
    n = keys.count()
    index = add_documents(empty_index(docs.sparkSession, n), keys)
    return with_totals(keys, live_texts(index), "digest", "group_size", n).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of equal texts among all stored documents."""
    ship_package(spark)
    return equal_documents(read(spark, data_dir, "documents"))
