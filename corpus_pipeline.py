"""Turns raw documents into token-budget training batches.

The stages drop text of poor quality, keep one document of each group of near
duplicates, mask personal data, mix the sources to their target weights and pack
the rest into batches.  Each stage works on everything its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiertext.llm import mixing, near_duplicates, packing, pii, quality
from tiertext.llm.common import read, stored
from tiertext.session import ship_package


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the text labelled as good.

    They are dealt out anew, as later stages would otherwise inherit uneven input files.
    """
    ship_package(spark)
    judged = quality.classify_labelled(docs, read(spark, sf_dir, "labels"), names=("_perplexity", "_keep"))
    return judged.where("_keep").select(docs.columns).repartition("doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    ship_package(spark)
    kept = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    ship_package(spark)
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of the mix; a document stands twice if its source is short of text."""
    return mixing.mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their length in words, padded length and batch."""
    return packing.pack(docs.withColumn("length", mixing.word_count()))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
