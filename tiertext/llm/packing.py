"""Packing documents of like length into batches with little padding.

Texts are padded to the length of their bucket.  The bucket boundaries are the
best there are for the whole corpus: dynamic programming over the histogram of
lengths finds those with the least padding.  Inside each bucket the documents,
in shuffled order, fill batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.llm.common import read
from tiertext.llm.mixing import word_count
from tiertext.llm.ordering import even_blocks, running_total, shuffled


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    The histogram's bins are given by rising greatest length, with the number
    of documents and of tokens in each.
    """
    n = len(lengths)
    number, tokens = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(totals)])
    least = np.full(n + 1, np.inf)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        best, came = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        best[0] = 0
        for end in range(1, n + 1):
            padding = least[:end] + lengths[end - 1] * (number[end] - number[:end]) - (tokens[end] - tokens[:end])
            came[end] = np.argmin(padding)
            best[end] = padding[came[end]]
        least = best
        cuts.append(came)
    ends, end = [], n
    for came in reversed(cuts):
        if end:
            ends.append(int(lengths[end - 1]))
            end = came[end]
    return ends[::-1]


def _bin(length: Column) -> Column:
    """Histogram bin: exact up to 256 tokens, then 128 bins for each doubling, so that bins stay few."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 7))
    return F.ceil(length / step) * step


def pack(documents: DataFrame, buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """Add ``padded_length`` and ``batch`` to documents with columns doc_id and length.

    Batch numbers count from 0 within a padded length.  A batch holds as many
    rows as its budget allows at that length; a document longer than the budget
    is a batch of its own, so none is cut.  Null lengths count as 0, and
    documents without tokens share batches of length 0.
    """
    length = F.coalesce("length", F.lit(0))
    histogram = (documents.groupBy(_bin(length).alias("bin"))
                 .agg(F.max(length).alias("longest"), F.count("*").alias("n"), F.sum(length).alias("tokens"))
                 .orderBy("longest").toPandas())
    ends = best_boundaries(*(histogram[c].to_numpy() for c in ("longest", "n", "tokens")), buckets) or [0]
    padded = F.coalesce(*[F.when(length <= end, F.lit(end)) for end in ends]).cast("long")
    placed = running_total(documents.withColumn("padded_length", padded), ["padded_length"], shuffled("doc_id"),
                           F.lit(1), "_place", even_blocks(documents))
    rows = F.greatest(F.lit(1), F.floor(batch_tokens / F.greatest("padded_length", F.lit(1))))
    return placed.withColumn("batch", F.floor((F.col("_place") - 1) / rows)).drop("_place")


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch and padded length of every document, with its length in words."""
    sized = read(spark, data_dir, "documents").select("doc_id", word_count().alias("length"))
    return pack(sized)
