"""Helpers shared by the text preparation jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.session import work_path
from tiertext.sources.tables import table_path

SLICE_BYTES = 1 << 19
MOST_HOT_KEYS = 1000
LARGEST_COMPONENT = 4096


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a new
    computation, and a table that is used twice is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_totals(rows: DataFrame, totals: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """Join each row to the one row of ``totals`` with its key, null being a key too.

    ``size`` names the number of rows with a key.  A key that more than one row in
    ``MOST_HOT_KEYS`` has is hot.  There are fewer hot keys than that, so they are
    broadcast and their rows stay where they are; only the others are shuffled.
    """
    totals = totals.withColumnRenamed(key, "_key")
    same, hot = F.col(key).eqNullSafe(F.col("_key")), F.col(size) > n_rows / MOST_HOT_KEYS
    few = F.broadcast(totals.where(hot))
    rest = rows.join(few.select("_key"), same, "left_anti")
    return rows.join(few, same).union(rest.join(totals.where(~hot), same)).drop("_key")


def text_or_empty(column: str = "text"):
    """The text column as a string, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, so that work arrays stay small."""
    if not len(texts):
        return
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the number of bytes of each."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data or b"", dtype=np.uint8)
    return held[ends[0]:ends[-1]], np.diff(ends).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def finite(column: str) -> Column:
    """Whether an array is there and all its numbers are too, and are finite."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def whole_rows(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x), filled up with zeros to ``width``.

    Components beyond ``LARGEST_COMPONENT`` raise an error: sums of their squares
    would not be exact in floating point.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() > LARGEST_COMPONENT:
        raise ValueError(f"a component is beyond {LARGEST_COMPONENT}")
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(sizes)), sizes), at] = np.floor(scale * values).astype(np.int64)
    return rows
