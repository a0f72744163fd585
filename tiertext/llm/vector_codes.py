"""Short codes for vectors: each quarter of a vector is replaced by the number of a typical one.

The codebook of a quarter has up to 256 entries, found by k-means in whole
numbers, so every run and every partitioning gives the same codes.  The method is
ball k-means.  The parts that an entry was nearest to form its ball.  Another
entry j can only take over a part at distance d from its entry i if d(i, j) / 2 is
at most d.  So the ball's radius names the neighbours that matter at all, parts
closer than half the way to the next entry are a stable core that isn't compared,
and the others lie in rings, each with its own short list of candidates.

Vectors stay in their partitions.  Only sums by entry, 4 x 256 rows a task, are
shuffled, and only the codebooks reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.llm.common import finite, read, stored, whole_rows, with_totals
from tiertext.session import ship_package

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
SLACK = 1e-9


class Balls:
    """The entries of one codebook with, for each, all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.half = np.sqrt([((entries - e) ** 2).sum(axis=1) for e in entries]).reshape(len(entries), -1) / 2 if len(entries) else np.zeros((0, 0))
        self.order = np.argsort(self.half, axis=1, kind="stable")
        self.half = np.take_along_axis(self.half, self.order, axis=1)

    def nearest(self, parts: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The nearest entry of every part, the first of equally near ones; ``own`` is the one before."""
        distance = np.sqrt(((parts - self.entries[own]) ** 2).sum(axis=1)) * (1 + SLACK) + SLACK
        radius = np.zeros(len(self.entries))
        np.maximum.at(radius, own, distance)
        found = own.copy()
        for i in np.unique(own):
            neighbours = self.order[i, :np.searchsorted(self.half[i], radius[i], "right")]
            if len(neighbours) < 2:
                continue
            members = np.flatnonzero((own == i) & (distance >= self.half[i, 1]))
            reached = np.searchsorted(self.half[i, :len(neighbours)], distance[members], "right")
            ring = np.ceil(np.log2(reached))
            for r in np.unique(ring):
                inside = members[ring == r]
                candidates = np.sort(neighbours[:int(2 ** r)])
                found[inside] = candidates[_squares(parts[inside], self.entries[candidates]).argmin(axis=1)]
        return found


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of parts to entries, less the parts' own squares."""
    parts, entries = parts.astype(np.float64), entries.astype(np.float64)  # still exact, and faster
    return (entries ** 2).sum(axis=1) - 2 * parts @ entries.T


def _assigned(codebooks: list[np.ndarray]):
    """A pass that gives every part its nearest entry, and each vector its squared error."""
    def assign(batches):
        balls = [Balls(entries) for entries in codebooks]
        for batch in batches:
            points = whole_points(batch["point"])
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(-1, PARTS).astype(np.int64)
            error = np.zeros(len(points), dtype=np.int64)
            for p, parts in enumerate(np.split(points, PARTS, axis=1)):
                codes[:, p] = balls[p].nearest(parts, codes[:, p])
                error += ((parts - codebooks[p][codes[:, p]]) ** 2).sum(axis=1)
            done = {"code": pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), "error": pa.array(error)}
            yield pa.record_batch({name: done.get(name, batch[name]) for name in batch.schema.names})
    return assign


def whole_points(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _sums(n_entries: int):
    """A pass that adds up the parts of each entry over a whole task."""
    def add_up(batches):
        totals = counts = None
        for batch in batches:
            points = whole_points(batch["point"])
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(-1, PARTS)
            if totals is None:
                totals, counts = np.zeros((PARTS * n_entries, points.shape[1] // PARTS), dtype=np.int64), np.zeros(PARTS * n_entries, dtype=np.int64)
            for p, parts in enumerate(np.split(points, PARTS, axis=1)):
                np.add.at(totals, p * n_entries + codes[:, p].astype(np.int64), parts)
                counts += np.bincount(p * n_entries + codes[:, p].astype(np.int64), minlength=len(counts))
        if totals is not None:
            used = np.flatnonzero(counts)
            yield pa.record_batch({"entry": pa.array(used), "n": pa.array(counts[used]), "total": pa.array(list(totals[used]), pa.list_(pa.int64()))})
    return add_up


def _moved(codebooks: list[np.ndarray], assigned: DataFrame) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay."""
    n_entries, width = codebooks[0].shape
    sums = (assigned.select("point", "code").mapInArrow(_sums(n_entries), "entry long, n long, total array<long>")
            .groupBy("entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)])).toArrow()
    moved = np.concatenate(codebooks)
    entry, n, *total = (column.to_numpy() for column in sums.columns)
    if len(entry):
        moved[entry] = np.stack(total, axis=1) // n[:, None]
    return np.split(moved, PARTS)


def encoded(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """The vectors with ``code`` (a byte for each quarter) and ``error``, and the four codebooks.

    ``vectors`` has the columns vec_id, label and embedding.  Vectors that are null
    or hold a null or non-finite number are left out.  Shorter vectors are filled up
    with zeros.  The codebooks start as the parts of the vectors with the smallest
    vec_id, a null id coming last.  A component beyond 4096 raises an error.
    """
    sound = vectors.select("vec_id", "label", "embedding").where(finite("embedding"))
    width = -(-(sound.agg(F.max(F.size("embedding"))).first()[0] or 1) // PARTS) * PARTS
    first = sound.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    codebooks = np.split(whole_rows(first[0].combine_chunks(), width, SCALE), PARTS, axis=1)

    def prepare(batches):
        for batch in batches:
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "label": batch["label"],
                "point": pa.array(list(whole_rows(batch["embedding"], width, SCALE)), pa.list_(pa.int64())).cast(pa.list_(pa.int32())),
                "code": pa.array([bytes(PARTS)] * len(batch), pa.binary()), "error": pa.array(np.zeros(len(batch), dtype=np.int64))})

    kinds = ", ".join(f"{name} {sound.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    schema = f"{kinds}, point array<int>, code binary, error long"
    points = stored(sound.mapInArrow(prepare, schema), "vector-points")
    for _ in range(ROUNDS):
        points = stored(points.mapInArrow(_assigned(codebooks), schema), "vector-points")
        codebooks = _moved(codebooks, points)
    return stored(points.mapInArrow(_assigned(codebooks), schema), "vector-codes"), codebooks


def vector_codes(vectors: DataFrame) -> DataFrame:
    """The code of every usable vector, its error, and the error of all vectors with its label.

    Rows (vec_id, code, error, label_error, codebooks_sha256); see ``encoded``.  A
    code has two hex digits for each quarter.  Null labels count as one label.
    """
    codes, codebooks = encoded(vectors)
    digest = hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel()).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return with_totals(codes.select("vec_id", "label", "code", "error"), by_label, "label", "n", codes.count()).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all stored embeddings."""
    ship_package(spark)
    return vector_codes(read(spark, data_dir, "embeddings"))
