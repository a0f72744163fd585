"""Near-duplicate vectors by dual traversal of cover trees.

Unit vectors with a cosine of at least t lie within sqrt(2 - 2t) of each other.
Vectors are dealt to the nearest of some centres, and large cells are split into
blocks of bounded size.  For every two blocks that are near enough to hold a
link, one task builds a cover tree of each (nested levels whose radius halves)
and walks both together: two nodes are left out as soon as their distance
exceeds their covering radii and the link distance.  What remains is compared
exactly, so no link is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.llm.common import read, stored
from tiertext.llm.grouping import components
from tiertext.session import ship_package

BLOCK_ROWS = 4096
MOST_CENTRES = 1024
LEAF_ROWS = 128
FAN_OUT = 32
SLACK = 1e-6


def unit_rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision; short vectors are padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), dimensions))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(sizes)), sizes), at] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Node:
    """A set of points, the first of which is the centre, with the radius that covers them."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, split: bool = True):
        self.rows, self.centre = rows, points[rows[0]]
        self.radius = float(np.linalg.norm(points[rows] - self.centre, axis=1).max())
        self.children = []
        if not split or len(rows) <= LEAF_ROWS or self.radius < SLACK:
            return
        while len(rows) and len(self.children) < FAN_OUT:
            near = np.linalg.norm(points[rows] - points[rows[0]], axis=1) <= self.radius / 2
            self.children.append(Node(points, rows[near]))
            rows = rows[~near]
        if len(rows):
            self.children.append(Node(points, rows, split=False))


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked points; a group is named by its first point."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        if (apart := low < high).sum() == 0:
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group != group[group]).any():
            group[:] = group[group]


def linked(points: np.ndarray, copies: np.ndarray, second: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each point: how many vectors link to it, and the first point of its group.

    ``second`` marks the points of the second block; with none, the first block
    is compared with itself.
    """
    reach = np.sqrt(2 - 2 * threshold) + SLACK
    n_links, group = np.zeros(len(points), dtype=np.int64), np.arange(len(points))
    first = Node(points, np.flatnonzero(~second))
    other = Node(points, np.flatnonzero(second)) if second.any() else first
    waiting = [(first, other)]
    while waiting:
        one, two = waiting.pop()
        if np.linalg.norm(one.centre - two.centre) > one.radius + two.radius + reach:
            continue
        if one is two and one.children:
            waiting += [(a, b) for i, a in enumerate(one.children) for b in one.children[i:]]
        elif two.children and (not one.children or two.radius > one.radius):
            waiting += [(one, child) for child in two.children]
        elif one.children:
            waiting += [(child, two) for child in one.children]
        else:
            for start in range(0, len(one.rows), 512):
                rows = one.rows[start:start + 512]
                near = points[rows] @ points[two.rows].T >= threshold
                if one is two:
                    near[np.arange(len(rows)), np.arange(start, start + len(rows))] = False
                else:
                    n_links[two.rows] += copies[rows] @ near
                n_links[rows] += near @ copies[two.rows]
                a, b = np.nonzero(near)
                _merge(group, rows[a], two.rows[b])
    return n_links, group


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links of every vector: rows (vec_id, n_links, component_id, kept).

    ``vectors`` has the columns vec_id and embedding.  Vectors that are null,
    empty or zero, or hold a null or non-finite number, link with nothing.  Equal
    vectors are compared once and counted as often as they occur.
    """
    value = F.col("embedding")
    sound = F.coalesce(F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists(value, lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", F.when(sound, F.md5(value.cast("string"))).alias("key"), "embedding")
    distinct = stored(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    n, dimensions = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_centres = min(n // BLOCK_ROWS + 1, MOST_CENTRES)
    centres = unit_rows(distinct.orderBy(F.xxhash64("id")).limit(n_centres).select("embedding").toArrow()[0].combine_chunks(), dimensions or 0)

    def deal(batches):
        for batch in batches:
            rows = unit_rows(batch["embedding"], dimensions)
            distance = np.sqrt(np.maximum(2 - 2 * rows @ centres.T, 0))
            cell = distance.argmin(axis=1)
            yield pa.record_batch({"id": batch["id"], "copies": batch["copies"], "embedding": batch["embedding"],
                                   "cell": cell.astype(np.int32), "distance": distance[np.arange(len(cell)), cell]})

    dealt = stored(distinct.select("id", "copies", "embedding").mapInArrow(
        deal, "id long, copies long, embedding array<float>, cell int, distance double"), "vector-cells")
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    pairs = block_pairs(dealt, cells, centres, np.sqrt(2 - 2 * threshold) + SLACK)

    def compare(table: pa.Table) -> pa.Table:
        points = unit_rows(table["embedding"].combine_chunks(), dimensions)
        ids = table["id"].to_numpy()
        n_links, group = linked(points, table["copies"].to_numpy(), table["second"].to_numpy(), threshold)
        some = np.flatnonzero(n_links)
        return pa.table({"id": ids[some], "n": n_links[some], "other": ids[group[some]]})

    found = stored(pairs.groupBy("block", "other_block").applyInArrow(compare, "id long, n long, other long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    ids = distinct.select("key", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    n_links = F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component = F.coalesce("component", "id", "vec_id")
    return keyed.select("vec_id", "key").join(ids, "key", "left").select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def block_pairs(dealt: DataFrame, cells, centres: np.ndarray, reach: float) -> DataFrame:
    """Every vector once for each pair of blocks to compare: adds block, other_block and second."""
    spark = dealt.sparkSession
    cells = cells.sort_values("cell")
    at, radius = centres[cells["cell"]], cells["radius"].to_numpy()
    distance = np.sqrt(np.maximum(2 - 2 * at @ at.T, 0))
    near = distance <= radius[:, None] + radius[None, :] + reach
    blocks = -(-cells["n"].to_numpy() // BLOCK_ROWS)
    number = cells["cell"].to_numpy()
    one, two = np.nonzero(near)
    partners = spark.createDataFrame(
        list(zip(number[one].tolist(), number[two].tolist(), blocks[one].tolist(), blocks[two].tolist(), strict=True)),
        "cell int, other int, blocks long, other_blocks long")

    def name(cell: Column, block: Column) -> Column:
        return F.shiftleft(cell.cast("long"), 40) + block

    own = name(F.col("cell"), F.pmod(F.xxhash64("id"), F.col("blocks")))
    joined = (dealt.join(partners, "cell").withColumn("own", own)
              .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)))
              .withColumn("met", name(F.col("other"), F.col("met"))))
    return joined.select("id", "copies", "embedding", F.least("own", "met").alias("block"),
                         F.greatest("own", "met").alias("other_block"), (F.col("own") > F.col("met")).alias("second"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keep flag of every stored embedding."""
    ship_package(spark)
    return near_vectors(read(spark, data_dir, "embeddings"))
