"""Hard negatives: vectors of another label that score almost as well as an anchor's true partners.

The candidates lie in blocks along a Hilbert curve through the dimensions that
vary most, so a block holds neighbours.  A zone map keeps each block's smallest
and largest value in every dimension.  Interval arithmetic over these gives
bounds of an anchor's scores in a block, and only blocks whose bounds meet the
anchor's window are read.  No vector that the bounds leave out can be in the
result, so it is exact.  Scores are inner products in whole numbers.

Both searches are the same: the best scores inside a window, first among the
vectors of the anchor's label (its positives), then, for each positive, among the
others.  Anchors and candidates travel in packs, and a task keeps only the best
few of all blocks that it reads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiertext.llm.common import finite, stored, whole_rows
from tiertext.session import ship_package

SCALE = 256
CURVE_DIMENSIONS, CURVE_BITS = 10, 6
BLOCK_ROWS = 1024
PACK_QUERIES = 512
GROUP_BLOCKS = 64
NO_BOUND = 1 << 52


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of cells given by ``bits``-bit coordinates (one row for each cell)."""
    x, last = cells.astype(np.int64).T.copy(), cells.shape[1] - 1
    for bit in range(bits - 1, 0, -1):  # undo the turns of ever smaller cubes
        low = (1 << bit) - 1
        for axis in x:
            upper = axis >> bit & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[last] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def packed(rows: DataFrame, size: int, order: list[str], name: str) -> DataFrame:
    """Runs of about ``size`` rows in order, each as one row of arrays, stored.

    Adds ``pack``, a number for the run, and ``low`` and ``high``, the least and the
    largest value of ``point`` in every dimension.
    """
    parts = rows.count() // (4 * size) + 1

    def pack(batches):
        if not (batches := list(batches)):
            return
        table, task = pa.Table.from_batches(batches), TaskContext.get().partitionId()
        for i, start in enumerate(range(0, len(table), size)):
            run = table.slice(start, size).combine_chunks()
            points = _rows(run["point"])
            bounds = {"pack": pa.array([task << 32 | i]), "low": pa.array([points.min(axis=0)], pa.list_(pa.int64())), "high": pa.array([points.max(axis=0)], pa.list_(pa.int64()))}
            whole = {c: pa.ListArray.from_arrays(pa.array([0, len(run)], pa.int32()), run[c].combine_chunks()) for c in run.column_names}
            yield pa.record_batch(bounds | whole)

    columns = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in rows.schema)
    return stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .mapInArrow(pack, f"pack long, low array<long>, high array<long>, {columns}"), name)


def candidate_blocks(vectors: DataFrame, anchor: Column) -> DataFrame:
    """Usable vectors in blocks along the curve: arrays vec_id, label, anchor, point and place."""
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding").where(finite("embedding") & F.col("label").isNotNull())
    width = sound.agg(F.max(F.size("embedding"))).first()[0] or 1
    spread = sound.agg(*[f(F.get("embedding", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    middle, deviation = np.array([x or 0.0 for x in spread]).reshape(2, width)
    axes = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    steps = SCALE * np.maximum(deviation[axes], 1e-9) * 6 / (1 << CURVE_BITS)

    def place(batches):
        for batch in batches:
            points = whole_rows(batch["embedding"], width, SCALE)
            cells = (points[:, axes] - SCALE * middle[axes]) / steps + (1 << CURVE_BITS - 1)
            places = curve_places(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "anchor": batch["anchor"],
                                   "point": pa.array(list(points), pa.list_(pa.int64())), "place": places})

    placed = stored(sound.mapInArrow(place, "vec_id long, label long, anchor boolean, point array<long>, place long"), "placed-vectors")
    return packed(placed, BLOCK_ROWS, ["place", "vec_id"], "candidate-blocks")


def _anchors(most: int):
    """A pass over blocks that gives their anchors, with the ``most``-th best score of their label in the block as lower bound."""
    def find(batches):
        for batch in batches:
            for block in batch.to_pylist():
                points, label, ids = np.array(block["point"], dtype=np.float64), np.array(block["label"]), np.array(block["vec_id"])
                at = np.flatnonzero(block["anchor"])
                same = (label[at, None] == label) & (ids[at, None] != ids)
                scores = np.where(same, points[at] @ points.T, -NO_BOUND)
                bound = np.sort(scores, axis=1)[:, -most] if len(ids) >= most else np.full(len(at), -NO_BOUND)
                yield pa.record_batch({
                    "anchor_id": ids[at], "label": label[at], "point": pa.array([block["point"][i] for i in at], pa.list_(pa.int64())),
                    "place": np.array(block["place"])[at], "low": bound.astype(np.int64), "high": np.full(len(at), NO_BOUND)})
    return find


def _choose(batches):
    """The blocks of each group that some query of a pack has to read."""
    for batch in batches:
        for i, zones in enumerate(batch["zones"].to_pylist()):
            points = np.array(batch["point"][i].as_py(), dtype=np.float64)
            low, high = (np.array([z[k] for z in zones], dtype=np.float64).T for k in ("low", "high"))
            above, below = np.maximum(points, 0), np.minimum(points, 0)
            least, most = np.array(batch["from"][i].as_py())[:, None], np.array(batch["to"][i].as_py())[:, None]
            met = ((above @ high + below @ low >= least) & (above @ low + below @ high <= most)).any(axis=0)
            wanted = [z["pack"] for z, m in zip(zones, met, strict=True) if m]
            yield pa.record_batch({"queries": batch["queries"].slice(i, 1), "group": batch["group"].slice(i, 1), "block": pa.array([wanted], pa.list_(pa.int64()))})


def _best(same_label: bool, most: int):
    """The best scores of a pack of queries over some blocks, as rows (query, vec_id, score)."""
    def search(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        kept = [np.zeros(0, dtype=np.int64)] * 3
        if len(queries) and len(blocks):
            pack = {c: queries[c].combine_chunks()[0].values for c in ("query", "anchor_id", "label", "point", "from", "to")}
            number, anchor, label, least, top = (pack[c].to_numpy() for c in ("query", "anchor_id", "label", "from", "to"))
            points, least = _rows(pack["point"]).astype(np.float64), least.copy()
            for i in range(len(blocks)):
                ids, labels = (blocks[c][i].values.to_numpy() for c in ("vec_id", "label"))
                scores = (points @ _rows(blocks["point"][i].values).astype(np.float64).T).astype(np.int64)
                fits = ((label[:, None] == labels) == same_label) & (anchor[:, None] != ids) & (scores >= least[:, None]) & (scores <= top[:, None])
                if len(ids) > most:  # only the best of a block, and what ties with them
                    fits &= scores >= np.partition(np.where(fits, scores, -NO_BOUND), -most, axis=1)[:, -most, None]
                q, at = np.nonzero(fits)
                q, score, found = (np.concatenate(x) for x in zip(kept, (q, scores[q, at], ids[at]), strict=True))
                order = np.lexsort((found, -score, q))
                q, score, found = q[order], score[order], found[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                kept = [x[rank < most] for x in (q, score, found)]
                full = rank == most - 1
                least[q[full]] = score[full]
            kept[0] = number[kept[0]]
        return pa.table({"query": kept[0], "vec_id": kept[2], "score": kept[1]})
    return search


def best_in_window(queries: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each query the ``most`` best candidates with a score from ``low`` to ``high``, ties by smaller vec_id.

    ``queries`` has the columns query (unique), anchor_id, label, point, place, low
    and high; candidates have the query's label, or another one, and not its id.
    Returns rows (query, vec_id, score, rank).
    """
    packs = packed(queries.withColumnsRenamed({"low": "from", "high": "to"}), PACK_QUERIES, ["place", "query"], "query-packs").withColumnRenamed("pack", "queries")
    groups = blocks.count() // GROUP_BLOCKS + 1
    zones = (blocks.groupBy(F.pmod(F.xxhash64("pack"), F.lit(groups)).alias("group"))
             .agg(F.collect_list(F.struct("pack", "low", "high")).alias("zones")))
    reads = stored(
        packs.select("queries", "point", "from", "to", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
        .join(zones, "group").mapInArrow(_choose, "queries long, group long, block array<long>"), "block-reads")
    read = reads.select(F.col("queries").alias("reader"), F.col("group").alias("part"), F.explode("block").alias("pack")).join(blocks.select("pack", "vec_id", "label", "point"), "pack")
    asked = reads.where(F.size("block") > 0).select("queries", "group").join(packs.drop("low", "high", "place"), "queries")
    found = asked.groupBy("queries", "group").cogroup(read.groupBy("reader", "part")).applyInArrow(_best(same_label, most), "query long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has the columns vec_id, label (a whole number) and embedding, and
    ``anchor`` says which of them are anchors.  Components become floor(256 x).  An
    anchor's positives are the ``positives`` best other vectors of its label.  A
    negative has another label and a score within ``percent`` of the positive's.
    Ties go to the smaller vec_id.  Vectors without a label, null ones and those
    with a null or non-finite number take no part; shorter ones are filled up with
    zeros.  A vector that repeats an id is never its positive or negative.  A
    component beyond 4096 raises an error.

    Returns rows (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); anchors without positives or negatives have none.
    """
    ship_package(vectors.sparkSession)
    blocks = candidate_blocks(vectors, anchor)
    number = F.monotonically_increasing_id().alias("query")
    anchors = stored(blocks.select("vec_id", "label", "anchor", "point", "place").mapInArrow(
        _anchors(positives), "anchor_id long, label long, point array<long>, place long, low long, high long").select(number, "*"), "anchors")
    partners = best_in_window(anchors, blocks, True, positives).select("query", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    least, most = (F.col("positive_score") * p for p in percent)
    windows = stored(anchors.drop("low", "high").join(partners, "query").drop("query").select(
        number, "*", (-F.floor(-least / 100)).cast("long").alias("low"), F.floor(most / 100).cast("long").alias("high")), "windows")
    found = best_in_window(windows.drop("positive_id", "positive_score"), blocks, False, negatives)
    return found.join(windows.select("query", "anchor_id", "positive_id", "positive_score"), "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
