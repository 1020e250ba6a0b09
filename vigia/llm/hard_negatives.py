"""Hard negatives for contrastive training: rows of another label that score
nearly as high against an anchor as a row of its own label.

Scores are exact integer products of all anchors with all rows. Spark deals
anchors and rows into blocks and brings each pair of blocks together once; a
task multiplies its pair in tiles by Strassen's recursion, on 64-bit integers
with zeros for missing rows and columns. Of each tile only what enters the heap
of an anchor goes on, and heaps of different tasks merge by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.session import shared_dir

#: Rows and anchors that meet in one task, about 10 MB each at 64 dimensions.
BLOCK_ROWS = BLOCK_ANCHORS = 1 << 14
TILE_ANCHORS, TILE_ROWS = 256, 4096
LEAF = 32
LOWEST = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of 64-bit integers, exact where it fits 64 bits: sums
    that overflow on the way come back."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k
        # Doubles hold whole numbers below 2**53 exactly and multiply much faster.
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2**53 else a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    diagonal = product(a11 + a22, b11 + b22)
    left, right = product(a21 + a22, b11), product(a11, b12 - b22)
    lower, upper = product(a22, b21 - b11), product(a11 + a12, b22)
    c = np.empty((2 * i, 2 * l), np.int64)
    c[:i, :l] = diagonal + lower - upper + product(a12 - a22, b21 + b22)
    c[:i, l:] = right + upper
    c[i:, :l] = left + lower
    c[i:, l:] = diagonal - left + right + product(a21 - a11, b11 + b12)
    return c[:m, :n]


class Heaps:
    """The best `size` (score, id) of each of `n` groups, higher scores and then smaller ids first."""

    def __init__(self, n: int, size: int):
        self.size, self.floors = size, np.full(n, LOWEST)
        self.groups = self.scores = self.ids = np.empty(0, np.int64)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        groups, scores, ids = (np.concatenate(x) for x in ((self.groups, groups), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, ~scores, groups))
        rank = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        order, rank = order[rank < self.size], rank[rank < self.size]
        self.groups, self.scores, self.ids = groups[order], scores[order], ids[order]
        last = rank == self.size - 1
        self.floors[self.groups[last]] = self.scores[last]


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A matrix of the lists in `column`, with zeros after the shorter ones."""
    lists = column.combine_chunks()
    found = np.zeros((len(lists), width), np.int64)
    found[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return found


def _tiles(block: pa.Table):
    """Scores of a block's anchors with its rows: anchors, rows (as slices of the
    two tables) and products. Tiles start narrow and widen, so that the heaps
    fill before most scores are compared with them."""
    anchors, rows = block.filter(block["is_anchor"]), block.filter(pc.invert(block["is_anchor"])).sort_by("vec_id")
    width = pc.max(pc.list_value_length(block["vector"])).as_py() or 0
    a, b = _vectors(anchors["vector"], width), _vectors(rows["vector"], width).T
    for at in range(0, len(a), TILE_ANCHORS):
        start, step = 0, 64
        while start < b.shape[1]:
            yield anchors.slice(at, TILE_ANCHORS), rows.slice(start, step), start == 0, product(a[at : at + TILE_ANCHORS], b[:, start : start + step])
            start, step = start + step, min(2 * step, TILE_ROWS)


def _nearest_of_label(size: int):
    def run(block: pa.Table) -> pa.Table:
        found, heaps, last = [], None, None

        def close() -> None:
            if heaps is not None:
                found.append((last["vec_id"].to_numpy()[heaps.groups], heaps.ids, heaps.scores))

        for anchors, rows, first, scores in _tiles(block):
            if first:
                close()
                heaps, last = Heaps(len(anchors), size), anchors
            ids = rows["vec_id"].to_numpy()
            at, column = np.nonzero((scores >= heaps.floors[:, None]) & (anchors["vec_id"].to_numpy()[:, None] != ids))
            heaps.add(at, scores[at, column], ids[column])
        close()
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return run


def _hardest_below(size: int, lowest: int):
    def run(block: pa.Table) -> pa.Table:
        found, heaps, last = [], [], None

        def close() -> None:
            for (ids, bounds), heap in zip(last or (), heaps, strict=True):
                found.append((ids[0][heap.groups], ids[1][heap.groups], heap.ids, bounds[heap.groups], heap.scores))

        for anchors, rows, first, scores in _tiles(block):
            if first:
                close()
                last, heaps = _positives(anchors), []
                heaps = [Heaps(len(anchors), size) for _ in last]
            ids = rows["vec_id"].to_numpy()
            other = anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()
            for (_, bounds), heap in zip(last, heaps, strict=True):
                floors = np.maximum(heap.floors, -(-lowest * bounds // 100))
                at, column = np.nonzero(other & (scores >= floors[:, None]) & (scores <= bounds[:, None]))
                heap.add(at, scores[at, column], ids[column])
        close()
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def _positives(anchors: pa.Table) -> list[tuple]:
    """For each rank, the ids of anchors and of their positives of that rank, and
    its scores; an anchor with fewer has the lowest of all scores there."""
    lists, ids = anchors["positives"].to_pylist(), anchors["vec_id"].to_numpy()
    of_rank = ([p[rank] if rank < len(p) else {"id": 0, "score": LOWEST} for p in lists] for rank in range(max(map(len, lists), default=0)))
    return [((ids, np.array([p["id"] for p in found])), np.array([p["score"] for p in found])) for found in of_rank]


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _met(rows: DataFrame, anchors: DataFrame, within: Column):
    """Blocks of `anchors` with blocks of `rows`, each pair once, of the same value of `within`."""
    rows, anchors = rows.withColumn("part", within), anchors.withColumn("part", within)
    blocks = (rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
              .join(anchors.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("anchor_blocks")), "part"))
    place = F.hash("vec_id")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["vec_id", "label", "vector", "positives", "part"]
    one = rows.join(blocks, "part").select(*columns, F.pmod(place, "row_blocks").alias("of_rows"), each("anchor_blocks").alias("of_anchors"), F.lit(False).alias("is_anchor"))
    two = anchors.join(blocks, "part").select(*columns, each("row_blocks").alias("of_rows"), F.pmod(place, "anchor_blocks").alias("of_anchors"), F.lit(True).alias("is_anchor"))
    return one.union(two).groupBy("part", "of_rows", "of_anchors")


def _best(found: DataFrame, size: int, score: str, other: str, *key: str) -> DataFrame:
    """The first `size` rows of each key with their `rank`; Spark cuts each task's rows before the shuffle."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, scale: int = 256) -> DataFrame:
    """Mine negatives for the rows of `vectors` (`vec_id, embedding, label`) that `anchor` selects.

    Each component counts as floor(`scale` * x), a score is the product of two
    such vectors, and higher scores come first, then smaller ids. An anchor's
    positives are its first `positives` other rows of the same label. For each,
    the first `negatives` rows of other labels are returned that score at most
    as high as the positive and at least `lowest` percent of it: `anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score`.

    Rows with a NULL id, label, vector or component, or a component that is not
    finite, take no part. Of rows that repeat an id the one with the smallest
    label and vector counts. Shorter vectors end in zeros. Scores must fit 64
    bits. Other columns are left out.
    """
    spark, folder = vectors.sparkSession, shared_dir(vectors.sparkSession, "negatives")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
     .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
     .select("vec_id", "row.*").write.parquet(f"{folder}/rows"))
    none = F.lit(None).cast("array<struct<score: long, id: long>>")
    rows = spark.read.parquet(f"{folder}/rows").withColumn("positives", none)
    anchors = rows.where(anchor)

    near = _met(rows, anchors, F.col("label")).applyInArrow(_nearest_of_label(positives), "anchor_id long, positive_id long, positive_score long")
    _best(near, positives, "positive_score", "positive_id", "anchor_id").write.parquet(f"{folder}/positives")
    chosen = (spark.read.parquet(f"{folder}/positives").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))).alias("positives")))
    found = _met(rows, anchors.drop("positives").join(chosen, "vec_id"), F.lit(0)).applyInArrow(
        _hardest_below(negatives, lowest), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _best(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
