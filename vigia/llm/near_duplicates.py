"""Near-duplicate documents by circulant MinHash and exact Jaccard checks.

1. Every text becomes its set of distinct word shingles, and the set a
   signature from two permutations: one places each shingle on a circle, the
   other, shifted by 0, 1, 2, ... steps, ranks the places; the least rank
   under each shift is one coordinate. Equal sets are merged at once.
2. Sets that agree in a band of coordinates meet in a bucket. Buckets are only
   used to form clusters (each member is tied to its bucket's first one), so
   a bucket of any size costs one row for each member.
3. Each cluster's full sets come together, in blocks of bounded size, and the
   links in it are found exactly: a set with too many shingles of its own can
   have none, a link must share one of a set's rarest shingles, and what is
   left is counted. Two sets already joined are not compared again.
4. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.components import components
from vigia.llm.words import NOT_SPACE, WordHasher, mix, slices

SHINGLE_WORDS = 5
#: Signature coordinates at most, and how often a pair just similar enough may miss every band.
COORDINATES, MISSED = 145, 1 / 85_000
#: Shingles of the sets that one task compares at a time (8 bytes each), by half.
BLOCK_SHINGLES = 2_000_000
#: Ids up to this number (16 MB) are sent to every executor; more are joined by shuffle.
BROADCAST_IDS = 1_000_000

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(hasher: WordHasher, texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle
    has are one shingle, no words none."""
    words, first = hasher(texts)
    sizes = np.diff(first)
    rolled = np.zeros(len(words), dtype=np.uint64)
    whole = np.zeros(len(words), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):  # ends as the hash of the words from each place
        rolled[: len(words) - k] = rolled[: len(words) - k] * _STEP + words[k:]
        short = first[:-1][sizes == k + 1]
        whole[short] = mix(rolled[short] + np.uint64(k))
    rolled = mix(rolled + np.uint64(SHINGLE_WORDS))
    return [np.unique(rolled[at : at + n - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS else whole[at : at + min(n, 1)]
            for at, n in zip(first[:-1].tolist(), sizes.tolist(), strict=True)]


def _ranks(places: np.ndarray, shift: int) -> np.ndarray:
    """The second permutation of 32-bit places, after a circular shift."""
    x = places + np.uint32(shift)
    for right, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(right)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, and coordinates in each: the longest bands that miss a
    pair of `percent` / 100 similarity no more often than `MISSED`."""
    rows = max((n for n in range(1, COORDINATES + 1) if (1 - (percent / 100) ** n) ** (COORDINATES // n) <= MISSED), default=1)
    return COORDINATES // rows, rows


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of band keys for each (not empty) set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, dtype=np.uint64)
        for row in range(rows):
            least = np.minimum.reduceat(_ranks(places, band * rows + row), starts)
            key = mix(key * _STEP + least)
        keys[:, band] = key
    return keys


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return b"".join(int(np.sum(mix(shingles + np.uint64(k)), dtype=np.uint64)).to_bytes(8, "little") for k in (1, 2))


def _signatures(percent: int):
    shape = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE)
        for batch in slices(batches, "text", 1 << 19):
            sets = shingle_sets(hasher, batch.column("text"))
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full, *shape).view(np.int64).tolist() if full else [])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["id", "n_shingles", "set_id", "bands"])

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of the texts whose set is the expected one."""
    hasher = WordHasher(NOT_SPACE)
    for batch in slices(batches, "text", 1 << 19):
        sets = shingle_sets(hasher, batch.column("text"))
        right = [len(s) > 0 and _set_id(s) == want for s, want in zip(sets, batch.column("set_id").to_pylist(), strict=True)]
        kept = batch.filter(pa.array(right))
        yield pa.RecordBatch.from_arrays(
            [kept.column("id"), kept.column("cluster"), kept.column("parts"),
             pa.array([s.tobytes() for s, ok in zip(sets, right, strict=True) if ok], pa.binary())],
            names=["id", "cluster", "parts", "shingles"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (indices) that join all sets which links of at least `percent`
    Jaccard similarity join; links inside what is joined already are left out."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    while True:
        # What a set shares with any other is at most what is not its own.
        own = np.bincount(owner[count[token] == 1], minlength=len(sets))
        alive = (100 * (sizes - own) >= percent * sizes)[owner]
        if alive.all():
            break
        owner, token = owner[alive], token[alive]
        count = np.bincount(token, minlength=len(count))
    by_token = np.argsort(token, kind="stable")
    holders, ends = owner[by_token], np.cumsum(count)
    order = np.lexsort((token, count[token], owner))  # of each set, its rarest first
    tokens, bounds = token[order], np.searchsorted(owner[order], np.arange(len(sets) + 1))
    parent = np.arange(len(sets))
    marked = np.zeros(len(count), dtype=bool)
    links = []
    for x in np.flatnonzero(np.diff(bounds)).tolist():
        mine, n = tokens[bounds[x] : bounds[x + 1]], int(sizes[x])
        rarest = mine[: n - -(-percent * n // 100) + 1]
        near = np.unique(np.concatenate([holders[ends[t] - count[t] : ends[t]] for t in rarest.tolist()]))
        near = near[(near < x) & (parent[near] != parent[x])]
        near = near[(100 * sizes[near] >= percent * n) & (100 * n >= percent * sizes[near])]
        if not len(near):
            continue
        marked[mine] = True
        for y in near.tolist():
            if parent[y] == parent[x]:
                continue
            both = int(np.count_nonzero(marked[tokens[bounds[y] : bounds[y + 1]]]))
            if 100 * both >= percent * (n + int(sizes[y]) - both):
                links.append((x, y))
                parent[parent == parent[x]] = parent[y]
        marked[mine] = False
    return links


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; a block's rows may span batches."""
        block, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            pairs = linked_pairs(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())], names=["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("cluster", "low", "high", "id", "shingles")]
            for *key, doc, shingles in zip(*columns, strict=True):
                if key != block:
                    yield found()
                    block, ids, sets = key, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
        yield found()

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least `percent` / 100, directly or through others.

    Returns one row per input row: `doc_id, n_shingles, component_id, kept`.
    `component_id` is the smallest id of the group, and the document with that
    id is the one kept. Texts that are NULL or hold no words are linked with
    nothing. Rows with equal ids count as one document. A row without an id is
    linked with nothing, has no `component_id` and is kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(_signatures(percent), "id long, n_shingles long, set_id binary, bands array<long>").checkpoint()
    distinct = (signed.where("id is not null and set_id is not null").groupBy("set_id")
                .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    distinct = distinct.checkpoint()

    members = distinct.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last")
    clusters = components(members.join(buckets, "bucket").select(F.col("id").alias("a"), "b")).withColumnsRenamed({"node": "id", "component": "cluster"})

    candidates = distinct.select("id", "set_id", "n_shingles").join(clusters, "id")
    weights = candidates.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    candidates = candidates.join(weights, "cluster").select("id", "set_id", "cluster", "parts").checkpoint()
    small = candidates.count() <= BROADCAST_IDS
    sets = texts.join(F.broadcast(candidates) if small else candidates, "id").mapInArrow(
        _full_sets, "id long, cluster long, parts int, shingles binary")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part)))
    blocks = (sets.select("id", "cluster", "shingles", part.alias("part"), other.alias("other"))
              .select("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "shingles"))
    keys = ["cluster", "low", "high"]
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = blocks.repartition(shuffles, *keys).sortWithinPartitions(*keys).mapInArrow(_links(percent), "a long, b long")

    groups = distinct.select("id", "set_id").join(components(links).withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select(F.col("set_id"), F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of `docs` (`doc_id, text`, ...) that `near_duplicates` keeps, with all their columns."""
    dropped = near_duplicates(docs, percent=percent).where(~F.col("kept")).select("doc_id").distinct().checkpoint()
    small = dropped.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti").select(*docs.columns)
