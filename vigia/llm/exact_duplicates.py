"""Exact duplicates by sorting contents.

Texts are range-partitioned by the start of their normalised bytes and then a
checksum of all (Spark samples the splitters, which stay short that way) and
sorted on disk where needed, so equal texts are neighbours, and one walk over
the sorted rows compares each text in full with the one before.

A text that many rows share must not fill one partition. The heaviest repeated
texts, four for each partition at most, are sorted by a second key too, which
splits their rows; the first rows of the pieces are compared afterwards. Every
other text weighs less than a quarter of an average partition and stays whole.
Each row is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a text that a splitter holds.
SPLITTER_CHARACTERS = 32
#: Texts split, for each partition.
HEAVY_PER_PARTITION = 4


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\t-\r]+", " ")


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (`id, content, ...`) of ordinary texts, and those of the heaviest repeated ones with a `piece`."""
    heavy = HEAVY_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumns({"head": F.left("content", F.lit(SPLITTER_CHARACTERS)), "address": F.xxhash64("content")})
    heaviest = (rows.select("address", (F.octet_length("content") + 64).alias("bytes"))
                .groupBy("address").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("copies"))
                .where("copies > 1").orderBy(F.desc("bytes"), "address").limit(heavy).select("address").checkpoint())
    return (rows.join(F.broadcast(heaviest), "address", "left_anti"),
            rows.join(F.broadcast(heaviest), "address", "left_semi")
            .withColumn("piece", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(heavy))))


def _walk(rows: DataFrame, *more: str) -> DataFrame:
    """Sort by content (and `more` keys) and walk over runs of equal texts: each
    row's `place` in its run by id, the run's smallest id and size, and the
    text's digest. The range partitioning already brings a run together, so the
    windows add no shuffle."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = Window.partitionBy("head", "address", "content", *more)
    others = [c for c in rows.columns if c not in ("head", "address", "content")]
    return rows.repartitionByRange(partitions, "head", "address", *more).select(
        *others, F.row_number().over(run.orderBy(F.col("id").asc_nulls_last())).alias("place"),
        F.min("id").over(run).alias("keep_id"), F.count("*").over(run).alias("group_size"),
        F.sha2("content", 256).alias("text_sha256"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays, for every row of `docs` (`doc_id, text`).

    Texts are equal when they are identical after `normalised`. Returns
    `doc_id, keep_id` (smallest id of the group), `group_size, kept,
    text_sha256` (of the normalised text). One row of each group is kept, also
    when rows repeat an id. Rows without an id come last: one is kept, with a
    NULL `keep_id`, only if no row of its group has an id.
    """
    ordinary, heavy = _split(docs.select(F.col("doc_id").alias("id"), normalised(F.col("text")).alias("content")))
    settled = _walk(ordinary)
    pieces = _walk(heavy, "piece").checkpoint()
    first = F.struct(F.col("keep_id").isNull(), "keep_id", "piece")
    joined = pieces.where("place = 1").groupBy("text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.min_by("piece", first).alias("first_piece"))
    pieces = pieces.drop("keep_id", "group_size").join(F.broadcast(joined), "text_sha256")
    columns = [F.col("id").alias("doc_id"), "keep_id", "group_size"]
    return (settled.select(*columns, (F.col("place") == 1).alias("kept"), "text_sha256")
            .union(pieces.select(*columns, F.expr("place = 1 and piece = first_piece").alias("kept"), "text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that `exact_duplicates` keeps, with all their columns."""
    ordinary, heavy = _split(docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), normalised(F.col("text")).alias("content")))
    settled = _walk(ordinary).where("place = 1").select("row")
    pieces = _walk(heavy, "piece").where("place = 1")
    first = F.struct(F.col("id").isNull(), "id", "piece")
    joined = pieces.groupBy("text_sha256").agg(F.min_by("row", first).alias("row")).select("row")
    return settled.union(joined).select("row.*")
