"""Connected components of a graph held as a DataFrame."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Label every node that an edge touches with the smallest node it can reach.

    `edges` has two bigint columns `a` and `b`; direction, repeats and loops do
    not matter, edges with a NULL end are left out. Returns `node, component`.

    Each round replaces every node by the first node of its neighbourhood and
    keeps the edges that still join two different nodes, so the graph shrinks
    by a constant factor. The order of nodes changes every second round, so
    that a long chain in order of its ids is no worse than any other. Every
    aggregate combines before its shuffle and every join is a plain equi-join,
    which Spark splits when one node has most of the edges.
    """
    one = edges.where("a <> b").select("a", "b")
    links = one.union(one.select("b", "a")).distinct().checkpoint()
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    mask, turn, masks = 0, 0, random.Random(7)
    while not links.isEmpty():
        ranked = F.min(F.col("b").bitwiseXOR(F.lit(mask)))
        own = F.col("a").bitwiseXOR(F.lit(mask))
        heads = (links.groupBy("a").agg(ranked.alias("first"))
                 .select("a", F.least("first", own).bitwiseXOR(F.lit(mask)).alias("head"))).checkpoint()
        labels = (labels.join(heads, F.col("label") == F.col("a"), "left")
                  .select("node", F.coalesce("head", "label").alias("label"))).checkpoint()
        of_b = heads.select(F.col("a").alias("b"), F.col("head").alias("head_b"))
        links = (links.join(heads, "a").join(of_b, "b").where("head <> head_b")
                 .select(F.col("head").alias("a"), F.col("head_b").alias("b")).distinct()).checkpoint()
        turn += 1
        if turn % 2 == 0:
            mask = masks.getrandbits(63)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
