"""Benchmark passages in training documents, found with suffix arrays.

Documents are read in shards of a few megabytes. Of each shard, the suffixes
that could begin like a benchmark window (all their first words occur in the
benchmark) are sorted into a suffix array, in which every benchmark suffix is
looked up by binary search. Hits that continue each other are joined, so each
match is the longest verbatim one, with its place in the document and in the
item. Nothing is shuffled: the benchmark goes to the documents, in blocks of
bounded size, one pass for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import ALPHANUMERIC, WordHasher, slices

WINDOW_WORDS = 13
#: Text of the documents that share a suffix array.
SHARD_BYTES = 4 << 20
#: Benchmark text that is held in memory and searched in one pass.
BLOCK_BYTES = 64 << 20

MATCH = "struct<start: long, length: long, item_id: string, item_start: long>"


class TestSuffixes:
    """The windows of benchmark items, as keys that sort like their words."""

    def __init__(self, items: pa.Table):
        words, first = WordHasher(ALPHANUMERIC)(items.column("text"))
        self.ids = items.column("item_id").to_pylist()
        self.vocabulary = np.unique(words)
        codes = np.searchsorted(self.vocabulary, words) + 1
        sizes = np.diff(first)
        self.item = np.repeat(np.arange(len(sizes)), np.where(sizes, np.maximum(sizes - WINDOW_WORDS + 1, 1), 0))
        self.start = np.arange(len(self.item)) - np.searchsorted(self.item, self.item)
        self.length = np.minimum(sizes[self.item], WINDOW_WORDS)
        self.shortest = int(self.length.min()) if len(self.length) else 0
        self.low = suffix_keys(codes, first[:-1][self.item] + self.start, self.length, 0)
        self.high = suffix_keys(codes, first[:-1][self.item] + self.start, self.length, 0xFFFFFFFF)


def suffix_keys(codes: np.ndarray, places: np.ndarray, lengths: np.ndarray, rest: int) -> np.ndarray:
    """The first words from each place as one big-endian string, `rest` beyond `lengths`."""
    keys = np.full((len(places), WINDOW_WORDS), rest, dtype=">u4")
    for k in range(WINDOW_WORDS):
        inside = lengths > k
        keys[inside, k] = codes[places[inside] + k]
    return keys.view(f"S{4 * WINDOW_WORDS}").ravel()


def shard_matches(tests: TestSuffixes, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest matches in a shard: places and lengths in its words, items and places in them."""
    empty = (np.empty(0, np.int64),) * 4
    if not len(tests.item) or not len(words):
        return empty
    codes = np.minimum(np.searchsorted(tests.vocabulary, words), len(tests.vocabulary) - 1)
    known = tests.vocabulary[codes] == words
    # How many known words follow each word in its document, itself included.
    here = np.arange(len(words))
    unknown = np.append(np.flatnonzero(~known), len(words))
    run = np.minimum(unknown[np.searchsorted(unknown, here)], np.repeat(first[1:], np.diff(first))) - here
    places = np.flatnonzero(run >= tests.shortest)
    keys = suffix_keys(codes + 1, places, np.minimum(run[places], WINDOW_WORDS), 0)
    order = np.argsort(keys, kind="stable")
    array, places = keys[order], places[order]
    low, high = np.searchsorted(array, tests.low, "left"), np.searchsorted(array, tests.high, "right")
    found = np.maximum(high - low, 0)
    test = np.repeat(np.arange(len(found)), found)
    if not len(test):
        return empty
    at = places[low[test] + np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found)]
    item, start, length = tests.item[test], tests.start[test], tests.length[test]
    # Hits on one diagonal at consecutive places belong to one match.
    order = np.lexsort((at, at - start, item))
    at, item, start, length = at[order], item[order], start[order], length[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(at - start) != 0) | (np.diff(at) != 1)
    heads, tails = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
    return at[heads], at[tails] + length[tails] - at[heads], item[heads], start[heads]


def _search(block, text: str, returned: list[str], more: bool):
    """Adds the words' number and the matches with one benchmark block; `more`: to those of earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, hasher = TestSuffixes(block.value), WordHasher(ALPHANUMERIC)
        for batch in slices(batches, text, SHARD_BYTES):
            words, first = hasher(batch.column(text))
            at, length, item, start = shard_matches(tests, words, first)
            matches = [[] for _ in range(batch.num_rows)] if not more else [list(m) for m in batch.column("matches").to_pylist()]
            rows = np.searchsorted(first, at, side="right") - 1
            for row, *match in zip(rows.tolist(), (at - first[rows]).tolist(), length.tolist(), item.tolist(), start.tolist(), strict=True):
                matches[row].append({"start": match[0], "length": match[1], "item_id": tests.ids[match[2]], "item_start": match[3]})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in returned), pa.array(np.diff(first), pa.int64()), pa.array(matches, kind)],
                names=[*returned, "n_words", "matches"])

    return run


def _matched(docs: DataFrame, benchmark: DataFrame, text: str, returned: list[str]) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        columns = returned if k == blocks - 1 else docs.columns[: len(kinds)]
        schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "n_words long", f"matches array<{MATCH}>"])
        docs = docs.mapInArrow(_search(spark.sparkContext.broadcast(block), text, columns, k > 0), schema)
    return docs


def _words_hit() -> Column:
    """Words that lie in at least one of the matches."""
    return F.expr("""aggregate(array_sort(matches), named_struct('upto', 0L, 'hit', 0L), (a, m) -> named_struct(
        'upto', greatest(a.upto, m.start + m.length),
        'hit', a.hit + greatest(0L, m.start + m.length - greatest(a.upto, m.start))), a -> a.hit)""")


def _contaminated() -> Column:
    """At least one word in twenty is in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every benchmark passage (`item_id, text`) in `docs` (`doc_id, text`).

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased. A passage is 13 or more consecutive words of an item,
    or the whole item when it is shorter. Returns one row per document:
    `doc_id, n_words, n_hit` (words in passages), `n_items, items_sha256` (of
    the items' ids, sorted as strings and joined by commas), `contaminated`
    (at least one word in twenty is hit) and `matches` (start, length, item and
    place in it, in words). A NULL text has no words and no matches; items
    without text are ignored, those without an id are reported as ''.
    """
    found = _matched(docs.select("doc_id", "text"), benchmark, "text", ["doc_id"]).withColumn("n_hit", _words_hit())
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, whose text is not contaminated (see `benchmark_overlap`)."""
    plain = [f"c{i}" for i in range(len(docs.columns))]
    found = _matched(docs.toDF(*plain), benchmark, plain[docs.columns.index("text")], plain).withColumn("n_hit", _words_hit())
    return found.where(~_contaminated()).select(*plain).toDF(*docs.columns)
