"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A document labelled clean may only never have been reported, so clean labels
are not used. The classifier sees confirmed toxic examples and unlabelled
documents, and minimises the non-negative positive-unlabelled risk: with class
prior p, the loss on clean text is the loss on unlabelled text less p times
that on toxic text, and never below zero.

Features are the words of a document and their first 4, 5 and 6 bytes, which
inflected and compound words share. Spark counts them over the examples and
selects those that tell toxic text apart; the weights are fitted with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import ALPHANUMERIC, WordHasher, slices

STEMS = (4, 5, 6)
#: Text whose features are held at once; they take dozens of times its memory.
SLICE_BYTES = 1 << 20
THRESHOLD = 0.7


@dataclass
class Model:
    """Sorted feature hashes, their weights and the score's intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(hasher: WordHasher, texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; with `known`, only those features, by their place in it."""
    hashes, first = hasher(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(first) * (1 + len(STEMS)))
    found = hashes.ravel()
    if known is not None:
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        hit = known[at] == found
        row, found = row[hit], at[hit]
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (found[1:] != found[:-1])
    return row[new], found[new]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(ALPHANUMERIC, STEMS)
    for batch in slices(batches, "text", SLICE_BYTES):
        row, found = _features(hasher, batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[row]
        feature, at = np.unique(found, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(feature.view(np.int64)), pa.array(np.bincount(at, toxic, len(feature)).astype(np.int64)),
             pa.array(np.bincount(at, ~toxic, len(feature)).astype(np.int64))], names=["feature", "toxic", "other"])


def _encode(features: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC, STEMS)
        for batch in slices(batches, "text", SLICE_BYTES):
            row, found = _features(hasher, batch.column("text"), features)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(ends, found.astype(np.int32))], names=["toxic", "found"])

    return run


def fit_weights(toxic: np.ndarray, ends: np.ndarray, found: np.ndarray, n_features: int, prior: float,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic classifier of least non-negative positive-unlabelled risk (Adam).

    Row i has the features found[ends[i]:ends[i + 1]]; `toxic` marks confirmed rows.
    """
    row = np.repeat(np.arange(len(toxic)), np.diff(ends))
    weights = np.zeros(n_features + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(row, weights[found], len(toxic))
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.where(toxic, -share, share)  # weights of the loss log(1 + exp(score))
        if np.sum(as_clean * np.logaddexp(0, score)) >= 0:
            slope = as_clean * p - np.where(toxic, share * (1 - p), 0)
        else:  # the clean part has been overfitted: step back on it alone
            slope = -as_clean * p
        gradient = np.append(np.bincount(found, slope[row], n_features), slope.sum()) + decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 10_000, max_unlabelled: int = 20_000, max_features: int = 4096) -> Model:
    """Fit a model on `docs` (`doc_id, text`) and `labels` (`doc_id, toxic`).

    At most `max_toxic` confirmed examples and `max_unlabelled` other documents
    are used, those with the smallest hash of their id, and at most `max_features`
    of the features that tell toxic texts, the clearest ones. The class prior is the
    toxic share of all labelled rows. Without confirmed examples every score is 0.
    """
    spark = docs.sparkSession
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    confirmed = marked.where("toxic = 1")
    prior = marked.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    if not prior:
        return Model(np.zeros(1, np.uint64), np.zeros(1), -np.inf)
    prior = min(prior, 0.5)
    by_hash = F.xxhash64("doc_id")
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    toxic = ids.join(confirmed, "doc_id", "left_semi").orderBy(by_hash).limit(max_toxic)
    rest = ids.orderBy(F.xxhash64("doc_id", F.lit(1))).limit(max_unlabelled)
    chosen = toxic.select("doc_id", F.lit(True).alias("toxic")).union(rest.select("doc_id", F.lit(False).alias("toxic"))).checkpoint()
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint()

    n_toxic, n_other = examples.agg(F.count_if(F.col("toxic")), F.count_if(~F.col("toxic"))).first()
    if not n_toxic:
        return Model(np.zeros(1, np.uint64), np.zeros(1), -np.inf)
    counts = examples.mapInArrow(_count_features, "feature long, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Toxic text must be the likelier source of a feature, given the prior, and hold it clearly more often than chance.
    usual = (F.col("other") + 1) / max(n_other, 1)
    excess = (F.col("toxic") - n_toxic * usual) / F.sqrt(n_toxic * usual + 0.5)
    selected = (counts.where(prior * F.col("toxic") / n_toxic >= 0.5 * usual).select("feature", excess.alias("excess"))
                .where("excess >= 3.5").orderBy(F.desc("excess"), "feature").limit(max_features))
    features = np.sort(selected.select("feature").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))
    if not len(features):
        return Model(np.zeros(1, np.uint64), np.zeros(1), float(np.log(prior / (1 - prior))))
    rows = examples.mapInArrow(_encode(features), "toxic boolean, found array<int>").toArrow().combine_chunks()
    found = rows.column("found").combine_chunks()
    ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))
    weights, intercept = fit_weights(rows.column("toxic").to_numpy().astype(bool), ends, found.flatten().to_numpy(), len(features), prior)
    return Model(features, weights, intercept)


def _score(model, text: str, returned: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(ALPHANUMERIC, STEMS), model.value
        for batch in slices(batches, text, SLICE_BYTES):
            row, found = _features(hasher, batch.column(text), known.features)
            total = known.intercept + np.bincount(row, known.weights[found], batch.num_rows)
            with np.errstate(over="ignore"):
                score = 1 / (1 + np.exp(-total))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in returned), pa.array(score)], names=[*returned, "score"])

    return run


def _scored(docs: DataFrame, model: Model, text: str, returned: list[str]) -> DataFrame:
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in returned), "score double"])
    return docs.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model), text, returned), schema)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by the checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document of `docs` (`doc_id, text`) with a model fitted on the part that is not held out.

    Returns `doc_id, held_out, score` (0 to 1, toxic texts high) and
    `predicted` (1 from a score of 0.7). NULL and empty texts get the score of
    a text without any toxic sign.
    """
    learned = docs.where(~held_out(F.col("doc_id")))
    model = fit(learned, labels.where(~held_out(F.col("doc_id"))))
    return _scored(docs.select("doc_id", "text"), model, "text", ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that `toxicity` does not predict to be toxic."""
    model = fit(docs.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))))
    plain = [f"c{i}" for i in range(len(docs.columns))]
    scored = _scored(docs.toDF(*plain), model, plain[docs.columns.index("text")], plain)
    return scored.where(F.col("score") < THRESHOLD).select(*plain).toDF(*docs.columns)
