"""From raw documents to packed training sequences.

Stages run in order: each takes the documents that its predecessor kept and
returns those it keeps, with the same columns; the last returns the pieces of
packed sequences. `run` stores every stage's result before the next one starts,
so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.llm.contamination import remove_contaminated
from vigia.llm.exact_duplicates import drop_exact_duplicates
from vigia.llm.near_duplicates import drop_near_duplicates
from vigia.llm.packing import pack
from vigia.llm.queries import tokenizer_path
from vigia.llm.toxicity import remove_toxic
from vigia.session import shared_dir
from vigia.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    return remove_toxic(docs, read_table(spark, root, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their word shingles."""
    return drop_near_duplicates(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_exact_copies),
    ("near_duplicates", without_near_copies),
    ("benchmark_contamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs = read_table(spark, root, "documents")
    folder = shared_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
