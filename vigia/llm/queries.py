"""The operators of this package applied to whole tables.

Each function takes a session and the folder that holds the tables
(`documents`, `benchmark`, `labels`, `pages`, `conversations`) and returns one
row per document, piece, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.contamination import benchmark_overlap
from vigia.llm.exact_duplicates import exact_duplicates
from vigia.llm.near_duplicates import near_duplicates
from vigia.llm.packing import pack
from vigia.llm.pieces import decode, encode
from vigia.llm.secret_scans import secret_digests
from vigia.llm.toxicity import toxicity
from vigia.llm.url_filter import filter_urls
from vigia.llm.web_archive import archived_payloads
from vigia.session import shared_dir
from vigia.sources.tables import read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder named by TOKENIZER_DIR, by default the word-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as pieces of packed sequences, each with a checksum of its token ids."""
    pieces = pack(read_table(spark, root, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it are benchmark passages."""
    return benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its group of near copies."""
    return near_duplicates(read_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how likely it is toxic."""
    return toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return archived_payloads(read_table(spark, root, "pages"), shared_dir(spark, "archives"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by a new ledger."""
    return secret_digests(read_table(spark, root, "documents"), shared_dir(spark, "secret-ledger"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """For every page, whether its address is accepted."""
    return filter_urls(read_table(spark, root, "pages"))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many pieces it has, a digest of their ids and one of the text that they give back."""
    model = tokenizer_path("piece_bpe_32k.model")
    read = decode(encode(read_table(spark, root, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
