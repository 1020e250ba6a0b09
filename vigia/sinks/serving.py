"""Serving tables that grow file by file.

A load appends the rows of new and changed files to their tables and then
records each file in a ledger. A table's rows are those that the ledger names as
the last good load of their file: what an interrupted load has left is never
seen, and a changed file replaces its own rows and no others. Values are stored
as text, so that a table can gain columns and take later files whose values look
different; `serving_table` gives columns the types that all their values have.
"""

from __future__ import annotations

import base64
import datetime
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.ingest import file_manifest, load_actions
from vigia.sources.contents import delimited, records_of, typed

LEDGER = ("load string, mode string, file_path string, table_name string, row_count bigint, status string, error string, "
          "modified_time timestamp_ntz, load_time timestamp")
#: Columns of every table: where a row comes from.
SOURCE_COLUMNS = ["source_load", "source_file", "source_row"]


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """All attempts so far, one row per file and load."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{base}/_ledger")  # makes it if it is missing
    return spark.read.schema(LEDGER).parquet(f"{base}/_ledger")


def served_files(ledger: DataFrame) -> DataFrame:
    """The last good load of each file: `file_path, load, table_name, modified_time, row_count, status`.

    A full load replaces all tables, so nothing from before the last one counts.
    """
    full = ledger.where("mode = 'full'").agg(F.coalesce(F.max("load"), F.lit("")).alias("since"))
    good = ledger.where("status = 'ok'").join(full, F.col("load") >= F.col("since"))
    return good.groupBy("file_path").agg(F.max(F.struct("load", "table_name", "modified_time", "row_count", "status")).alias("last")).select("file_path", "last.*")


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each file a row 0 with its columns and its error, if it has one, then its records."""
    names = ["table_name", "path", "source_row", "record", "columns", "error"]
    for batch in batches:
        for table, path, content in zip(batch["table_name"], batch["path"], batch["content"]):
            try:
                header, lines = delimited(base64.b64decode(content or "", validate=True))
                # Read to the end before any row is handed on: a file counts as a whole or not at all.
                rows = [(table, path, number, record, None, None) for number, record in records_of(header, lines)]
                error = None if header else "no header line"
            except ValueError as failure:
                header, rows, error = [], [], f"{type(failure).__name__}: {failure}"
            yield pd.DataFrame([(table, path, 0, None, header, error), *rows], columns=names)


def load_files(files: DataFrame, base: str, mode: str = "incremental") -> DataFrame:
    """Load the CSV files of `files` (`path, modification_time, content` in
    Base64) into the serving tables under `base`; returns the ledger's rows of this load.

    Files loaded before at the same modification time are skipped, in `full` mode
    none. A table has every column that any of its files has, also the keys in
    their paths (`year=2024`), and NULL where a file lacks one; names that differ
    in case only are one column. A file without a header line, or whose content
    can't be read, is recorded with its error and tried again next time.
    """
    spark = files.sparkSession
    now = datetime.datetime.now(datetime.timezone.utc)
    load = f"load-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    csv = files.where(F.col("path").endswith(".csv"))
    manifest = file_manifest(csv)
    ledger = read_ledger(spark, base)
    todo = load_actions(manifest, served_files(ledger), mode).where("action <> 'skip'").select("path", "table_name")
    staged = f"{base}/_staged/{load}"
    (csv.select("path", "content").join(todo, "path").select("table_name", "path", "content")
     .mapInPandas(_parsed, "table_name string, path string, source_row int, record map<string, string>, columns array<string>, error string")
     .write.parquet(staged))
    rows = spark.read.parquet(staged)

    # Tables and their columns are few, however many files there are.
    for table, spellings in _columns(rows, manifest).items():
        keys = F.col("partitions")
        values = [F.coalesce(*(part[name] for part in (keys, F.col("record")) for name in names)).alias(min(names)) for names in spellings]
        (rows.where((F.col("table_name") == table) & (F.col("source_row") > 0)).join(manifest.select("path", "partitions"), "path")
         .select(F.lit(load).alias("source_load"), F.col("path").alias("source_file"), "source_row", *values)
         .write.mode("append").partitionBy("source_load").parquet(f"{base}/{table}"))

    attempts = rows.groupBy("path", "table_name").agg(F.count_if(F.col("source_row") > 0).alias("row_count"), F.max("error").alias("error"))
    status = F.when(F.col("error").isNull(), "ok").otherwise("error")
    (attempts.join(manifest.select("path", "modification_time"), "path")
     .select(F.lit(load).alias("load"), F.lit(mode).alias("mode"), F.col("path").alias("file_path"), "table_name", "row_count", status.alias("status"), "error",
             F.col("modification_time").alias("modified_time"), F.lit(now).alias("load_time"))
     .write.mode("append").parquet(f"{base}/_ledger"))
    return read_ledger(spark, base).where(F.col("load") == load)


def _columns(rows: DataFrame, manifest: DataFrame) -> dict[str, list[list[str]]]:
    """For each table its columns, each with the spellings that files have for it."""
    heads = rows.where("source_row = 0 and error is null").join(manifest.select("path", "partitions"), "path")
    names = heads.select("table_name", F.explode(F.array_union("columns", F.map_keys("partitions"))).alias("name")).where("name <> ''").distinct().collect()
    found: dict[str, dict[str, list[str]]] = {}
    for table, name in sorted(names):
        found.setdefault(table, {}).setdefault(name.lower(), []).append(name)
    return {table: list(columns.values()) for table, columns in found.items()}


def serving_table(spark: SparkSession, base: str, name: str, types: bool = True) -> DataFrame:
    """The present rows of a serving table with their source; `types` False leaves all values as text."""
    current = served_files(read_ledger(spark, base)).select(F.col("load").alias("source_load"), F.col("file_path").alias("source_file"))
    rows = spark.read.option("mergeSchema", True).parquet(f"{base}/{name}").join(current, ["source_load", "source_file"], "left_semi")
    columns = {c: "string" for c in rows.columns if c not in SOURCE_COLUMNS}
    if not types:
        return rows.select(*SOURCE_COLUMNS, *columns)
    return typed(rows.select(*SOURCE_COLUMNS, F.struct(*columns).alias("record")), SOURCE_COLUMNS, columns)
