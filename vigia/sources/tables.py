"""Reading the landed tables.

Each landed table is one Parquet dataset under a root folder
(``<root>/<name>.parquet``). Reading is lazy: filters and column selections
made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "case_reports",
    "weather_readings",
    "station_file_headers",
    "municipality_directory",
    "sanitation_survey",
    "census_sectors",
    "population_responses",
    "case_fetch_log",
    "landed_files",
    "ingest_ledger",
    "raw_files",
    "documents",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def read_partitioned(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Recursive Parquet read that restores hive keys and merges schemas by name."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.select(*columns) if columns else df
