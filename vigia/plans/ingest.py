"""Ingest plans: recorded responses, request plans, manifests and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.operators import ingest as ing
from vigia.operators.stations import station_registry
from vigia.plans import pipeline as P
from vigia.session import shared_dir
from vigia.sinks.serving import load_files
from vigia.sinks.writers import refresh_landing
from vigia.sources.tables import read_table


def parse_case_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ing.parse_case_payloads(read_table(spark, root, "case_fetch_log"))


def parse_population_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ing.parse_population_payloads(read_table(spark, root, "population_responses"))


def plan_case_fetches(spark: SparkSession, root: str, years=range(2020, 2026), disease: str = "dengue") -> DataFrame:
    return ing.plan_case_fetches(P.places(spark, root), read_table(spark, root, "landed_files"), years, disease)


def plan_date_windows(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return ing.plan_date_windows(station_registry(read_table(spark, root, "station_file_headers")), year)


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ing.ingest_metrics(read_table(spark, root, "case_fetch_log"))


def file_manifest(spark: SparkSession, root: str, layers: list[str] | None = None) -> DataFrame:
    return ing.file_manifest(read_table(spark, root, "landed_files"), layers)


def incremental_load(spark: SparkSession, root: str, mode: str = "incremental") -> DataFrame:
    """Dry run of the restartable load: the action for every listed file."""
    return ing.load_actions(file_manifest(spark, root), read_table(spark, root, "ingest_ledger"), mode)


def load_serving_tables(spark: SparkSession, root: str, base: str | None = None, mode: str = "incremental") -> DataFrame:
    """Load all landed CSV files into the serving tables under `base` (by default
    new ones) and return how each file of this load went. Run again, it loads
    only new and changed files."""
    loaded = load_files(read_table(spark, root, "raw_files"), base or shared_dir(spark, "serving"), mode)
    return loaded.select("file_path", "table_name", "row_count", "status", "modified_time")


def refresh_case_landing(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Weekly refresh of the case landing under `landing` (by default a new one),
    which has folders by disease, year and group of municipalities: the newest
    file or whole-year response of each municipality's year replaces what is landed."""
    versions = ing.landed_place_years(P.current_cases(spark, root)).unionByName(ing.fetched_place_years(read_table(spark, root, "case_fetch_log")))
    landed = refresh_landing(ing.newest_place_years(versions), landing or shared_dir(spark, "case-landing"), ing.PLACE_YEAR, ["versao", "fetch_id"])
    return landed.select(*ing.PLACE_YEAR, *ing.WEEKLY_VALUES, "fetch_id", "versao")
