"""Batch jobs that write tables: the daily run and partition-pruned reads.

Each stage writes its table and later stages read the written table back,
so the lineage of a stage is one scan: a lost executor recomputes from the
stored table, not from the raw landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import panels as panel_ops
from vigia.operators import reports as rep
from vigia.operators.ingest import load_actions
from vigia.operators.quality import check_cases, check_weather, enforce
from vigia.plans import pipeline as P
from vigia.plans.ingest import file_manifest
from vigia.session import shared_dir
from vigia.sinks.serving import load_files
from vigia.sinks.writers import write_partitioned, write_single
from vigia.sources.tables import read_table

STAGES = ["silver_cases", "silver_weather", "station_map", "weekly_panel", "silver_sanitation",
          "silver_census", "annual_panel", "hybrid_panel"]


def _build(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    def t(n: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{n}")

    if name == "silver_cases":
        return P.silver_cases(spark, root)
    if name == "silver_weather":
        return P.silver_weather(spark, root)
    if name == "station_map":
        return P.station_map(spark, root)
    if name == "weekly_panel":
        climate = panel_ops.weekly_climate(t("silver_weather"), t("station_map"))
        return panel_ops.weekly_panel(t("silver_cases"), climate)
    if name == "silver_sanitation":
        return P.silver_sanitation(spark, root)
    if name == "silver_census":
        return P.silver_census(spark, root)
    if name == "annual_panel":
        return panel_ops.annual_panel(t("silver_cases"), t("silver_sanitation"), t("silver_census"))
    if name == "hybrid_panel":
        return panel_ops.hybrid_panel(t("weekly_panel"), t("annual_panel"))
    raise ValueError(name)


DEPENDS = {
    "weekly_panel": ["silver_cases", "silver_weather", "station_map"],
    "annual_panel": ["silver_cases", "silver_sanitation", "silver_census"],
    "hybrid_panel": ["weekly_panel", "annual_panel"],
}
# (partition columns, sort within files); tables not listed are written as
# they come, in as many files as their tasks produce. Only the station map,
# one row per station, is written as a single file.
LAYOUT = {
    "silver_cases": (["uf", "ano_epidemiologico"], None),
    "silver_weather": (["uf", "ano"], None),
    "weekly_panel": (["uf"], ["geocode", "ano_epidemiologico", "semana_epidemiologica"]),
    "hybrid_panel": (["uf"], ["geocode", "ano_epidemiologico", "semana_epidemiologica"]),
}

SINGLE_FILE = {"station_map"}


QUALITY = {"silver_cases": check_cases, "silver_weather": check_weather}


def daily_transform_run(spark: SparkSession, root: str, out: str | None = None, strict: bool = False, serving: str | None = None) -> DataFrame:
    """Run silver, gold and load stages in dependency order; report the row
    count of every table written.

    A failed stage stops its dependants and is reported with a NULL count; with
    ``strict`` it, or a broken quality rule, stops the run. The folder of the run
    also holds the quality reports, the text of each error and what the ledger
    decides for every listed file. New and changed CSV files are loaded into the
    serving tables under ``serving`` (by default in the folder of the run).
    """
    out = out or shared_dir(spark, "daily_run")
    counts: dict[str, int | None] = {}
    errors: list[tuple[str, str]] = []
    for name in STAGES:
        if any(counts.get(d) is None for d in DEPENDS.get(name, [])):
            counts[name] = None
            continue
        try:
            df = _build(spark, root, out, name)
            keys, sort = LAYOUT.get(name, (None, None))
            if name in SINGLE_FILE:
                write_single(df, f"{out}/{name}")
            else:
                write_partitioned(df, f"{out}/{name}", keys, sort)
            written = spark.read.parquet(f"{out}/{name}")
            if name in QUALITY:
                QUALITY[name](written).write.mode("overwrite").parquet(f"{out}/_quality/{name}")
                enforce(spark.read.parquet(f"{out}/_quality/{name}"), strict)
            counts[name] = written.count()
        except Exception as failure:
            if strict:
                raise
            counts[name] = None
            errors.append((name, f"{type(failure).__name__}: {failure}"))
    spark.createDataFrame(errors, "table_name string, error string").write.mode("overwrite").parquet(f"{out}/_errors")
    actions = load_actions(file_manifest(spark, root), read_table(spark, root, "ingest_ledger"))
    actions.write.mode("overwrite").parquet(f"{out}/_load_actions")
    load_files(read_table(spark, root, "raw_files"), serving or f"{out}/_serving")
    return spark.createDataFrame([(n, counts[n]) for n in STAGES], "table_name string, row_count bigint")


def top_weeks_in_partition(spark: SparkSession, root: str, uf: str = "RJ", year: int = 2024,
                           silver_path: str | None = None) -> DataFrame:
    """Top weeks of one state and year, reading only that partition of the
    stored silver case table (written first when no path is given)."""
    if silver_path is None:
        silver_path = shared_dir(spark, "silver_cases")
        write_partitioned(P.silver_cases(spark, root), silver_path, ["uf", "ano_epidemiologico"])
    silver = spark.read.parquet(silver_path).filter(
        (F.col("uf") == uf) & (F.col("ano_epidemiologico") == year))
    return rep.top_weeks(silver, uf, year)
