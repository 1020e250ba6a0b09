"""The lakehouse as lazy plans over a folder of landed tables.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing runs until an action or a write. Stages compose
the operators in ``vigia.operators`` the way the daily batch chains them:
landing -> silver -> gold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vigia.operators import cases as case_ops
from vigia.operators import directory as dir_ops
from vigia.operators import panels as panel_ops
from vigia.operators import sanitation as san_ops
from vigia.operators import stations as station_ops
from vigia.operators import weather as weather_ops
from vigia.sources.landing import current_case_lines
from vigia.sources.tables import read_table


def current_cases(spark: SparkSession, root: str) -> DataFrame:
    """Current landed case lines (newest version of every file)."""
    return current_case_lines(read_table(spark, root, "case_reports"))


def places(spark: SparkSession, root: str) -> DataFrame:
    return dir_ops.clean_directory(read_table(spark, root, "municipality_directory"))


def state_names(spark: SparkSession, root: str) -> DataFrame:
    return dir_ops.state_names(read_table(spark, root, "municipality_directory"))


def silver_cases(spark: SparkSession, root: str, years: Iterable[int] = case_ops.DEFAULT_YEARS) -> DataFrame:
    return case_ops.silver_cases(current_cases(spark, root), places(spark, root), years)


def silver_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_ops.silver_weather(read_table(spark, root, "weather_readings"))


def stations(spark: SparkSession, root: str) -> DataFrame:
    return weather_ops.station_names(read_table(spark, root, "weather_readings"))


def station_map(spark: SparkSession, root: str, match_state: bool = True) -> DataFrame:
    return station_ops.station_map(stations(spark, root), places(spark, root), match_state)


def weekly_climate(spark: SparkSession, root: str, calendar: str = "epi") -> DataFrame:
    return panel_ops.weekly_climate(silver_weather(spark, root), station_map(spark, root), calendar)


def weekly_panel(spark: SparkSession, root: str, calendar: str = "epi") -> DataFrame:
    """The flagship weekly panel (municipality x epidemiological week)."""
    return panel_ops.weekly_panel(silver_cases(spark, root), weekly_climate(spark, root, calendar))


def silver_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return san_ops.silver_sanitation(read_table(spark, root, "sanitation_survey"))


def silver_census(spark: SparkSession, root: str) -> DataFrame:
    return san_ops.silver_census(read_table(spark, root, "census_sectors"))


def annual_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_ops.annual_panel(silver_cases(spark, root), silver_sanitation(spark, root), silver_census(spark, root))


def annual_panel_full(spark: SparkSession, root: str) -> DataFrame:
    return panel_ops.annual_panel_full(
        silver_cases(spark, root), silver_sanitation(spark, root), silver_census(spark, root)
    )


def hybrid_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_ops.hybrid_panel(weekly_panel(spark, root), annual_panel(spark, root))


def sanitation_view(spark: SparkSession, root: str, regiao: str | None = None,
                    esgoto: tuple[float, float] | None = None, perda: tuple[float, float] | None = None) -> DataFrame:
    """Annual panel with incidence, after the dashboard filter when any filter is given."""
    annual = annual_panel(spark, root)
    if regiao is not None or esgoto is not None or perda is not None:
        annual = san_ops.filter_sanitation(annual, regiao, esgoto or (0.0, 100.0), perda or (0.0, 100.0))
    return san_ops.sanitation_view(annual)
