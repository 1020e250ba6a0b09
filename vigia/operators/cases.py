"""Weekly case lines: from current landed lines to the silver case table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.numbers import int_from_text, safe_div
from vigia.functions.places import state_of
from vigia.sources.landing import dengue_lines

DEFAULT_YEARS = tuple(range(2020, 2026))

SILVER_CASE_COLUMNS = [
    "geocode", "uf", "nome_municipio", "data_inicio_semana", "semana_epidemiologica",
    "casos_notificados", "casos_estimados", "casos_estimados_min", "casos_estimados_max",
    "casos_confirmados", "notificacoes_acumuladas", "incidencia_100k", "nivel_alerta",
    "condicoes_receptivas", "evidencia_transmissao", "populacao", "temperatura_media",
    "umidade_media", "casos_provaveis", "casos_provaveis_estimados",
    "casos_provaveis_estimados_min", "casos_provaveis_estimados_max",
    "ano_epidemiologico", "fonte_dados", "data_extracao",
]


def resolved_geocode() -> F.Column:
    """The row's geocode, or the file's when the row says 0 or nothing
    (expects the ``_file_geocode`` path fact of ``dengue_lines``)."""
    own = F.col("Localidade_id").cast("bigint")
    return F.coalesce(F.when(own != 0, own), F.col("_file_geocode"))


def silver_cases(current: DataFrame, places: DataFrame, years: Iterable[int] = DEFAULT_YEARS,
                 load_time: F.Column | None = None) -> DataFrame:
    """Silver weekly cases from current landed lines.

    ``current`` holds current case lines of both diseases; only dengue files
    are used. ``places`` is the cleaned directory (geocode, nome_municipio);
    it is a dimension of one row per municipality, so the planner may
    broadcast it when its measured size allows and shuffle otherwise.
    """
    years = [int(y) for y in years]
    week = (F.col("SE") % 100).cast("int")
    rows = (
        dengue_lines(current)
        .withColumn("geocode", resolved_geocode())
        .withColumn("_week", week)
        .filter(F.col("geocode").isNotNull() & F.col("_week").between(1, 53) & F.col("_year").isin(years))
    )
    rows = rows.join(places.select("geocode", "nome_municipio"), "geocode", "left")
    return rows.select(
        F.col("geocode"),
        state_of("geocode").alias("uf"),
        F.col("nome_municipio"),
        F.col("data_iniSE").alias("data_inicio_semana"),
        F.col("_week").alias("semana_epidemiologica"),
        int_from_text("casos").alias("casos_notificados"),
        F.col("casos_est").alias("casos_estimados"),
        F.col("casos_est_min").alias("casos_estimados_min"),
        F.col("casos_est_max").alias("casos_estimados_max"),
        int_from_text("casconf").alias("casos_confirmados"),
        int_from_text("notif_accum_year").alias("notificacoes_acumuladas"),
        F.col("p_inc100k").alias("incidencia_100k"),
        F.col("nivel").alias("nivel_alerta"),
        F.col("receptivo").alias("condicoes_receptivas"),
        F.col("transmissao").alias("evidencia_transmissao"),
        F.col("pop").alias("populacao"),
        F.col("tempmed").alias("temperatura_media"),
        F.col("umidmed").alias("umidade_media"),
        int_from_text("casprov").alias("casos_provaveis"),
        F.col("casprov_est").alias("casos_provaveis_estimados"),
        F.col("casprov_est_min").alias("casos_provaveis_estimados_min"),
        F.col("casprov_est_max").alias("casos_provaveis_estimados_max"),
        F.col("_year").alias("ano_epidemiologico"),
        F.lit("InfoDengue").alias("fonte_dados"),
        (load_time if load_time is not None else F.current_timestamp()).alias("data_extracao"),
    )


def warehouse_cases(current: DataFrame, places: DataFrame, state_names: DataFrame) -> DataFrame:
    """Case rows of the warehouse route.

    Year and week both come from the SE code, with no range filter;
    incidence is recomputed from cases and population; rows without a
    geocode or SE are dropped.
    """
    rows = (
        dengue_lines(current)
        .withColumn("geocode", resolved_geocode())
        .filter(F.col("geocode").isNotNull() & F.col("SE").isNotNull())
        .withColumn("uf", state_of("geocode"))
        .withColumn("_uf_code", F.substring(F.col("geocode").cast("string"), 1, 2))
    )
    rows = rows.join(places.select("geocode", "nome_municipio"), "geocode", "left")
    rows = rows.join(state_names, rows["_uf_code"] == state_names["uf_code"], "left")
    cases = int_from_text("casos")
    return rows.select(
        "geocode",
        "nome_uf",
        "uf",
        "nome_municipio",
        F.col("data_iniSE").alias("data_inicio_semana"),
        (F.col("SE") % 100).cast("int").alias("semana_epidemiologica"),
        F.floor(F.col("SE") / 100).cast("int").alias("ano_epidemiologico"),
        cases.alias("casos_notificados"),
        F.col("casos_est").alias("casos_estimados"),
        F.col("nivel").alias("nivel_alerta"),
        F.round(F.col("pop"), 0).try_cast("bigint").alias("populacao"),
        (safe_div(cases.cast("double"), F.col("pop")) * 100000).alias("incidencia_100k"),
        F.col("tempmed").alias("temperatura_media"),
        F.col("tempmin").alias("temperatura_min"),
        F.col("tempmax").alias("temperatura_max"),
        F.col("umidmed").alias("umidade_media"),
    )


def clean_and_dedupe(current: DataFrame) -> DataFrame:
    """Fast bronze cleaning: dengue lines with date, week and place; missing
    counts become 0; exact duplicates removed."""
    rows = dengue_lines(current).select(
        F.col("_file_geocode").alias("municipio_code"),
        F.col("_year").alias("ano"),
        F.col("data_iniSE"),
        F.col("SE"),
        F.coalesce(int_from_text("casos"), F.lit(0)).alias("casos"),
        F.coalesce(F.col("casos_est"), F.lit(0.0)).alias("casos_est"),
        F.col("nivel"),
    )
    rows = rows.filter(F.col("data_iniSE").isNotNull() & F.col("SE").isNotNull() & F.col("municipio_code").isNotNull())
    return rows.dropDuplicates()


def annual_cases(silver: DataFrame, measure: str = "casos_notificados") -> DataFrame:
    """Yearly totals per municipality (geocode as text, as the annual panel keys it)."""
    return silver.groupBy(
        F.col("geocode").cast("string").alias("id_municipio"),
        F.col("ano_epidemiologico").alias("ano"),
    ).agg(F.sum(measure).alias("total_casos_dengue"))
