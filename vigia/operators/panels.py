"""Gold panels: weekly (flagship), annual, hybrid and the place snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.calendar import week_key
from vigia.functions.labels import sewage_band
from vigia.functions.numbers import exact_avg, exact_sum, safe_div, strip_dot_zero
from vigia.operators.cases import SILVER_CASE_COLUMNS, annual_cases
from vigia.operators.windows import add_lags, trailing_mean

CLIMATE_COLUMNS = ["inmet_temp_media", "inmet_temp_min", "inmet_temp_max", "inmet_precip_tot"]
N_LAGS = 4

WEEKLY_PANEL_COLUMNS = [
    "geocode", "nome_municipio", "uf", "data_inicio_semana", "semana_epidemiologica",
    "ano_epidemiologico", "casos_notificados", "casos_estimados", "casos_confirmados",
    "incidencia_100k", "nivel_alerta", "populacao", "id_temp_media", "id_umidade_media",
    *CLIMATE_COLUMNS,
    *[f"inmet_temp_media_lag{k}" for k in range(1, N_LAGS + 1)],
    *[f"inmet_precip_tot_lag{k}" for k in range(1, N_LAGS + 1)],
    *[f"casos_lag{k}" for k in range(1, N_LAGS + 1)],
    "casos_media_4sem",
]

# Order of case rows within a place: week first, then every other silver
# column, so rows of one week are ordered the same way on every run.
CASE_ORDER = ["ano_epidemiologico", "semana_epidemiologica"] + [
    c for c in SILVER_CASE_COLUMNS
    if c not in ("geocode", "ano_epidemiologico", "semana_epidemiologica", "data_extracao")
]


def geocode_readings(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Readings of mapped stations with their municipality.

    The map has one row per station, so the join never multiplies readings.
    """
    return readings.join(mapping.select("estacao_id", "geocode"), "estacao_id", "inner")


def weekly_climate(readings: DataFrame, mapping: DataFrame, calendar: str = "epi",
                   extremes: bool = False) -> DataFrame:
    """Climate per (geocode, week key) over all mapped stations, then lags
    1-4 of mean temperature and rain among that place's climate weeks.

    Hourly rows are reduced to weeks before any place-level join (partial
    aggregation on each task), so only weekly rows cross the network.
    ``extremes`` takes min and max from the hourly extreme columns.
    """
    geo = geocode_readings(readings, mapping).withColumn("_key", week_key("data_medicao", calendar))
    tmin = "temp_min_hora" if extremes else "temperatura_c"
    tmax = "temp_max_hora" if extremes else "temperatura_c"
    weekly = geo.groupBy("geocode", "_key").agg(
        exact_avg("temperatura_c").alias("inmet_temp_media"),
        F.min(tmin).alias("inmet_temp_min"),
        F.max(tmax).alias("inmet_temp_max"),
        exact_sum("precipitacao_mm").alias("inmet_precip_tot"),
    )
    weekly = add_lags(weekly, "inmet_temp_media", N_LAGS, ["geocode"], ["_key"])
    return add_lags(weekly, "inmet_precip_tot", N_LAGS, ["geocode"], ["_key"])


def with_case_history(cases: DataFrame, order: list[str] = CASE_ORDER) -> DataFrame:
    """Case lags 1-4 and the trailing 4-row mean (current row excluded),
    running across years within each place."""
    out = add_lags(cases, "casos_notificados", N_LAGS, ["geocode"], order, name="casos")
    return out.withColumn("casos_media_4sem", trailing_mean("casos_notificados", 4, ["geocode"], order))


def weekly_panel(cases: DataFrame, climate: DataFrame) -> DataFrame:
    """The weekly panel: one row per silver case row, with that week's
    station climate and its lags, and the place's case history."""
    hist = with_case_history(cases).withColumn(
        "_key", F.col("ano_epidemiologico") * 100 + F.col("semana_epidemiologica")
    )
    joined = hist.join(climate, ["geocode", "_key"], "left")
    return joined.select(
        *[
            F.col("temperatura_media").alias("id_temp_media") if c == "id_temp_media"
            else F.col("umidade_media").alias("id_umidade_media") if c == "id_umidade_media"
            else F.col(c)
            for c in WEEKLY_PANEL_COLUMNS
        ]
    )


WAREHOUSE_ORDER = ["ano_epidemiologico", "semana_epidemiologica", "nome_uf", "uf", "nome_municipio",
                   "data_inicio_semana", "casos_notificados", "casos_estimados", "nivel_alerta",
                   "populacao", "incidencia_100k", "temperatura_media", "temperatura_min",
                   "temperatura_max", "umidade_media"]


def warehouse_panel(cases: DataFrame, climate: DataFrame, load_time=None) -> DataFrame:
    """Weekly panel of the warehouse route (week from the SE code, recomputed
    incidence, weekly extremes from the hourly extreme columns)."""
    hist = with_case_history(cases, WAREHOUSE_ORDER).withColumn(
        "_key", F.col("ano_epidemiologico") * 100 + F.col("semana_epidemiologica")
    )
    joined = hist.join(climate, ["geocode", "_key"], "left")
    return joined.select(
        "geocode", "nome_uf", "uf", "nome_municipio", "data_inicio_semana", "semana_epidemiologica",
        "ano_epidemiologico", "casos_notificados", "casos_estimados", "nivel_alerta", "populacao",
        "incidencia_100k", "temperatura_media", "temperatura_min", "temperatura_max", "umidade_media",
        *CLIMATE_COLUMNS,
        *[f"inmet_temp_media_lag{k}" for k in range(1, N_LAGS + 1)],
        *[f"inmet_precip_tot_lag{k}" for k in range(1, N_LAGS + 1)],
        *[f"casos_lag{k}" for k in range(1, N_LAGS + 1)],
        "casos_media_4sem",
        (load_time if load_time is not None else F.current_timestamp()).alias("_loaded_at"),
    )


SANITATION_COLUMNS = [
    "sigla_uf", "agua_pop_atendida_total", "agua_pop_atendida_urbana", "esgoto_pop_atendida_total",
    "esgoto_pop_atendida_urbana", "agua_cobertura_total_pct", "agua_cobertura_urbana_pct",
    "esgoto_cobertura_total_pct", "esgoto_tratamento_pct", "agua_perda_distribuicao_pct",
    "agua_volume_produzido_1000m3", "esgoto_volume_coletado_1000m3", "populacao_urbana",
    "investimento_total_municipio", "investimento_total_prestador",
]


def sanitation_by_place(silver_sanitation: DataFrame) -> DataFrame:
    """Silver sanitation keyed like the annual panel: one trailing '.0'
    removed from the id, identical repeated rows once."""
    return silver_sanitation.withColumn("id_municipio", strip_dot_zero("id_municipio")).distinct()


def census_rollup(census: DataFrame) -> DataFrame:
    """Municipality totals from sectors: sums of people and households and
    plain means of the two sector densities."""
    return census.groupBy(F.substring("id_setor_censitario", 1, 7).alias("id_municipio")).agg(
        F.sum("populacao_total").alias("populacao_total"),
        F.sum("domicilios_total").alias("domicilios_total"),
        F.sum("domicilios_particulares_ocupados").alias("domicilios_particulares_ocupados"),
        F.avg("densidade_domiciliada").alias("densidade_domiciliada"),
        F.avg("densidade_geral").alias("densidade_geral"),
    )


def census_density(census: DataFrame) -> DataFrame:
    """Municipality totals with densities recomputed from summed areas."""
    sums = census.groupBy(F.substring("id_setor_censitario", 1, 7).alias("id_municipio")).agg(
        F.sum("populacao_total").alias("populacao_total"),
        F.sum("domicilios_total").alias("domicilios_total"),
        F.sum("domicilios_particulares").alias("domicilios_particulares"),
        F.sum("area_total_km2").alias("area_total_km2"),
        F.sum("area_domiciliada_km2").alias("area_domiciliada_km2"),
    )
    return sums.withColumns({
        "densidade_demografica_geral": safe_div(F.col("populacao_total"), F.col("area_total_km2")),
        "densidade_demografica_domiciliada": safe_div(F.col("populacao_total"), F.col("area_domiciliada_km2")),
    })


def annual_panel(silver_cases: DataFrame, silver_sanitation: DataFrame, silver_census: DataFrame) -> DataFrame:
    """Yearly notified cases per place, with that year's sanitation and the
    place's census totals (left joins; a case year with two sanitation rows
    appears twice)."""
    cases = annual_cases(silver_cases, "casos_notificados").withColumn(
        "total_casos_dengue", F.col("total_casos_dengue").cast("bigint"))
    san = sanitation_by_place(silver_sanitation)
    out = cases.join(san, ["id_municipio", "ano"], "left").join(census_rollup(silver_census), "id_municipio", "left")
    return out.select(
        "id_municipio", "ano", "total_casos_dengue", *SANITATION_COLUMNS,
        "populacao_total", "domicilios_total", "domicilios_particulares_ocupados",
        "densidade_domiciliada", "densidade_geral",
    )


def annual_panel_full(silver_cases: DataFrame, silver_sanitation: DataFrame, silver_census: DataFrame) -> DataFrame:
    """Yearly estimated cases fully outer-joined with sanitation, census
    densities from totals and incidence on census population. Years that
    only sanitation knows keep NULL cases."""
    cases = annual_cases(silver_cases, "casos_estimados")
    san = sanitation_by_place(silver_sanitation)
    out = cases.join(san, ["id_municipio", "ano"], "full").join(census_density(silver_census), "id_municipio", "left")
    return out.select(
        "id_municipio", "ano", F.col("total_casos_dengue").cast("double").alias("total_casos_dengue"),
        *SANITATION_COLUMNS,
        "populacao_total", "domicilios_total", "domicilios_particulares", "area_total_km2",
        "area_domiciliada_km2", "densidade_demografica_geral", "densidade_demografica_domiciliada",
        (safe_div(F.col("total_casos_dengue"), F.col("populacao_total")) * 100000).alias("incidencia_dengue_100k"),
    )


HYBRID_COLUMNS = ["agua_cobertura_total_pct", "esgoto_cobertura_total_pct",
                  "agua_perda_distribuicao_pct", "densidade_domiciliada"]


def hybrid_panel(weekly: DataFrame, annual: DataFrame) -> DataFrame:
    """Each week repeats its place's annual sanitation rates and density of
    the same year; weeks of years without sanitation carry NULL."""
    a = annual.select(
        F.col("id_municipio").alias("_id"), F.col("ano").alias("_ano"), *HYBRID_COLUMNS
    )
    cond = (F.col("geocode").cast("string") == F.col("_id")) & (F.col("ano_epidemiologico") == F.col("_ano"))
    return weekly.join(a, cond, "left").select(*weekly.columns, *HYBRID_COLUMNS)


def place_snapshot(cases: DataFrame, silver_sanitation: DataFrame, state_names: DataFrame,
                   load_time=None) -> DataFrame:
    """Each place's latest week, its year-to-date totals, and its most recent
    sanitation indicators with a sewage-coverage band.

    ``cases`` holds silver case rows; the last one in the order of the weekly
    panel is the latest, also where two rows share a week.
    ``max_by`` with a struct key runs as a partial aggregate, so picking the
    latest row never sorts a place's whole history on one task.
    """
    last = cases.groupBy("geocode").agg(F.max_by(F.struct(
        "uf", "nome_municipio", "data_inicio_semana", "semana_epidemiologica", "ano_epidemiologico",
        "casos_notificados", "nivel_alerta", "populacao", "incidencia_100k"), F.struct(*CASE_ORDER)).alias("r"))
    last = last.select("geocode", "r.*")
    ytd = cases.groupBy("geocode", F.col("ano_epidemiologico").alias("_ano")).agg(
        F.sum("casos_notificados").cast("bigint").alias("casos_ytd"),
        F.avg("incidencia_100k").alias("incidencia_media_ytd"),
        F.max("nivel_alerta").alias("nivel_alerta_max_ytd"),
    )
    san = silver_sanitation.withColumn("_g", strip_dot_zero("id_municipio").try_cast("bigint"))
    latest_san = san.filter(F.col("_g").isNotNull()).groupBy(F.col("_g").alias("geocode")).agg(
        F.max_by(
            F.struct(
                F.col("agua_cobertura_total_pct").alias("cobertura_agua_pct"),
                F.col("esgoto_cobertura_total_pct").alias("cobertura_esgoto_pct"),
                F.col("agua_perda_distribuicao_pct").alias("perdas_distribuicao_pct"),
            ),
            F.struct("ano", "agua_cobertura_total_pct", "esgoto_cobertura_total_pct", "agua_perda_distribuicao_pct"),
        ).alias("s")
    ).select("geocode", "s.*")
    out = (
        last.join(ytd, (last["geocode"] == ytd["geocode"]) & (last["ano_epidemiologico"] == ytd["_ano"]), "left")
        .drop(ytd["geocode"])
        .join(latest_san, "geocode", "left")
        .withColumn("_uf_code", F.substring(F.col("geocode").cast("string"), 1, 2))
        .join(state_names, F.col("_uf_code") == state_names["uf_code"], "left")
    )
    return out.select(
        "geocode", "nome_uf", "uf", "nome_municipio",
        F.col("data_inicio_semana").alias("ultima_semana_data"),
        F.col("semana_epidemiologica").alias("ultima_semana"),
        F.col("ano_epidemiologico").alias("ano"),
        F.col("casos_notificados").alias("casos_ultima_semana"),
        F.col("nivel_alerta").alias("nivel_alerta_atual"),
        "populacao",
        F.col("incidencia_100k").alias("incidencia_ultima_semana"),
        "casos_ytd", "incidencia_media_ytd", "nivel_alerta_max_ytd",
        "cobertura_agua_pct", "cobertura_esgoto_pct", "perdas_distribuicao_pct",
        sewage_band("cobertura_esgoto_pct").alias("categoria_cobertura_esgoto"),
        (load_time if load_time is not None else F.current_timestamp()).alias("_loaded_at"),
    )


def join_coverage(df: DataFrame, panel_name: str, column: str) -> DataFrame:
    """Rows, rows where ``column`` is set, and their percentage (0 when empty)."""
    return df.agg(
        F.count(F.lit(1)).alias("total"), F.count(column).alias("com_valor")
    ).select(
        F.lit(panel_name).alias("painel"), F.lit(column).alias("coluna"), "total", "com_valor",
        F.coalesce(safe_div(100.0 * F.col("com_valor"), F.col("total")), F.lit(0.0)).alias("pct"),
    )

