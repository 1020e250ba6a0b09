"""Named reports over the panels: rankings, alerts, KPIs and series.

Top-k reports end in ``orderBy(...).limit(k)`` with a full key tie-break,
which Spark runs as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import period_label
from vigia.functions.numbers import safe_div
from vigia.functions.places import region_of, ufs_of_region
from vigia.operators.panels import CASE_ORDER
from vigia.operators.stats import quantiles_of


def critical_places(panel: DataFrame, year: int = 2024, threshold: float = 300.0, k: int = 10) -> DataFrame:
    g = panel.filter(F.col("ano_epidemiologico") == year).groupBy("uf", "nome_municipio").agg(
        F.max("incidencia_100k").alias("pico_incidencia"),
        F.sum("casos_notificados").cast("bigint").alias("total_notificacoes"),
        F.max("semana_epidemiologica").alias("ultima_semana"),
    )
    return g.filter(F.col("pico_incidencia") > threshold).orderBy(
        F.desc("pico_incidencia"), F.asc_nulls_last("uf"), F.asc_nulls_last("nome_municipio")
    ).limit(k)


def outbreak_alerts(panel: DataFrame, year: int = 2024, k: int = 10) -> DataFrame:
    """Weeks where cases jumped above 50 from more than 10 the week before.
    The year is filtered before the previous week is taken."""
    rows = panel.filter(F.col("ano_epidemiologico") == year)
    order = [c for c in CASE_ORDER if c in panel.columns and c != "ano_epidemiologico"]
    w = Window.partitionBy("geocode").orderBy(*order)
    rows = rows.withColumn("anterior", F.lag("casos_notificados").over(w))
    hits = rows.filter((F.col("casos_notificados") > 50) & (F.col("anterior") > 10))
    growth = F.round((F.col("casos_notificados") - F.col("anterior")) / F.col("anterior") * 100, 1)
    return hits.select(
        "nome_municipio", "uf", "semana_epidemiologica",
        F.col("casos_notificados").alias("atual"), "anterior", growth.alias("crescimento_pct"), "geocode",
    ).orderBy(F.desc("semana_epidemiologica"), F.desc("crescimento_pct"), F.asc("geocode")).limit(k).drop("geocode")


def climate_risk_weeks(panel: DataFrame, k: int = 10) -> DataFrame:
    lag3 = F.col("inmet_precip_tot_lag3")
    cond = lag3.isNotNull() & (F.col("casos_notificados") > 50) & (
        F.coalesce(lag3 > 20, F.lit(False)) | F.coalesce(F.col("inmet_temp_media_lag3") > 25, F.lit(False)))
    return panel.filter(cond).select(
        "nome_municipio", "uf", "semana_epidemiologica", "casos_notificados",
        F.col("inmet_precip_tot").alias("chuva_atual"), lag3.alias("chuva_lag3"),
        F.col("inmet_temp_media_lag3").alias("temp_lag3"), "geocode", "ano_epidemiologico",
    ).orderBy(F.desc("casos_notificados"), "geocode", "ano_epidemiologico", "semana_epidemiologica").limit(k).drop(
        "geocode", "ano_epidemiologico")


def state_ranking(panel: DataFrame, year: int = 2024, k: int = 10) -> DataFrame:
    g = panel.filter(F.col("ano_epidemiologico") == year).groupBy("uf").agg(
        F.sum("casos_notificados").cast("bigint").alias("total_notificacoes"),
        F.sum("populacao").alias("_pop"),
        F.count_distinct("semana_epidemiologica").alias("_weeks"),
    )
    avg_pop = safe_div(F.col("_pop"), F.col("_weeks").cast("double"))
    inc = F.round(safe_div(F.col("total_notificacoes").cast("double"), avg_pop) * 100000, 0)
    return g.select("uf", "total_notificacoes", inc.alias("incidencia_media")).orderBy(
        F.desc_nulls_last("total_notificacoes"), F.asc_nulls_last("uf")).limit(k)


def top_state_years(silver: DataFrame, k: int = 5) -> DataFrame:
    g = silver.groupBy("uf", "ano_epidemiologico").agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.sum("casos_notificados").cast("bigint").alias("total_casos"),
        F.avg("temperatura_media").alias("temp_media"),
    )
    return g.orderBy(F.desc_nulls_last("total_casos"), F.asc_nulls_last("uf"), F.asc_nulls_last("ano_epidemiologico")).limit(k)


def top_weeks(silver: DataFrame, uf: str = "RJ", year: int = 2024, k: int = 5) -> DataFrame:
    rows = silver.filter((F.col("uf") == uf) & (F.col("ano_epidemiologico") == year))
    return rows.select("geocode", "nome_municipio", "data_inicio_semana", "casos_notificados").orderBy(
        F.desc_nulls_last("casos_notificados"), F.asc_nulls_last("geocode"), F.asc_nulls_last("data_inicio_semana")
    ).limit(k)


def panel_kpis(panel: DataFrame) -> DataFrame:
    return panel.agg(
        F.sum("casos_notificados").cast("bigint").alias("total_casos"),
        F.avg("casos_notificados").alias("media_semanal"),
        F.max("casos_notificados").alias("max_casos"),
        F.avg("inmet_temp_media").alias("temp_media"),
        F.sum("inmet_precip_tot").alias("precip_total"),
        F.avg("inmet_precip_tot").alias("precip_media"),
        F.avg("incidencia_100k").alias("incidencia_media"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("geocode").alias("n_municipios"),
        F.count_distinct("uf").alias("n_ufs"),
    )


def filter_panel(panel: DataFrame, regiao: str | None = None, ufs: list[str] | None = None,
                 geocodes: list[int] | None = None, anos: list[int] | None = None,
                 casos: tuple[float, float] | None = None, temperatura: tuple[float, float] | None = None) -> DataFrame:
    """Dashboard filters; absent ones impose nothing. Filters on plain
    columns reach the Parquet scan when the panel is read from storage."""
    conds = []
    if regiao is not None:
        conds.append(F.col("uf").isin(ufs_of_region(regiao)))
    if ufs is not None:
        conds.append(F.col("uf").isin(list(ufs)))
    if geocodes is not None:
        conds.append(F.col("geocode").isin([int(g) for g in geocodes]))
    if anos is not None:
        conds.append(F.col("ano_epidemiologico").isin([int(a) for a in anos]))
    if casos is not None:
        conds.append(F.col("casos_notificados").between(casos[0], casos[1]))
    if temperatura is not None:
        t = F.col("inmet_temp_media")
        conds.append(t.isNull() | t.between(temperatura[0], temperatura[1]))
    out = panel
    for c in conds:
        out = out.filter(F.coalesce(c, F.lit(False)))
    return out


def period_series(panel: DataFrame, grain: str = "week") -> DataFrame:
    if grain == "week":
        keys = [F.col("ano_epidemiologico").alias("_y"), F.col("semana_epidemiologica").alias("_p")]
    elif grain == "month":
        keys = [F.col("ano_epidemiologico").alias("_y"), F.month("data_inicio_semana").alias("_p")]
    elif grain == "year":
        keys = [F.col("ano_epidemiologico").alias("_y"), F.lit(0).alias("_p")]
    else:
        raise ValueError(f"unknown grain {grain!r}")
    g = panel.groupBy(*keys).agg(
        F.sum("casos_notificados").cast("bigint").alias("casos_notificados"),
        F.sum("populacao").alias("populacao"),
        F.avg("inmet_temp_media").alias("inmet_temp_media"),
        F.sum("inmet_precip_tot").alias("inmet_precip_tot"),
    ).filter(F.col("_y").isNotNull() & F.col("_p").isNotNull())
    return g.select(
        period_label("_y", "_p", grain).alias("periodo"), "casos_notificados", "populacao",
        "inmet_temp_media", "inmet_precip_tot", "_y", "_p",
    )


def period_trend(series: DataFrame) -> DataFrame:
    """Moving average, period-over-period change and trend direction of a
    period series (``_y``, ``_p`` give the chronological order). A period
    series is bounded by the time axis, so its windows need no partition."""
    order = ["_y", "_p"]
    w = Window.orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    prev = F.lag("casos_notificados").over(w)
    s = series.withColumns({
        "_pos": (F.row_number().over(w) - 1).cast("double"),
        "media_movel": F.when(n > 4, F.avg("casos_notificados").over(w.rowsBetween(-3, 0))),
        "variacao_pct": 100 * (safe_div(F.col("casos_notificados").cast("double"), prev.cast("double")) - 1),
    })
    all_rows = Window.partitionBy()
    y = F.col("casos_notificados").cast("double")
    cnt = F.count(y).over(all_rows)
    slope = F.when(cnt >= 2, F.try_divide(F.regr_sxy(y, F.col("_pos")).over(all_rows),
                                         F.when(F.regr_sxx(y, F.col("_pos")).over(all_rows) != 0,
                                                F.regr_sxx(y, F.col("_pos")).over(all_rows))))
    s = s.withColumn("tendencia", slope)
    return s.select(
        "periodo", "casos_notificados", "media_movel", "variacao_pct", "tendencia",
        F.when(F.col("tendencia") > 0, "alta").when(F.col("tendencia") <= 0, "baixa").alias("direcao"),
    )


def national_weekly(panel: DataFrame) -> DataFrame:
    return panel.groupBy("data_inicio_semana").agg(
        F.sum("casos_notificados").cast("bigint").alias("casos_notificados"),
        F.avg("inmet_temp_media").alias("inmet_temp_media"),
        F.avg("inmet_precip_tot").alias("inmet_precip_tot"),
    )


def year_over_year(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ano_epidemiologico", "semana_epidemiologica").agg(
        F.sum("casos_notificados").cast("bigint").alias("casos_notificados"))


def year_summary(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ano_epidemiologico").agg(
        F.bround(F.sum("casos_notificados").cast("double"), 1).alias("total"),
        F.bround(F.avg("casos_notificados"), 1).alias("media_semana"),
        F.bround(F.max("casos_notificados").cast("double"), 1).alias("pico"),
    )


def geo_totals(panel: DataFrame) -> DataFrame:
    by_uf = panel.groupBy("uf").agg(F.sum("casos_notificados").cast("bigint").alias("casos"))
    states = by_uf.select(F.lit("uf").alias("level"), F.col("uf").alias("area"), "casos")
    regions = by_uf.groupBy(region_of("uf").alias("area")).agg(F.sum("casos").cast("bigint").alias("casos")).select(
        F.lit("regiao").alias("level"), "area", "casos")
    both = states.unionByName(regions)
    total = F.sum("casos").over(Window.partitionBy("level"))
    return both.withColumn("share_pct", 100 * safe_div(F.col("casos").cast("double"), total.cast("double")))


def state_climate(panel: DataFrame) -> DataFrame:
    return panel.groupBy("uf").agg(
        F.avg("inmet_temp_media").alias("inmet_temp_media"),
        F.sum("casos_notificados").cast("bigint").alias("casos_notificados"),
    ).select("uf", "inmet_temp_media", "casos_notificados", region_of("uf").alias("regiao"))


def filter_domains(panel: DataFrame) -> DataFrame:
    # Everything offered follows from one row per place and year.
    panel = panel.groupBy("ano_epidemiologico", "uf", "geocode").agg(
        F.min("casos_notificados").alias("_cases_lo"), F.max("casos_notificados").alias("_cases_hi"),
        F.min("inmet_temp_media").alias("_temp_lo"), F.max("inmet_temp_media").alias("_temp_hi")).checkpoint()
    empty = F.lit(None).cast("string")
    nod = F.lit(None).cast("double")
    years = panel.select(F.col("ano_epidemiologico").cast("string").alias("value")).filter("value IS NOT NULL").distinct()
    years = years.select(F.lit("ano").alias("facet"), "value", empty.alias("parent"), nod.alias("lo"), nod.alias("hi"))
    ufs = panel.select(F.col("uf").alias("value")).filter("value IS NOT NULL").distinct()
    ufs = ufs.select(F.lit("uf").alias("facet"), "value", region_of("value").alias("parent"), nod.alias("lo"), nod.alias("hi"))
    places = panel.filter(F.col("geocode").isNotNull()).groupBy(F.col("geocode").cast("string").alias("value")).agg(
        F.min("uf").alias("parent"))
    places = places.select(F.lit("municipio").alias("facet"), "value", "parent", nod.alias("lo"), nod.alias("hi"))
    ranges = panel.agg(
        F.min("_cases_lo").cast("double").alias("clo"), F.max("_cases_hi").cast("double").alias("chi"),
        F.min("_temp_lo").alias("tlo"), F.max("_temp_hi").alias("thi"),
    ).select(F.explode(F.array(
        F.struct(F.lit("casos").alias("facet"), empty.alias("value"), empty.alias("parent"),
                 F.col("clo").alias("lo"), F.col("chi").alias("hi")),
        F.struct(F.lit("temperatura").alias("facet"), empty.alias("value"), empty.alias("parent"),
                 F.col("tlo").alias("lo"), F.col("thi").alias("hi")),
    )).alias("x")).select("x.*")
    return years.unionByName(ufs).unionByName(places).unionByName(ranges)


def risk_levels(panel: DataFrame) -> DataFrame:
    from vigia.functions.labels import case_risk, incidence_risk

    return panel.select(
        "geocode", "ano_epidemiologico", "semana_epidemiologica", "casos_notificados", "incidencia_100k",
        case_risk("casos_notificados").alias("risco_casos"), incidence_risk("incidencia_100k").alias("risco_incidencia"),
    )


def sanitation_kpis(view: DataFrame) -> DataFrame:
    view = view.select("esgoto_cobertura_total_pct", "agua_perda_distribuicao_pct", "incidencia").checkpoint()  # read several times
    return view.agg(
        F.count(F.lit(1)).alias("municipios"),
        F.avg("esgoto_cobertura_total_pct").alias("esgoto_media"),
        F.avg("agua_perda_distribuicao_pct").alias("perda_media"),
    ).withColumn("incidencia_mediana", F.lit(quantiles_of(view, "incidencia", [0.5])[0]).cast("double"))


def state_sanitation(view: DataFrame) -> DataFrame:
    return view.filter(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf").agg(
        F.avg("esgoto_cobertura_total_pct").alias("esgoto_cobertura_media"),
        F.avg("incidencia").alias("incidencia_media"),
    )


def case_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.coalesce(F.sum("casos"), F.lit(0)).cast("bigint").alias("total_casos"),
        F.avg("casos").alias("media_casos"), F.max("casos").alias("max_casos"), F.min("casos").alias("min_casos"),
    )


def alert_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy("nivel").agg(F.count(F.lit(1)).alias("linhas"))


def top_places_by_cases(clean: DataFrame, k: int = 10) -> DataFrame:
    return clean.groupBy("municipio_code").agg(F.sum("casos").cast("bigint").alias("total_casos")).orderBy(
        F.desc("total_casos"), "municipio_code").limit(k)


def top_weeks_by_cases(clean: DataFrame, k: int = 20) -> DataFrame:
    return clean.groupBy("SE").agg(F.sum("casos").cast("bigint").alias("total_casos")).orderBy(
        F.desc("total_casos"), "SE").limit(k)
