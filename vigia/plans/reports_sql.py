"""Reference SQL (DuckDB dialect) for reports built on the weekly panel and
the cleaned bronze lines; each is an independent statement of what the
plans in ``reports`` return, run against the landed tables."""

from __future__ import annotations

from vigia.plans.pipeline_sql import statement

_CLEAN = """clean_bronze AS (
    SELECT DISTINCT
      TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([0-9]+)\\.', 1), '') AS BIGINT) AS municipio_code,
      TRY_CAST(NULLIF(regexp_extract(file_path, '(^|/)year=([^/]*)/', 2), '') AS INTEGER) AS ano,
      data_iniSE, SE,
      COALESCE(TRY_CAST(round(TRY_CAST(trim(casos) AS DOUBLE)) AS INTEGER), 0) AS casos,
      COALESCE(casos_est, 0.0) AS casos_est, nivel
    FROM current_lines
    WHERE regexp_extract(file_path, '(^|/)disease=([^/]*)/', 2) = 'dengue'
      AND data_iniSE IS NOT NULL AND SE IS NOT NULL
      AND TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([0-9]+)\\.', 1), '') AS BIGINT) IS NOT NULL)"""


def _on_clean(select: str) -> str:
    return statement(["clean_bronze"], select, extra={"clean_bronze": _CLEAN},
                     extra_depends={"clean_bronze": ["current_lines"]})


def _on_panel(select: str) -> str:
    return statement(["weekly_panel"], select)


def _chain(uses: list[str], ctes: list[tuple[str, str]], select: str) -> str:
    """A statement with extra named expressions after the shared ones."""
    extra = {name: f"{name} AS ({body})" for name, body in ctes}
    names = [n for n, _ in ctes]
    depends = {n: uses + names[:i] for i, n in enumerate(names)}
    return statement(uses + names, select, extra=extra, extra_depends=depends)


CLEAN_AND_DEDUPE_SQL = _on_clean("SELECT * FROM clean_bronze")
CASE_SUMMARY_SQL = _on_clean(
    "SELECT CAST(COALESCE(sum(casos), 0) AS BIGINT) AS total_casos, avg(casos) AS media_casos, "
    "max(casos) AS max_casos, min(casos) AS min_casos FROM clean_bronze")
ALERT_DISTRIBUTION_SQL = _on_clean("SELECT nivel, count(*) AS linhas FROM clean_bronze GROUP BY nivel")
TOP_PLACES_BY_CASES_SQL = _on_clean(
    "SELECT municipio_code, CAST(sum(casos) AS BIGINT) AS total_casos FROM clean_bronze "
    "GROUP BY 1 ORDER BY total_casos DESC, municipio_code LIMIT 10")
TOP_WEEKS_BY_CASES_SQL = _on_clean(
    "SELECT SE, CAST(sum(casos) AS BIGINT) AS total_casos FROM clean_bronze "
    "GROUP BY 1 ORDER BY total_casos DESC, SE LIMIT 20")

CRITICAL_PLACES_SQL = _on_panel("""
    SELECT uf, nome_municipio, max(incidencia_100k) AS pico_incidencia,
      CAST(sum(casos_notificados) AS BIGINT) AS total_notificacoes, max(semana_epidemiologica) AS ultima_semana
    FROM weekly_panel WHERE ano_epidemiologico = 2024 GROUP BY uf, nome_municipio
    HAVING max(incidencia_100k) > 300
    ORDER BY pico_incidencia DESC, uf ASC NULLS LAST, nome_municipio ASC NULLS LAST LIMIT 10""")

CLIMATE_RISK_WEEKS_SQL = _on_panel("""
    SELECT nome_municipio, uf, semana_epidemiologica, casos_notificados, inmet_precip_tot AS chuva_atual,
      inmet_precip_tot_lag3 AS chuva_lag3, inmet_temp_media_lag3 AS temp_lag3
    FROM weekly_panel
    WHERE inmet_precip_tot_lag3 IS NOT NULL AND casos_notificados > 50
      AND (COALESCE(inmet_precip_tot_lag3 > 20, false) OR COALESCE(inmet_temp_media_lag3 > 25, false))
    ORDER BY casos_notificados DESC, geocode, ano_epidemiologico, semana_epidemiologica LIMIT 10""")

STATE_RANKING_SQL = _on_panel("""
    SELECT uf, CAST(sum(casos_notificados) AS BIGINT) AS total_notificacoes,
      round(sum(casos_notificados) / NULLIF(sum(populacao) / count(DISTINCT semana_epidemiologica), 0) * 100000, 0)
        AS incidencia_media
    FROM weekly_panel WHERE ano_epidemiologico = 2024 GROUP BY uf
    ORDER BY total_notificacoes DESC NULLS LAST, uf ASC NULLS LAST LIMIT 10""")

PANEL_KPIS_SQL = _on_panel("""
    SELECT CAST(sum(casos_notificados) AS BIGINT) AS total_casos, avg(casos_notificados) AS media_semanal,
      max(casos_notificados) AS max_casos, avg(inmet_temp_media) AS temp_media,
      sum(inmet_precip_tot) AS precip_total, avg(inmet_precip_tot) AS precip_media,
      avg(incidencia_100k) AS incidencia_media, count(*) AS linhas,
      count(DISTINCT geocode) AS n_municipios, count(DISTINCT uf) AS n_ufs
    FROM weekly_panel""")

NATIONAL_WEEKLY_SQL = _on_panel("""
    SELECT data_inicio_semana, CAST(sum(casos_notificados) AS BIGINT) AS casos_notificados,
      avg(inmet_temp_media) AS inmet_temp_media, avg(inmet_precip_tot) AS inmet_precip_tot
    FROM weekly_panel GROUP BY 1""")

YEAR_OVER_YEAR_SQL = _on_panel("""
    SELECT ano_epidemiologico, semana_epidemiologica, CAST(sum(casos_notificados) AS BIGINT) AS casos_notificados
    FROM weekly_panel GROUP BY 1, 2""")

RISK_LEVELS_SQL = _on_panel("""
    SELECT geocode, ano_epidemiologico, semana_epidemiologica, casos_notificados, incidencia_100k,
      CASE WHEN casos_notificados IS NULL THEN NULL WHEN casos_notificados < 10 THEN 'Baixo'
           WHEN casos_notificados < 50 THEN 'Médio' WHEN casos_notificados < 200 THEN 'Alto' ELSE 'Crítico' END AS risco_casos,
      CASE WHEN incidencia_100k IS NULL THEN NULL WHEN incidencia_100k > 300 THEN 'Alto (Epidêmico)'
           WHEN incidencia_100k > 100 THEN 'Médio' ELSE 'Baixo' END AS risco_incidencia
    FROM weekly_panel""")

STATE_CLIMATE_SQL = statement(["weekly_panel", "uf_regions"], """
    SELECT p.uf, avg(p.inmet_temp_media) AS inmet_temp_media, CAST(sum(p.casos_notificados) AS BIGINT) AS casos_notificados,
      min(r.regiao) AS regiao
    FROM weekly_panel p LEFT JOIN uf_regions r ON r.uf = p.uf GROUP BY p.uf""")

ORACLES = {
    "clean_and_dedupe": CLEAN_AND_DEDUPE_SQL,
    "case_summary": CASE_SUMMARY_SQL,
    "alert_distribution": ALERT_DISTRIBUTION_SQL,
    "top_places_by_cases": TOP_PLACES_BY_CASES_SQL,
    "top_weeks_by_cases": TOP_WEEKS_BY_CASES_SQL,
    "critical_places": CRITICAL_PLACES_SQL,
    "climate_risk_weeks": CLIMATE_RISK_WEEKS_SQL,
    "state_ranking": STATE_RANKING_SQL,
    "panel_kpis": PANEL_KPIS_SQL,
    "national_weekly": NATIONAL_WEEKLY_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "risk_levels": RISK_LEVELS_SQL,
    "state_climate": STATE_CLIMATE_SQL,
}

_SAN = ["sanitation_view"]

SANITATION_KPIS_SQL = statement(_SAN, """
    SELECT count(*) AS municipios, avg(esgoto_cobertura_total_pct) AS esgoto_media,
      avg(agua_perda_distribuicao_pct) AS perda_media, quantile_cont(incidencia, 0.5) AS incidencia_mediana
    FROM sanitation_view""")
STATE_SANITATION_SQL = statement(_SAN, """
    SELECT sigla_uf, avg(esgoto_cobertura_total_pct) AS esgoto_cobertura_media, avg(incidencia) AS incidencia_media
    FROM sanitation_view WHERE sigla_uf IS NOT NULL GROUP BY 1""")
MEAN_BY_BAND_SQL = _chain(_SAN, [("bins", """SELECT * FROM (VALUES ('Crítico (0-20%)', 0.0, 20.0, 0),
    ('Baixo (20-50%)', 20.0, 50.0, 1), ('Médio (50-80%)', 50.0, 80.0, 2), ('Alto (>80%)', 80.0, 100.0, 3)) t(faixa, lo, hi, i)""")], """
    SELECT b.faixa, avg(v.incidencia) AS incidencia_media
    FROM bins b LEFT JOIN sanitation_view v ON v.esgoto_cobertura_total_pct > b.lo AND v.esgoto_cobertura_total_pct <= b.hi
    GROUP BY b.faixa, b.i""")
MEAN_BY_QUANTILE_SQL = _chain(_SAN, [
    ("edges", "SELECT quantile_cont(densidade_domiciliada, [0, 0.25, 0.5, 0.75, 1.0]) AS q FROM sanitation_view"),
    ("qbins", "SELECT * FROM (VALUES ('Baixa', 1), ('Média', 2), ('Alta', 3), ('Muito Alta', 4)) t(faixa, i)")], """
    SELECT b.faixa, avg(v.incidencia) AS incidencia_media
    FROM qbins b CROSS JOIN edges e
    LEFT JOIN sanitation_view v ON (b.i = 1 AND v.densidade_domiciliada >= e.q[1] AND v.densidade_domiciliada <= e.q[2])
         OR (b.i > 1 AND v.densidade_domiciliada > e.q[b.i] AND v.densidade_domiciliada <= e.q[b.i + 1])
    WHERE len(list_distinct(e.q)) = 5
    GROUP BY b.faixa, b.i""")

TOP_STATE_YEARS_SQL = statement(["silver_cases"], """
    SELECT uf, ano_epidemiologico, count(*) AS total_registros, CAST(sum(casos_notificados) AS BIGINT) AS total_casos,
      avg(temperatura_media) AS temp_media
    FROM silver_cases GROUP BY 1, 2
    ORDER BY total_casos DESC NULLS LAST, uf ASC NULLS LAST, ano_epidemiologico ASC NULLS LAST LIMIT 5""")

OUTBREAK_ALERTS_SQL = _on_panel("""
    SELECT nome_municipio, uf, semana_epidemiologica, atual, anterior,
      round((atual - anterior) / anterior * 100, 1) AS crescimento_pct
    FROM (SELECT *, casos_notificados AS atual,
            lag(casos_notificados) OVER (PARTITION BY geocode ORDER BY semana_epidemiologica ASC NULLS FIRST,
              uf ASC NULLS FIRST, nome_municipio ASC NULLS FIRST, data_inicio_semana ASC NULLS FIRST,
              casos_notificados ASC NULLS FIRST, casos_estimados ASC NULLS FIRST, casos_confirmados ASC NULLS FIRST,
              incidencia_100k ASC NULLS FIRST, nivel_alerta ASC NULLS FIRST, populacao ASC NULLS FIRST) AS anterior
          FROM weekly_panel WHERE ano_epidemiologico = 2024)
    WHERE atual > 50 AND anterior > 10
    ORDER BY semana_epidemiologica DESC, crescimento_pct DESC, geocode ASC LIMIT 10""")

YEAR_SUMMARY_SQL = _on_panel("""
    SELECT ano_epidemiologico, round_even(CAST(sum(casos_notificados) AS DOUBLE), 1) AS total,
      round_even(avg(casos_notificados), 1) AS media_semana, round_even(CAST(max(casos_notificados) AS DOUBLE), 1) AS pico
    FROM weekly_panel GROUP BY 1""")

GEO_TOTALS_SQL = _chain(["weekly_panel", "uf_regions"], [
    ("by_uf", "SELECT uf, CAST(sum(casos_notificados) AS BIGINT) AS casos FROM weekly_panel GROUP BY 1"),
    ("areas", """SELECT 'uf' AS level, uf AS area, casos FROM by_uf
      UNION ALL
      SELECT 'regiao', r.regiao, CAST(sum(b.casos) AS BIGINT) FROM by_uf b LEFT JOIN uf_regions r ON r.uf = b.uf GROUP BY 2""")],
    "SELECT level, area, casos, 100 * casos / NULLIF(sum(casos) OVER (PARTITION BY level), 0) AS share_pct FROM areas")

FILTER_DOMAINS_SQL = statement(["weekly_panel", "uf_regions"], """
    SELECT 'ano' AS facet, CAST(ano_epidemiologico AS VARCHAR) AS value, NULL::VARCHAR AS parent, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi
      FROM (SELECT DISTINCT ano_epidemiologico FROM weekly_panel WHERE ano_epidemiologico IS NOT NULL)
    UNION ALL
    SELECT 'uf', u.uf, r.regiao, NULL, NULL FROM (SELECT DISTINCT uf FROM weekly_panel WHERE uf IS NOT NULL) u
      LEFT JOIN uf_regions r ON r.uf = u.uf
    UNION ALL
    SELECT 'municipio', CAST(geocode AS VARCHAR), min(uf), NULL, NULL FROM weekly_panel WHERE geocode IS NOT NULL GROUP BY geocode
    UNION ALL
    SELECT 'casos', NULL, NULL, min(casos_notificados), max(casos_notificados) FROM weekly_panel
    UNION ALL
    SELECT 'temperatura', NULL, NULL, min(inmet_temp_media), max(inmet_temp_media) FROM weekly_panel""")

PERIOD_SERIES_SQL = _on_panel("""
    SELECT printf('%d-S%02d', ano_epidemiologico, semana_epidemiologica) AS periodo,
      CAST(sum(casos_notificados) AS BIGINT) AS casos_notificados, sum(populacao) AS populacao,
      avg(inmet_temp_media) AS inmet_temp_media, sum(inmet_precip_tot) AS inmet_precip_tot
    FROM weekly_panel WHERE ano_epidemiologico IS NOT NULL AND semana_epidemiologica IS NOT NULL
    GROUP BY ano_epidemiologico, semana_epidemiologica""")

PERIOD_TREND_REPORT_SQL = _chain(["weekly_panel"], [
    ("s", """SELECT ano_epidemiologico AS y, semana_epidemiologica AS p,
        printf('%d-S%02d', ano_epidemiologico, semana_epidemiologica) AS periodo,
        CAST(sum(casos_notificados) AS BIGINT) AS casos_notificados
      FROM weekly_panel WHERE ano_epidemiologico IS NOT NULL AND semana_epidemiologica IS NOT NULL GROUP BY 1, 2"""),
    ("o", """SELECT *, row_number() OVER (ORDER BY y, p) - 1 AS pos, count(*) OVER () AS n,
            lag(casos_notificados) OVER (ORDER BY y, p) AS prev FROM s"""),
    ("t", "SELECT CASE WHEN count(casos_notificados) >= 2 THEN regr_slope(casos_notificados, pos) END AS slope FROM o")], """
    SELECT periodo, casos_notificados,
      CASE WHEN n > 4 THEN avg(casos_notificados) OVER (ORDER BY y, p ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS media_movel,
      100 * (casos_notificados / NULLIF(prev, 0) - 1) AS variacao_pct,
      t.slope AS tendencia,
      CASE WHEN t.slope > 0 THEN 'alta' WHEN t.slope <= 0 THEN 'baixa' END AS direcao
    FROM o, t""")

DESCRIBE_COLUMN_SQL = _on_panel("""
    SELECT count(casos_notificados) AS contagem, avg(casos_notificados) AS media, stddev_samp(casos_notificados) AS desvio,
      CAST(min(casos_notificados) AS DOUBLE) AS minimo, quantile_cont(casos_notificados, 0.25) AS q25,
      quantile_cont(casos_notificados, 0.5) AS q50, quantile_cont(casos_notificados, 0.75) AS q75,
      CAST(max(casos_notificados) AS DOUBLE) AS maximo
    FROM weekly_panel""")

def _corr(a: str, b: str) -> str:
    n = f"count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END)"
    sxx = f"regr_sxx({a}, {b})"
    syy = f"regr_syy({a}, {b})"
    r = f"regr_sxy({a}, {b}) / NULLIF(sqrt({sxx} * {syy}), 0)"
    return f"{n} AS pares, CASE WHEN {n} < 3 THEN 0.0 ELSE {r} END AS r"


CORRELATION_PAIR_SQL = _on_panel(f"SELECT {_corr('casos_notificados', 'inmet_precip_tot')} FROM weekly_panel")
CASE_AUTOCORRELATION_SQL = _on_panel(" UNION ALL ".join(
    f"SELECT {k} AS lag, {_corr('casos_notificados', f'casos_lag{k}')} FROM weekly_panel" for k in range(1, 5)))
_CLIMA = ["casos_notificados", "inmet_temp_media", "inmet_precip_tot", "inmet_temp_media_lag1", "inmet_precip_tot_lag1"]
CORRELATION_MATRIX_SQL = _on_panel(" UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} FROM weekly_panel" for a in _CLIMA for b in _CLIMA))
LINEAR_FIT_SQL = _on_panel("""
    SELECT regr_count(casos_notificados, inmet_temp_media) AS n,
      CASE WHEN regr_count(casos_notificados, inmet_temp_media) >= 2 AND regr_sxx(casos_notificados, inmet_temp_media) <> 0
           THEN regr_slope(casos_notificados, inmet_temp_media) END AS slope,
      CASE WHEN regr_count(casos_notificados, inmet_temp_media) >= 2 AND regr_sxx(casos_notificados, inmet_temp_media) <> 0
           THEN regr_intercept(casos_notificados, inmet_temp_media) END AS intercept,
      CASE WHEN regr_count(casos_notificados, inmet_temp_media) >= 2 AND regr_sxx(casos_notificados, inmet_temp_media) <> 0
            AND regr_syy(casos_notificados, inmet_temp_media) <> 0
           THEN power(regr_sxy(casos_notificados, inmet_temp_media)
                / sqrt(regr_sxx(casos_notificados, inmet_temp_media) * regr_syy(casos_notificados, inmet_temp_media)), 2) END AS r2
    FROM weekly_panel""")

_SPEAR = ["inmet_temp_media", "inmet_precip_tot", *[f"inmet_temp_media_lag{k}" for k in range(1, 5)],
          *[f"inmet_precip_tot_lag{k}" for k in range(1, 5)]]
SPEARMAN_LAGS_SQL = _chain(["weekly_panel"], [
    ("long", " UNION ALL ".join(
        f"SELECT '{c}' AS coluna, CAST(casos_notificados AS DOUBLE) AS x, CAST({c} AS DOUBLE) AS y FROM weekly_panel "
        f"WHERE casos_notificados IS NOT NULL AND {c} IS NOT NULL" for c in _SPEAR)),
    ("ranked", """SELECT coluna,
        rank() OVER (PARTITION BY coluna ORDER BY x) + (count(*) OVER (PARTITION BY coluna, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY coluna ORDER BY y) + (count(*) OVER (PARTITION BY coluna, y) - 1) / 2.0 AS ry
      FROM long"""),
    ("cols", "SELECT * FROM (VALUES " + ", ".join(f"('{c}')" for c in _SPEAR) + ") t(coluna)"),
    ("res", """SELECT c.coluna, count(r.coluna) AS pares,
        CASE WHEN count(r.coluna) >= 2
             THEN regr_sxy(r.rx, r.ry) / NULLIF(sqrt(regr_sxx(r.rx, r.ry) * regr_syy(r.rx, r.ry)), 0) END AS rho
      FROM cols c LEFT JOIN ranked r ON r.coluna = c.coluna GROUP BY c.coluna""")],
    "SELECT CAST(row_number() OVER (ORDER BY rho DESC NULLS LAST, coluna ASC) AS INTEGER) AS posicao, coluna, pares, rho "
    "FROM res")

ORACLES.update({
    "sanitation_kpis": SANITATION_KPIS_SQL,
    "state_sanitation": STATE_SANITATION_SQL,
    "mean_by_band": MEAN_BY_BAND_SQL,
    "mean_by_quantile": MEAN_BY_QUANTILE_SQL,
    "top_state_years": TOP_STATE_YEARS_SQL,
    "outbreak_alerts": OUTBREAK_ALERTS_SQL,
    "year_summary": YEAR_SUMMARY_SQL,
    "geo_totals": GEO_TOTALS_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "period_series": PERIOD_SERIES_SQL,
    "period_trend_report": PERIOD_TREND_REPORT_SQL,
    "describe_column": DESCRIBE_COLUMN_SQL,
    "correlation_pair": CORRELATION_PAIR_SQL,
    "case_autocorrelation": CASE_AUTOCORRELATION_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "linear_fit": LINEAR_FIT_SQL,
    "spearman_lags": SPEARMAN_LAGS_SQL,
})
