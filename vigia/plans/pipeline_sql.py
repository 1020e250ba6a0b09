"""Reference SQL (DuckDB dialect) for the lakehouse stages.

An independent statement of what the Spark plans in ``pipeline`` compute,
written against the landed tables registered as views under their own
names. Tests run both and compare. Each constant is a list of common table
expressions; ``statement`` joins the ones a query needs in front of its
final SELECT.
"""

from __future__ import annotations

from vigia.functions.paths import STATION_FILE
from vigia.functions.places import REGIONS, STATE_CODES

_UF_VALUES = ", ".join(f"('{k}', '{v}')" for k, v in STATE_CODES.items())
_REGION_VALUES = ", ".join(f"('{uf}', '{name}')" for name, ufs in REGIONS.items() for uf in ufs)

# Epidemiological week key of a DATE expression (DuckDB: Sunday = 0).
EPI_KEY = (
    "(year({d} + CAST(3 - dayofweek({d}) AS INTEGER)) * 100 "
    "+ (dayofyear({d} + CAST(3 - dayofweek({d}) AS INTEGER)) - 1) // 7 + 1)"
)
LEGACY_KEY = "(year({d}) * 100 + weekofyear({d}))"


def _int_text(x: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(trim({x}) AS DOUBLE)) AS INTEGER)"


def _dec(x: str) -> str:
    v = f"TRY_CAST(replace(trim({x}), ',', '.') AS DOUBLE)"
    return f"CASE WHEN {v} <> -9999 THEN {v} END"


def _station(x: str, i: int) -> str:
    return f"CASE WHEN regexp_matches({x}, '{STATION_FILE}') THEN regexp_extract({x}, '{STATION_FILE}', {i}) END"


def _fold(x: str) -> str:
    return f"trim(lower(regexp_replace(strip_accents({x}), '[^\\x00-\\x7F]', '', 'g')))"


CTES = {
    "uf_codes": f"uf_codes(code, uf) AS (VALUES {_UF_VALUES})",
    "uf_regions": f"uf_regions(uf, regiao) AS (VALUES {_REGION_VALUES})",
    "latest": "latest AS (SELECT file_path, max(file_modified) AS file_modified FROM case_reports GROUP BY file_path)",
    "current_lines": """current_lines AS (
        SELECT DISTINCT ON (c.file_path, c.file_modified, c.line_no) c.*
        FROM case_reports c JOIN latest l ON c.file_path = l.file_path AND c.file_modified = l.file_modified)""",
    "places": """places AS (
        SELECT CAST(code AS BIGINT) AS geocode,
               min(CASE WHEN name IS NULL OR name = '' THEN 'Município ' || code ELSE name END) AS nome_municipio
        FROM (SELECT regexp_replace(trim(codigo_municipio_completo), '\\.0$', '') AS code,
                     trim(nome_municipio) AS name FROM municipality_directory)
        WHERE regexp_full_match(code, '[0-9]{7}')
        GROUP BY 1)""",
    "state_names": """state_names AS (
        SELECT uf AS uf_code, min(nome_uf) AS nome_uf FROM municipality_directory
        WHERE nome_uf IS NOT NULL GROUP BY 1)""",
    "dengue_lines": """dengue_lines AS (
        SELECT *,
          COALESCE(NULLIF(CAST(Localidade_id AS BIGINT), 0),
                   TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([0-9]+)\\.', 1), '') AS BIGINT)) AS geocode,
          TRY_CAST(NULLIF(regexp_extract(file_path, '(^|/)year=([^/]*)/', 2), '') AS INTEGER) AS folder_year
        FROM current_lines
        WHERE regexp_extract(file_path, '(^|/)disease=([^/]*)/', 2) = 'dengue')""",
    "silver_cases": f"""silver_cases AS (
        SELECT d.geocode, u.uf, p.nome_municipio, d.data_iniSE AS data_inicio_semana,
          CAST(d.SE % 100 AS INTEGER) AS semana_epidemiologica,
          {_int_text('d.casos')} AS casos_notificados,
          d.casos_est AS casos_estimados, d.casos_est_min AS casos_estimados_min, d.casos_est_max AS casos_estimados_max,
          {_int_text('d.casconf')} AS casos_confirmados,
          {_int_text('d.notif_accum_year')} AS notificacoes_acumuladas,
          d.p_inc100k AS incidencia_100k, d.nivel AS nivel_alerta, d.receptivo AS condicoes_receptivas,
          d.transmissao AS evidencia_transmissao, d.pop AS populacao, d.tempmed AS temperatura_media,
          d.umidmed AS umidade_media, {_int_text('d.casprov')} AS casos_provaveis,
          d.casprov_est AS casos_provaveis_estimados, d.casprov_est_min AS casos_provaveis_estimados_min,
          d.casprov_est_max AS casos_provaveis_estimados_max, d.folder_year AS ano_epidemiologico,
          'InfoDengue' AS fonte_dados
        FROM dengue_lines d
        LEFT JOIN places p ON p.geocode = d.geocode
        LEFT JOIN uf_codes u ON u.code = substr(CAST(d.geocode AS VARCHAR), 1, 2)
        WHERE d.geocode IS NOT NULL AND d.SE % 100 BETWEEN 1 AND 53 AND d.folder_year BETWEEN 2020 AND 2025)""",
    "wx_dated": f"""wx_dated AS (
        SELECT * FROM (
          SELECT w.*, regexp_extract(file_path, '([^/]*)$', 1) AS filename,
            CASE WHEN regexp_full_match(data, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE)
                 WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_STRPTIME(data, '%Y-%m-%d') AS DATE) END AS data_medicao,
            CASE WHEN regexp_full_match(hora_utc, '[0-9]{{4}} UTC') THEN CAST(substr(hora_utc, 1, 4) AS INTEGER)
                 WHEN regexp_full_match(hora_utc, '[0-9]{{2}}:[0-9]{{2}}') THEN CAST(substr(hora_utc, 1, 2) || substr(hora_utc, 4, 2) AS INTEGER) END AS hora
          FROM weather_readings w)
        WHERE data_medicao IS NOT NULL AND hora IS NOT NULL)""",
    "wx_best": f"""wx_best AS (
        SELECT *, {_station('filename', 2)} AS uf_, {_station('filename', 3)} AS estacao_id,
          CAST(NULLIF(regexp_extract(file_path, '(^|/)([0-9]{{4}})/[^/]*$', 2), '') AS INTEGER) AS ano
        FROM wx_dated
        QUALIFY row_number() OVER (
          PARTITION BY {_station('filename', 3)}, data_medicao, hora
          ORDER BY TRY_CAST(TRY_STRPTIME({_station('filename', 5)}, '%d-%m-%Y') AS DATE) DESC NULLS LAST,
                   filename DESC, line_no DESC) = 1)""",
    "silver_weather": f"""silver_weather AS (
        SELECT uf_ AS uf, estacao_id, filename, data_medicao, hora AS hora_utc,
          {_dec('precipitacao_total_horario_mm')} AS precipitacao_mm,
          {_dec('temperatura_do_ar_bulbo_seco_horaria_c')} AS temperatura_c,
          {_dec('umidade_relativa_do_ar_horaria_pct')} AS umidade_relativa_percent,
          ano,
          {_dec('temperatura_minima_na_hora_ant_aut_c')} AS temp_min_hora,
          {_dec('temperatura_maxima_na_hora_ant_aut_c')} AS temp_max_hora
        FROM wx_best)""",
    "stations": f"""stations AS (
        SELECT DISTINCT {_station('fn', 3)} AS estacao_id, {_station('fn', 2)} AS uf, {_station('fn', 4)} AS estacao_nome
        FROM (SELECT DISTINCT regexp_extract(file_path, '([^/]*)$', 1) AS fn FROM weather_readings)
        WHERE {_station('fn', 3)} IS NOT NULL)""",
    "station_matches": f"""station_matches AS (
        SELECT s.estacao_id, p.geocode
        FROM stations s JOIN places p ON {_fold('s.estacao_nome')} = {_fold('p.nome_municipio')}
        JOIN uf_codes u ON u.code = substr(CAST(p.geocode AS VARCHAR), 1, 2) AND u.uf = s.uf)""",
    "station_map": "station_map AS (SELECT estacao_id, min(geocode) AS geocode FROM station_matches GROUP BY 1)",
}


def _climate_cte(name: str, key: str, extremes: bool = False) -> str:
    tmin = "temp_min_hora" if extremes else "temperatura_c"
    tmax = "temp_max_hora" if extremes else "temperatura_c"
    lags = ",\n".join(
        f"lag({c}, {k}) OVER (PARTITION BY geocode ORDER BY wk) AS {c}_lag{k}"
        for c in ("inmet_temp_media", "inmet_precip_tot") for k in range(1, 5)
    )
    return f"""{name} AS (
        SELECT *, {lags} FROM (
          SELECT m.geocode, {key.format(d='r.data_medicao')} AS wk,
            CAST(sum(CAST(r.temperatura_c AS DECIMAL(30,10))) / count(r.temperatura_c) AS DOUBLE) AS inmet_temp_media,
            min(r.{tmin}) AS inmet_temp_min, max(r.{tmax}) AS inmet_temp_max,
            CAST(sum(CAST(r.precipitacao_mm AS DECIMAL(30,10))) AS DOUBLE) AS inmet_precip_tot
          FROM silver_weather r JOIN station_map m ON m.estacao_id = r.estacao_id
          GROUP BY 1, 2))"""


CTES["weekly_climate"] = _climate_cte("weekly_climate", EPI_KEY)
CTES["weekly_climate_legacy"] = _climate_cte("weekly_climate_legacy", LEGACY_KEY)
CTES["weekly_climate_extremes"] = _climate_cte("weekly_climate_extremes", EPI_KEY, extremes=True)

_CASE_ORDER_COLUMNS = [
    "ano_epidemiologico", "semana_epidemiologica", "uf", "nome_municipio", "data_inicio_semana",
    "casos_notificados", "casos_estimados", "casos_estimados_min", "casos_estimados_max",
    "casos_confirmados", "notificacoes_acumuladas", "incidencia_100k", "nivel_alerta",
    "condicoes_receptivas", "evidencia_transmissao", "populacao", "temperatura_media",
    "umidade_media", "casos_provaveis", "casos_provaveis_estimados",
    "casos_provaveis_estimados_min", "casos_provaveis_estimados_max", "fonte_dados",
]
_CASE_ORDER = ", ".join(f"c.{c} ASC NULLS FIRST" for c in _CASE_ORDER_COLUMNS)


def _panel_cte(name: str, climate: str) -> str:
    w = f"(PARTITION BY c.geocode ORDER BY {_CASE_ORDER})"
    return f"""{name} AS (
        SELECT c.geocode, c.nome_municipio, c.uf, c.data_inicio_semana, c.semana_epidemiologica,
          c.ano_epidemiologico, c.casos_notificados, c.casos_estimados, c.casos_confirmados,
          c.incidencia_100k, c.nivel_alerta, c.populacao, c.temperatura_media AS id_temp_media,
          c.umidade_media AS id_umidade_media,
          k.inmet_temp_media, k.inmet_temp_min, k.inmet_temp_max, k.inmet_precip_tot,
          k.inmet_temp_media_lag1, k.inmet_temp_media_lag2, k.inmet_temp_media_lag3, k.inmet_temp_media_lag4,
          k.inmet_precip_tot_lag1, k.inmet_precip_tot_lag2, k.inmet_precip_tot_lag3, k.inmet_precip_tot_lag4,
          lag(c.casos_notificados, 1) OVER {w} AS casos_lag1,
          lag(c.casos_notificados, 2) OVER {w} AS casos_lag2,
          lag(c.casos_notificados, 3) OVER {w} AS casos_lag3,
          lag(c.casos_notificados, 4) OVER {w} AS casos_lag4,
          avg(c.casos_notificados) OVER (PARTITION BY c.geocode ORDER BY {_CASE_ORDER}
                                         ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS casos_media_4sem
        FROM silver_cases c
        LEFT JOIN {climate} k ON k.geocode = c.geocode AND k.wk = c.ano_epidemiologico * 100 + c.semana_epidemiologica)"""


CTES["weekly_panel"] = _panel_cte("weekly_panel", "weekly_climate")
CTES["weekly_panel_legacy"] = _panel_cte("weekly_panel_legacy", "weekly_climate_legacy")

# Dependencies between the named expressions, in definition order.
DEPENDS = {
    "current_lines": ["latest"],
    "dengue_lines": ["current_lines"],
    "silver_cases": ["dengue_lines", "places", "uf_codes"],
    "wx_best": ["wx_dated"],
    "silver_weather": ["wx_best"],
    "station_matches": ["stations", "places", "uf_codes"],
    "station_map": ["station_matches"],
    "weekly_climate": ["silver_weather", "station_map"],
    "weekly_climate_legacy": ["silver_weather", "station_map"],
    "weekly_climate_extremes": ["silver_weather", "station_map"],
    "weekly_panel": ["silver_cases", "weekly_climate"],
    "weekly_panel_legacy": ["silver_cases", "weekly_climate_legacy"],
}


def _closure(names: list[str], extra: dict[str, str], depends: dict[str, list[str]]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for d in depends.get(n, []):
            visit(d)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def statement(uses: list[str], select: str, extra: dict[str, str] | None = None,
              extra_depends: dict[str, list[str]] | None = None) -> str:
    """A full statement: the needed CTEs (with their dependencies) then ``select``."""
    extra = extra or {}
    depends = {**DEPENDS, **(extra_depends or {})}
    order = _closure(uses, extra, depends)
    bodies = {**CTES, **extra}
    return "WITH " + ",\n".join(bodies[n] for n in order) + "\n" + select


MERGE_CASE_REFRESH_SQL = statement(["current_lines"], "SELECT * FROM current_lines")
CLEAN_DIRECTORY_SQL = statement(["places"], "SELECT * FROM places")
STATION_MAP_SQL = statement(["station_map"], "SELECT * FROM station_map")
SILVER_WEATHER_SQL = statement(
    ["silver_weather"],
    "SELECT uf, estacao_id, filename, data_medicao, hora_utc, precipitacao_mm, temperatura_c, "
    "umidade_relativa_percent, ano FROM silver_weather",
)
SILVER_CASES_SQL = statement(["silver_cases"], "SELECT * FROM silver_cases")
WEEKLY_PANEL_SQL = statement(["weekly_panel"], "SELECT * FROM weekly_panel")
WEEKLY_PANEL_LEGACY_SQL = statement(["weekly_panel_legacy"], "SELECT * FROM weekly_panel_legacy")

_SAN_COLS = [
    ("populacao_atendida_agua", "agua_pop_atendida_total"),
    ("populacao_urbana_atendida_agua", "agua_pop_atendida_urbana"),
    ("populacao_atentida_esgoto", "esgoto_pop_atendida_total"),
    ("populacao_urbana_atendida_esgoto", "esgoto_pop_atendida_urbana"),
    ("indice_atendimento_total_agua", "agua_cobertura_total_pct"),
    ("indice_atendimento_urbano_agua", "agua_cobertura_urbana_pct"),
    ("indice_coleta_esgoto", "esgoto_cobertura_total_pct"),
    ("indice_tratamento_esgoto", "esgoto_tratamento_pct"),
    ("indice_perda_distribuicao_agua", "agua_perda_distribuicao_pct"),
    ("volume_agua_produzido", "agua_volume_produzido_1000m3"),
    ("volume_esgoto_coletado", "esgoto_volume_coletado_1000m3"),
    ("populacao_urbana", "populacao_urbana"),
    ("investimento_total_municipio", "investimento_total_municipio"),
    ("investimento_total_prestador", "investimento_total_prestador"),
]
SAN_OUT = ["sigla_uf"] + [b for _, b in _SAN_COLS]

CTES["silver_sanitation"] = f"""silver_sanitation AS (
    SELECT COALESCE(TRY_CAST(trunc(TRY_CAST(trim(Ano) AS DOUBLE)) AS INTEGER), 0) AS ano,
      CAST(ID_Municipio AS VARCHAR) AS id_municipio, CAST(Sigla_UF AS VARCHAR) AS sigla_uf,
      {", ".join(f"{a} AS {b}" for a, b in _SAN_COLS)}
    FROM sanitation_survey)"""
CTES["silver_census"] = """silver_census AS (
    SELECT CAST(CD_SETOR AS VARCHAR) AS id_setor_censitario, CAST(CD_SIT AS VARCHAR) AS codigo_situacao_setor,
      CAST(CD_TIPO AS VARCHAR) AS codigo_tipo_setor, NM_MUN AS nm_mun, v0001 AS populacao_total,
      v0002 AS domicilios_total, v0003 AS domicilios_particulares, v0004 AS domicilios_coletivos,
      v0005 AS media_moradores_domicilio, v0006 AS percentual_domicilios_imputados,
      v0007 AS domicilios_particulares_ocupados, AREA_DOMICILIADA_KM2 AS area_domiciliada_km2,
      AREA_KM2 AS area_total_km2, DENSIDADE_DEMOGRAFICA_DOMICILIADA_HAB_KM2 AS densidade_domiciliada,
      DENSIDADE_DEMOGRAFICA_SETOR_HAB_KM2 AS densidade_geral
    FROM census_sectors)"""
CTES["san_place"] = f"""san_place AS (
    SELECT DISTINCT ano, regexp_replace(id_municipio, '\\.0$', '') AS id_municipio, {", ".join(SAN_OUT)}
    FROM silver_sanitation)"""
CTES["census_rollup"] = """census_rollup AS (
    SELECT substr(id_setor_censitario, 1, 7) AS id_municipio, sum(populacao_total) AS populacao_total,
      sum(domicilios_total) AS domicilios_total, sum(domicilios_particulares_ocupados) AS domicilios_particulares_ocupados,
      avg(densidade_domiciliada) AS densidade_domiciliada, avg(densidade_geral) AS densidade_geral
    FROM silver_census GROUP BY 1)"""
CTES["census_density"] = """census_density AS (
    SELECT *, populacao_total / NULLIF(area_total_km2, 0) AS densidade_demografica_geral,
      populacao_total / NULLIF(area_domiciliada_km2, 0) AS densidade_demografica_domiciliada
    FROM (SELECT substr(id_setor_censitario, 1, 7) AS id_municipio, sum(populacao_total) AS populacao_total,
      sum(domicilios_total) AS domicilios_total, sum(domicilios_particulares) AS domicilios_particulares,
      sum(area_total_km2) AS area_total_km2, sum(area_domiciliada_km2) AS area_domiciliada_km2
      FROM silver_census GROUP BY 1))"""
CTES["annual_panel"] = f"""annual_panel AS (
    SELECT c.id_municipio, c.ano, c.total_casos_dengue, {", ".join("s." + x for x in SAN_OUT)},
      k.populacao_total, k.domicilios_total, k.domicilios_particulares_ocupados, k.densidade_domiciliada, k.densidade_geral
    FROM (SELECT CAST(geocode AS VARCHAR) AS id_municipio, ano_epidemiologico AS ano,
            CAST(sum(casos_notificados) AS BIGINT) AS total_casos_dengue
          FROM silver_cases GROUP BY 1, 2) c
    LEFT JOIN san_place s ON s.id_municipio = c.id_municipio AND s.ano = c.ano
    LEFT JOIN census_rollup k ON k.id_municipio = c.id_municipio)"""
CTES["annual_panel_full"] = f"""annual_panel_full AS (
    SELECT COALESCE(c.id_municipio, s.id_municipio) AS id_municipio, COALESCE(c.ano, s.ano) AS ano,
      CAST(c.total_casos_dengue AS DOUBLE) AS total_casos_dengue, {", ".join("s." + x for x in SAN_OUT)},
      k.populacao_total, k.domicilios_total, k.domicilios_particulares, k.area_total_km2, k.area_domiciliada_km2,
      k.densidade_demografica_geral, k.densidade_demografica_domiciliada,
      c.total_casos_dengue / NULLIF(k.populacao_total, 0) * 100000 AS incidencia_dengue_100k
    FROM (SELECT CAST(geocode AS VARCHAR) AS id_municipio, ano_epidemiologico AS ano,
            sum(casos_estimados) AS total_casos_dengue FROM silver_cases GROUP BY 1, 2) c
    FULL OUTER JOIN san_place s ON s.id_municipio = c.id_municipio AND s.ano = c.ano
    LEFT JOIN census_density k ON k.id_municipio = COALESCE(c.id_municipio, s.id_municipio))"""
CTES["hybrid_panel"] = """hybrid_panel AS (
    SELECT w.*, a.agua_cobertura_total_pct, a.esgoto_cobertura_total_pct, a.agua_perda_distribuicao_pct,
      a.densidade_domiciliada
    FROM weekly_panel w LEFT JOIN annual_panel a
      ON CAST(w.geocode AS VARCHAR) = a.id_municipio AND w.ano_epidemiologico = a.ano)"""
CTES["sanitation_view"] = """sanitation_view AS (
    SELECT *, COALESCE(CAST(total_casos_dengue AS DOUBLE) / NULLIF(populacao_total, 0) * 100000, 0.0) AS incidencia
    FROM annual_panel)"""
DEPENDS.update({
    "san_place": ["silver_sanitation"],
    "census_rollup": ["silver_census"],
    "census_density": ["silver_census"],
    "annual_panel": ["silver_cases", "san_place", "census_rollup"],
    "annual_panel_full": ["silver_cases", "san_place", "census_density"],
    "hybrid_panel": ["weekly_panel", "annual_panel"],
    "sanitation_view": ["annual_panel"],
})

SILVER_SANITATION_SQL = statement(["silver_sanitation"], "SELECT * FROM silver_sanitation")
SILVER_CENSUS_SQL = statement(["silver_census"], "SELECT * FROM silver_census")
ANNUAL_PANEL_SQL = statement(["annual_panel"], "SELECT * FROM annual_panel")
ANNUAL_PANEL_FULL_SQL = statement(["annual_panel_full"], "SELECT * FROM annual_panel_full")
HYBRID_PANEL_SQL = statement(["hybrid_panel"], "SELECT * FROM hybrid_panel")
FORWARD_FILL_SANITATION_SQL = statement(["annual_panel"], """
    SELECT id_municipio, ano,
      COALESCE(last_value(agua_cobertura_total_pct IGNORE NULLS) OVER w, 0.0) AS agua_cobertura_total_pct,
      COALESCE(last_value(esgoto_cobertura_total_pct IGNORE NULLS) OVER w, 0.0) AS esgoto_cobertura_total_pct,
      COALESCE(last_value(agua_perda_distribuicao_pct IGNORE NULLS) OVER w, 0.0) AS agua_perda_distribuicao_pct,
      COALESCE(last_value(densidade_domiciliada IGNORE NULLS) OVER w, 0.0) AS densidade_domiciliada
    FROM annual_panel
    WINDOW w AS (PARTITION BY id_municipio ORDER BY ano ASC NULLS FIRST, agua_cobertura_total_pct ASC NULLS FIRST,
                 esgoto_cobertura_total_pct ASC NULLS FIRST, agua_perda_distribuicao_pct ASC NULLS FIRST,
                 densidade_domiciliada ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")
SANITATION_BANDS_SQL = statement(["silver_sanitation"], """
    SELECT * FROM (
      SELECT TRY_CAST(regexp_replace(id_municipio, '\\.0$', '') AS BIGINT) AS geocode, ano AS ano_referencia,
        agua_cobertura_total_pct AS cobertura_agua_pct, agua_perda_distribuicao_pct AS perdas_distribuicao_pct,
        esgoto_cobertura_total_pct AS cobertura_esgoto_pct, esgoto_tratamento_pct AS tratamento_esgoto_pct,
        CASE WHEN esgoto_cobertura_total_pct IS NULL THEN NULL WHEN esgoto_cobertura_total_pct >= 80 THEN 'Alta (>=80%)'
             WHEN esgoto_cobertura_total_pct >= 50 THEN 'Média (50-79%)' WHEN esgoto_cobertura_total_pct >= 20 THEN 'Baixa (20-49%)'
             ELSE 'Muito Baixa (<20%)' END AS categoria_cobertura_esgoto
      FROM silver_sanitation) WHERE geocode IS NOT NULL""")
FILTER_SANITATION_SQL = statement(["annual_panel"], """
    SELECT * FROM annual_panel
    WHERE esgoto_cobertura_total_pct BETWEEN 0 AND 100
      AND (agua_perda_distribuicao_pct BETWEEN 0 AND 100 OR agua_perda_distribuicao_pct IS NULL)""")

# The load time is not reproducible; the SQL carries a NULL in its place and
# comparisons leave that column out.
PLACE_SNAPSHOT_SQL = statement(["weekly_panel", "silver_sanitation", "state_names"], """
    SELECT p.geocode, sn.nome_uf, p.uf, p.nome_municipio, p.data_inicio_semana AS ultima_semana_data,
      p.semana_epidemiologica AS ultima_semana, p.ano_epidemiologico AS ano,
      p.casos_notificados AS casos_ultima_semana, p.nivel_alerta AS nivel_alerta_atual, p.populacao,
      p.incidencia_100k AS incidencia_ultima_semana, y.casos_ytd, y.incidencia_media_ytd, y.nivel_alerta_max_ytd,
      s.cobertura_agua_pct, s.cobertura_esgoto_pct, s.perdas_distribuicao_pct,
      CASE WHEN s.cobertura_esgoto_pct IS NULL THEN NULL
           WHEN s.cobertura_esgoto_pct >= 80 THEN 'Alta (>=80%)'
           WHEN s.cobertura_esgoto_pct >= 50 THEN 'Média (50-79%)'
           WHEN s.cobertura_esgoto_pct >= 20 THEN 'Baixa (20-49%)'
           ELSE 'Muito Baixa (<20%)' END AS categoria_cobertura_esgoto,
      CAST(NULL AS TIMESTAMP) AS _loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY geocode
            ORDER BY ano_epidemiologico DESC, semana_epidemiologica DESC) AS rn FROM weekly_panel) p
    LEFT JOIN (SELECT geocode, ano_epidemiologico, CAST(sum(casos_notificados) AS BIGINT) AS casos_ytd,
                 avg(incidencia_100k) AS incidencia_media_ytd, max(nivel_alerta) AS nivel_alerta_max_ytd
               FROM weekly_panel GROUP BY 1, 2) y
      ON y.geocode = p.geocode AND y.ano_epidemiologico = p.ano_epidemiologico
    LEFT JOIN (SELECT g AS geocode, agua_cobertura_total_pct AS cobertura_agua_pct,
                 esgoto_cobertura_total_pct AS cobertura_esgoto_pct,
                 agua_perda_distribuicao_pct AS perdas_distribuicao_pct
               FROM (SELECT *, TRY_CAST(regexp_replace(id_municipio, '\\.0$', '') AS BIGINT) AS g,
                       row_number() OVER (PARTITION BY TRY_CAST(regexp_replace(id_municipio, '\\.0$', '') AS BIGINT)
                         ORDER BY ano DESC NULLS LAST, agua_cobertura_total_pct DESC NULLS LAST,
                                  esgoto_cobertura_total_pct DESC NULLS LAST,
                                  agua_perda_distribuicao_pct DESC NULLS LAST) AS rs
                     FROM silver_sanitation) t
               WHERE g IS NOT NULL AND rs = 1) s ON s.geocode = p.geocode
    LEFT JOIN state_names sn ON sn.uf_code = substr(CAST(p.geocode AS VARCHAR), 1, 2)
    WHERE p.rn = 1""")

_WAREHOUSE_ORDER = ", ".join(f"c.{c} ASC NULLS FIRST" for c in [
    "ano_epidemiologico", "semana_epidemiologica", "nome_uf", "uf", "nome_municipio", "data_inicio_semana",
    "casos_notificados", "casos_estimados", "nivel_alerta", "populacao", "incidencia_100k",
    "temperatura_media", "temperatura_min", "temperatura_max", "umidade_media"])
_WAREHOUSE_CASES = f"""warehouse_cases AS (
    SELECT geocode, nome_uf, uf, nome_municipio, data_inicio_semana, semana_epidemiologica, ano_epidemiologico,
      casos_notificados, casos_estimados, nivel_alerta, populacao,
      CASE WHEN pop IS NULL OR pop = 0 THEN NULL ELSE casos_notificados * 100000.0 / pop END AS incidencia_100k,
      temperatura_media, temperatura_min, temperatura_max, umidade_media
    FROM (
      SELECT d.geocode, sn.nome_uf, u.uf, p.nome_municipio, d.data_iniSE AS data_inicio_semana,
        CAST(d.SE % 100 AS INTEGER) AS semana_epidemiologica, CAST(floor(d.SE / 100) AS INTEGER) AS ano_epidemiologico,
        {_int_text('d.casos')} AS casos_notificados, d.casos_est AS casos_estimados, d.nivel AS nivel_alerta,
        TRY_CAST(round(d.pop) AS BIGINT) AS populacao, d.pop, d.tempmed AS temperatura_media,
        d.tempmin AS temperatura_min, d.tempmax AS temperatura_max, d.umidmed AS umidade_media
      FROM dengue_lines d
      LEFT JOIN places p ON p.geocode = d.geocode
      LEFT JOIN uf_codes u ON u.code = substr(CAST(d.geocode AS VARCHAR), 1, 2)
      LEFT JOIN state_names sn ON sn.uf_code = substr(CAST(d.geocode AS VARCHAR), 1, 2)
      WHERE d.geocode IS NOT NULL AND d.SE IS NOT NULL))"""

# The load time is not reproducible; NULL stands in for it.
WAREHOUSE_OBT_SQL = statement(["warehouse_cases", "weekly_climate_extremes"], f"""
    SELECT c.geocode, c.nome_uf, c.uf, c.nome_municipio, c.data_inicio_semana, c.semana_epidemiologica,
      c.ano_epidemiologico, c.casos_notificados, c.casos_estimados, c.nivel_alerta, c.populacao, c.incidencia_100k,
      c.temperatura_media, c.temperatura_min, c.temperatura_max, c.umidade_media,
      k.inmet_temp_media, k.inmet_temp_min, k.inmet_temp_max, k.inmet_precip_tot,
      k.inmet_temp_media_lag1, k.inmet_temp_media_lag2, k.inmet_temp_media_lag3, k.inmet_temp_media_lag4,
      k.inmet_precip_tot_lag1, k.inmet_precip_tot_lag2, k.inmet_precip_tot_lag3, k.inmet_precip_tot_lag4,
      {", ".join(f"lag(c.casos_notificados, {i}) OVER (PARTITION BY c.geocode ORDER BY {_WAREHOUSE_ORDER}) AS casos_lag{i}"
                 for i in range(1, 5))},
      avg(c.casos_notificados) OVER (PARTITION BY c.geocode ORDER BY {_WAREHOUSE_ORDER}
                                     ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS casos_media_4sem,
      CAST(NULL AS TIMESTAMP) AS _loaded_at
    FROM warehouse_cases c
    LEFT JOIN weekly_climate_extremes k
      ON k.geocode = c.geocode AND k.wk = c.ano_epidemiologico * 100 + c.semana_epidemiologica""",
    extra={"warehouse_cases": _WAREHOUSE_CASES},
    extra_depends={"warehouse_cases": ["dengue_lines", "places", "uf_codes", "state_names"]})
