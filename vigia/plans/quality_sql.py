"""Reference SQL (DuckDB dialect) for quality checks, profiles, station
tables and ingest plans; independent statements of what the plans in
``gold`` and ``ingest`` return."""

from __future__ import annotations

from vigia.functions.paths import STATION_FILE
from vigia.plans.pipeline_sql import _dec, _station, statement

_FAILS = "CAST(count(*) FILTER (WHERE COALESCE({c}, false)) AS BIGINT)"


def _rule(name: str, cond: str, table: str) -> str:
    return f"SELECT '{name}' AS rule, {_FAILS.format(c=cond)} AS failures FROM {table}"


def _report(parts: list[str]) -> str:
    return "SELECT rule, failures, failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


CHECK_CASES_SQL = statement(["silver_cases"], _report([
    "SELECT 'Total rows > 0' AS rule, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures FROM silver_cases",
    _rule("No NULL Geocodes", "geocode IS NULL", "silver_cases"),
    _rule("No NULL Data Inicio Semana", "data_inicio_semana IS NULL", "silver_cases"),
    _rule("No NULL UF", "uf IS NULL", "silver_cases"),
    _rule("Valid UF Length", "length(uf) <> 2", "silver_cases"),
    _rule("Non-negative Notified Cases", "casos_notificados < 0", "silver_cases"),
    _rule("Valid Week Range", "semana_epidemiologica < 1 OR semana_epidemiologica > 53", "silver_cases"),
    _rule("Valid Year Range", "ano_epidemiologico < 2020 OR ano_epidemiologico > 2025", "silver_cases"),
    _rule("Year matches date (tolerant)", "year(data_inicio_semana) <> ano_epidemiologico "
          "AND year(data_inicio_semana) <> ano_epidemiologico - 1", "silver_cases"),
    "SELECT 'No duplicates (geocode,date)', CAST(count(*) AS BIGINT) FROM (SELECT geocode, data_inicio_semana "
    "FROM silver_cases WHERE data_inicio_semana IS NOT NULL GROUP BY ALL HAVING count(*) > 1)",
    _rule("Year Partition Logic", "ano_epidemiologico IS NULL OR ano_epidemiologico < 2000 OR ano_epidemiologico > 2100",
          "silver_cases"),
]))

CHECK_WEATHER_SQL = statement(["silver_weather"], _report([
    "SELECT 'Total rows > 0' AS rule, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures FROM silver_weather",
    _rule("No NULL UF", "uf IS NULL OR uf = ''", "silver_weather"),
    _rule("No NULL Date", "data_medicao IS NULL", "silver_weather"),
    _rule("Valid Temp Range (-10 to 50)", "temperatura_c < -10 OR temperatura_c > 50", "silver_weather"),
    _rule("Valid Year", "ano IS NULL OR ano < 2000 OR ano > 2100", "silver_weather"),
]))

JOIN_COVERAGE_SQL = statement(["hybrid_panel"], """
    SELECT 'weekly_panel' AS painel, 'inmet_temp_media' AS coluna, count(*) AS total, count(inmet_temp_media) AS com_valor,
      COALESCE(100.0 * count(inmet_temp_media) / NULLIF(count(*), 0), 0.0) AS pct FROM weekly_panel
    UNION ALL
    SELECT 'hybrid_panel', 'agua_cobertura_total_pct', count(*), count(agua_cobertura_total_pct),
      COALESCE(100.0 * count(agua_cobertura_total_pct) / NULLIF(count(*), 0), 0.0) FROM hybrid_panel""")

SOURCE_PROFILE_SQL = statement(["silver_cases", "silver_weather", "station_map"], """
    SELECT * FROM
      (SELECT count(*) AS casos_linhas, count(DISTINCT geocode) AS casos_geocodes, min(data_inicio_semana) AS casos_data_min,
              max(data_inicio_semana) AS casos_data_max, avg(casos_notificados) AS casos_media FROM silver_cases),
      (SELECT count(*) AS clima_linhas, count(DISTINCT estacao_id) AS clima_estacoes, min(data_medicao) AS clima_data_min,
              max(data_medicao) AS clima_data_max, avg(temperatura_c) AS clima_temp_media FROM silver_weather),
      (SELECT count(*) AS mapa_linhas, count(DISTINCT geocode) AS mapa_geocodes FROM station_map)""")

KEY_OVERLAP_SQL = statement(["silver_cases", "silver_weather", "station_map"], """
    SELECT
      (SELECT count(DISTINCT geocode) FROM silver_cases WHERE geocode IS NOT NULL) AS n_esquerda,
      (SELECT count(DISTINCT m.geocode) FROM silver_weather w JOIN station_map m ON m.estacao_id = w.estacao_id) AS n_direita,
      (SELECT count(*) FROM (SELECT DISTINCT geocode FROM silver_cases WHERE geocode IS NOT NULL
         INTERSECT SELECT DISTINCT m.geocode FROM silver_weather w JOIN station_map m ON m.estacao_id = w.estacao_id)) AS n_comum,
      (SELECT list(geocode ORDER BY n DESC, geocode ASC) FROM (
         SELECT c.geocode, count(*) AS n FROM silver_cases c
         WHERE c.geocode IN (SELECT m.geocode FROM silver_weather w JOIN station_map m ON m.estacao_id = w.estacao_id)
         GROUP BY 1 ORDER BY n DESC, c.geocode ASC LIMIT 20)) AS top_comuns""")

UNMAPPED_STATIONS_SQL = statement(["station_matches", "stations"], """
    SELECT DISTINCT estacao_id, estacao_nome, uf FROM stations
    WHERE estacao_id NOT IN (SELECT estacao_id FROM station_matches)""")

_WIDE = ["precipitacao_total_horario_mm", "pressao_atmosferica_estacao_mb", "pressao_max_hora_ant_mb",
         "pressao_min_hora_ant_mb", "radiacao_global_kj_m2", "temperatura_do_ar_bulbo_seco_horaria_c",
         "temperatura_ponto_orvalho_c", "temperatura_maxima_na_hora_ant_aut_c", "temperatura_minima_na_hora_ant_aut_c",
         "umidade_rel_max_hora_ant_pct", "umidade_rel_min_hora_ant_pct", "umidade_relativa_do_ar_horaria_pct",
         "vento_direcao_horaria_graus", "vento_rajada_maxima_m_s", "vento_velocidade_horaria_m_s"]
STATION_READINGS_WIDE_SQL = statement(["wx_dated"], f"""
    SELECT {_station('filename', 3)} AS estacao_id, filename, data_medicao, hora AS hora_utc,
      CAST(NULLIF(regexp_extract(file_path, '(^|/)([0-9]{{4}})/[^/]*$', 2), '') AS INTEGER) AS ano,
      {", ".join(f"{_dec(c)} AS {c}" for c in _WIDE)}
    FROM wx_dated""")

AUDIT_FILENAMES_SQL = """
    SELECT DISTINCT regexp_extract(file_path, '([^/]*)$', 1) AS filename FROM weather_readings
    WHERE NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), 'INMET_[A-Z]{2}_([A-Z]{2})_')"""

INGEST_METRICS_SQL = """
    SELECT count(*) FILTER (WHERE outcome = 'success') AS successes, count(*) FILTER (WHERE outcome = 'skipped') AS skips,
      count(*) FILTER (WHERE outcome = 'error') AS errors,
      count(*) FILTER (WHERE outcome IS DISTINCT FROM 'skipped') AS requests,
      CAST(COALESCE(sum(bytes), 0) AS BIGINT) AS total_bytes, avg(latency_ms) AS latency_mean_ms,
      min(latency_ms) AS latency_min_ms, max(latency_ms) AS latency_max_ms
    FROM case_fetch_log"""

PLAN_CASE_FETCHES_SQL = statement(["places"], """
    SELECT p.geocode, CAST(y.year AS INTEGER) AS year, 'dengue' AS disease, 'csv' AS format, 1 AS ew_start, 53 AS ew_end,
      CAST(y.year AS INTEGER) AS ey_start, CAST(y.year AS INTEGER) AS ey_end
    FROM places p, range(2020, 2026) y(year)
    WHERE 'data/bronze/infodengue/municipios/disease=dengue/year=' || y.year || '/' || p.geocode || '.csv'
          NOT IN (SELECT path FROM landed_files)""")

PLAN_DATE_WINDOWS_SQL = f"""
    SELECT s.estacao_id, CAST(row_number() OVER (PARTITION BY s.estacao_id ORDER BY w.d) AS INTEGER) AS window_index,
      CAST(w.d AS DATE) AS window_start, least(CAST(w.d AS DATE) + 31, DATE '2024-12-31') AS window_end
    FROM (SELECT DISTINCT CASE WHEN regexp_matches(fn, '{STATION_FILE}') THEN regexp_extract(fn, '{STATION_FILE}', 3) END AS estacao_id
          FROM (SELECT regexp_extract(file_path, '([^/]*)$', 1) AS fn FROM station_file_headers)) s,
         range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 32 DAY) w(d)"""

_MANIFEST = """
    SELECT path, modification_time, s, i, s[i + 1] AS layer,
      CASE WHEN i + 2 = len(s) OR (s[i + 1] = 'gold' AND s[i + 2] IN ('paineis', 'reports', 'dashboards'))
           THEN regexp_replace(s[len(s)], '\\.[^.]*$', '') ELSE s[i + 2] END AS dataset
    FROM (SELECT path, modification_time, string_split(path, '/') AS s, list_position(string_split(path, '/'), 'data') AS i
          FROM landed_files WHERE suffix(path, '.parquet') OR suffix(path, '.csv'))"""

INCREMENTAL_LOAD_SQL = f"""
    WITH m AS ({_MANIFEST}),
    f AS (SELECT path, lower(regexp_replace(trim(layer || '_' || dataset), '[^0-9a-zA-Z_]', '_', 'g')) AS table_name,
            CAST(modification_time AS TIMESTAMP) AS modification_time FROM m),
    ok AS (SELECT file_path, CAST(modified_time AS TIMESTAMP) AS modified_time FROM ingest_ledger WHERE status = 'ok')
    SELECT path, table_name, modification_time,
      CASE WHEN EXISTS (SELECT 1 FROM ok WHERE ok.file_path = f.path AND ok.modified_time = f.modification_time) THEN 'skip'
           WHEN EXISTS (SELECT 1 FROM ok WHERE ok.file_path = f.path) THEN 'replace' ELSE 'load' END AS action
    FROM f"""

PARSE_POPULATION_PAYLOADS_SQL = """
    WITH j AS (
      SELECT request_id, geocode, year, requested_at,
        CASE WHEN json_valid(body) THEN json_extract_string(body, '$[*].V') END AS vs,
        CASE WHEN json_valid(body) THEN json_type(body) END AS kind
      FROM population_responses WHERE http_status = 200),
    r AS (
      SELECT *, list_filter(list_slice(CAST(vs AS VARCHAR[]), 2, len(vs)),
                            lambda v: regexp_full_match(replace(replace(v, '.', ''), ',', ''), '[0-9]+')) AS vals
      FROM j WHERE kind = 'ARRAY'),
    u AS (SELECT *, CAST(replace(replace(vals[1], '.', ''), ',', '') AS BIGINT) AS population FROM r WHERE len(vals) > 0)
    SELECT geocode, year, arg_max(population, (requested_at, request_id)) AS population, 'IBGE_SIDRA_6579' AS source,
      arg_max(request_id, (requested_at, request_id)) AS request_id
    FROM u GROUP BY geocode, year"""

_CASE_FIELDS = ["data_iniSE", "SE", "casos", "casos_est", "casos_est_min", "casos_est_max"]


def _field(name: str) -> str:
    idx = f"list_position(h, '{name}')"
    v = f"CASE WHEN {idx} > 0 THEN string_split(line, ',')[{idx}] END"
    return f"NULLIF({v}, '')"


PARSE_CASE_PAYLOADS_SQL = f"""
    WITH b AS (
      SELECT fetch_id, geocode, disease, year, body,
        list_filter(regexp_split_to_array(body, '\\r?\\n'), lambda l: l <> '') AS lines
      FROM case_fetch_log WHERE http_status = 200 AND body IS NOT NULL),
    h AS (SELECT *, string_split(lines[1], ',') AS h, lines[2:] AS data FROM b),
    valid AS (
      SELECT * FROM h
      WHERE length(body) >= 10 AND list_position(h, 'data_iniSE') > 0 AND list_position(h, 'SE') > 0
        AND list_position(h, 'casos') > 0
        AND len(list_filter(data, lambda line:
              {_field('SE')} IS NOT NULL AND {_field('data_iniSE')} IS NOT NULL)) > 0),
    rows AS (SELECT fetch_id, geocode, disease, year, h, unnest(data) AS line, generate_subscripts(data, 1) AS line_no FROM valid)
    SELECT fetch_id, CAST(line_no AS INTEGER) AS line_no, geocode, disease, year,
      TRY_CAST(TRY_STRPTIME({_field('data_iniSE')}, '%Y-%m-%d') AS DATE) AS data_iniSE,
      TRY_CAST(round(TRY_CAST(trim({_field('SE')}) AS DOUBLE)) AS INTEGER) AS SE,
      TRY_CAST(round(TRY_CAST(trim({_field('casos')}) AS DOUBLE)) AS INTEGER) AS casos,
      TRY_CAST(trim({_field('casos_est')}) AS DOUBLE) AS casos_est,
      TRY_CAST(trim({_field('casos_est_min')}) AS DOUBLE) AS casos_est_min,
      TRY_CAST(trim({_field('casos_est_max')}) AS DOUBLE) AS casos_est_max
    FROM rows"""

FEATURE_TABLE_SQL = statement(["weekly_panel"], """
    SELECT casos_notificados AS target_casos, geocode, uf, ano_epidemiologico, semana_epidemiologica, populacao,
      casos_lag1, casos_lag2, casos_lag3, casos_lag4, casos_media_4sem, id_temp_media AS temp_media,
      inmet_temp_media_lag1 AS temp_media_lag1, inmet_temp_media_lag2 AS temp_media_lag2,
      inmet_temp_media_lag3 AS temp_media_lag3, inmet_temp_media_lag4 AS temp_media_lag4,
      id_umidade_media AS umidade_media,
      CASE WHEN semana_epidemiologica BETWEEN 1 AND 17 OR semana_epidemiologica BETWEEN 44 AND 52 THEN 1 ELSE 0 END
        AS is_alta_temporada,
      sin(2 * 3.14159 * semana_epidemiologica / 52.0) AS semana_sin, cos(2 * 3.14159 * semana_epidemiologica / 52.0) AS semana_cos,
      nivel_alerta, incidencia_100k
    FROM weekly_panel
    WHERE casos_notificados IS NOT NULL AND casos_lag1 IS NOT NULL AND casos_lag2 IS NOT NULL AND populacao > 0""")

ASSERTION_FAILURES_SQL = statement(["weekly_panel", "dengue_lines"], """
    SELECT 'brz_infodengue_not_empty' AS assertion, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures
      FROM dengue_lines
    UNION ALL
    SELECT 'slv_dengue_geocode_valid', CAST(count(*) FILTER (WHERE geocode IS NULL OR geocode NOT BETWEEN 1100000 AND 5399999) AS BIGINT)
      FROM silver_cases
    UNION ALL
    SELECT 'gold_no_negative_cases', CAST(count(*) FILTER (WHERE casos_notificados < 0) AS BIGINT) FROM weekly_panel
    UNION ALL
    SELECT 'gold_population_positive', CAST(count(*) FILTER (WHERE populacao IS NULL OR populacao <= 0) AS BIGINT) FROM weekly_panel
    UNION ALL
    SELECT 'ml_features_complete', CAST(count(*) FILTER (WHERE id_temp_media IS NULL) AS BIGINT) FROM weekly_panel
      WHERE casos_notificados IS NOT NULL AND casos_lag1 IS NOT NULL AND casos_lag2 IS NOT NULL AND populacao > 0""")

FORMAT_REPORT_NUMBERS_SQL = statement(["weekly_panel", "k"], """
    SELECT COALESCE(replace(format('{:,}', CAST(trunc(total) AS BIGINT)), ',', '.'), 'N/A') AS total_casos,
      COALESCE(translate(format('{:,.1f}', round(CAST(media AS DECIMAL(38, 10)), 1)), ',.', '.,'), 'N/A') AS media_semanal,
      COALESCE(replace(format('{:,}', CAST(n AS BIGINT)), ',', '.'), 'N/A') AS n_municipios,
      COALESCE(translate(format('{:,.1f}', round(CAST(chuva AS DECIMAL(38, 10)), 1)), ',.', '.,'), 'N/A') AS precip_media
    FROM k""", extra={"k": """k AS (SELECT sum(casos_notificados) AS total, avg(casos_notificados) AS media,
      count(DISTINCT geocode) AS n, avg(inmet_precip_tot) AS chuva FROM weekly_panel)"""}, extra_depends={"k": ["weekly_panel"]})

_PLAIN_KEY = ("regexp_replace(upper(strip_accents(trim(key))), '[^A-Z]', '', 'g')")


def _registry_field(prefix: str, earlier: list[str]) -> str:
    cond = f"starts_with({_PLAIN_KEY}, '{prefix}')"
    for e in earlier:
        cond += f" AND NOT starts_with({_PLAIN_KEY}, '{e}')"
    return f"arg_min(trim(value), line_no) FILTER (WHERE {cond})"


_REG = [("REGIAO", "regiao"), ("UF", "uf"), ("ESTACAO", "estacao_nome"), ("CODIGO", "codigo_wmo"),
        ("LATITUDE", "latitude"), ("LONGITUDE", "longitude"), ("ALTITUDE", "altitude"),
        ("DATADEFUNDACAO", "data_fundacao")]


def _dec_plain(x: str) -> str:
    return f"TRY_CAST(replace(trim({x}), ',', '.') AS DOUBLE)"


STATION_REGISTRY_SQL = f"""
    WITH f AS (
      SELECT file_path, {", ".join(f"{_registry_field(p, [q for q, _ in _REG[:i]])} AS {n}"
                                    for i, (p, n) in enumerate(_REG))}
      FROM station_file_headers GROUP BY file_path)
    SELECT file_path,
      CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '{STATION_FILE}')
           THEN regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{STATION_FILE}', 3) END AS estacao_id,
      regiao, uf, estacao_nome, codigo_wmo,
      {_dec_plain('latitude')} AS latitude, {_dec_plain('longitude')} AS longitude, {_dec_plain('altitude')} AS altitude,
      CASE WHEN regexp_full_match(trim(data_fundacao), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(TRY_STRPTIME(trim(data_fundacao), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trim(data_fundacao), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}')
             THEN CAST(TRY_STRPTIME(
               CASE WHEN CAST(substr(trim(data_fundacao), 7, 2) AS INTEGER) < 70 THEN '20' ELSE '19' END
               || substr(trim(data_fundacao), 7, 2) || '-' || substr(trim(data_fundacao), 4, 2) || '-'
               || substr(trim(data_fundacao), 1, 2), '%Y-%m-%d') AS DATE) END AS data_fundacao
    FROM f"""

_PANEL_TYPES = [
    ("geocode", "bigint"), ("nome_municipio", "string"), ("uf", "string"), ("data_inicio_semana", "date"),
    ("semana_epidemiologica", "int"), ("ano_epidemiologico", "int"), ("casos_notificados", "int"),
    ("casos_estimados", "double"), ("casos_confirmados", "int"), ("incidencia_100k", "double"),
    ("nivel_alerta", "int"), ("populacao", "double"), ("id_temp_media", "double"), ("id_umidade_media", "double"),
    ("inmet_temp_media", "double"), ("inmet_temp_min", "double"), ("inmet_temp_max", "double"),
    ("inmet_precip_tot", "double"),
    *[(f"inmet_temp_media_lag{k}", "double") for k in range(1, 5)],
    *[(f"inmet_precip_tot_lag{k}", "double") for k in range(1, 5)],
    *[(f"casos_lag{k}", "int") for k in range(1, 5)], ("casos_media_4sem", "double"),
]
NULL_PROFILE_SQL = statement(["weekly_panel"], " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, '{t}' AS tipo, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
    f"COALESCE(100.0 * count(*) FILTER (WHERE {c} IS NULL) / NULLIF(count(*), 0), 0.0) AS pct_nulos FROM weekly_panel"
    for c, t in _PANEL_TYPES))

FILTER_PANEL_SQL = statement(["weekly_panel"], "SELECT * FROM weekly_panel")

TOP_WEEKS_IN_PARTITION_SQL = statement(["silver_cases"], """
    SELECT geocode, nome_municipio, data_inicio_semana, casos_notificados FROM silver_cases
    WHERE uf = 'RJ' AND ano_epidemiologico = 2024
    ORDER BY casos_notificados DESC NULLS LAST, geocode ASC NULLS LAST, data_inicio_semana ASC NULLS LAST LIMIT 5""")

DAILY_TRANSFORM_RUN_SQL = statement(["hybrid_panel", "silver_sanitation", "silver_census"], """
    SELECT 'silver_cases' AS table_name, count(*) AS row_count FROM silver_cases
    UNION ALL SELECT 'silver_weather', count(*) FROM silver_weather
    UNION ALL SELECT 'station_map', count(*) FROM station_map
    UNION ALL SELECT 'weekly_panel', count(*) FROM weekly_panel
    UNION ALL SELECT 'silver_sanitation', count(*) FROM silver_sanitation
    UNION ALL SELECT 'silver_census', count(*) FROM silver_census
    UNION ALL SELECT 'annual_panel', count(*) FROM annual_panel
    UNION ALL SELECT 'hybrid_panel', count(*) FROM hybrid_panel""")
