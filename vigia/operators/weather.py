"""Hourly station readings: parsing, silver weather and the wide layout.

Station files are Latin-1 text with eight metadata lines and a header line
on top; the landed ``weather_readings`` table holds every line with its
fields as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.numbers import decimal_comma, exact_avg, exact_sum
from vigia.functions.paths import (
    file_name,
    plain_year_folder,
    reading_date,
    reading_hour,
    station_part,
    station_start_date,
)

MEASURES = [
    "precipitacao_total_horario_mm",
    "pressao_atmosferica_estacao_mb",
    "pressao_max_hora_ant_mb",
    "pressao_min_hora_ant_mb",
    "radiacao_global_kj_m2",
    "temperatura_do_ar_bulbo_seco_horaria_c",
    "temperatura_ponto_orvalho_c",
    "temperatura_maxima_na_hora_ant_aut_c",
    "temperatura_minima_na_hora_ant_aut_c",
    "umidade_rel_max_hora_ant_pct",
    "umidade_rel_min_hora_ant_pct",
    "umidade_relativa_do_ar_horaria_pct",
    "vento_direcao_horaria_graus",
    "vento_rajada_maxima_m_s",
    "vento_velocidade_horaria_m_s",
]

# silver name -> landed column
SILVER_MEASURES = {
    "precipitacao_mm": "precipitacao_total_horario_mm",
    "temperatura_c": "temperatura_do_ar_bulbo_seco_horaria_c",
    "umidade_relativa_percent": "umidade_relativa_do_ar_horaria_pct",
}

READING_KEY = ["estacao_id", "data_medicao", "hora_utc"]


def file_facts(lines: DataFrame) -> DataFrame:
    """Facts encoded in each station file's path, parsed once per distinct
    file instead of once per line: file name, state, station, year folder
    and the start date in the name."""
    files = lines.select("file_path").distinct().withColumn("filename", file_name("file_path"))
    return files.select(
        "file_path", "filename",
        station_part("filename", "uf").alias("uf"),
        station_part("filename", "station").alias("estacao_id"),
        plain_year_folder("file_path").alias("ano"),
        station_start_date("filename").alias("_start"),
    )


def dated_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a valid date and hour, with station facts from the
    file name. Metadata, header and trailing empty lines drop out here.

    The per-file facts table has one row per station file; the planner
    broadcasts it when its measured size allows, so lines are not shuffled
    for this join.
    """
    dated = (
        lines.withColumn("data_medicao", reading_date("data"))
        .withColumn("_hora", reading_hour("hora_utc"))
        .filter(F.col("data_medicao").isNotNull() & F.col("_hora").isNotNull())
        .withColumn("hora_utc", F.col("_hora"))
        .drop("_hora")
    )
    return dated.join(file_facts(lines), "file_path", "inner")


def latest_line_per_hour(dated: DataFrame, payload: list[str]) -> DataFrame:
    """One line per station-hour: the file with the later start date in its
    name wins, then the greater file name, then the later line.

    A grouped max over a struct whose leading fields are the ranking: it runs
    as a partial aggregate, so repeated landings of a busy station collapse
    before the shuffle and no group is ever sorted whole.
    """
    best = F.max(F.struct(
        F.col("_start"), F.col("filename"), F.col("line_no"),
        *[F.col(c) for c in payload if c not in ("filename",)],
    )).alias("_best")
    out = dated.groupBy(*READING_KEY).agg(best)
    return out.select(*READING_KEY, "_best.*").drop("_start", "line_no")


def silver_weather(lines: DataFrame) -> DataFrame:
    """Hourly silver weather: one row per (estacao_id, data_medicao, hora_utc)."""
    dated = dated_lines(lines).select(
        "uf", "estacao_id", "filename", "data_medicao", "hora_utc", "ano", "line_no", "_start",
        *[decimal_comma(src).alias(dst) for dst, src in SILVER_MEASURES.items()],
    )
    best = latest_line_per_hour(dated, ["uf", "filename", "ano", *SILVER_MEASURES])
    return best.select(
        "uf", "estacao_id", "filename", "data_medicao", "hora_utc",
        *SILVER_MEASURES, "ano",
    )


def hourly_extremes(lines: DataFrame) -> DataFrame:
    """Silver weather plus the hourly min and max temperature columns, with
    the same choice among lines as the silver table."""
    extra = {
        "temp_min_hora": "temperatura_minima_na_hora_ant_aut_c",
        "temp_max_hora": "temperatura_maxima_na_hora_ant_aut_c",
    }
    cols = {**SILVER_MEASURES, **extra}
    dated = dated_lines(lines).select(
        "uf", "estacao_id", "filename", "data_medicao", "hora_utc", "ano", "line_no", "_start",
        *[decimal_comma(src).alias(dst) for dst, src in cols.items()],
    )
    return latest_line_per_hour(dated, ["uf", "filename", "ano", *cols])


def readings_wide(lines: DataFrame) -> DataFrame:
    """Every measure as a number under its own name, one row per dated line;
    no de-duplication across files."""
    dated = dated_lines(lines)
    return dated.select(
        "estacao_id", "filename", "data_medicao", "hora_utc", "ano",
        *[decimal_comma(c).alias(c) for c in MEASURES],
    )


def station_names(lines: DataFrame) -> DataFrame:
    """Distinct (estacao_id, uf, estacao_nome) named by station file names
    (NULL parts for names that do not follow the pattern). Names are
    parsed once per distinct file name."""
    names = lines.select(file_name("file_path").alias("filename")).distinct()
    return names.select(
        station_part("filename", "station").alias("estacao_id"),
        station_part("filename", "uf").alias("uf"),
        station_part("filename", "name").alias("estacao_nome"),
    ).distinct()


#: Daily name -> landed column and how a day's hours come together.
DAILY_MEASURES = {
    "temperatura_c": ("temperatura_do_ar_bulbo_seco_horaria_c", exact_avg),
    "temperatura_max_c": ("temperatura_maxima_na_hora_ant_aut_c", F.max),
    "temperatura_min_c": ("temperatura_minima_na_hora_ant_aut_c", F.min),
    "precipitacao_mm": ("precipitacao_total_horario_mm", exact_sum),
    "umidade_relativa_pct": ("umidade_relativa_do_ar_horaria_pct", exact_avg),
    "vento_velocidade_ms": ("vento_velocidade_horaria_m_s", exact_avg),
}


def daily_weather(lines: DataFrame) -> DataFrame:
    """One row per station and UTC day of the hourly lines that silver weather keeps.

    `horas` tells how many hours the day has; missing ones are not made up for.
    Of names that differ within a day, those of the greatest file name hold.
    """
    dated = dated_lines(lines).select(
        *READING_KEY, "_start", "filename", "file_path", "line_no", *(decimal_comma(source).alias(name) for name, (source, _) in DAILY_MEASURES.items()))
    best = F.max(F.struct("_start", "filename", "file_path", "line_no", *DAILY_MEASURES)).alias("_best")
    hours = dated.groupBy(*READING_KEY).agg(best).select(*READING_KEY, "_best.*")
    days = hours.groupBy("estacao_id", "data_medicao").agg(
        F.max("filename").alias("_file"), F.count("*").cast("int").alias("horas"), *(together(name).alias(name) for name, (_, together) in DAILY_MEASURES.items()))
    return days.select(
        "estacao_id", station_part("_file", "name").alias("estacao_nome"), station_part("_file", "uf").alias("uf"), station_part("_file", "region").alias("regiao"),
        "data_medicao", F.year("data_medicao").alias("ano"), F.month("data_medicao").alias("mes"), "horas", *DAILY_MEASURES)
