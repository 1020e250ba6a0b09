"""Silver and gold rows written out by hand. All figures are made up."""

import datetime

from vigia.operators.cases import SILVER_CASE_COLUMNS
from vigia.operators.directory import clean_directory
from vigia.operators.panels import place_snapshot
from vigia.operators.quality import check_cases

KINDS = {"geocode": "bigint", "uf": "string", "nome_municipio": "string", "data_inicio_semana": "date", "semana_epidemiologica": "int", "casos_notificados": "int",
         "nivel_alerta": "int", "ano_epidemiologico": "int", "fonte_dados": "string", "data_extracao": "timestamp"}


def silver(spark, *rows):
    """Silver case rows of the given values; all others are NULL."""
    schema = ", ".join(f"{c} {KINDS.get(c, 'double')}" for c in SILVER_CASE_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in SILVER_CASE_COLUMNS) for r in rows], schema)


def test_snapshot_takes_the_last_row_of_a_repeated_week(spark):
    week = {"geocode": 1100015, "uf": "RO", "ano_epidemiologico": 2025, "semana_epidemiologica": 9, "casos_notificados": 4, "casos_estimados": 5.0}
    cases = silver(spark, week | {"casos_estimados_min": 2.0, "nivel_alerta": 1}, week | {"casos_estimados_min": 1.0, "nivel_alerta": 3},
                   week | {"semana_epidemiologica": 8, "nivel_alerta": 4}, week | {"ano_epidemiologico": 2024, "semana_epidemiologica": 50, "casos_notificados": 90})
    survey = spark.createDataFrame([("1100015.0", 2020, 80.0, 55.0, 30.0), ("1100015", 2019, 99.0, 99.0, 9.0)],
                                   "id_municipio string, ano int, agua_cobertura_total_pct double, esgoto_cobertura_total_pct double, agua_perda_distribuicao_pct double")
    states = spark.createDataFrame([("11", "Rondônia")], "uf_code string, nome_uf string")
    (row,) = place_snapshot(cases, survey, states).collect()
    assert (row.ultima_semana, row.nivel_alerta_atual, row.casos_ytd, row.nivel_alerta_max_ytd) == (9, 1, 12, 4)
    assert (row.nome_uf, row.cobertura_agua_pct, row.categoria_cobertura_esgoto) == ("Rondônia", 80.0, "Média (50-79%)")


def test_white_space_around_directory_cells(spark):
    raw = spark.createDataFrame([("1100015\t", "  Vila\n"), ("\n1100023.0 ", "\t"), ("110 0031", "x")], "codigo_municipio_completo string, nome_municipio string")
    assert {tuple(r) for r in clean_directory(raw).collect()} == {(1100015, "Vila"), (1100023, "Município 1100023")}


def test_case_rules_count_offending_rows(spark):
    day = datetime.date(2024, 1, 7)
    good = {"geocode": 1100015, "uf": "RO", "data_inicio_semana": day, "semana_epidemiologica": 2, "ano_epidemiologico": 2024, "casos_notificados": 1}
    rows = [good, good, good | {"geocode": None, "data_inicio_semana": None}, good | {"geocode": None, "data_inicio_semana": None}, good | {"geocode": 2, "uf": None, "casos_notificados": -1},
            good | {"geocode": 3, "uf": "ROX", "semana_epidemiologica": 54}, good | {"geocode": 4, "ano_epidemiologico": 2026}, good | {"geocode": 5, "ano_epidemiologico": None}]
    found = {r.rule: (r.failures, r.passed) for r in check_cases(silver(spark, *rows)).collect()}
    assert found == {
        "Total rows > 0": (0, True), "No NULL Geocodes": (2, False), "No NULL Data Inicio Semana": (2, False), "No NULL UF": (1, False), "Valid UF Length": (1, False),
        "Non-negative Notified Cases": (1, False), "Valid Week Range": (1, False), "Valid Year Range": (1, False), "Year matches date (tolerant)": (1, False),
        "No duplicates (geocode,date)": (1, False), "Year Partition Logic": (1, False)}
    empty = {r.rule: r.failures for r in check_cases(silver(spark)).collect()}
    assert empty.pop("Total rows > 0") == 1 and set(empty.values()) == {0} and len(empty) == 10
