"""Early-warning reports on made-up rows."""

import datetime
import math

from vigia.operators.quality import failed_rows
from vigia.operators.surveillance import endemic_channel, evaluate_alerts, reporting_delay

WEEK = datetime.date(2025, 1, 5)


def test_reporting_delay(spark):
    def at(weeks, days=0):
        return datetime.datetime.combine(WEEK, datetime.time(15)) + datetime.timedelta(days=7 * weeks + days)

    a, b, other = (f"bronze/disease={d}/year=2025/{n}.csv" for d, n in (("dengue", 1), ("dengue", 2), ("chikungunya", 3)))
    rows = [
        (a, at(0, 6), 1, WEEK, "5"), (a, at(1), 1, WEEK, " 8"), (a, at(12), 1, WEEK, "20"), (a, at(12), 1, WEEK, "20"),  # landed twice
        (a, at(1), 2, WEEK, "1.0"), (a, at(12), 2, None, "50"), (a, at(12), 3, WEEK, "n/d"),
        (a, at(12), 4, WEEK + datetime.timedelta(7), "3"), (a, at(1), 3, WEEK + datetime.timedelta(7), "1"),  # not final: 11 weeks old
        (a, at(1), 4, WEEK - datetime.timedelta(7), "9"),  # the newest version lacks this week
        (b, at(1), 1, WEEK, "2"), (b, at(30), 1, WEEK, "0"), (other, at(1), 1, WEEK, "100"), (other, at(30), 1, WEEK, "100"),
    ]
    reports = spark.createDataFrame(rows, "file_path string, file_modified timestamp_ntz, line_no int, data_iniSE date, casos string")
    found = sorted(tuple(r) for r in reporting_delay(reports).collect())
    assert found == [(0, 1, 5, 20, 0.25), (1, 2, 11, 20, 0.55)]
    # A newest version without a usable line leaves nothing to compare with.
    late = spark.createDataFrame([(a, at(40), 1, None, None)], reports.schema)
    assert [tuple(r) for r in reporting_delay(reports.union(late)).collect()] == [(1, 1, 2, 0, None)]
    assert reporting_delay(reports.limit(0)).count() == 0


def test_endemic_channel(spark):
    rows = [(1, 2022, 5, 10), (1, 2023, 5, 12), (1, 2023, 5, 2), (1, 2024, 5, None), (1, 2025, 5, 20), (1, 2026, 5, 900),
            (1, 2024, 53, 4), (1, 2025, 53, 3), (2, 2025, 5, 1), (2, 2025, 5, 1), (3, 2024, 5, 7)]
    silver = spark.createDataFrame(rows, "geocode long, ano_epidemiologico int, semana_epidemiologica int, casos_notificados int")
    found = {(r.geocode, r.semana_epidemiologica): r for r in endemic_channel(silver).collect()}
    assert set(found) == {(1, 5), (1, 53), (2, 5)}
    r = found[1, 5]
    assert (r.casos, r.anos_base, r.media, r.acima) == (20, 2, 12.0, True)
    assert math.isclose(r.desvio, math.sqrt(8)) and math.isclose(r.limite, 12 + 1.96 * math.sqrt(8))
    assert tuple(found[1, 53])[2:] == (3, 1, 4.0, None, None, None)
    assert tuple(found[2, 5])[2:] == (2, 0, None, None, None, None)


def test_failed_rows(spark):
    bronze = spark.range(0)
    silver = spark.createDataFrame([(1100015, 2024, 1), (None, 2024, 2), (99, 2024, 3)], "geocode long, ano_epidemiologico int, semana_epidemiologica int")
    panel = spark.createDataFrame([(1100015, 2024, 1, -2, 0.0), (1100015, 2024, 2, 3, None), (1100015, 2024, 3, None, 9.0)],
                                  "geocode long, ano_epidemiologico int, semana_epidemiologica int, casos_notificados int, populacao double")
    features = spark.createDataFrame([(1100015, 2024, 1, 1, 1, 1, None), (1100015, 2024, 2, 1, 1, 1, 20.0)],
                                     "geocode long, ano_epidemiologico int, semana_epidemiologica int, target_casos int, casos_lag1 int, casos_lag2 int, temp_media double")
    found = sorted((tuple(r) for r in failed_rows(bronze, silver, panel, features).collect()), key=str)
    assert found == sorted([
        ("brz_infodengue_not_empty", None, None, None, None), ("slv_dengue_geocode_valid", None, 2024, 2, None), ("slv_dengue_geocode_valid", 99, 2024, 3, None),
        ("gold_no_negative_cases", 1100015, 2024, 1, -2.0), ("gold_population_positive", 1100015, 2024, 1, 0.0),
        ("gold_population_positive", 1100015, 2024, 2, None), ("ml_features_complete", 1100015, 2024, 1, None)], key=str)
    assert {r.assertion for r in failed_rows(spark.range(1), silver, panel, features).collect()} == {f[0] for f in found} - {"brz_infodengue_not_empty"}


def test_alerts_before_outbreaks(spark):
    rows = [(1, w, level, incidence) for w, level, incidence in ((0, 3, 10.0), (1, 1, 400.0), (2, 4, 500.0), (3, 1, 20.0), (4, None, 350.0), (5, 4, 300.0), (7, 1, None))]
    rows += [(1, 0, 2, 5.0), (2, 0, 4, 1.0), (2, 1, 3, 2.0), (2, None, 4, 900.0)]
    silver = spark.createDataFrame([(g, None if w is None else WEEK + datetime.timedelta(7 * w), n, i) for g, w, n, i in rows],
                                   "geocode long, data_inicio_semana date, nivel_alerta int, incidencia_100k double")
    # One week ahead: 0-1 a hit, 3-4 missed, place 2 a false alarm.
    assert [tuple(r) for r in evaluate_alerts(silver).orderBy("horizonte").collect()] == [
        (1, 3, 2, 2, 1, 1, 1, 0.5, 0.5), (2, 2, 1, 1, 1, 0, 0, 1.0, 1.0), (3, 1, 1, 0, 0, 1, 0, 0.0, None), (4, 1, 1, 1, 1, 0, 0, 1.0, 1.0)]
    assert [tuple(r)[1:] for r in evaluate_alerts(silver.limit(0)).collect()] == [(0, 0, 0, 0, 0, 0, None, None)] * 4
