"""Panel filters, features and error reports on made-up rows, with the results written out."""

import math

from pyspark.sql import functions as F
from tables import table

from vigia.functions.calendar import cyclic_week, high_season
from vigia.operators import ml
from vigia.operators import reports as rep
from vigia.plans import gold
from vigia.plans import pipeline as P

PANEL = "geocode long, uf string, ano_epidemiologico int, semana_epidemiologica int, casos_notificados int, inmet_temp_media double"


def test_panel_filters(spark):
    row = {"geocode": 1, "uf": "SP", "ano_epidemiologico": 2024, "casos_notificados": 5, "inmet_temp_media": 20.0}
    rows = [row, row | {"geocode": 2, "uf": "RO"}, row | {"geocode": 3, "casos_notificados": None}, row | {"geocode": 4, "inmet_temp_media": None},
            row | {"geocode": 5, "ano_epidemiologico": 2023, "casos_notificados": 50, "inmet_temp_media": 31.0}, row | {"geocode": 6, "uf": None}]
    panel = table(spark, PANEL, *rows)
    kept = lambda **filters: {r.geocode for r in rep.filter_panel(panel, **filters).collect()}
    assert kept() == {1, 2, 3, 4, 5, 6}
    assert kept(regiao="Sudeste") == {1, 3, 4, 5} and kept(ufs=["RO", "AC"]) == {2} and kept(geocodes=[5, 6]) == {5, 6} and kept(anos=[2023]) == {5}
    assert kept(casos=(5, 49)) == {1, 2, 4, 6} and kept(temperatura=(30, 40)) == {4, 5}
    assert kept(regiao="Sudeste", casos=(0, 5), temperatura=(0, 25)) == {1, 4}


def test_features_of_complete_rows(spark):
    columns = ("geocode long, uf string, ano_epidemiologico int, semana_epidemiologica int, casos_notificados int, populacao double, casos_lag1 int, casos_lag2 int, casos_lag3 int, "
               "casos_lag4 int, casos_media_4sem double, id_temp_media double, id_umidade_media double, nivel_alerta int, incidencia_100k double, "
               + ", ".join(f"inmet_temp_media_lag{k} double" for k in range(1, 5)))
    row = {"geocode": 1, "semana_epidemiologica": 13, "casos_notificados": 4, "populacao": 9.0, "casos_lag1": 3, "casos_lag2": 2, "inmet_temp_media_lag1": 21.0}
    panel = table(spark, columns, row, row | {"casos_lag2": None}, row | {"populacao": 0.0}, row | {"casos_notificados": None})
    (r,) = ml.feature_table(panel).collect()
    assert (r.target_casos, r.casos_lag1, r.temp_media, r.temp_media_lag1, r.is_alta_temporada) == (4, 3, None, 21.0, 1)
    assert math.isclose(r.semana_sin, math.sin(2 * 3.14159 * 13 / 52))


def test_season(spark):
    sin, cos = cyclic_week("w")
    rows = {r.w: r for r in spark.range(1, 54).withColumnRenamed("id", "w").select("w", high_season("w").alias("high"), sin.alias("sin"), cos.alias("cos")).collect()}
    assert {w for w, r in rows.items() if r.high} == {*range(1, 18), *range(44, 53)}
    assert all(math.isclose(r.sin, math.sin(2 * math.pi * w / 53), abs_tol=1e-9) and math.isclose(r.cos, math.cos(2 * math.pi * w / 53), abs_tol=1e-9) for w, r in rows.items())


def test_rows_for_models(spark):
    df = table(spark, "a double, b double", {"a": 1.0, "b": 2.0}, {"a": 1.0}, {"a": float("nan"), "b": 1.0}, {"a": 1.0, "b": float("inf")})
    assert [tuple(r) for r in ml.complete_rows(df, ["a", "b"]).collect()] == [(1.0, 2.0)]
    weeks = table(spark, PANEL, *({"ano_epidemiologico": 2023 + w // 5, "semana_epidemiologica": 1 + w % 5} for w in [*range(10), 3]))
    assert ml.period_cutoff(weeks) == 202404 and ml.period_cutoff(weeks, 0.1) == 202302


SCORED = "geocode long, ano_epidemiologico int, semana_epidemiologica int, real int, previsto double, erro double, erro_abs double"


def scored(spark, *rows):
    return table(spark, SCORED, *({"geocode": g, "ano_epidemiologico": 2024, "semana_epidemiologica": w, "real": real, "previsto": p, "erro": real - p, "erro_abs": abs(real - p)} for g, w, real, p in rows))


def test_errors_by_group(spark):
    rows = scored(spark, (1, 1, 10, 8.0), (1, 2, 4, 8.0), (2, 1, 5, 5.0))
    ufs = table(spark, PANEL.rpartition(", casos")[0], *({"geocode": g, "uf": u, "ano_epidemiologico": 2024, "semana_epidemiologica": w} for g, u, w in ((1, "SP", 1), (1, "SP", 2), (2, "RO", 1))))
    found = {(r.grupo, r.chave): tuple(r)[2:] for r in ml.error_by_group(rows, ufs).collect()}
    assert found == {
        ("uf", "SP"): (3.0, 14, None, None, None, None, None), ("uf", "RO"): (0.0, 5, None, None, None, None, None),
        ("semana", "2024-S01"): (None, 15, 13.0, 1.0, None, None, None), ("semana", "2024-S02"): (None, 4, 8.0, -4.0, None, None, None),
        ("regiao", "Sudeste"): (None, None, None, None, 2.5, 3.0, 3.5), ("regiao", "Norte"): (None, None, None, None, 0.0, 0.0, 0.0)}


def test_extreme_predictions(spark):
    found = {}
    for r in ml.extreme_predictions(scored(spark, *((g, 1, 10 * g, 5.0 * g + (g == 3)) for g in range(1, 13)))).collect():
        found.setdefault(r.lista, []).append((r.posicao, r.geocode))
    assert {k: [g for _, g in sorted(v)] for k, v in found.items()} == {
        "subestimados": [12, 11, 10, 9, 8], "melhores": [3, 1, 2, 4, 5, 6, 7, 8, 9, 10], "piores": [12, 11, 10, 9, 8, 7, 6]}


def test_an_unknown_count_has_no_relative_error(spark):
    """Made-up rows: feeds send -1 for an unknown count, and the greatest int must not overflow."""
    found = ml.extreme_predictions(scored(spark, (1, 1, -1, 3.0), (2, 1, 9, 4.0), (3, 1, 2**31 - 1, 0.0))).where("lista = 'melhores'").orderBy("posicao").collect()
    assert [(r.geocode, r.rel and round(r.rel, 3)) for r in found] == [(2, 0.5), (3, 1.0), (1, None)]


def test_verdict(spark):
    told = lambda *x: tuple(spark.range(1).select(*ml.verdict(*x)).first())[3:]
    assert told(0.95, 0.05, 4.0) == ("confiavel", True) and told(0.95, 0.2, -6.0) == ("bom", False) and told(0.7, 0.0, None) == ("fraco", False) and told(None, None, 0.0) == ("fraco", True)


def test_shared_places_and_sources(spark, odd):
    """Counted again with pandas from the silver tables."""
    cases = P.silver_cases(spark, odd).select("geocode", "casos_notificados").toPandas()
    stations = P.station_map(spark, odd).toPandas()
    reporting = P.silver_weather(spark, odd).select("estacao_id").distinct().toPandas()
    mapped = set(stations.merge(reporting)["geocode"])
    rows = cases.groupby("geocode").size()
    shared = sorted((-n, g) for g, n in rows.items() if g in mapped)
    found = gold.key_overlap(spark, odd).first()
    assert tuple(found)[:3] == (len(rows), len(mapped), len(shared)) and found.top_comuns == [g for _, g in shared[:20]]
    profile = gold.source_profile(spark, odd).first()
    assert (profile.casos_linhas, profile.casos_geocodes, profile.mapa_linhas) == (len(cases), len(rows), len(stations))
    assert math.isclose(profile.casos_media, cases["casos_notificados"].mean())


def test_stored_tables_equal_their_plans(spark, odd):
    for job, plan in ((gold.build_silver_weather, P.silver_weather), (gold.build_weekly_panel, P.weekly_panel), (gold.build_annual_panel, P.annual_panel)):
        stored, lazy = job(spark, odd), plan(spark, odd)
        assert stored.schema == lazy.schema
        assert stored.select(F.hash("*").alias("h")).groupBy().agg(F.count("h"), F.sum("h")).first() == lazy.select(F.hash("*").alias("h")).groupBy().agg(F.count("h"), F.sum("h")).first()
