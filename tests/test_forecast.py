"""Case forecasts on made-up series with a yearly wave."""

import datetime
import math

from vigia.operators import forecast


def panel(spark, weeks=260, places=12):
    start = datetime.date(2020, 1, 5)
    rows = [(p, start + datetime.timedelta(7 * w), int((p + 1) * 20 * (1 + math.sin(2 * math.pi * w / 52.18)) + (w * p) % 5)) for p in range(places) for w in range(weeks)]
    return spark.createDataFrame(rows, "geocode long, data_inicio_semana date, casos_notificados int")


def test_features_look_back_only(spark):
    """What follows a week does not change what is known in it."""
    df = panel(spark, 80, 2)
    cut = df.where("data_inicio_semana <= date'2021-03-07'")
    known = [c for c in forecast.FEATURES]
    rows = [forecast.ahead(forecast.case_history(d), 4).where("semana = date'2021-03-07'").orderBy("geocode").select("geocode", *known).collect() for d in (df, cut)]
    assert len(rows[0]) == 2 and rows[0] == rows[1]


def test_outcomes_are_those_of_the_week_ahead(spark):
    week = datetime.date(2024, 1, 7)
    rows = [(1, week, 5), (1, week, 2), (1, week + datetime.timedelta(14), 9), (1, None, 1), (None, week, 1), (1, week + datetime.timedelta(7), None)]
    history = forecast.case_history(spark.createDataFrame(rows, "geocode long, data_inicio_semana date, casos_notificados int"))
    found = {(r.semana - week).days: (r.casos, r.alvo) for r in forecast.ahead(history, 2).collect()}
    assert found == {0: (7, 9), 14: (9, None)}
    assert [r.alvo for r in forecast.ahead(history, 1).collect()] == [None, None]


def test_better_than_the_mean(spark):
    rows = forecast.ahead(forecast.case_history(panel(spark)), 4).where("alvo is not null").checkpoint()
    fitted, later = rows.where("semana_alvo <= date'2024-01-07'"), rows.where("semana_alvo > date'2024-01-07'")
    mean = fitted.selectExpr("avg(alvo)").first()[0]
    scored = forecast.predicted(forecast.fit(fitted), later, 1e6)
    model, base, least = scored.selectExpr("avg(abs(alvo - previsto))", f"avg(abs(alvo - {mean}))", "min(previsto)").first()
    assert model < base / 2 and least >= 0
