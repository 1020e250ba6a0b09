"""Forecasts of a municipality's weekly cases, one model for each number of weeks ahead."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = (1, 2, 3, 4)
FEATURES = ["ultima", "anterior", "media_4", "media_8", "maximo_8", "ano_passado", "sem_ano_passado", "seno", "cosseno"]


def case_history(panel: DataFrame) -> DataFrame:
    """Weekly cases of each municipality with what was known when the week was reported.

    `panel` needs geocode, data_inicio_semana and casos_notificados; rows without
    any of them are left out and several rows of one week are added up. Weeks
    missing in between are not counted as zero. All features look back from
    their own week, on the scale of log(1 + cases).
    """
    weeks = (panel.where("geocode is not null and data_inicio_semana is not null and casos_notificados is not null")
             .groupBy("geocode", F.col("data_inicio_semana").alias("semana")).agg(F.sum("casos_notificados").alias("casos")))
    place = Window.partitionBy("geocode").orderBy(F.unix_date("semana"))

    def recent(n: int) -> Window:
        return place.rangeBetween(-7 * (n - 1), 0)

    size = F.log1p(F.greatest("casos", F.lit(0)))
    return weeks.withColumns({
        "ultima": size, "anterior": F.coalesce(F.lag(size).over(place), size), "media_4": F.avg(size).over(recent(4)),
        "media_8": F.avg(size).over(recent(8)), "maximo_8": F.max(size).over(recent(8))})


def ahead(history: DataFrame, weeks: int) -> DataFrame:
    """Features and outcome `weeks` later: adds `alvo` (that week's cases, NULL if
    not reported), `semana_alvo`, the season, and the cases around the same time a year before it."""
    place = Window.partitionBy("geocode").orderBy(F.unix_date("semana"))
    days, year = 7 * weeks, 364
    before = F.avg("ultima").over(place.rangeBetween(days - year - 14, days - year + 14))
    target = F.date_add("semana", days)
    angle = 2 * math.pi * F.dayofyear(target) / 365.25
    return history.withColumns({
        "alvo": F.sum("casos").over(place.rangeBetween(days, days)), "semana_alvo": target, "ano_passado": F.coalesce(before, "media_8"),
        "sem_ano_passado": before.isNull().cast("int"), "seno": F.sin(angle), "cosseno": F.cos(angle)})


def fit(rows: DataFrame) -> PipelineModel:
    """A linear model of log(1 + cases), which is close to the median of the cases."""
    learned = rows.withColumn("label", F.log1p(F.greatest("alvo", F.lit(0))))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(regParam=1e-3)]).fit(learned)


def predicted(model: PipelineModel, rows: DataFrame, most: float) -> DataFrame:
    """`rows` with `previsto`, between 0 and `most`."""
    cases: Column = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(most))
    return model.transform(rows).withColumn("previsto", cases).drop("features", "prediction")
