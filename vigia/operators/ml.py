"""Features, splits, models and error analysis with Spark ML.

Training data is a DataFrame; models are Spark ML pipelines saved with a
JSON sidecar of metadata. Evaluation is one aggregate per split.
"""

from __future__ import annotations

import datetime
import itertools
import json
import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import cyclic_week, high_season
from vigia.functions.labels import case_risk, incidence_risk
from vigia.functions.numbers import safe_div
from vigia.functions.places import place_bucket, region_code, region_of
from vigia.operators.stats import exact_quantiles

CLIMATE_FEATURES = ["inmet_temp_media", "inmet_precip_tot",
                    *[f"inmet_temp_media_lag{k}" for k in range(1, 5)],
                    *[f"inmet_precip_tot_lag{k}" for k in range(1, 5)]]
CASE_HISTORY = [*[f"casos_lag{k}" for k in range(1, 5)], "casos_media_4sem"]
PRESETS = {
    12: [*CLIMATE_FEATURES, "semana_epidemiologica", "ano_epidemiologico"],
    17: [*CLIMATE_FEATURES, "semana_epidemiologica", "ano_epidemiologico", "semana_sin", "semana_cos",
         "geocode_bucket", "regiao", "populacao"],
}
PRESETS[22] = [*PRESETS[17], *CASE_HISTORY]

FOREST = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 2, "seed": 42}
BOOSTED_SELECT = {"maxIter": 200, "maxDepth": 10, "stepSize": 0.1, "subsamplingRate": 0.8}
BOOSTED_ANNUAL = {"maxIter": 300, "maxDepth": 8, "stepSize": 0.05, "subsamplingRate": 0.8}
BOOSTED_HYBRID = {"maxIter": 500, "maxDepth": 9, "stepSize": 0.03, "subsamplingRate": 0.8}
#: How far trees that boosting grows side by side may go in one step.
ROUND_STEP = 0.3

HYBRID_FEATURES = [*CASE_HISTORY, "agua_cobertura_total_pct", "esgoto_cobertura_total_pct",
                   "agua_perda_distribuicao_pct", "densidade_domiciliada", "semana_sin", "semana_cos",
                   "ano_epidemiologico", "inmet_temp_media_lag1", "inmet_temp_media_lag2",
                   "inmet_precip_tot_lag1", "inmet_precip_tot_lag2"]
ANNUAL_FEATURES = ["incidencia_lag1", "incidencia_lag2", "agua_cobertura_total_pct", "esgoto_cobertura_total_pct",
                   "agua_perda_distribuicao_pct", "densidade_domiciliada", "cod_uf", "ano"]


def feature_table(panel: DataFrame) -> DataFrame:
    """Warehouse feature table on complete rows (target, lags 1-2, population > 0)."""
    rows = panel.filter(F.col("casos_notificados").isNotNull() & F.col("casos_lag1").isNotNull()
                        & F.col("casos_lag2").isNotNull() & (F.col("populacao") > 0))
    sin, cos = cyclic_week("semana_epidemiologica", period=52.0, pi=3.14159)
    return rows.select(
        F.col("casos_notificados").alias("target_casos"), "geocode", "uf", "ano_epidemiologico",
        "semana_epidemiologica", "populacao", *[f"casos_lag{k}" for k in range(1, 5)], "casos_media_4sem",
        F.col("id_temp_media").alias("temp_media"),
        *[F.col(f"inmet_temp_media_lag{k}").alias(f"temp_media_lag{k}") for k in range(1, 5)],
        F.col("id_umidade_media").alias("umidade_media"),
        high_season("semana_epidemiologica").alias("is_alta_temporada"),
        sin.alias("semana_sin"), cos.alias("semana_cos"), "nivel_alerta", "incidencia_100k",
    )


def with_model_features(panel: DataFrame) -> DataFrame:
    """Calendar, place and region features used by the weekly models."""
    sin, cos = cyclic_week("semana_epidemiologica")
    return panel.withColumns({
        "semana_sin": sin, "semana_cos": cos,
        "geocode_bucket": place_bucket("geocode"), "regiao": region_code("uf"),
    })


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any listed column is NULL, NaN or infinite."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return df.filter(cond)


def weekly_training_rows(panel: DataFrame, preset: int = 17) -> DataFrame:
    feats = PRESETS[preset]
    rows = with_model_features(panel)
    return complete_rows(rows, [*feats, "casos_notificados"]).withColumn(
        "label", F.col("casos_notificados").cast("double"))


def hash_split(df: DataFrame, keys: list[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """'test' or 'train' from a hash of (seed, keys) only: stable under any
    partitioning, order or rerun."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 31)) / float(1 << 31)
    return df.withColumn("split", F.when(h < test_share, "test").otherwise("train"))


def period_cutoff(df: DataFrame, share: float = 0.8) -> int:
    """The sorted distinct week key at 0-based index floor(share * n).

    Distinct week keys are bounded by the time axis, so the sorted list is a
    small driver-side value.
    """
    keys = sorted(r[0] for r in df.select((F.col("ano_epidemiologico") * 100 + F.col("semana_epidemiologica"))
                                          .alias("k")).distinct().collect())
    if not keys:
        raise ValueError("no periods to split")
    return keys[min(int(math.floor(share * len(keys))), len(keys) - 1)]


def week_key_col() -> Column:
    return F.col("ano_epidemiologico") * 100 + F.col("semana_epidemiologica")


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: str | None = "split") -> DataFrame:
    """Rows, MAE, RMSE and r2 (1 - SSres / SStot about the group's mean)."""
    err = F.col(label) - F.col(prediction)
    keys = [by] if by else []
    g = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_ssr"),
        F.var_pop(label).alias("_var"),
    )
    r2 = 1 - safe_div(F.col("_ssr"), F.col("_var") * F.col("linhas"))
    return g.select(*keys, "linhas", "mae", "rmse", r2.alias("r2"))


def forest(features: list[str], params: dict = FOREST) -> Pipeline:
    """An unfitted random forest. Each row's place in the trees is kept while they
    grow; otherwise every pass sends all trees to all tasks and walks them again."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error"),
        RandomForestRegressor(featuresCol="features", labelCol="label", cacheNodeIds=True, **params),
    ])


def fit_boosted(train: DataFrame, features: list[str], params: dict, patience: int, impute: bool = False) -> PipelineModel:
    """Boosted trees up to the round that serves the watched rows best.

    `train` has `label` and `_valid`, true for the rows that are watched and not
    learned from. The model starts from the mean label and adds trees fitted to
    what is left to explain, all of them shrunk. It has `maxIter` trees at most
    and ends once the watched rows' mean absolute error has not improved for
    `patience` trees. With `impute`, missing features take the median of all
    training rows and a flag per column, since MLlib trees reject NULLs.

    Trees of one round are grown side by side on samples of rows and features, as
    they can share each pass over the data. A round is as large as leaves its step
    small, and steps as far as its trees would one after the other.
    """
    if train.filter(~F.col("_valid")).isEmpty():
        train = train.withColumn("_valid", F.lit(False))
    stages, columns = [], list(features)
    if impute:
        filled = [f"{c}__f" for c in features]
        stages.append(Imputer(inputCols=features, outputCols=filled, strategy="median"))
        columns = filled + [f"{c}__missing" for c in features]
    stages.append(VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep"))
    prepared = Pipeline(stages=stages).fit(train)
    mean = train.filter(~F.col("_valid")).agg(F.avg("label")).first()[0]
    rows = prepared.transform(train).select("features", "_valid", (F.col("label") - mean).alias("_left")).checkpoint()

    rate = params["stepSize"]
    together = max(1, round(ROUND_STEP / rate))
    step = 1 - (1 - rate) ** together
    forests, best, lowest, before = [], 0, math.inf, None
    errors = (F.avg(F.when(~F.col("_valid"), F.col("_left") * F.col("_left"))), F.avg(F.when(F.col("_valid"), F.abs("_left"))))
    while len(forests) * together < params["maxIter"] and (len(forests) - best) * together < max(patience, together):
        grower = RandomForestRegressor(
            labelCol="_left", predictionCol=f"_trees_{len(forests)}", numTrees=together, maxDepth=params["maxDepth"],
            subsamplingRate=params["subsamplingRate"], featureSubsetStrategy="0.8", bootstrap=False, seed=42 + len(forests))
        grown = grower.fit(rows.filter(~F.col("_valid")))
        before = rows.agg(*errors).first()[0] if before is None else before
        rows = grown.transform(rows).select("features", "_valid", (F.col("_left") - step * F.col(grower.getPredictionCol())).alias("_left")).checkpoint()
        left, watched = rows.agg(*errors).first()
        forests.append((grown, max(before - left, 0.0)))
        before = left
        if watched is None or watched < lowest:
            best, lowest = len(forests), math.inf if watched is None else watched
    forests = forests[:best]
    names = [grown.getPredictionCol() for grown, _ in forests]
    total = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), {mean!r}D + {step!r}D * ({' + '.join(names)}) AS prediction FROM __THIS__")
    model = PipelineModel([*prepared.stages, *(grown for grown, _ in forests), total])
    model.gains = [gain for _, gain in forests]
    return model


def add_missing_flags(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumns({f"{c}__missing": F.col(c).isNull().cast("double") for c in features}).withColumns(
        {c: F.col(c).cast("double") for c in features})


def save_model(model: PipelineModel, path: str, kind: str, features: list[str], metrics: list[dict],
               params: dict) -> None:
    """Pipeline model plus a JSON sidecar: type, ordered features and their
    importances, metrics, parameters and time."""
    model.write().overwrite().save(path)
    meta = {"type": kind, "features": features, "importances": feature_importances(model, features), "metrics": metrics, "params": params,
            "trained_at": datetime.datetime.now(datetime.timezone.utc).isoformat()}
    _active_spark().createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "_vigia_meta"))


def load_model(path: str) -> tuple[PipelineModel, dict]:
    spark = _active_spark()
    meta = json.loads(spark.read.text(os.path.join(path, "_vigia_meta")).first()[0])
    return PipelineModel.load(path), meta


def _active_spark():
    return SparkSession.getActiveSession()


def feature_importances(model: PipelineModel, features: list[str]) -> dict[str, float]:
    """What share each feature's splits have in the fall of the error; all 0
    for a model that never splits. Of a boosted model just fitted."""
    total = dict.fromkeys(features, 0.0)
    grown = [stage for stage in model.stages if hasattr(stage, "featureImportances")]
    for stage, gain in zip(grown, getattr(model, "gains", [1.0] * len(grown)), strict=True):
        for i, value in enumerate(stage.featureImportances.toArray().tolist()):
            # An imputed model has a second column for each feature, its missing flag.
            total[features[i % len(features)]] += gain * value
    whole = sum(total.values())
    return {name: value / whole if whole else 0.0 for name, value in total.items()}


#: Groups of features by what their names contain, tested in this order.
FEATURE_GROUPS = [("casos", "Casos (lag)"), ("inmet", "Clima"), ("semana", "Temporal"), ("ano", "Temporal"), ("", "Geográfico")]


def rank_features(spark: SparkSession, importances: dict[str, float]) -> DataFrame:
    """Importances with their rank, group and the sum over the group."""
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    groups = {name: next(group for part, group in FEATURE_GROUPS if part in name) for name in importances}
    rows = [(name, value, place, groups[name], math.fsum(v for n, v in ranked if groups[n] == groups[name])) for place, (name, value) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "feature string, importancia double, posicao int, grupo string, importancia_grupo double")


def score(model: PipelineModel, rows: DataFrame, clip: bool = True) -> DataFrame:
    """Prediction (floored at 0 when clip) and errors against casos_notificados."""
    pred = model.transform(rows).withColumn(
        "previsto", F.greatest(F.col("prediction"), F.lit(0.0)) if clip else F.col("prediction"))
    real = F.col("casos_notificados")
    erro = real - F.col("previsto")
    return pred.select(
        "geocode", "ano_epidemiologico", "semana_epidemiologica", real.alias("real"), "previsto",
        erro.alias("erro"), F.abs(erro).alias("erro_abs"),
        (100 * safe_div(erro, real.cast("double"))).alias("erro_pct"),
    )


def error_by_group(scored: DataFrame, uf_of_rows: DataFrame) -> DataFrame:
    """Errors by state (MAE, cases), by week (totals, mean error) and by
    region (quartiles of absolute error)."""
    rows = scored.join(uf_of_rows, ["geocode", "ano_epidemiologico", "semana_epidemiologica"], "left")
    nod = F.lit(None).cast("double")
    nol = F.lit(None).cast("bigint")
    by_uf = rows.groupBy(F.col("uf").alias("chave")).agg(
        F.avg("erro_abs").alias("mae"), F.sum("real").cast("bigint").alias("casos")).select(
        F.lit("uf").alias("grupo"), "chave", "mae", "casos", nod.alias("previsto_total"), nod.alias("erro_medio"),
        nod.alias("q1"), nod.alias("mediana"), nod.alias("q3"))
    by_week = rows.groupBy(F.format_string("%d-S%02d", "ano_epidemiologico", "semana_epidemiologica").alias("chave")).agg(
        F.sum("real").cast("bigint").alias("casos"), F.sum("previsto").alias("previsto_total"),
        F.avg("erro").alias("erro_medio")).select(
        F.lit("semana").alias("grupo"), "chave", nod.alias("mae"), "casos", "previsto_total", "erro_medio",
        nod.alias("q1"), nod.alias("mediana"), nod.alias("q3"))
    quartiles = exact_quantiles(rows.select(region_of("uf").alias("chave"), "erro_abs"), "erro_abs", [0.25, 0.5, 0.75], ["chave"])
    regions = rows.select(region_of("uf").alias("chave")).distinct()  # also those without an error
    by_region = regions.join(quartiles.select(F.col("chave").alias("_k"), F.col("quantis").alias("_q")), F.col("chave").eqNullSafe(F.col("_k")), "left").select(
        F.lit("regiao").alias("grupo"), "chave", nod.alias("mae"), nol.alias("casos"), nod.alias("previsto_total"),
        nod.alias("erro_medio"), F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("q3"))
    return by_uf.unionByName(by_week).unionByName(by_region)


def error_distribution(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of errors over [min, max] with bias and spread.

    Bin edges are derived from one aggregate row (bounded), every bin is
    present, and the maximum falls in the last bin.
    """
    rows = scored.filter(F.col("erro").isNotNull())
    st = rows.agg(F.min("erro").alias("lo"), F.max("erro").alias("hi"), F.avg("erro").alias("vies"),
                  F.stddev_pop("erro").alias("desvio"), F.count(F.lit(1)).alias("n")).first()
    spark = scored.sparkSession
    schema = "bin int, lo double, hi double, linhas bigint, vies double, desvio double"
    if not st["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("erro") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("linhas"))
    grid = spark.createDataFrame(
        [(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)], "bin int, lo double, hi double")
    out = grid.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
        F.lit(st["vies"]).cast("double").alias("vies"), F.lit(st["desvio"]).cast("double").alias("desvio"))
    return out.orderBy("bin")


def extreme_predictions(scored: DataFrame) -> DataFrame:
    """The worst underestimates and the best and worst relative errors. A count
    of -1, which feeds send for an unknown one, has no relative error."""
    rel = safe_div(F.col("erro_abs"), F.col("real").cast("double") + 1)
    rows = scored.withColumn("rel", rel)
    tie = [F.asc("geocode"), F.asc("ano_epidemiologico"), F.asc("semana_epidemiologica")]
    cols = ["geocode", "ano_epidemiologico", "semana_epidemiologica", "real", "previsto", "rel"]

    def top(df: DataFrame, name: str, order: list, k: int) -> DataFrame:
        ranked = df.orderBy(*order, *tie).limit(k)
        w = Window.orderBy(*order, *tie)
        return ranked.select(F.lit(name).alias("lista"), F.row_number().over(w).alias("posicao"), *cols)

    return (top(rows, "subestimados", [F.desc("erro")], 5)
            .unionByName(top(rows, "melhores", [F.asc_nulls_last("rel")], 10))
            .unionByName(top(rows.filter(F.col("real") > 50), "piores", [F.desc("rel")], 10)))


def scenario_grid(spark, temps=(20.0, 25.0, 30.0), rains=(0.0, 50.0, 150.0), weeks=(1, 10, 20),
                  populations=(50000.0,), year: int = 2024, region: int = 3, bucket: int = 500) -> DataFrame:
    """Climate what-if scenarios as a table (the given lists are small
    parameters, their product is the grid)."""
    grid = [(float(t), float(p), int(w), float(pop)) for t in temps for p in rains for w in weeks for pop in populations]
    df = spark.createDataFrame(grid, "temperatura double, chuva double, semana int, populacao double")
    sin, cos = cyclic_week("semana")
    rain_factors = [0.9, 1.1, 1.2, 0.8]
    return df.withColumns({
        "inmet_temp_media": F.col("temperatura"), "inmet_precip_tot": F.col("chuva"),
        **{f"inmet_temp_media_lag{k}": F.col("temperatura") - 0.5 * k for k in range(1, 5)},
        **{f"inmet_precip_tot_lag{k}": F.col("chuva") * rain_factors[k - 1] for k in range(1, 5)},
        "semana_epidemiologica": F.col("semana"), "ano_epidemiologico": F.lit(year),
        "semana_sin": sin, "semana_cos": cos, "geocode_bucket": F.lit(bucket), "regiao": F.lit(region),
    })


def score_scenarios(model: PipelineModel, grid: DataFrame) -> DataFrame:
    pred = model.transform(grid).withColumn("previsto", F.greatest(F.col("prediction"), F.lit(0.0)))
    return pred.select("temperatura", "chuva", "semana", "populacao", "previsto",
                       case_risk("previsto").alias("risco"))


def verdict(r2: float | None, fold_sd: float | None, bias: float | None):
    """reliable / good / weak, and whether predictions are unbiased."""
    r2v = F.lit(r2).cast("double")
    sd = F.lit(fold_sd).cast("double")
    b = F.lit(bias).cast("double")
    label = F.when((r2v > 0.9) & (sd < 0.1), "confiavel").when(r2v > 0.7, "bom").otherwise("fraco")
    return [r2v.alias("r2"), sd.alias("desvio_folds"), b.alias("vies"), label.alias("veredito"),
            F.coalesce(b.between(-5, 5), F.lit(False)).alias("sem_vies")]


def structural_grid(spark: SparkSession, density=(50.0, 150.0, 1000.0), loss=(15.0, 35.0, 60.0), sewage=(20.0, 60.0, 95.0), water=(70.0, 95.0),
                    weeks=(10, 30), last_cases: float = 50.0, earlier_cases: float = 45.0, mean_cases: float = 48.0, year: int = 2024) -> DataFrame:
    """What-if scenarios of density and sanitation with the features of the hybrid
    model, for a place with the given recent cases and no unusual weather."""
    grid = list(itertools.product(density, loss, sewage, water, weeks))
    df = spark.createDataFrame(grid, "densidade double, agua_perda double, esgoto double, agua double, semana int")
    sin, cos = cyclic_week("semana")
    known = {
        "densidade_domiciliada": F.col("densidade"), "agua_perda_distribuicao_pct": F.col("agua_perda"), "esgoto_cobertura_total_pct": F.col("esgoto"),
        "agua_cobertura_total_pct": F.col("agua"), "casos_lag1": F.lit(last_cases), **{f"casos_lag{k}": F.lit(earlier_cases) for k in range(2, 5)},
        "casos_media_4sem": F.lit(mean_cases), "semana_sin": sin, "semana_cos": cos, "ano_epidemiologico": F.lit(year)}
    return df.withColumns(known | {c: F.lit(0.0) for c in HYBRID_FEATURES if c.startswith("inmet_")})


def score_structural(model: PipelineModel, grid: DataFrame) -> DataFrame:
    """Weekly incidence and its risk level for each scenario."""
    scored = model.transform(add_missing_flags(grid, HYBRID_FEATURES)).withColumn("previsto", F.greatest(F.col("prediction"), F.lit(0.0)))
    return scored.select("densidade", "agua_perda", "esgoto", "agua", "semana", "previsto", incidence_risk("previsto").alias("risco"))
