"""Model operators on rows built here: held-out accuracy on a known signal,
save/load round trip and the error histogram."""

import random
import statistics

from pyspark.sql import functions as F

from vigia.operators import ml


def _rows(spark, n=800, missing=0.0, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.uniform(0, 10), rnd.uniform(0, 10)
        label = 10 * a + 5 * b + rnd.gauss(0, 1)
        rows.append((i, None if rnd.random() < missing else a, b, label))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, label double")
    return ml.hash_split(df, ["id"], 0.25)


def test_forest_learns_held_out_signal(spark):
    rows = _rows(spark)
    params = {**ml.FOREST, "numTrees": 30, "maxDepth": 8}
    model = ml.forest(["a", "b"], params).fit(rows.filter(F.col("split") == "train"))
    m = {r.split: r for r in ml.regression_metrics(model.transform(rows)).collect()}
    assert m["test"].linhas > 100
    assert m["test"].r2 > 0.9


def test_kept_places_do_not_change_the_forest(spark):
    rows = _rows(spark, 200)
    kept = ml.forest(["a", "b"], {**ml.FOREST, "numTrees": 5})
    walked = kept.copy({kept.getStages()[-1].cacheNodeIds: False})
    assert kept.getStages()[-1].getCacheNodeIds() and not walked.getStages()[-1].getCacheNodeIds()
    assert kept.fit(rows).stages[-1].toDebugString.split("\n")[1:] == walked.fit(rows).stages[-1].toDebugString.split("\n")[1:]


def test_boosted_keeps_the_best_rounds(spark, tmp_path):
    rows = ml.add_missing_flags(_rows(spark, missing=0.1), ["a", "b"]).withColumn("_valid", F.col("id") % 5 == 0)
    train = rows.filter(F.col("split") == "train")
    params = {"maxIter": 60, "maxDepth": 4, "stepSize": 0.15, "subsamplingRate": 0.8}
    model = ml.fit_boosted(train, ["a", "b"], params, patience=4, impute=True)
    assert 2 <= len(model.gains) <= 30
    m = {r.split: r for r in ml.regression_metrics(model.transform(rows)).collect()}
    # rows without ``a`` keep only ``b``'s share of the signal, so the bar is lower
    assert m["test"].r2 > 0.75
    importances = ml.feature_importances(model, ["a", "b"])
    assert importances["a"] > importances["b"] > 0 and abs(sum(importances.values()) - 1) < 1e-9
    ml.save_model(model, str(tmp_path / "boosted"), "boosted_trees", ["a", "b"], [], params)
    loaded, meta = ml.load_model(str(tmp_path / "boosted"))
    assert meta["importances"] == importances
    assert [r.prediction for r in loaded.transform(rows).orderBy("id").collect()] == [r.prediction for r in model.transform(rows).orderBy("id").collect()]


def test_every_tree_is_shrunk(spark):
    """One round moves the prediction from the mean by the rate only."""
    rows = spark.createDataFrame([(float(i % 2), 10.0 * (i % 2)) for i in range(100)], "a double, label double").withColumn("_valid", F.lit(False))
    model = ml.fit_boosted(rows, ["a"], {"maxIter": 1, "maxDepth": 3, "stepSize": 0.3, "subsamplingRate": 1.0}, patience=5)
    assert {round(r.prediction, 6) for r in model.transform(rows).collect()} == {3.5, 6.5}


def test_ranked_features(spark):
    rows = ml.rank_features(spark, {"casos_lag1": 0.5, "semana_sin": 0.2, "densidade": 0.0, "agua": 0.2, "inmet_x": 0.1}).collect()
    assert [tuple(r) for r in rows] == [
        ("casos_lag1", 0.5, 1, "Casos (lag)", 0.5), ("agua", 0.2, 2, "Geográfico", 0.2), ("semana_sin", 0.2, 3, "Temporal", 0.2),
        ("inmet_x", 0.1, 4, "Clima", 0.1), ("densidade", 0.0, 5, "Geográfico", 0.2)]


def test_saved_model_predicts_the_same(spark, tmp_path):
    rows = _rows(spark, n=300)
    params = {**ml.FOREST, "numTrees": 10, "maxDepth": 5}
    model = ml.forest(["a", "b"], params).fit(rows)
    path = str(tmp_path / "forest")
    ml.save_model(model, path, "random_forest", ["a", "b"], [{"split": "test", "r2": 1.0}], params)
    loaded, meta = ml.load_model(path)
    assert meta["features"] == ["a", "b"] and meta["type"] == "random_forest"
    a = sorted((r.id, r.prediction) for r in model.transform(rows).collect())
    b = sorted((r.id, r.prediction) for r in loaded.transform(rows).collect())
    assert a == b


def test_error_histogram(spark):
    errs = [-4.0, -1.0, 0.0, 0.5, 2.0, 6.0, 6.0, None]
    df = spark.createDataFrame([(e,) for e in errs], "erro double")
    out = ml.error_distribution(df, bins=5).collect()
    vals = [e for e in errs if e is not None]
    assert [r.bin for r in out] == [1, 2, 3, 4, 5]
    assert sum(r.linhas for r in out) == len(vals)
    assert out[-1].linhas == 2 and out[0].linhas == 1
    assert abs(out[0].vies - statistics.mean(vals)) < 1e-9
    assert abs(out[0].desvio - statistics.pstdev(vals)) < 1e-9
    assert (out[0].lo, out[-1].hi) == (-4.0, 6.0)
