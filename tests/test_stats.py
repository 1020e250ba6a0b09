"""Statistics against brute-force pandas on small rows built here (ties and NULLs included)."""

import random

import pandas as pd
import pytest

from vigia.operators import stats


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1.0, 5.0, 2.0), (2.0, 5.0, None), (2.0, 3.0, 1.0), (4.0, 1.0, 1.0), (None, 2.0, 7.0),
            (7.0, 9.0, 1.0), (7.0, 9.0, 3.0), (0.0, 4.0, 2.0)]
    return spark.createDataFrame(data, "y double, a double, b double"), pd.DataFrame(data, columns=["y", "a", "b"])


def test_spearman_matches_pandas(rows):
    df, pdf = rows
    got = {r["coluna"]: (r["pares"], r["rho"]) for r in stats.spearman(df, "y", ["a", "b"]).collect()}
    for c in ("a", "b"):
        pair = pdf[["y", c]].dropna()
        want = pair["y"].rank().corr(pair[c].rank())
        assert got[c][0] == len(pair)
        assert got[c][1] == pytest.approx(want)


def test_describe_matches_pandas(rows):
    df, pdf = rows
    r = stats.describe(df, "a").first()
    s = pdf["a"].dropna()
    assert r["contagem"] == len(s) and r["media"] == pytest.approx(s.mean())
    assert r["desvio"] == pytest.approx(s.std())
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx(tuple(s.quantile([0.25, 0.5, 0.75])))


def test_pearson_and_constant(spark, rows):
    df, pdf = rows
    r = stats.correlation_table(df, [("y", "a")], [()], []).first()
    pair = pdf[["y", "a"]].dropna()
    assert r["pares"] == len(pair) and r["r"] == pytest.approx(pair["y"].corr(pair["a"]))
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, z double")
    assert stats.correlation_table(const, [("x", "z")], [()], []).first()["r"] is None


def test_linear_fit(rows):
    df, pdf = rows
    r = stats.linear_fit(df, "a", "y").first()
    pair = pdf[["a", "y"]].dropna()
    import numpy as np

    slope, intercept = np.polyfit(pair["a"], pair["y"], 1)
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)


def test_quantile_bins_right_closed(spark):
    data = [(float(v), float(v) * 10) for v in range(1, 9)]
    df = spark.createDataFrame(data, "d double, inc double")
    out = stats.quantile_bin_means(df, "d", 4, ["q1", "q2", "q3", "q4"], "inc").collect()
    assert [r["faixa"] for r in out] == ["q1", "q2", "q3", "q4"]
    edges = pd.Series([v for v, _ in data]).quantile([0, 0.25, 0.5, 0.75, 1]).tolist()
    first = [i for v, i in data if edges[0] <= v <= edges[1]]
    assert out[0]["incidencia_media"] == pytest.approx(sum(first) / len(first))


def test_band_means_lowest_edge_excluded(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 2.0), (20.0, 4.0), (90.0, 8.0), (None, 16.0)], "c double, inc double")
    out = {r["faixa"]: r["incidencia_media"] for r in stats.band_means(df, "c", [0, 20, 50, 80, 100], list("abcd"), "inc").collect()}
    assert out == {"a": 3.0, "b": None, "c": None, "d": 8.0}


@pytest.mark.parametrize("accuracy", [3, 10000])
def test_exact_quantiles_match_pandas(spark, accuracy):
    """Also where the approximate cuts are far off."""
    rng = random.Random(8)
    data = [(rng.choice(["a", "b", None]), rng.choice([0.0, 0.0, 1.0, rng.gauss(5, 3), None])) for _ in range(3000)] + [("one", 4.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    df, pdf = spark.createDataFrame(data, "g string, v double").repartition(5), pd.DataFrame(data, columns=["g", "v"])
    probs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    found = {r.g: r.quantis for r in stats.exact_quantiles(df, "v", probs, ["g"], accuracy).collect()}
    assert set(found) == {"a", "b", None, "one", "two"}
    for group, quantiles in found.items():
        own = pdf[pdf["g"].isna() if group is None else pdf["g"] == group]["v"]
        assert quantiles == pytest.approx(own.quantile(probs).tolist())
    assert stats.quantiles_of(df, "v", probs) == pytest.approx(pdf["v"].quantile(probs).tolist())
    assert stats.quantiles_of(df.limit(0), "v", [0.5]) == [None]
