"""Column profiles, key-column detection and the hash holdout split on rows
built here."""

import random

import pandas as pd

from vigia.operators.directory import detect_key_columns
from vigia.operators.ml import hash_split
from vigia.operators.stats import describe


def _values(seed=3, n=5000):
    rnd = random.Random(seed)
    # heavy ties at zero, a long tail and NULLs, as weekly case counts have
    return [None if rnd.random() < 0.05 else (0 if rnd.random() < 0.4 else int(rnd.expovariate(0.01)))
            for _ in range(n)]


def test_approximate_quartiles_within_rank_bound(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    row = describe(df, "x", approx=True).first()
    exact = describe(df, "x").first()
    xs = sorted(v for v in vals if v is not None)
    n = len(xs)
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert q in xs
        lo, hi = xs.index(q) + 1, n - xs[::-1].index(q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (p, q)
    s = pd.Series(xs, dtype="float64")
    assert row.contagem == exact.contagem == n
    assert abs(row.media - s.mean()) < 1e-9 and abs(row.desvio - s.std()) < 1e-9
    assert (row.minimo, row.maximo) == (s.min(), s.max())
    assert abs(exact.q50 - s.quantile(0.5)) < 1e-9 and abs(exact.q25 - s.quantile(0.25)) < 1e-9


def test_key_columns_by_header(spark):
    df = spark.createDataFrame(
        [("35", "3500001", "3500001", "Alfa", "ALFA")],
        "uf string, `Código Município Completo` string, `codigo_municipio_completo` string, "
        "`Nome_Município` string, `nome_municipio` string")
    assert tuple(detect_key_columns(df).first()) == ("codigo_municipio_completo", "nome_municipio")


def test_key_columns_by_content(spark):
    rows = [(1, "SP", " 3500001 ", "Alfa"), (2, "SP", "3500002", "Beta"), (3, "RJ", "33", "Gama"),
            (4, "RJ", None, None), (5, "MG", "3100001", "Delta")]
    df = spark.createDataFrame(rows, "n int, sigla string, cod string, cidade string")
    assert tuple(detect_key_columns(df).first()) == ("cod", "cidade")
    # exactly half 7-digit values is not more than half: no code column
    half = spark.createDataFrame([("1234567", "ab"), ("12", "ab")], "c string, d string")
    assert tuple(detect_key_columns(half).first()) == (None, "c")


def test_hash_split_is_stable_and_sized(spark):
    rows = [(g, y, w) for g in range(100) for y in (2023, 2024) for w in range(1, 101)]
    df = spark.createDataFrame(rows, "geocode bigint, ano int, semana int")
    keys = ["geocode", "ano", "semana"]
    a = {tuple(r[:3]): r.split for r in hash_split(df, keys).collect()}
    b = {tuple(r[:3]): r.split for r in hash_split(df.repartition(7).orderBy("semana"), keys).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.02
    c = {tuple(r[:3]): r.split for r in hash_split(df, keys, seed=7).collect()}
    assert c != a
