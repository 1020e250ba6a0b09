"""Scalar helpers on small rows built here, against plain Python."""

import datetime

from pyspark.sql import functions as F

from vigia.functions import calendar, labels, numbers, paths, places


def _one(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_int_from_text(spark):
    got = _one(spark, numbers.int_from_text("x"), ["12", " 12", "12.0", "", None, "-1", "abc", "2.5", "-2.5"])
    assert got == [12, 12, 12, None, None, -1, None, 3, -3]


def test_decimal_comma(spark):
    got = _one(spark, numbers.decimal_comma("x"), ["23,4", ",8", "-,3", "0", "-9999", "", None, "x"])
    assert got == [23.4, 0.8, -0.3, 0.0, None, None, None, None]


def _epi_key(d: datetime.date) -> int:
    wed = d + datetime.timedelta(days=3 - (d.isoweekday() % 7))
    return wed.year * 100 + (wed.timetuple().tm_yday - 1) // 7 + 1


def test_epi_week_key_every_day(spark):
    start = datetime.date(2018, 12, 1)
    days = [start + datetime.timedelta(days=i) for i in range(365 * 8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(calendar.epi_week_key("d")).collect()]
    assert got == [_epi_key(d) for d in days]
    # Known anchors: 2019-12-29 starts 2020 week 1; 2024-12-29 starts 2025 week 1.
    assert _epi_key(datetime.date(2019, 12, 29)) == 202001
    assert _epi_key(datetime.date(2024, 12, 29)) == 202501


def test_legacy_week_key(spark):
    got = _one(spark, calendar.legacy_week_key("x"), [datetime.date(2024, 12, 30), datetime.date(2021, 1, 1)], "x date")
    assert got == [202401, 202153]


def test_fold_name(spark):
    nfd = "São Paulo"  # decomposed form, made up for the test
    got = _one(spark, places.fold_name("x"), ["São Paulo", "  SAO PAULO ", nfd, "Olho-d'Água"])
    assert got == ["sao paulo", "sao paulo", "sao paulo", "olho-d'agua"]


def test_state_and_region(spark):
    df = spark.createDataFrame([(3550308,), (9900001,), (None,)], "g bigint")
    rows = df.select(places.state_of("g").alias("uf")).select("uf", places.region_of("uf")).collect()
    assert [tuple(r) for r in rows] == [("SP", "Sudeste"), (None, None), (None, None)]


def test_format_br(spark):
    got = _one(spark, labels.format_br("x", 0), [1234567.9, -1234.5, None], "x double")
    assert got == ["1.234.567", "-1.234", "N/A"]
    got = _one(spark, labels.format_br("x", 1), [1234.55, 0.25, None], "x double")
    assert got == ["1.234,6", "0,3", "N/A"]


def test_reading_date_and_hour(spark):
    got = _one(spark, paths.reading_date("x"), ["2024/01/07", "2024-01-07", "2024/02/30", "Data", None])
    assert got == [datetime.date(2024, 1, 7), datetime.date(2024, 1, 7), None, None, None]
    got = _one(spark, paths.reading_hour("x"), ["1300 UTC", "13:00", "Hora UTC", "130 UTC"])
    assert got == [1300, 1300, None, None]


def test_station_parts(spark):
    name = "INMET_N_TO_A000_OLHO-D'AGUA DAS FLORES - AEROPORTO_03-01-2023_A_07-05-2023.CSV"
    df = spark.createDataFrame([(name,)], "x string")
    r = df.select(*[paths.station_part("x", p).alias(p) for p in ("region", "uf", "station", "name", "start")]).first()
    assert tuple(r) == ("N", "TO", "A000", "OLHO-D'AGUA DAS FLORES - AEROPORTO", "03-01-2023")


def test_place_bucket_is_stable(spark):
    import hashlib

    got = _one(spark, places.place_bucket("x"), [3550308], "x bigint")
    assert got == [int(hashlib.md5(b"3550308").hexdigest()[:8], 16) % 1000]


def test_safe_div_never_fails(spark):
    got = _one(spark, numbers.safe_div(F.col("x"), F.lit(0.0)), [1.0], "x double")
    assert got == [None]


def test_epi_week_start_inverts_key(spark):
    start = datetime.date(2019, 12, 29)
    sundays = [start + datetime.timedelta(days=7 * i) for i in range(320)]
    df = spark.createDataFrame([(d,) for d in sundays], "d date")
    back = df.select(calendar.epi_week_start(calendar.epi_week_key("d")).alias("s"), "d").collect()
    assert all(r["s"] == r["d"] for r in back)


def test_numbers_with_type_letters_are_not_numbers(spark):
    from vigia.functions.numbers import decimal_comma, int_from_text

    texts = ["12d", "12f", "0x1p3", "NaN", " 12.0 ", "1e2", "-,3", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select(int_from_text("t").alias("n"), decimal_comma("t").alias("d")).orderBy("i").collect()
    assert [r.n for r in got] == [None, None, None, None, 12, 100, None, None, None]
    assert [r.d for r in got] == [None, None, None, None, 12.0, 100.0, -0.3, None, None]


def test_last_value_of_a_repeated_path_key_holds(spark):
    from vigia.operators.ingest import file_manifest

    files = spark.createDataFrame([("data/silver/x/ano=1/uf=AC/ano=2/f.parquet",)], "path string").selectExpr("path", "timestamp'2024-01-01' modification_time")
    assert file_manifest(files).first().partitions == {"uf": "AC", "ano": "2"}
