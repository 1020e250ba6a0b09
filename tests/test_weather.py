"""Station files, their registry and hourly readings on made-up lines."""

import datetime

from tables import table

from vigia.operators import quality as q
from vigia.operators import stations as st
from vigia.operators.weather import daily_weather, readings_wide

FOLDER = "bronze/inmet/2024/"
FILE = "INMET_{}_{}_{}_{}_01-01-2024_A_31-12-2024.CSV"


def test_registry(spark):
    path = FOLDER + FILE.format("N", "RO", "A001", "VILA")
    lines = [(path, 1, "REGIÃO:", " N "), (path, 2, "UF:", "RO"), (path, 3, "Estação:", " Vila Nova"), (path, 4, "CODIGO (WMO):", "81234"), (path, 5, "LATITUDE:", "-12,5"),
             (path, 6, "LONGITUDE:", "n/d"), (path, 7, "LATITUDE:", "99"), (path, 8, "DATA DE FUNDAÇÃO:", "07/03/69"), ("x.csv", 1, "OTHER:", "1"),
             ("y.csv", 1, "DATA DE FUNDACAO (YYYY-MM-DD):", "1970-02-03"), ("z.csv", 1, "DATA DE FUNDACAO:", "07/03/70")]
    rows = {r.file_path: r for r in st.station_registry(spark.createDataFrame(lines, "file_path string, line_no int, key string, value string")).collect()}
    r = rows[path]
    assert (r.estacao_id, r.regiao, r.uf, r.estacao_nome, r.codigo_wmo, r.latitude, r.longitude, r.altitude) == ("A001", "N", "RO", "Vila Nova", "81234", -12.5, None, None)
    assert [rows[p].data_fundacao for p in (path, "y.csv", "z.csv", "x.csv")] == [datetime.date(2069, 3, 7), datetime.date(1970, 2, 3), datetime.date(1970, 3, 7), None]


def test_stations_without_a_place(spark):
    stations = spark.createDataFrame([("A1", "SAO JOSE", "RO"), ("A1", "OTHER", "RO"), ("A2", "SAO JOSE", "AC"), ("A3", "NOWHERE", "RO"), ("A3", "NOWHERE - AEROPORTO", "RO")],
                                     "estacao_id string, estacao_nome string, uf string")
    places = table(spark, "geocode long, nome_municipio string", {"geocode": 1100015, "nome_municipio": "São José"})
    assert sorted(tuple(r) for r in st.unmapped_stations(stations, places).collect()) == [("A2", "SAO JOSE", "AC"), ("A3", "NOWHERE", "RO"), ("A3", "NOWHERE - AEROPORTO", "RO")]
    assert {r.estacao_id for r in st.unmapped_stations(stations, places, match_state=False).collect()} == {"A3"}
    seeded = st.apply_seed(st.station_map(stations, places), table(spark, "estacao_id string, geocode long", {"estacao_id": "A1", "geocode": 9}, {"estacao_id": "A1", "geocode": 8}, {"estacao_id": "A3", "geocode": 7}))
    assert sorted(tuple(r) for r in seeded.collect()) == [("A1", 8), ("A3", 7)]


def test_wide_readings_keep_every_dated_line(spark, sf001):
    path = FOLDER + FILE.format("N", "RO", "A001", "VILA")
    schema = spark.read.parquet(f"{sf001}/weather_readings.parquet").schema
    line = {"file_path": path, "data": "2024/01/02", "hora_utc": "1300 UTC", "temperatura_do_ar_bulbo_seco_horaria_c": ",8", "precipitacao_total_horario_mm": "-9999"}
    lines = [line | {"line_no": 10}, line | {"line_no": 11}, line | {"line_no": 12, "data": "2024-01-02", "hora_utc": "13:00", "temperatura_do_ar_bulbo_seco_horaria_c": "-,3"},
             line | {"line_no": 9, "data": "Data"}, {"file_path": path, "line_no": 13}, line | {"line_no": 14, "hora_utc": "noon"}]
    rows = readings_wide(spark.createDataFrame([tuple(x.get(c) for c in schema.names) for x in lines], schema)).collect()
    assert sorted(r.temperatura_do_ar_bulbo_seco_horaria_c for r in rows) == [-0.3, 0.8, 0.8]
    assert {(r.estacao_id, r.ano, r.hora_utc, r.data_medicao, r.precipitacao_total_horario_mm) for r in rows} == {("A001", 2024, 1300, datetime.date(2024, 1, 2), None)}


def test_daily_weather_takes_one_line_per_hour(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/weather_readings.parquet").schema
    old, new = (FOLDER + f"INMET_N_RO_A001_{name}_{day}-01-2024_A_31-12-2024.CSV" for name, day in (("VILA", "01"), ("ZONA", "02")))
    rain, heat, most = "precipitacao_total_horario_mm", "temperatura_do_ar_bulbo_seco_horaria_c", "temperatura_maxima_na_hora_ant_aut_c"
    lines = [{"file_path": old, "line_no": 10, "data": "2024/01/02", "hora_utc": "1300 UTC", rain: "9", heat: "99", most: "99"},
             {"file_path": new, "line_no": 10, "data": "2024/01/02", "hora_utc": "1300 UTC", rain: "1,5", heat: "20", most: "22,5"},
             {"file_path": old, "line_no": 11, "data": "2024/01/02", "hora_utc": "1400 UTC", rain: "2", heat: "30", most: "-9999"},
             {"file_path": old, "line_no": 12, "data": "2024/01/03", "hora_utc": "0000 UTC"}]
    rows = {r.data_medicao.day: r for r in daily_weather(spark.createDataFrame([tuple(x.get(c) for c in schema.names) for x in lines], schema)).collect()}
    r = rows[2]
    assert (r.estacao_nome, r.regiao, r.ano, r.mes, r.horas, r.temperatura_c, r.temperatura_max_c, r.precipitacao_mm, r.temperatura_min_c) == ("ZONA", "N", 2024, 1, 2, 25.0, 22.5, 3.5, None)
    assert (rows[3].estacao_nome, rows[3].horas, rows[3].precipitacao_mm) == ("VILA", 1, None)


def test_weather_rules(spark):
    day = datetime.date(2024, 1, 1)
    good = {"uf": "RO", "data_medicao": day, "temperatura_c": 20.0, "ano": 2024}
    silver = table(spark, "uf string, data_medicao date, temperatura_c double, ano int", good, good | {"uf": ""}, good | {"uf": None, "data_medicao": None}, good | {"temperatura_c": 50.5}, good | {"temperatura_c": None, "ano": None}, good | {"ano": 1999})
    assert [tuple(r) for r in q.check_weather(silver).collect()] == [("Total rows > 0", 0, True), ("No NULL UF", 2, False), ("No NULL Date", 1, False), ("Valid Temp Range (-10 to 50)", 1, False), ("Valid Year", 2, False)]
    assert q.check_weather(silver.limit(0)).first().failures == 1


def test_file_names_that_the_pattern_misses(spark):
    names = [FILE.format("NE", "BA", "A1", "X"), FILE.format("N", "RO", "A2", "X"), "notes.txt"]
    lines = spark.createDataFrame([(FOLDER + n,) for n in [*names, names[1]]], "file_path string")
    assert sorted(r.filename for r in q.audit_filenames(lines).collect()) == sorted(names[1:])


def test_null_profile(spark):
    df = table(spark, "a int, b string", {"a": 1}, {"a": 2, "b": "x"}, {}, {"a": 4})
    assert [tuple(r) for r in q.null_profile(df).collect()] == [("a", "int", 1, 25.0), ("b", "string", 3, 75.0)]
    assert {r.pct_nulos for r in q.null_profile(df.limit(0)).collect()} == {0.0}
