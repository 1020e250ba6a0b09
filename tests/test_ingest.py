"""Recorded responses, request plans and load decisions on made-up rows."""

import datetime

from tables import table

from vigia.operators import ingest as ing

NOON = datetime.datetime(2025, 3, 1, 12)
LOG = "fetch_id long, geocode long, disease string, year int, http_status int, body string, outcome string, bytes long, latency_ms double"


def test_case_payloads(spark):
    ok = {"geocode": 1100015, "disease": "dengue", "year": 2025, "http_status": 200}
    log = table(
        spark, LOG, ok | {"fetch_id": 1, "body": "SE,casos,data_iniSE,casos_est\r\n202502, 12,2025-01-05,12.5\r\n\r\n,3.0,,\r\n"},
        ok | {"fetch_id": 2, "body": "data_iniSE,SE,casos\n"}, ok | {"fetch_id": 3, "body": "<html>busy</html>"}, ok | {"fetch_id": 4, "body": "[]"},
        ok | {"fetch_id": 5, "http_status": 500, "body": "data_iniSE,SE,casos\n2025-01-05,202502,1"}, ok | {"fetch_id": 6},
        ok | {"fetch_id": 7, "body": "data_iniSE,SE\n2025-01-05,202502"})
    rows = [tuple(r) for r in ing.parse_case_payloads(log).orderBy("line_no").collect()]
    assert rows == [(1, 1, 1100015, "dengue", 2025, datetime.date(2025, 1, 5), 202502, 12, 12.5, None, None), (1, 2, 1100015, "dengue", 2025, None, None, 3, None, None, None)]
    assert {r.fetch_id: r.valid for r in ing.case_payload_status(log).collect()} == {1: True, 2: False, 3: False, 4: False, 7: False}


def test_population_payloads(spark):
    body = '[{"V": "Valor"}, {"V": "%s"}, {"V": "77"}]'
    rows = [(1, 10, 2024, 0, 200, body % "1.234.567"), (2, 10, 2024, 1, 200, body % "..."), (3, 10, 2024, 1, 200, '[{"V": "Valor"}, {"V": "-"}]'), (4, 10, 2024, 9, 500, body % "5"),
            (5, 20, 2024, 0, 200, '[{"V": "1"}]'), (6, 20, 2024, 0, 200, '[{"V": "Val'), (7, 30, 2022, 0, 200, body % "8"), (8, 30, 2022, 0, 200, body % "9")]
    responses = spark.createDataFrame([(i, g, y, NOON + datetime.timedelta(hours=h), s, b) for i, g, y, h, s, b in rows],
                                      "request_id long, geocode long, year int, requested_at timestamp_ntz, http_status int, body string")
    assert sorted(tuple(r) for r in ing.parse_population_payloads(responses).collect()) == [(10, 2024, 77, "IBGE_SIDRA_6579", 2), (30, 2022, 9, "IBGE_SIDRA_6579", 8)]


def test_only_missing_files_are_fetched(spark):
    places = table(spark, "geocode long", {"geocode": 1}, {"geocode": 2})
    path = "data/bronze/infodengue/municipios/disease={}/year=2024/1.csv"
    landed = table(spark, "path string", {"path": path.format("dengue")}, {"path": path.format("chikungunya").replace("1.csv", "2.csv")})
    plan = ing.plan_case_fetches(places, landed, [2023, 2024])
    assert sorted((r.geocode, r.year) for r in plan.collect()) == [(1, 2023), (2, 2023), (2, 2024)]
    assert {tuple(r)[2:6] for r in plan.collect()} == {("dengue", "csv", 1, 53)}


def test_windows_cover_a_year_once(spark):
    stations = table(spark, "estacao_id string", {"estacao_id": "A001"}, {"estacao_id": "A001"})
    rows = [tuple(r)[1:] for r in ing.plan_date_windows(stations, 2024).orderBy("window_index").collect()]
    assert rows[0] == (1, datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)) and rows[-1][2] == datetime.date(2024, 12, 31)
    assert all(b[1] == a[2] + datetime.timedelta(1) and b[0] == a[0] + 1 for a, b in zip(rows, rows[1:]))


def test_metrics(spark):
    log = table(spark, LOG, {"outcome": "success", "bytes": 10, "latency_ms": 4.0}, {"outcome": "error", "latency_ms": 8.0}, {"outcome": "skipped"}, {"outcome": "success", "bytes": 5})
    assert tuple(ing.ingest_metrics(log).first()) == (2, 1, 1, 3, 15, 6.0, 4.0, 8.0)
    assert tuple(ing.ingest_metrics(log.limit(0)).first()) == (0, 0, 0, 0, 0, None, None, None)


def test_load_decisions(spark):
    late = NOON + datetime.timedelta(1)
    files = spark.createDataFrame([(p, "t", NOON) for p in ("new", "same", "changed", "failed")], "path string, table_name string, modification_time timestamp_ntz")
    ledger = spark.createDataFrame([("same", NOON, "ok"), ("same", late, "ok"), ("same", NOON, "ok"), ("changed", late, "ok"), ("failed", NOON, "error"), ("gone", NOON, "ok")],
                                   "file_path string, modified_time timestamp_ntz, status string")
    assert {r.path: r.action for r in ing.load_actions(files, ledger).collect()} == {"new": "load", "same": "skip", "changed": "replace", "failed": "load"}
    assert {r.action for r in ing.load_actions(files, ledger, "full").collect()} == {"load"}
