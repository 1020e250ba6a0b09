"""The refresh of the case landing. All figures are made up."""

import datetime
import os

import pytest
from vigia.plans.ingest import refresh_case_landing

DAYS = [datetime.datetime(2025, 3, d) for d in range(1, 10)]
HEADER = "data_iniSE,SE,casos,casos_est\n"


@pytest.fixture
def lines(spark):
    path = "bronze/infodengue/municipios/disease=dengue/year=2025/{}.csv"
    rows = [(path.format(place), day, line, datetime.date(2025, 1, 5), 202502, casos, 1.0, None, None) for place, day, line, casos in [
        (1100001, DAYS[3], 1, " 12"), (1100001, DAYS[3], 2, "3.0"), (1100002, DAYS[3], 1, ""), (1100003, DAYS[3], 1, "4"), (1100004, DAYS[3], 1, "5")]]
    return spark.createDataFrame(rows, "file_path string, file_modified timestamp_ntz, line_no int, data_iniSE date, SE int, casos string, casos_est double, casos_est_min double, casos_est_max double")


def log(spark, *rows):
    full = [(fetch, place, "dengue", 2025, first, 53, day, 200, body) for fetch, place, first, day, body in rows]
    return spark.createDataFrame(full, "fetch_id long, geocode long, disease string, year int, ew_start int, ew_end int, started_at timestamp_ntz, http_status int, body string")


def test_refreshing_twice_changes_nothing(spark, odd, tmp_path):
    runs = [sorted(map(str, refresh_case_landing(spark, odd, str(tmp_path / "landing")).collect())) for _ in range(2)]
    assert runs[0] and runs[0] == runs[1]
