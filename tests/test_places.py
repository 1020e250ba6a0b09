"""Nearest place by great-circle distance against a brute-force scan."""

import math
import random

from vigia.operators.stations import EARTH_RADIUS_KM, fallback_station_map, nearest_place


def _km(a, b, c, d):
    r1, r2 = math.radians(a), math.radians(c)
    x = math.sin((r2 - r1) / 2) ** 2 + math.cos(r1) * math.cos(r2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(x)))


def _brute(stations, places):
    out = {}
    for sid, a, b in stations:
        if a is None or b is None:
            continue
        out[sid] = min((_km(a, b, c, d), g) for g, c, d in places if c is not None and d is not None)
    return out


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(11)
    stations = [(f"S{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(200)]
    # odd rows: poles, the antimeridian from both sides, a missing coordinate, a repeated position
    stations += [("NP", 90.0, 0.0), ("SP", -90.0, 45.0), ("E", 0.2, 179.99), ("W", 0.2, -179.99),
                 ("NULL", None, 10.0), ("DUP", -15.0, -47.0)]
    places = [(1000 + i, rnd.uniform(-33, 5), rnd.uniform(-74, -34)) for i in range(150)]
    places += [(7, 0.0, -179.95), (8, 85.0, 120.0), (9, None, 0.0), (10, -15.0, -47.0), (11, -15.0, -47.0)]
    sdf = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    pdf = spark.createDataFrame(places, "geocode long, latitude double, longitude double")
    got = {r.station_id: (r.dist_km, r.geocode) for r in nearest_place(sdf, pdf).collect()}
    want = _brute(stations, places)
    assert set(got) == set(want)
    for sid, (dist, geocode) in want.items():
        assert got[sid][1] == geocode, sid
        assert abs(got[sid][0] - dist) < 1e-6, sid
    assert got["DUP"] == (0.0, 10)


def test_no_places_gives_no_rows(spark):
    sdf = spark.createDataFrame([("A", 1.0, 2.0)], "station_id string, latitude double, longitude double")
    pdf = spark.createDataFrame([], "geocode long, latitude double, longitude double")
    assert nearest_place(sdf, pdf).count() == 0


def test_fallback_prefers_name_match(spark):
    positions = spark.createDataFrame(
        [("A", "ALFA", "SP", -23.0, -46.0), ("B", "BETA", "SP", -22.0, -47.0)],
        "estacao_id string, estacao_nome string, uf string, latitude double, longitude double")
    name_map = spark.createDataFrame([("A", 3500002)], "estacao_id string, geocode long")
    places = spark.createDataFrame([(3500001, -22.1, -47.1), (3500002, -30.0, -50.0)],
                                   "geocode long, latitude double, longitude double")
    rows = {r.estacao_id: r for r in fallback_station_map(positions, name_map, places).collect()}
    assert (rows["A"].geocode, rows["A"].metodo, rows["A"].geocode_proximo) == (3500002, "nome", 3500001)
    assert (rows["B"].geocode, rows["B"].metodo, rows["B"].geocode_nome) == (3500001, "distancia", None)
    assert abs(rows["B"].distancia_proximo_km - _km(-22.0, -47.0, -22.1, -47.1)) < 1e-6
