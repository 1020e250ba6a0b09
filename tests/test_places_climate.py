"""Climate of the nearest reporting station against a comparison of all pairs."""

import math
import random

from vigia.operators.stations import climate_of_nearest_station


def distance(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_equals_brute_force(spark):
    rng = random.Random(6)
    stations = {f"A{i:03}": (rng.uniform(-33, 5), rng.uniform(-73, -35)) for i in range(40)}
    stations |= {"B001": (-10.0, 179.9), "B002": (89.0, 10.0), "B003": stations["A001"]}
    places = {i: (rng.uniform(-33, 5), rng.uniform(-73, -35)) for i in range(60)} | {100: (-10.0, -179.9), 101: (-89.5, 100.0), 102: stations["A001"]}
    weeks = [(s, w, rng.uniform(10, 30), rng.choice([None, 5.0])) for s in stations for w in (202401, 202402, 202403) if rng.random() < 0.4]
    weeks += [("A005", 202404, 20.0, 1.0), ("unplaced", 202405, 20.0, 1.0)]  # one station alone; one without a position
    found = climate_of_nearest_station(
        spark.createDataFrame(weeks, "estacao_id string, semana_chave int, temp_media double, precip_tot double"),
        spark.createDataFrame([(s, *at) for s, at in stations.items()], "estacao_id string, latitude double, longitude double"),
        spark.createDataFrame([(p, *at) for p, at in places.items()], "geocode long, latitude double, longitude double")).collect()
    rows = {(r.geocode, r.semana_chave): r for r in found}
    assert len(found) == len(rows) == 4 * len(places)
    for (place, week), r in rows.items():
        away, station, temperature, rain = min((round(distance(places[place], stations[s]), 9), s, t, p or 0) for s, w, t, p in weeks if w == week and s in stations)
        assert (r.estacao_id, r.temp_media, r.precip_tot or 0) == (station, temperature, rain)
        assert math.isclose(r.distancia_km, away, abs_tol=1e-6)
