"""Weather stations: registry, mapping to municipalities, overrides."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.calendar import week_key
from vigia.functions.numbers import decimal_comma, exact_avg, exact_sum
from vigia.functions.paths import file_name, station_part
from vigia.functions.places import _FOLD_DST, _FOLD_SRC, fold_name, state_of
from vigia.session import shared_dir

EARTH_RADIUS_KM = 6371.0


def places_with_state(places: DataFrame) -> DataFrame:
    """Cleaned directory rows with the state of their geocode."""
    return places.select("geocode", "nome_municipio", state_of("geocode").alias("uf"))


def _matches(stations: DataFrame, places: DataFrame, match_state: bool) -> DataFrame:
    """Every station with the geocodes its names match (NULL when none).

    A left join keeps the station side free of inferred filters, so name
    folding runs once per distinct station name, not once per landed line.
    """
    s = stations.withColumn("_key", fold_name("estacao_nome")).alias("s")
    p = places_with_state(places).withColumn("_key", fold_name("nome_municipio")).alias("p")
    cond = F.col("s._key") == F.col("p._key")
    if match_state:
        cond = cond & (F.col("s.uf") == F.col("p.uf"))
    return s.join(p, cond, "left").select(
        F.col("s.estacao_id").alias("estacao_id"), F.col("s.estacao_nome").alias("estacao_nome"),
        F.col("s.uf").alias("uf"), F.col("p.geocode").alias("geocode"),
    )


def station_map(stations: DataFrame, places: DataFrame, match_state: bool = True) -> DataFrame:
    """Station -> geocode by accent-folded name, within the station's state by
    default. One row per matched station; the smallest matching geocode wins
    over all names seen for the station. Unmatched stations are absent."""
    best = _matches(stations, places, match_state).groupBy("estacao_id").agg(F.min("geocode").alias("geocode"))
    return best.filter(F.col("geocode").isNotNull() & F.col("estacao_id").isNotNull())


def unmapped_stations(stations: DataFrame, places: DataFrame, match_state: bool = True) -> DataFrame:
    """Stations that match no municipality under any of their names."""
    m = _matches(stations, places, match_state)
    unmatched = m.groupBy("estacao_id").agg(F.count("geocode").alias("_hits")).filter(
        (F.col("_hits") == 0) & F.col("estacao_id").isNotNull())
    return stations.join(unmatched, "estacao_id", "left_semi").select("estacao_id", "estacao_nome", "uf").distinct()


def apply_seed(mapping: DataFrame, seed: DataFrame) -> DataFrame:
    """Override the name-based map with literal (estacao_id, geocode) pairs.

    A seeded station takes the seed's geocode (the smallest, when the seed
    lists it twice); other stations keep their mapped geocode.
    """
    seed = seed.groupBy("estacao_id").agg(F.min(F.col("geocode").cast("bigint")).alias("geocode"))
    kept = mapping.join(seed.select("estacao_id"), "estacao_id", "left_anti")
    return kept.unionByName(seed)


def _plain_key(c: str) -> F.Column:
    base = F.translate(F.upper(F.trim(F.col(c))), _FOLD_SRC, _FOLD_DST.upper())
    return F.regexp_replace(base, r"[^A-Z]", "")


def _parse_founding(s: F.Column) -> F.Column:
    """'YYYY-MM-DD', or 'dd/mm/yy' with yy 00-69 in 20yy and 70-99 in 19yy."""
    s = F.trim(s)
    yy = F.substring(s, 7, 2).cast("int")
    century = F.when(yy < 70, F.lit("20")).otherwise(F.lit("19"))
    long_form = F.concat(century, F.substring(s, 7, 2), F.lit("-"), F.substring(s, 4, 2), F.lit("-"), F.substring(s, 1, 2))
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(long_form, "yyyy-MM-dd"))
    )


# header key prefix (plain upper-case letters) -> registry field
HEADER_FIELDS = [
    ("REGIAO", "regiao"),
    ("UF", "uf"),
    ("ESTACAO", "estacao_nome"),
    ("CODIGO", "codigo_wmo"),
    ("LATITUDE", "latitude"),
    ("LONGITUDE", "longitude"),
    ("ALTITUDE", "altitude"),
    ("DATADEFUNDACAO", "data_fundacao"),
]


def station_registry(headers: DataFrame) -> DataFrame:
    """One typed record per station file from its eight metadata lines.

    Keys match by prefix, ignoring accents, case and punctuation; when a key
    occurs twice the lower line wins. Decimal-comma coordinates, two date
    styles; unparsable values are NULL. The station id comes from the file
    name, not the header.
    """
    key = _plain_key("key")
    field = F.lit(None).cast("string")
    for prefix, name in reversed(HEADER_FIELDS):
        field = F.when(key.startswith(prefix), F.lit(name)).otherwise(field)
    tagged = headers.withColumn("_field", field).filter(F.col("_field").isNotNull())
    firsts = tagged.groupBy("file_path", "_field").agg(
        F.min_by(F.trim(F.col("value")), F.col("line_no")).alias("_value")
    )
    wide = firsts.groupBy("file_path").pivot("_field", [n for _, n in HEADER_FIELDS]).agg(F.first("_value"))
    files = headers.select("file_path").distinct()
    wide = files.join(wide, "file_path", "left")
    fname = file_name("file_path")
    return wide.select(
        "file_path",
        station_part(fname, "station").alias("estacao_id"),
        "regiao",
        "uf",
        "estacao_nome",
        "codigo_wmo",
        decimal_comma("latitude", outage=None).alias("latitude"),
        decimal_comma("longitude", outage=None).alias("longitude"),
        decimal_comma("altitude", outage=None).alias("altitude"),
        _parse_founding(F.col("data_fundacao")).alias("data_fundacao"),
    )


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    r1, r2 = F.radians(lat1), F.radians(lat2)
    dlat = r2 - r1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(r1) * F.cos(r2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# Grid levels of the nearest-place search: level k cuts the globe into cells of
# 360 / 2**(GRID_LEVELS - 1 - k) degrees, from about 0.18 degrees (20 km) up to
# 180 degrees, where the 3x3 block around any cell covers the whole sphere.
GRID_LEVELS = 11


def _cell_size(level: int) -> float:
    return 360.0 / 2 ** (GRID_LEVELS - 1 - level)


def _cells(lat: F.Column, lon: F.Column, size: F.Column) -> tuple[F.Column, F.Column]:
    """Grid cell of a point for a cell size in degrees; longitude wraps."""
    n_lat = F.ceil(F.lit(180.0) / size)
    n_lon = F.round(F.lit(360.0) / size).cast("long")
    cl = F.least(F.floor((lat + 90.0) / size), n_lat - 1)
    co = F.pmod(F.floor((lon + 180.0) / size), n_lon)
    return cl, co


def _with_levels(df: DataFrame) -> DataFrame:
    """One copy of each row per grid level, with the level's cell size."""
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(_cell_size(k)).alias("cell_deg"))
                       for k in range(GRID_LEVELS)])
    return df.withColumn("_lv", F.explode(levels)).select("*", "_lv.level", "_lv.cell_deg").drop("_lv")


def _place_cells(places: DataFrame) -> DataFrame:
    """Every place once per grid level with its cell at that level."""
    p = _with_levels(places)
    cl, co = _cells(F.col("p_lat"), F.col("p_lon"), F.col("cell_deg"))
    return p.select("geocode", "p_lat", "p_lon", "level", cl.alias("cl"), co.alias("co"))


def _neighbour_cells(stations: DataFrame) -> DataFrame:
    """Every station once per grid level and per cell of the 3x3 block around
    its own cell at that level (9 x levels rows per station). On the coarsest
    levels neighbours can repeat; the nearest pick is indifferent to repeats."""
    s = _with_levels(stations)
    cl, co = _cells(F.col("s_lat"), F.col("s_lon"), F.col("cell_deg"))
    n_lon = F.round(F.lit(360.0) / F.col("cell_deg")).cast("long")
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (s.withColumn("_cl", cl).withColumn("_co", co)
            .withColumn("_dy", F.explode(steps)).withColumn("_dx", F.explode(steps))
            .select("station_id", "s_lat", "s_lon", "level", "cell_deg",
                    (F.col("_cl") + F.col("_dy")).alias("cl"),
                    F.pmod(F.col("_co") + F.col("_dx"), n_lon).alias("co")))


def _block_reach_km(lat: F.Column, cell_deg: F.Column) -> F.Column:
    """Great-circle distance from a point to anything outside the 3x3 block of
    cells around it: at least one cell of latitude, or the distance to the
    meridian one cell away in longitude. Infinite once the block is the globe."""
    s = F.radians(cell_deg)
    lat_r = F.abs(F.radians(lat))
    lon_reach = F.when(cell_deg <= 90.0, F.asin(F.cos(lat_r) * F.sin(s))).otherwise(F.lit(math.pi / 2) - lat_r)
    reach = F.lit(EARTH_RADIUS_KM) * F.least(s, lon_reach)
    return F.when(cell_deg >= 180.0, F.lit(float("inf"))).otherwise(reach)


def _closest(cands: DataFrame) -> DataFrame:
    """Nearest candidate per station; ties go to the smaller geocode."""
    best = cands.groupBy("station_id").agg(
        F.min(F.struct(F.col("dist_km"), F.col("geocode"))).alias("_b"))
    return best.select("station_id", F.col("_b.geocode").alias("geocode"), F.col("_b.dist_km").alias("dist_km"))


def _candidates(blocks: DataFrame, cells: DataFrame) -> DataFrame:
    return blocks.join(cells, ["level", "cl", "co"]).withColumn(
        "dist_km", haversine_km("s_lat", "s_lon", "p_lat", "p_lon"))


def nearest_place(stations: DataFrame, places: DataFrame) -> DataFrame:
    """Exact nearest place by great-circle distance for every station.

    ``stations`` has (station_id, latitude, longitude), ``places`` has
    (geocode, latitude, longitude); rows without coordinates take no part.
    Returns (station_id, geocode, dist_km), one row per station with a
    position, or no row when ``places`` has no position at all.

    Hierarchical grid, no pairs of all stations with all places: (1) per
    station, the finest level whose 3x3 block around the station holds any
    place, found by joining block cells to per-cell place counts; (2) the
    nearest place in that block gives an upper bound d on the true distance;
    (3) the finest level whose block reaches at least d around the station
    holds every place within d, so the nearest place of that block is exact.
    Candidates per station stay local to its neighbourhood; the block grows
    only as far as the nearest place is.
    """
    s = (stations.select("station_id", F.col("latitude").cast("double").alias("s_lat"),
                         F.col("longitude").cast("double").alias("s_lon"))
         .filter(F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull()))
    p = (places.select("geocode", F.col("latitude").cast("double").alias("p_lat"),
                       F.col("longitude").cast("double").alias("p_lon"))
         .filter(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull() & F.col("geocode").isNotNull()))
    cells = _place_cells(p)
    blocks = _neighbour_cells(s)
    counts = cells.groupBy("level", "cl", "co").count()
    first = (blocks.join(counts, ["level", "cl", "co"], "left_semi")
             .groupBy("station_id").agg(F.min("level").alias("level")))
    near = _closest(_candidates(blocks.join(first, ["station_id", "level"], "left_semi"), cells))
    reach = F.lit(GRID_LEVELS - 1)
    for k in reversed(range(GRID_LEVELS)):
        reach = F.when(_block_reach_km(F.col("s_lat"), F.lit(_cell_size(k))) >= F.col("dist_km"), F.lit(k)).otherwise(reach)
    exact_level = (s.join(near.select("station_id", "dist_km"), "station_id")
                   .join(first, "station_id")
                   .select("station_id", F.greatest(F.col("level"), reach).alias("level")))
    return _closest(_candidates(blocks.join(exact_level, ["station_id", "level"], "left_semi"), cells))


def usable_position() -> F.Column:
    """Both coordinates are given and on the globe."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def station_positions(registry: DataFrame) -> DataFrame:
    """One position per station id from its registry records: the coordinates
    of its latest file (by path) that has usable ones."""
    located = registry.filter(usable_position() & F.col("estacao_id").isNotNull())
    latest = located.groupBy("estacao_id").agg(
        F.max_by(F.struct("latitude", "longitude", "estacao_nome", "uf"), F.col("file_path")).alias("_p"))
    return latest.select("estacao_id", "_p.estacao_nome", "_p.uf", "_p.latitude", "_p.longitude")


def fallback_station_map(positions: DataFrame, name_map: DataFrame, place_positions: DataFrame) -> DataFrame:
    """Station -> geocode: the name match where there is one, else the nearest
    place by great-circle distance.

    ``positions`` from :func:`station_positions`, ``name_map`` from
    :func:`station_map`, ``place_positions`` has (geocode, latitude,
    longitude). One row per positioned station: (estacao_id, estacao_nome,
    uf, geocode_nome, geocode_proximo, distancia_proximo_km, geocode,
    metodo). The nearest place is computed for every station, so a name match
    can be compared with geography; ``geocode`` takes the name match first and
    ``metodo`` says which rule gave it (``nome``, ``distancia``, or NULL when
    neither did).
    """
    near = nearest_place(positions.withColumnRenamed("estacao_id", "station_id"), place_positions)
    near = near.select(F.col("station_id").alias("estacao_id"), F.col("geocode").alias("geocode_proximo"),
                       F.col("dist_km").alias("distancia_proximo_km"))
    named = name_map.select("estacao_id", F.col("geocode").alias("geocode_nome"))
    out = positions.join(named, "estacao_id", "left").join(near, "estacao_id", "left")
    return out.select(
        "estacao_id", "estacao_nome", "uf", "geocode_nome", "geocode_proximo", "distancia_proximo_km",
        F.coalesce("geocode_nome", "geocode_proximo").alias("geocode"),
        F.when(F.col("geocode_nome").isNotNull(), F.lit("nome"))
         .when(F.col("geocode_proximo").isNotNull(), F.lit("distancia")).alias("metodo"))


#: Grid levels searched one after the other for the nearest reporting station:
#: cells of 1.4, 5.6 and 22.5 degrees, then half the globe.
SEARCH_LEVELS = (2, 4, 6, 9)


def station_weeks(readings: DataFrame) -> DataFrame:
    """Mean temperature and rain per station and week of hourly silver weather;
    weeks without a temperature are left out."""
    weeks = readings.groupBy("estacao_id", week_key("data_medicao").alias("semana_chave")).agg(
        exact_avg("temperatura_c").alias("temp_media"), exact_sum("precipitacao_mm").alias("precip_tot"))
    return weeks.where("temp_media is not null and estacao_id is not null and semana_chave is not null")


def climate_of_nearest_station(weeks: DataFrame, positions: DataFrame, places: DataFrame) -> DataFrame:
    """Weekly climate of every place from the nearest station that reports in that week.

    ``weeks`` as from :func:`station_weeks`, ``positions`` has (estacao_id,
    latitude, longitude), ``places`` (geocode, latitude, longitude). One row per
    place and per week in which any positioned station reports; ties go to the
    smaller station id. As stations fall silent and return, a place's station changes.

    Places look in the 3x3 cells around them first, and only place-weeks that
    find no station within the reach of these look in the next coarser grid. So
    no place meets all stations unless all others are silent or far away.
    """
    spark, folder = weeks.sparkSession, shared_dir(weeks.sparkSession, "nearest-climate")
    located = weeks.join(positions.select("estacao_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")), "estacao_id")
    located.write.parquet(f"{folder}/stations")
    located = spark.read.parquet(f"{folder}/stations")
    # Weeks are bounded by the time axis.
    keys = sorted(r[0] for r in located.select("semana_chave").distinct().collect())
    todo = places.select("geocode", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                         F.explode(F.array(*map(F.lit, keys)).cast("array<int>")).alias("semana_chave"))
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    found = []
    for level in SEARCH_LEVELS:
        size = F.lit(_cell_size(level))
        row, column = _cells(F.col("s_lat"), F.col("s_lon"), size)
        around = (located.withColumn("dy", F.explode(steps)).withColumn("dx", F.explode(steps))
                  .select("*", (row + F.col("dy")).alias("row"), F.pmod(column + F.col("dx"), F.round(360 / size).cast("long")).alias("column")))
        row, column = _cells(F.col("p_lat"), F.col("p_lon"), size)
        near = todo.withColumn("row", row).withColumn("column", column).join(around, ["semana_chave", "row", "column"], "left")
        distance = haversine_km("p_lat", "p_lon", "s_lat", "s_lon")
        station = F.when(distance <= _block_reach_km(F.col("p_lat"), size), F.struct(distance.alias("distancia_km"), "estacao_id", "temp_media", "precip_tot"))
        (near.groupBy("geocode", "p_lat", "p_lon", "semana_chave").agg(F.min(station).alias("nearest")).write.parquet(f"{folder}/level-{level}"))
        searched = spark.read.parquet(f"{folder}/level-{level}")
        found.append(searched.where("nearest is not null").select("geocode", "semana_chave", "nearest.*"))
        todo = searched.where("nearest is null").drop("nearest")
    return reduce(DataFrame.union, found).select("geocode", "semana_chave", "estacao_id", "distancia_km", "temp_media", "precip_tot")
