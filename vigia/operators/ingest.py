"""Ingest: recorded API responses, request plans, file manifests and the
load ledger, all as table operations."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.numbers import int_from_text, safe_double
from vigia.functions.paths import file_number, folder_value, folder_year

CASE_FIELDS = ["data_iniSE", "SE", "casos", "casos_est", "casos_est_min", "casos_est_max"]
POPULATION_SOURCE = "IBGE_SIDRA_6579"


def _lines(body: Column) -> Column:
    """Non-empty lines of a text body (CR LF or LF)."""
    return F.filter(F.split(body, r"\r?\n"), lambda line: line != "")


def _field(line: Column, idx: Column) -> Column:
    """Field idx (1-based, 0 = column absent) of a comma line; '' is NULL."""
    v = F.when(idx > 0, F.try_element_at(F.split(line, ","), idx))
    return F.when(v != "", v)


def case_payloads(log: DataFrame) -> DataFrame:
    """One row per response with status 200: its lines, header positions
    and whether the body is a valid case CSV."""
    rows = log.filter((F.col("http_status") == 200) & F.col("body").isNotNull()).withColumn("_lines", _lines(F.col("body")))
    header = F.split(F.try_element_at("_lines", F.lit(1)), ",")
    rows = rows.withColumns({f"_i_{c}": F.array_position(header, c).cast("int") for c in CASE_FIELDS})
    rows = rows.withColumn("_data", F.when(F.size("_lines") > 1, F.slice("_lines", 2, F.size("_lines"))).otherwise(
        F.array().cast("array<string>")))
    has_cols = (F.col("_i_data_iniSE") > 0) & (F.col("_i_SE") > 0) & (F.col("_i_casos") > 0)
    some_row = F.exists("_data", lambda line: _field(line, F.col("_i_SE")).isNotNull()
                        & _field(line, F.col("_i_data_iniSE")).isNotNull())
    valid = (F.length("body") >= 10) & has_cols & some_row
    return rows.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_case_payloads(log: DataFrame) -> DataFrame:
    """Weekly rows of every valid case-feed body, all lines kept."""
    rows = case_payloads(log).filter("valid")
    exploded = rows.select("*", F.posexplode("_data").alias("_pos", "_line"))

    def f(name: str) -> Column:
        return _field(F.col("_line"), F.col(f"_i_{name}"))

    return exploded.select(
        "fetch_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "geocode", "disease", "year",
        F.try_to_date(f("data_iniSE"), "yyyy-MM-dd").alias("data_iniSE"),
        int_from_text(f("SE")).alias("SE"), int_from_text(f("casos")).alias("casos"),
        safe_double(f("casos_est")).alias("casos_est"), safe_double(f("casos_est_min")).alias("casos_est_min"),
        safe_double(f("casos_est_max")).alias("casos_est_max"),
    )


def case_payload_status(log: DataFrame) -> DataFrame:
    """Per response with status 200: valid or not."""
    return case_payloads(log).select("fetch_id", "geocode", "disease", "year", "valid")


#: A municipality's year of one disease, which is fetched and landed as a whole.
PLACE_YEAR = ["disease", "year", "geocode"]
WEEKLY_VALUES = ["line_no", "data_iniSE", "SE", "casos", "casos_est", "casos_est_min", "casos_est_max"]


def landed_place_years(lines: DataFrame) -> DataFrame:
    """Current landed case lines by place-year, with the time of their file as `versao`."""
    path = F.col("file_path")
    return lines.select(
        folder_value(path, "disease").alias("disease"), folder_year(path).alias("year"), file_number(path).alias("geocode"),
        *(int_from_text("casos").alias(c) if c == "casos" else c for c in WEEKLY_VALUES),
        F.lit(None).cast("bigint").alias("fetch_id"), F.col("file_modified").cast("timestamp_ntz").alias("versao"))


def fetched_place_years(log: DataFrame) -> DataFrame:
    """Lines of the valid responses to requests for whole years, with the time
    of the request as `versao`. A response for some weeks only can't stand for a year."""
    whole = log.filter((F.col("ew_start") == 1) & (F.col("ew_end") == 53))
    times = whole.select("fetch_id", F.col("started_at").cast("timestamp_ntz").alias("versao"))
    return parse_case_payloads(whole).join(times, "fetch_id").select(
        "disease", "year", F.col("geocode").cast("bigint").alias("geocode"), *WEEKLY_VALUES, "fetch_id", "versao")


def newest_place_years(versions: DataFrame) -> DataFrame:
    """Lines of the newest version of each place-year. At equal times a response
    beats a file, and the later response the earlier one."""
    version = F.struct("versao", "fetch_id")  # NULL, as for files, comes first
    newest = versions.groupBy(*PLACE_YEAR).agg(F.max(version).alias("_newest"))
    same = [versions[c].eqNullSafe(newest[c]) for c in PLACE_YEAR]
    return versions.join(newest, [*same, F.struct(versions["versao"], versions["fetch_id"]) == F.col("_newest")], "left_semi")


def parse_population_payloads(responses: DataFrame) -> DataFrame:
    """One population per (geocode, year): the latest usable response wins
    (greatest requested_at, then request_id)."""
    arr = F.from_json(F.col("body"), "array<map<string,string>>")

    def usable(m: Column) -> Column:
        return F.regexp_replace(m["V"], r"[.,]", "").rlike("^[0-9]+$")

    rows = responses.filter(F.col("http_status") == 200).withColumn("_arr", arr).filter(F.size("_arr") > 1)
    rows = rows.withColumn("_v", F.try_element_at(F.filter(F.slice("_arr", 2, F.size("_arr") - 1), usable), F.lit(1))["V"])
    rows = rows.filter(F.col("_v").isNotNull()).withColumn(
        "population", F.regexp_replace("_v", r"[.,]", "").try_cast("bigint"))
    best = rows.groupBy("geocode", "year").agg(F.max_by(
        F.struct("population", "request_id"), F.struct("requested_at", "request_id")).alias("b"))
    return best.select("geocode", "year", "b.population", F.lit(POPULATION_SOURCE).alias("source"), "b.request_id")


def landing_path(disease: Column | str, year: Column, geocode: Column,
                 prefix: str = "data/bronze/infodengue/municipios") -> Column:
    d = F.lit(disease) if isinstance(disease, str) else disease
    return F.concat(F.lit(f"{prefix}/disease="), d, F.lit("/year="), year.cast("string"), F.lit("/"),
                    geocode.cast("string"), F.lit(".csv"))


def plan_case_fetches(places: DataFrame, landed: DataFrame, years: Iterable[int] = range(2020, 2026),
                      disease: str = "dengue") -> DataFrame:
    """Every (place, year) whose case file has not landed, with request
    parameters. Years are a small literal list exploded per place."""
    years = [int(y) for y in years]
    todo = places.select("geocode", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    todo = todo.withColumn("_path", landing_path(disease, F.col("year"), F.col("geocode")))
    todo = todo.join(landed.select(F.col("path").alias("_path")), "_path", "left_anti")
    return todo.select(
        "geocode", "year", F.lit(disease).alias("disease"), F.lit("csv").alias("format"),
        F.lit(1).alias("ew_start"), F.lit(53).alias("ew_end"), F.col("year").alias("ey_start"),
        F.col("year").alias("ey_end"),
    )


def year_windows(year: int, span_days: int = 31) -> list[tuple[int, datetime.date, datetime.date]]:
    """Inclusive windows [d, min(d + span, 31 Dec)] covering one year."""
    out, start, last = [], datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    while start <= last:
        end = min(start + datetime.timedelta(days=span_days), last)
        out.append((len(out) + 1, start, end))
        start = end + datetime.timedelta(days=1)
    return out


def plan_date_windows(stations: DataFrame, year: int = 2024) -> DataFrame:
    """Request windows for every station (a dozen literal windows exploded
    per station row)."""
    wins = F.array(*[F.struct(F.lit(i).alias("window_index"), F.lit(s).alias("window_start"),
                              F.lit(e).alias("window_end")) for i, s, e in year_windows(year)])
    return stations.select("estacao_id").distinct().select("estacao_id", F.explode(wins).alias("w")).select(
        "estacao_id", "w.window_index", "w.window_start", "w.window_end")


def ingest_metrics(log: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return log.agg(
        F.count_if(o == "success").alias("successes"), F.count_if(o == "skipped").alias("skips"),
        F.count_if(o == "error").alias("errors"), F.count_if(F.coalesce(o != "skipped", F.lit(True))).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.avg("latency_ms").alias("latency_mean_ms"), F.min("latency_ms").alias("latency_min_ms"),
        F.max("latency_ms").alias("latency_max_ms"),
    )


def norm_name(c: Column) -> Column:
    """Trimmed, non [0-9a-zA-Z_] characters to '_', lower-cased."""
    return F.lower(F.regexp_replace(F.trim(c), r"[^0-9a-zA-Z_]", "_"))


GOLD_FLAT = ["paineis", "reports", "dashboards"]


def file_manifest(files: DataFrame, layers: list[str] | None = None) -> DataFrame:
    """Loadable files with layer, dataset, target table and path partitions."""
    rows = files.filter(F.col("path").endswith(".parquet") | F.col("path").endswith(".csv"))
    segs = F.split("path", "/")
    rows = rows.withColumn("_s", segs).withColumn("_i", F.array_position("_s", "data").cast("int"))
    layer = F.when(F.col("_i") > 0, F.try_element_at("_s", F.col("_i") + 1))
    raw_ds = F.when(F.col("_i") > 0, F.try_element_at("_s", F.col("_i") + 2))
    fname = F.try_element_at("_s", F.lit(-1))
    stem = F.regexp_replace(fname, r"\.[^.]*$", "")
    is_file = (F.col("_i") + 2) == F.size("_s")
    dataset = F.when(is_file | ((layer == "gold") & raw_ds.isin(GOLD_FLAT)), stem).otherwise(raw_ds)
    rows = rows.withColumn("layer", layer).withColumn("dataset", dataset)
    later = F.when(F.size("_s") > F.col("_i") + 2, F.slice("_s", F.col("_i") + 3, F.size("_s"))).otherwise(
        F.array().cast("array<string>"))
    kv = F.transform(F.filter(later, lambda s: s.contains("=")), lambda s: F.struct(
        norm_name(F.substring_index(s, "=", 1)).alias("k"),
        F.substr(s, F.instr(s, "=") + 1).alias("v")))
    # Of a key that the path repeats, the last value holds.
    last = F.filter(kv, lambda e, i: ~F.exists(F.slice(kv, i + 2, F.size(kv)), lambda later: later["k"] == e["k"]))
    out = rows.select(
        "path", "layer", "dataset", norm_name(F.concat_ws("_", "layer", "dataset")).alias("table_name"),
        F.map_from_entries(last).alias("partitions"), F.col("modification_time").cast("timestamp_ntz"),
    )
    if layers:
        out = out.filter(F.col("layer").isin(list(layers)))
    return out


def load_actions(manifest: DataFrame, ledger: DataFrame, mode: str = "incremental") -> DataFrame:
    """Per listed file: skip (loaded at this version), replace (loaded at an
    older version) or load; full mode loads everything."""
    if mode == "full":
        return manifest.select("path", "table_name", "modification_time", F.lit("load").alias("action"))
    if mode != "incremental":
        raise ValueError(f"unknown mode {mode!r}")
    ok = ledger.filter(F.col("status") == "ok")
    exact = ok.select(F.col("file_path").alias("path"), F.col("modified_time").cast("timestamp_ntz").alias("modification_time")) \
        .distinct().withColumn("_same", F.lit(True))
    seen = ok.select(F.col("file_path").alias("path")).distinct().withColumn("_seen", F.lit(True))
    rows = manifest.join(exact, ["path", "modification_time"], "left").join(seen, "path", "left")
    action = F.when(F.col("_same"), "skip").when(F.col("_seen"), "replace").otherwise("load")
    return rows.select("path", "table_name", "modification_time", action.alias("action"))
