"""Silver and gold tables, quality checks and diagnostics as jobs over a
folder of landed tables.

The ``build_*`` jobs write their table under the shared checkpoint folder and
return it from there; ``vigia.plans.pipeline`` has the same tables as lazy plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.labels import format_br
from vigia.operators import panels as panel_ops
from vigia.operators import quality as q
from vigia.operators import reports as rep
from vigia.operators import sanitation as san_ops
from vigia.operators import stations as station_ops
from vigia.operators import weather as weather_ops
from vigia.operators.cases import warehouse_cases
from vigia.operators.directory import detect_key_columns as detect_columns
from vigia.operators.windows import forward_fill
from vigia.plans import pipeline as P
from vigia.session import shared_dir
from vigia.sinks.writers import stored
from vigia.sources.landing import dengue_lines
from vigia.sources.tables import read_table

FILL_COLUMNS = ["agua_cobertura_total_pct", "esgoto_cobertura_total_pct", "agua_perda_distribuicao_pct",
                "densidade_domiciliada"]


WEEK_ORDER = ["geocode", "ano_epidemiologico", "semana_epidemiologica"]


def merge_case_refresh(spark: SparkSession, root: str) -> DataFrame:
    return P.current_cases(spark, root)


def clean_directory(spark: SparkSession, root: str) -> DataFrame:
    return P.places(spark, root)


def build_silver_cases(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.silver_cases(spark, root), shared_dir(spark, "silver-cases"), ["uf", "ano_epidemiologico"])


def build_silver_weather(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.silver_weather(spark, root), shared_dir(spark, "silver-weather"), ["uf", "ano"])


def build_station_registry(spark: SparkSession, root: str) -> DataFrame:
    return station_ops.station_registry(read_table(spark, root, "station_file_headers"))


def build_station_map(spark: SparkSession, root: str, match_state: bool = True) -> DataFrame:
    return stored(P.station_map(spark, root, match_state), shared_dir(spark, "station-map"))


def unmapped_stations(spark: SparkSession, root: str, match_state: bool = True) -> DataFrame:
    return station_ops.unmapped_stations(P.stations(spark, root), P.places(spark, root), match_state)


def station_readings_wide(spark: SparkSession, root: str) -> DataFrame:
    return weather_ops.readings_wide(read_table(spark, root, "weather_readings"))


def build_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.weekly_panel(spark, root), shared_dir(spark, "weekly-panel"), ["uf"], WEEK_ORDER)


def build_weekly_panel_legacy(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.weekly_panel(spark, root, calendar="legacy"), shared_dir(spark, "weekly-panel-legacy"), ["uf"], WEEK_ORDER)


def build_warehouse_obt(spark: SparkSession, root: str) -> DataFrame:
    cases = warehouse_cases(P.current_cases(spark, root), P.places(spark, root), P.state_names(spark, root))
    readings = weather_ops.hourly_extremes(read_table(spark, root, "weather_readings"))
    climate = panel_ops.weekly_climate(readings, P.station_map(spark, root), extremes=True)
    return stored(panel_ops.warehouse_panel(cases, climate), shared_dir(spark, "warehouse-panel"), ["uf"], WEEK_ORDER)


def build_annual_panel(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.annual_panel(spark, root), shared_dir(spark, "annual-panel"))


def build_annual_panel_full(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.annual_panel_full(spark, root), shared_dir(spark, "annual-panel-full"))


def build_hybrid_panel(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.hybrid_panel(spark, root), shared_dir(spark, "hybrid-panel"), ["uf"], WEEK_ORDER)


def build_place_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return panel_ops.place_snapshot(P.silver_cases(spark, root), P.silver_sanitation(spark, root), P.state_names(spark, root))


def forward_fill_sanitation(spark: SparkSession, root: str, columns: list[str] = FILL_COLUMNS) -> DataFrame:
    annual = P.annual_panel(spark, root)
    filled = forward_fill(annual, columns, ["id_municipio"],
                          [F.col("ano").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in columns]])
    return filled.select("id_municipio", "ano", *columns)


def build_silver_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.silver_sanitation(spark, root), shared_dir(spark, "silver-sanitation"))


def build_silver_census(spark: SparkSession, root: str) -> DataFrame:
    return stored(P.silver_census(spark, root), shared_dir(spark, "silver-census"))


def sanitation_bands(spark: SparkSession, root: str) -> DataFrame:
    return san_ops.sanitation_bands(P.silver_sanitation(spark, root))


def filter_sanitation(spark: SparkSession, root: str, regiao: str | None = None,
                      esgoto=(0.0, 100.0), perda=(0.0, 100.0)) -> DataFrame:
    return san_ops.filter_sanitation(P.annual_panel(spark, root), regiao, esgoto, perda)


def check_cases(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return q.enforce(q.check_cases(P.silver_cases(spark, root)), strict)


def check_weather(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return q.enforce(q.check_weather(P.silver_weather(spark, root)), strict)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    from vigia.operators.ml import feature_table

    return stored(feature_table(P.weekly_panel(spark, root)), shared_dir(spark, "feature-table"))


def list_failed_rows(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """All rows that break a warehouse assertion, written to the `quarantine`
    table (by default a new one) to be corrected or held back."""
    from vigia.operators.ml import feature_table

    folder = shared_dir(spark, "assertions")
    # Silver and panel are built once, though several assertions read them.
    P.silver_cases(spark, root).write.parquet(f"{folder}/silver")
    silver = spark.read.parquet(f"{folder}/silver")
    panel_ops.weekly_panel(silver, P.weekly_climate(spark, root)).write.parquet(f"{folder}/panel")
    panel = spark.read.parquet(f"{folder}/panel")
    out = quarantine or f"{folder}/quarantine"
    q.failed_rows(dengue_lines(P.current_cases(spark, root)), silver, panel, feature_table(panel)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def assertion_failures(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of rows that break the five warehouse assertions."""
    counts = list_failed_rows(spark, root).groupBy("assertion").count()
    names = spark.createDataFrame([(name,) for name in q.ASSERTIONS], "assertion string")
    return names.join(counts, "assertion", "left").select("assertion", F.coalesce("count", F.lit(0)).alias("failures"))


def validate_contract(spark: SparkSession, root: str) -> DataFrame:
    return q.validate_contract(P.hybrid_panel(spark, root))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    weekly = panel_ops.join_coverage(P.weekly_panel(spark, root), "weekly_panel", "inmet_temp_media")
    hybrid = panel_ops.join_coverage(P.hybrid_panel(spark, root), "hybrid_panel", "agua_cobertura_total_pct")
    return weekly.unionByName(hybrid)


def null_profile(spark: SparkSession, root: str, table: DataFrame | None = None) -> DataFrame:
    return q.null_profile(table if table is not None else P.weekly_panel(spark, root))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of silver cases, silver weather and the station map;
    three one-row aggregates placed side by side."""
    cases = P.silver_cases(spark, root).agg(
        F.count(F.lit(1)).alias("casos_linhas"), F.count_distinct("geocode").alias("casos_geocodes"),
        F.min("data_inicio_semana").alias("casos_data_min"), F.max("data_inicio_semana").alias("casos_data_max"),
        F.avg("casos_notificados").alias("casos_media"), F.lit(1).alias("_k"))
    wx = P.silver_weather(spark, root).agg(
        F.count(F.lit(1)).alias("clima_linhas"), F.count_distinct("estacao_id").alias("clima_estacoes"),
        F.min("data_medicao").alias("clima_data_min"), F.max("data_medicao").alias("clima_data_max"),
        F.avg("temperatura_c").alias("clima_temp_media"), F.lit(1).alias("_k"))
    mp = P.station_map(spark, root).agg(
        F.count(F.lit(1)).alias("mapa_linhas"), F.count_distinct("geocode").alias("mapa_geocodes"), F.lit(1).alias("_k"))
    return cases.join(wx, "_k").join(mp, "_k").drop("_k")


def key_overlap(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Distinct places on the case side and the mapped-climate side, their
    overlap, and the shared places with most case rows."""
    silver = P.silver_cases(spark, root).filter(F.col("geocode").isNotNull())
    left = silver.groupBy("geocode").agg(F.count(F.lit(1)).alias("_rows"))
    right = panel_ops.geocode_readings(P.silver_weather(spark, root), P.station_map(spark, root)) \
        .select("geocode").distinct()
    common = left.join(right, "geocode", "left_semi")
    counts = left.agg(F.count(F.lit(1)).alias("n_esquerda"), F.lit(1).alias("_k")).join(
        right.agg(F.count(F.lit(1)).alias("n_direita"), F.lit(1).alias("_k")), "_k")
    ranked = common.orderBy(F.desc("_rows"), F.asc("geocode")).limit(k)
    top = ranked.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_rows")).alias("o"), F.col("geocode")))).alias("_top"),
        F.lit(1).alias("_k"),
    ).join(common.agg(F.count(F.lit(1)).alias("n_comum"), F.lit(1).alias("_k")), "_k")
    return counts.join(top, "_k").select(
        "n_esquerda", "n_direita", "n_comum", F.transform("_top", lambda s: s["geocode"]).alias("top_comuns"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    return q.scan_secrets(read_table(spark, root, "documents"))


def detect_key_columns(spark: SparkSession, root: str) -> DataFrame:
    return detect_columns(read_table(spark, root, "municipality_directory"))


def audit_filenames(spark: SparkSession, root: str, pattern: str = r"INMET_[A-Z]{2}_([A-Z]{2})_") -> DataFrame:
    return q.audit_filenames(read_table(spark, root, "weather_readings"), pattern)


def split_random_holdout(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    from vigia.operators.ml import hash_split

    panel = P.weekly_panel(spark, root)
    return hash_split(panel, ["geocode", "ano_epidemiologico", "semana_epidemiologica"], test_share, seed).select(
        "geocode", "ano_epidemiologico", "semana_epidemiologica", "split")


def format_report_numbers(spark: SparkSession, root: str) -> DataFrame:
    k = rep.panel_kpis(P.weekly_panel(spark, root))
    return k.select(
        format_br("total_casos", 0).alias("total_casos"), format_br("media_semanal", 1).alias("media_semanal"),
        format_br("n_municipios", 0).alias("n_municipios"), format_br("precip_media", 1).alias("precip_media"),
    )


HEADER_FIELDS = ["data", "hora_utc", *[
    "precipitacao_total_horario_mm", "pressao_atmosferica_estacao_mb", "pressao_max_hora_ant_mb",
    "pressao_min_hora_ant_mb", "radiacao_global_kj_m2", "temperatura_do_ar_bulbo_seco_horaria_c",
    "temperatura_ponto_orvalho_c", "temperatura_maxima_na_hora_ant_aut_c", "temperatura_minima_na_hora_ant_aut_c",
    "umidade_rel_max_hora_ant_pct", "umidade_rel_min_hora_ant_pct", "umidade_relativa_do_ar_horaria_pct",
    "vento_direcao_horaria_graus", "vento_rajada_maxima_m_s", "vento_velocidade_horaria_m_s"]]


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column names for every raw header found in the station files, in the
    three naming styles, flagging names that collide within a file."""
    from pyspark.sql import Window

    from vigia.functions.names import STYLES, normalize_header
    from vigia.functions.paths import file_name

    lines = read_table(spark, root, "weather_readings")
    headers = lines.filter(F.lower(F.trim("data")) == "data").select(
        file_name("file_path").alias("filename"),
        F.posexplode(F.array(*[F.col(c) for c in HEADER_FIELDS])).alias("posicao", "original"),
    ).filter(F.col("original").isNotNull()).distinct()
    styled = headers.select("filename", (F.col("posicao") + 1).alias("posicao"), "original",
                            F.explode(F.array(*[F.struct(F.lit(s).alias("estilo"), normalize_header("original", s)
                                                         .alias("coluna")) for s in STYLES])).alias("n"))
    styled = styled.select("filename", "posicao", "original", "n.estilo", "n.coluna")
    w = Window.partitionBy("filename", "estilo", "coluna")
    return styled.withColumn("colide", F.size(F.collect_set("original").over(w)) > 1)


def station_seed_overrides(spark: SparkSession, root: str) -> DataFrame:
    """The name-based station map with the hand-kept pairs taking precedence."""
    return station_ops.apply_seed(P.station_map(spark, root), read_table(spark, root, "station_seed"))


def nearest_place(spark: SparkSession, root: str) -> DataFrame:
    """Every station's nearest municipality, and the one it is given: the name match where there is one."""
    headers = read_table(spark, root, "station_file_headers")
    positions = station_ops.station_positions(station_ops.station_registry(headers))
    named = station_ops.station_map(weather_ops.station_names(headers), P.places(spark, root))
    seats = read_table(spark, root, "place_positions").filter(station_ops.usable_position())
    return station_ops.fallback_station_map(positions, named, seats).select(
        "estacao_id", "geocode", "geocode_proximo", F.col("distancia_proximo_km").alias("distancia_km"))


def fill_municipal_climate(spark: SparkSession, root: str) -> DataFrame:
    """A weekly climate series for every municipality, stored as a table."""
    positions = station_ops.station_positions(station_ops.station_registry(read_table(spark, root, "station_file_headers")))
    seats = read_table(spark, root, "place_positions").filter(station_ops.usable_position())
    out = shared_dir(spark, "municipal-climate")
    station_ops.climate_of_nearest_station(station_ops.station_weeks(P.silver_weather(spark, root)), positions, seats).write.parquet(out)
    return spark.read.parquet(out)


def build_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per station as a warehouse table, partitioned by day."""
    days = weather_ops.daily_weather(read_table(spark, root, "weather_readings"))
    return stored(days, shared_dir(spark, "daily-weather"), ["data_medicao"], ["estacao_id", "uf"])


def publish_gold_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Replace warehouse tables with the gold panels: week-start partitions,
    rows clustered by state and place within files. Tables live under the
    shared checkpoint folder as external tables of the session catalog."""
    from vigia.sinks.writers import publish_table, table_name_from_stem

    base = shared_dir(spark, "warehouse")
    panels = {
        "gold_painel_semanal": (P.weekly_panel(spark, root), ["data_inicio_semana"], ["uf", "geocode"]),
        "gold_painel_hibrido": (P.hybrid_panel(spark, root), ["data_inicio_semana"], ["uf", "geocode"]),
        "gold_painel_anual": (P.annual_panel(spark, root), None, ["id_municipio", "ano"]),
    }
    out = []
    for stem, (df, parts, cluster) in panels.items():
        name = table_name_from_stem(stem)
        qualified = f"{database}.{name}" if database else name
        publish_table(df, qualified, parts, cluster, path=f"{base}/{name}")
        out.append((name, spark.table(qualified).count(), ",".join(parts or []), ",".join(cluster)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, partition_by string, cluster_by string")
