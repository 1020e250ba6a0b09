"""Reports, dashboards and statistics as plans over a folder of landed tables.

Each function takes (spark, root) plus optional parameters and returns the
report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import cases as case_ops
from vigia.operators import reports as rep
from vigia.operators import stats
from vigia.operators import surveillance
from vigia.plans import pipeline as P
from vigia.sources.tables import read_table

CLIMATE_SET = ["casos_notificados", "inmet_temp_media", "inmet_precip_tot", "inmet_temp_media_lag1",
               "inmet_precip_tot_lag1"]
SANITATION_SET = ["incidencia", "esgoto_cobertura_total_pct", "agua_cobertura_total_pct",
                  "agua_perda_distribuicao_pct", "densidade_domiciliada"]
SPEARMAN_COLUMNS = ["inmet_temp_media", "inmet_precip_tot",
                    *[f"inmet_temp_media_lag{k}" for k in range(1, 5)],
                    *[f"inmet_precip_tot_lag{k}" for k in range(1, 5)]]
BAND_EDGES = [0.0, 20.0, 50.0, 80.0, 100.0]
BAND_LABELS = ["Crítico (0-20%)", "Baixo (20-50%)", "Médio (50-80%)", "Alto (>80%)"]
QUARTILE_LABELS = ["Baixa", "Média", "Alta", "Muito Alta"]


def _panel(spark: SparkSession, root: str, filters: dict | None) -> DataFrame:
    panel = P.weekly_panel(spark, root)
    return rep.filter_panel(panel, **filters) if filters else panel


def critical_places(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return rep.critical_places(P.weekly_panel(spark, root), year)


def outbreak_alerts(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return rep.outbreak_alerts(P.weekly_panel(spark, root), year)


def climate_risk_weeks(spark: SparkSession, root: str) -> DataFrame:
    return rep.climate_risk_weeks(P.weekly_panel(spark, root))


def state_ranking(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return rep.state_ranking(P.weekly_panel(spark, root), year)


def top_state_years(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_state_years(P.silver_cases(spark, root))


def panel_kpis(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return rep.panel_kpis(_panel(spark, root, filters))


def filter_panel(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rep.filter_panel(P.weekly_panel(spark, root), **filters)


def clean_and_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return case_ops.clean_and_dedupe(P.current_cases(spark, root))


def case_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep.case_summary(clean_and_dedupe(spark, root))


def alert_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rep.alert_distribution(clean_and_dedupe(spark, root))


def top_places_by_cases(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_places_by_cases(clean_and_dedupe(spark, root))


def top_weeks_by_cases(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_weeks_by_cases(clean_and_dedupe(spark, root))


def period_series(spark: SparkSession, root: str, grain: str = "week", filters: dict | None = None) -> DataFrame:
    return rep.period_series(_panel(spark, root, filters), grain).drop("_y", "_p")


def period_trend_report(spark: SparkSession, root: str, grain: str = "week", filters: dict | None = None) -> DataFrame:
    return rep.period_trend(rep.period_series(_panel(spark, root, filters), grain))


def national_weekly(spark: SparkSession, root: str) -> DataFrame:
    return rep.national_weekly(P.weekly_panel(spark, root))


def year_over_year(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return rep.year_over_year(_panel(spark, root, filters))


def year_summary(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return rep.year_summary(_panel(spark, root, filters))


def geo_totals(spark: SparkSession, root: str) -> DataFrame:
    return rep.geo_totals(P.weekly_panel(spark, root))


def state_climate(spark: SparkSession, root: str) -> DataFrame:
    return rep.state_climate(P.weekly_panel(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return rep.filter_domains(P.weekly_panel(spark, root))


def risk_levels(spark: SparkSession, root: str) -> DataFrame:
    return rep.risk_levels(P.weekly_panel(spark, root))


def sanitation_kpis(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rep.sanitation_kpis(P.sanitation_view(spark, root, **filters))


def state_sanitation(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rep.state_sanitation(P.sanitation_view(spark, root, **filters))


def mean_by_band(spark: SparkSession, root: str, column: str = "esgoto_cobertura_total_pct",
                 edges: list[float] = BAND_EDGES, labels: list[str] = BAND_LABELS, **filters) -> DataFrame:
    return stats.band_means(P.sanitation_view(spark, root, **filters), column, edges, labels, "incidencia")


def mean_by_quantile(spark: SparkSession, root: str, column: str = "densidade_domiciliada", q: int = 4,
                     labels: list[str] = QUARTILE_LABELS, **filters) -> DataFrame:
    return stats.quantile_bin_means(P.sanitation_view(spark, root, **filters), column, q, labels, "incidencia")


def describe_column(spark: SparkSession, root: str, column: str = "casos_notificados",
                    filters: dict | None = None) -> DataFrame:
    return stats.describe(_panel(spark, root, filters), column)


def describe_column_approx(spark: SparkSession, root: str, column: str = "casos_notificados",
                           filters: dict | None = None) -> DataFrame:
    return stats.describe(_panel(spark, root, filters), column, approx=True)


def correlation_pair(spark: SparkSession, root: str, a: str = "casos_notificados", b: str = "inmet_precip_tot",
                     filters: dict | None = None) -> DataFrame:
    panel = _panel(spark, root, filters)
    return stats.correlation_table(panel, [(a, b)], [()], []).select("pares", "r")


def correlation_matrix(spark: SparkSession, root: str, set_name: str = "clima", filters: dict | None = None) -> DataFrame:
    if set_name == "clima":
        df, cols = _panel(spark, root, filters), CLIMATE_SET
    elif set_name == "saneamento":
        df, cols = P.sanitation_view(spark, root, **(filters or {})), SANITATION_SET
    else:
        raise ValueError(f"unknown column set {set_name!r}")
    # r(a, b) = r(b, a): aggregate each unordered pair once, report both orders.
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    slot = {frozenset(p): k for k, p in enumerate(pairs)}
    ordered = [(a, b) for a in cols for b in cols]
    return stats.correlation_table(df, pairs, ordered, ["col_a", "col_b"],
                                   index=[slot[frozenset(p)] for p in ordered])


def spearman_lags(spark: SparkSession, root: str) -> DataFrame:
    res = stats.spearman(P.weekly_panel(spark, root), "casos_notificados", SPEARMAN_COLUMNS)
    from pyspark.sql import Window

    pos = F.row_number().over(Window.orderBy(F.desc_nulls_last("rho"), F.asc("coluna")))
    return res.select(pos.alias("posicao"), "coluna", "pares", "rho")


def case_autocorrelation(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    panel = _panel(spark, root, filters)
    pairs = [("casos_notificados", f"casos_lag{k}") for k in range(1, 5)]
    out = stats.correlation_table(panel, pairs, [(k,) for k in range(1, 5)], ["lag"])
    return out.select(F.col("lag").cast("int").alias("lag"), "pares", "r")


def linear_fit(spark: SparkSession, root: str, x: str = "inmet_temp_media", y: str = "casos_notificados",
               filters: dict | None = None) -> DataFrame:
    return stats.linear_fit(_panel(spark, root, filters), x, y)


def reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """How complete a week's cases are n weeks after it began."""
    return surveillance.reporting_delay(read_table(spark, root, "case_reports"))


def endemic_channel(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Weeks of a year against the same weeks of earlier years."""
    return surveillance.endemic_channel(P.silver_cases(spark, root), year).select(
        "geocode", "semana_epidemiologica", "casos", "anos_base", "media", "desvio", "limite", "acima")


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hits, false alarms and missed outbreaks of the alert levels, one to four weeks ahead."""
    return surveillance.evaluate_alerts(P.silver_cases(spark, root))
