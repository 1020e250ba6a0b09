"""Silver and gold stages against their reference SQL, on two scales."""

import pytest

from oracle import assert_same
from vigia.plans import pipeline as P
from vigia.plans import pipeline_sql as S
from vigia.plans import reports_sql as RS
from vigia.plans import reports as R
from vigia.plans import gold as G

STAGES = [
    (P.current_cases, S.MERGE_CASE_REFRESH_SQL, ()),
    (P.places, S.CLEAN_DIRECTORY_SQL, ()),
    (P.station_map, S.STATION_MAP_SQL, ()),
    (P.silver_weather, S.SILVER_WEATHER_SQL, ()),
    (lambda s, r: P.silver_cases(s, r).drop("data_extracao"), S.SILVER_CASES_SQL, ()),
    (P.weekly_panel, S.WEEKLY_PANEL_SQL, ()),
    (lambda s, r: P.weekly_panel(s, r, "legacy"), S.WEEKLY_PANEL_LEGACY_SQL, ()),
]


@pytest.mark.parametrize("i", range(len(STAGES)))
def test_stage_matches_sql(spark, sf001, odd, i):
    fn, sql, drop = STAGES[i]
    for root in (sf001, odd):
        assert_same(fn(spark, root), root, sql, drop)


QUERIES = {**{n: getattr(R, n) for n in RS.ORACLES if hasattr(R, n)}}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, RS.ORACLES[name])


def test_weekly_panel_keeps_grain(spark, sf001):
    assert P.weekly_panel(spark, sf001).count() == P.silver_cases(spark, sf001).count()
    assert P.hybrid_panel(spark, sf001).count() >= P.weekly_panel(spark, sf001).count()


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_merge_is_idempotent(spark, odd):
    from vigia.sources.landing import current_case_lines

    once = P.current_cases(spark, odd)
    assert _rows(current_case_lines(once)) == _rows(once)


def test_older_version_changes_nothing(spark, odd):
    """Adding a copy of a file's lines as an older version leaves the current landing unchanged."""
    from pyspark.sql import functions as F

    from vigia.sources.landing import current_case_lines
    from vigia.sources.tables import read_table

    reports = read_table(spark, odd, "case_reports")
    older = reports.withColumn("file_modified", F.col("file_modified") - F.expr("INTERVAL 400 DAYS"))
    a = current_case_lines(reports)
    b = current_case_lines(reports.unionByName(older))
    assert _rows(a) == _rows(b)


def test_check_cases_counts_rules(spark, sf001):
    rows = {r["rule"]: r for r in G.check_cases(spark, sf001).collect()}
    assert len(rows) == 11 and rows["Total rows > 0"]["failures"] == 0


def test_place_snapshot_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(G.build_place_snapshot(spark, root), root, S.PLACE_SNAPSHOT_SQL, drop=("_loaded_at",))


def test_warehouse_route_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(G.build_warehouse_obt(spark, root), root, S.WAREHOUSE_OBT_SQL, drop=("_loaded_at",))
