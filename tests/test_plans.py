"""Plan shape: partition pruning and column pruning reach the Parquet scans."""

import re
from vigia.plans import gold, jobs
from vigia.plans import pipeline as P


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_partition_report_reads_one_partition(spark, sf001, capsys):
    plan = _plan(jobs.top_weeks_in_partition(spark, sf001, uf="RJ", year=2024), capsys)
    filters = " ".join(re.findall(r"PartitionFilters: \[(.*)\]", plan))
    assert "uf" in filters and "RJ" in filters
    assert "ano_epidemiologico" in filters and "2024" in filters


def test_panel_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = _plan(P.weekly_panel(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schemas
    # case columns the panel never uses stay unread
    for unused in ("tweet", "versao_modelo", "Rt", "p_rt1", "nivel_inc", "umidmax", "tempmax"):
        assert not any(re.search(rf"(^|,){unused}:", s) for s in schemas), unused
    # weather measures the panel never uses stay unread
    for unused in ("radiacao_global_kj_m2", "vento_rajada_maxima_m_s", "pressao_atmosferica_estacao_mb"):
        assert not any(unused in s for s in schemas), unused


def test_the_landing_is_read_twice(spark, sf001, capsys):
    """Once for the newest versions and once for their lines, filtered by disease before they meet."""
    for job in (P.silver_cases, P.weekly_panel, gold.check_cases):
        scans = re.findall(r"Location: .*case_reports\.parquet.*\n(?:PushedFilters.*\n)?ReadSchema: (.*)", _plan(job(spark, sf001), capsys))
        assert len(scans) == 2, job
