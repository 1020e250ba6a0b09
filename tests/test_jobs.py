"""The daily run with a stage that fails."""

import pytest

from vigia.operators.quality import QualityError
from vigia.plans import jobs
from vigia.plans import pipeline as P


def test_failed_stage_stops_only_what_needs_it(spark, odd, tmp_path, monkeypatch):
    def broken(*_):
        raise ValueError("no such column")

    monkeypatch.setattr(P, "silver_census", broken)
    out = str(tmp_path / "run")
    counts = {r.table_name: r.row_count for r in jobs.daily_transform_run(spark, odd, out).collect()}
    assert {name for name, n in counts.items() if n is None} == {"silver_census", "annual_panel", "hybrid_panel"}
    assert counts["weekly_panel"] == counts["silver_cases"] > 0
    assert [tuple(r) for r in spark.read.parquet(f"{out}/_errors").collect()] == [("silver_census", "ValueError: no such column")]
    assert spark.read.parquet(f"{out}/_quality/silver_cases").count() == 11
    assert spark.read.parquet(f"{out}/_serving/_ledger").count() > 0
    # The made-up cases break quality rules, at which a strict run stops.
    with pytest.raises(QualityError, match="Non-negative"):
        jobs.daily_transform_run(spark, odd, str(tmp_path / "strict"), strict=True)
