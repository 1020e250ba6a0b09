"""Panel column contract against a plain-Python check of the same rows."""

from vigia.functions.places import UFS
from vigia.operators.quality import PANEL_CONTRACT, validate_contract

COLS = ["geocode", "uf", "semana_epidemiologica", "ano_epidemiologico", "inmet_temp_media", "inmet_precip_tot",
        "casos_notificados", "populacao", "extra"]
SCHEMA = ("geocode bigint, uf string, semana_epidemiologica int, ano_epidemiologico int, inmet_temp_media double, "
          "inmet_precip_tot double, casos_notificados int, populacao double, extra string")


def _python_check(rows):
    out = []
    for r in rows:
        rec = dict(zip(COLS, r))
        for col, (required, allowed, lo, hi) in PANEL_CONTRACT.items():
            v = rec[col]
            if v is None:
                if required:
                    out.append((col, "not_null", None))
                continue
            if allowed is not None and v not in allowed:
                out.append((col, "isin", str(v)))
            if lo is not None and v < lo:
                out.append((col, "ge", v))
            if hi is not None and v > hi:
                out.append((col, "le", v))
    return out


def test_contract_failures_match_python(spark):
    ok = (3500001, "SP", 10, 2024, 25.0, 3.0, 5, 1000.0, "x")
    rows = [
        ok,
        (3500002, "XX", 0, 2009, -11.0, -1.0, -1, -5.0, None),
        (3500003, None, 54, 2026, 51.0, None, None, None, "y"),
        (None, "RJ", None, None, None, 0.0, 0, 0.0, None),
        (3500004, "sp", 53, 2025, 50.0, 0.0, 0, None, None),
        (3500005, "MG", 1, 2010, -10.0, 0.0, 0, 0.0, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = validate_contract(df).collect()
    assert set(UFS) >= {"SP", "RJ", "MG"} and len(UFS) == 27
    keyed = sorted(((r.coluna, r.verificacao) for r in got))
    want = sorted(((c, v) for c, v, _ in _python_check(rows)))
    assert keyed == want
    # the offending value is the number itself, and a NULL fails only not_null
    for r in got:
        if r.verificacao == "not_null":
            assert r.valor is None
        elif r.verificacao in ("ge", "le"):
            assert r.valor is not None and float(r.valor) == dict(zip(COLS, next(
                x for x in rows if x[0] == r.geocode and x[3] == r.ano_epidemiologico)))[r.coluna]
    assert not [r for r in got if r.geocode == 3500001]
    assert not [r for r in got if r.geocode == 3500005]
