"""Raw-file readers: files written here from the odd-rows tables read back
to the same rows (exact round trips)."""

import csv
import io
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import data_root
from vigia.sources import files as rf


@pytest.fixture(scope="module")
def odd_tables():
    root = data_root("odd")
    return {t: pd.read_parquet(os.path.join(root, f"{t}.parquet"))
            for t in ("weather_readings", "station_file_headers", "case_reports", "municipality_directory")}


def _rows(df, cols):
    return sorted(tuple("" if v is None or (isinstance(v, float) and v != v) else str(v) for v in r)
                  for r in df.select(*cols).collect())


def test_station_files_round_trip(spark, odd_tables):
    lines, heads = odd_tables["weather_readings"], odd_tables["station_file_headers"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields = rf.STATION_FIELDS
    for path, grp in lines.groupby("file_path"):
        text = {int(r.line_no): ";".join("" if pd.isna(v) else str(v) for v in (getattr(r, f) for f in fields))
                for r in grp.itertuples()}
        for r in heads[heads.file_path == path].itertuples():
            text[int(r.line_no)] = f"{r.key};{'' if pd.isna(r.value) else r.value}"
        last = max(text)
        body = "\n".join(text.get(i, "") for i in range(1, last + 1)) + "\n"
        target = os.path.join(out, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="latin-1", errors="replace") as fh:
            fh.write(body)
    data, headers = rf.read_station_files(spark, out)
    data = rf.relative_paths(data, out)
    headers = rf.relative_paths(headers, out)
    keep = spark.createDataFrame(lines[["file_path", "line_no"]].astype({"line_no": "int32"}))
    got = data.join(keep, ["file_path", "line_no"], "left_semi")
    want = spark.createDataFrame(lines.astype({"line_no": "int32"}))
    cols = ["file_path", "line_no", *fields]
    encodable = want.filter(F.lit(True))
    assert _rows(got, cols) == _rows(encodable, cols)
    hcols = ["file_path", "line_no", "key", "value"]
    assert _rows(headers, hcols) == _rows(spark.createDataFrame(heads.astype({"line_no": "int32"})), hcols)


def test_case_csv_round_trip(spark, odd_tables):
    reports = odd_tables["case_reports"]
    latest = reports.groupby("file_path").file_modified.transform("max")
    current = reports[reports.file_modified == latest].drop_duplicates(["file_path", "line_no"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [n for n, _ in rf.CASE_COLUMNS]
    for path, grp in current.groupby("file_path"):
        grp = grp.sort_values("line_no")
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(names)
        ints = {n for n, t in rf.CASE_COLUMNS if t in ("int", "bigint")}

        def text(r, n):
            v = getattr(r, n)
            if v is None or (not isinstance(v, str) and pd.isna(v)):
                return ""
            return str(int(v)) if n in ints else str(v)

        rows = {int(r.line_no): r for r in grp.itertuples()}
        for i in range(2, max(rows) + 1):
            r = rows.get(i)
            w.writerow([text(r, n) for n in names] if r is not None else [""] * len(names))
        target = os.path.join(out, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(buf.getvalue())
    got = rf.relative_paths(rf.read_case_csv(spark, out), out)
    keep = spark.createDataFrame(current[["file_path", "line_no"]].astype({"line_no": "int32"}))
    got = got.join(keep, ["file_path", "line_no"], "left_semi")
    from vigia.plans.pipeline import current_cases

    want = current_cases(spark, data_root("odd"))
    cols = ["file_path", "line_no", "SE", "casos", "Localidade_id", "nivel", "id", "tweet", "casconf"]
    a, b = _rows(got, cols), _rows(want, cols)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert a == b, diff[:3]


def test_read_delimited_dialects(spark, odd_tables):
    directory = odd_tables["municipality_directory"].iloc[6:].fillna("")

    def latin1(v):
        try:
            str(v).encode("latin-1")
            return True
        except UnicodeEncodeError:
            return False

    directory = directory[directory.apply(lambda r: all(latin1(v) for v in r), axis=1)]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    directory.to_csv(os.path.join(out, "a.csv"), sep=";", index=False, encoding="latin-1")
    directory.to_csv(os.path.join(out, "b.csv"), sep=",", index=False, encoding="utf-8")
    rows = rf.read_delimited(spark, out)
    cols = list(directory.columns)
    wide = rows.select(F.regexp_extract("file_path", r"([ab])\.csv$", 1).alias("f"),
                       *[F.coalesce(F.col("row")[c], F.lit("")).alias(c) for c in cols])
    want = sorted(tuple(str(v) for v in r) for r in directory[cols].itertuples(index=False))
    for f in ("a", "b"):
        assert _rows(wide.filter(F.col("f") == f), cols) == want
    typed = rf.typed(rows.filter(F.col("file_path").endswith("b.csv")), ["uf"])
    assert dict(typed.dtypes)["uf"] == "string"


def test_json_landing_round_trip(spark, odd_tables):
    reports = odd_tables["case_reports"].head(200)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [n for n, _ in rf.CASE_COLUMNS]
    for path, grp in reports.groupby("file_path"):
        target = os.path.join(out, "cases", path.replace("bronze/infodengue/municipios/", "")).replace(".csv", ".json")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        ints = [n for n, t in rf.CASE_COLUMNS if t in ("int", "bigint")]
        recs = json.loads(grp[names].astype({n: "Int64" for n in ints}).to_json(orient="records", date_format="iso"))
        for r in recs:
            if r.get("data_iniSE"):
                r["data_iniSE"] = r["data_iniSE"][:10]
        with open(target, "w") as fh:
            json.dump(recs, fh)
    pop_dir = os.path.join(out, "population", "n6=3500001", "year=2024")
    os.makedirs(pop_dir)
    with open(os.path.join(pop_dir, "3500001.json"), "w") as fh:
        json.dump({"geocode": 3500001, "year": 2024, "population": 41351, "source": "IBGE_SIDRA_6579", "request_id": 7}, fh)
    cases, pop = rf.read_json_landing(spark, out)
    assert cases.count() == len(reports)
    want = sorted(("" if pd.isna(a) else str(int(a)), "" if b is None else str(b))
                  for a, b in reports[["SE", "casos"]].itertuples(index=False))
    assert _rows(cases, ["SE", "casos"]) == want
    r = pop.first()
    assert (r["geocode_path"], r["year_path"], r["population"]) == (3500001, 2024, 41351)
