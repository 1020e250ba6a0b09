"""Zip and spreadsheet readers on small files written here (made up for the
test: a tiny directory-like table with accents and a quoted comma)."""

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from vigia.sources import archives

ROWS = [["UF", "Código", "Nome"], ["35", "3500001", "São Paulo"], ["43", "4300001", "Porto, Alegre"]]
BANNER = [["DIVISÃO TERRITORIAL"], []]


def _xlsx(rows, path):
    shared = sorted({c for r in rows for c in r})
    idx = {s: i for i, s in enumerate(shared)}
    sheet_rows = []
    for i, r in enumerate(rows, start=1):
        cells = "".join(f'<c r="{chr(65 + j)}{i}" t="s"><v>{idx[c]}</v></c>' for j, c in enumerate(r))
        sheet_rows.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")


def _ods(rows, path):
    t = 'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0"'
    o = 'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0"'
    x = 'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
    body = "".join("<table:table-row>" + "".join(
        f'<table:table-cell office:value-type="string"><text:p>{escape(c)}</text:p></table:table-cell>' for c in r)
        + "</table:table-row>" for r in rows)
    xml = f"<office:document-content {t} {o} {x}><office:body><office:spreadsheet><table:table>{body}</table:table>" \
          "</office:spreadsheet></office:body></office:document-content>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("content.xml", xml)


def _maps(df):
    return sorted((r["row"]["UF"], r["row"]["Código"], r["row"]["Nome"]) for r in df.collect())


WANT = sorted(tuple(r) for r in ROWS[1:])


def test_spreadsheets_skip_banner(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _xlsx(BANNER + ROWS, os.path.join(d, "a.xlsx"))
    _ods(BANNER + ROWS, os.path.join(d, "b.ods"))
    out = os.path.join(d, "csv")
    rows = archives.read_spreadsheets(spark, d, skip_rows=len(BANNER), csv_out=out)
    for f in ("a.xlsx", "b.ods"):
        assert _maps(rows.filter(F.col("file_path").endswith(f))) == WANT
    back = spark.read.option("header", True).csv(os.path.join(out, "sheet=a"))
    assert sorted(tuple(r) for r in back.collect()) == WANT


def test_zipped_csv_and_sheet(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "\n".join(";".join(f'"{c}"' if "," in c else c for c in r) for r in ROWS) + "\n"
    with zipfile.ZipFile(os.path.join(d, "a.zip"), "w") as z:
        z.writestr("readme.md", "not data")
        z.writestr("dir.csv", text.encode("latin-1"))
    inner = os.path.join(d, "inner.xlsx")
    _xlsx(ROWS, inner)
    with zipfile.ZipFile(os.path.join(d, "b.zip"), "w") as z:
        z.write(inner, "dir.xlsx")
    rows = archives.read_zipped(spark, d)
    for f in ("a.zip", "b.zip"):
        assert _maps(rows.filter(F.col("file_path").endswith(f))) == WANT
