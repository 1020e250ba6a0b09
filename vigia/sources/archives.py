"""Readers for zip archives and spreadsheets (.xlsx, .ods).

Spark has no built-in codec for these containers, so each file is opened
inside a task (``mapInPandas`` over ``binaryFile`` rows) with the standard
library's ``zipfile`` and XML parser; what comes out is plain rows of text
cells, which the rest of the work treats like any other table. Files are
spread over tasks; one file is read by one task.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.sources.files import _split_on, sniff_separator

CELLS_SCHEMA = "file_path string, member string, row_no int, cells array<string>"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
    "table": "urn:oasis:names:tc:opendocument:xmlns:table:1.0",
    "office": "urn:oasis:names:tc:opendocument:xmlns:office:1.0",
    "text": "urn:oasis:names:tc:opendocument:xmlns:text:1.0",
}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(node.itertext()) if node is not None else ""


def _number(text: str | None) -> str | None:
    """A number cell as text: whole numbers as digits alone."""
    if text is None or re.fullmatch(r"-?\d+", text):
        return text
    number = float(text)
    return str(int(number)) if number.is_integer() else text


def _shared_text(item) -> str:
    """A shared string without its reading aids."""
    return "".join(t.text or "" for t in [*item.findall("m:t", _NS), *item.findall("m:r/m:t", _NS)])


def _paragraph(node) -> str:
    """Text of a paragraph; repeated spaces, tabs and line breaks are elements."""
    tag = node.tag.rpartition("}")[2]
    own = {"s": " " * int(node.get(f"{{{_NS['text']}}}c", "1")), "tab": "\t", "line-break": "\n"}.get(tag, node.text or "")
    return own + "".join(_paragraph(child) + (child.tail or "") for child in node)


def xlsx_rows(data: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet of an .xlsx file as text cells."""
    z = zipfile.ZipFile(io.BytesIO(data))
    names = set(z.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_shared_text(si) for si in root.findall("m:si", _NS)]
    sheet = "xl/worksheets/sheet1.xml"
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        rid = first.get(f"{{{_NS['r']}}}id") if first is not None else None
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                sheet = target if target.startswith("xl/") else "xl/" + target
    root = ElementTree.fromstring(z.read(sheet))
    rows: list[list[str | None]] = []
    for row in root.findall("m:sheetData/m:row", _NS):
        r = int(row.get("r", len(rows) + 1))
        while len(rows) < r - 1:
            rows.append([])
        cells: list[str | None] = []
        for c in row.findall("m:c", _NS):
            idx = _col_index(c.get("r")) if c.get("r") else len(cells)
            kind = c.get("t")
            if kind == "s":
                value = shared[int(c.find("m:v", _NS).text)]
            elif kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            else:
                v = c.find("m:v", _NS)
                value = v.text if v is not None else None
                value = _number(value) if kind in (None, "n") else value
            cells.extend([None] * (idx - len(cells)))
            cells.append(value)
        rows.append(cells)
    return rows


def ods_rows(data: bytes) -> list[list[str | None]]:
    """Rows of the first table of an .ods file as text cells."""
    z = zipfile.ZipFile(io.BytesIO(data))
    root = ElementTree.fromstring(z.read("content.xml"))
    table = root.find(".//table:table", _NS)
    rows: list[list[str | None]] = []
    if table is None:
        return rows
    rep_attr = f"{{{_NS['table']}}}number-columns-repeated"
    rows_attr = f"{{{_NS['table']}}}number-rows-repeated"
    for row in table.iter(f"{{{_NS['table']}}}table-row"):
        cells: list[str | None] = []
        for cell in row:
            if not cell.tag.endswith("table-cell") and not cell.tag.endswith("covered-table-cell"):
                continue
            value = _number(cell.get(f"{{{_NS['office']}}}value")) or cell.get(f"{{{_NS['office']}}}date-value")
            if value is None:
                paragraphs = cell.findall("text:p", _NS)
                value = "\n".join(_paragraph(p) for p in paragraphs) if paragraphs else None
            cells.extend([value] * int(cell.get(rep_attr, "1")))
        while cells and cells[-1] is None:
            cells.pop()
        for _ in range(int(row.get(rows_attr, "1"))):
            rows.append(list(cells))
    while rows and not rows[-1]:
        rows.pop()
    return rows


def _decode(data: bytes) -> str:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _is_sheet(name: str) -> bool:
    return name.lower().endswith((".xlsx", ".ods"))


def _sheet_rows(name: str, data: bytes) -> list[list[str | None]]:
    return xlsx_rows(data) if name.lower().endswith(".xlsx") else ods_rows(data)


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """binaryFile rows -> one row per sheet row (spreadsheets) or text line
    (first CSV member of an archive), cells as text."""
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            if _is_sheet(name):
                rows, member = _sheet_rows(name, bytes(content)), None
            else:
                z = zipfile.ZipFile(io.BytesIO(bytes(content)))
                members = [m for m in z.namelist() if m.lower().endswith(".csv") or _is_sheet(m)]
                if not members:
                    continue
                member = members[0]
                data = z.read(member)
                if _is_sheet(member):
                    rows = _sheet_rows(member, data)
                else:
                    rows = [[line] for line in _decode(data).splitlines()]
            for i, cells in enumerate(rows, start=1):
                out.append((path, member, i, cells))
        yield pd.DataFrame(out, columns=["file_path", "member", "row_no", "cells"])


def read_cells(spark: SparkSession, path: str, glob: str) -> DataFrame:
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .load(path))
    return files.select("path", "content").mapInPandas(_cells_of_files, CELLS_SCHEMA)


def rows_as_maps(cells: DataFrame, skip_rows: int = 0) -> DataFrame:
    """Header row (the first after ``skip_rows``) names the cells of the
    rows below it: (file_path, row_no, row map)."""
    body = cells.filter(F.col("row_no") > skip_rows)
    header = body.groupBy("file_path").agg(F.min_by("cells", "row_no").alias("_h"), F.min("row_no").alias("_first"))
    rows = body.join(header, "file_path").filter(F.col("row_no") > F.col("_first"))
    h = F.transform("_h", lambda x, i: F.coalesce(x, F.concat(F.lit("col_"), i.cast("string"))))
    padded = F.slice(F.concat("cells", F.array_repeat(F.lit(None).cast("string"), F.size("_h"))), 1, F.size("_h"))
    return rows.select("file_path", "row_no", F.map_from_arrays(h, padded).alias("row"))


def read_spreadsheets(spark: SparkSession, path: str, skip_rows: int = 0, csv_out: str | None = None) -> DataFrame:
    """First sheet of every .xlsx and .ods file under ``path`` as
    (file_path, row_no, row map), skipping ``skip_rows`` banner rows;
    optionally written back as UTF-8 CSV (one folder per source file name)."""
    cells = read_cells(spark, path, "*.{xlsx,ods,XLSX,ODS}")
    rows = rows_as_maps(cells, skip_rows)
    if csv_out:
        flat = cells.filter(F.col("row_no") > skip_rows).select(
            F.regexp_extract("file_path", r"([^/]+)\.[^.]+$", 1).alias("sheet"), "row_no",
            F.concat_ws(",", F.transform("cells", lambda c: F.coalesce(
                F.when(c.rlike('[",\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
                .otherwise(c), F.lit("")))).alias("value"))
        (flat.repartition("sheet").sortWithinPartitions("sheet", "row_no").select("sheet", "value")
         .write.mode("overwrite").partitionBy("sheet").text(csv_out))
    return rows


def read_zipped(spark: SparkSession, path: str) -> DataFrame:
    """First CSV or spreadsheet member of every zip archive under ``path``,
    as (file_path, member, row_no, row map). CSV members are decoded as
    UTF-8 (Latin-1 when not valid UTF-8) and split with the sniffed
    separator."""
    cells = read_cells(spark, path, "*.{zip,ZIP}")
    text = cells.filter(F.size("cells") == 1).select("file_path", "member", "row_no", F.col("cells")[0].alias("line"))
    is_csv = cells.filter(F.col("member").rlike(r"(?i)\.(csv|txt)$"))
    lines = text.join(is_csv.select("file_path").distinct(), "file_path", "left_semi").filter(F.col("line") != "")
    first = lines.groupBy("file_path").agg(F.min("row_no").alias("_first"), F.min_by("line", "row_no").alias("line"))
    header = sniff_separator(first).join(first, "file_path").select(
        "file_path", "sep", "_first", _split_on(F.col("line"), F.col("sep")).alias("_h"))
    body = lines.join(header, "file_path").filter(F.col("row_no") > F.col("_first"))
    values = _split_on(F.col("line"), F.col("sep"))
    padded = F.slice(F.concat(values, F.array_repeat(F.lit(None).cast("string"), F.size("_h"))), 1, F.size("_h"))
    csv_rows = body.select("file_path", "member", "row_no", F.map_from_arrays("_h", padded).alias("row"))
    sheets = cells.join(is_csv.select("file_path").distinct(), "file_path", "left_anti")
    sheet_rows = rows_as_maps(sheets.drop("member"), 0).join(
        sheets.select("file_path", "member").distinct(), "file_path").select("file_path", "member", "row_no", "row")
    return csv_rows.unionByName(sheet_rows)
