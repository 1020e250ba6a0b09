"""Reading files whose bytes were landed in a table.

The table has one row per file: `path` and `content`, the bytes in Base64.
Tasks open one file at a time and give back its records, so a task's memory is
bounded by its largest file.
"""

from __future__ import annotations

import base64
import csv
import io
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.numbers import int_from_text, safe_double
from vigia.sources.archives import ods_rows, xlsx_rows

SEPARATORS = ",;\t|"
RECORDS = "path string, member string, row_no int, record map<string, string>"
#: Records handed to Spark at a time.
BATCH_RECORDS = 5000

Record = tuple[str | None, int, dict[str, str | None]]


def delimited(data: bytes) -> tuple[list[str], Iterator[list[str]]]:
    """Header (empty if there is none) and further lines of a CSV file.

    UTF-8 (without its byte order mark) where valid, else Latin-1; the separator
    is the one most frequent in the header line. Blank lines are skipped; quoted
    fields may hold separators and line breaks.
    """
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    header_line = next((line for line in io.StringIO(text) if line.strip()), "")
    csv.field_size_limit(1 << 30)
    rows = (r for r in csv.reader(io.StringIO(text, newline=""), delimiter=max(SEPARATORS, key=header_line.count)) if r and (len(r) > 1 or r[0].strip()))
    return next(rows, []), rows


def records_of(header: list[str], rows: Iterator[list[str]]) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Lines by header name, counted from 1; empty fields are NULL."""
    for row_no, row in enumerate(rows, start=1):
        yield row_no, {name: value or None for name, value in zip(header, row)}


def delimited_records(data: bytes) -> Iterator[Record]:
    """Records of a CSV file by header name; see `delimited`."""
    return ((None, row_no, record) for row_no, record in records_of(*delimited(data)))


def _sheet_records(rows: list[list[str | None]], skip_rows: int) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Sheet rows with any non-empty cell by header name, with their row number in the sheet."""
    header = rows[skip_rows] if len(rows) > skip_rows else []
    for number, row in enumerate(rows[skip_rows + 1 :], start=skip_rows + 2):
        if any(row):
            yield number, {name: value or None for name, value in zip(header, row) if name}


def zipped_records(data: bytes) -> Iterator[Record]:
    """Records of the first CSV or xlsx member of an archive, by its rules."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        member = next((m for m in archive.namelist() if m.endswith((".csv", ".xlsx"))), None)
        if member is None:
            return
        content = archive.read(member)
    if member.endswith(".csv"):
        yield from ((member, row_no, record) for _, row_no, record in delimited_records(content))
    else:
        for row_no, (_, record) in enumerate(_sheet_records(xlsx_rows(content), 0), start=1):
            yield member, row_no, record


def _records(files: DataFrame, ending: str, read: Callable[[str, bytes], Iterator[Record]]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = ["path", "member", "row_no", "record"], []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for record in read(path, base64.b64decode(content or "")):
                    rows.append((path, *record))
                    if len(rows) == BATCH_RECORDS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)

    return files.where(F.col("path").rlike(ending)).select("path", "content").mapInPandas(run, RECORDS)


def read_delimited(files: DataFrame) -> DataFrame:
    """Records of all `.csv` files: `path, member` (NULL), `row_no, record`."""
    return _records(files, r"\.csv$", lambda path, data: delimited_records(data))


def read_zipped(files: DataFrame) -> DataFrame:
    """Records of the first data member of each `.zip` file."""
    return _records(files, r"\.zip$", lambda path, data: zipped_records(data))


def read_spreadsheets(files: DataFrame, skip_rows: int = 6, csv_out: str | None = None) -> DataFrame:
    """Rows of the first sheet of each `.xlsx` and `.ods` file below `skip_rows`
    banner rows and the header; `row_no` is the row's number in the sheet.
    With `csv_out`, they are also written there as UTF-8 CSV, one folder per file."""

    def read(path: str, data: bytes) -> Iterator[Record]:
        rows = xlsx_rows(data) if path.endswith(".xlsx") else ods_rows(data)
        return ((None, number, record) for number, record in _sheet_records(rows, skip_rows))

    rows = _records(files, r"\.(xlsx|ods)$", read)
    if csv_out:
        names = [r[0] for r in rows.select(F.explode(F.map_keys("record"))).distinct().orderBy("col").collect()]
        (rows.select("path", "row_no", *(F.col("record")[n].alias(n) for n in names)).repartition("path")
         .sortWithinPartitions("path", "row_no").write.partitionBy("path").option("header", True).csv(csv_out))
    return rows


def infer_types(records: DataFrame, columns: dict[str, str]) -> dict[str, str]:
    """The narrowest of bigint, double, date and string that holds all values of
    each column; a column without values has the type given in `columns`."""
    tests = []
    for i, name in enumerate(columns):
        value = F.col("record")[name]
        tests += [F.count(value).alias(f"n{i}"), F.count(value.try_cast("bigint")).alias(f"bigint{i}"), F.count(safe_double(value)).alias(f"double{i}"),
                  F.count(F.when(value.rlike(r"^\d{4}-\d\d-\d\d$"), value.try_cast("date"))).alias(f"date{i}")]
    found = records.agg(*tests).first()
    return {name: kind if not found[f"n{i}"] else next((t for t in ("bigint", "double", "date") if found[f"{t}{i}"] == found[f"n{i}"]), "string")
            for i, (name, kind) in enumerate(columns.items())}


def typed(records: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """`keys` and the named `columns` of the records, cast to the types that their values have."""
    types = infer_types(records, columns)
    return records.select(*keys, *(F.col("record")[c].try_cast(types[c]).alias(c) for c in columns))


LANDED_JSON = "array<struct<" + ", ".join(f"{n}: string" for n in (
    "data_iniSE", "SE", "casos", "casos_est", "nivel", "DT_MEDICAO", "HR_MEDICAO", "TEM_INS", "CHUVA", "UMD_INS", "population")) + ">>"


def _path_key(name: str) -> Column:
    return F.nullif(F.regexp_extract("path", rf"/{name}=([^/]*)/", 1), F.lit(""))


def read_json_landing(files: DataFrame) -> DataFrame:
    """Objects of all `.json` files with the keys in their paths, one row each:
    weekly cases, station readings and population figures. Files that are not
    complete JSON give no rows."""
    text = F.unbase64("content").cast("string")
    whole = files.where(F.col("path").endswith(".json")).select("path", text.alias("text")).where(
        F.json_array_length("text").isNotNull() | F.json_object_keys("text").isNotNull())
    items = whole.select("path", F.posexplode(F.from_json("text", LANDED_JSON)).alias("place", "o"))
    path = F.col("path")
    kind = F.when(path.contains("/infodengue/"), "casos").when(path.contains("/inmet/"), "leituras").when(path.contains("/ibge/"), "populacao")
    geocode = F.when(kind != "leituras", F.regexp_extract("path", r"([^/]*)\.json$", 1)).try_cast("bigint")
    return items.select(
        "path", (F.col("place") + 1).alias("item"), kind.alias("tipo"), _path_key("disease").alias("disease"), _path_key("year").try_cast("int").alias("ano"),
        _path_key("station").alias("estacao_id"), geocode.alias("geocode"), F.coalesce("o.data_iniSE", "o.DT_MEDICAO").try_cast("date").alias("data"),
        int_from_text("o.SE").alias("SE"), int_from_text("o.casos").alias("casos"), safe_double("o.casos_est").alias("casos_est"),
        int_from_text("o.nivel").alias("nivel"), int_from_text("o.HR_MEDICAO").alias("hora_utc"), safe_double("o.TEM_INS").alias("temperatura_c"),
        safe_double("o.CHUVA").alias("precipitacao_mm"), safe_double("o.UMD_INS").alias("umidade_pct"), F.col("o.population").try_cast("bigint").alias("populacao"))
