"""Readers for raw landed files: case CSVs, station files, delimited files of
unknown dialect and JSON landings.

Text files are read with ``binaryFile`` (one row per file, with its path and
modification time), decoded with the file's charset and split into numbered
lines with ``posexplode``. Each file is handled by one task, files are
spread over all tasks, and line numbers are exact — which the station files
need, because their first nine lines are metadata and a header.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.operators.weather import MEASURES

# Declared schema of the weekly case feed (30 columns, in file order).
CASE_COLUMNS = [
    ("data_iniSE", "date"), ("SE", "int"), ("casos_est", "double"), ("casos_est_min", "double"),
    ("casos_est_max", "double"), ("casos", "string"), ("p_rt1", "double"), ("p_inc100k", "double"),
    ("Localidade_id", "int"), ("nivel", "int"), ("id", "bigint"), ("versao_modelo", "string"),
    ("tweet", "string"), ("Rt", "double"), ("pop", "double"), ("tempmin", "double"), ("umidmax", "double"),
    ("receptivo", "int"), ("transmissao", "int"), ("nivel_inc", "int"), ("umidmed", "double"),
    ("umidmin", "double"), ("tempmed", "double"), ("tempmax", "double"), ("casprov", "string"),
    ("casprov_est", "double"), ("casprov_est_min", "double"), ("casprov_est_max", "double"),
    ("casconf", "string"), ("notif_accum_year", "string"),
]
CASE_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in CASE_COLUMNS)
STATION_FIELDS = ["data", "hora_utc", *MEASURES]
STATION_PREAMBLE = 8


def _files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def _split_lines(text) -> F.Column:
    """Lines of a text; the empty piece after a final line break is not a line."""
    parts = F.split(text, r"\r?\n")
    return F.when(F.try_element_at(parts, F.lit(-1)) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _numbered_lines(files: DataFrame, charset: str) -> DataFrame:
    """(file_path, file_modified, line_no, line) for every line of every file."""
    text = F.decode(F.col("content"), charset)
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("file_modified"),
        F.posexplode(_split_lines(text)).alias("_pos", "line"),
    ).select("file_path", "file_modified", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def relative_paths(df: DataFrame, root: str, prefix: str = "") -> DataFrame:
    """Rewrite ``file_path`` (a file URI) relative to ``root``, under ``prefix``."""
    base = re.escape(root.rstrip("/") + "/")
    return df.withColumn("file_path", F.regexp_replace("file_path", "^.*?" + base, prefix))


def read_case_csv(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Landed case files (``disease=D/year=Y/<geocode>.csv``) as case lines:
    the 30 declared columns, with path, version time and line number.

    Lines are parsed with ``from_csv`` against the declared schema, so no
    type inference runs; the header line (line 1) is dropped; empty lines
    are skipped.
    """
    files = _files(spark, root, "*.csv")
    if years is not None:
        files = files.filter(F.regexp_extract("path", r"/year=([0-9]+)/", 1).cast("int").isin([int(y) for y in years]))
    lines = _numbered_lines(files, "UTF-8").filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = lines.select("file_path", "file_modified", "line_no",
                          F.from_csv("line", CASE_SCHEMA, {"mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("file_path", "file_modified", "line_no", "r.*")


def read_station_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Station files (Latin-1, ';', 8 metadata lines then a header) as
    (lines, headers): every line after the preamble with its fields as text,
    and the preamble's ``KEY:;value`` pairs. ``.CSV`` and ``.csv`` both count.
    """
    files = _files(spark, root, "*.[cC][sS][vV]")
    lines = _numbered_lines(files, "ISO-8859-1")
    fields = F.split(F.col("line"), ";")

    def field(i: int):
        v = F.try_element_at(fields, F.lit(i + 1))
        return F.when(v != "", v)

    # An empty line (such as a trailing one) becomes a row with every field NULL.
    data = lines.filter(F.col("line_no") > STATION_PREAMBLE).select(
        "file_path", "line_no", *[field(i).alias(name) for i, name in enumerate(STATION_FIELDS)])
    headers = lines.filter(F.col("line_no") <= STATION_PREAMBLE).select(
        "file_path", "line_no", field(0).alias("key"), field(1).alias("value"))
    return data, headers.filter(F.col("key").isNotNull())


SEPARATORS = [",", ";", "\t", "|"]


def _split_on(line: F.Column, sep: F.Column) -> F.Column:
    """Fields of a delimited line: separators inside double quotes do not
    split, surrounding quotes are removed and doubled quotes unescaped."""
    outside_quotes = '(?=(?:[^"]*"[^"]*")*[^"]*$)'
    parts = F.split(line, F.concat(F.lit("["), sep, F.lit("]" + outside_quotes)))
    return F.transform(parts, lambda v: F.replace(F.regexp_replace(v, '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')))


def sniff_separator(first_lines: DataFrame) -> DataFrame:
    """The candidate separator occurring most often in each file's first line."""
    counts = F.array(*[F.struct((F.size(F.split("line", f"[{s}]")) - 1).alias("n"), F.lit(s).alias("sep"))
                       for s in SEPARATORS])
    return first_lines.select("file_path", F.array_max(counts)["sep"].alias("sep"))


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files of unknown dialect, as (file_path, line_no, row) with
    ``row`` a map from header name to value.

    A file is UTF-8 when its bytes are valid UTF-8, else Latin-1; its
    separator is the most frequent candidate in its header line. Values stay
    text in the map; ``typed`` gives typed columns.
    """
    files = _files(spark, path)
    valid_utf8 = F.try_validate_utf8(F.col("content").cast("string")).isNotNull()
    text = F.when(valid_utf8, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    lines = files.select(F.col("path").alias("file_path"), F.posexplode(_split_lines(text)).alias("_pos", "line")) \
        .filter(F.col("line") != "").withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos")
    first = lines.groupBy("file_path").agg(F.min("line_no").alias("_first"), F.min_by("line", "line_no").alias("line"))
    header = sniff_separator(first).join(first, "file_path").select(
        "file_path", "sep", "_first", _split_on(F.col("line"), F.col("sep")).alias("_h"))
    body = lines.join(header, "file_path").filter(F.col("line_no") > F.col("_first"))
    values = _split_on(F.col("line"), F.col("sep"))
    padded = F.slice(F.concat(values, F.array_repeat(F.lit(None).cast("string"), F.size("_h"))), 1, F.size("_h"))
    return body.select("file_path", "line_no", F.map_from_arrays(F.col("_h"), padded).alias("row"))


def typed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pivot ``read_delimited`` rows to columns, each typed as bigint, double
    or string: the narrowest type every non-empty value of that column fits."""
    wide = rows.select("file_path", "line_no", *[F.col("row")[c].alias(c) for c in columns])
    checks = []
    for c in columns:
        v = F.trim(F.col(c))
        checks += [F.count_if(v.isNotNull() & (v != "") & v.try_cast("bigint").isNull()).alias(f"{c}__nl"),
                   F.count_if(v.isNotNull() & (v != "") & v.try_cast("double").isNull()).alias(f"{c}__nd")]
    stats = wide.agg(*checks).first()
    out = []
    for c in columns:
        v = F.trim(F.col(c))
        kind = "bigint" if stats[f"{c}__nl"] == 0 else "double" if stats[f"{c}__nd"] == 0 else "string"
        out.append((F.when(v != "", v).try_cast(kind) if kind != "string" else F.col(c)).alias(c))
    return wide.select("file_path", "line_no", *out)


def read_json_landing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Landed JSON: weekly case arrays under ``disease=D/year=Y/<geocode>.json``
    and population objects under ``n6=<geocode>/year=Y/``, with the keys in
    their paths.

    Returns (cases, population). Case files are JSON arrays, so they are
    read with ``multiLine``; population files hold one object each.
    """
    case_schema = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in CASE_COLUMNS])
    cases = (spark.read.schema(case_schema).option("multiLine", True).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").json(f"{root.rstrip('/')}/cases")
             .withColumn("file_path", F.col("_metadata.file_path")))
    cases = cases.select(
        F.regexp_extract("file_path", r"disease=([^/]+)/", 1).alias("disease"),
        F.regexp_extract("file_path", r"year=([0-9]+)/", 1).cast("int").alias("year"),
        F.regexp_extract("file_path", r"/([0-9]+)\.json$", 1).cast("bigint").alias("geocode"),
        *[n for n, _ in CASE_COLUMNS],
    )
    pop = (spark.read.schema("geocode bigint, year int, population bigint, source string, request_id bigint")
           .option("recursiveFileLookup", "true").json(f"{root.rstrip('/')}/population")
           .withColumn("_path", F.col("_metadata.file_path")))
    pop = pop.select(
        F.regexp_extract("_path", r"n6=([0-9]+)/", 1).cast("bigint").alias("geocode_path"),
        F.regexp_extract("_path", r"year=([0-9]+)/", 1).cast("int").alias("year_path"),
        "geocode", "year", "population", "source", "request_id",
    )
    return cases, pop


def read_source_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog (warehouse sources and gold tables)."""
    return spark.table(name)


def union_sources(dfs: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
