"""Records of landed files whose bytes are kept in the `raw_files` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.sources import contents
from vigia.sources.tables import read_table

#: Health units, with the type that a column has when no file fills it.
UNIT_COLUMNS = {"geocode": "bigint", "unidade": "string", "bairro": "string", "leitos": "bigint", "cobertura_pct": "double",
                "atualizado_em": "date", "agentes": "bigint"}
DIRECTORY_COLUMNS = ["uf", "nome_uf", "municipio", "codigo_municipio_completo", "nome_municipio"]


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Health units from CSV files of any dialect."""
    return contents.typed(contents.read_delimited(read_table(spark, root, "raw_files")), ["path", "row_no"], UNIT_COLUMNS)


def read_zipped(spark: SparkSession, root: str) -> DataFrame:
    """Health units from the first data file of each archive."""
    records = contents.read_zipped(read_table(spark, root, "raw_files")).withColumnRenamed("member", "membro")
    return contents.typed(records, ["path", "membro", "row_no"], UNIT_COLUMNS)


def read_spreadsheets(spark: SparkSession, root: str, csv_out: str | None = None) -> DataFrame:
    """Municipality lists from spreadsheets, all cells as text."""
    rows = contents.read_spreadsheets(read_table(spark, root, "raw_files"), csv_out=csv_out)
    return rows.select("path", F.col("row_no").alias("linha"), *(F.col("record")[c].alias(c) for c in DIRECTORY_COLUMNS))


def read_json_landing(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cases, station readings and population figures from JSON files."""
    return contents.read_json_landing(read_table(spark, root, "raw_files"))
