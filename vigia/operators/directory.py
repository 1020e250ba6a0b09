"""The municipality directory export and its column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.names import strip
from vigia.functions.places import _FOLD_DST, _FOLD_SRC


def clean_directory(raw: DataFrame, code_col: str = "codigo_municipio_completo",
                    name_col: str = "nome_municipio") -> DataFrame:
    """One name per 7-digit geocode.

    Codes are trimmed and lose one trailing '.0'; anything that is not then
    exactly 7 ASCII digits (banner rows, truncated codes) is dropped. Names
    are trimmed, case and Unicode form kept; a missing name becomes
    'Município <code>'. Conflicting names resolve to the smallest in binary
    order, which makes the result independent of row order.
    """
    code = F.regexp_replace(strip(F.col(code_col)), r"\.0$", "")
    name = strip(F.col(name_col))
    rows = raw.select(code.alias("code"), name.alias("name")).filter(F.col("code").rlike(r"^[0-9]{7}$"))
    rows = rows.select(
        F.col("code").cast("bigint").alias("geocode"),
        F.when((F.col("name").isNull()) | (F.col("name") == ""), F.concat(F.lit("Município "), F.col("code")))
        .otherwise(F.col("name"))
        .alias("nome_municipio"),
    )
    return rows.groupBy("geocode").agg(F.min("nome_municipio").alias("nome_municipio"))


def state_names(raw: DataFrame) -> DataFrame:
    """(state code text, state name): the smallest name given for each code."""
    return raw.filter(F.col("nome_uf").isNotNull()).groupBy(F.col("uf").alias("uf_code")).agg(
        F.min("nome_uf").alias("nome_uf")
    )


def _plain(name: str) -> str:
    table = str.maketrans(_FOLD_SRC, _FOLD_DST)
    return name.translate(table).lower()


def detect_key_columns(raw: DataFrame) -> DataFrame:
    """Which columns hold the 7-digit municipality code and the name.

    By header words first (last matching column wins); otherwise by content,
    measured in one distributed aggregate over all columns: the first column
    where over half the non-NULL trimmed values are 7 digits, and the first
    other text column whose values have mean length > 3.
    """
    spark = raw.sparkSession
    names = raw.columns
    plain = [_plain(n) for n in names]
    by_name_code = [n for n, p in zip(names, plain) if all(w in p for w in ("codigo", "municipio", "completo"))]
    by_name_name = [n for n, p in zip(names, plain) if "nome" in p and "municipio" in p]
    code_col = by_name_code[-1] if by_name_code else None
    name_col = by_name_name[-1] if by_name_name else None

    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    if code_col is None or name_col is None:
        aggs = []
        for i, n in enumerate(names):
            s = F.col(f"`{n}`").cast("string")
            aggs.append(F.count(s).alias(f"n{i}"))
            aggs.append(F.count_if(F.trim(s).rlike(r"^[0-9]{7}$")).alias(f"d{i}"))
            aggs.append(F.avg(F.length(s)).alias(f"l{i}"))
        stats = raw.agg(*aggs).first()
        if code_col is None:
            for i, n in enumerate(names):
                if stats[f"n{i}"] and stats[f"d{i}"] * 2 > stats[f"n{i}"]:
                    code_col = n
                    break
        if name_col is None:
            for i, n in enumerate(names):
                if n != code_col and n in text_cols and stats[f"l{i}"] is not None and stats[f"l{i}"] > 3:
                    name_col = n
                    break
    return spark.createDataFrame([(code_col, name_col)], "coluna_codigo string, coluna_nome string")
