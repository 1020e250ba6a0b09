"""Small tables for tests."""

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, schema: str, *rows: dict) -> DataFrame:
    """A table of the given rows; values that a row does not name are NULL."""
    names = [column.split()[0] for column in schema.split(", ")]
    assert all(set(row) <= set(names) for row in rows)
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)
