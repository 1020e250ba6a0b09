"""Incremental silver jobs on Structured Streaming.

Landed case-file versions and station-file lines arrive as new Parquet files
in a landing folder. Each micro-batch merges its rows into a versioned state
table (the current landing) and rewrites only the silver partitions whose
rows changed. State versions are keyed by batch id, so a batch replayed
after a restart rewrites the same version and neither loses nor repeats
rows; progress itself lives in the stream checkpoint on shared storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigia.operators import cases as case_ops
from vigia.operators import weather as weather_ops
from vigia.sources.landing import current_case_lines


def _previous_state(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """The state version written by the latest batch before ``batch_id``."""
    try:
        versions = spark.read.parquet(state).select("_batch").distinct()
    except AnalysisException as missing:  # any other failure must stop the batch
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    prev = versions.filter(F.col("_batch") < batch_id).agg(F.max("_batch")).first()[0]
    if prev is None:
        return None
    return spark.read.parquet(state).filter(F.col("_batch") == prev).drop("_batch")


def _write_state(df: DataFrame, state: str, batch_id: int) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").partitionBy("_batch").parquet(state)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    return spark.read.parquet(state).filter(F.col("_batch") == batch_id).drop("_batch")


def _refresh(silver: DataFrame, touched: DataFrame, path: str, keys: list[str]) -> None:
    """Bring the touched partitions of the table at `path` to what `silver` holds.

    Only they are rewritten. An overwrite leaves partitions alone that get no
    rows, so if one is empty now, the table is replaced as a whole.
    """
    spark = silver.sparkSession
    touched = touched.select(*keys).distinct().checkpoint()
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    part = silver.alias("s").join(touched.alias("t"), same, "left_semi").checkpoint()
    emptied = not touched.alias("s").join(part.select(*keys).distinct().alias("t"), same, "left_anti").isEmpty()
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static" if emptied else "dynamic")
    try:
        (silver if emptied else part).hint("rebalance", *(F.col(k) for k in keys)).write.mode("overwrite").partitionBy(*keys).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def stream_silver_cases(spark: SparkSession, landing: str, schema, places: DataFrame, out: str, state: str,
                        checkpoint: str, years=case_ops.DEFAULT_YEARS) -> StreamingQuery:
    """Keep silver cases current from a stream of landed case-file versions.

    A version older than the stored one of its file changes nothing; a newer
    one replaces all rows of that file.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev = _previous_state(s, state, batch_id)
        merged = batch if prev is None else prev.unionByName(batch)
        current = _write_state(current_case_lines(merged), state, batch_id)
        changed = batch.select("file_path").distinct()
        touched = current.join(changed, "file_path", "left_semi")
        if prev is not None:
            touched = touched.unionByName(prev.join(changed, "file_path", "left_semi"))
        _refresh(case_ops.silver_cases(current, places, years), case_ops.silver_cases(touched, places, years),
                 out, ["uf", "ano_epidemiologico"])

    stream = spark.readStream.schema(schema).parquet(landing)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_silver_weather(spark: SparkSession, landing: str, schema, out: str, state: str,
                          checkpoint: str) -> StreamingQuery:
    """Keep hourly silver weather current from a stream of station-file lines.

    The state holds the winning line per station-hour with its ranking
    fields; a later file's line replaces it, an earlier one changes nothing.
    """
    payload = ["uf", "filename", "ano", *weather_ops.SILVER_MEASURES]

    def ranked_lines(lines: DataFrame) -> DataFrame:
        dated = weather_ops.dated_lines(lines).select(
            "uf", "estacao_id", "filename", "data_medicao", "hora_utc", "ano", "line_no", "_start",
            *[weather_ops.decimal_comma(src).alias(dst) for dst, src in weather_ops.SILVER_MEASURES.items()])
        return dated

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev = _previous_state(s, state, batch_id)
        new = ranked_lines(batch)
        merged = new if prev is None else prev.unionByName(new)
        best = _best(merged, payload)
        current = _write_state(best, state, batch_id)
        touched = new.select("uf", "ano")
        if prev is not None:  # a later file may take a station-hour from another partition
            touched = touched.union(prev.join(new.select(*weather_ops.READING_KEY).distinct(), weather_ops.READING_KEY, "left_semi").select("uf", "ano"))
        silver = current.select("uf", "estacao_id", "filename", "data_medicao", "hora_utc", *weather_ops.SILVER_MEASURES, "ano")
        _refresh(silver, touched, out, ["uf", "ano"])

    stream = spark.readStream.schema(schema).parquet(landing)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _best(rows: DataFrame, payload: list[str]) -> DataFrame:
    """Winning line per station-hour, keeping line_no for later merges."""
    best = F.max(F.struct(F.col("_start"), F.col("filename"), F.col("line_no"),
                          *[F.col(c) for c in payload if c != "filename"])).alias("_best")
    return rows.groupBy(*weather_ops.READING_KEY).agg(best).select(*weather_ops.READING_KEY, "_best.*")
