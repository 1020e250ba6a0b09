"""Early warning on weekly cases: how late reports come in, and which weeks are
above what earlier years let expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.numbers import int_from_text, safe_div
from vigia.functions.paths import folder_value
from vigia.sources.landing import VERSION_KEY


def reporting_delay(reports: DataFrame, final_after: int = 12) -> DataFrame:
    """Share of a week's final cases that was known n weeks after it began.

    Compares all landed versions of each dengue file (`case_reports` rows). A
    week's final cases are those of the file's newest version, once that is
    `final_after` weeks younger than the week. One row per delay in whole weeks
    below that: `atraso_semanas, comparacoes, casos_informados, casos_finais,
    completude`. Weeks that the newest version lacks are left out, and so are
    lines without a date or a count.
    """
    lines = reports.where(folder_value("file_path", "disease") == "dengue").select(*VERSION_KEY, "line_no", "data_iniSE", "casos").dropDuplicates([*VERSION_KEY, "line_no"])
    count = F.when(F.col("data_iniSE").isNotNull(), int_from_text("casos"))
    weeks = lines.groupBy(*VERSION_KEY, "data_iniSE").agg(F.sum(count).alias("informado"))
    # A version all of whose lines are unusable can still be the newest.
    weeks = weeks.withColumn("_newest", F.max("file_modified").over(Window.partitionBy("file_path"))).where("informado is not null")
    delay = F.floor(F.datediff(F.col("file_modified").cast("date"), "data_iniSE") / 7).cast("int")
    newest = F.when(F.col("file_modified") == F.col("_newest"), F.struct("informado", delay.alias("atraso")))
    weeks = weeks.withColumn("_final", F.max(newest).over(Window.partitionBy("file_path", "data_iniSE"))).withColumn("atraso_semanas", delay)
    compared = weeks.where((F.col("_final.atraso") >= final_after) & F.col("atraso_semanas").between(0, final_after - 1))
    sums = compared.groupBy("atraso_semanas").agg(
        F.count("*").alias("comparacoes"), F.sum("informado").alias("casos_informados"), F.sum("_final.informado").alias("casos_finais"))
    return sums.withColumn("completude", safe_div(F.col("casos_informados").cast("double"), F.col("casos_finais")))


def endemic_channel(silver: DataFrame, year: int = 2025, width: float = 1.96) -> DataFrame:
    """Weeks of `year` against the same week of all earlier years, by municipality.

    `silver` holds silver case rows. `limite` is the mean of the earlier years
    plus `width` standard deviations, `acima` whether the week's cases exceed it;
    both are NULL with fewer than two earlier years. Years without a row for the
    week are absent, not zero.
    """
    place_week = ["geocode", "semana_epidemiologica"]
    sums = (silver.where(F.col("casos_notificados").isNotNull() & (F.col("ano_epidemiologico") <= year))
            .groupBy(*place_week, "ano_epidemiologico").agg(F.sum("casos_notificados").alias("casos")))
    before = F.when(F.col("ano_epidemiologico") < year, F.col("casos"))
    channel = sums.groupBy(*place_week).agg(
        F.max(F.when(F.col("ano_epidemiologico") == year, F.col("casos"))).alias("casos"), F.count(before).cast("int").alias("anos_base"),
        F.avg(before).alias("media"), F.stddev_samp(before).alias("desvio")).where("casos is not null")
    return channel.withColumn("limite", F.col("media") + width * F.col("desvio")).withColumn("acima", F.col("casos") > F.col("limite"))


def evaluate_alerts(silver: DataFrame, horizons: tuple[int, ...] = (1, 2, 3, 4), level: int = 3, outbreak: float = 300.0) -> DataFrame:
    """How well alert levels of silver case rows warn of outbreaks some weeks later.

    A week is an alert from `level` on and an outbreak above an incidence of
    `outbreak`. Each municipality's weeks are compared with the week exactly
    `horizonte` weeks later; weeks that are outbreaks already do not count.
    """
    weeks = silver.where("data_inicio_semana is not null").groupBy("geocode", "data_inicio_semana").agg(
        F.max("nivel_alerta").alias("nivel"), F.max("incidencia_100k").alias("incidencia"))
    place = Window.partitionBy("geocode").orderBy(F.unix_date("data_inicio_semana"))
    later = F.array(*(F.struct(F.lit(h).alias("horizonte"), F.max("incidencia").over(place.rangeBetween(7 * h, 7 * h)).alias("depois")) for h in horizons))
    pairs = weeks.withColumn("_later", later).where((F.col("nivel").isNotNull()) & (F.col("incidencia") <= outbreak)).select("nivel", F.explode("_later").alias("l")).where("l.depois is not null")
    alert, follows = F.col("nivel") >= level, F.col("l.depois") > outbreak
    counts = pairs.groupBy("l.horizonte").agg(
        F.count("*").alias("pares"), F.count_if(alert).alias("alertas"), F.count_if(follows).alias("surtos"), F.count_if(alert & follows).alias("acertos"))
    all_horizons = silver.sparkSession.createDataFrame([(h,) for h in horizons], "horizonte int").join(counts, "horizonte", "left").fillna(0)
    hits = F.col("acertos").cast("double")
    return all_horizons.select(
        "horizonte", "pares", "alertas", "surtos", "acertos", (F.col("alertas") - F.col("acertos")).alias("falsos_alarmes"), (F.col("surtos") - F.col("acertos")).alias("surtos_perdidos"),
        safe_div(hits, F.col("alertas")).alias("precisao"), safe_div(hits, F.col("surtos")).alias("sensibilidade"))
