"""Statistics over panels: descriptions, correlations, ranks, fits, bins.

Everything is one or a few distributed aggregates. Quantiles are exact
(``exact_quantiles``) or bounded-error (``percentile_approx``); they and the
ranks for the rank correlation come from value counts in ranges, so no step
sorts or merges a whole column on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.numbers import safe_div


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson r over rows where both are non-NULL; NULL when either side is
    constant (never a division error)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sxy = F.regr_sxy(a, b)
    den = F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
    return F.try_divide(sxy, F.when(den != 0, den))


def pair_count(a: str, b: str) -> Column:
    return F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull())


def correlation_pairs(df: DataFrame, pairs: list[tuple[str, str]], min_pairs: int = 3,
                      labels: list | None = None) -> list[Column]:
    """Aggregate expressions (pares_i, r_i) for each pair; r is 0 with fewer
    than ``min_pairs`` complete pairs."""
    out = []
    for i, (a, b) in enumerate(pairs):
        n = pair_count(a, b)
        r = F.when(n < min_pairs, F.lit(0.0)).otherwise(pearson(F.col(a).cast("double"), F.col(b).cast("double")))
        out += [n.alias(f"_n{i}"), r.alias(f"_r{i}")]
    return out


def correlation_table(df: DataFrame, pairs: list[tuple[str, str]], names: list[tuple], schema_cols: list[str],
                      min_pairs: int = 3, index: list[int] | None = None) -> DataFrame:
    """One row per requested pair, from a single aggregate over ``df``.

    ``names[k]`` labels output row k and ``index[k]`` (default k) says which
    aggregated pair it reports, so symmetric results are aggregated once.
    """
    agg = df.agg(*correlation_pairs(df, pairs, min_pairs))
    index = index if index is not None else list(range(len(names)))
    rows = [F.struct(*[F.lit(v).alias(c) for v, c in zip(name, schema_cols)],
                     F.col(f"_n{i}").alias("pares"), F.col(f"_r{i}").alias("r"))
            for name, i in zip(names, index)]
    return agg.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def exact_quantiles(values: DataFrame, value: str, probs: list[float], by: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact quantiles of ``value`` in each group, interpolated between neighbours.

    Returns ``by`` and ``quantis``, an array in order of ``probs``; NULL values do
    not count, and groups without others are left out. Needs ``spark.checkpoint.dir``.

    Approximate quantiles a little below and above each wanted one cut the values
    into ranges. Counting the ranges tells in which of them the wanted places lie,
    and only those, about ``4 / accuracy`` of the values each, are sorted. The
    result is exact however good the cuts are.
    """
    by = by or []
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("_all"))
    rows = values.select(group.alias("_g"), F.col(value).cast("double").alias("_v")).where("_v is not null").checkpoint()
    near = sorted({min(max(p + d / accuracy, 0.0), 1.0) for p in probs for d in (-2, 2)})
    cuts = rows.groupBy("_g").agg(F.percentile_approx("_v", near, accuracy).alias("_cuts"))
    ranged = rows.join(cuts, "_g").select("_g", "_v", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))).alias("_range"))
    # One row per group and range; what stands before a range gives the place of its first value.
    ranges = ranged.groupBy("_g", "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_g").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "_all": F.sum("_n").over(Window.partitionBy("_g"))})
    places = F.array(*(F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("_all") - 1)).alias("at")) for i, p in enumerate(probs)))
    wanted = ranges.select("_g", "_range", "_before", "_n", F.explode(places).alias("w")).select(
        "_g", "_range", "_before", "_n", "w.*", F.explode(F.array_distinct(F.array(F.floor("w.at"), F.ceil("w.at")))).alias("place"))
    wanted = wanted.where((F.col("place") >= F.col("_before")) & (F.col("place") < F.col("_before") + F.col("_n")))
    inside = ranged.join(wanted.select("_g", "_range").distinct(), ["_g", "_range"], "left_semi").groupBy("_g", "_range", "_v").agg(F.count("*").alias("_same"))
    upto = F.sum("_same").over(Window.partitionBy("_g", "_range").orderBy("_v"))
    found = inside.withColumn("_upto", upto).join(wanted, ["_g", "_range"]).where(
        (F.col("place") - F.col("_before") < F.col("_upto")) & (F.col("place") - F.col("_before") >= F.col("_upto") - F.col("_same")))
    # The lower and upper neighbour of each place, weighed by how near they are.
    low, high, part = F.min("_v"), F.max("_v"), F.max(F.col("at") - F.floor("at"))
    each = found.groupBy("_g", "i").agg((low + (high - low) * part).alias("q"))
    quantiles = each.groupBy("_g").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda e: e["q"]).alias("quantis"))
    return quantiles.select(*(F.col("_g")[c].alias(c) for c in by), "quantis")


def quantiles_of(df: DataFrame, value: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of a whole column; all NULL where it has no values."""
    found = exact_quantiles(df, value, probs).first()
    return found["quantis"] if found else [None] * len(probs)


def describe(df: DataFrame, col: str, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of one column.

    Exact quartiles interpolate linearly between order statistics; the
    approximate form uses a bounded-error summary with relative rank error
    1/accuracy.
    """
    probs = [0.25, 0.5, 0.75]
    values = df.select(F.col(col).cast("double").alias("x"))
    if approx:
        quartiles = F.percentile_approx("x", probs, accuracy).alias("_q")
    else:
        values = values.checkpoint()  # read several times
        quartiles = F.array(*(F.lit(q).cast("double") for q in quantiles_of(values, "x", probs))).alias("_q")
    agg = values.agg(F.count("x").alias("contagem"), F.avg("x").alias("media"), F.stddev_samp("x").alias("desvio"), F.min("x").alias("minimo"),
                     F.max("x").alias("maximo"), *([quartiles] if approx else []))
    agg = agg if approx else agg.select("*", quartiles)
    return agg.select("contagem", "media", "desvio", "minimo", *(F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))), "maximo")


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """OLS line y = intercept + slope * x over complete pairs, with r2."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    sxx, syy = F.regr_sxx(ys, xs), F.regr_syy(ys, xs)
    n = F.regr_count(ys, xs)
    ok = (n >= 2) & (sxx != 0)
    slope = F.when(ok, F.try_divide(F.regr_sxy(ys, xs), sxx))
    intercept = F.when(ok, F.regr_avgy(ys, xs) - F.try_divide(F.regr_sxy(ys, xs), sxx) * F.regr_avgx(ys, xs))
    r2 = F.when(ok & (syy != 0), F.pow(pearson(ys, xs), 2))
    return df.agg(n.alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def average_ranks(long: DataFrame, by: list[str], value: str, weight: str, n_buckets: int = 128) -> DataFrame:
    """Average rank (1-based, ties share the mean of their ranks) of every
    distinct ``value`` within each ``by`` group; a row counts ``weight`` times.

    Values are counted first; approximate quantiles split each group into
    range buckets (a bounded table, broadcast); bucket totals give offsets
    and a window inside each bucket gives running counts. No group is
    sorted whole on one task.
    """
    counts = long.groupBy(*by, value).agg(F.sum(weight).alias("_n"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    splits = long.groupBy(*by).agg(F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("_splits"))
    bucketed = counts.join(F.broadcast(splits), by, "inner").withColumn(
        "_b", F.size(F.filter("_splits", lambda s: s < F.col(value).cast("double")))
    ).drop("_splits")
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(F.sum("_bn").over(Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).drop("_bn")
    ranked = bucketed.join(F.broadcast(offsets), [*by, "_b"], "inner")
    running = F.sum("_n").over(Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return ranked.select(
        *by, value, (F.col("_off") + running - F.col("_n") + (F.col("_n") + 1) / 2.0).alias("_rank")
    )


def spearman(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Rank correlation of ``target`` with each column over complete pairs,
    ranks computed on those pairs only; NULL with fewer than 2 pairs or a
    constant rank column.

    Both sides of every pair are ranked in one pass: the pairs are stacked
    as (coluna, side, value) and ranked per (coluna, side). Needs
    ``spark.checkpoint.dir``.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(target).cast("double").alias("_x"), F.col(c).cast("double").alias("_y"))
        for c in cols
    ])).alias("s")
    long = df.select(pairs).select("s.*").filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    # Equal pairs count as one row from here on: most weeks have no cases and no
    # rain, and a join on single rows would send all of those to one task. The
    # pairs are stored, as several branches read them.
    long = long.groupBy("coluna", "_x", "_y").agg(F.count("*").alias("_w")).checkpoint()
    sides = long.select("coluna", "_w", F.explode(F.array(
        F.struct(F.lit("x").alias("_side"), F.col("_x").alias("_v")),
        F.struct(F.lit("y").alias("_side"), F.col("_y").alias("_v")),
    )).alias("t")).select("coluna", "_w", "t.*")
    ranks = average_ranks(sides, ["coluna", "_side"], "_v", "_w")
    rx = ranks.filter(F.col("_side") == "x").select("coluna", F.col("_v").alias("_x"), F.col("_rank").alias("_rx"))
    ry = ranks.filter(F.col("_side") == "y").select("coluna", F.col("_v").alias("_y"), F.col("_rank").alias("_ry"))
    totals = long.groupBy("coluna").agg(F.sum("_w").alias("pares"))
    # Ranks of n pairs have the mean (n + 1) / 2 on either side.
    x, y = (F.col(c) - (F.col("pares") + 1) / 2 for c in ("_rx", "_ry"))
    sums = long.join(rx, ["coluna", "_x"]).join(ry, ["coluna", "_y"]).join(totals, "coluna").groupBy("coluna", "pares").agg(
        *(F.sum(F.col("_w") * product).alias(name) for name, product in (("xy", x * y), ("xx", x * x), ("yy", y * y))))
    rho = safe_div(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy")))
    res = sums.select("coluna", "pares", F.when(F.col("pares") >= 2, rho).alias("rho"))
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "coluna string")
    return present.join(res, "coluna", "left").select(
        "coluna", F.coalesce("pares", F.lit(0)).cast("bigint").alias("pares"), "rho"
    )


def band_means(df: DataFrame, col: str, edges: list[float], labels: list[str], measure: str) -> DataFrame:
    """Mean of ``measure`` per right-closed bin (edge_i, edge_i+1]; every bin
    is present, NULL when empty. The lowest edge itself is in no bin."""
    x = F.col(col)
    band = F.lit(None).cast("string")
    for i in reversed(range(len(labels))):
        band = F.when((x > edges[i]) & (x <= edges[i + 1]), F.lit(labels[i])).otherwise(band)
    got = df.withColumn("_faixa", band).filter(F.col("_faixa").isNotNull()).groupBy("_faixa").agg(
        F.avg(measure).alias("incidencia_media"))
    spark = df.sparkSession
    bins = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "faixa string, _i int")
    return bins.join(got, bins["faixa"] == got["_faixa"], "left").orderBy("_i").select("faixa", "incidencia_media")


def quantile_bin_means(df: DataFrame, col: str, q: int, labels: list[str], measure: str) -> DataFrame:
    """Mean of ``measure`` per quantile bin of ``col``: edges are exact
    interpolated quantiles; bin 1 is closed, the others right-closed. Equal
    edges give an empty result (the bins would not be well defined).

    The q + 1 edges are one aggregate row; they come back to the driver and
    return as literals, so tagging rows needs no join at all.
    """
    probs = [i / q for i in range(q + 1)]
    df = df.checkpoint()  # read twice
    edges = quantiles_of(df, col, probs)
    spark = df.sparkSession
    bins = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "faixa string, _i int")
    if None in edges or len(set(edges)) != len(edges):
        return bins.filter(F.lit(False)).select("faixa", F.lit(None).cast("double").alias("incidencia_media"))
    x = F.col(col)
    band = F.lit(None).cast("int")
    for i in reversed(range(q)):
        lo, hi = F.lit(float(edges[i])), F.lit(float(edges[i + 1]))
        inside = (x >= lo) & (x <= hi) if i == 0 else (x > lo) & (x <= hi)
        band = F.when(inside, F.lit(i)).otherwise(band)
    got = df.withColumn("_bin", band).filter(F.col("_bin").isNotNull()).groupBy("_bin").agg(
        F.avg(measure).alias("incidencia_media"))
    out = bins.join(got, F.col("_i") == F.col("_bin"), "left")
    return out.orderBy("_i").select("faixa", "incidencia_media")
