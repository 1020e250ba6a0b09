"""Data-quality rules, contracts and profiles.

Rule sets run as one aggregate of ``count_if`` expressions (plus one grouped
count where a rule is about uniqueness), instead of one scan per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.paths import file_name
from vigia.functions.places import UFS


class QualityError(RuntimeError):
    """Raised in strict mode when a rule fails."""


def _no(c: Column) -> Column:
    """Offends only when the condition is true (a NULL comparison does not)."""
    return F.coalesce(c, F.lit(False))


def rule_report(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule: failures and passed. ``rules`` are (name, offending
    row condition); the special condition None means 'table is empty'."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, cond) in enumerate(rules):
        if cond is not None:
            aggs.append(F.count_if(_no(cond)).alias(f"_f{i}"))
    agg = df.agg(*aggs)
    rows = []
    for i, (name, cond) in enumerate(rules):
        fails = F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0)) if cond is None else F.col(f"_f{i}")
        rows.append(F.struct(F.lit(name).alias("rule"), fails.cast("bigint").alias("failures")))
    out = agg.select(F.explode(F.array(*rows)).alias("x")).select("x.*")
    return out.withColumn("passed", F.col("failures") == 0)


def check_cases(silver: DataFrame) -> DataFrame:
    """The eleven rules of the silver case table."""
    c = F.col
    rules = [
        ("Total rows > 0", None),
        ("No NULL Geocodes", c("geocode").isNull()),
        ("No NULL Data Inicio Semana", c("data_inicio_semana").isNull()),
        ("No NULL UF", c("uf").isNull()),
        ("Valid UF Length", F.length("uf") != 2),
        ("Non-negative Notified Cases", c("casos_notificados") < 0),
        ("Valid Week Range", (c("semana_epidemiologica") < 1) | (c("semana_epidemiologica") > 53)),
        ("Valid Year Range", (c("ano_epidemiologico") < 2020) | (c("ano_epidemiologico") > 2025)),
        ("Year matches date (tolerant)",
         (F.year("data_inicio_semana") != c("ano_epidemiologico"))
         & (F.year("data_inicio_semana") != c("ano_epidemiologico") - 1)),
    ]
    dated = ("No duplicates (geocode,date)", c("data_inicio_semana").isNotNull() & (c("_rows") > 1))
    year = ("Year Partition Logic", c("ano_epidemiologico").isNull() | (c("ano_epidemiologico") < 2000) | (c("ano_epidemiologico") > 2100))
    by_row = [(name, condition) for name, condition in [*rules, year] if condition is not None]
    # Counted per place and date first, so that repeated dates show in the same pass over the table.
    groups = silver.groupBy("geocode", "data_inicio_semana").agg(
        F.count("*").alias("_rows"), *(F.count_if(_no(condition)).alias(f"_f{i}") for i, (_, condition) in enumerate(by_row)))
    totals = groups.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"), F.count_if(dated[1]).alias("_repeated"),
                        *(F.coalesce(F.sum(f"_f{i}"), F.lit(0)).alias(f"_f{i}") for i in range(len(by_row))))
    failures = {name: c(f"_f{i}") for i, (name, _) in enumerate(by_row)}
    failures |= {rules[0][0]: (c("_rows") == 0).cast("bigint"), dated[0]: c("_repeated")}
    report = F.array(*(F.struct(F.lit(name).alias("rule"), failures[name].alias("failures")) for name, _ in [*rules, dated, year]))
    return totals.select(F.explode(report).alias("x")).select("x.*").withColumn("passed", c("failures") == 0)


def check_weather(silver: DataFrame) -> DataFrame:
    """The five rules of the silver weather table."""
    c = F.col
    return rule_report(silver, [
        ("Total rows > 0", None),
        ("No NULL UF", c("uf").isNull() | (c("uf") == "")),
        ("No NULL Date", c("data_medicao").isNull()),
        ("Valid Temp Range (-10 to 50)", (c("temperatura_c") < -10) | (c("temperatura_c") > 50)),
        ("Valid Year", c("ano").isNull() | (c("ano") < 2000) | (c("ano") > 2100)),
    ])


def enforce(report: DataFrame, strict: bool) -> DataFrame:
    """In strict mode, raise when any rule failed (the report is one row per
    rule, so bringing it to the driver is bounded)."""
    if strict:
        failed = [r["rule"] for r in report.filter(~F.col("passed")).select("rule").collect()]
        if failed:
            raise QualityError(f"quality rules failed: {failed}")
    return report


# Model input contract of the hybrid panel: column -> (required, allowed set, min, max)
PANEL_CONTRACT = {
    "geocode": (True, None, None, None),
    "uf": (True, UFS, None, None),
    "semana_epidemiologica": (True, None, 1, 53),
    "ano_epidemiologico": (True, None, 2010, 2025),
    "inmet_temp_media": (False, None, -10, 50),
    "inmet_precip_tot": (False, None, 0, None),
    "casos_notificados": (True, None, 0, None),
    "populacao": (False, None, 0, None),
}


def validate_contract(df: DataFrame, contract: dict = PANEL_CONTRACT,
                      keys: tuple[str, ...] = ("geocode", "ano_epidemiologico", "semana_epidemiologica")) -> DataFrame:
    """Every failed (row, check) with the offending value as text.

    Each row builds an array of failed-check structs, exploded; extra
    columns are allowed.
    """
    checks = []
    for col, (required, allowed, lo, hi) in contract.items():
        x = F.col(col)
        if required:
            checks.append(F.when(x.isNull(), F.struct(F.lit(col).alias("coluna"), F.lit("not_null").alias("verificacao"),
                                                      F.lit(None).cast("string").alias("valor"))))
        if allowed is not None:
            checks.append(F.when(x.isNotNull() & ~x.isin(list(allowed)), F.struct(
                F.lit(col).alias("coluna"), F.lit("isin").alias("verificacao"), x.cast("string").alias("valor"))))
        if lo is not None:
            checks.append(F.when(x < lo, F.struct(
                F.lit(col).alias("coluna"), F.lit("ge").alias("verificacao"), x.cast("string").alias("valor"))))
        if hi is not None:
            checks.append(F.when(x > hi, F.struct(
                F.lit(col).alias("coluna"), F.lit("le").alias("verificacao"), x.cast("string").alias("valor"))))
    failed = F.filter(F.array(*checks), lambda s: s.isNotNull())
    out = df.select(*keys, F.explode(failed).alias("f"))
    return out.select("f.coluna", "f.verificacao", "f.valor", *keys)


def null_profile(df: DataFrame) -> DataFrame:
    """Type, NULL count and NULL percentage per column, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("coluna"), F.lit(f.dataType.simpleString()).alias("tipo"),
                     F.col(f"_n{i}").alias("nulos")) for i, f in enumerate(df.schema.fields)]
    out = agg.select("_rows", F.explode(F.array(*rows)).alias("x")).select("_rows", "x.*")
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(100.0 * F.col("nulos") / F.col("_rows"))
    return out.select("coluna", "tipo", "nulos", pct.alias("pct_nulos"))


def audit_filenames(lines: DataFrame, pattern: str = r"INMET_[A-Z]{2}_([A-Z]{2})_") -> DataFrame:
    """Distinct file names the naming pattern fails on (no match, or an empty
    first group)."""
    names = lines.select(file_name("file_path").alias("filename")).distinct()
    grp = F.regexp_extract("filename", pattern, 1)
    return names.filter(~F.col("filename").rlike(pattern) | (grp == ""))


# Credential-bearing file names (matched from the start, any case) and
# assignment patterns searched in text.
SECRET_FILE_PATTERNS = [
    r"\.env.*", r".*_credentials\.json", r".*_key\.json", r".*_secret\.json",
    r"airflow_settings\.yaml", r"id_rsa", r"id_dsa", r".*\.pem",
]
SECRET_CONTENT_PATTERNS = [
    r"""API_KEY\s*=\s*['"].+['"]""",
    r"""PASSWORD\s*=\s*['"].+['"]""",
    r"""SECRET\s*=\s*['"].+['"]""",
    r"""TOKEN\s*=\s*['"].+['"]""",
]


def scan_secrets(docs: DataFrame, name_patterns: list[str] = SECRET_FILE_PATTERNS,
                 patterns: list[str] = SECRET_CONTENT_PATTERNS) -> DataFrame:
    """Masked credential findings per document.

    A sensitive source name gives one finding and skips the text scan;
    otherwise every match of every content pattern is a finding, masked
    after its first four characters.
    """
    name_hits = F.filter(F.array(*[
        F.when(F.col("source").rlike(f"(?i)^(?:{p})"), F.lit(p)) for p in name_patterns
    ]), lambda x: x.isNotNull())
    tagged = docs.select("doc_id", "source", "text", name_hits.alias("_names"))
    by_name = tagged.filter(F.size("_names") > 0).select(
        "doc_id", F.explode("_names").alias("padrao"), F.lit(1).alias("ocorrencia"),
        F.lit(None).cast("string").alias("mascarado"))
    texts = tagged.filter(F.size("_names") == 0)
    found = texts.select("doc_id", F.explode(F.array(*[
        F.struct(F.lit(p).alias("padrao"), F.regexp_extract_all("text", F.lit(f"({p})"), 1).alias("m"))
        for p in patterns
    ])).alias("x")).select("doc_id", "x.padrao", F.posexplode("x.m").alias("pos", "match"))
    masked = F.concat(F.substring("match", 1, 4), F.repeat(F.lit("*"), F.greatest(F.length("match") - 4, F.lit(0))))
    by_text = found.select("doc_id", "padrao", (F.col("pos") + 1).cast("int").alias("ocorrencia"), masked.alias("mascarado"))
    return by_name.unionByName(by_text)


ASSERTIONS = ("brz_infodengue_not_empty", "slv_dengue_geocode_valid", "gold_no_negative_cases", "gold_population_positive", "ml_features_complete")


def failed_rows(bronze: DataFrame, silver: DataFrame, panel: DataFrame, features: DataFrame) -> DataFrame:
    """Every row that breaks a warehouse assertion, once for each that it breaks.

    Returns `assertion`, the row's place and week, and `valor`, the offending
    number where the assertion is about one. An empty ``bronze`` gives one row
    with the assertion only. Each table is read once.
    """
    c = F.col

    def broken(table: DataFrame, *checks: tuple[str, Column, Column]) -> DataFrame:
        found = F.array(*(F.when(_no(offends), F.struct(F.lit(name).alias("assertion"), value.cast("double").alias("valor"))) for name, offends, value in checks))
        week = [c(name).cast("int").alias(name) for name in ("ano_epidemiologico", "semana_epidemiologica")]
        return table.select(c("geocode").cast("bigint").alias("geocode"), *week, F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")).select(
            "f.assertion", "geocode", "ano_epidemiologico", "semana_epidemiologica", "f.valor")

    _, geocode, negative, population, complete = ASSERTIONS
    none = F.lit(None)
    empty = bronze.limit(1).agg(F.count("*").alias("n")).where("n = 0").select(
        F.lit(ASSERTIONS[0]).alias("assertion"), none.cast("bigint").alias("geocode"), none.cast("int").alias("ano_epidemiologico"),
        none.cast("int").alias("semana_epidemiologica"), none.cast("double").alias("valor"))
    missing = c("target_casos").isNull() | c("casos_lag1").isNull() | c("casos_lag2").isNull() | c("temp_media").isNull()
    return (empty.union(broken(silver, (geocode, c("geocode").isNull() | ~c("geocode").between(1100000, 5399999), none)))
            .union(broken(panel, (negative, c("casos_notificados") < 0, c("casos_notificados")),
                          (population, c("populacao").isNull() | (c("populacao") <= 0), c("populacao"))))
            .union(broken(features, (complete, missing, none))))
