"""Annual sanitation survey and census sectors: silver tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.labels import sewage_band
from vigia.functions.numbers import safe_div, safe_double, strip_dot_zero
from vigia.functions.places import ufs_of_region

# raw survey column (lower-cased, typo fixed) -> silver name
SANITATION_RENAMES = {
    "populacao_atendida_agua": "agua_pop_atendida_total",
    "populacao_urbana_atendida_agua": "agua_pop_atendida_urbana",
    "populacao_atendida_esgoto": "esgoto_pop_atendida_total",
    "populacao_urbana_atendida_esgoto": "esgoto_pop_atendida_urbana",
    "indice_atendimento_total_agua": "agua_cobertura_total_pct",
    "indice_atendimento_urbano_agua": "agua_cobertura_urbana_pct",
    "indice_coleta_esgoto": "esgoto_cobertura_total_pct",
    "indice_tratamento_esgoto": "esgoto_tratamento_pct",
    "indice_perda_distribuicao_agua": "agua_perda_distribuicao_pct",
    "volume_agua_produzido": "agua_volume_produzido_1000m3",
    "volume_esgoto_coletado": "esgoto_volume_coletado_1000m3",
    "populacao_urbana": "populacao_urbana",
    "investimento_total_municipio": "investimento_total_municipio",
    "investimento_total_prestador": "investimento_total_prestador",
}
# Header misspelt in the source survey.
HEADER_FIXES = {"populacao_atentida_esgoto": "populacao_atendida_esgoto"}

# census code -> readable name
CENSUS_RENAMES = {
    "CD_SETOR": "id_setor_censitario",
    "CD_SIT": "codigo_situacao_setor",
    "CD_TIPO": "codigo_tipo_setor",
    "v0001": "populacao_total",
    "v0002": "domicilios_total",
    "v0003": "domicilios_particulares",
    "v0004": "domicilios_coletivos",
    "v0005": "media_moradores_domicilio",
    "v0006": "percentual_domicilios_imputados",
    "v0007": "domicilios_particulares_ocupados",
    "AREA_DOMICILIADA_KM2": "area_domiciliada_km2",
    "AREA_KM2": "area_total_km2",
    "DENSIDADE_DEMOGRAFICA_DOMICILIADA_HAB_KM2": "densidade_domiciliada",
    "DENSIDADE_DEMOGRAFICA_SETOR_HAB_KM2": "densidade_geral",
}


def silver_sanitation(raw: DataFrame) -> DataFrame:
    """Lower-cased headers, the typo fixed, year coerced (bad year -> 0),
    indicators renamed; values and repeated rows kept."""
    lowered = {c.lower(): c for c in raw.columns}
    for wrong, right in HEADER_FIXES.items():
        if wrong in lowered and right not in lowered:
            lowered[right] = lowered.pop(wrong)

    def col(name: str, kind: str = "double"):
        return F.col(f"`{lowered[name]}`").cast(kind) if name in lowered else F.lit(None).cast(kind)

    year = F.coalesce(safe_double(col("ano", "string")).try_cast("int"), F.lit(0))
    return raw.select(
        year.alias("ano"),
        col("id_municipio", "string").alias("id_municipio"),
        col("sigla_uf", "string").alias("sigla_uf"),
        *[col(src).alias(dst) for src, dst in SANITATION_RENAMES.items()],
    )


def silver_census(raw: DataFrame) -> DataFrame:
    """Coded census columns renamed; other columns lower-cased; the sector id
    kept as text."""
    cols = []
    for c in raw.columns:
        if c in CENSUS_RENAMES:
            name = CENSUS_RENAMES[c]
            e = F.col(c).cast("string") if name in ("id_setor_censitario", "codigo_situacao_setor", "codigo_tipo_setor") else F.col(c)
            cols.append(e.alias(name))
        else:
            cols.append(F.col(c).alias(c.lower()))
    order = ["id_setor_censitario", "codigo_situacao_setor", "codigo_tipo_setor", "nm_mun",
             "populacao_total", "domicilios_total", "domicilios_particulares", "domicilios_coletivos",
             "media_moradores_domicilio", "percentual_domicilios_imputados", "domicilios_particulares_ocupados",
             "area_domiciliada_km2", "area_total_km2", "densidade_domiciliada", "densidade_geral"]
    out = raw.select(*cols)
    rest = [c for c in out.columns if c not in order]
    return out.select(*[c for c in order if c in out.columns], *rest)


def sanitation_bands(silver: DataFrame) -> DataFrame:
    """Warehouse sanitation view with a sewage-coverage category."""
    geocode = strip_dot_zero("id_municipio").try_cast("bigint")
    return silver.withColumn("geocode", geocode).filter(F.col("geocode").isNotNull()).select(
        "geocode",
        F.col("ano").alias("ano_referencia"),
        F.col("agua_cobertura_total_pct").alias("cobertura_agua_pct"),
        F.col("agua_perda_distribuicao_pct").alias("perdas_distribuicao_pct"),
        F.col("esgoto_cobertura_total_pct").alias("cobertura_esgoto_pct"),
        F.col("esgoto_tratamento_pct").alias("tratamento_esgoto_pct"),
        sewage_band("esgoto_cobertura_total_pct").alias("categoria_cobertura_esgoto"),
    )


def filter_sanitation(annual: DataFrame, regiao: str | None = None,
                      esgoto: tuple[float, float] = (0.0, 100.0),
                      perda: tuple[float, float] = (0.0, 100.0)) -> DataFrame:
    """Dashboard filter of the annual panel. NULL coverage is dropped; NULL
    loss is kept only while the loss range is the default [0, 100]."""
    cond = F.col("esgoto_cobertura_total_pct").between(esgoto[0], esgoto[1])
    loss = F.col("agua_perda_distribuicao_pct").between(perda[0], perda[1])
    if tuple(perda) == (0.0, 100.0) or tuple(perda) == (0, 100):
        loss = loss | F.col("agua_perda_distribuicao_pct").isNull()
    cond = cond & loss
    if regiao is not None:
        cond = cond & F.col("sigla_uf").isin(ufs_of_region(regiao))
    return annual.filter(F.coalesce(cond, F.lit(False)))


def sanitation_view(annual: DataFrame) -> DataFrame:
    """Annual panel with ``incidencia`` per 100,000 (missing -> 0)."""
    inc = safe_div(F.col("total_casos_dengue").cast("double"), F.col("populacao_total")) * 100000
    return annual.withColumn("incidencia", F.coalesce(inc, F.lit(0.0)))


__all__ = ["silver_sanitation", "silver_census", "sanitation_bands", "filter_sanitation",
           "sanitation_view", "strip_dot_zero"]
