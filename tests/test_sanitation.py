"""Sanitation, census and annual panels on made-up rows, with the results written out."""

import pytest
from tables import table

from vigia.operators import panels
from vigia.operators import sanitation as san
from vigia.operators.windows import forward_fill

SURVEY = "Ano string, ID_Municipio string, Sigla_UF string, populacao_atentida_esgoto double, indice_atendimento_total_agua double, indice_coleta_esgoto double, indice_perda_distribuicao_agua double"


@pytest.fixture(scope="module")
def survey(spark):
    one = {"Ano": "2020.0", "ID_Municipio": "1100015.0", "Sigla_UF": "RO", "populacao_atentida_esgoto": 9.0, "indice_coleta_esgoto": 80.0, "indice_atendimento_total_agua": 70.0}
    return san.silver_sanitation(table(
        spark, SURVEY, one, one, one | {"Ano": "n/d", "indice_coleta_esgoto": 120.0}, one | {"Ano": "", "ID_Municipio": "x", "indice_coleta_esgoto": None},
        {"Ano": "2021", "ID_Municipio": "3500105", "Sigla_UF": "SP", "indice_coleta_esgoto": 19.9, "indice_perda_distribuicao_agua": 40.0}))


@pytest.fixture(scope="module")
def census(spark):
    columns = ("CD_SETOR string, CD_SIT string, CD_TIPO string, NM_MUN string, v0001 double, v0002 double, v0003 double, v0007 double, AREA_DOMICILIADA_KM2 double, AREA_KM2 double, "
               "DENSIDADE_DEMOGRAFICA_DOMICILIADA_HAB_KM2 double, DENSIDADE_DEMOGRAFICA_SETOR_HAB_KM2 double")
    sector = {"CD_SIT": "1", "CD_TIPO": "0", "NM_MUN": "Vila", "v0002": 5.0, "v0003": 4.0, "v0007": 3.0}
    return san.silver_census(table(
        spark, columns, sector | {"CD_SETOR": "110001500000001", "v0001": 100.0, "AREA_KM2": 10.0, "AREA_DOMICILIADA_KM2": 2.0, "DENSIDADE_DEMOGRAFICA_DOMICILIADA_HAB_KM2": 50.0},
        sector | {"CD_SETOR": "110001500000002", "v0001": None, "AREA_KM2": 10.0, "AREA_DOMICILIADA_KM2": None, "DENSIDADE_DEMOGRAFICA_SETOR_HAB_KM2": 4.0},
        sector | {"CD_SETOR": "110001500000003", "v0001": 20.0, "AREA_KM2": 0.0, "DENSIDADE_DEMOGRAFICA_DOMICILIADA_HAB_KM2": 10.0}))


CASES = "geocode long, ano_epidemiologico int, casos_notificados int, casos_estimados double"


@pytest.fixture(scope="module")
def cases(spark):
    place = {"geocode": 1100015, "ano_epidemiologico": 2020}
    return table(spark, CASES, place | {"casos_notificados": 3, "casos_estimados": 3.5}, place | {"casos_notificados": 4, "casos_estimados": 4.0},
                 place | {"ano_epidemiologico": 2022}, {"geocode": 99, "ano_epidemiologico": 2020, "casos_notificados": 1, "casos_estimados": 1.0})


def test_survey_rows_are_kept_with_their_year(survey):
    rows = sorted((r.ano, r.id_municipio, r.esgoto_cobertura_total_pct, r.esgoto_pop_atendida_total) for r in survey.where("sigla_uf = 'RO' and id_municipio <> 'x'").collect())
    assert rows == [(0, "1100015.0", 120.0, 9.0), (2020, "1100015.0", 80.0, 9.0), (2020, "1100015.0", 80.0, 9.0)]
    assert survey.count() == 5


def test_census_columns(census):
    row = census.where("id_setor_censitario = '110001500000001'").first().asDict()
    assert (row["codigo_situacao_setor"], row["nm_mun"], row["populacao_total"], row["domicilios_particulares_ocupados"], row["area_total_km2"]) == ("1", "Vila", 100.0, 3.0, 10.0)


def test_bands(survey):
    rows = sorted((r.geocode, r.ano_referencia, r.categoria_cobertura_esgoto) for r in san.sanitation_bands(survey).collect())
    assert rows == [(1100015, 0, "Alta (>=80%)"), (1100015, 2020, "Alta (>=80%)"), (1100015, 2020, "Alta (>=80%)"), (3500105, 2021, "Muito Baixa (<20%)")]


def test_annual_panel(survey, census, cases):
    rows = {(r.id_municipio, r.ano): r for r in panels.annual_panel(cases, survey, census).collect()}
    assert set(rows) == {("1100015", 2020), ("1100015", 2022), ("99", 2020)}
    r = rows["1100015", 2020]
    assert (r.total_casos_dengue, r.agua_cobertura_total_pct, r.populacao_total, r.domicilios_total, r.densidade_domiciliada, r.densidade_geral) == (7, 70.0, 120.0, 15.0, 30.0, 4.0)
    assert (rows["1100015", 2022].total_casos_dengue, rows["1100015", 2022].agua_cobertura_total_pct, rows["1100015", 2022].populacao_total) == (None, None, 120.0)
    assert rows["99", 2020].populacao_total is None


def test_full_annual_panel_keeps_both_sides(survey, census, cases):
    rows = {(r.id_municipio, r.ano): r for r in panels.annual_panel_full(cases, survey, census).collect()}
    assert set(rows) == {("1100015", 2020), ("1100015", 2022), ("99", 2020), ("1100015", 0), ("x", 0), ("3500105", 2021)}
    r = rows["1100015", 2020]
    assert (r.total_casos_dengue, r.densidade_demografica_geral, r.densidade_demografica_domiciliada, r.incidencia_dengue_100k) == (7.5, 6.0, 60.0, 6250.0)
    assert rows["3500105", 2021].total_casos_dengue is None and rows["99", 2020].incidencia_dengue_100k is None


def test_hybrid_panel_repeats_the_year_on_its_weeks(spark, survey, census, cases):
    weekly = table(spark, "geocode long, ano_epidemiologico int, semana_epidemiologica int", *({"geocode": 1100015, "ano_epidemiologico": y, "semana_epidemiologica": w} for y, w in ((2020, 1), (2020, 2), (2021, 1))))
    rows = sorted((r.ano_epidemiologico, r.semana_epidemiologica, r.esgoto_cobertura_total_pct, r.densidade_domiciliada) for r in panels.hybrid_panel(weekly, panels.annual_panel(cases, survey, census)).collect())
    assert rows == [(2020, 1, 80.0, 30.0), (2020, 2, 80.0, 30.0), (2021, 1, None, None)]
    coverage = panels.join_coverage(table(spark, "x int", {"x": 1}, {}, {}, {}), "p", "x").first()
    assert (coverage.total, coverage.com_valor, coverage.pct) == (4, 1, 25.0)
    assert panels.join_coverage(table(spark, "x int"), "p", "x").first().pct == 0


def test_forward_fill_looks_back_only(spark):
    df = table(spark, "id string, ano int, a double", *({"id": "x", "ano": y, "a": a} for y, a in ((1, None), (2, 5.0), (3, None), (4, 7.0))), {"id": "y", "ano": 2})
    assert sorted((r.id, r.ano, r.a) for r in forward_fill(df, ["a"], ["id"], ["ano"]).collect()) == [("x", 1, 0.0), ("x", 2, 5.0), ("x", 3, 5.0), ("x", 4, 7.0), ("y", 2, 0.0)]


def test_sanitation_filter(spark):
    rows = [("RO", 80.0, None), ("RO", 80.0, 50.0), ("SP", 80.0, 50.0), ("RO", None, 50.0), ("RO", 120.0, 5.0)]
    annual = spark.createDataFrame(rows, "sigla_uf string, esgoto_cobertura_total_pct double, agua_perda_distribuicao_pct double")
    kept = lambda **filters: [tuple(r) for r in san.filter_sanitation(annual, **filters).collect()]
    assert kept() == rows[:3]
    assert kept(regiao="Norte") == rows[:2]
    assert kept(regiao="Norte", perda=(0, 99)) == rows[1:2]
    assert kept(esgoto=(100, 200)) == rows[4:]
