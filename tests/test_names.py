"""Header naming styles: the Column form agrees with the plain-Python form,
and known headers of the station files map as expected."""

import pytest
from pyspark.sql import functions as F

from vigia.functions.names import STYLES, NameCollision, normalize_columns, normalize_header, normalize_name

HEADERS = [
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "RADIACAO GLOBAL (Kj/m²)",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))",
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
    "  Hora UTC ",
    "Nº registro",
]


@pytest.mark.parametrize("style", STYLES)
def test_column_and_python_forms_agree(spark, style):
    df = spark.createDataFrame([(h,) for h in HEADERS], "h string")
    got = [r[0] for r in df.select(normalize_header(F.col("h"), style)).collect()]
    assert got == [normalize_name(h, style) for h in HEADERS]


def test_known_names():
    assert normalize_name("PRECIPITAÇÃO TOTAL, HORÁRIO (mm)", "ascii") == "precipitacao_total_horario_mm"
    assert normalize_name("  Hora UTC ", "punct") == "hora_utc"
    assert normalize_name("RADIACAO GLOBAL (Kj/m²)", "ascii") == "radiacao_global_kj_m2"


def test_collision_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`Hora UTC` int, `hora utc` int")
    with pytest.raises(NameCollision):
        normalize_columns(df, "punct")
