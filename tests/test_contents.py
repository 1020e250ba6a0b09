"""Files landed in a table, with the expected records written out. All contents are made up."""

import base64
import io
import zipfile

from vigia.sources.contents import read_delimited, read_json_landing, read_zipped, typed


def table(spark, files):
    return spark.createDataFrame([(p, base64.b64encode(c).decode()) for p, c in files], "path string, content string")


def test_dialects(spark):
    files = table(spark, [
        ("a.csv", '\ufeffid;nome\r\n1;"x;""y""\r\nz"\r\n\r\n2;\r\n'.encode()),
        ("b.csv", "id\tnome\tdia\n3\té \t2024-01-31\n".encode("latin-1")),
        ("c.csv", b""), ("d.csv", b"id,nome\n"), ("e.txt", b"id\n9\n"),
    ])
    got = typed(read_delimited(files), ["path", "row_no"], {"id": "string", "nome": "string", "dia": "string", "n": "bigint"})
    assert dict(got.dtypes) == {"path": "string", "row_no": "int", "id": "bigint", "nome": "string", "dia": "date", "n": "bigint"}
    rows = [(r.path, r.row_no, r.id, r.nome, str(r.dia)) for r in got.orderBy("path", "row_no").collect()]
    assert rows == [("a.csv", 1, 1, 'x;"y"\r\nz', "None"), ("a.csv", 2, 2, None, "None"), ("b.csv", 1, 3, "é ", "2024-01-31")]


def test_archive_takes_the_first_data_file(spark):
    def archive(*members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for name, text in members:
                z.writestr(name, text)
        return out.getvalue()

    files = table(spark, [("a.zip", archive(("LEIAME.txt", "no,data"), ("x/new.csv", "id\n1\n"), ("old.csv", "id\n2\n"))), ("b.zip", archive(("LEIAME.txt", "id")))])
    assert [(r.path, r.member, r.record) for r in read_zipped(files).collect()] == [("a.zip", "x/new.csv", {"id": "1"})]


def test_json_objects(spark):
    files = table(spark, [
        ("data/bronze/infodengue/disease=dengue/year=2024/1100001.json", b'[{"data_iniSE": "2024-01-07", "SE": 202402, "casos": 3, "casos_est": 3.5, "nivel": 1}, {}]'),
        ("data/bronze/inmet/station=A001/year=2024/data.json", b'[{"DT_MEDICAO": "2024-01-07", "HR_MEDICAO": "0900", "TEM_INS": "23.5", "CHUVA": null}]'),
        ("data/bronze/ibge/population/n6=1100001/year=2024/1100001.json", b'{"population": 1200}'),
        ("data/bronze/ibge/population/n6=1100002/year=2024/1100002.json", b'{"population": 12'),
        ("data/bronze/infodengue/disease=dengue/year=2024/1100003.json", b'[{"SE": 202402}, {"SE"'),
    ])
    got = {(r.tipo, r.item): r for r in read_json_landing(files).collect()}
    assert set(got) == {("casos", 1), ("casos", 2), ("leituras", 1), ("populacao", 1)}
    case, reading = got["casos", 1], got["leituras", 1]
    assert (case.disease, case.ano, case.geocode, str(case.data), case.SE, case.casos, case.casos_est) == ("dengue", 2024, 1100001, "2024-01-07", 202402, 3, 3.5)
    assert (reading.estacao_id, reading.geocode, reading.hora_utc, reading.temperatura_c, reading.precipitacao_mm) == ("A001", None, 900, 23.5, None)
    assert got["populacao", 1].populacao == 1200
