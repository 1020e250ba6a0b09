"""Serving tables over several loads. All file contents are made up."""

import base64
import datetime

from vigia.sinks.serving import load_files, read_ledger, serving_table

MONDAY, TUESDAY = datetime.datetime(2025, 3, 3), datetime.datetime(2025, 3, 4)


def files(spark, *rows):
    return spark.createDataFrame([(path, at, content if isinstance(content, str) else base64.b64encode(content).decode()) for path, at, content in rows],
                                 "path string, modification_time timestamp_ntz, content string")


def went(loaded):
    return {r.file_path.rpartition("/")[2]: (r.table_name, r.row_count, r.status) for r in loaded.collect()}


def test_loads(spark, tmp_path):
    base, folder = str(tmp_path), "data/bronze/units"
    first = [
        (f"{folder}/ano=2023/a.csv", MONDAY, b"id,Beds\n1,5\n2,\n"), (f"{folder}/ano=2024/b.csv", MONDAY, "id;beds;city\n3;7;Belém\n".encode("latin-1")),
        (f"{folder}/ano=2024/empty.csv", MONDAY, b""), (f"{folder}/ano=2024/head.csv", MONDAY, b"id,agents\n"),
        (f"{folder}/ano=2024/broken.csv", MONDAY, "abc"), ("data/bronze/other/c.csv", MONDAY, b"x\n1\n1\n"), ("data/bronze/other/note.txt", MONDAY, b"x\n1\n"),
    ]
    loaded = load_files(files(spark, *first), base)
    assert went(loaded) == {"a.csv": ("bronze_units", 2, "ok"), "b.csv": ("bronze_units", 1, "ok"), "empty.csv": ("bronze_units", 0, "error"),
                            "head.csv": ("bronze_units", 0, "ok"), "broken.csv": ("bronze_units", 0, "error"), "c.csv": ("bronze_other", 2, "ok")}
    assert {r.error for r in loaded.where("status = 'error'").collect()} == {"no header line", "Error: Incorrect padding"}
    units = serving_table(spark, base, "bronze_units")
    assert dict(units.dtypes) == {"source_load": "string", "source_file": "string", "source_row": "int", "id": "bigint", "Beds": "bigint",
                                  "city": "string", "agents": "string", "ano": "bigint"}
    assert sorted((r.id, r.Beds, r.city, r.ano) for r in units.collect()) == [(1, 5, None, 2023), (2, None, None, 2023), (3, 7, "Belém", 2024)]

    # Nothing new: only the files that failed are tried again.
    assert set(went(load_files(files(spark, *first), base))) == {"empty.csv", "broken.csv"}
    assert serving_table(spark, base, "bronze_units").count() == 3

    # A changed file replaces its own rows and brings a column and another kind of value.
    changed = [(f"{folder}/ano=2023/a.csv", TUESDAY, b"id,beds,open\nx1,9,2025-01-31\n"), *first[1:2]]
    assert went(load_files(files(spark, *changed), base)) == {"a.csv": ("bronze_units", 1, "ok")}
    units = serving_table(spark, base, "bronze_units")
    assert sorted((r.id, r.Beds, str(r.open)) for r in units.collect()) == [("3", 7, "None"), ("x1", 9, "2025-01-31")]
    assert dict(units.dtypes)["open"] == "date"

    # A file that is now empty but for its header leaves no rows; a full load keeps only what it loads.
    load_files(files(spark, (f"{folder}/ano=2023/a.csv", TUESDAY + datetime.timedelta(1), b"id\n")), base)
    assert [r.id for r in serving_table(spark, base, "bronze_units").collect()] == [3]
    load_files(files(spark, *first[:1]), base, mode="full")
    assert sorted(r.id for r in serving_table(spark, base, "bronze_units").collect()) == [1, 2]
    assert serving_table(spark, base, "bronze_other").count() == 0


def test_rows_without_a_ledger_entry_are_not_served(spark, tmp_path):
    """As after a load that broke off before it wrote its ledger."""
    base = str(tmp_path)
    load_files(files(spark, ("data/bronze/t/a.csv", MONDAY, b"id\n1\n")), base)
    spark.createDataFrame([("load-9", "data/bronze/t/b.csv", 1, "7")], "source_load string, source_file string, source_row int, id string").write.mode(
        "append").partitionBy("source_load").parquet(f"{base}/bronze_t")
    assert [r.id for r in serving_table(spark, base, "bronze_t").collect()] == [1]
    assert read_ledger(spark, base).count() == 1
