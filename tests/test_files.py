"""Tests for CSV and JSON file I/O. All data is synthetic, and some is deliberately malformed."""

import json
from itertools import product

import pytest
from pyspark.sql.types import StructType

from coverledger.cli import main
from coverledger.plans.ingest.table_load import load_tables, read_loaded_table
from coverledger.session import session_settings
from coverledger.sources.csv_files import read_csv, write_csv
from coverledger.sources.deliveries import read_csv_inferred, read_records
from coverledger.sources.json_files import read_json_map
from coverledger.sources.tables import read_table
from tests.support import csv_lines, make_df, read_export, rows_of, table


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ,"\\\r\n\t#\x00\ufeff\u2028😀'
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [
        (text, row_id, text) for row_id, text in enumerate([None, "NULL", *strings])
    ]
    source_df = make_df(spark, rows, "a string, id int, b string").repartition(3)
    write_csv(source_df, f"{tmp_path}/out.csv")
    loaded_df = read_csv(spark, f"{tmp_path}/out.csv", source_df.schema, multiline=True)
    assert rows_of(loaded_df.select("id", "a", "b")) == [
        (n, a or None, b or None) for a, n, b in rows
    ]


def test_export_sorts_overwrites_on_success_and_always_writes_header(spark, tmp_path):
    path = f"{tmp_path}/report.csv"
    write_csv(spark.range(30).repartition(4), path, order_by=["id"])
    assert read_export(path) == (["id"], [[str(row_id)] for row_id in range(30)])
    with pytest.raises(Exception, match="broken"):
        write_csv(spark.range(1).filter("raise_error('broken') IS NULL"), path)
    assert len(read_export(path)[1]) == 30
    write_csv(spark.range(0), path, order_by=["id"])
    assert read_export(path) == (["id"], [])


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), f"{tmp_path}/mine.csv")
    assert (tmp_path / "mine.csv").read_text() == "kept"


@pytest.mark.parametrize(
    "content", ["a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n", "a,b\nx,2\n"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).select(
            "a"
        ).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        '\ufeffPlan No,cost ($),a.b\n1,1,7\n,,\nNA,2.5,"x\ny"\n'
    )
    df = read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("Plan_No", "bigint"), ("cost_", "double"), ("a_b", "string")]
    assert rows_of(df) == [(None, 2.5, "x\ny"), (1, 1.0, "7")]


@pytest.mark.parametrize("header", ["a b,a-b", "a,a", "Ref,ref"])
def test_rejects_colliding_column_names(spark, tmp_path, header):
    (tmp_path / "in.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="distinct names"):
        read_csv_inferred(spark, str(tmp_path))


def test_lines_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "claims").mkdir()
    line_counts = {"claims/a b+c%.csv": 3000, "top.csv": 2}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"line {n}\r\n" for n in range(1, line_count + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = rows_of(read_records(spark, str(tmp_path)).drop("received_at"))
    assert lines == [
        (name, n, f"line {n}")
        for name in line_counts
        for n in range(1, line_counts[name] + 1)
    ]


def test_schema_inference_reports_file_and_line_of_malformed_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,2\n3,"open\n5,6\n')
    with pytest.raises(ValueError, match="in.csv line 3"):
        read_csv_inferred(spark, f"{tmp_path}/in.csv")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="plans_raw"):
        read_table(spark, str(tmp_path), "plans_raw")


def test_read_json_map_merges_files_and_rejects_invalid_maps(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        json.dumps({"a.example": "1", "b.example": "2"}, indent=2)
    )
    (tmp_path / "2.json").write_text('{"b.example": "3", "b.example": null}')
    lookup_df = read_json_map(spark, str(tmp_path), "domain", "ein").drop("source_file")
    assert rows_of(lookup_df) == [("a.example", "1"), ("b.example", None)]
    (tmp_path / "3.json").write_text('{"c.example": 4}')
    with pytest.raises(Exception, match="3.json"):
        read_json_map(spark, str(tmp_path), "domain", "ein").collect()


def test_reload_overwrites_table_unless_file_is_rejected(spark, store, capsys):
    def load_files(**files):
        lines = csv_lines({f"{name}.csv": content for name, content in files.items()})
        status_df = load_tables(store, table(spark, "csv_lines", lines))
        return dict(rows_of(status_df.select("table_name", "status")))

    load_files(a=f"Plan No,cost ($),big\n1,1,{10**19}\n 2 ,2.5,", b="x\n1", c="y\nkept")
    initial_df = read_loaded_table(store, "a_csv")
    assert initial_df.dtypes == [
        ("Plan_No", "bigint"),
        ("cost_", "double"),
        ("big", "string"),
    ]
    assert rows_of(initial_df) == [(1, 1.0, str(10**19)), (2, 2.5, None)]

    statuses = load_files(a="z\nnew", b="x\n2\n3,4", d="only,header")
    assert statuses == {"a_csv": "loaded", "b_csv": "bad_rows", "d_csv": "no_rows"}
    contents = [rows_of(read_loaded_table(store, f"{name}_csv")) for name in "abc"]
    assert contents == [[("new",)], [(1,)], [("kept",)]]
    with pytest.raises(KeyError):
        read_loaded_table(store, "d_csv")
    assert store.read("loaded_rows").count() == 3

    main(["sql", store.root, "SELECT concat(z, x + 1) FROM A_csv JOIN b_csv ON x = 1"])
    assert "new2" in capsys.readouterr().out
