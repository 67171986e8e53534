"""Test that CSV ingestion never silently drops or alters data, using synthetic malformed files."""

import csv
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coverledger.jobs import JOBS
from coverledger.schemas import CLAIM_SCHEMA, EMPLOYEE_SCHEMA, PLAN_SCHEMA
from coverledger.session import session_settings
from coverledger.sources.csv_files import scan_lines
from coverledger.sources.deliveries import SourceRejectedError
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table
from coverledger.streaming.landing import CsvLanding, control_totals
from tests.support import csv_lines, list_files, rows_of, write_tables
from tests.test_streaming import fail_once_after

CLAIM_HEADER, PLAN_HEADER, EMPLOYEE_HEADER = (
    ",".join(s.names) for s in (CLAIM_SCHEMA, PLAN_SCHEMA, EMPLOYEE_SCHEMA)
)
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8192"}


def write_records(path: Path, header, records, line_terminator="\r\n") -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *records])


def read_quarantined_rows(store) -> list[tuple]:
    quarantine_df = store.read("source_quarantine")
    return rows_of(
        quarantine_df.select("file_name", "line_no", "reject_reason", "line_text")
    )


@pytest.mark.parametrize("later_note", ["plain", '"a, b"', '"two\nlines"'])
def test_unclosed_quote_quarantines_only_affected_line(
    spark, store, tmp_path, caplog, later_note
):
    notes = {2: '"see HR', 50: later_note}
    lines = [
        f"{person_id},A,,,,,{notes.get(person_id, '')}" for person_id in range(100)
    ]
    (tmp_path / "employees_raw.csv").write_text("\n".join([EMPLOYEE_HEADER, *lines]))
    df = read_table(spark, str(tmp_path), "employees_raw", quarantine_in=store)
    assert rows_of(df.select("person_id")) == [
        (person_id,) for person_id in range(100) if person_id != 2
    ]
    assert read_quarantined_rows(store) == [
        ("employees_raw.csv", 4, "malformed", lines[2])
    ]
    assert "employees_raw.csv line 4" in caplog.text


def test_special_characters_round_trip_across_file_splits(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"\r\n', repeat=length)
    ]
    pairs = [*product(texts[:43], repeat=2), *zip(texts, reversed(texts))]
    records = [
        (name, n, "NA", "", "", "", note) for n, (name, note) in enumerate(pairs)
    ]
    header = ["full_name", "person_id", *EMPLOYEE_SCHEMA.names[2:]]
    (source_dir := tmp_path / "employees_raw.csv").mkdir()
    write_records(source_dir / "a.csv", header, records[:1500])
    write_records(
        source_dir / "b.csv", header[::-1], [record[::-1] for record in records[1500:]]
    )

    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        assert scan_lines(spark.read, str(source_dir)).rdd.getNumPartitions() > 4
        df = read_table(spark, str(tmp_path), "employees_raw", with_source=True)
    actual = rows_of(df.select("file_pos", *header, "source_file"))
    expected = [
        tuple(None if value == "" else value for value in record) for record in records
    ]
    assert [row[1:-1] for row in actual] == expected
    assert (actual[1499][-1], actual[1500][-1]) == ("a.csv", "b.csv")


def test_maps_columns_by_name_and_quarantines_invalid_rows_idempotently(
    spark, store, tmp_path
):
    invalid_lines = [
        'Health,"1,200.50",,,,2',
        "Health,$5,,,,3",
        "Health,1.005,,,,4",
        "Health,1,,,,C1",
    ]
    lines = [
        "﻿claim_type,amount,extra,service_date,company_ein,claim_id",
        "NA,-1.5,x,soon, 01,1",
    ]
    lines += [*invalid_lines, "short", "", ",,", '"",,,,,,,']
    (tmp_path / "claims_raw.csv").write_text("\n".join(lines))
    for _ in range(2):
        df = read_table(spark, str(tmp_path), "claims_raw", quarantine_in=store)
    assert rows_of(df.drop("received_at")) == [
        (1, " 01", "soon", Decimal("-1.5"), "NA")
    ]
    expected_rejects = [("bad_value", line) for line in invalid_lines] + [
        ("malformed", "short")
    ]
    assert [row[2:] for row in read_quarantined_rows(store)] == expected_rejects


@pytest.mark.parametrize(
    "content", [PLAN_HEADER, f"{PLAN_HEADER}\n,,\n", "a,b\n1,2", ""]
)
def test_source_without_valid_rows_does_not_overwrite_table(
    spark, store, tmp_path, content
):
    store.replace("plans", spark.range(2))
    (tmp_path / "plans_raw.csv").write_text(content)
    with pytest.raises(SourceRejectedError, match="plans_raw"):
        JOBS["normalize_plan_dates"](spark, str(tmp_path), output_dir=store.root)
    assert store.read("plans").count() == 2


def test_full_run_output_matches_for_csv_and_parquet(spark, data_root, tmp_path):
    sample_path = data_root / "sf0.001"
    lookup_names = ("expected_counts", "company_lookup", "enrichment_replies")
    tables = {
        name: rows_of(pq.read_table(sample_path / f"{name}.parquet"))
        for name in lookup_names
    }
    csv_dir = write_tables(tmp_path / "csv", **tables)
    for name, schema in {
        "claims_raw": CLAIM_SCHEMA,
        "plans_raw": PLAN_SCHEMA,
        "employees_raw": EMPLOYEE_SCHEMA,
    }.items():
        # Empty strings and all-null rows do not round-trip through CSV, so drop them.
        rows = pq.read_table(
            sample_path / f"{name}.parquet", columns=schema.names
        ).to_pylist()
        rows = [
            {column: v for column, v in row.items() if v not in ("", None)}
            for row in rows
        ]
        rows = list(filter(None, rows))
        tables[name] = [
            row | {"plan_type": "NA"} if n % 2 else row for n, row in enumerate(rows)
        ]
        records = [[row.get(column) for column in schema.names] for row in tables[name]]
        write_records(Path(csv_dir, f"{name}.csv"), schema.names, records)

    def run_pipeline(data_dir):
        store = Store(spark, f"{data_dir}/out")
        totals_df = JOBS["benefits_full_run"](spark, data_dir, output_dir=store.root)
        table_names = (
            "sql_gaps",
            "sql_spikes",
            "sql_roster",
            "validation_errors",
            "clean_data",
        )
        output_dfs = [totals_df, *map(store.read, table_names)]
        return [rows_of(df.drop("file_pos", "loaded_at")) for df in output_dfs]

    csv_outputs = run_pipeline(csv_dir)
    assert all(csv_outputs) and csv_outputs == run_pipeline(
        write_tables(tmp_path / "parquet", **tables)
    )


def test_uploads_overwrite_table_unless_all_files_are_rejected(spark, store, tmp_path):
    def load(files):
        data_dir = write_tables(tmp_path / "in", csv_lines=csv_lines(files))
        result_df = JOBS["csv_sources_load"](spark, data_dir, output_dir=store.root)
        return rows_of(
            result_df.select("file_name", "line_no", "reject_reason", "company_ein")
        )

    load(
        {"plans/1": f"{PLAN_HEADER}\nold,,,,", "claims/1": f"{CLAIM_HEADER}\n1,old,,,"}
    )
    invalid_files = {
        "plans/2": f"{PLAN_HEADER}\n,",
        "plans/3": "company_ein\nlost",
        "other/1": "a\n1",
    }
    assert load(
        {**invalid_files, "claims/2": f"{CLAIM_HEADER}\n\n2,new,,,\n-3,bad,,,"}
    ) == [
        ("claims/2", 3, None, "new"),
        ("claims/2", 4, "bad_value", None),
        ("plans/2", 1, "no_rows", None),
        ("plans/3", 1, "header", None),
    ]
    stored_dfs = [
        read_table(spark, store.root, name) for name in ("plans_raw", "claims_raw")
    ]
    assert [rows_of(df.select("company_ein")) for df in stored_dfs] == [
        [("old",)],
        [("new",)],
    ]
    assert [row[-1] for row in read_quarantined_rows(store)] == [
        "-3,bad,,,",
        PLAN_HEADER,
        "company_ein",
    ]
    load_counts_df = (
        store.read("source_loads").filter("batch_id = 2").drop("batch_id", "loaded_at")
    )
    assert rows_of(load_counts_df) == [
        ("claims_raw", 1, 1, 1, 0),
        ("employees_raw", 0, 0, 0, 0),
        ("plans_raw", 0, 1, 2, 1),
    ]


def test_landing_stream_quarantines_bad_input_and_recovers_from_failures(
    store, tmp_path, monkeypatch
):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "1.csv").write_text(
        f'{CLAIM_HEADER}\n1,a,2024-01-02,1.50,"two\nlines"\n2,a,,x,\n'
    )
    (inbox / "2.csv").write_text(CLAIM_HEADER)
    (inbox / "3.csv").write_text(
        ",".join(CLAIM_SCHEMA.names[::-1]) + '\n NA ,2,,a,-3\n"cut off'
    )
    job = CsvLanding(store, "claims_raw", outbox=f"{tmp_path}/outbox")

    def run_stream():
        job.start(str(inbox), max_files=2).awaitTermination()

    for method in ("apply", "process"):
        fail_once_after(job, method, monkeypatch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_stream()
    run_stream()

    outbox_df = store.spark.read.parquet(job.outbox, recursiveFileLookup=True)
    for df in (job.result(), outbox_df):
        assert rows_of(df.select("claim_id", "claim_type")) == [
            (-3, " NA "),
            (1, "two\nlines"),
        ]
    expected_rejects = [
        ("1.csv", 4, "bad_value"),
        ("2.csv", 1, "no_rows"),
        ("3.csv", 3, "malformed"),
    ]
    assert [row[:3] for row in read_quarantined_rows(store)] == expected_rejects
    totals_df = control_totals({"claims": job.result()}).drop("last_date")
    assert rows_of(totals_df) == [("claims", "a", 2, Decimal("3.5"), 25)]
    files_before = list_files(store.root)
    run_stream()
    assert list_files(store.root) == files_before
