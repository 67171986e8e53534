"""Tests that CSV landing needs few scans of its input. All files are synthetic, some malformed."""

import pytest

from coverledger.schemas import CLAIM_SCHEMA
from coverledger.session import session_settings
from coverledger.streaming.landing import CsvLanding
from tests.support import measure_records_read, rows_of

NUM_LINES = 5_000
HEADER = ",".join(CLAIM_SCHEMA.names)
QUOTED_LINES = [
    f'"{claim_id}","a","2024-01-02","1.50","Dental"' for claim_id in range(NUM_LINES)
]


def land_files(store, inbox, **files: list[str]) -> int:
    """Ingest the files as a single batch and return the number of records Spark read."""
    inbox.mkdir()
    for name, lines in files.items():
        (inbox / name).write_text("\n".join(lines))
    job = CsvLanding(store, "claims_raw")
    batch_df = job.read(store.spark.read, str(inbox))
    return measure_records_read(store.spark, lambda: job.process(batch_df, 0))


def test_no_extra_scan_for_unclosed_quotes_or_rejected_lines(store, tmp_path):
    assert (
        land_files(store, tmp_path / "inbox", a=[HEADER, *QUOTED_LINES])
        < 5.5 * NUM_LINES
    )
    assert store.read("claims_raw").count() == NUM_LINES
    assert "source_quarantine" not in store.snapshot()


def test_quote_pairing_skips_single_line_records(store, tmp_path):
    assert (
        land_files(
            store, tmp_path / "inbox", a=[HEADER, '-1,,,,"x', 'y"', *QUOTED_LINES]
        )
        < 13 * NUM_LINES
    )
    claims_df = store.read("claims_raw")
    assert rows_of(claims_df.groupBy("claim_type").count()) == [
        ("Dental", NUM_LINES),
        ("x\ny", 1),
    ]


def test_edge_case_lines_are_loaded_or_quarantined(store, tmp_path, caplog):
    duplicates_and_blanks = ["1,,,,twice", "1,,,,twice", ",,,,no id", ",,,,", ""]
    interrupted_record = ['2,,,,"open', '"3",,,,"whole"', 'closed"']
    unbalanced_quotes = ['4,,,,"', '"', '"', '5",,,,']
    lines = [HEADER, *duplicates_and_blanks, *interrupted_record, *unbalanced_quotes]
    land_files(store, tmp_path / "inbox", a=lines, b=[HEADER], c=[])

    loaded_rows = rows_of(store.read("claims_raw").select("claim_id", "claim_type"))
    assert loaded_rows == [
        (None, "no id"),
        *[(1, "twice")] * 2,
        (3, "whole"),
        (4, "\n"),
        (5, None),
    ]
    rejected_df = store.read("source_quarantine").select(
        "file_name", "line_no", "reject_reason"
    )
    assert rows_of(rejected_df) == [
        ("a", 7, "malformed"),
        ("a", 9, "malformed"),
        ("b", 1, "no_rows"),
    ]
    assert "3 lines rejected, first a line 7 (malformed)" in caplog.text


def test_no_extra_scan_for_headers(store, tmp_path):
    assert (
        land_files(store, tmp_path / "inbox", a=[HEADER, *QUOTED_LINES])
        < 4.5 * NUM_LINES
    )


@pytest.mark.parametrize("extra_name", ["note", '"two\nlines"'])
def test_file_level_validation_works_across_splits(store, tmp_path, extra_name):
    header = f"{extra_name},{HEADER}"
    blank_lines = [',"",,,,\r', ""] * 20
    files = {
        "blank_first": ["", header, ",1,,,,lost"],
        "blanks_only": [f"{header}\r", *blank_lines],
        "header_only": [header],
        "late_row": [f"{header}\r", *blank_lines, ",2,,,,late\r", *blank_lines],
        "marked": [f"\ufeff{HEADER}", ',,,,"no', "", 'id"'],
    }
    with session_settings(store.spark, {"spark.sql.files.maxPartitionBytes": "128"}):
        land_files(store, tmp_path / "inbox", **files)

    loaded_df = store.read("claims_raw").select("claim_id", "claim_type")
    assert rows_of(loaded_df) == [(None, "no\n\nid"), (2, "late")]
    rejected_df = store.read("source_quarantine").select(
        "file_name", "line_no", "reject_reason"
    )
    assert rows_of(rejected_df) == [
        ("blank_first", 1, "header"),
        ("blanks_only", 1, "no_rows"),
        ("header_only", 1, "no_rows"),
    ]
