"""Tests for the tables and exports that jobs write to their output directory."""

import pytest

from coverledger.jobs import JOBS
from coverledger.plans.etl import warehouse
from coverledger.specs import load_specifications
from tests.support import read_export, rows_of, sql_rows, write_tables

REPORT_HEADERS = {
    "sql_gaps": "company_ein,gap_start,gap_end,gap_length_days,previous_carrier,next_carrier",
    "sql_spikes": "company_ein,window_start,window_end,prev_90d_cost,current_90d_cost,pct_change",
    "sql_roster": "company_name,expected,observed,pct_diff,severity",
    "validation_errors": "row_id,field,error_reason",
}


def test_full_run_exports_reports_and_is_idempotent(spark, sample_dir, store):
    first_run = rows_of(
        JOBS["benefits_full_run"](spark, sample_dir, output_dir=store.root)
    )
    exports = {name: read_export(f"{store.root}/{name}.csv") for name in REPORT_HEADERS}
    assert {
        name: ",".join(header) for name, (header, _) in exports.items()
    } == REPORT_HEADERS
    for name in ("sql_spikes", "sql_roster"):
        assert exports[name][1] == sorted(exports[name][1])
    before = store.snapshot()
    assert set(before.state["marks"]) == {"employees", "plans", "claims"}

    assert (
        rows_of(JOBS["benefits_full_run"](spark, sample_dir, output_dir=store.root))
        == first_run
    )
    after = store.snapshot()
    rewritten = {
        name for name in after.tables if after.folders(name) != before.folders(name)
    }
    assert rewritten == {
        "plans",
        "claims",
        "employees",
        "sql_gaps",
        "sql_spikes",
        "sql_roster",
    }


@pytest.mark.parametrize(
    ("job", "name", "columns", "expected"),
    [
        (
            "csv_employees_ingest",
            "uploaded_employees_quarantine",
            "file_name, line_no, line_text",
            """FROM file_records JOIN csv_lines USING (file_name, line_no)
               WHERE file_name LIKE 'employees/%' AND NOT well_formed""",
        ),
        (
            "csv_claims_ingest",
            "uploaded_claims_quarantine",
            "file_name, line_no, line_text, reject_reason",
            f"""FROM ({load_specifications()["csv_claims_ingest"]})
                JOIN csv_lines USING (file_name, line_no) WHERE reject_reason IS NOT NULL""",
        ),
        (
            "fact_claims",
            "fact_claims_quarantine",
            "company_ein, service_date, amount, received_at",
            "FROM claims_raw WHERE claim_id IS NULL",
        ),
        (
            "fact_plans",
            "fact_plans_quarantine",
            "company_ein, plan_type, start_date, end_date",
            """FROM plans WHERE standard_ein IS NULL OR plan_type IS NULL
                             OR (start_day <= end_day) IS NOT TRUE""",
        ),
        (
            "clean_employees_strict",
            "employee_quarantine",
            "email, start_date",
            "FROM employees WHERE error_count > 0",
        ),
    ],
)
def test_rejected_rows_are_quarantined(
    spark, awkward_dir, store, job, name, columns, expected
):
    JOBS[job](spark, awkward_dir, output_dir=store.root)
    quarantined_df = store.read(name).select(*columns.split(", ")).distinct()
    assert rows_of(quarantined_df) == sql_rows(
        awkward_dir, f"SELECT DISTINCT {columns} {expected}"
    )


def test_strict_cleaning_row_counts_reconcile(spark, awkward_dir, store):
    clean_df = JOBS["clean_employees_strict"](spark, awkward_dir, output_dir=store.root)
    ((rows_in, duplicates, invalid_rows, rows_out),) = rows_of(
        store.read("cleaning_summary")
    )
    assert [(rows_in,)] == sql_rows(awkward_dir, "SELECT count(*) FROM employees_raw")
    assert rows_in == duplicates + invalid_rows + rows_out
    assert duplicates > 0 and invalid_rows > 0 and rows_out == clean_df.count()


def test_staged_rows_have_audit_columns(spark, awkward_dir, store):
    JOBS["stage_employees"](spark, awkward_dir, output_dir=store.root)
    audit_df = store.read("staged_employees").select(
        "source_file", "batch_id", "loaded_at"
    )
    ((source_file, batch_id, loaded_at),) = rows_of(audit_df.distinct())
    assert source_file.endswith("employees_raw.parquet") and batch_id == 1 and loaded_at


def test_malformed_lookup_files_are_quarantined_in_full(spark, tmp_path, store):
    # Every file body except the first is intentionally invalid.
    files = list(
        enumerate(['{"a.example": "1"}', '{"b.example": "2"', '{"c.example": 3}', None])
    )
    data_dir = write_tables(tmp_path, lookup_files=files, company_lookup=[])
    assert (
        JOBS["lookup_json_merge"](spark, data_dir, output_dir=store.root).count() == 1
    )
    assert (
        rows_of(store.read("lookup_files_quarantine").select("file_id", "body"))
        == files[1:]
    )


def test_empty_plan_error_report_has_header(spark, empty_dir, store):
    errors_df = JOBS["plan_validation_errors"](spark, empty_dir, output_dir=store.root)
    assert read_export(f"{store.root}/plan_validation_errors.csv") == (
        errors_df.columns,
        [],
    )


@pytest.mark.parametrize("job", ["fact_employees", "fact_plans"])
def test_fact_tables_are_partitioned_by_start_year(spark, awkward_dir, store, job):
    JOBS[job](spark, awkward_dir, output_dir=store.root)
    year_paths = rows_of(
        store.read(job).selectExpr("year(start_date)", "input_file_name()").distinct()
    )
    assert len(year_paths) > 1
    assert all(
        f"/start_year={f'{y:04d}' if y else 'undated'}/" in path
        for y, path in year_paths
    )


def test_warehouse_is_published_only_if_quality_checks_pass(
    spark, awkward_dir, store, monkeypatch
):
    JOBS["warehouse_build"](spark, awkward_dir, output_dir=store.root)
    row_counts = rows_of(store.read("row_accounts").drop("batch_id", "loaded_at"))
    assert [rows_in for _, rows_in, *_ in row_counts] == [
        sum(counts) for _, _, *counts in row_counts
    ]
    published_tables = store.snapshot().tables
    derive = warehouse.derive

    faults = {
        "accounted for": lambda df: df.limit(1),
        "rows have": lambda df: df.union(df),
    }
    for message, fault in faults.items():
        monkeypatch.setattr(
            warehouse, "derive", lambda *args, fault=fault: fault(derive(*args))
        )
        with pytest.raises(ValueError, match=message):
            JOBS["warehouse_build"](spark, awkward_dir, output_dir=store.root)
    assert store.snapshot().tables == published_tables
