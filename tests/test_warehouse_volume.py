"""Test that the warehouse build keeps shuffle volume and repeated scans low."""

from coverledger.plans.etl.warehouse import warehouse_build
from tests.support import (
    RECEIVED_AT,
    measure_shuffle_bytes,
    generate_claims,
    measure_records_read,
    rows_of,
    write_tables,
)

NUM_CLAIMS = 50_000
KEY_BYTES = 32


def test_fact_writes_and_quality_checks_do_not_shuffle_keys(spark, store, tmp_path):
    empty_tables = (
        "employees_raw",
        "plans_raw",
        "company_lookup",
        "enrichment_replies",
    )
    data_dir = write_tables(tmp_path / "data", **dict.fromkeys(empty_tables, []))
    claims_df = generate_claims(spark, NUM_CLAIMS).union(generate_claims(spark, 3))
    claims_df.union(
        generate_claims(spark, 2).replace("Dental", "Vision")
    ).write.parquet(f"{data_dir}/claims_raw.parquet")

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: warehouse_build(spark, data_dir, output_dir=store.root)
    )
    assert shuffle_bytes < 2 * KEY_BYTES * NUM_CLAIMS
    row_counts_df = store.read("row_accounts").select(
        "source_name", "copies", "superseded", "rows_out"
    )
    assert rows_of(row_counts_df)[0] == ("claims", 3, 2, NUM_CLAIMS)


def test_duplicate_detection_runs_once_for_both_layers(spark, store, tmp_path):
    empty_tables = (
        "employees_raw",
        "plans_raw",
        "company_lookup",
        "enrichment_replies",
    )
    data_dir = write_tables(tmp_path / "data", **dict.fromkeys(empty_tables, []))
    claims_df = generate_claims(spark, NUM_CLAIMS).union(generate_claims(spark, 3))
    claims_df.write.parquet(f"{data_dir}/claims_raw.parquet")

    records_read = measure_records_read(
        spark, lambda: warehouse_build(spark, data_dir, output_dir=store.root)
    )
    assert records_read < 7.5 * NUM_CLAIMS


def test_row_counts_reconcile_with_null_keys_duplicates_and_format_variants(
    spark, store, tmp_path
):
    plan = ("01-0000001", "Dental", None, "2022-01-01", "2022-12-31", RECEIVED_AT)
    reformatted_plan = (
        "01 0000001",
        "Dental",
        None,
        "2022-01-01 08:00:00",
        "2022-12-31",
        RECEIVED_AT,
    )
    # The email addresses are synthetic test data.
    employees = [
        {"person_id": person_id, "email": "a@b.example"}
        for person_id in (1, 2, 2, None)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        claims_raw=[
            {},
            {},
            {"claim_id": 1},
            {"claim_id": 1, "claim_type": ""},
            {"claim_id": 2},
        ],
        plans_raw=[plan, plan, reformatted_plan, {}],
        employees_raw=[{"person_id": 2, "company_ein": "02-0000002"}, *employees],
        company_lookup=[("b.example", "010000001")],
        enrichment_replies=[],
    )
    warehouse_build(spark, data_dir, output_dir=store.root)

    assert rows_of(store.read("row_accounts").drop("batch_id", "loaded_at")) == [
        ("claims", 5, 1, 1, 1, 2),
        ("employees", 5, 1, 1, 1, 2),
        ("plans", 4, 1, 1, 1, 1),
    ]
    summary_df = store.read("company_summary").drop("batch_id", "loaded_at")
    assert rows_of(summary_df) == [("01-0000001", 2, 1, 0, 0, None, None, None)]
    assert (
        store.read("stg_claims")
        .select("batch_id", "loaded_at")
        .dropna()
        .distinct()
        .count()
        == 1
    )
