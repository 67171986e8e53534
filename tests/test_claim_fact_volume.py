"""Test that claim fact loads limit shuffle and scan volume, and that pre-filtering loses no rows."""

from datetime import datetime

from pyspark.sql import functions as F

from coverledger.operators.sieve import (
    split_candidate_matches,
    split_candidate_duplicates,
)
from coverledger.plans.etl.facts import load_claim_facts
from coverledger.session import session_settings
from tests.support import (
    measure_shuffle_bytes,
    make_df,
    generate_claims,
    measure_records_read,
    rows_of,
    table,
)

NUM_CLAIMS = 50_000
KEY_BYTES = 32


def test_load_shuffles_fewer_bytes_than_total_key_size(spark, store):
    updated_claim_df = table(
        spark, "claims_raw", [(7, None, "2022-03-05", 2, None, datetime(2025, 1, 1))]
    )

    def measure_load_shuffle(claims_df):
        return measure_shuffle_bytes(spark, lambda: load_claim_facts(store, claims_df))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_load_shuffle(generate_claims(spark, NUM_CLAIMS))
            < KEY_BYTES * NUM_CLAIMS
        )
        assert measure_load_shuffle(updated_claim_df) < KEY_BYTES * NUM_CLAIMS
    monthly_counts_df = (
        store.read("fact_claims").groupBy("service_month", "batch_id").count()
    )
    assert rows_of(monthly_counts_df) == [
        ("2022-01", 1, NUM_CLAIMS - 1),
        ("2022-03", 2, 1),
    ]


def test_candidate_splits_preserve_rows_and_have_no_false_negatives(spark):
    df = make_df(spark, [(None,), (None,), (1,), (2,), (2,), (3,)], "id bigint")
    unique_rows, candidate_duplicates = map(
        rows_of, split_candidate_duplicates(df, ["id"])
    )
    assert (unique_rows, candidate_duplicates) == (
        [(1,), (3,)],
        [(None,), (None,), (2,), (2,)],
    )

    ids_df = spark.range(NUM_CLAIMS)
    unmatched_df, candidates_df = split_candidate_matches(
        ids_df, ids_df.filter("id % 2 = 0"), ["id"]
    )
    assert unmatched_df.filter("id % 2 = 0").isEmpty()
    assert (
        NUM_CLAIMS - unmatched_df.count() == candidates_df.count() < 0.51 * NUM_CLAIMS
    )


def test_incremental_load_scans_raw_history_once(spark, store, tmp_path):
    def ingest_and_count_reads(claims_df):
        claims_df.write.parquet(str(tmp_path / "raw"), mode="append")
        raw_df = spark.read.parquet(str(tmp_path / "raw"))
        return measure_records_read(spark, lambda: load_claim_facts(store, raw_df))

    def make_claim_df(claim_id, year):
        row = (claim_id, None, "2022-01-05", 2, None, datetime(year, 1, 1))
        return table(spark, "claims_raw", [row])

    ingest_and_count_reads(
        generate_claims(spark, NUM_CLAIMS).union(make_claim_df(-1, 2025))
    )
    # The other three scans look up the stored versions and keys, and rewrite the month partition.
    assert ingest_and_count_reads(make_claim_df(-2, 2026)) < 4.5 * NUM_CLAIMS
    assert store.read("fact_claims").count() == NUM_CLAIMS + 2


def test_incremental_loads_handle_null_ids_duplicates_and_empty_input(spark, store):
    def load(*claims):
        rows = [
            (key, None, day, None, None, datetime(year, 1, 1))
            for key, day, year in claims
        ]
        load_claim_facts(store, table(spark, "claims_raw", rows))
        facts_df = store.read("fact_claims")
        return rows_of(
            facts_df.select("claim_id", "service_month", F.year("received_at"))
        )

    first_batch = [
        (1, "2022-01-05", 2023),
        (2, "2022-01-06", 2023),
        (3, None, 2023),
        (None, None, 2023),
    ]
    second_batch = [(1, "", 2024), (4, "2022-02-05", 2024), (None, None, 2024)] * 2
    initial_facts = load(*first_batch)
    assert load() == initial_facts
    assert load(*first_batch, *second_batch) == [
        (1, "undated", 2024),
        (2, "2022-01", 2023),
        (3, "undated", 2023),
        (4, "2022-02", 2024),
    ]
    assert store.read("fact_claims_quarantine").count() == 3
