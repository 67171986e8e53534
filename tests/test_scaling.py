"""Tests for physical plans and skew handling, using a hot key that holds a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from coverledger.jobs import JOBS, STREAMS
from coverledger.operators.joins import join_lookup
from coverledger.operators.ordering import RowOrder
from coverledger.plans.costs.spikes import build_spike_report
from coverledger.plans.coverage.timeline import build_gap_report
from coverledger.plans.domain import plan_coverage_intervals
from coverledger.plans.employees.cleaner import Selection, standard_cleaner
from coverledger.plans.employees.identity import find_matching_id_pairs
from coverledger.plans.etl.history import build_person_versions
from coverledger.schemas import TABLE_SCHEMAS
from coverledger.session import session_settings
from coverledger.sources.tables import RAW_TABLES, read_table
from tests.support import executed_plan, measure_records_read, table

NUM_ROWS = 300_000

# Cluster thresholds, scaled down to match the test data volume.
SMALL_LIMIT_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    with session_settings(spark, SMALL_LIMIT_SETTINGS):
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_join_splits_hot_key_with_aggregated_lookup(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(join_lookup(skewed, counts_df, ["key"])) < 0.1


@pytest.mark.parametrize("per_group", [False, True])
def test_row_numbering_distributes_hot_key(skewed, per_group):
    numbered_df = RowOrder(skewed, "id", "key").number(
        skewed, "no", per_group=per_group
    )
    assert largest_task_share(numbered_df) < 0.1


def test_gap_and_spike_reports_use_two_shuffles_and_no_join(spark, sample_dir):
    gaps_df = build_gap_report(
        plan_coverage_intervals(read_table(spark, sample_dir, "plans_raw"))
    )
    spikes_df = build_spike_report(read_table(spark, sample_dir, "claims_raw"))
    for plan in map(executed_plan, (gaps_df, spikes_df)):
        assert plan.count("Exchange hashpartitioning") == 2
        assert "Join" not in plan and "received_at" not in plan


def test_received_at_filters_are_pushed_down(spark, sample_dir):
    plan = executed_plan(JOBS["source_freshness"](spark, sample_dir))
    assert plan.count("LessThanOrEqual(received_at") == 3


def test_top_claims_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in executed_plan(
        JOBS["spike_top_claims"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "segment_carriers",
        "uncovered_claims",
        "carrier_monthly_costs",
        "gap_exposure",
        "employee_coverage_wait",
        "near_duplicate_employees",
        "join_fanout",
    ],
)
def test_range_and_pairwise_queries_use_only_equi_joins(spark, sample_dir, name):
    plan = executed_plan(JOBS[name](spark, sample_dir))
    assert not any(
        keyword in plan for keyword in ("Cartesian", "NestedLoop", "SinglePartition")
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_pair_generation_distributes_high_frequency_name(spark):
    base_record = {
        "full_name": "Sam Example",
        "company_ein": "a",
        "start_date": "2024-01-01",
    }
    employees_df = table(
        spark, "employees_raw", [{**base_record, "person_id": n} for n in range(1500)]
    )
    pairs_df = find_matching_id_pairs(employees_df)
    assert pairs_df.count() == 1500 * 1499 / 2
    assert largest_task_share(pairs_df) < 0.25


def test_person_versioning_distributes_hot_key(skewed):
    states_df = skewed.selectExpr(
        "key AS person_id",
        "id AS change_id",
        "TIMESTAMP_NTZ '2024-03-10' + make_dt_interval(0, 0, 0, id) AS updated_at",
        *[
            f"string(id) AS {name}"
            for name in ("full_name", "title", "email", "company_ein")
        ],
        *["'' AS start_date", "false AS is_deleted"],
    )
    assert largest_task_share(build_person_versions(states_df)) < 0.1


def test_cleaning_scans_full_employee_rows_at_most_twice(spark, sample_dir):
    employees = Selection.whole(read_table(spark, sample_dir, "employees_raw"))
    plan = executed_plan(standard_cleaner(spark, sample_dir).clean(employees))
    assert 1 <= plan.count("employees_raw.parquet") <= 2


def test_incremental_run_without_new_data_reads_no_history(spark, sample_dir, store):
    def run_etl():
        return JOBS["employee_etl"](spark, sample_dir, output_dir=store.root).collect()

    run_etl()
    input_count = sum(
        read_table(spark, sample_dir, name).count() for name in RAW_TABLES
    )
    assert measure_records_read(spark, run_etl) == pytest.approx(input_count, abs=5)


def generate_table(spark, name: str, ids: range) -> DataFrame:
    """Generate an input table with a distinct company and person for each ID."""
    id_columns = (
        "file_pos person_id change_id claim_id company_ein amount expected".split()
    )
    values = {column: col("id") for column in id_columns} | {"is_deleted": lit(False)}
    default = lit("2024-01-01")
    columns = [
        values.get(f.name, default).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMAS[name]
    ]
    return spark.range(ids.start, ids.stop).select(*columns)


@pytest.mark.parametrize(
    "name",
    [
        "cost_spikes",
        "coverage_gaps",
        "employee_upsert",
        "roster_mismatch",
        "feed_silences",
    ],
)
def test_single_key_batch_reads_small_fraction_of_state(spark, store, tmp_path, name):
    keys = range(100_000)
    if name == "roster_mismatch":
        for table_name in ("employees_raw", "expected_counts"):
            generate_table(spark, table_name, keys).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
    job = STREAMS[name].prepare(store, str(tmp_path))
    job.process(generate_table(spark, job.source, keys), 0)

    batch_df = generate_table(spark, job.source, keys[7:8]).replace(
        "7", "8", "company_ein"
    )
    batch_df = (
        batch_df.replace(7, 10**6, "change_id")
        if "change_id" in batch_df.columns
        else batch_df
    )
    assert (
        0
        < measure_records_read(spark, lambda: job.process(batch_df, 1))
        < 0.05 * len(keys)
    )
