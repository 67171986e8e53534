"""Tests for sketches and sampling, checked against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import col, when

from coverledger.jobs import JOBS
from coverledger.operators.sketches import find_heavy_hitters
from coverledger.plans.quality.skew import KEY_COLUMNS
from tests.support import rows_of, sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        """SELECT feed, date_trunc('month', received_at)::DATE AS month, count(*),
                  count(DISTINCT claim_id), count(DISTINCT company_ein)
           FROM feed_claims GROUP BY feed, ROLLUP (month)""",
    )
    approx_rows = rows_of(JOBS["approx_key_cardinality"](spark, data_dir))
    for estimate, exact in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = sql_rows(
        data_dir,
        """SELECT claim_type, date_trunc('month', service_day)::DATE, list(amount ORDER BY amount)
           FROM claims WHERE amount IS NOT NULL AND service_day IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = rows_of(JOBS["approx_claim_quantiles"](spark, data_dir))
    for row, (*key, amounts) in zip(approx_rows, groups, strict=True):
        size = len(amounts)
        assert row[:3] == (*key, size)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * size) <= 0.002 * size + 1 for rank in ranks
            )


def assert_heavy_hitters(estimates: dict, values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    size = len(values)
    assert {value for value, count in counts.items() if count >= 0.002 * size} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.001 * size
        assert abs(estimate - counts[value]) <= 0.001 * size


def test_finds_all_heavy_hitters(spark, data_dir):
    actual = rows_of(JOBS["approx_heavy_keys"](spark, data_dir))
    for table_name, columns in KEY_COLUMNS.items():
        for column in columns:
            values = [
                value
                for (value,) in sql_rows(data_dir, f"SELECT {column} FROM {table_name}")
            ]
            assert_heavy_hitters(
                {row[2]: row[3] for row in actual if row[:2] == (table_name, column)},
                values,
            )


def test_finds_heavy_hitters_at_threshold_when_sketch_overflows(spark):
    id_col = col("id")
    value = when(id_col % 500 < 100, -(id_col % 500)).when(id_col % 500 > 150, id_col)
    df = spark.range(300_000, numPartitions=5).select(value.cast("string").alias("key"))
    estimates = {
        value: count
        for _, value, count in rows_of(find_heavy_hitters(df, ["key"], 0.002))
    }
    assert len(estimates) == 100
    assert_heavy_hitters(estimates, [value for (value,) in rows_of(df)])


def test_sample_is_uniform_nested_and_includes_all_rows_per_key(spark, data_dir):
    feed_rows = sql_rows(data_dir, "FROM claims_new_feed WHERE claim_id IS NOT NULL")
    sample = rows_of(JOBS["repeatable_claim_sample"](spark, data_dir))
    sampled_ids = {row[0] for row in sample}
    ids = sorted({row[0] for row in feed_rows})
    assert sample == [row for row in feed_rows if row[0] in sampled_ids]
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert (
            abs(len(sampled_ids.intersection(subset)) - len(subset) / 100)
            <= sqrt(len(subset)) / 2 + 1
        )
    larger_sample = rows_of(
        JOBS["repeatable_claim_sample"](spark, data_dir, fraction=0.2)
    )
    assert set(sample) < set(larger_sample)
