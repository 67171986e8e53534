"""Test blockwise row numbering and filling against a sequential reference implementation."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from coverledger.operators.ordering import (
    ForwardFill,
    PreviousNonNull,
    RowOrder,
    RunningSum,
)
from tests.support import make_df, rows_of

SCHEMA = "position bigint, name string, value string"


@pytest.fixture(scope="module")
def rows():
    """Return rows with dense and sparse positions, a hot key, a null key and long runs of nulls."""
    rng = Random(0)
    positions = [
        -(2**63),
        *range(1500),
        *range(10**6, 10**9, 10**6),
        *range(2**60, 2**60 + 300),
    ]
    return [
        (
            position,
            rng.choice(["hot", None, f"name {rng.randrange(300)}"]),
            str(position) if rng.random() < 0.02 else None,
        )
        for position in sorted(positions)
    ]


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("per_group", [False, True])
def test_scan_matches_sequential_reference(spark, rows, per_group, backward):
    expected, counts, last_values = [], {}, {}
    for position, name, value in reversed(rows) if backward else rows:
        group = (name or position) if per_group else "all"
        counts[group] = counts.get(group, 0) + 1
        previous = last_values.get(group)
        last_values[group] = value or previous
        expected.append((position, counts[group], last_values[group], previous))

    shuffled_df = make_df(spark, rows, SCHEMA).repartition(5)
    value_col = col("value")
    columns = {
        "count": RunningSum(lit(1)),
        "value": ForwardFill(value_col),
        "before": PreviousNonNull(value_col),
    }
    order = RowOrder(shuffled_df, "position", "name")
    result_df = order.scan(shuffled_df, columns, per_group=per_group, backward=backward)
    assert rows_of(result_df.select("position", "count", "value", "before")) == sorted(
        expected
    )


def test_filtering_preserves_original_row_numbers(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    numbered_df = RowOrder(df, "position").number_where(df, "no", col("value") > "")
    assert rows_of(numbered_df) == [
        (*row, index) for index, row in enumerate(rows) if row[2]
    ]
