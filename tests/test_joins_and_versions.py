"""Tests for lookup joins, as-of joins, deduplication and upserts."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from coverledger.operators.joins import fill_from_lookup, join_as_of, join_lookup
from coverledger.operators.validation import GrainError, require_unique_key
from coverledger.operators.versions import null_safe_anti_join, latest_per_key, upsert
from tests.support import make_df, rows_of


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row(spark, forward):
    rng = Random(0)
    key_days = list(product(range(50), range(20)))
    left_rows = rng.sample(key_days, 400)
    right_rows = rng.sample(key_days, 120)

    def find_nearest(key, day):
        days = [since for right_key, since in right_rows if right_key == key]
        if forward:
            return min((since for since in days if since >= day), default=None)
        return max((since for since in days if since <= day), default=None)

    left_df = make_df(spark, left_rows, "k int, day int")
    right_df = make_df(spark, right_rows, "k int, since int")
    joined_df = join_as_of(left_df, right_df, ["k"], "day", "since", forward=forward)
    assert rows_of(joined_df) == [
        (*row, find_nearest(*row)) for row in sorted(left_rows)
    ]


def test_lookup_preserves_column_order_and_matches_across_integer_types(spark):
    df = make_df(spark, [("x", 1), ("y", None)], "name string, key bigint")
    lookup_df = make_df(spark, [(1, "one"), (None, "nothing")], "key int, word string")
    assert rows_of(join_lookup(df, lookup_df, ["key"])) == [
        ("x", 1, "one"),
        ("y", None, None),
    ]


def test_fill_from_lookup_preserves_non_null_values(spark):
    df = make_df(
        spark, [("a", "kept"), ("a", None), ("A", None)], "clue string, value string"
    )
    lookup_df = make_df(spark, [("a", "found")], "key string, value string")
    filled_df = fill_from_lookup(df, "value", col("clue"), lookup_df, "key")
    assert rows_of(filled_df) == [("A", None), ("a", "found"), ("a", "kept")]


def test_latest_per_key_treats_null_as_lowest(spark):
    rows = [
        (1, None, "z"),
        (1, 1, None),
        (2, None, "a"),
        (2, None, "b"),
        (None, 9, "x"),
    ]
    versions_df = make_df(spark, rows, "id int, version int, value string")
    assert rows_of(latest_per_key(versions_df, "id", ["version"])) == [
        (1, 1, None),
        (2, None, "b"),
    ]


def test_upsert_reports_merge_action_per_key(spark):
    schema = "id int, version int, value string"
    target_df = make_df(
        spark, [(1, 1, "a"), (2, 1, None), (3, None, "c"), (4, 5, "d")], schema
    )
    source_df = make_df(
        spark, [(2, 1, None), (3, 1, None), (4, 4, "old"), (5, None, "e")], schema
    )
    assert rows_of(upsert(target_df, source_df, "id", ["version"])) == [
        (1, 1, "a", "kept"),
        (2, 1, None, "unchanged"),
        (3, 1, None, "updated"),
        (4, 5, "d", "kept"),
        (5, None, "e", "inserted"),
    ]
    assert [
        row[0]
        for row in rows_of(null_safe_anti_join(source_df, target_df, target_df.columns))
    ] == [3, 4, 5]


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_require_unique_key_rejects_duplicate_or_null_keys(spark, ids):
    with pytest.raises(GrainError):
        require_unique_key(make_df(spark, [(value,) for value in ids], "id int"), "id")
