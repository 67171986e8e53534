"""Boundary tests for spike detection and reconciliation severity bands."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from coverledger.operators.reconcile import (
    GAPLESS_BANDS,
    with_severity,
    reconcile_counts,
)
from coverledger.operators.rolling import (
    SpikeRule,
    compute_daily_totals,
    detect_spike_episodes,
    with_rolling_totals,
    detect_spikes,
)
from tests.support import make_df, rows_of


def day(offset: int) -> date:
    return date(2022, 1, 1) + timedelta(days=offset)


def make_daily_totals(spark, amounts):
    data = [
        ("k", day(offset), None if amount is None else Decimal(amount))
        for offset, amount in amounts
    ]
    data = make_df(spark, data, "key string, day date, amount decimal(18,2)")
    return compute_daily_totals(data, ["key"], "day", "amount")


def test_rolling_totals_match_brute_force_sums(spark):
    rng = Random(0)
    amounts = [
        (rng.randrange(1500), rng.choice([None, -5, 0, 5, 9])) for _ in range(500)
    ]

    def sum_window(start, end):
        values = [
            amount
            for offset, amount in amounts
            if start <= offset <= end and amount is not None
        ]
        return sum(values) if values else None

    totals_df = with_rolling_totals(
        make_daily_totals(spark, amounts), ["key"], "day", days=5
    )
    assert rows_of(totals_df.select("day", "current_total", "previous_total")) == [
        (day(end), sum_window(end - 4, end), sum_window(end - 9, end - 5))
        for end in sorted(dict(amounts))
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        pytest.param(
            [(0, "0.10"), (90, "0.10"), (90, "0.20")], [], id="exactly triple"
        ),
        pytest.param([(0, "0.10"), (90, "0.31")], [90], id="a cent more"),
        pytest.param([(0, "1"), (89, "9")], [], id="same period"),
        pytest.param(
            [(0, "1"), (179, "9")], [179], id="first day of the earlier period"
        ),
        pytest.param([(0, "1"), (180, "9")], [], id="before both periods"),
        pytest.param([(0, "0"), (90, "9")], [], id="nothing before"),
        pytest.param([(0, "-1"), (90, "9")], [], id="refund before"),
        pytest.param(
            [(0, "1"), (90, "9"), (91, None)], [90, 91], id="day without an amount"
        ),
    ],
)
def test_spike_detection_boundaries(spark, amounts, expected):
    spikes_df = detect_spikes(
        make_daily_totals(spark, amounts), ["key"], "day", SpikeRule()
    ).select("day")
    assert rows_of(spikes_df) == [(day(offset),) for offset in expected]


def test_full_history_requires_two_complete_windows(spark):
    daily_df = make_daily_totals(spark, [(0, "1"), (178, "9"), (179, "9")])
    spikes_df = detect_spikes(
        daily_df, ["key"], "day", SpikeRule(require_full_history=True)
    )
    assert rows_of(spikes_df.select("day")) == [(day(179),)]


def test_episode_ends_on_non_spike_day_but_not_on_missing_day(spark):
    daily_df = make_daily_totals(
        spark, [(0, "1"), (90, "5"), (95, "1"), (96, "-4"), (97, "8")]
    )
    assert rows_of(detect_spike_episodes(daily_df, ["key"], "day", SpikeRule())) == [
        ("k", day(90), day(95), 2, 5.0, 6),
        ("k", day(97), day(97), 1, 9.0, 8),
    ]


def test_severity_uses_unrounded_percentage(spark):
    expected = [
        (None, 5, None, "Critical"),
        (0, 0, None, "Critical"),
        (200, 0, 100.0, "High"),
        (200, 100, 50.0, "High"),
        (200, 101, 49.5, "Critical"),
        (200, 102, 49.0, "Medium"),
        (200, 160, 20.0, "Medium"),
        (200, 401, 100.5, "Critical"),
        (20_000, 19_799, 1.01, "Low"),
        (100_000, 80_001, 20.0, "Low"),
    ]
    counts_df = make_df(
        spark, [row[:2] for row in expected], "expected bigint, observed bigint"
    )
    assert rows_of(with_severity(counts_df)) == expected
    assert (200, 101, 49.5, "Medium") in rows_of(
        with_severity(counts_df, GAPLESS_BANDS)
    )


def test_unlisted_keys_are_reported_only_when_enabled(spark):
    observed_df = make_df(spark, [("a",), ("b",), (None,)], "key string")
    expected_df = make_df(spark, [("a", 1), ("c", 2)], "key string, expected bigint")
    listed_rows = [("a", 1, 1, 0.0, "Low"), ("c", 2, 0, 100.0, "High")]
    assert rows_of(reconcile_counts(observed_df, expected_df, ["key"])) == listed_rows
    all_rows = rows_of(
        reconcile_counts(observed_df, expected_df, ["key"], include_unlisted=True)
    )
    assert all_rows == [
        listed_rows[0],
        ("b", None, 1, None, "Unlisted"),
        listed_rows[1],
    ]
