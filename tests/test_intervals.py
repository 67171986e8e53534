"""Tests for date interval operators, checked against a day-by-day reference implementation."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest

from coverledger.operators.intervals import Intervals
from coverledger.operators.precedence import resolve_overlaps
from tests.support import make_df, sort_rows, rows_of

ONE_DAY = timedelta(days=1)


def day(day_number: int) -> date:
    return date(2022, 1, 1) + timedelta(days=day_number - 1)


def make_intervals(spark, rows) -> Intervals:
    rows = make_df(spark, rows, "key int, who string, start_date date, end_date date")
    return Intervals(rows.repartition(3), ["key"], label="who")


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def consecutive_day_ranges(days: set[tuple]) -> list[tuple]:
    """Collapse (*group, date) tuples into maximal (*group, start, end) runs of consecutive days."""
    ranges = []
    for *group, start in days:
        if (*group, start - ONE_DAY) not in days:
            end = start
            while (*group, end + ONE_DAY) in days:
                end += ONE_DAY
            ranges.append((*group, start, end))
    return sort_rows(ranges)


def expand_to_days(rows) -> list[tuple]:
    return [
        (key, label, dt)
        for key, label, start, end in rows
        for dt in date_range(start, end)
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate random intervals for many keys, from one per key to many overlapping ones."""
    rng, intervals = Random(0), []
    for key in range(150):
        for _ in range(1 + key // 5):
            start = rng.randint(1, 60)
            length = rng.choice([-1, 0, 1, 2, 5, 9, 25])
            intervals.append(
                (key, rng.choice([*"ABC", None]), day(start), day(start + length))
            )
    return intervals


def test_spans_merge_consecutive_days_per_label(spark, rows):
    spans_df = make_intervals(spark, rows).spans().drop("interval_count")
    assert rows_of(spans_df) == consecutive_day_ranges(set(expand_to_days(rows)))
    assert rows_of(
        make_intervals(spark, rows_of(spans_df)).spans().drop("interval_count")
    ) == rows_of(spans_df)


def test_gaps_are_uncovered_ranges_between_spans(spark, rows):
    covered_ranges = consecutive_day_ranges(
        {(key, dt) for key, _, dt in expand_to_days(rows)}
    )
    expected_gaps = [
        (key, end + ONE_DAY, next_start - ONE_DAY)
        for (key, _, end), (next_key, next_start, _) in zip(
            covered_ranges, covered_ranges[1:]
        )
        if key == next_key
    ]
    intervals = make_intervals(spark, rows)
    assert (
        rows_of(intervals.gaps().select("key", "gap_start", "gap_end")) == expected_gaps
    )
    assert rows_of(intervals.total_spans().drop("label_count")) == covered_ranges


def test_segments_count_active_intervals_per_day(spark, rows):
    actual = {
        (key, label, dt): count
        for key, start, end, label, count in rows_of(
            make_intervals(spark, rows).labelled_segments()
        )
        for dt in date_range(start, end)
    }
    assert actual == Counter(expand_to_days(rows))


def test_overlaps_are_ranges_with_multiple_labels(spark, rows):
    label_counts = Counter((key, dt) for key, _, dt in set(expand_to_days(rows)))
    expected = consecutive_day_ranges(
        {key_day for key_day, count in label_counts.items() if count >= 2}
    )
    assert (
        rows_of(make_intervals(spark, rows).overlaps().drop("peak_labels")) == expected
    )


def test_resolve_overlaps_prefers_latest_start_date(spark, rows):
    expected = {}
    by_precedence = sorted(rows, key=lambda row: (-row[2].toordinal(), row[1] or ""))
    for key, label, dt in expand_to_days(by_precedence):
        expected.setdefault((key, dt), label)
    resolved_df = resolve_overlaps(make_intervals(spark, rows)).select(
        "key", "who", "start_date", "end_date"
    )
    actual = [
        (key, dt, label) for key, label, dt in expand_to_days(rows_of(resolved_df))
    ]
    assert sort_rows(actual) == sort_rows(
        (*key_day, label) for key_day, label in expected.items()
    )


@pytest.mark.parametrize(
    ("plans", "expected"),
    [
        pytest.param([("A", 1, 31), ("B", 39, 59)], [], id="exactly a week"),
        pytest.param(
            [("A", 1, 31), ("B", 40, 59)], [(32, 39, "A", "B")], id="eight days"
        ),
        pytest.param([("A", 1, 365), ("B", 32, 59), ("C", 152, 181)], [], id="nested"),
        pytest.param([("A", 1, 70), ("B", 1, 30), ("A", 71, 90)], [], id="same start"),
        pytest.param(
            [("A", 1, 31), ("B", 1, 31), ("C", 60, 90), ("D", 60, 70)],
            [(32, 59, "B", "C")],
            id="ties",
        ),
        pytest.param(
            [(None, 1, 31), ("A", 1, 31), (None, 60, 90), ("A", 60, 90)],
            [(32, 59, "A", None)],
            id="null is the least label",
        ),
    ],
)
def test_gaps_longer_than_seven_days(spark, plans, expected):
    rows = [(1, label, day(start), day(end)) for label, start, end in plans]
    assert rows_of(make_intervals(spark, rows).gaps(7)) == [
        (1, day(start), day(end), end - start + 1, prev_label, next_label)
        for start, end, prev_label, next_label in expected
    ]


def test_incomplete_and_reversed_intervals_are_ignored(spark):
    rows = [
        (None, "A", day(1), day(2)),
        (1, "A", None, day(2)),
        (1, "A", day(3), day(2)),
    ]
    assert replace(make_intervals(spark, rows), label=None).spans().isEmpty()
