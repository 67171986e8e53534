"""Tests for the ML models and feed regression diagnosis on held-out and synthetic data."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from coverledger.jobs import JOBS
from coverledger.plans.quality.diagnosis import CAUSES
from coverledger.session import session_settings
from tests.support import rows_of, sql_rows, write_tables


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("name", ["learned_title_fill", "claim_cost_forecast"])
def test_predictions_do_not_depend_on_partitioning(spark, sample_dir, name):
    expected = rows_of(JOBS[name](spark, sample_dir))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows_of(JOBS[name](spark, sample_dir)) == expected


def test_title_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = rows_of(
        JOBS["learned_title_fill"](spark, sample_dir).dropna(subset="title")
    )
    ((mode_title,),) = sql_rows(
        sample_dir,
        "SELECT mode(title) FROM employees_raw WHERE received_at < '2025-07-01'",
    )
    gain = sum(
        (title == predicted) - (title == mode_title)
        for _, title, predicted in predictions
    )
    assert gain / len(predictions) > 0.5


def test_every_holdout_row_gets_a_title_seen_in_training(spark, awkward_dir):
    predictions = rows_of(JOBS["learned_title_fill"](spark, awkward_dir))
    query = (
        "SELECT file_pos, title FROM employees_raw WHERE received_at {} '2025-07-01'"
    )
    assert [row[:2] for row in predictions] == sql_rows(awkward_dir, query.format(">="))
    training_titles = {
        title for _, title in sql_rows(awkward_dir, query.format("<"))
    } - {None}
    assert {row[2] for row in predictions} <= training_titles


def test_title_is_predicted_from_a_rare_note_field(spark, tmp_path):
    rows = [
        {"title": title, "notes": f"a: {title}; b: {title}; c: {title}"}
        for title in "XY" * 20
    ]
    rows += [
        {"title": title, "notes": f"licence: {title}"} for title in ("Pilot", "Diver")
    ] * 3
    holdout = [{**row, "received_at": datetime(2025, 8, 1)} for row in rows[-2:]]
    result_df = JOBS["learned_title_fill"](
        spark, write_tables(tmp_path, employees_raw=rows + holdout)
    )
    assert rows_of(result_df.drop("file_pos")) == [
        ("Diver", "Diver"),
        ("Pilot", "Pilot"),
    ]


def test_forecast_beats_naive_90_day_baseline(spark, large_dir):
    rows = rows_of(JOBS["claim_cost_forecast"](spark, large_dir))
    baseline_error = sum(abs(previous - actual) for _, previous, actual, _ in rows)
    forecast_error = sum(abs(forecast - float(actual)) for *_, actual, forecast in rows)
    assert forecast_error < 0.9 * float(baseline_error)


def test_forecast_reports_exact_costs_for_edge_case_claims(spark, awkward_dir):
    rows = rows_of(JOBS["claim_cost_forecast"](spark, awkward_dir))
    assert [row[:3] for row in rows] == sql_rows(
        awkward_dir,
        """SELECT company_ein, coalesce(sum(amount) FILTER (known AND ahead >= -90), 0),
                  coalesce(sum(amount) FILTER (ahead BETWEEN 0 AND 89), 0)
           FROM (SELECT *, service_day - DATE '2025-07-01' AS ahead,
                        ahead < 0 AND received_at < '2025-07-01' AS known FROM claims)
           WHERE company_ein IS NOT NULL GROUP BY company_ein HAVING bool_or(known)""",
    )
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    def run_forecast(name, *extra):
        history = [
            (f"2025-0{month}-01", datetime(2025, month, 2)) for month in range(1, 7)
        ]
        claims = [
            (1, "a", day, Decimal(50), None, received)
            for day, received in [*history, *extra]
        ]
        data_dir = write_tables(tmp_path / name, claims_raw=claims)
        return JOBS["claim_cost_forecast"](spark, data_dir).first().forecast_cost

    after_cutoff = [
        ("2025-06-30", datetime(2025, 7, 1)),
        ("2025-07-01", datetime(2025, 6, 1)),
    ]
    assert run_forecast("before") == run_forecast("after", *after_cutoff) > 0


def test_extreme_amounts_are_flagged(spark, large_dir):
    medians = dict(
        sql_rows(
            large_dir,
            "SELECT claim_type, median(amount) FROM claims GROUP BY claim_type",
        )
    )
    scored_df = JOBS["claim_anomaly_scores"](spark, large_dir).dropna(
        subset="claim_type"
    )
    rows = rows_of(scored_df.select("claim_type", "amount", "is_flagged"))
    flags = [
        flagged
        for claim_type, amount, flagged in rows
        if amount > 50 * medians[claim_type]
    ]
    assert len(flags) >= 20 and all(flags)


@pytest.mark.parametrize(
    "flood",
    [("wide", "0.01"), ("narrow", "8000"), ("narrow", "45000"), (None, "999999999")],
)
def test_extreme_amounts_are_not_masked_by_other_outliers(spark, tmp_path, flood):
    def make_claims(*groups):
        return [
            {"claim_type": t, "amount": Decimal(a)}
            for t, a, n in groups
            for _ in range(n)
        ]

    old_feed = make_claims(
        ("narrow", 1000, 300),
        *[("wide", amount, 100) for amount in (100, 1000, 10_000)],
    )
    new_feed = make_claims(("wide", 51_000, 30), (*flood, 120), ("wide", 1000, 1850))
    data_dir = write_tables(tmp_path, claims_raw=old_feed, claims_new_feed=new_feed)
    scored_df = JOBS["claim_anomaly_scores"](spark, data_dir)
    assert scored_df.filter("amount = 51000 AND is_flagged").count() == 30


def test_exactly_five_percent_are_flagged_despite_ties(spark, awkward_dir):
    rows = rows_of(JOBS["claim_anomaly_scores"](spark, awkward_dir))
    assert [row[:4] for row in rows] == sql_rows(
        awkward_dir,
        "SELECT claim_id, company_ein, claim_type, amount FROM claims_new_feed WHERE amount > 0",
    )
    flagged_scores = [score for *_, score, is_flagged in rows if is_flagged]
    assert len(flagged_scores) == math.ceil(len(rows) / 20)
    assert all(
        score <= min(flagged_scores) for *_, score, is_flagged in rows if not is_flagged
    )
    assert len({row[:4] for row in rows}) == len({row[:5] for row in rows})


def test_diagnosis_finds_injected_fault(spark, tmp_path):
    old_feed, new_feed = [], []
    for claim_id in range(600):
        ein = f"01-{claim_id % 10:07d}"
        claim_type = ["Health", "Dental", "Vision"][claim_id % 3]
        day = f"2025-10-{claim_id % 7 + 10}"
        received = datetime(2025, 11, 1)
        in_cents = (ein, claim_type) == ("01-0000004", "Dental")
        old_feed.append((claim_id, ein, day, Decimal(10), claim_type, received))
        new_feed.append(
            (
                claim_id,
                ein,
                day,
                Decimal(1000 if in_cents else 10),
                claim_type,
                received,
            )
        )
    data_dir = write_tables(tmp_path, claims_raw=old_feed, claims_new_feed=new_feed)

    overall, top_slice = (
        JOBS["feed_regression_diagnosis"](spark, data_dir).orderBy("rank_no").take(2)
    )
    assert (overall.slice, overall.cost_change) == ("all claims", 20 * 990)
    assert "company_ein = 01-0000004" in top_slice.slice
    assert (top_slice.share_of_change, top_slice.main_cause) == (
        1.0,
        "amounts_in_cents",
    )


def test_cause_contributions_sum_to_cost_change(spark, awkward_dir):
    rows = (
        JOBS["feed_regression_diagnosis"](spark, awkward_dir)
        .orderBy("rank_no")
        .collect()
    )
    assert [(rows[0].new_cost,)] == sql_rows(
        awkward_dir, "SELECT sum(amount) FROM claims_new_feed"
    )
    assert all(sum(row[cause] for cause in CAUSES) == row.cost_change for row in rows)
