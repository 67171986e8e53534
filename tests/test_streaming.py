"""Tests for streaming jobs with out-of-order files, restarts and replays."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverledger.jobs import JOBS, STREAMS
from tests.support import (
    make_arrow_table,
    list_files,
    rows_of,
    sql_rows,
    table,
    write_tables,
)

# Columns that do not depend on micro-batch boundaries. Imputed titles do, so title is excluded.
CLEAN_EMPLOYEES_SQL = """
    SELECT file_pos, person_id, full_name, email, filled_ein, start_ts,
           industry, revenue, headcount, error_count
    FROM employees LEFT JOIN company_attributes a ON a.company_ein = filled_ein"""


class Inbox:
    def __init__(self, job, input_dir: Path):
        self.job, self.folder = job, input_dir
        input_dir.mkdir()

    def add(self, arrow_table) -> None:
        pq.write_table(
            arrow_table, self.folder / f"{len(list_files(self.folder))}.parquet"
        )

    def run(self) -> None:
        self.job.start(str(self.folder), max_files=1).awaitTermination()

    def receive(self, *rows) -> list[tuple]:
        self.add(make_arrow_table(self.job.source, rows))
        self.run()
        return rows_of(self.job.result())


def fail_once_after(job, method_name: str, monkeypatch) -> None:
    original = getattr(job, method_name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.undo()
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(job, method_name, call_then_fail)


def test_employee_replay_preserves_titles_and_validation_errors(
    spark, sample_dir, store
):
    clean_df = JOBS["stream_clean_employees"](spark, sample_dir, output_dir=store.root)
    assert rows_of(clean_df.drop("title")) == sql_rows(sample_dir, CLEAN_EMPLOYEES_SQL)
    source_titles = sql_rows(
        sample_dir, "SELECT file_pos, title FROM employees_raw WHERE title NOT NULL"
    )
    output_titles = rows_of(clean_df.select("file_pos", "title").dropna())
    assert set(source_titles) < set(output_titles)
    error_count = store.read("validation_errors").count()
    assert [(error_count,)] == sql_rows(
        sample_dir, "SELECT sum(error_count) FROM employees"
    )


def test_repeated_replay_processes_only_new_rows(spark, store, tmp_path):
    def replay(*years):
        claim = {"company_ein": "a", "service_date": "2020-01-01"}
        claims = [{**claim, "received_at": datetime(year, 1, 1)} for year in years]
        data_dir = write_tables(tmp_path / "data", claims_raw=claims)
        totals_df = JOBS["stream_daily_claim_totals"](
            spark, data_dir, output_dir=store.root
        )
        return totals_df.first().claim_count

    assert [replay(2021, 2022), replay(2021, 2022), replay(2021, 2022, 2023)] == [
        2,
        2,
        3,
    ]
    assert [replay(2021, 2022, 2023, 2023), replay(2021, 2022, 2023, 2023)] == [4, 4]


def test_store_rejects_stale_checkpoint_and_different_stream(spark, store):
    job = STREAMS["coverage_gaps"](store)
    batch_df = table(spark, "plans_raw", [])
    job.process(batch_df, 5)
    with pytest.raises(RuntimeError, match="checkpoint is behind"):
        job.process(batch_df, 0)
    with pytest.raises(ValueError, match="CoverageGaps"):
        STREAMS["cost_spikes"](store)


def test_late_claims_update_then_retract_a_spike(store, tmp_path):
    def make_claim(service_date, amount):
        return {
            "company_ein": "a",
            "service_date": service_date,
            "amount": Decimal(amount),
        }

    inbox = Inbox(STREAMS["cost_spikes"](store), tmp_path / "inbox")
    spike_date = date(2022, 6, 29)
    initial_alerts = inbox.receive(
        make_claim("2022-01-01", 10), make_claim("2022-06-29", 100)
    )
    assert initial_alerts == [("a", spike_date, 10.0, 100.0, 9.0)]
    assert inbox.receive(make_claim("2022-01-01", 10)) == [
        ("a", spike_date, 20.0, 100.0, 4.0)
    ]
    assert inbox.receive(make_claim("2022-01-01", 20)) == []


def test_backdated_plans_split_and_close_a_gap(store, tmp_path):
    def make_plan(start, end):
        return {
            "company_ein": "a",
            "plan_type": "t",
            "start_date": start,
            "end_date": end,
        }

    inbox = Inbox(STREAMS["coverage_gaps"](store), tmp_path / "inbox")

    def gap_lengths_after(*plans):
        return [row[-1] for row in inbox.receive(*plans)]

    assert gap_lengths_after(
        make_plan("2022-01-01", "2022-01-31"), make_plan("2022-04-01", "2022-04-30")
    ) == [59]
    assert gap_lengths_after(make_plan("2022-03-01", "2022-03-10")) == [28, 21]
    assert gap_lengths_after(make_plan("2022-02-01", "2022-03-24")) == []


def test_feed_inactivity_alert_opens_on_timeout_and_closes_on_next_claim(
    store, tmp_path
):
    def make_claim(ein, month, day):
        return {"company_ein": ein, "received_at": datetime(2024, month, day)}

    inbox = Inbox(STREAMS["feed_silences"](store), tmp_path / "inbox")
    last_seen = datetime(2024, 3, 1)
    assert inbox.receive(make_claim("a", 3, 1), make_claim("b", 3, 31)) == []
    assert inbox.receive(make_claim(None, 4, 1)) == [("a", last_seen, None)]
    assert inbox.receive(make_claim("a", 4, 5)) == [
        ("a", last_seen, datetime(2024, 4, 5))
    ]
    assert inbox.receive(make_claim("a", 3, 20)) == []
