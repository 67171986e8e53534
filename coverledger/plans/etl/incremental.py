"""Incremental ETL: each run loads the rows after each source's watermark into a store.

Data and watermarks are published atomically, so a run that fails at any point is safe to retry.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, to_date

from coverledger.concurrency import run_concurrently
from coverledger.functions.dates import parse_timestamp, period_label, timestamp_literal
from coverledger.operators.marks import (
    Increment,
    Watermarks,
    find_increments,
    is_after_watermark,
)
from coverledger.operators.versions import null_safe_anti_join, latest_per_key
from coverledger.plans.domain import SOURCE_DATE_COLUMNS
from coverledger.plans.employees.cleaner import (
    CLEAN_TABLE,
    ERROR_REPORT,
    EmployeeCleaner,
    Selection,
)
from coverledger.schemas import TABLE_SCHEMAS
from coverledger.sources.literal import create_literal_df
from coverledger.sources.merging import append_new_rows, replace_by_key
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft, Store

log = logging.getLogger(__name__)

_RUN_COUNTS_SCHEMA = (
    "source_name string, rows_read bigint, rows_new bigint, mark string,"
    " error_count bigint, rows_stored bigint, run_skipped boolean"
)


@dataclass
class RunResult:
    """The increments and write metrics of one run. The counts cover employees only.

    ``inserted`` is the number of source rows (or keys, with a merge key) that are new to the
    table. ``updated`` is the number of existing keys whose row was replaced.
    """

    draft: Draft
    increments: dict[str, Increment]
    number: int
    error_count: int = 0
    inserted: int = 0
    updated: int = 0

    @property
    def skipped(self) -> bool:
        return not any(increment.rows_new for increment in self.increments.values())

    def counts(self) -> DataFrame:
        """Return one row of metrics per source. ``rows_stored`` sums ``inserted`` over all runs."""
        rows_stored = self.draft.state.get("rows_stored", 0)
        rows = []
        for name, increment in self.increments.items():
            cleaning_counts = (
                (self.error_count, rows_stored) if name == "employees" else (0, 0)
            )
            rows.append(
                (
                    name,
                    increment.rows_read,
                    increment.rows_new,
                    increment.mark_after,
                    *cleaning_counts,
                    self.skipped,
                )
            )
        return create_literal_df(self.draft.store.spark, rows, _RUN_COUNTS_SCHEMA)


@dataclass(frozen=True)
class IncrementalEtl:
    """Incrementally loads the ``employees``, ``plans`` and ``claims`` sources into ``store``.

    With a ``cleaner``, new employees are cleaned and merged into ``clean_data``, and their errors
    overwrite ``validation_errors``. A row is appended unless an identical one exists. With a
    ``merge_key``, the latest row per key is upserted instead, and ``first_run`` and ``last_run``
    record which runs loaded the key. Rows with a null key then go to ``clean_data_quarantine``.

    With ``use_cache``, company lookups from earlier runs are reused from the store.

    With ``keep_sources``, the distinct new rows of every source are also stored unmodified in
    ``<source>_history``.
    """

    store: Store
    cleaner: EmployeeCleaner | None = None
    keep_sources: bool = False
    merge_key: str | None = None
    use_cache: bool = False

    def marks(self) -> Watermarks:
        """Return the saved watermarks."""
        return self.store.snapshot().state.get("marks", {})

    def set_marks(self, watermarks: Watermarks) -> None:
        """Overwrite the saved watermarks. Pass ``{}`` to make the next run reprocess everything."""
        with self.store.commit() as draft:
            draft.state["marks"] = dict(watermarks)

    def clean_data(self) -> DataFrame:
        """Return the published clean table, or an empty DataFrame with its schema if none exists."""
        draft = self.store.draft()
        if CLEAN_TABLE in draft:
            return draft.read(CLEAN_TABLE)
        empty_df = create_literal_df(
            self.store.spark, [], TABLE_SCHEMAS["employees_raw"]
        )
        clean_df = self.cleaner.clean(Selection.whole(empty_df))
        return draft.audited(
            _with_load_metadata(clean_df, 0) if self.merge_key else clean_df
        )

    def run(
        self, sources: Mapping[str, DataFrame], run_number: int | None = None
    ) -> RunResult:
        """Load and publish new rows, if any. ``run_number`` defaults to the next in sequence."""
        run = self.write_data(sources, run_number)
        if not run.skipped:
            run.draft.publish()
        return run

    def write_data(
        self,
        sources: Mapping[str, DataFrame],
        run_number: int | None = None,
        draft: Draft | None = None,
    ) -> RunResult:
        """Write the new rows and advance the watermarks in a draft, without publishing it."""
        draft = draft or self.store.draft()
        if draft.state.setdefault("merge_key", self.merge_key) != self.merge_key:
            raise ValueError(
                f"{self.store.root} has the merge key {draft.state['merge_key']}"
            )
        date_formats = self.cleaner.rules.date_formats if self.cleaner else ()
        event_times = {
            name: parse_timestamp(SOURCE_DATE_COLUMNS[name], date_formats)
            for name in sources
        }
        increments = find_increments(sources, event_times, draft.state.get("marks", {}))
        run = RunResult(
            draft, increments, run_number or draft.state.get("last_run", 0) + 1
        )
        if run.skipped:
            log.info("no source has new rows")
            return run
        steps = [
            partial(_append_source_history, draft, name, increment)
            for name, increment in run.increments.items()
            if self.keep_sources and increment.rows_new
        ]
        if self.cleaner:
            selection = _select_new(run.increments["employees"])
            steps.append(partial(self._merge_employees, run, selection))
            steps.append(partial(self._report_errors, run, selection))
        run_concurrently(self.store.spark, *steps)
        _advance_state(run)
        return run

    def _merge_employees(self, run: RunResult, selection: Selection) -> None:
        increment = run.increments["employees"]
        if not increment.rows_new:
            return
        cleaner = self.cleaner
        if self.use_cache and cleaner.enricher:
            cleaner = replace(
                cleaner, enricher=replace(cleaner.enricher, cache=run.draft)
            )
        if self.merge_key:
            _merge_by_key(run, cleaner.clean(selection), self.merge_key)
        else:
            _merge_whole_rows(run, cleaner.clean(selection))

    def _report_errors(self, run: RunResult, selection: Selection) -> None:
        errors = self.cleaner.errors(selection)
        run.error_count = ERROR_REPORT.write(run.draft, errors).count()


def _advance_state(run: RunResult) -> None:
    state = run.draft.state
    new_watermarks = {
        name: increment.mark_after for name, increment in run.increments.items()
    }
    state["marks"] = {**state.get("marks", {}), **new_watermarks}
    state["rows_stored"] = state.get("rows_stored", 0) + run.inserted
    state["last_run"] = run.number
    for name, increment in run.increments.items():
        log.info(
            "%s: took %d of %d rows", name, increment.rows_new, increment.rows_read
        )
    log.info(
        "%d inserted, %d updated, %d errors", run.inserted, run.updated, run.error_count
    )


def _select_new(increment: Increment) -> Selection:
    if increment.rows_new == increment.rows_read:
        return Selection.whole(increment.rows, increment.rows_read)
    return Selection.part(increment.rows, increment.is_new, increment.rows_read)


def _append_source_history(draft: Draft, name: str, increment: Increment) -> None:
    new_rows = increment.rows.filter(increment.is_new).distinct()
    _append_missing_rows(draft, f"{name}_history", new_rows, increment.is_new)


def _append_missing_rows(
    draft: Draft, table: str, df: DataFrame, candidate_filter: Column
) -> DataFrame:
    """Append the rows that are not already in the table, and return them.

    Only existing rows after the watermark can equal a new row, so ``candidate_filter`` normally
    prunes the entire history before the anti join.
    """
    if table in draft:
        existing = draft.read(table).filter(candidate_filter)
        aligned = existing.unionByName(df.limit(0), allowMissingColumns=True)
        df = null_safe_anti_join(df, aligned, df.columns)
    return draft.append(table, draft.audited(df))


def _merge_whole_rows(run: RunResult, clean_df: DataFrame) -> None:
    draft = run.draft
    watermark = timestamp_literal(run.increments["employees"].mark_before)
    candidate_filter = is_after_watermark(col("start_date"), watermark)
    existing = (
        draft.read(CLEAN_TABLE).filter(candidate_filter)
        if CLEAN_TABLE in draft
        else None
    )
    appended = _append_missing_rows(draft, CLEAN_TABLE, clean_df, candidate_filter)
    inserted = (
        appended
        if existing is None
        else appended.join(existing, "file_pos", "left_anti")
    )
    run.inserted = inserted.count()


def _merge_by_key(run: RunResult, clean_df: DataFrame, key: str) -> None:
    """Upsert by ``key``, rewriting only the ``start_year`` partitions that gain or lose a row."""
    draft = run.draft
    increment = run.increments["employees"]
    null_key_rows = increment.rows.filter(increment.is_new & isnull(key)).drop(
        "received_at"
    )
    append_new_rows(draft, f"{CLEAN_TABLE}_quarantine", null_key_rows)

    latest = _with_load_metadata(
        latest_per_key(clean_df, key, ["file_pos"]), run.number
    )
    existing = draft.read(CLEAN_TABLE) if CLEAN_TABLE in draft else latest.limit(0)
    existing_keys = existing.select(key, col("first_run").alias("known_since"))
    incoming = materialize(latest.join(existing_keys, key, "left"))
    run.inserted, run.updated = incoming.agg(
        count_if(isnull("known_since")), count("known_since")
    ).first()
    merged = incoming.withColumn("first_run", coalesce("known_since", "first_run"))
    replace_by_key(
        draft, CLEAN_TABLE, draft.audited(merged.drop("known_since")), key, "start_year"
    )


def _with_load_metadata(clean_df: DataFrame, run_number: int) -> DataFrame:
    run_columns = dict.fromkeys(
        ("first_run", "last_run"), lit(run_number).cast("bigint")
    )
    return clean_df.withColumns(
        {**run_columns, "start_year": period_label(to_date("start_date"), "yyyy")}
    )
