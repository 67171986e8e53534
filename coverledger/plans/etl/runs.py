"""Incremental ETL jobs: single runs, catch-up loads, run logging, recovery and backfills."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from coverledger.functions.dates import format_timestamp, parse_timestamp
from coverledger.functions.text import EXPORTED_NULL_VALUES
from coverledger.operators.enrichment import ATTRIBUTES, Enricher
from coverledger.operators.marks import Watermarks
from coverledger.plans.domain import SOURCE_DATE_COLUMNS, read_sources, received_before
from coverledger.plans.employees.cleaner import (
    STRICT_RULES,
    CleaningRules,
    EmployeeCleaner,
    standard_cleaner,
)
from coverledger.plans.etl.incremental import IncrementalEtl
from coverledger.schemas import EMPLOYEE_SCHEMA
from coverledger.sources.literal import create_literal_df
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

FIRST_RUN_DAY = date(2025, 1, 1)

_MERGE_COUNTS_SCHEMA = (
    "run_no bigint, inserted bigint, updated bigint, error_count bigint"
)
_RESTART_COUNTS_SCHEMA = (
    "source_name string, mark_before timestamp_ntz, rows_new bigint, rows_old bigint,"
    " rows_undated bigint, rows_stored bigint, mark_after timestamp_ntz"
)


def employee_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    strict: bool = False,
    by_person: bool = False,
    null_words: bool = False,
    use_cache: bool = False,
) -> DataFrame:
    """Run the employee ETL once from the saved watermarks and return its counts.

    This is the job to schedule. Publishes ``clean_data``, ``validation_errors`` and the watermarks.
    ``strict`` drops duplicate and invalid rows, and never imputes a title from another name.
    ``by_person`` keeps only each person's latest row. ``null_words`` treats NA, NULL and similar as
    null. ``use_cache`` looks up only the companies that no earlier run has resolved.
    """
    store = Store(spark, output_dir)
    rules = STRICT_RULES if strict else CleaningRules()
    rules = replace(rules, null_words=EXPORTED_NULL_VALUES if null_words else ())
    cleaner = replace(standard_cleaner(spark, data_dir, enricher), rules=rules)
    merge_key = "person_id" if by_person else None
    etl = IncrementalEtl(store, cleaner, merge_key=merge_key, use_cache=use_cache)
    return etl.run(read_sources(spark, data_dir, store)).counts()


def incremental_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    first_run_on: date = FIRST_RUN_DAY,
) -> DataFrame:
    """Build the clean employee table with an initial load, a catch-up load and a no-op rerun.

    Each run cleans only the employees whose start date is after the previous run's watermark.
    """
    etl = IncrementalEtl(
        Store(spark, output_dir), standard_cleaner(spark, data_dir, enricher)
    )
    for sources in _inputs_by_run(spark, data_dir, first_run_on):
        etl.run(sources)
    return etl.clean_data().select(
        "file_pos", "row_id", *EMPLOYEE_SCHEMA.names, *ATTRIBUTES
    )


def incremental_etl_by_person(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    first_run_on: date = date(2024, 1, 1),
    backfill_on: date = FIRST_RUN_DAY,
) -> DataFrame:
    """Build one clean row per person with an initial load, a backfill and a catch-up load.

    The backfill resets the watermarks. Reprocessed and newer rows are upserted, so they create no
    duplicates. Each run's counts are appended to the ``runs`` table in the ``log`` store.
    """
    store = Store(spark, output_dir)
    etl = IncrementalEtl(
        store, standard_cleaner(spark, data_dir, enricher), merge_key="person_id"
    )
    sources = read_sources(spark, data_dir, store)
    last_run = store.snapshot().state.get("last_run", 0)
    runs = [etl.run(_filter_received_before(sources, first_run_on), last_run + 1)]
    etl.set_marks({})
    runs += [
        etl.run(_filter_received_before(sources, backfill_on), last_run + 2),
        etl.run(sources, last_run + 3),
    ]

    counts = [(run.number, run.inserted, run.updated, run.error_count) for run in runs]
    with Store(spark, f"{store.root}/log").commit() as draft:
        draft.append("runs", create_literal_df(spark, counts, _MERGE_COUNTS_SCHEMA))
    value_columns = [name for name in EMPLOYEE_SCHEMA.names if name != "person_id"]
    people = etl.clean_data()
    return people.select(
        "person_id", "first_run", "last_run", "file_pos", *value_columns, *ATTRIBUTES
    )


def incremental_etl_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_run_on: date = FIRST_RUN_DAY,
) -> DataFrame:
    """Log each incremental run's read, new, error and stored counts, and its final watermarks.

    The runs are the same as in :func:`incremental_etl`. The log is a separate store, in ``log``, so
    that logging a skipped run does not modify the data store.
    """
    etl = IncrementalEtl(Store(spark, output_dir), EmployeeCleaner())
    log_store = Store(spark, f"{etl.store.root}/log")
    for sources in _inputs_by_run(spark, data_dir, first_run_on):
        counts = etl.run(sources).counts()
        with log_store.commit() as draft:
            run_no = lit(draft.version).cast("bigint").alias("run_no")
            draft.append("runs", counts.select(run_no, "*"))
    return log_store.read("runs")


def incremental_etl_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: load from saved watermarks, abort before publishing, and rerun.

    Returns each source's counts and watermarks, with the stored state read back from the store. The
    result matches an uninterrupted run, because the aborted run's rows are never published.
    """
    sources = read_sources(spark, data_dir)
    etl = IncrementalEtl(Store(spark, output_dir), keep_sources=True)
    etl.set_marks(_read_watermarks(spark, data_dir))
    etl.write_data(sources)
    run = etl.run(sources)

    snapshot = etl.store.snapshot()
    watermarks = etl.marks()
    rows = []
    for name, increment in run.increments.items():
        table = f"{name}_history"
        rows_stored = snapshot.read(table).count() if table in snapshot else 0
        counts = (
            increment.rows_new,
            increment.rows_old,
            increment.rows_undated,
            rows_stored,
        )
        rows.append((name, increment.mark_before, *counts, watermarks.get(name)))
    return create_literal_df(spark, rows, _RESTART_COUNTS_SCHEMA)


def reprocess_merge_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Backfill after enrichment failures: reset the watermarks and merge a second pass into history.

    The first pass makes one call per company and the second retries. The merge compares all columns,
    so an employee appears twice exactly when the retry changed the company's attributes.
    """
    store = Store(spark, output_dir)
    sources = {"employees": read_table(spark, data_dir, "employees_raw")}
    cleaner = standard_cleaner(spark, data_dir, enricher)
    no_retry_cleaner = replace(cleaner, enricher=replace(cleaner.enricher, attempts=1))

    IncrementalEtl(store, no_retry_cleaner).run(sources)
    etl = IncrementalEtl(store, cleaner)
    etl.set_marks({})
    backfill = etl.run(sources)

    first_run = (
        when(col("batch_id") == backfill.draft.version, 2).otherwise(1).cast("bigint")
    )
    return etl.clean_data().select(
        "file_pos",
        first_run.alias("first_run"),
        "person_id",
        "company_ein",
        *ATTRIBUTES,
    )


def _inputs_by_run(
    spark: SparkSession, data_dir: str, first_run_on: date
) -> list[dict[str, DataFrame]]:
    sources = read_sources(spark, data_dir)
    return [_filter_received_before(sources, first_run_on), sources, sources]


def _filter_received_before(
    sources: dict[str, DataFrame], cutoff_date: date
) -> dict[str, DataFrame]:
    return {
        name: df.filter(received_before(cutoff_date)) for name, df in sources.items()
    }


def _read_watermarks(spark: SparkSession, data_dir: str) -> Watermarks:
    """Read the watermarks from ``load_marks``, which has at most one row per source."""
    is_known_source = col("source_name").isin(*SOURCE_DATE_COLUMNS)
    watermarks = read_table(spark, data_dir, "load_marks").filter(is_known_source)
    return dict(
        watermarks.select(
            "source_name", format_timestamp(parse_timestamp("mark"))
        ).collect()
    )
