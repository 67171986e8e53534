"""Streaming jobs for employee records and employee change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from coverledger.concurrency import run_concurrently
from coverledger.operators.enrichment import Enricher
from coverledger.operators.reconcile import with_severity, reconcile_counts
from coverledger.operators.validation import error_count, find_failed_checks
from coverledger.operators.versions import latest_per_key
from coverledger.plans.domain import (
    CHANGE_VERSION_COLUMNS,
    latest_changes,
    build_replay_enricher,
)
from coverledger.plans.employees.cleaner import (
    CLEAN_TABLE,
    ERROR_REPORT,
    EmployeeCleaner,
    file_order,
)
from coverledger.plans.etl.merges import build_initial_people
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft, Store
from coverledger.sources.tables import read_table
from coverledger.streaming.keyed_table import KeyedTable, AppendOnlyLog, AffectedKeys
from coverledger.streaming.runner import NUM_DELIVERIES, StreamJob

CHANGE_LOG = AppendOnlyLog("change_log", by="change_id")
PEOPLE = KeyedTable("people", ["person_id"])
EMPLOYERS = KeyedTable("employers", ["person_id"])
ROSTER = KeyedTable("roster_mismatch", ["company_ein"])


class CleanEmployees(StreamJob):
    """Cleans each batch and appends the results to ``clean_data`` and ``validation_errors``.

    Missing titles are filled from the same batch only. Company lookups are cached in the store to
    avoid repeating enrichment requests across batches.
    """

    source = "employees_raw"

    def __init__(self, store: Store, lookup_df: DataFrame, enricher: Enricher):
        super().__init__(store)
        self.cleaner = EmployeeCleaner(lookup_df)
        self.enricher = enricher

    @classmethod
    def prepare(
        cls, store: Store, data_dir: str, enricher: Enricher | None = None
    ) -> StreamJob:
        lookup_df = read_table(store.spark, data_dir, "company_lookup")
        return cls(
            store, lookup_df, enricher or build_replay_enricher(store.spark, data_dir)
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        checks = self.cleaner.rules.checks()
        repaired_df = self.cleaner.repaired(batch_df).withColumn(
            "error_count", error_count(checks)
        )
        errors_df = draft.audited(find_failed_checks(batch_df, checks, ["file_pos"]))
        filled_df, companies, _ = run_concurrently(
            self.store.spark,
            lambda: self.cleaner.completed(repaired_df, file_order(batch_df)),
            lambda: self.enricher.update_cache(draft, repaired_df),
            lambda: draft.append(ERROR_REPORT.name, errors_df),
        )
        draft.append(
            CLEAN_TABLE, draft.audited(self.enricher.attach(filled_df, companies))
        )

    def result(self) -> DataFrame:
        clean_df = self.store.read(CLEAN_TABLE)
        value_cols = clean_df.drop(
            "notes", "error_count", "batch_id", "loaded_at"
        ).columns
        return clean_df.select(*value_cols, "error_count")


class LatestPeople(StreamJob):
    """Maintains ``people`` with each person's latest change and total change count."""

    source = "employee_changes"

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        changes = (
            batch_df.dropna(subset="person_id")
            .drop("received_at")
            .dropDuplicates(["change_id"])
        )
        if CHANGE_LOG.name in draft:
            seen_changes = CHANGE_LOG.read(draft, AffectedKeys(batch_df, "change_id"))
            changes = changes.join(seen_changes, "change_id", "left_anti")
        new_changes = CHANGE_LOG.append(draft, changes).withColumn(
            "change_count", lit(1)
        )

        value_cols = [
            name
            for name in changes.columns
            if name not in ("person_id", *CHANGE_VERSION_COLUMNS)
        ]
        people = (
            PEOPLE.with_stored(draft, new_changes.fillna({"is_deleted": False}))
            .groupBy("person_id")
            .agg(
                F.max(struct(*CHANGE_VERSION_COLUMNS, *value_cols)).alias("latest"),
                F.sum("change_count").alias("change_count"),
            )
            .select("person_id", "latest.*", "change_count")
            .select("person_id", "change_id", *value_cols, "updated_at", "change_count")
        )
        PEOPLE.write(draft, people)

    def result(self) -> DataFrame:
        return PEOPLE.read(self.store.snapshot())


class RosterMismatch(StreamJob):
    """Maintains ``roster_mismatch`` by applying headcount deltas instead of recounting."""

    source = "employee_changes"

    @classmethod
    def prepare(
        cls, store: Store, data_dir: str, enricher: Enricher | None = None
    ) -> StreamJob:
        """Create the job, seeding a new store from the employee file and expected headcounts."""
        if ROSTER.name not in store.snapshot():
            employees = read_table(store.spark, data_dir, "employees_raw")
            expected_counts = read_table(store.spark, data_dir, "expected_counts")
            with store.commit() as draft:
                people = EMPLOYERS.write(
                    draft, _current_employers(build_initial_people(employees))
                )
                ROSTER.write(
                    draft, reconcile_counts(people, expected_counts, ["company_ein"])
                )
        return cls(store)

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        updates_df = _current_employers(latest_changes(batch_df))
        before_df = EMPLOYERS.read(draft, AffectedKeys(batch_df, "person_id"))
        after_df = EMPLOYERS.write(
            draft,
            latest_per_key(
                before_df.unionByName(updates_df), "person_id", CHANGE_VERSION_COLUMNS
            ),
        )
        headcount_deltas = materialize(
            after_df.withColumn("move", lit(1))
            .unionByName(before_df.withColumn("move", lit(-1)))
            .groupBy("company_ein")
            .agg(F.sum("move").alias("net_moves"))
            .filter(col("net_moves") != 0)
        )
        updated_counts = (
            ROSTER.read(draft, AffectedKeys(headcount_deltas, "company_ein"))
            .join(headcount_deltas, "company_ein")
            .withColumn("observed", col("observed") + col("net_moves"))
        )
        ROSTER.write(draft, with_severity(updated_counts.drop("net_moves")))

    def result(self) -> DataFrame:
        return ROSTER.read(self.store.snapshot()).drop("pct_diff")


def stream_clean_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Clean employee rows as files arrive, keeping late rows that a date watermark would drop."""
    job = CleanEmployees.prepare(Store(spark, output_dir), data_dir, enricher)
    return job.replay(data_dir, deliveries)


def stream_employee_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Upsert each person's latest state, handling out-of-order and duplicate change events."""
    return LatestPeople(Store(spark, output_dir)).replay(data_dir, deliveries)


def stream_roster_mismatch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Update headcount mismatches as hires, transfers and deletions arrive."""
    return RosterMismatch.prepare(Store(spark, output_dir), data_dir).replay(
        data_dir, deliveries
    )


def _current_employers(people: DataFrame) -> DataFrame:
    """Return each person's change version and employer EIN, which is null for deleted people."""
    company_ein = when(~col("is_deleted"), col("company_ein")).alias("company_ein")
    return people.select("person_id", *CHANGE_VERSION_COLUMNS, company_ein)
