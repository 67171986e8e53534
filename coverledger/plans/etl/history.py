"""Slowly changing dimension (SCD Type 2) history of employees, with a validity period per version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct

from coverledger.functions.dates import timestamp_literal
from coverledger.operators.ordering import PreviousNonNull, RowOrder
from coverledger.plans.domain import received_before
from coverledger.plans.etl.merges import build_initial_people
from coverledger.sources.merging import append_new_rows, hash_bucket, replace_by_key
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

HISTORY_TABLE = "employee_history"
STATES_TABLE = "employee_states"

_TRACKED_COLUMNS = [
    "full_name",
    "title",
    "email",
    "company_ein",
    "start_date",
    "is_deleted",
]
_NUM_BUCKETS = 16


def employee_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_load_on: date = date(2025, 7, 1),
) -> DataFrame:
    """Build ``employee_history`` with an initial and an incremental load, to audit past rosters.

    A version is valid from ``valid_from`` (inclusive, null if unbounded) to ``valid_to`` (exclusive).
    """
    store = Store(spark, output_dir)
    employees = read_table(spark, data_dir, "employees_raw")
    changes = read_table(spark, data_dir, "employee_changes")
    load_history(store, employees, changes.filter(received_before(first_load_on)))
    load_history(store, employees, changes)
    return store.read(HISTORY_TABLE).drop("bucket")


def load_history(store: Store, employees: DataFrame, changes: DataFrame) -> None:
    """Merge changes into the history in any order. Writes nothing if all are already stored.

    A new store is seeded with each person's latest row in ``employees``. A late-arriving change can
    turn a previous no-op change into a version boundary, so every state is retained in
    ``employee_states`` and the versions of the affected people are rebuilt from it. Changes with a
    null ``person_id`` go to ``employee_history_quarantine``.
    """
    draft = store.draft()
    null_key_changes = changes.filter(isnull("person_id"))
    has_writes = append_new_rows(draft, "employee_history_quarantine", null_key_changes)

    columns = ["person_id", *_TRACKED_COLUMNS, "updated_at", "change_id"]
    incoming = changes.dropna(subset="person_id").fillna({"is_deleted": False})
    incoming = incoming.select(*columns).distinct()
    if STATES_TABLE in draft:
        new_states = materialize(
            incoming.join(draft.read(STATES_TABLE), "change_id", "left_anti")
        )
    else:
        new_states = incoming.unionByName(build_initial_people(employees))
    if STATES_TABLE not in draft or not new_states.isEmpty():
        bucket = hash_bucket("person_id", _NUM_BUCKETS).alias("bucket")
        affected_keys = (
            draft.append(STATES_TABLE, new_states)
            .select("person_id", bucket)
            .distinct()
        )
        versions = build_person_versions(
            draft.read(STATES_TABLE).join(affected_keys, "person_id", "left_semi")
        )
        replace_by_key(
            draft,
            HISTORY_TABLE,
            versions.select("*", bucket),
            "person_id",
            "bucket",
            affected_keys,
        )
        has_writes = True
    if has_writes:
        draft.publish()


def build_person_versions(states: DataFrame) -> DataFrame:
    """Collapse each person's consecutive identical states into versions.

    Ties on ``updated_at`` go to the highest ``change_id``. Changes can be heavily skewed toward one
    person, so adjacent rows are found with a blockwise scan.
    """
    seconds = (col("updated_at") - timestamp_literal(date.min)).cast("decimal(20,6)")
    deduplicated = materialize(
        states.groupBy("person_id", "updated_at")
        .agg(max_by(struct(*_TRACKED_COLUMNS), struct("change_id")).alias("state"))
        .withColumn("moment", coalesce(seconds, lit(-(10**13))))
    )
    order = RowOrder(deduplicated, "moment", "person_id")
    version_starts = materialize(
        order.scan(
            deduplicated, {"before": PreviousNonNull(col("state"))}, per_group=True
        )
        .filter(~col("state").eqNullSafe(col("before")))
        .drop("before")
    )
    valid_to_spec = {"valid_to": PreviousNonNull(col("updated_at"))}
    numbered = order.number(version_starts, "earlier", per_group=True)
    return order.scan(numbered, valid_to_spec, per_group=True, backward=True).select(
        "person_id",
        (col("earlier") + 1).alias("version_no"),
        "state.*",
        col("updated_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
