"""Jobs that upsert change feeds into stored tables by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from coverledger.operators.validation import require_unique_key
from coverledger.operators.versions import upsert
from coverledger.plans.domain import (
    CHANGE_VERSION_COLUMNS,
    latest_employees,
    latest_changes,
    standardize_claims,
)
from coverledger.schemas import CLAIM_SCHEMA
from coverledger.sources.merging import append_new_rows
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

PEOPLE_TABLE = "people"
MERGED_CLAIMS_TABLE = "merged_claims"

_PERSON_COLUMNS = [
    "person_id",
    "full_name",
    "title",
    "email",
    "company_ein",
    "start_date",
]


def employee_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's updates, inserts and soft deletes to the ``people`` table.

    A new store is seeded with each person's latest row in the employee file.
    """
    store = Store(spark, output_dir)
    if PEOPLE_TABLE not in store.snapshot():
        store.replace(
            PEOPLE_TABLE,
            build_initial_people(read_table(spark, data_dir, "employees_raw")),
        )
    return apply_changes(store, read_table(spark, data_dir, "employee_changes")).drop(
        "change_id"
    )


def build_initial_people(employees: DataFrame) -> DataFrame:
    """Return each person's latest row, with null version columns so any change supersedes it."""
    people = latest_employees(employees.select("file_pos", *_PERSON_COLUMNS)).drop(
        "file_pos"
    )
    return people.withColumns(
        {
            "is_deleted": lit(False),
            "updated_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
        }
    )


def apply_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert changes into ``people`` and return it with a ``merge_action``: kept, updated or inserted.

    A change replaces the whole row unless the same or a newer change is already stored, so the
    merge is idempotent and order-independent. Changes with a null ``person_id`` are appended to
    ``people_quarantine``.
    """
    latest = latest_changes(
        changes.select(*_PERSON_COLUMNS, "is_deleted", *CHANGE_VERSION_COLUMNS)
    )
    with store.commit() as draft:
        before = draft.read(PEOPLE_TABLE)
        merged = upsert(before, latest, "person_id", CHANGE_VERSION_COLUMNS)
        append_new_rows(draft, "people_quarantine", changes.filter(isnull("person_id")))
        after = draft.replace(PEOPLE_TABLE, merged.drop("merge_action"))

    previous_versions = before.select("person_id", struct("change_id").alias("was"))
    is_unchanged = col("was.change_id").eqNullSafe(col("change_id"))
    action = (
        when(isnull("was"), "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    return (
        after.join(previous_versions, "person_id", "left")
        .withColumn("merge_action", action)
        .drop("was")
    )


def claims_feed_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the replacement feed, standardize its EINs and upsert it into ``merged_claims``.

    A new store is seeded from the old feed.
    """
    store = Store(spark, output_dir)
    if MERGED_CLAIMS_TABLE not in store.snapshot():
        old_claims = standardize_claims(read_table(spark, data_dir, "claims_raw"))
        store.replace(MERGED_CLAIMS_TABLE, old_claims.select(*CLAIM_SCHEMA.names))
    return merge_claims(store, read_table(spark, data_dir, "claims_new_feed"))


def merge_claims(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert a raw feed into ``merged_claims``, overwriting matches regardless of ``received_at``."""
    incoming = standardize_claims(feed).select(*CLAIM_SCHEMA.names)
    with store.commit() as draft:
        merged = materialize(
            upsert(draft.read(MERGED_CLAIMS_TABLE), incoming, "claim_id")
        )
        require_unique_key(
            draft.replace(MERGED_CLAIMS_TABLE, merged.drop("merge_action")), "claim_id"
        )
    return merged
