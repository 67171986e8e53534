"""Business rules for the raw tables, shared across jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coverledger.functions.dates import parse_date, timestamp_literal
from coverledger.functions.identifiers import email_domain, standard_ein
from coverledger.operators.enrichment import Enricher, RecordedReplies
from coverledger.operators.intervals import Intervals
from coverledger.operators.joins import fill_from_lookup
from coverledger.operators.versions import latest_per_key
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

# Default as-of date for age, tenure and freshness calculations.
REPORTING_DATE = date(2026, 1, 1)

# Date on which the replacement claim feed started running in parallel with the legacy feed.
NEW_FEED_START = date(2025, 9, 1)

# Coverage is tracked per company and plan type. Gaps of up to a week are tolerated.
COVERAGE_KEYS = ("company_ein", "plan_type")
TOLERATED_GAP_DAYS = 7

# Business date column used to load each source incrementally.
SOURCE_DATE_COLUMNS = {
    "employees": "start_date",
    "plans": "start_date",
    "claims": "service_date",
}

# Claim value columns, and the ordering columns that pick the latest version of a claim or person.
CLAIM_VALUE_COLUMNS = ("company_ein", "service_date", "amount", "claim_type")
CLAIM_VERSION_COLUMNS = (
    "received_at",
    "amount",
    "service_date",
    "company_ein",
    "claim_type",
)
CHANGE_VERSION_COLUMNS = ("updated_at", "change_id")


def read_sources(
    spark: SparkSession, data_dir: str, quarantine_store: Store | None = None
) -> dict[str, DataFrame]:
    """Read the raw employees, plans and claims tables, keyed by source name."""
    return {
        name: read_table(spark, data_dir, f"{name}_raw", quarantine_in=quarantine_store)
        for name in SOURCE_DATE_COLUMNS
    }


def build_replay_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    """Build an enricher that replays the responses recorded in ``enrichment_replies``."""
    return Enricher(RecordedReplies(read_table(spark, data_dir, "enrichment_replies")))


def received_before(cutoff_date: date) -> Column:
    """Return a predicate for rows received before the start of ``cutoff_date``."""
    return col("received_at") < timestamp_literal(cutoff_date)


def parse_plan_dates(plans: DataFrame) -> DataFrame:
    """Parse the ``start_date`` and ``end_date`` columns of raw plans."""
    return plans.withColumns(
        {name: parse_date(name) for name in ("start_date", "end_date")}
    )


def plan_coverage_intervals(plans: DataFrame) -> Intervals:
    """Convert raw plans to coverage intervals labelled by carrier."""
    return Intervals(parse_plan_dates(plans), COVERAGE_KEYS, label="carrier_name")


def parse_claim_dates(claims: DataFrame) -> DataFrame:
    """Parse the ``service_date`` column of raw claims."""
    return claims.withColumn("service_date", parse_date("service_date"))


def latest_claims(claims: DataFrame) -> DataFrame:
    """Return the latest version of each raw claim with a non-null id."""
    return latest_per_key(claims, "claim_id", CLAIM_VERSION_COLUMNS)


def standardize_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate claims by id, parse the service date and standardize the EIN."""
    latest = parse_claim_dates(latest_claims(claims))
    return latest.withColumn("company_ein", standard_ein("company_ein"))


def latest_employees(employees: DataFrame) -> DataFrame:
    """Return the last row for each person in the cumulative employee file."""
    return latest_per_key(employees, "person_id", ["file_pos"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each person's latest change, ignoring arrival order. ``is_deleted`` is never null."""
    latest = latest_per_key(changes, "person_id", CHANGE_VERSION_COLUMNS)
    return latest.fillna({"is_deleted": False})


def count_daily_new_hires(employees: DataFrame) -> DataFrame:
    """Count new hires (``joiners``) by company and each person's first ``start_date`` there."""
    return (
        employees.groupBy("company_ein", "person_id")
        .agg(F.min(parse_date("start_date")).alias("start_date"))
        .dropna()
        .groupBy("company_ein", "start_date")
        .agg(count("*").alias("joiners"))
    )


def with_inferred_ein(employees: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill missing EINs by exact match on the email domain, even if the address is invalid."""
    return fill_from_lookup(
        employees, "company_ein", email_domain("email"), lookup, "domain"
    )
