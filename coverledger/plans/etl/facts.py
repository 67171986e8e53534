"""Fact tables for analysts, with one row per person, contract or claim.

Each table is partitioned by the year or month of its business date and includes a surrogate key
and audit columns for the batch and load time.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from coverledger.concurrency import bounded_tasks
from coverledger.functions.dates import (
    days_between,
    days_inclusive,
    parse_date,
    period_label,
    timestamp_literal,
)
from coverledger.functions.identifiers import standard_ein, surrogate_key
from coverledger.operators.enrichment import ATTRIBUTES, Enricher
from coverledger.operators.sieve import split_candidate_duplicates
from coverledger.operators.validation import (
    error_count,
    find_failed_checks,
    require_unique_key,
)
from coverledger.plans.domain import (
    CLAIM_VALUE_COLUMNS,
    CLAIM_VERSION_COLUMNS,
    REPORTING_DATE,
    latest_employees,
    parse_plan_dates,
    received_before,
    build_replay_enricher,
    standardize_claims,
    with_inferred_ein,
)
from coverledger.plans.quality.checks import plan_checks
from coverledger.schemas import PLAN_SCHEMA
from coverledger.sources.merging import append_new_rows, replace_by_key
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft, GeneratedColumns, Store
from coverledger.sources.tables import read_table

CLAIM_FACTS = "fact_claims"


def fact_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build ``fact_employees``: each person's latest row, with tenure and company attributes."""
    enricher = enricher or build_replay_enricher(spark, data_dir)
    employees = with_inferred_ein(
        read_table(spark, data_dir, "employees_raw"),
        read_table(spark, data_dir, "company_lookup"),
    ).withColumn("start_date", parse_date("start_date"))
    person_columns = ["person_id", "full_name", "title", "company_ein", "start_date"]
    people = materialize(
        latest_employees(employees.select("file_pos", *person_columns))
    )
    facts = enricher.enrich(people).select(
        surrogate_key("person_id").alias("employee_key"),
        *person_columns,
        days_between("start_date", lit(as_of)).alias("tenure_days"),
        *ATTRIBUTES,
    )
    with Store(spark, output_dir).commit() as txn:
        stored = _overwrite_partitioned_by_start_year(txn, "fact_employees", facts)
        require_unique_key(stored, "person_id")
    return stored


def fact_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build ``fact_plans``: each distinct valid contract, with a standardized EIN and duration.

    Rejected rows are written to ``fact_plans_quarantine`` with their validation errors.
    """
    plans = read_table(spark, data_dir, "plans_raw")
    checks = plan_checks(standard_ein("company_ein").isNotNull())
    facts = (
        parse_plan_dates(plans.filter(error_count(checks) == 0))
        .withColumn("company_ein", standard_ein("company_ein"))
        .groupBy(*PLAN_SCHEMA.names)
        .agg(F.min("received_at").alias("first_received_at"))
        .select(
            surrogate_key(*PLAN_SCHEMA.names).alias("plan_key"),
            *PLAN_SCHEMA.names,
            days_inclusive("start_date", "end_date").alias("plan_days"),
            lit(as_of).between(col("start_date"), col("end_date")).alias("is_active"),
            "first_received_at",
        )
    )
    rejected = find_failed_checks(plans, checks, plans.columns)
    with Store(spark, output_dir).commit() as txn:
        txn.replace("fact_plans_quarantine", txn.audited(rejected))
        return _overwrite_partitioned_by_start_year(txn, "fact_plans", facts)


def fact_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_load_on: date = date(2025, 7, 1),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build ``fact_claims``, each claim's latest version, with an initial and an incremental load.

    Claim age is computed at read time, as it would go stale in partitions that no load rewrites.
    """
    store = Store(spark, output_dir)
    claims = read_table(spark, data_dir, "claims_raw")
    load_claim_facts(store, claims.filter(received_before(first_load_on)))
    load_claim_facts(store, claims)
    claim_age = days_between("service_date", lit(as_of)).alias("claim_age_days")
    facts = store.read(CLAIM_FACTS)
    return facts.select(
        "claim_key", "claim_id", *CLAIM_VALUE_COLUMNS, "received_at", claim_age
    )


def load_claim_facts(store: Store, claims: DataFrame) -> None:
    """Upsert the raw claims received since the last load. This is a no-op if there are none.

    The watermark is inclusive, because more rows can arrive with the same timestamp. Only month
    partitions that gain or lose a claim are rewritten. Rows with a null id are appended to
    ``fact_claims_quarantine``.
    """
    with bounded_tasks(claims):
        _load_claim_facts(store.draft(), claims)


def _load_claim_facts(txn: Draft, claims: DataFrame) -> None:
    if watermark := txn.state.get("claims_received_through"):
        # TIMESTAMP_NTZ filters are not pushed down, so each pass would otherwise scan all history.
        claims = materialize(
            claims.filter(col("received_at") >= timestamp_literal(watermark))
        )
    new_watermark = (
        claims.agg(F.max("received_at").cast("string")).first()[0] or watermark
    )
    has_changes = append_new_rows(
        txn, "fact_claims_quarantine", claims.filter(isnull("claim_id"))
    )

    versioned = claims.dropna(subset="claim_id").withColumn(
        "raw_version", struct(*CLAIM_VERSION_COLUMNS)
    )
    unique_claims, candidate_duplicates = split_candidate_duplicates(
        versioned, ["claim_id"]
    )
    incoming = unique_claims.withColumns(_generated_claim_columns()).unionByName(
        standardize_claims(candidate_duplicates)
    )
    if watermark:
        # Only stored claims received at the watermark can be as recent as an incoming version.
        existing = txn.read(CLAIM_FACTS).filter(
            col("received_at") >= timestamp_literal(watermark)
        )
        # Materialize so Spark knows the size and can broadcast a small result without first
        # shuffling the incoming claims.
        existing = materialize(
            existing.select("claim_id", "raw_version").toDF("rival_id", "rival")
        )
        is_stale = (col("claim_id") == existing.rival_id) & (
            col("raw_version") <= existing.rival
        )
        upserts = incoming.join(existing, is_stale, "left_anti").drop(
            *CLAIM_VERSION_COLUMNS
        )
        incoming = materialize(upserts).withColumns(_generated_claim_columns())
    if CLAIM_FACTS not in txn or not incoming.isEmpty():
        key_columns = {"claim_key": surrogate_key("claim_id")}
        service_month = period_label("service_date", "yyyy-MM")
        facts = txn.audited(
            incoming.withColumns(key_columns).withColumn("service_month", service_month)
        )
        generated = {**key_columns, **_generated_claim_columns()}
        replace_by_key(
            txn, CLAIM_FACTS, facts, "claim_id", "service_month", generated=generated
        )
        has_changes = True
    if has_changes:
        txn.state["claims_received_through"] = new_watermark
        txn.publish()


def _generated_claim_columns() -> GeneratedColumns:
    """Return the columns derived from ``raw_version``, with a parsed date and standardized EIN."""
    raw_columns = {name: col("raw_version")[name] for name in CLAIM_VERSION_COLUMNS}
    return raw_columns | {
        "service_date": parse_date(raw_columns["service_date"]),
        "company_ein": standard_ein(raw_columns["company_ein"]),
    }


def _overwrite_partitioned_by_start_year(
    txn: Draft, table_name: str, facts: DataFrame
) -> DataFrame:
    rows = txn.audited(facts).withColumn(
        "start_year", period_label("start_date", "yyyy")
    )
    return txn.replace(table_name, rows, partition_by="start_year").select(
        *facts.columns
    )
