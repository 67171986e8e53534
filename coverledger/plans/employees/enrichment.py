"""Enrichment of the companies on the roster with industry, revenue and headcount."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverledger.functions.numbers import zero_if_null
from coverledger.operators.enrichment import ATTRIBUTES, Enricher, RecordedReplies
from coverledger.plans.domain import received_before, build_replay_enricher
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table


def enrich_with_retry(
    spark: SparkSession, data_dir: str, *, enricher: Enricher | None = None
) -> DataFrame:
    """Look up each distinct company with retries, reporting its attempts and backoff time."""
    enricher = enricher or build_replay_enricher(spark, data_dir)
    return enricher.resolve(
        enricher.distinct_keys(read_table(spark, data_dir, "employees_raw"))
    )


def enrich_cached(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    first_run_on: date = date(2024, 1, 1),
) -> DataFrame:
    """Enrich an earlier roster, then the current one, requesting only new or failed companies.

    Returns each company's second-run outcome and its total ``calls`` across both runs. Successful
    lookups are cached between runs in ``enrichment_cache``.
    """
    store = Store(spark, output_dir)
    employees = read_table(spark, data_dir, "employees_raw")
    enricher = enricher or build_replay_enricher(spark, data_dir)
    with store.commit() as txn:
        first_run = enricher.resolve_cached(
            txn, employees.filter(received_before(first_run_on))
        )
    if isinstance(enricher.provider, RecordedReplies):
        # Unlike a live service, a replay provider must be advanced past the consumed responses.
        enricher = replace(
            enricher, provider=enricher.provider.after(first_run, "company_ein")
        )
    with store.commit() as txn:
        second_run = enricher.resolve_cached(txn, employees)

    prior_attempts = first_run.select(
        "company_ein", col("attempts").alias("earlier_attempts")
    )
    total_calls = col("attempts") + zero_if_null("earlier_attempts")
    return second_run.join(prior_attempts, "company_ein", "left").select(
        "company_ein", "outcome", total_calls.alias("calls"), *ATTRIBUTES
    )
