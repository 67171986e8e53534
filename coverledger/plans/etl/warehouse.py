"""Layered warehouse: staging, facts and a company summary, validated and published atomically."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from coverledger.concurrency import bounded_tasks, run_concurrently
from coverledger.functions.dates import parse_date, period_label, timestamp_literal
from coverledger.functions.identifiers import standard_ein, surrogate_key
from coverledger.functions.numbers import zero_if_null, total_cost
from coverledger.operators.enrichment import Enricher
from coverledger.operators.sieve import split_candidate_duplicates
from coverledger.operators.validation import require_unique_key
from coverledger.plans.domain import (
    SOURCE_DATE_COLUMNS,
    build_replay_enricher,
    with_inferred_ein,
)
from coverledger.schemas import PLAN_SCHEMA
from coverledger.sources.literal import create_literal_df
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft, Store
from coverledger.sources.tables import read_table, union_tables

COMPANY_SUMMARY = "company_summary"

_ACCOUNTS = (
    "source_name string, rows_in bigint, copies bigint, rejected bigint, superseded bigint,"
    " rows_out bigint"
)


class RowReconciliationError(ValueError):
    """Raised when a model's input row count does not equal its output plus excluded row counts."""


@dataclass(frozen=True)
class FactSpec:
    """Defines a fact table: the ``usable`` staged row with the highest ``version`` per ``grain``."""

    key: str
    grain: list[str]
    version: list[str]
    usable: Callable[[], Column]
    period: str


def _is_usable_plan() -> Column:
    is_valid_range = col("start_date") <= col("end_date")
    return (
        isnotnull("company_ein")
        & isnotnull("plan_type")
        & is_valid_range.eqNullSafe(True)
    )


FACTS = {
    "employees": FactSpec(
        key="employee_key",
        grain=["person_id"],
        version=["file_pos"],
        usable=partial(isnotnull, "person_id"),
        period="yyyy",
    ),
    "plans": FactSpec(
        key="plan_key",
        grain=PLAN_SCHEMA.names,
        version=["received_at"],
        usable=_is_usable_plan,
        period="yyyy",
    ),
    "claims": FactSpec(
        key="claim_key",
        grain=["claim_id"],
        version=[
            "received_at",
            "amount",
            "raw_service_date",
            "raw_company_ein",
            "claim_type",
        ],
        usable=partial(isnotnull, "claim_id"),
        period="yyyy-MM",
    ),
}


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Stage all three sources, build their fact tables and the company summary, and validate them.

    Atomically publishes ``stg_<source>``, ``fct_<source>``, ``company_summary`` and ``row_accounts``,
    or nothing if a check fails. Returns the control totals of each published model.
    """
    store = Store(spark, output_dir)
    sources = {
        name: read_table(
            spark, data_dir, f"{name}_raw", with_source=True, quarantine_in=store
        )
        for name in FACTS
    }
    lookup = read_table(spark, data_dir, "company_lookup")
    with bounded_tasks(*sources.values()), store.commit() as draft:
        source_counts = run_concurrently(
            spark,
            *[
                partial(_build_source_models, draft, name, raw, lookup)
                for name, raw in sources.items()
            ],
        )
        by_company = _summarize_by_company(draft)
        reconciliation = _reconcile_row_counts(source_counts, by_company)
        summary = by_company.dropna(subset="company_ein").drop(
            *map(_superseded_column_name, FACTS)
        )
        enriched = (enricher or build_replay_enricher(spark, data_dir)).enrich(summary)
        draft.replace(COMPANY_SUMMARY, draft.audited(enriched))
        draft.replace(
            "row_accounts",
            draft.audited(create_literal_df(spark, reconciliation, _ACCOUNTS)),
        )

    published = store.snapshot(draft.version)
    totals = {}
    source_models = [f"{layer}_{name}" for layer in ("stg", "fct") for name in FACTS]
    for model in [*source_models, COMPANY_SUMMARY]:
        df = published.read(model)
        cost_column = next(
            (name for name in ("amount", "total_cost") if name in df.columns), lit(0)
        )
        totals[model] = df.agg(
            F.count("*").alias("row_count"),
            count_distinct("company_ein").alias("company_count"),
            total_cost(cost_column).alias("total_cost"),
        )
    return union_tables(totals, "model_name")


def stage(raw: DataFrame, fact: FactSpec) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw records, keeping a ``copies`` count and the last copy's ingestion metadata.

    Dates are parsed and EINs standardized. The original values are kept in the ``raw_`` columns.

    Returns the records guaranteed unique at the fact's grain, and the candidate duplicates. Exact
    duplicates also share a grain, so only the candidates need grouping, here and in :func:`derive`.
    """
    metadata_columns = [
        name
        for name in ("file_pos", "received_at", "source_file")
        if name in raw.columns
    ]
    data_columns = raw.drop(*metadata_columns).columns
    parsed_dates = {
        name: parse_date(name) for name in data_columns if name.endswith("_date")
    }
    standardized = {"company_ein": standard_ein("company_ein"), **parsed_dates}
    raw_columns = {f"raw_{name}": col(name) for name in standardized}
    grain_columns = {
        f"_{name}": standardized.get(name, col(name)) for name in fact.grain
    }

    unique_df, candidates_df = split_candidate_duplicates(
        raw.withColumns(grain_columns), list(grain_columns)
    )
    unique_df, candidates_df = _deduplicate_by_key(
        unique_df, candidates_df, data_columns, metadata_columns, "copies"
    )
    return (
        unique_df.withColumns(raw_columns).withColumns(standardized),
        candidates_df.withColumns(raw_columns).withColumns(standardized),
    )


def derive(sole: DataFrame, contested: DataFrame, fact: FactSpec) -> DataFrame:
    """Build the fact rows, each with a surrogate key and its count of staged ``versions``.

    ``sole`` and ``contested`` are the unique rows and candidate duplicates from :func:`stage`.
    """
    order = [*fact.version, *sole.drop(*fact.grain, *fact.version, "copies").columns]
    value_columns = [name for name in order if not name.startswith("raw_")]
    usable_dfs = sole.filter(fact.usable()), contested.filter(fact.usable())
    sole, deduplicated = _deduplicate_by_key(*usable_dfs, fact.grain, order, "versions")
    latest = deduplicated.unionByName(sole)
    return latest.select(
        surrogate_key(*fact.grain).alias(fact.key),
        *fact.grain,
        *value_columns,
        "versions",
    )


def _deduplicate_by_key(
    sole: DataFrame, contested: DataFrame, keys: list[str], order: list[str], count: str
) -> tuple[DataFrame, DataFrame]:
    """Keep the highest row by ``order`` per ``keys``, with the group size in the ``count`` column.

    The ``sole`` rows already have unique keys, so they are returned separately without a shuffle.
    """
    latest = (
        contested.groupBy(*keys)
        .agg(F.max(struct(*order)).alias("last"), F.count("*").alias(count))
        .select(*keys, "last.*", count)
    )
    return sole.select(*keys, *order, lit(1).cast("bigint").alias(count)), latest


def _build_source_models(
    draft: Draft, name: str, raw: DataFrame, lookup: DataFrame
) -> tuple:
    """Write a source's staging and fact tables, and check that the fact key is unique.

    Returns the source name and its input, duplicate and rejected row counts.
    """
    fact = FACTS[name]
    unique_df, candidates_df = _write_staged(draft, f"stg_{name}", *stage(raw, fact))
    staged = unique_df, candidates_df
    if name == "employees":
        staged = [_with_inferred_ein(df, lookup) for df in staged]
    derived = derive(*staged, fact)
    with_period = derived.withColumn(
        "period", period_label(SOURCE_DATE_COLUMNS[name], fact.period)
    )
    generated_columns = {fact.key: surrogate_key(*fact.grain)}
    facts = draft.replace(
        f"fct_{name}", with_period, partition_by="period", generated=generated_columns
    )

    require_unique_key(facts, fact.key)
    rows_to_check = candidates_df.unionByName(unique_df.filter(~fact.usable()))
    excluded_counts = rows_to_check.agg(
        zero_if_null(F.sum(col("copies") - 1)), count_if(~fact.usable())
    )
    return name, raw.count(), *excluded_counts.first()


def _write_staged(
    draft: Draft, model: str, sole: DataFrame, contested: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write both DataFrames to one table with the same ``loaded_at``, and return each as stored."""
    loaded_at = timestamp_literal(
        sole.sparkSession.sql("VALUES (string(localtimestamp()))").first()[0]
    )
    return (
        draft.replace(model, draft.audited(sole).withColumn("loaded_at", loaded_at)),
        draft.append(
            model, draft.audited(contested).withColumn("loaded_at", loaded_at)
        ),
    )


def _with_inferred_ein(employees: DataFrame, lookup: DataFrame) -> DataFrame:
    """Infer the EIN only where the raw value is missing, not where it is malformed."""
    with_raw_ein = employees.withColumn("company_ein", col("raw_company_ein"))
    return with_inferred_ein(with_raw_ein, lookup).withColumn(
        "company_ein", standard_ein("company_ein")
    )


def _summarize_by_company(draft: Draft) -> DataFrame:
    """Aggregate each fact's row and superseded counts, and the total cost, per EIN (including null).

    The facts are unioned and aggregated once to avoid the fan-out that joining them would cause.
    """
    facts = union_tables(
        {name: draft.read(f"fct_{name}") for name in FACTS}, "source_name"
    )
    counts = []
    for name in FACTS:
        matches_source = col("source_name") == name
        counts.append(count_if(matches_source).alias(_count(name)))
        counts.append(
            F.sum(when(matches_source, col("versions") - 1)).alias(
                _superseded_column_name(name)
            )
        )
    by_company = facts.groupBy("company_ein")
    return materialize(
        by_company.agg(*counts, total_cost("amount").alias("total_cost"))
    )


def _reconcile_row_counts(
    source_counts: list[tuple], by_company: DataFrame
) -> list[tuple]:
    """Return each source's row counts by outcome. Raises :class:`RowReconciliationError` on mismatch."""
    columns = [*map(_superseded_column_name, FACTS), *map(_count, FACTS)]
    totals = by_company.agg(
        *[zero_if_null(F.sum(column)).alias(column) for column in columns]
    ).first()
    reconciliation = []
    for name, rows_in, *excluded_counts in source_counts:
        outcome_counts = [
            *excluded_counts,
            totals[_superseded_column_name(name)],
            totals[_count(name)],
        ]
        if rows_in != sum(outcome_counts):
            raise RowReconciliationError(
                f"{name}: {rows_in} rows went in, and {sum(outcome_counts)} are accounted for"
            )
        reconciliation.append((name, rows_in, *outcome_counts))
    return reconciliation


def _count(name: str) -> str:
    return f"{name.removesuffix('s')}_count"


def _superseded_column_name(name: str) -> str:
    return f"superseded_{name}"
