"""Ingestion of all three sources' uploaded files into the raw tables that downstream jobs read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverledger.concurrency import run_concurrently
from coverledger.operators.csv_records import LINE_KEY
from coverledger.plans.ingest.uploads import EXPECTED_SCHEMAS, is_from_source
from coverledger.sources.deliveries import Delivery
from coverledger.sources.literal import create_literal_df
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table, union_tables

_OUTCOMES = ("loaded", "blank", "rejected", "in_refused_file")


def csv_sources_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded claims, plans and employees by column name, and count every line by outcome.

    Valid rows overwrite ``claims_raw``, ``plans_raw`` and ``employees_raw``, so ``output_dir`` can
    be any job's ``data_dir``. If all of a source's files are rejected, its table is left unchanged.
    Rejected lines are appended to ``source_quarantine``, and per-source counts to ``source_loads``.

    Returns each data line with its values or its ``reject_reason``. For a rejected file, only the
    header line is returned.
    """
    lines = read_table(spark, data_dir, "csv_lines")
    with Store(spark, output_dir).commit() as draft:

        def load_source(source: str) -> Delivery:
            delivery = Delivery(f"{source}_raw", lines.filter(is_from_source(source)))
            if not delivery.is_refused:
                draft.replace(delivery.name, draft.audited(delivery.rows()))
            return delivery

        deliveries = run_concurrently(
            spark, *[partial(load_source, source) for source in EXPECTED_SCHEMAS]
        )
        for delivery in deliveries:
            delivery.quarantine(draft)
        counts = [
            (d.name, *[d.counts[outcome] for outcome in _OUTCOMES]) for d in deliveries
        ]
        counts_schema = ", ".join(
            ["table_name string", *[f"{name} bigint" for name in _OUTCOMES]]
        )
        draft.append(
            "source_loads",
            draft.audited(create_literal_df(spark, counts, counts_schema)),
        )

    validated = union_tables(
        {delivery.name: delivery.checked for delivery in deliveries}, "table_name"
    )
    value_columns = [
        name for schema in EXPECTED_SCHEMAS.values() for name in schema.names
    ]
    return validated.filter(validated["outcome"].isin("loaded", "rejected")).select(
        *LINE_KEY, "reject_reason", *dict.fromkeys(["company_ein", *value_columns])
    )
