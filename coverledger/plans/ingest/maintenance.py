"""Maintenance jobs that rewrite and export the stored input tables."""

from pyspark.sql import DataFrame, SparkSession

from coverledger.functions.json_text import is_string_map
from coverledger.functions.text import all_blank
from coverledger.operators.versions import latest_per_key
from coverledger.plans.domain import parse_plan_dates
from coverledger.schemas import PLAN_SCHEMA
from coverledger.sources.csv_files import read_csv, write_csv
from coverledger.sources.json_files import latest_members
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table


def normalize_plans(plans: DataFrame) -> DataFrame:
    """Drop blank rows from the raw plans and parse their dates. Invalid dates become null."""
    return parse_plan_dates(plans.filter(~all_blank(*PLAN_SCHEMA.names))).select(
        *PLAN_SCHEMA.names
    )


def normalize_plan_dates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the plans with their date strings parsed as dates. Publishes ``plans``."""
    store = Store(spark, output_dir)
    plans = read_table(spark, data_dir, "plans_raw", quarantine_in=store)
    return store.replace("plans", normalize_plans(plans))


def lookup_json_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert JSON files into the lookup from email domain to EIN. The latest file takes precedence.

    A file is rejected entirely unless it is a single object with string or null values. Publishes
    ``company_lookup``, with each entry's source ``file_id``, and ``lookup_files_quarantine``.
    """
    files = read_table(spark, data_dir, "lookup_files")
    is_valid = is_string_map("body")
    updates = latest_members(files.filter(is_valid), "file_id", "domain", "company_ein")
    lookup = read_table(spark, data_dir, "company_lookup")
    entries = lookup.unionByName(updates, allowMissingColumns=True)
    with Store(spark, output_dir).commit() as draft:
        draft.replace_all(
            company_lookup=latest_per_key(entries, "domain", ["file_id"]),
            lookup_files_quarantine=draft.audited(files.filter(~is_valid)),
        )
    return draft.read("company_lookup")


def csv_folder_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the roster to a directory of CSV files and read it back.

    Lossless except that empty strings become null. Writes ``roster.csv`` and publishes
    ``imported_roster``.
    """
    store = Store(spark, output_dir)
    roster = read_table(spark, data_dir, "employees_raw").drop("received_at")
    export_dir = f"{store.root}/roster.csv"
    write_csv(roster, export_dir)
    return store.replace(
        "imported_roster", read_csv(spark, export_dir, roster.schema, multiline=True)
    )
