"""Staging jobs that standardize, parse and preview the raw employee file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lower, row_number

from coverledger.concurrency import repartition_if_small
from coverledger.functions.dates import parse_date
from coverledger.functions.identifiers import email_domain, standard_ein
from coverledger.functions.text import (
    null_if_empty,
    parse_flag,
    collapse_spaces,
    without_filler,
)
from coverledger.operators.note_fields import explode_fields
from coverledger.schemas import EMPLOYEE_SCHEMA
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table


def stage_employees(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Standardize nulls, whitespace, emails, EINs and dates without adding or dropping rows.

    Publishes ``staged_employees``, which also records each row's source file, batch and load time.
    """
    standardized_columns = {
        "full_name": collapse_spaces("full_name"),
        "title": collapse_spaces("title"),
        "email": lower("email"),
        "email_domain": email_domain(lower("email")),
        "company_ein": standard_ein("company_ein"),
        "start_date": parse_date("start_date"),
    }
    output_columns = ["file_pos", "person_id", *standardized_columns]
    staged = (
        repartition_if_small(
            read_table(spark, data_dir, "employees_raw", with_source=True)
        )
        .withColumns(
            {name: without_filler(name) for name in ("full_name", "title", "email")}
        )
        .withColumns(standardized_columns)
        .withColumn("email_domain", null_if_empty("email_domain"))
        .select(*output_columns, "source_file")
    )
    with Store(spark, output_dir).commit() as txn:
        return txn.replace("staged_employees", txn.audited(staged)).select(
            *output_columns
        )


def extract_note_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``name: value`` fields from employee notes, parsing yes/no values as booleans."""
    employees = repartition_if_small(read_table(spark, data_dir, "employees_raw"))
    fields = explode_fields(employees, "notes", ["file_pos"])
    return fields.withColumn("flag_value", parse_flag("field_value"))


def employee_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first rows of the employee file, in file order."""
    row_id = row_number().over(Window.orderBy("file_pos")).cast("bigint") - 1
    preview = (
        read_table(spark, data_dir, "employees_raw").orderBy("file_pos").limit(rows)
    )
    return preview.select(row_id.alias("row_id"), *EMPLOYEE_SCHEMA.names)
