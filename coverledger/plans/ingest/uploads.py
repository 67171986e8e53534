"""Validate and ingest uploaded CSV files against the expected schema of their source.

A file's source is identified by the folder prefix of its name, such as ``claims/``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    size,
    when,
)

from coverledger.functions.dates import parse_date
from coverledger.functions.numbers import zero_if_null, parse_amount, parse_id
from coverledger.functions.text import EXPORTED_NULL_VALUES, null_if_empty, null_if_in
from coverledger.operators.csv_records import (
    LINE_KEY,
    get_field_by_name,
    parse_headers,
    parse_records,
)
from coverledger.operators.ordering import RowOrder
from coverledger.schemas import CLAIM_SCHEMA, EMPLOYEE_SCHEMA, PLAN_SCHEMA
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

EXPECTED_SCHEMAS = {
    "claims": CLAIM_SCHEMA,
    "plans": PLAN_SCHEMA,
    "employees": EMPLOYEE_SCHEMA,
}

# Claim fields that must parse, in validation order.
_CLAIM_PARSERS = {
    "claim_id": parse_id,
    "service_date": parse_date,
    "amount": parse_amount,
}


def csv_schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload against its source's schema contract before loading.

    A file passes if its header exactly matches the expected columns and no line is malformed.
    """
    columns_by_source = [
        when(is_from_source(source), lit(schema.names))
        for source, schema in EXPECTED_SCHEMAS.items()
    ]
    expected_columns = coalesce(*columns_by_source)
    lines_df = read_table(spark, data_dir, "csv_lines").filter(
        expected_columns.isNotNull()
    )
    malformed_counts_df = (
        parse_records(lines_df).filter(~col("well_formed")).groupBy("file_name").count()
    )

    actual_columns = coalesce("header", array())
    violation_counts = {
        "missing_columns": size(array_except(expected_columns, actual_columns)),
        "extra_columns": size(
            F.filter(
                actual_columns, lambda name: ~array_contains(expected_columns, name)
            )
        ),
        "repeated_columns": size(actual_columns) - size(array_distinct(actual_columns)),
        "malformed_lines": zero_if_null("count"),
    }
    return (
        parse_headers(lines_df)
        .join(malformed_counts_df, "file_name", "left")
        .select(
            "file_name",
            *[
                count.cast("bigint").alias(name)
                for name, count in violation_counts.items()
            ],
            ((actual_columns == expected_columns) & col("count").isNull()).alias(
                "passed"
            ),
        )
    )


def csv_claims_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded claim files into typed rows, setting ``reject_reason`` on invalid lines.

    The reason is header, malformed, or the first field that fails to parse. Publishes accepted rows
    as ``uploaded_claims`` and rejected rows, with their raw text, as ``uploaded_claims_quarantine``.
    """
    has_required_columns = array_size(
        array_except(lit(CLAIM_SCHEMA.names), "header")
    ).eqNullSafe(0)
    reject_reason = when(~has_required_columns, "header").when(
        ~col("well_formed"), "malformed"
    )
    for name, parse in _CLAIM_PARSERS.items():
        reject_reason = reject_reason.when(
            col(name).isNotNull() & parse(name).isNull(), name
        )
    parsed_df = (
        parse_records(
            read_table(spark, data_dir, "csv_lines").filter(is_from_source("claims"))
        )
        .withColumns(
            {
                name: null_if_empty(get_field_by_name(name))
                for name in CLAIM_SCHEMA.names
            }
        )
        .withColumn("reject_reason", reject_reason)
        .withColumns({name: parse(name) for name, parse in _CLAIM_PARSERS.items()})
    )
    is_rejected = col("reject_reason").isNotNull()
    rejected_text = when(is_rejected, col("line_text")).alias("line_text")
    validated_df = materialize(
        parsed_df.select(*LINE_KEY, *CLAIM_SCHEMA.names, "reject_reason", rejected_text)
    )
    accepted_df = validated_df.filter(~is_rejected).select(
        *LINE_KEY, *CLAIM_SCHEMA.names
    )
    rejected_df = validated_df.filter(is_rejected).select(
        *LINE_KEY, "line_text", "reject_reason"
    )

    with Store(spark, output_dir).commit() as txn:
        txn.replace_all(
            uploaded_claims=txn.audited(accepted_df),
            uploaded_claims_quarantine=txn.audited(rejected_df),
        )
    stored_df = txn.read("uploaded_claims").unionByName(
        txn.read("uploaded_claims_quarantine"), allowMissingColumns=True
    )
    return stored_df.select(*LINE_KEY, *CLAIM_SCHEMA.names, "reject_reason")


def csv_employees_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded employee files, normalizing null placeholders and numbering rows per file.

    Columns are matched by name, and missing columns are null. Publishes valid rows as
    ``uploaded_employees`` and malformed lines as ``uploaded_employees_quarantine``.
    """
    lines_df = read_table(spark, data_dir, "csv_lines").filter(
        is_from_source("employees")
    )
    parsed_df = parse_records(lines_df)
    columns = {
        name: null_if_in(get_field_by_name(name), EXPORTED_NULL_VALUES)
        for name in EMPLOYEE_SCHEMA.names
    }
    columns["person_id"] = parse_id(columns["person_id"])
    employees_df = (
        parsed_df.filter("well_formed").withColumns(columns).select(*LINE_KEY, *columns)
    )
    row_order = RowOrder(lines_df, "line_no", "file_name")
    numbered_df = row_order.number(employees_df, "row_id", per_group=True)
    malformed_df = parsed_df.filter(~col("well_formed")).select(*LINE_KEY, "line_text")

    with Store(spark, output_dir).commit() as txn:
        txn.replace_all(
            uploaded_employees=numbered_df.select("file_name", "row_id", *columns),
            uploaded_employees_quarantine=txn.audited(malformed_df),
        )
    return txn.read("uploaded_employees")


def is_from_source(source: str) -> Column:
    """Return whether a line's file belongs to ``source``."""
    return col("file_name").startswith(f"{source}/")
