"""Schema inference for uploaded CSV files with unknown column names and types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from coverledger.functions.numbers import type_name, value_type
from coverledger.operators.csv_records import (
    explode_cells,
    explode_header_columns,
    parse_headers,
    parse_records,
)
from coverledger.sources.tables import read_table


def csv_header_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize the headers of all uploads into safe column names, and flag name collisions."""
    return explode_header_columns(
        parse_headers(read_table(spark, data_dir, "csv_lines"))
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded column's type both from all its values and from its first row alone.

    Where the two differ, a loader that samples only the first row would infer the wrong type.
    """
    column_key = ["file_name", "column_no"]
    lines = read_table(spark, data_dir, "csv_lines")
    inferred_types = (
        explode_cells(parse_records(lines))
        .withColumn("type", value_type("value"))
        .groupBy(*column_key)
        .agg(
            count("type").alias("value_count"),
            min_by("type", "line_no").alias("first_row_type"),
            F.max("type").alias("column_type"),
        )
    )
    return (
        explode_header_columns(parse_headers(lines))
        .select(*column_key)
        .join(inferred_types, column_key, "left")
        .fillna({"value_count": 0})
        .withColumns(
            {name: type_name(name) for name in ("first_row_type", "column_type")}
        )
    )
