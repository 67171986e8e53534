"""Load CSV files with unknown schemas as typed tables, atomically per file.

Running one Spark job per file does not scale to thousands of schemas, so files are loaded together:
``loaded_rows`` stores each row as a map from column name to typed value, partitioned by a hash of
the table name, and ``loaded_tables`` stores each file's schema. :func:`read_loaded_table` returns
one file as a regular DataFrame, and :func:`create_loaded_views` exposes it as a SQL view.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lower,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from coverledger.concurrency import run_concurrently
from coverledger.functions.numbers import (
    SPARK_TYPES,
    zero_if_null,
    storage_type,
    type_name,
)
from coverledger.functions.text import null_if_empty, safe_name
from coverledger.operators.csv_records import parse_headers, parse_records
from coverledger.operators.versions import upsert
from coverledger.sources.merging import hash_bucket, replace_by_key
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

_ROW_COLUMNS = ("table_name", "file_name", "batch_id", "line_no", "values", "bucket")
_NUM_BUCKETS = 8


def csv_table_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load each upload as a table under its sanitized name and return the outcome per file.

    ``status`` is loaded, bad_header, no_rows or bad_rows. A successful load replaces the file's
    existing rows; a failed load leaves them unchanged.
    """
    return load_tables(
        Store(spark, output_dir), read_table(spark, data_dir, "csv_lines")
    )


def load_tables(store: Store, lines_df: DataFrame) -> DataFrame:
    """Load the files in a DataFrame of CSV lines and return the outcome per file."""
    with store.commit() as txn:
        outcomes_df = txn.append(
            "load_outcomes", txn.audited(_summarize_file_outcomes(lines_df))
        )
        loaded_df = outcomes_df.filter(col("status") == "loaded").withColumn(
            "bucket", hash_bucket("table_name", _NUM_BUCKETS)
        )
        tables_df = loaded_df
        if "loaded_tables" in txn:
            tables_df = upsert(txn.read("loaded_tables"), loaded_df, "file_name").drop(
                "merge_action"
            )

        value_map = map_from_arrays(
            "column_names", zip_with("fields", "column_types", _to_typed_struct)
        )
        rows_df = (
            parse_records(lines_df, loaded_df)
            .filter("well_formed")
            .withColumn("values", value_map)
        )
        rows_df = rows_df.select(*_ROW_COLUMNS)
        run_concurrently(
            store.spark,
            lambda: txn.replace("loaded_tables", tables_df),
            lambda: replace_by_key(
                txn, "loaded_rows", rows_df, "file_name", "bucket", loaded_df
            ),
        )
    return outcomes_df.select(
        "file_name", "table_name", "status", "row_count", "first_bad_line"
    )


def read_loaded_table(store: Store, table_name: str) -> DataFrame:
    """Read a loaded file with its own schema. If files share a table name, use the latest."""
    snapshot = store.snapshot()
    matches_df = snapshot.read("loaded_tables").filter(col("table_name") == table_name)
    metadata = matches_df.orderBy(desc("batch_id"), desc("file_name")).first()
    if metadata is None:
        raise KeyError(f"no file has been loaded as {table_name!r}")
    in_table = (col("bucket") == metadata.bucket) & (
        col("file_name") == metadata.file_name
    )
    columns = [
        col("values")[name][column_type].alias(name)
        for name, column_type in zip(metadata.column_names, metadata.column_types)
    ]
    return snapshot.read("loaded_rows").filter(in_table).select(*columns)


def create_loaded_views(store: Store, table_names: Collection[str]) -> None:
    """Create a temp view for each loaded table in ``table_names``, matched case-insensitively."""
    if "loaded_tables" in (snapshot := store.snapshot()):
        is_requested = lower("table_name").isin([name.lower() for name in table_names])
        matches_df = (
            snapshot.read("loaded_tables")
            .filter(is_requested)
            .select("table_name")
            .distinct()
        )
        for (name,) in matches_df.collect():
            read_loaded_table(store, name).createOrReplaceTempView(f"`{name}`")


def _summarize_file_outcomes(lines_df: DataFrame) -> DataFrame:
    """Compute each file's status, counts and column types in a single pass over its fields."""
    headers_df = materialize(parse_headers(lines_df))
    # A malformed line has no fields, so it is counted under a null column_no.
    exploded_fields = posexplode_outer(when(col("well_formed"), col("fields")))
    ordered_types = sort_array(collect_list(struct("column_no", "type")))["type"]
    file_stats_df = (
        parse_records(lines_df, headers_df)
        .select("file_name", "line_no", exploded_fields.alias("column_no", "value"))
        .groupBy("file_name", "column_no")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            type_name(F.max(storage_type("value"))).alias("type"),
        )
        .groupBy("file_name")
        .agg(
            F.max("lines").alias("row_count"),
            F.min(when(isnull("column_no"), col("first_line"))).alias("first_bad_line"),
            ordered_types.alias("column_types"),
        )
    )
    distinct_names = array_distinct(transform("column_names", lower))
    status = (
        when(
            col("header").isNull() | (size(distinct_names) < size("header")),
            "bad_header",
        )
        .when(~col("has_rows"), "no_rows")
        .when(col("first_bad_line").isNotNull(), "bad_rows")
        .otherwise("loaded")
    )
    return (
        headers_df.join(file_stats_df, "file_name", "left")
        .withColumn("column_names", transform("header", safe_name))
        .withColumns({"table_name": safe_name("file_name"), "status": status})
        .withColumns(
            {
                "row_count": zero_if_null(
                    when(col("status") == "loaded", col("row_count"))
                ),
                "first_bad_line": when(
                    col("status") == "bad_rows", col("first_bad_line")
                ),
            }
        )
    )


def _infer_column_types(records_df: DataFrame) -> DataFrame:
    ordered_types = sort_array(collect_list(struct("column_no", "type")))["type"]
    return (
        cells(records_df)
        .groupBy("file_name", "column_no")
        .agg(type_name(F.max(storage_type("value"))).alias("type"))
        .groupBy("file_name")
        .agg(ordered_types.alias("column_types"))
    )


def _to_typed_struct(value: Column, column_type: Column) -> Column:
    """Build a struct with one field per type, populating only the one matching ``column_type``."""
    typed_fields = [
        when(column_type == type_key, null_if_empty(value).try_cast(spark_type)).alias(
            type_key
        )
        for type_key, spark_type in SPARK_TYPES.items()
    ]
    return struct(*typed_fields)
