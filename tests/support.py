"""Helpers for building input tables and comparing results."""

import csv
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverledger.schemas import TABLE_SCHEMAS
from coverledger.specs import prepend_definitions

RECEIVED_AT = datetime(2024, 1, 1)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow input table from full tuples, or from dicts of only the columns under test."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        (
            {"file_pos": 10 * index, "received_at": RECEIVED_AT, **row}
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=True))
        )
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def generate_claims(spark: SparkSession, count: int) -> DataFrame:
    """Generate raw claims that differ only in ``claim_id``."""
    template_df = table(
        spark, "claims_raw", [(0, "01-0000001", "2022-01-05", 1, "Dental", RECEIVED_AT)]
    )
    ids_df = spark.range(count).toDF("claim_id")
    return ids_df.crossJoin(template_df.drop("claim_id").hint("broadcast"))


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a query, which may reference the shared SQL definitions."""
    return rows_of(run_sql(data_dir, prepend_definitions(query)))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _same_value(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-12) if both_floats else a == b


def read_export(export_dir: str | Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by a CSV export's part files, and their rows in file order."""
    headers, rows = set(), []
    for path in sorted(Path(export_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def list_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def measure_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of records its tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write size in bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_infos = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    executed_stage_ids = [
        stage.stageId for stage in stage_infos if stage and stage.numCompletedTasks
    ]
    return [status_store.lastStageAttempt(stage_id) for stage_id in executed_stage_ids]


def csv_lines(files: Mapping[str, str]) -> list[tuple]:
    """Build rows for the ``csv_lines`` table from a mapping of file name to content."""
    return [
        (file_name, line_no, line)
        for file_name, content in files.items()
        for line_no, line in enumerate(content.split("\n"), start=1)
    ]
