"""Read input tables from a data directory using their declared schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverledger.schemas import TABLE_SCHEMAS
from coverledger.sources.deliveries import Delivery, read_records
from coverledger.sources.filesystem import FileSystem
from coverledger.sources.json_files import read_json_map
from coverledger.sources.store import Store

# The three raw sources sent by companies, and the old and new claim feeds.
RAW_TABLES = ("employees_raw", "plans_raw", "claims_raw")
CLAIM_FEEDS = ("claims_raw", "claims_new_feed")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    with_source: bool = False,
    quarantine_in: Store | None = None,
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either can be a file or directory.

    CSV files are validated by :class:`~coverledger.sources.deliveries.Delivery`. Rejected lines
    are logged and quarantined in ``quarantine_in``, which defaults to a scratch store. If every
    file is rejected, an error is raised instead of returning an empty table.

    Two tables support an additional format: ``company_lookup`` can be a ``.json`` object mapping
    domain to EIN, and ``csv_lines`` can be read from the raw files in the ``uploads`` directory.
    As a final fallback, ``data_dir`` can be a store that contains the table.

    ``with_source`` adds a ``source_file`` column identifying each row's input file.
    """
    schema = TABLE_SCHEMAS[name]
    base_path = f"{data_dir}/{name}"
    fs = FileSystem(spark, data_dir)
    if fs.exists(f"{base_path}.parquet"):
        df = spark.read.schema(schema).parquet(f"{base_path}.parquet")
    elif fs.exists(f"{base_path}.csv"):
        delivery = Delivery(name, read_records(spark, f"{base_path}.csv"))
        df = delivery.take(quarantine_in or Store(spark))
    elif name == "company_lookup" and fs.exists(f"{base_path}.json"):
        df = read_json_map(spark, f"{base_path}.json", *schema.names)
    elif name == "csv_lines" and fs.exists(f"{data_dir}/uploads"):
        df = read_records(spark, f"{data_dir}/uploads")
    elif name in (snapshot := Store(spark, data_dir).snapshot()):
        df = snapshot.read(name)
    else:
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    if not with_source:
        return df.select(*schema.names)
    source_col = "source_file" if "source_file" in df.columns else "_metadata.file_path"
    return df.select(*schema.names, col(source_col).alias("source_file"))


def read_with_native_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but read Parquet with its own schema instead of the declared one."""
    path = f"{data_dir}/{name}.parquet"
    if FileSystem(spark, data_dir).exists(path):
        return spark.read.parquet(path)
    return read_table(spark, data_dir, name)


def read_unioned_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    label_col: str = "table_name",
) -> DataFrame:
    """Read and union several tables, recording each row's table name in ``label_col``."""
    return union_tables(
        {name: read_table(spark, data_dir, name) for name in names}, label_col
    )


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, prepending a ``label_col`` column with the table name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)
