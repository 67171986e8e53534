"""Helpers that increase parallelism for small inputs and bound partition sizes for large ones."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coverledger.session import session_settings

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4
# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = (1 << 63) - 1


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run each callable in its own thread and return the results in order.

    Threads inherit the caller's job group. An exception is raised only after all have finished.
    """
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    A scan large enough to get one task per core is returned unchanged, so large inputs are not
    shuffled. The check uses the query plan's size estimate and does not trigger a job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = (
        estimated_bytes < cores * _MIN_SPLIT_BYTES and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if is_small else df


@contextmanager
def bounded_tasks(*scans: DataFrame, task_bytes: int = 16 << 20) -> Iterator[None]:
    """Limit tasks in the ``with`` block to about ``task_bytes``, however large the ``scans`` are.

    Spark sizes tasks by compressed bytes, and short rows can expand up to 40x when sorted or
    grouped. Within the block, more data produces more tasks instead of larger ones. Session
    settings that already request smaller tasks are preserved.
    """
    spark, settings = scans[0].sparkSession, {}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in _PARTITION_SIZE_CONFS:
        if (size := spark.conf.get(key, None)) is None or parse_bytes(
            size
        ) > task_bytes:
            settings[key] = str(task_bytes)
    num_partitions = (
        _SHUFFLE_EXPANSION_FACTOR
        * sum(map(_estimate_source_bytes, scans))
        // task_bytes
    )
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or get_shuffle_partitions(spark)
    ):
        settings[_INITIAL_PARTITIONS_CONF] = str(num_partitions)
    with session_settings(spark, settings):
        yield


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows``, skipping any of unknown size."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
