"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from coverledger.session import session_settings
from coverledger.sources.filesystem import unique_name

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_root_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    with _root_lock:
        return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{unique_name()}"


def materialize(df: DataFrame, *, release_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage. Unlike a cached DataFrame, the result is never recomputed, and
    downstream steps benefit from column pruning and accurate size statistics for join planning.

    With ``release_shuffles``, Spark deletes the step's shuffle files as soon as it finishes rather
    than at a later garbage collection. A chain of large steps then needs disk space for only one
    step at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS if release_shuffles else {}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="coverledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
