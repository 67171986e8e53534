"""Backfill a streaming job by replaying a stored table."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from coverledger.functions.dates import timestamp_literal
from coverledger.session import session_settings
from coverledger.sources.filesystem import FileSystem, unique_name

# Each delivery directory is named with its period's end timestamp, followed by the run ID.
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"

# Keeping one writer open per period avoids sorting each task's rows by the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Row groups are not splittable, so large ones would produce oversized tasks when a batch is read.
_ROW_GROUP_BYTES = 8 << 20


def replay_history(
    history_df: DataFrame, input_dir: str, num_periods: int
) -> Iterator[str]:
    """Write undelivered rows to ``input_dir``, one ``received_at`` period at a time.

    Yields after each delivery, which is published atomically as a directory of Parquet files.
    """
    fs = FileSystem(history_df.sparkSession, input_dir)
    received_at = col("received_at")
    if last_delivery := fs.last_name(f"{input_dir}/until=*"):
        cutoff = timestamp_literal(
            datetime.strptime(last_delivery.split("-")[0], f"until={_TIMESTAMP_FORMAT}")
        )
        # More rows may have arrived with a timestamp equal to the last delivery's cutoff.
        reader = history_df.sparkSession.read.schema(history_df.schema)
        delivered_df = reader.parquet(input_dir, recursiveFileLookup=True)
        missed_df = history_df.filter(received_at == cutoff).exceptAll(
            delivered_df.filter(received_at == cutoff)
        )
        history_df = history_df.filter(received_at > cutoff).union(missed_df)
    min_ts, max_ts = history_df.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return

    period_ends = [
        max_ts - (max_ts - min_ts) * i / num_periods
        for i in reversed(range(num_periods))
    ]
    labels = [
        when(received_at <= timestamp_literal(end), end.strftime(_TIMESTAMP_FORMAT))
        for end in period_ends
    ]
    run_id = unique_name()
    staging_dir = f"{input_dir}-{run_id}"
    writer = history_df.withColumn("until", coalesce(*labels)).write.partitionBy(
        "until"
    )
    with session_settings(history_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging_dir)
    for partition in sorted(fs.names(f"{staging_dir}/until=*")):
        fs.rename(f"{staging_dir}/{partition}", f"{input_dir}/{partition}-{run_id}")
        yield partition
