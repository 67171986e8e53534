"""Run a file stream into a store with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from coverledger.concurrency import bounded_tasks
from coverledger.operators.enrichment import Enricher
from coverledger.schemas import TABLE_SCHEMAS
from coverledger.sources.store import Draft, Store
from coverledger.sources.tables import read_table
from coverledger.streaming.replay import replay_history

# Number of arrival-time periods that a stored table is split into for replay.
NUM_DELIVERIES = 3

# Compressed bytes per task when reading a batch or the stored rows it affects.
TASK_BYTES = 8 << 20

# Without a watermark, state grows with the data. RocksDB keeps it on disk instead of the executor
# heap, and changelog checkpointing saves only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Reads arriving files of the input table ``source`` and maintains tables in its own store.

    Each micro-batch's writes are committed atomically with its batch ID. If Spark retries a
    committed batch after a restart, the store already has that ID and the batch is skipped.
    """

    source: str

    def __init__(self, store: Store):
        self.store = store
        owner = store.snapshot().state.get("stream", type(self).__name__)
        if owner != type(self).__name__:
            raise ValueError(f"{store.root} belongs to the stream {owner}")

    @classmethod
    def prepare(
        cls, store: Store, data_dir: str, enricher: Enricher | None = None
    ) -> "StreamJob":
        """Create the job, loading any static inputs it needs from ``data_dir``."""
        return cls(store)

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in ``input_dir``."""
        return reader.schema(TABLE_SCHEMAS[self.source]).parquet(
            input_dir, recursiveFileLookup=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before :meth:`apply`. Aggregations emit only updated rows."""
        return stream_df

    @abstractmethod
    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        """Write one micro-batch's changes to ``draft``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, input_dir: str, *, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start a query over the new files in ``input_dir``, with at most ``max_files`` per batch.

        The query stops once it has processed all available files, unless ``every`` sets a trigger
        interval such as "5 minutes".
        """
        reader = self.store.spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            self.transform(self.read(reader, input_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(self.process)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _stream_defaults(self.store.spark):
            return writer.start()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, skipping it if it is already committed."""
        draft = self.store.draft()
        last_batch_id = draft.state.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint is behind the store in {self.store.root}"
            )
        if batch_id == last_batch_id:
            # Spark commits its state store only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(draft, batch_df)
        draft.state.update(stream=type(self).__name__, last_batch=batch_id)
        draft.publish()

    def replay(self, data_dir: str, deliveries: int = NUM_DELIVERIES) -> DataFrame:
        """Backfill from the stored ``source`` table and return :meth:`result`.

        Rows are delivered to ``<root>/inbox`` one period at a time, in arrival order.
        The stream stops after each delivery and resumes from its checkpoint for the next.
        """
        input_dir = f"{self.store.root}/inbox"
        history_df = read_table(self.store.spark, data_dir, self.source)
        with bounded_tasks(history_df, task_bytes=TASK_BYTES):
            if self.store.files.exists(input_dir):
                self.start(input_dir).awaitTermination()
            for _ in replay_history(history_df, input_dir, deliveries):
                self.start(input_dir).awaitTermination()
        if "last_batch" not in self.store.snapshot().state:
            # There is no history, so apply an empty batch to initialize the table schemas.
            with self.store.commit() as draft:
                self.apply(draft, self.transform(history_df))
        return self.result()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies when it starts."""
    defaults = dict(_STATE_STORE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each state partition adds fixed overhead per batch; 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
