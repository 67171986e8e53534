"""Read and write a tokenized corpus as flat files that a training job can memory-map.

A folder contains shards, each written by one task, and a manifest that defines their order::

    <shard>.bin    concatenated token ids of the shard's documents: little-endian uint16 if the
                   vocabulary fits, otherwise uint32
    <shard>.idx    each document's start offset, then the total token count: little-endian uint64
    <shard>.ids    document ids, as an Arrow file
    manifest/      Parquet: shard, token_bytes, n_documents, n_tokens, first_document, first_token

``first_document`` and ``first_token`` are prefix sums over the shards, so no task needs to know
another shard's size. Each task attempt writes to a unique file name, and only successful attempts
are recorded in the manifest. At worst, a lost executor leaves orphaned files.

PyArrow must be able to access the folder from every executor: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from coverledger.concurrency import get_shuffle_partitions
from coverledger.llm.arrays import to_binary, run_offsets, slice_text_batches
from coverledger.llm.documents import sanitized_text
from coverledger.llm.tokenizer import TOKEN_ID_DTYPE, Encoder
from coverledger.sources.filesystem import FileSystem

_OFFSET_DTYPE = np.dtype("<u8")
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(docs: DataFrame, folder: str, encoder: Encoder) -> DataFrame:
    """Tokenize documents into a new ``folder`` in ascending id order, and return the manifest.

    A null or empty text is stored as just the EOS id, and long texts are never truncated. Null ids
    sort last. Rows with duplicate ids are all stored, ordered by a hash of their text. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(docs.sparkSession, folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    # Identical rows can be in any order, so salt with the partition id to spread them over shards.
    sorted_docs = docs.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    ).orderBy(asc_nulls_last("doc_id"), xxhash64("text"), spark_partition_id())
    shards = sorted_docs.mapInArrow(
        partial(_write_shard, filesystem.absolute(folder), encoder),
        "part bigint, shard string, token_bytes bigint, n_documents bigint, n_tokens bigint",
    )
    # This window stays small: it has only one row per task.
    cumulative_window = Window.partitionBy("token_bytes").orderBy("part")
    offset_cols = {
        "first_document": F.sum("n_documents").over(cumulative_window)
        - col("n_documents"),
        "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
    }
    shards.withColumns(offset_cols).drop("part").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian uint32.
    """
    shards = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return shards.mapInArrow(
        partial(_read_shards, FileSystem(spark, folder).absolute(folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class ShardReader:
    """Random access to one shard without Spark. ``shard[i]`` returns document i's token ids.

    Files on a mounted filesystem are memory-mapped. Remote files are fetched with range reads.
    """

    def __init__(self, folder: str, shard: str, token_bytes: int):
        filesystem, path = _resolve_filesystem(folder)
        self._dtype = np.dtype(f"<u{token_bytes}")
        self._tokens = filesystem.open_input_file(f"{path}/{shard}.bin")
        with filesystem.open_input_file(f"{path}/{shard}.idx") as index_file:
            self.offsets = np.frombuffer(index_file.read_buffer(), _OFFSET_DTYPE).view(
                np.int64
            )
        with filesystem.open_input_file(f"{path}/{shard}.ids") as id_file:
            self.doc_ids = (
                pa.ipc.open_file(id_file).read_all()["doc_id"].combine_chunks()
            )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, doc_idx: int) -> np.ndarray:
        doc_idx = range(len(self))[doc_idx]
        return self.tokens(self.offsets[doc_idx], self.offsets[doc_idx + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the tokens in ``[start, end)``, ignoring document boundaries."""
        token_bytes = self._dtype.itemsize
        self._tokens.seek(start * token_bytes)
        return np.frombuffer(
            self._tokens.read_buffer((end - start) * token_bytes), self._dtype
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(use_mmap=True), folder.removeprefix(
        "file://"
    ).removeprefix("file:")


def _write_shard(
    folder: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    token_bytes = 2 if encoder.greatest_id < 1 << 16 else 4
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)

    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{shard}.bin") as token_file,
        filesystem.open_output_stream(f"{path}/{shard}.idx") as index_file,
        filesystem.open_output_stream(f"{path}/{shard}.ids") as id_file,
        pa.ipc.new_file(id_file, first_slice.select(["doc_id"]).schema) as id_writer,
    ):
        index_file.write(np.zeros(1, _OFFSET_DTYPE))
        for docs in chain([first_slice], slices):
            token_ids, offsets = encoder.encode(docs["text"])
            token_file.write(token_ids.astype(f"<u{token_bytes}"))
            index_file.write((n_tokens + offsets[1:]).astype(_OFFSET_DTYPE))
            id_writer.write_batch(docs.select(["doc_id"]))
            n_documents += len(docs)
            n_tokens += len(token_ids)
    yield pa.record_batch(
        [[partition_id], [shard], [token_bytes], [n_documents], [n_tokens]],
        ["part", "shard", "token_bytes", "n_documents", "n_tokens"],
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        reader = ShardReader(folder, entry["shard"], entry["token_bytes"])
        for start, end in pairwise(
            run_offsets(reader.offsets[:-1] // _TOKENS_PER_BATCH)
        ):
            offsets = reader.offsets[start : end + 1]
            token_ids = reader.tokens(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE)
            if len(token_ids) < offsets[-1] - offsets[0]:
                raise OSError(
                    f"{folder}/{entry['shard']}.bin is shorter than its index says"
                )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[start:end],
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(token_ids, offsets - offsets[0]),
                }
            )
