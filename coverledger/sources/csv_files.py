"""CSV I/O with headers and RFC 4180 quoting: exports and line-level reads of source files."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from coverledger.functions.csv_text import is_blank_line, opens_quote, strip_trailing_cr
from coverledger.sources.filesystem import FileSystem, unique_name
from coverledger.sources.scratch import materialize

# Spark's defaults are lossy: they trim values and treat backslash and NUL specially in quoted text.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With column pruning enabled, Spark would not detect records with too few or too many fields.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}

_EXPORT_MARKER = "_EXPORT"


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read well-formed CSV files, such as exports, with a given schema. Empty fields become null.

    A mismatched header, field count or value type fails the job.
    ``multiline`` allows line breaks inside quoted values, but makes files unsplittable.
    Use :mod:`coverledger.sources.deliveries` for externally produced files.
    """
    return spark.read.options(
        **_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=multiline
    ).csv(path, schema=schema)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite the directory ``path`` with CSV files that each have a header, even when empty.

    With ``order_by``, rows are globally sorted when the files are read in name order. Output is
    staged and moved into place once complete, and the replaced export is archived in a sibling
    ``_previous`` directory. If ``path`` exists but is not an export, it is left unchanged and
    ``FileExistsError`` is raised.
    """
    commit_export(
        FileSystem(df.sparkSession, path), prepare_export(df, path, order_by), path
    )


def prepare_export(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> str:
    """Stage an export next to ``path`` and return its location (phase one of :func:`write_csv`)."""
    _require_replaceable(FileSystem(df.sparkSession, path), path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_pending-{name}-{unique_name()}")
    (df.orderBy(*order_by) if order_by else df).write.options(**_DIALECT_OPTIONS).csv(
        staging_path
    )
    FileSystem(df.sparkSession, path).write_text(
        f"{staging_path}/{_EXPORT_MARKER}", name
    )
    return staging_path


def commit_export(fs: FileSystem, staging_path: str, path: str) -> None:
    """Move a staged export to ``path`` (phase two of :func:`write_csv`)."""
    _require_replaceable(fs, path)
    if fs.exists(path):
        parent, name = posixpath.split(path.rstrip("/"))
        fs.rename(path, posixpath.join(parent, "_previous", f"{name}-{unique_name()}"))
    fs.rename(staging_path, path)


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a directory, for :func:`number_lines`.

    Only LF is treated as a line separator, since a CR may be part of a quoted value.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("line_text"),
    )


def number_lines(scan_df: DataFrame, path: str, *, with_outline: bool = False) -> tuple:
    """Number the lines of each file, and detect whether any line ends inside a quoted value.

    Returns a DataFrame of ``file_name`` (relative to ``path``), ``line_no`` (1-based),
    ``line_text`` and ``received_at``, together with the open-quote flag.

    A task reads its file split in order, so a line's number is its position within the split plus
    the line counts of all preceding splits. The flag is computed in the same pass as those counts.

    ``with_outline`` adds a third result from that pass, the outline: the first line and the last
    non-blank line of each split. These give each file's header and show whether it has data rows.
    The outline is None if a header line ends inside a quoted value, since that header may span
    multiple lines.
    """
    split_key = ["source_file", "split_start"]
    lines_df = materialize(scan_df.withColumn("serial", monotonically_increasing_id()))
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    # The file path is a URI, where "+" is literal. Escape it so it is not decoded as a space.
    decoded_path = url_decode(replace("source_file", lit("+"), lit("%2B")))
    root = FileSystem(scan_df.sparkSession, path).absolute(path).rstrip("/")
    relative_path = substr(
        regexp_replace(decoded_path, "^file:///", "file:/"), lit(len(root) + 2)
    )
    file_name = when(relative_path != "", relative_path).otherwise(
        posixpath.basename(root)
    )
    offset = (cumulative_size - col("last")).alias("shift")
    # Including collect_set lets Spark aggregate the boundary lines without sorting all lines first.
    has_open_quote = array_max(collect_set(opens_quote("line_text"))).alias(
        "has_open_quote"
    )
    boundary_aggs = _boundary_line_aggs() if with_outline else []
    splits_df = materialize(
        lines_df.groupBy(*split_key)
        .agg(
            count("*").alias("size"),
            F.max("serial").alias("last"),
            has_open_quote,
            *boundary_aggs,
        )
        .select("*", file_name.alias("file_name"), offset)
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    numbered_df = lines_df.join(splits_df, split_key).select(
        "file_name", line_no, "line_text", "received_at"
    )
    open_quote_df = splits_df.filter("has_open_quote")
    if not with_outline:
        return numbered_df, not open_quote_df.isEmpty()

    is_header = col("first_line.serial") + col("shift") == 1
    is_header_open = (is_header & opens_quote("first_line.line_text")).alias(
        "is_header_open"
    )
    quote_row = (
        open_quote_df.select(is_header_open).orderBy(desc("is_header_open")).first()
    )
    outline_df = (
        splits_df.select(
            "file_name", "shift", inline(array("first_line", "last_filled"))
        )
        .dropna(subset="serial")
        .select("file_name", line_no, strip_trailing_cr("line_text").alias("line_text"))
    )
    return (
        numbered_df,
        quote_row is not None,
        None if quote_row and quote_row.is_header_open else outline_df,
    )


def _boundary_line_aggs() -> list[Column]:
    """Return aggregates for ``first_line`` and ``last_filled`` (last non-blank line, or null)."""
    line = struct("serial", "line_text")
    is_non_blank = ~is_blank_line(strip_trailing_cr("line_text"))
    return [
        F.min(line).alias("first_line"),
        F.max(when(is_non_blank, line)).alias("last_filled"),
    ]


def _require_replaceable(fs: FileSystem, path: str) -> None:
    if fs.exists(path) and not fs.exists(f"{path}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{path} is not an earlier export")
