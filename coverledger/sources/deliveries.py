"""Ingest externally produced CSV files without silently dropping or altering data."""

import logging
from collections import Counter
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, localtimestamp, struct, transform
from pyspark.sql.types import StructType

from coverledger.functions.numbers import (
    SPARK_TYPES,
    parse_amount,
    parse_id,
    storage_type,
    type_name,
)
from coverledger.functions.text import EXPORTED_NULL_VALUES, null_if_in, safe_name
from coverledger.operators.csv_records import (
    LINE_KEY,
    Parsers,
    validate_lines,
    parse_headers,
    merge_multiline_records,
    parse_records,
)
from coverledger.operators.joins import join_lookup
from coverledger.operators.ordering import with_running_total
from coverledger.schemas import TABLE_SCHEMAS
from coverledger.sources.csv_files import number_lines, scan_lines
from coverledger.sources.merging import append_new_rows
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft, Store

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "source_quarantine"

# A cast would round 1.005 and accept " +7 ". These parsers accept only plain numeric notation.
PLAIN_NUMBER_PARSERS: Parsers = {
    "claim_id": parse_id,
    "person_id": parse_id,
    "amount": parse_amount,
}


class SourceRejectedError(ValueError):
    """Raised when none of a table's files has both a valid header and a data line."""


class Delivery:
    """The CSV lines delivered for the input table ``name``, validated against its schema.

    See :func:`~coverledger.operators.csv_records.validate_lines` for the validation rules and how
    the outline is used. ``checked`` holds every line with its validation outcome.
    """

    def __init__(
        self,
        name: str,
        lines_df: DataFrame,
        parsers: Parsers = PLAIN_NUMBER_PARSERS,
        outline_df: DataFrame | None = None,
    ):
        self.name = name
        source_schema = StructType(
            [
                f
                for f in TABLE_SCHEMAS[name]
                if f.name not in ("file_pos", "received_at")
            ]
        )
        if "received_at" not in lines_df.columns:
            lines_df = lines_df.withColumn("received_at", localtimestamp())
        self.checked = materialize(
            validate_lines(lines_df, source_schema, parsers, outline_df)
        )

    @cached_property
    def counts(self) -> Counter:
        """Line counts by validation outcome."""
        return Counter(dict(self.checked.groupBy("outcome").count().collect()))

    @property
    def is_refused(self) -> bool:
        """True if no file was accepted."""
        return not self.counts["header"]

    def rows(self) -> DataFrame:
        """Return the valid rows in the table's schema, plus a ``source_file`` column.

        ``received_at`` is the file's modification time. ``file_pos`` is the line's position across
        all files, ordered by file name.
        """
        valid_df = self.checked.filter(F.col("outcome") == "loaded")
        if "file_pos" in TABLE_SCHEMAS[self.name].names:
            line_ranges_df = self.checked.groupBy("file_name").agg(
                F.min("line_no").alias("first"), F.max("line_no").alias("last")
            )
            line_count = F.col("last") - F.col("first") + 1
            offsets_df = with_running_total(
                line_ranges_df, "through", line_count, F.col("file_name")
            ).select("file_name", (F.col("through") - F.col("last")).alias("shift"))
            valid_df = join_lookup(valid_df, offsets_df, ["file_name"])
            valid_df = valid_df.withColumn(
                "file_pos", F.col("line_no") + F.col("shift")
            )
        return valid_df.select(
            *TABLE_SCHEMAS[self.name].names, F.col("file_name").alias("source_file")
        )

    def quarantine(self, draft: Draft) -> bool:
        """Append new rejected lines to ``source_quarantine``. Return True if any were added."""
        # Parquet statistics let this filter skip pages that contain no rejected lines.
        rejected_df = self.checked.filter(F.col("outcome") == "rejected").select(
            lit(self.name).alias("table_name"), *LINE_KEY, "line_text", "reject_reason"
        )
        count, first_rejected = rejected_df.agg(
            F.count("*"), F.min(struct(*LINE_KEY, "reject_reason"))
        ).first()
        if not count:
            return False
        log.warning(
            "%s: %d lines rejected, first %s line %d (%s); see %s in %s",
            self.name,
            count,
            *first_rejected,
            QUARANTINE_TABLE,
            draft.store.root,
        )
        return append_new_rows(draft, QUARANTINE_TABLE, rejected_df)

    def take(self, store: Store) -> DataFrame:
        """Publish rejected lines to the quarantine table in ``store`` and return :meth:`rows`."""
        if self.quarantine(draft := store.draft()):
            draft.publish()
        if self.is_refused:
            raise SourceRejectedError(
                f"no file of {self.name} has its columns and a line of data"
            )
        return self.rows()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as one row of raw text per CSV record.

    Files are split across tasks even when they contain multiline quoted values.
    """
    numbered_df, has_open_quote = number_lines(scan_lines(spark.read, path), path)
    return merge_multiline_records(numbered_df, has_open_quote)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share an unknown schema, inferring each column's type from all values.

    Column names are sanitized, null placeholders become null and blank rows are dropped. A column
    is bigint if all its values fit, double if they are all numeric, and string otherwise. A
    malformed record raises an error with its file name and line number.
    """
    lines_df = read_records(spark, path)
    headers = (
        parse_headers(lines_df)
        .select(transform("header", safe_name))
        .distinct()
        .take(2)
    )
    column_names = headers[0][0] if len(headers) == 1 else None
    if not column_names or len({name.lower() for name in column_names}) < len(
        column_names
    ):
        raise ValueError(f"{path} needs one header of distinct names, not {headers}")

    parsed_df = materialize(
        parse_records(lines_df).select(*LINE_KEY, "fields", "well_formed")
    )
    if (
        malformed_row := parsed_df.filter(~F.col("well_formed"))
        .orderBy(*LINE_KEY)
        .first()
    ):
        raise ValueError(
            f"{malformed_row.file_name} line {malformed_row.line_no} is malformed"
        )
    string_cols = [
        null_if_in(F.col("fields")[i], EXPORTED_NULL_VALUES)
        for i in range(len(column_names))
    ]
    inferred_types = parsed_df.agg(
        *[type_name(F.max(storage_type(col))) for col in string_cols]
    ).first()
    typed_cols = [
        col.try_cast(SPARK_TYPES[dtype])
        for col, dtype in zip(string_cols, inferred_types)
    ]
    return parsed_df.select(*typed_cols).toDF(*column_names)
