"""Streaming CSV ingestion: validate and cast arriving files for downstream streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit
from pyspark.sql.streaming import DataStreamReader

from coverledger.functions.dates import parse_date
from coverledger.functions.numbers import parse_amount, total_cost
from coverledger.operators.csv_records import merge_multiline_records
from coverledger.plans.domain import SOURCE_DATE_COLUMNS
from coverledger.schemas import AMOUNT_TYPE, TABLE_SCHEMAS
from coverledger.sources.csv_files import number_lines, scan_lines
from coverledger.sources.deliveries import Delivery
from coverledger.sources.filesystem import unique_name
from coverledger.sources.literal import create_literal_df
from coverledger.sources.store import Draft, Store
from coverledger.sources.tables import union_tables
from coverledger.streaming.runner import StreamJob


class CsvLanding(StreamJob):
    """Appends the rows of arriving CSV files to the input table ``source`` in its store.

    Each file's columns are matched by name, and quoted values may span lines. Malformed records,
    values of the wrong type and files without rows go to ``source_quarantine`` without failing the
    stream. If ``outbox`` is set, each batch is also written there as Parquet for downstream jobs.
    """

    def __init__(self, store: Store, source: str, outbox: str | None = None):
        super().__init__(store)
        self.source = source
        self.outbox = outbox

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        self._inbox = input_dir
        return scan_lines(reader, input_dir)

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        numbered_lines, has_open_quote, outline = number_lines(
            batch_df, self._inbox, with_outline=True
        )
        records = merge_multiline_records(numbered_lines, has_open_quote)
        delivery = Delivery(self.source, records, {"amount": parse_amount}, outline)
        delivery.quarantine(draft)
        ingested_df = draft.append(self.source, draft.audited(delivery.rows()))

        # A retried batch has the same version, which makes the outbox write idempotent.
        output_path = f"{self.outbox}/batch-{draft.version:08d}"
        if self.outbox and not self.store.files.exists(output_path):
            staging_path = f"{self.outbox}-{unique_name()}"
            ingested_df.write.parquet(staging_path)
            self.store.files.rename(staging_path, output_path)

    def result(self) -> DataFrame:
        if self.source not in (snapshot := self.store.snapshot()):
            return create_literal_df(self.store.spark, [], TABLE_SCHEMAS[self.source])
        return snapshot.read(self.source).select(*TABLE_SCHEMAS[self.source].names)


def control_totals(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per source and company so senders can reconcile ingested data."""
    metrics_by_source = {}
    for name, df in sources.items():
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        metrics_by_source[name] = df.select(
            "company_ein",
            parse_date(SOURCE_DATE_COLUMNS[name]).alias("day"),
            (
                col("amount")
                if "amount" in df.columns
                else lit(0).cast(AMOUNT_TYPE).alias("amount")
            ),
            length(concat_ws("", *string_cols)).alias("characters"),
        )
    return (
        union_tables(metrics_by_source, "source_name")
        .groupBy("source_name", "company_ein")
        .agg(
            count("*").alias("row_count"),
            F.max("day").alias("last_date"),
            total_cost("amount").alias("total_amount"),
            F.sum("characters").alias("text_length"),
        )
    )
