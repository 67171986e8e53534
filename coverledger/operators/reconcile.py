"""Reconcile observed counts against expected counts and classify the variance by severity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from coverledger.functions.numbers import zero_if_null, percent_difference


@dataclass(frozen=True)
class SeverityBand:
    """A named percentage range. ``start`` and ``through`` are inclusive, ``below`` is exclusive."""

    name: str
    start: float | None = None
    below: float | None = None
    through: float | None = None

    def contains(self, percent: Column) -> Column:
        in_range = percent.isNotNull()
        if self.start is not None:
            in_range &= percent >= self.start
        if self.below is not None:
            in_range &= percent < self.below
        if self.through is not None:
            in_range &= percent <= self.through
        return in_range


# Severity bands for the roster report. Values outside every band are Critical, which here
# includes differences strictly between 49% and 50%.
REPORT_BANDS = (
    SeverityBand("Low", below=20),
    SeverityBand("Medium", start=20, through=49),
    SeverityBand("High", start=50, through=100),
)

# The same bands without the gap between 49% and 50%.
GAPLESS_BANDS = (
    SeverityBand("Low", below=20),
    SeverityBand("Medium", start=20, below=50),
    SeverityBand("High", start=50, through=100),
)


def reconcile_counts(
    df: DataFrame,
    expected_df: DataFrame,
    keys: Sequence[str],
    bands: Sequence[SeverityBand] = REPORT_BANDS,
    *,
    include_unlisted: bool = False,
) -> DataFrame:
    """Compare the row count per key in ``df`` with the ``expected`` column of ``expected_df``.

    Returns the keys, ``expected``, ``observed``, ``pct_diff`` and ``severity`` for every expected
    key. ``include_unlisted`` adds the non-null keys found only in ``df``, with severity Unlisted.
    """
    observed_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("observed"))
    )
    counts_df = (
        expected_df.select(*keys, "expected", lit(True).alias("_listed"))
        .join(observed_df, list(keys), "full" if include_unlisted else "left")
        .withColumn("observed", zero_if_null("observed"))
    )
    severity = when(col("_listed"), col("severity")).otherwise("Unlisted")
    return (
        with_severity(counts_df, bands).withColumn("severity", severity).drop("_listed")
    )


def with_severity(
    counts_df: DataFrame, bands: Sequence[SeverityBand] = REPORT_BANDS
) -> DataFrame:
    """Add ``pct_diff``, rounded to two decimals, and ``severity``, based on the unrounded value."""
    pct_diff = percent_difference("expected", "observed")
    band_matches = [when(band.contains(pct_diff), band.name) for band in bands]
    return counts_df.withColumns(
        {
            "pct_diff": F.round(pct_diff, 2).cast("double"),
            "severity": coalesce(*band_matches, lit("Critical")),
        }
    )
