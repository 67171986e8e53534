"""Business date parsing and date arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    datediff,
    lit,
    substring,
    trunc,
    try_to_timestamp,
    when,
)

from coverledger.functions import ColumnOrName, as_column

# yyyy-MM-dd from year 1, optionally followed by a space or T and HH:mm:ss. A plain cast would also
# accept "2024", "2024-1-5" and padded text.
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a date in ISO format or one of ``formats``; null if none matches."""
    return _parse_datetime(as_column(text), "date", formats)


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` like :func:`parse_date`, but keep the time of day."""
    return _parse_datetime(as_column(text), "timestamp_ntz", formats)


def _parse_datetime(text: Column, data_type: str, formats: Sequence[str]) -> Column:
    iso_value = when(text.rlike(_ISO_PATTERN), text.try_cast(data_type))
    fallbacks = [try_to_timestamp(text, lit(fmt)).cast(data_type) for fmt in formats]
    return coalesce(iso_value, *fallbacks)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, the format of stored high-water marks."""
    return substring(as_column(timestamp).cast("string"), 1, 19)


def timestamp_literal(value: date | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in days."""
    return datediff(end, start).cast("bigint")


def days_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return days_between(start, end) + 1


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def period_label(date_col: ColumnOrName, pattern: str) -> Column:
    """Format a date as a partition label, e.g. ``2024-03`` for ``yyyy-MM``; ``undated`` if null."""
    return coalesce(date_format(date_col, pattern), lit("undated"))
