"""Normalization of names and free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, trim, when

from coverledger.functions import ColumnOrName, as_column

# Manually entered placeholders for missing values, in lowercase.
NULL_PLACEHOLDERS = (
    "",
    "-",
    "?",
    "n.a.",
    "n/a",
    "na",
    "nan",
    "none",
    "null",
    "unknown",
)

# Null markers exported by spreadsheets and data tools, in their original case.
EXPORTED_NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("yes", "y", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")


def safe_name(name: ColumnOrName) -> Column:
    """Replace each run of characters other than letters, numbers and ``_`` with one ``_``."""
    return regexp_replace(name, r"[^\p{L}\p{N}_]+", "_")


def null_if_in(text: ColumnOrName, null_values: Sequence[str]) -> Column:
    """Replace strings that exactly match one of ``null_values`` with null."""
    text = as_column(text)
    return when(~text.isin(*null_values), text)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return null_if_in(text, [""])


def without_filler(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and replace ``NULL_PLACEHOLDERS`` (case-insensitive) with null."""
    trimmed = trim(text)
    return when(~lower(trimmed).isin(*NULL_PLACEHOLDERS), trimmed)


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace each run of spaces with a single space."""
    return regexp_replace(text, " {2,}", " ")


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a case-insensitive boolean string; null if it is not recognized."""
    lowercased = lower(text)
    return when(lowercased.isin(*TRUE_VALUES), True).when(
        lowercased.isin(*FALSE_VALUES), False
    )


def all_blank(*cols: ColumnOrName) -> Column:
    """Return whether all of the columns are null or empty."""
    return concat_ws("", *cols) == ""
