"""Exact monetary totals, ratios, and numeric parsing and type inference for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, length, lit, try_divide, when
from pyspark.sql.types import DecimalType

from coverledger.functions import ColumnOrName, as_column
from coverledger.schemas import AMOUNT_TYPE

# Money is summed as decimals, so that a total does not depend on how rows are partitioned.
MONEY_TOTAL = DecimalType(28, 2)

# Inferred types, from narrowest to widest, mapped to their Spark SQL types.
SPARK_TYPES = {"INTEGER": "bigint", "REAL": "double", "TEXT": "string"}
INTEGER, REAL, TEXT = range(len(SPARK_TYPES))

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *\z"
_REAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total_cost(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return ``(after - before) / before``, where 2.5 means 250%. Null unless ``before > 0``."""
    before = as_column(before)
    return when(before > 0, safe_divide(as_column(after) - before, before))


def percent_difference(expected: ColumnOrName, observed: ColumnOrName) -> Column:
    """Return the absolute difference between two counts as a percentage of ``expected``.

    Null if ``expected`` is 0 or null. The result is a decimal, so that rounding ties and threshold
    boundaries are exact.
    """
    expected = as_column(expected).cast("decimal(19,0)")
    return try_divide(F.abs(as_column(observed) - expected) * 100, expected)


def parse_id(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint; null otherwise."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount in plain notation with up to two decimals, e.g. ``-12.5``; null otherwise."""
    text = as_column(text)
    return when(text.rlike(r"\A-?\d{1,16}(?:\.\d{1,2})?\z"), text.try_cast(AMOUNT_TYPE))


def value_type(text: ColumnOrName) -> Column:
    """Infer the narrowest of INTEGER, REAL and TEXT that fits the string; null if it is empty.

    A column's type is the ``max`` of its value types.
    """
    text = as_column(text)
    numeric_type = when(text.rlike(_INTEGER_PATTERN), INTEGER).otherwise(REAL)
    return when(text.rlike(_REAL_PATTERN), numeric_type).when(text != "", TEXT)


def storage_type(text: ColumnOrName) -> Column:
    """Like :func:`value_type`, but infer TEXT for integers over 64 bits to avoid precision loss."""
    text = as_column(text)
    overflows = (
        (length(text) > 18)
        & text.rlike(_INTEGER_PATTERN)
        & text.try_cast("long").isNull()
    )
    return when(overflows, TEXT).otherwise(value_type(text))


def type_name(type_code: ColumnOrName) -> Column:
    """Return the name of a :func:`value_type` code, defaulting to TEXT for null."""
    return get(lit(list(SPARK_TYPES)), coalesce(type_code, lit(TEXT)))
