"""Email addresses, employer identification numbers (EINs) and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    md5,
    replace,
    split,
    substring,
    when,
)

from coverledger.functions import ColumnOrName, as_column

# Matched as a prefix. It only rejects clearly malformed addresses: spaces and trailing text are
# accepted.
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"


def is_valid_email(email: ColumnOrName, pattern: str = EMAIL_PATTERN) -> Column:
    """Return whether the address starts with a match of ``pattern``. False for null."""
    return coalesce(as_column(email).rlike(rf"\A(?:{pattern})"), lit(False))


def email_domain(email: ColumnOrName) -> Column:
    """Extract the text from the first ``@`` to the next one or the end. Null without an ``@``."""
    return get(split(email, "@", 3), 1)


def is_standard_ein(ein: ColumnOrName) -> Column:
    """Return whether the EIN is formatted exactly as ``NN-NNNNNNN``. False for null."""
    return coalesce(as_column(ein).rlike(r"\A\d{2}-\d{7}\z"), lit(False))


def standard_ein(ein: ColumnOrName) -> Column:
    """Normalize an EIN to ``NN-NNNNNNN``; null unless nine digits, ignoring spaces and hyphens."""
    digits = replace(replace(ein, lit("-")), lit(" "))
    hyphenated = concat_ws("-", substring(digits, 1, 2), substring(digits, 3, 7))
    return when(digits.rlike(r"\A\d{9}\z"), hyphenated)


def ein_format(ein: ColumnOrName) -> Column:
    """Classify an EIN's format as missing, standard, digits_only, misformatted or invalid."""
    ein = as_column(ein)
    return (
        when(ein.isNull(), "missing")
        .when(is_standard_ein(ein), "standard")
        .when(ein.rlike(r"\A\d{9}\z"), "digits_only")
        .when(standard_ein(ein).isNotNull(), "misformatted")
        .otherwise("invalid")
    )


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Compute a deterministic 128-bit hash of ``cols``.

    Each value is length-prefixed, so nulls, empty strings and strings containing the separator
    all produce different keys.
    """
    values = [as_column(col).cast("string") for col in cols]
    length_prefixed = [
        concat_ws(":", length(value).cast("string"), value) for value in values
    ]
    return md5(concat_ws("|", *length_prefixed))
