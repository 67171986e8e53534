"""Strict RFC 4180 parsing of individual CSV lines.

Spark's ``from_csv`` needs the column count in advance and silently repairs malformed quoting.
Uploads can have any number of columns, and their malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from coverledger.functions import ColumnOrName, as_column

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. Possessive
# quantifiers let a line of any length match without backtracking.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
# A field whose value contains no commas or quotes.
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
# A field of a well-formed line plus its delimiter. The capture group excludes the enclosing quotes.
_FIELD_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?+,'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_TEXT))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(_matches_fields(line, _SIMPLE_FIELD), split(replace(line, lit('"')), ","))
        .when(_matches_fields(line, _FIELD), transform(raw_fields, _unescape_quotes))
    )


def _matches_fields(line: Column, field_pattern: str) -> Column:
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))


def opens_quote(line: ColumnOrName) -> Column:
    """Return whether the line is a valid start of a record and ends inside a quoted value."""
    return as_column(line).rlike(rf"\A{_UNCLOSED_RECORD}\z")


def stays_quoted(line: ColumnOrName) -> Column:
    """Return whether a line that begins inside a quoted value is valid and also ends inside one."""
    return as_column(line).rlike(rf'\A{_QUOTED_TEXT}(?:",{_UNCLOSED_RECORD})?\z')


def closes_quote(line: ColumnOrName) -> Column:
    """Return whether a line that begins inside a quoted value is a valid end of the record."""
    return as_column(line).rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def is_blank_line(line: ColumnOrName) -> Column:
    """Return whether every field in the line is empty, regardless of the field count."""
    return as_column(line).rlike(r'\A(?:"")?+(?:,(?:"")?+)*+\z')


def strip_trailing_cr(line: ColumnOrName) -> Column:
    """Remove a single trailing carriage return."""
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_bom(line: ColumnOrName) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return regexp_replace(line, r"\A\uFEFF", "")
