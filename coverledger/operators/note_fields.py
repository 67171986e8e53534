"""Parse semicolon-delimited ``name: value`` pairs from free text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline,
    instr,
    lit,
    lower,
    ltrim,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
)

from coverledger.functions.text import null_if_empty


def explode_fields(df: DataFrame, text_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Explode into one row per field: ``keep_cols``, lowercase ``field_name`` and ``field_value``.

    If a name repeats in a text, its last value is kept. Empty values become null. Needs no shuffle.
    """
    fields = col("_fields")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~get(fields, index + 1)["field_name"].eqNullSafe(field["field_name"])

    return (
        df.select(*keep_cols, sort_array(parse_fields(text_col)).alias("_fields"))
        .select(*keep_cols, inline(F.filter(fields, is_last_occurrence)))
        .drop("_piece_no")
    )


def get_field_value(fields_col: str, name: str) -> Column:
    """Return the last value for ``name`` in an array column built by :func:`parse_fields`."""
    matches = F.filter(fields_col, lambda field: field["field_name"] == name)
    return try_element_at(matches, lit(-1))["field_value"]


def parse_fields(text_col: str) -> Column:
    """Parse text into an array of ``field_name`` and ``field_value`` structs, preserving order."""

    def parse_pair(pair: Column, index: Column) -> Column:
        value = substr(pair, instr(pair, ":") + 1)
        return struct(
            lower(trim(substring_index(pair, ":", 1))).alias("field_name"),
            index.alias("_piece_no"),
            null_if_empty(trim(value)).alias("field_value"),
        )

    pairs = F.filter(split(text_col, ";"), lambda token: instr(ltrim(token), ":") > 1)
    return transform(pairs, parse_pair)
