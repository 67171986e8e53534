"""Strict JSON parsing.

On its own, ``from_json`` accepts single quotes, ignores content after the first value and coerces
numbers to strings. A malformed document must yield null instead of a partial result.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from coverledger.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it cannot collide with a key in the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null){_SPACE}"
_STRING_MAP = (
    rf"\A{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?\}}{_SPACE}\z"
)


def parse_object(body: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object into a struct; null unless the entire body is a single valid object."""
    # Parse the body as the first element of an array. The sentinel is the second element only if
    # nothing but whitespace follows the object.
    elements = from_json(
        concat(lit("["), as_column(body), lit(f',{{"{_END_SENTINEL}":true}}]')),
        ArrayType(StructType([*schema, StructField(_END_SENTINEL, BooleanType())])),
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(parsed: Column) -> Column:
        return when(
            get(parsed, 1)[_END_SENTINEL], get(parsed, 0).dropFields(_END_SENTINEL)
        )

    # Binding the array to a lambda variable keeps Spark from reparsing it for each reference.
    return get(transform(array(elements), extract_if_valid), 0)


def is_string_map(body: ColumnOrName) -> Column:
    """Return whether the body is one JSON object of only string or null values. False for null."""
    return coalesce(as_column(body).rlike(_STRING_MAP), lit(False))


def explode_string_map(body: ColumnOrName) -> Column:
    """Explode a JSON object into (position, key, value) rows, preserving duplicate keys."""
    return posexplode(from_json(body, "map<string,string>", _STRICT_JSON_OPTIONS))
