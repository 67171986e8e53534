"""Tests for scalar column expressions. All email addresses and numbers are synthetic."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from coverledger.functions import csv_text, dates, identifiers, json_text, numbers, text
from tests.support import make_df, rows_of


def apply(spark, function, inputs):
    df = make_df(spark, list(enumerate(inputs)), "no int, value string")
    return [result for _, result in rows_of(df.select("no", function("value")))]


INVALID_DATES = [
    None,
    "",
    "2024",
    "2024-1-5",
    "2024-02-30",
    "0000-01-01",
    " 2024-01-05",
]
INVALID_DATES += [
    "2024-01-05\n",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
    "2024-01-05T10:00:00Z",
]

CASES = {
    dates.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31T23:59:59": date(9999, 12, 31),
        **dict.fromkeys(INVALID_DATES),
    },
    dates.parse_timestamp: {
        "2024-01-05": datetime(2024, 1, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(INVALID_DATES),
    },
    identifiers.is_valid_email: {
        **dict.fromkeys(["a@b.c", "a@b.c@d", "a b@c.d"], True),
        **dict.fromkeys(
            [None, "", "a@b", "a@@b.c", "@a@b.c", "a@b.", "x@\na@b.c"], False
        ),
    },
    identifiers.email_domain: {
        "a@B.c": "B.c",
        "a@b@c": "b",
        "a@": "",
        "a": None,
        None: None,
    },
    identifiers.standard_ein: {
        **dict.fromkeys(["01-2345678", "012345678", " 0-12 345678 "], "01-2345678"),
        **dict.fromkeys(
            [None, "01-234567", "01-23456789", "01-2345678\n", "٠1-2345678"]
        ),
    },
    identifiers.ein_format: {
        None: "missing",
        "01-2345678": "standard",
        "012345678": "digits_only",
        "01 2345678": "misformatted",
        "none": "invalid",
    },
    text.safe_name: {
        "Plan Type": "Plan_Type",
        "cost ($)": "cost_",
        "Région n°": "Région_n_",
    },
    text.without_filler: {
        " N/A ": None,
        "": None,
        " Nan Goldin ": "Nan Goldin",
        "\t": "\t",
    },
    text.parse_flag: {"YES": True, "1": True, "n": False, "maybe": None, None: None},
    numbers.parse_id: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        " 1": None,
    },
    numbers.parse_amount: {
        "-12.5": Decimal("-12.50"),
        **dict.fromkeys(["1.234", "1.", ".5", "+1", "1e3", "$1", "1" * 17]),
    },
    numbers.value_type: {
        **dict.fromkeys([" +7 ", "9" * 30], numbers.INTEGER),
        **dict.fromkeys(["1.", ".5", "-1e+3"], numbers.REAL),
        **dict.fromkeys(["1_000", "1d", "NaN", " ", "1\n", "."], numbers.TEXT),
        "": None,
    },
    numbers.storage_type: {str(2**63 - 1): numbers.INTEGER, str(2**63): numbers.TEXT},
    csv_text.split_fields: {
        "": [""],
        "a,,": ["a", "", ""],
        '"a,b","say ""hi""","",c\\': ["a,b", 'say "hi"', "", "c\\"],
        '""""': ['"'],
        **dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"""']),
    },
    csv_text.is_blank_line: {
        "": True,
        ',"",': True,
        " ": False,
        '""""': False,
        '","': False,
    },
    json_text.is_string_map: {
        **dict.fromkeys(["{}", ' {"a": null, "a": "\\u00fc\\n"}\n'], True),
        **dict.fromkeys(
            [None, "", "[]", '{"a": 1}', '{"a": "b",}', '{"a": "b"} x'], False
        ),
        **dict.fromkeys(
            ["{'a': 'b'}", '{"a": "\\q"}', '{"a": "\t"}', '{"a": {}}'], False
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_functions(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_extra_date_formats_are_tried_after_iso(spark):
    actual = apply(
        spark,
        lambda value: dates.parse_date(value, ["MM/dd/yyyy", "yyyyMMdd"]),
        ["2024-03-04", "03/04/2024", "20240304", "13/04/2024"],
    )
    assert actual == [date(2024, 3, 4)] * 3 + [None]


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    # These payloads are deliberately malformed.
    malformed = [None, "", '{"a": "x"', '{"a": "x"} y', '{"a": "x"}]', '{"a": "x"}, {}']
    malformed += ['[{"a": "x"}]', '{"a": "x",}', '{"a": "x", "b": NaN}', "{'a': 'x'}"]
    malformed += ['{"a": "x"},{"_end_of_body":true}']
    schema = StructType([StructField("a", StringType())])
    payloads = ['\n{"b": [1], "a": "caf\\u00e9"} ', *malformed]
    actual = apply(
        spark, lambda payload: json_text.parse_object(payload, schema)["a"], payloads
    )
    assert actual == ["café"] + [None] * len(malformed)


def test_long_strings_are_processed_without_truncation(spark):
    line = ",".join(['"a ""b"", c"'] * 50_000)
    assert apply(spark, csv_text.split_fields, [line]) == [['a "b", c'] * 50_000]
    payload = json.dumps({f"d{i}": "\n" * 5 for i in range(50_000)})
    assert apply(spark, json_text.is_string_map, [payload, payload[:-1]]) == [
        True,
        False,
    ]


def test_split_fields_matches_stdlib_csv_reader(spark):
    fields = [
        "".join(chars)
        for length in range(3)
        for chars in product('a ,"\\é', repeat=length)
    ]
    records = [
        list(record) for width in (1, 2) for record in product(fields, repeat=width)
    ]

    def encode_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set('",a') else field
        )

    lines = [",".join(map(encode_field, record)) for record in records]
    expected = [record or [""] for record in csv.reader(lines)]
    assert apply(spark, csv_text.split_fields, lines) == expected == records


def test_surrogate_keys_do_not_collide_on_nulls_or_delimiters(spark):
    key_parts = [
        ("a", None),
        ("a", ""),
        (None, "a"),
        ("a|1:b", ""),
        ("a", "b"),
        ("ab", ""),
    ]
    keys_df = make_df(spark, key_parts, "x string, y string").select(
        identifiers.surrogate_key("x", "y")
    )
    assert len(set(rows_of(keys_df))) == len(key_parts)
