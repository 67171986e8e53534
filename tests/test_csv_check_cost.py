"""Test that CSV validation avoids shuffling lines and generates JIT-compilable code."""

import re

import pytest

from coverledger.functions.csv_text import split_fields
from coverledger.operators.csv_records import validate_lines
from coverledger.schemas import EMPLOYEE_SCHEMA
from coverledger.session import session_settings
from coverledger.sources.deliveries import PLAIN_NUMBER_PARSERS, Delivery
from coverledger.sources.scratch import materialize
from tests.support import make_df, collect_stage_metrics

NUM_LINES = 20_000
# The JVM does not JIT-compile methods whose bytecode exceeds this size; they run interpreted.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def lines(spark):
    line_expr = f"if(id = 0, '{','.join(EMPLOYEE_SCHEMA.names)}', concat(id, ',a,b,c,d,e,f')) AS line_text"
    return materialize(
        spark.range(NUM_LINES).selectExpr(
            "'a.csv' AS file_name", "id AS line_no", line_expr
        )
    )


def test_header_join_does_not_shuffle_lines(spark, lines):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        stages = collect_stage_metrics(spark, lambda: Delivery("employees_raw", lines))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < NUM_LINES / 20


def test_validation_codegen_stays_under_jit_limit(spark, lines, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validate_lines(lines, EMPLOYEE_SCHEMA, PLAIN_NUMBER_PARSERS).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_splits_mixed_quoted_and_unquoted_fields(spark):
    expected = {
        '"a",b,"",': ["a", "b", "", ""],
        '",",,"""",b,"\n"': [",", "", '"', "b", "\n"],
        '"a""b","a"",""b"': ['a"b', 'a","b'],
        '"a",b"': None,
    }
    lines_df = make_df(spark, [(line,) for line in expected], "line string")
    assert dict(lines_df.select("line", split_fields("line")).collect()) == expected
