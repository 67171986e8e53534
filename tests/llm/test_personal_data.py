"""Test PII detection and masking. All addresses and numbers are synthetic or public test values."""

import re
import time
from random import Random

from coverledger.llm.personal_data import (
    CORE_RECOGNIZERS,
    find_personal_data,
    mask_spans,
)
from tests.llm.corpora import generate_edge_case_rows, documents
from tests.support import rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def core_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d] for d in digits[1::2]
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


def find_spans(spark, texts, **options):
    result_df = find_personal_data(documents(spark, enumerate(texts)), **options)
    return [row.spans for row in result_df.orderBy("doc_id").select("spans").collect()]


def test_core_spans_match_reference_patterns_in_any_context(spark):
    fragments = [
        *"ab@..+-_ ()é😀٣0127",
        "255.",
        "256.",
        "1.",
        "0001",
        "4111 1111",
        "x@y.z",
        "+4930",
    ]
    fragments += [" version ", " order ", " ssh ", " total "]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += ["".join(rng.choices(fragments[12:], k=40)) for _ in range(1500)] + [
        "a@b.c_d@e.f"
    ]
    expected = list(map(core_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_PATTERNS]
        for spans in find_spans(spark, texts)
    ]
    assert actual == expected


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "4111 1111 1111 1112": [],
        "VISA: 4111-1111-1111-1111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.5)],
        "to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "078-05-1120": [],
        "my SSN is 078-05-1120": [("ssn", 0.7)],
        "my SSN is 666-05-1120": [],
        "SSN" + " far" * 12 + " 078-05-1120": [],
        "(202) 555-0143": [],
        "Call (202) 555-0143": [("local_phone", 0.7)],
        "Call +1 (202) 555-0143": [("phone", 1.0)],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": [("ipv6", 0.7)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in find_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases
    high_confidence_spans = find_spans(
        spark, ["version 1.2.3.4", "host 1.2.3.4"], min_score=0.6
    )
    assert list(map(len, high_confidence_spans)) == [0, 1]


def test_repetitive_input_avoids_catastrophic_backtracking(spark):
    prefixes = [
        unit * 200_000 for unit in ("a", "1", "1 ", "a@", "1.", "a.", "+1", "A1", "a:")
    ]
    texts = [f"{prefix} and x@example.com, 10.0.0.1" for prefix in prefixes]
    start_time = time.monotonic()
    actual = find_spans(spark, texts)
    assert all(
        [span.kind for span in spans[-2:]] == ["email", "ip"] for spans in actual
    )
    assert time.monotonic() - start_time < 60


def test_overlapping_spans_are_masked_once(spark):
    rows = [
        (1, "😀 mail 10.0.0.1@example.com or +44 20 7946 0000."),
        (2, "nothing"),
        (3, None),
    ]
    masked_df = mask_spans(find_personal_data(documents(spark, rows), CORE_RECOGNIZERS))
    expected = [(1, "😀 mail <email> or <phone>."), *rows[1:]]
    assert rows_of(masked_df.select("doc_id", "text")) == expected


def test_detection_preserves_input_rows(spark):
    for rows in ([], generate_edge_case_rows()):
        docs_df = documents(spark, rows)
        result_df = find_personal_data(docs_df)
        assert rows_of(result_df.drop("spans")) == rows_of(docs_df.drop("spans"))
        assert rows_of(result_df.select("spans")) == [([],)] * len(rows)
