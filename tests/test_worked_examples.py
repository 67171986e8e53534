"""Test jobs on small synthetic edge-case inputs against hand-calculated expected results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from coverledger.jobs import JOBS
from coverledger.schemas import CLAIM_SCHEMA, TABLE_SCHEMAS
from tests.support import RECEIVED_AT, csv_lines, rows_of, write_tables

EIN = "01-0000001"
CLAIM_HEADER = ",".join(CLAIM_SCHEMA.names)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        data_dir = write_tables(
            tmp_path, **{**dict.fromkeys(TABLE_SCHEMAS, []), **tables}
        )
        return rows_of(JOBS[job_name](spark, data_dir))

    return run_job


def claim(
    claim_id=None, ein="a", day=None, amount=None, kind=None, received=RECEIVED_AT
):
    return (
        claim_id,
        ein,
        day,
        None if amount is None else Decimal(amount),
        kind,
        received,
    )


def plan(carrier, start_date, end_date, ein="a", kind="t"):
    return ein, kind, carrier, start_date, end_date, RECEIVED_AT


def make_response_row(ein, attempt, status, industry):
    return ein, attempt, status, json.dumps({"sample_response": {"industry": industry}})


def day(day_number: int) -> datetime:
    return RECEIVED_AT + timedelta(days=day_number - 1)


def test_carrier_transitions(run):
    plans = [
        plan("A", "2024-01-01", "2024-01-10"),
        plan("A", "2024-01-11", "2024-01-20"),
        plan("A", "2024-01-22", "2024-01-25"),
        plan("B", "2024-01-26", "2024-01-28"),
        plan(None, "2024-01-26", "2024-01-28"),
        plan("C", "2024-03-01", "2024-02-01"),
    ]
    assert [row[2:] for row in run("carrier_transitions", plans_raw=plans)] == [
        (1, "A", date(2024, 1, 20), "A", date(2024, 1, 22), 1, False),
        (2, "A", date(2024, 1, 25), None, date(2024, 1, 26), 0, True),
        (3, None, date(2024, 1, 28), "B", date(2024, 1, 26), -3, True),
    ]


def test_extract_note_fields(run):
    notes = [
        ' Remote : YES; shift: 9:30 ;free text; : x; desk: 4; DESK:;\tCar:"0;paid:0',
        None,
    ]
    assert run(
        "extract_note_fields", employees_raw=[{"notes": note} for note in notes]
    ) == [
        (0, "\tcar", '"0', None),
        (0, "desk", None, None),
        (0, "paid", "0", False),
        (0, "remote", "YES", True),
        (0, "shift", "9:30", None),
    ]


def test_table_profile(run):
    result = run("table_profile", claims_raw=[claim(1, "", "never"), claim(None, None)])
    assert [row[1:] for row in result if row[0] == "claims_raw"] == [
        ("amount", 4, "decimal(18,2)", 2, 0),
        ("claim_id", 1, "bigint", 2, 1),
        ("claim_type", 5, "string", 2, 0),
        ("company_ein", 2, "string", 2, 1),
        ("received_at", 6, "timestamp_ntz", 2, 2),
        ("service_date", 3, "string", 2, 1),
    ]
    assert [row[4:] for row in result if row[0] != "claims_raw"] == [(0, 0)] * 15


def test_key_and_null_checks(run):
    claims = [
        claim(1, ""),
        claim(1, "", received=day(2)),
        claim(1, "b", amount=1),
        *[claim()] * 2,
    ]
    result = run("key_and_null_checks", claims_raw=claims)
    assert [row[1:] for row in result[:6]] == [
        ("no_duplicates", "*", 5, 2, False),
        ("not_null", "amount", 5, 4, False),
        ("not_null", "claim_id", 5, 2, False),
        ("not_null", "company_ein", 5, 0, True),
        ("not_null", "service_date", 5, 5, False),
        ("unique", "claim_id", 5, 2, False),
    ]
    assert [row[3:] for row in result[6:]] == [(0, 0, True)] * 11


def test_company_overview(run):
    result = run(
        "company_overview",
        employees_raw=[
            {"company_ein": "a", "person_id": person} for person in (1, 1, 2, None)
        ],
        plans_raw=[plan(name, None, None) for name in ("A", "A", None)]
        + [plan("B", "", "", "b")],
        claims_raw=[claim(1, "a", "2024-01-05", 10)] * 2
        + [claim(2, "a", "soon"), claim(3, None)],
        enrichment_replies=[
            make_response_row("a", 1, 500, "No"),
            make_response_row("a", 3, 200, "Tea"),
            make_response_row("b", 4, 200, "No"),
        ],
    )
    assert result == [
        ("a", 2, 3, 1, 3, 20, date(2024, 1, 5), "Tea", None, None),
        ("b", 0, 1, 1, 0, 0, None, None, None, None),
    ]


def test_industry_cost_per_employee(run):
    hires = [
        ("a", 1, "2024-01-31"),
        ("a", 1, "2024-02-01"),
        ("b", 1, "2024-02-01"),
        ("a", 2, "?"),
    ]
    result = run(
        "industry_cost_per_employee",
        employees_raw=[
            {"company_ein": e, "person_id": p, "start_date": d} for e, p, d in hires
        ],
        claims_raw=[claim(1, "a", "2024-01-01", 10)] * 2
        + [claim(2, "a", "2024-03-31", 5), claim(3, "c", "2024-03-01")],
        enrichment_replies=[
            make_response_row("a", 1, 200, "Tea"),
            make_response_row("b", 1, 200, "Tea"),
        ],
    )
    assert result == [
        (None, date(2024, 3, 1), 1, 0, 0, None),
        ("Tea", date(2024, 1, 1), 2, 20, 1, 20.0),
        ("Tea", date(2024, 3, 1), 1, 5, 2, 2.5),
    ]


def test_spikes_from_duplicates(run):
    earlier, later = "2024-01-01", "2024-03-31"
    false_spike = [claim(1, "a", earlier, 10), *[claim(2, "a", later, 30)] * 2]
    masked_spike = [*[claim(3, "b", earlier, 10)] * 2, claim(4, "b", later, 31)]
    null_id_claims = [claim(None, "c", earlier, 10), *[claim(None, "c", later, 30)] * 2]
    assert run(
        "spikes_from_duplicates", claims_raw=false_spike + masked_spike + null_id_claims
    ) == [
        ("a", date(2024, 3, 31), "raw", 10.0, 60.0),
        ("b", date(2024, 3, 31), "deduplicated", 10.0, 31.0),
    ]


def test_ein_inference_by_domain(run):
    rows = [
        ("x@d", None),
        ("@d@e", "1"),
        ("y@d", "2"),
        ("x@D", None),
        ("x@", "1"),
        ("x", None),
    ]
    employees = [{"email": email, "company_ein": ein} for email, ein in rows]
    assert run(
        "ein_inference_by_domain", employees_raw=employees, company_lookup=[("d", "1")]
    ) == [
        (None, None, 1, 0, 1, 0, 0),
        ("", None, 1, 0, 0, 0, 0),
        ("D", None, 1, 0, 1, 0, 0),
        ("d", "1", 3, 1, 0, 1, 1),
    ]


def test_csv_schema_contract_check(run):
    files = {
        "claims/broken": '"claim_id\n1',
        "claims/good": f"﻿{CLAIM_HEADER}\n1,,,,\n,,",
        "claims/odd": 'amount,amount,x,x,Claim_id\n1,2,3,4,5\n1\n1,2,3,4,"',
        "claims/reordered": ",".join(reversed(CLAIM_SCHEMA.names)),
        "other/ignored": "a",
    }
    assert run("csv_schema_contract_check", csv_lines=csv_lines(files)) == [
        ("claims/broken", 5, 0, 0, 1, False),
        ("claims/good", 0, 0, 0, 0, True),
        ("claims/odd", 4, 3, 2, 2, False),
        ("claims/reordered", 0, 0, 0, 0, False),
    ]


def test_csv_claims_ingest(run):
    lines = [
        '007, a,2024-02-29T10:00:00,-0.5,"x,""y"',
        "1" * 19 + ",,bad,,",
        "1,,2023-02-29,$1,",
    ]
    lines += ["1,,,1.234,", "1", ",,"]
    files = {"claims/a": "\n".join([CLAIM_HEADER, *lines]), "claims/b": "x\n1"}
    accepted, *rejected = run("csv_claims_ingest", csv_lines=csv_lines(files))
    assert accepted == (
        "claims/a",
        2,
        7,
        " a",
        date(2024, 2, 29),
        Decimal("-0.5"),
        'x,"y',
        None,
    )
    reasons = ["claim_id", "service_date", "amount", "malformed", "header"]
    assert [row[2:] for row in rejected] == [
        (*[None] * 5, reason) for reason in reasons
    ]


def test_plan_validation_errors(run):
    plans = [
        plan("one day", "2024-01-01 10:00:00", "2024-01-01", EIN, ""),
        *[plan("reversed", "2024-01-02", "2024-01-01", EIN)] * 2,
        plan("all wrong", "2024-1-1", None, f" {EIN}", None),
    ]
    assert [
        (row[2], *row[5:]) for row in run("plan_validation_errors", plans_raw=plans)
    ] == [
        ("all wrong", "company_ein", "Invalid EIN"),
        ("all wrong", "end_date", "Invalid date"),
        ("all wrong", "plan_type", "Missing value"),
        ("all wrong", "start_date", "Invalid date"),
        *[("reversed", "end_date", "End before start")] * 2,
    ]


def test_duplicate_claim_ids(run):
    claims = [
        claim(1),
        claim(1, received=day(3)),
        *[claim(2, amount=a) for a in (5, -1, None)],
    ]
    assert run(
        "duplicate_claim_ids", claims_raw=[*claims, claim(3), claim(), claim()]
    ) == [
        (1, 2, 1, day(1), day(3), None, None),
        (2, 3, 3, day(1), day(1), -1, 5),
    ]


def test_orphan_company_keys(run):
    result = run(
        "orphan_company_keys",
        claims_raw=[
            claim(1, ein) for ein in (EIN, "010000001 ", "010000001 ", "odd", None)
        ],
        plans_raw=[plan(None, None, None, "020000002")],
        company_lookup=[("a", EIN), ("b", EIN), ("c", None)],
        expected_counts=[("odd", None)],
    )
    assert result == [
        ("claims_raw", "010000001 ", 2, EIN),
        ("plans_raw", "020000002", 1, None),
    ]


def test_row_count_reconciliation(run):
    reassigned = [
        claim(1, "a", "2024-01-01", 9),
        claim(1, "b", "2024-01-01", 2, received=day(2)),
    ]
    tied = [
        claim(2, "a", "2024-01-01", 1),
        claim(2, "a", "never", 3),
        claim(2, "a", "never", 3),
    ]
    assert run(
        "row_count_reconciliation", claims_raw=[*reassigned, *tied, claim(None, None)]
    ) == [
        (None, 1, 1, 0, 0, 0, 0, 0),
        ("a", 4, 0, 3, 1, 0, 16, 0),
        ("b", 1, 0, 0, 0, 1, 2, 2),
    ]


def test_daily_volume_anomalies(run):
    def make_rows(day_29_count):
        return [
            {"received_at": day(n)} for n in [*range(1, 29)] * 10 + [29] * day_29_count
        ]

    tables = {
        "claims_raw": make_rows(100),
        "employees_raw": make_rows(99),
        "plans_raw": make_rows(1),
    }
    tables["plans_raw"].append({"received_at": day(58)})
    result = {
        (row[0], row[1]): row[2:] for row in run("daily_volume_anomalies", **tables)
    }
    assert len(result) == 29 + 29 + 58
    assert result["claims_raw", day(28).date()] == (10, None, "no_baseline")
    assert result["claims_raw", day(29).date()] == (100, 10.0, "jump")
    assert result["employees_raw", day(29).date()] == (99, 10.0, "normal")
    assert result["plans_raw", day(29).date()] == (1, 10.0, "drop")
    assert result["plans_raw", day(57).date()] == (0, 1 / 28, "drop")
    assert result["plans_raw", day(58).date()] == (1, 0.0, "no_baseline")


def test_rows_skipped_by_watermarks(run):
    batches = {
        1: ["bad"],
        2: ["2023-05-01", None],
        4: ["2023-05-01", "2023-05-01 00:00:01", ""],
    }
    claims = [
        claim(day=d, received=day(n)) for n, dates in batches.items() for d in dates
    ]
    assert run("rows_lost_to_marks", claims_raw=claims) == [
        ("claims", date(2024, 1, 1), None, 1, 0, 0),
        ("claims", date(2024, 1, 2), None, 2, 0, 0),
        ("claims", date(2024, 1, 4), datetime(2023, 5, 1), 1, 1, 1),
    ]


def test_partition_skew(run):
    days = ["bad"] + ["2024-01-01"] * 2 + ["2024-01-02"] * 6 + ["2024-01-03"] * 31
    assert [
        row[1:]
        for row in run("partition_skew", claims_raw=[claim(day=d) for d in days])
    ] == [
        (None, 1, 0.025, 0.25, False),
        (date(2024, 1, 1), 2, 0.05, 0.5, True),
        (date(2024, 1, 2), 6, 0.15, 1.5, True),
        (date(2024, 1, 3), 31, 0.775, 7.75, True),
    ]


def test_feed_comparison(run):
    old = [
        claim(1, EIN, "2023-02-02", 1),
        claim(1, "010000001", "2023-02-01", 2),
        claim(ein=None),
    ]
    new = [claim(1, EIN, "never", received=day(32))] * 3
    assert run("feed_comparison", claims_raw=old, claims_new_feed=new) == [
        ("claims_new_feed", date(2024, 2, 1), 3, 0, 2, 0, 0, None, 0),
        ("claims_raw", date(2024, 1, 1), 3, 1, 1, 2, 3, date(2023, 2, 1), 1),
    ]


def test_feed_claim_diff(run):
    cutover = datetime(2025, 9, 1)
    old = [
        claim(1, amount="-0.5"),
        claim(2, received=cutover),
        claim(3),
        claim(5, kind="x"),
    ]
    new = [claim(1, "A"), claim(4), claim(5), claim(5, kind="x"), claim(None)]
    assert run("feed_claim_diff", claims_raw=old, claims_new_feed=new) == [
        (1, "amount", "-0.50", None),
        (1, "company_ein", "a", "A"),
        (2, "dropped", None, None),
        (4, "added", None, None),
    ]


def test_arrival_delays(run):
    claims = [
        claim(day="2024-01-01 23:00:00", received=day(1 + delay))
        for delay in (-3, 7, 8, 366)
    ]
    assert [
        row[1:] for row in run("arrival_delays", claims_raw=[*claims, claim()])
    ] == [
        (0, 1, 3, 0.25),
        (7, 2, 2, 0.5),
        (30, 3, 1, 0.75),
        (90, 3, 1, 0.75),
        (365, 3, 1, 0.75),
    ]


def test_invalid_date_formats(run):
    plans = [plan(None, "03/04/2024", None), plan(None, "01/02/2025", "2024-02-30")]
    assert run(
        "invalid_date_layouts", plans_raw=plans, claims_raw=[claim(day="2024-02-29")]
    ) == [
        ("plans_raw", "end_date", None, 1, None),
        ("plans_raw", "end_date", "9999-99-99", 1, "2024-02-30"),
        ("plans_raw", "start_date", "99/99/9999", 2, "01/02/2025"),
    ]
