"""Tests for cleaning rules, incremental loads and merges. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from coverledger.plans.employees.cleaner import (
    STRICT_RULES,
    Backfill,
    CleaningRules,
    EmployeeCleaner,
    Selection,
)
from coverledger.plans.etl.facts import load_claim_facts
from coverledger.plans.etl.history import load_history
from coverledger.plans.etl.incremental import IncrementalEtl
from coverledger.plans.etl.merges import apply_changes, build_initial_people
from tests.support import list_files, read_export, rows_of, table


def person(person_id, start_date="2022-01-01", **overrides):
    return {
        "person_id": person_id,
        "start_date": start_date,
        "email": "a@b.example",
        **overrides,
    }


def make_employee_sources(spark, *people):
    return {"employees": table(spark, "employees_raw", people)}


def clean(spark, rules, *people):
    employees_df = table(spark, "employees_raw", people)
    return EmployeeCleaner(rules=rules).clean(Selection.whole(employees_df))


@pytest.mark.parametrize(
    ("backfill", "expected"),
    [
        (Backfill.ANYONE, ["T1", "T1", "T1", "T3", "T3", "T2", "T2", None]),
        (Backfill.SAME_NAME, ["T1", None, "T1", "T2", "T3", None, "T2", None]),
        (Backfill.NOBODY, ["T1", None, "T1", None, "T3", None, "T2", None]),
    ],
)
def test_title_backfill(spark, backfill, expected):
    rows = [("x", "T1"), ("y", None), ("x", None), ("z", None)]
    rows += [(None, "T3"), (None, None), ("z", "T2"), ("w", None)]
    people = [person(1, full_name=name, title=title) for name, title in rows]
    cleaned_df = clean(spark, CleaningRules(backfill=backfill), *people).select(
        "row_id", "title"
    )
    assert rows_of(cleaned_df) == list(enumerate(expected))


def test_dropping_rows_does_not_renumber_row_ids(spark):
    people = [
        person(1),
        person(1),
        person(2, email="broken"),
        person(3, "soon"),
        person(4),
    ]
    assert clean(spark, CleaningRules(), *people).count() == 5
    strict_df = clean(spark, STRICT_RULES, *people)
    assert rows_of(strict_df.select("row_id", "person_id")) == [(0, 1), (4, 4)]


def test_rules_support_custom_date_formats_and_email_pattern(spark):
    rules = CleaningRules(
        drop_invalid=True, email_pattern=r"\S+@\S+$", date_formats=["MM/dd/yyyy"]
    )
    cleaned_df = clean(
        spark, rules, person(1, "03/04/2024"), person(2, email="a b@c.example")
    )
    assert rows_of(cleaned_df.select("person_id", "start_date")) == [
        (1, datetime(2024, 3, 4))
    ]


def test_run_loads_only_rows_after_watermark(spark, store):
    etl = IncrementalEtl(store, EmployeeCleaner())
    initial_rows = [person(1, "2022-06-01", email=None)]
    etl.run(make_employee_sources(spark, *initial_rows))
    added_rows = [person(2, "2022-05-31"), person(3, "2022-06-01"), person(4, "bad")]
    run = etl.run(
        make_employee_sources(
            spark,
            *initial_rows,
            *added_rows,
            person(5, "2022-06-01 00:00:01", email="?"),
        )
    )

    assert rows_of(etl.clean_data().select("row_id", "person_id")) == [(0, 1), (4, 5)]
    assert etl.marks() == {"employees": "2022-06-01 00:00:01"}
    increment = run.increments["employees"]
    assert (increment.rows_new, increment.rows_old, increment.rows_undated) == (1, 3, 1)
    _, errors = read_export(f"{store.root}/validation_errors.csv")
    assert errors == [["4", "email", "Invalid email"]]


def test_run_without_new_rows_writes_nothing(spark, store):
    etl = IncrementalEtl(store, EmployeeCleaner())
    sources = make_employee_sources(spark, person(1))
    etl.run(sources)
    files_before = list_files(store.root)
    assert etl.run(sources).skipped
    assert list_files(store.root) == files_before


def test_plans_only_increment_advances_plans_watermark_and_clears_errors(spark, store):
    etl = IncrementalEtl(store, EmployeeCleaner())
    sources = make_employee_sources(spark, person(1, email=None))
    etl.run(sources)
    etl.run(
        {**sources, "plans": table(spark, "plans_raw", [{"start_date": "2023-02-03"}])}
    )
    assert etl.marks() == {
        "employees": "2022-01-01 00:00:00",
        "plans": "2023-02-03 00:00:00",
    }
    header = ["row_id", "field", "error_reason"]
    assert read_export(f"{store.root}/validation_errors.csv") == (header, [])


def test_rows_with_invalid_dates_set_no_watermark_and_are_not_duplicated(spark, store):
    etl = IncrementalEtl(store, EmployeeCleaner(), keep_sources=True)
    for _ in range(2):
        etl.run(make_employee_sources(spark, person(1, "never")))
    assert etl.marks() == {"employees": None}
    assert etl.clean_data().count() == store.read("employees_history").count() == 1


def test_uncommitted_run_is_not_visible_and_can_be_retried(spark, store):
    etl = IncrementalEtl(store, EmployeeCleaner())
    etl.run(make_employee_sources(spark, person(1)))
    updated_sources = make_employee_sources(
        spark, person(1), person(2, "2022-02-01", email=None)
    )
    etl.write_data(updated_sources)
    assert etl.clean_data().count() == 1
    assert read_export(f"{store.root}/validation_errors.csv")[1] == []
    assert etl.marks() == {"employees": "2022-01-01 00:00:00"}
    etl.run(updated_sources)
    assert rows_of(etl.clean_data().select("person_id")) == [(1,), (2,)]
    assert len(read_export(f"{store.root}/validation_errors.csv")[1]) == 1


def test_merge_key_upserts_instead_of_appending(spark, store):
    etl = IncrementalEtl(store, EmployeeCleaner(), merge_key="person_id")
    initial_rows = [
        person(1, title="Clerk"),
        person(2, title="Buyer"),
        person(None, title="Guest"),
    ]
    initial_rows.append(person(3, "2020-01-01", title="Owner"))
    etl.run(make_employee_sources(spark, *initial_rows))
    etl.set_marks({})
    etl.run(make_employee_sources(spark, *initial_rows))
    files_before = set(etl.clean_data().inputFiles())
    added_rows = [
        person(1, "2023-01-01", title="Chief"),
        person(4, "2023-01-01", title="Cook"),
    ]
    run = etl.run(make_employee_sources(spark, *initial_rows, *added_rows))

    actual = rows_of(
        etl.clean_data().select("person_id", "title", "first_run", "last_run")
    )
    assert actual == [
        (1, "Chief", 1, 3),
        (2, "Buyer", 1, 2),
        (3, "Owner", 1, 2),
        (4, "Cook", 3, 3),
    ]
    assert (run.inserted, run.updated) == (1, 1)
    assert rows_of(store.read("clean_data_quarantine").select("title")) == [("Guest",)]
    (unchanged_file,) = files_before & set(etl.clean_data().inputFiles())
    assert "start_year=2020" in unchanged_file
    with pytest.raises(ValueError, match="merge key"):
        IncrementalEtl(store, EmployeeCleaner()).run(
            make_employee_sources(spark, *initial_rows)
        )


def test_null_tokens_are_treated_as_null_only_when_configured(spark):
    people = [
        person(1, full_name="x", title="Clerk"),
        person(2, full_name="x", title="NA"),
    ]
    for null_tokens, expected_title in [((), "NA"), (("NA",), "Clerk")]:
        cleaned_df = clean(spark, CleaningRules(null_words=null_tokens), *people)
        assert rows_of(cleaned_df.select("person_id", "title")) == [
            (1, "Clerk"),
            (2, expected_title),
        ]


def test_claims_received_at_watermark_are_loaded_once(spark, store):
    def load_claims(*claims):
        rows = [{"claim_id": claim_id, "service_date": day} for claim_id, day in claims]
        load_claim_facts(store, table(spark, "claims_raw", rows))
        return rows_of(
            store.read("fact_claims").select("claim_id", "service_month", "batch_id")
        )

    # All rows share one received_at, so the greatest service_date string breaks ties,
    # even if it is not a valid date.
    first_batch = [(1, "2022-01-05"), (3, "2022-01-05"), (4, "soon"), (None, None)]
    second_batch = [
        *first_batch,
        (2, "2022-02-05"),
        (3, "2022-03-05"),
        (4, "2022-04-05"),
        (None, None),
    ]
    load_claims(*first_batch)
    expected = [
        (1, "2022-01", 1),
        (2, "2022-02", 2),
        (3, "2022-03", 2),
        (4, "undated", 1),
    ]
    assert load_claims(*second_batch) == expected
    files_before = list_files(store.root)
    assert (
        load_claims(*second_batch) == expected
        and list_files(store.root) == files_before
    )
    assert store.read("fact_claims_quarantine").count() == 2


def test_claim_moves_partition_when_service_date_changes(spark, store):
    def make_claim(claim_id, service_date, received_year):
        return (
            claim_id,
            "01-0000001",
            service_date,
            Decimal(1),
            None,
            datetime(received_year, 1, 1),
        )

    claims = [
        make_claim(1, "2022-01-05", 2023),
        make_claim(2, "2022-02-05", 2023),
        make_claim(None, None, 2023),
    ]
    load_claim_facts(store, table(spark, "claims_raw", claims))
    initial_files = set(store.read("fact_claims").inputFiles())
    corrected_df = table(
        spark, "claims_raw", [*claims, make_claim(1, "2022-03-05", 2024)]
    )
    load_claim_facts(store, corrected_df)

    facts_df = store.read("fact_claims")
    assert rows_of(
        facts_df.select("claim_id", "service_date", "service_month", "batch_id")
    ) == [
        (1, date(2022, 3, 5), "2022-03", 2),
        (2, date(2022, 2, 5), "2022-02", 1),
    ]
    assert len(initial_files & set(facts_df.inputFiles())) == 1
    assert store.read("fact_claims_quarantine").count() == 1
    files_before = list_files(store.root)
    load_claim_facts(store, corrected_df)
    assert list_files(store.root) == files_before


def test_apply_changes_handles_duplicate_and_out_of_order_changes(spark, store):
    def apply_change(change_id, year, title, person_id=1):
        change = {"change_id": change_id, "person_id": person_id, "title": title}
        changes_df = table(
            spark, "employee_changes", [{**change, "updated_at": datetime(year, 1, 1)}]
        )
        return rows_of(apply_changes(store, changes_df).select("title", "merge_action"))

    store.replace(
        "people",
        build_initial_people(make_employee_sources(spark, person(1))["employees"]),
    )
    assert apply_change(2, 2024, "Chief") == [("Chief", "updated")]
    rows_before = rows_of(store.read("people"))
    assert apply_change(4, 2025, "Nobody", person_id=None) == [("Chief", "kept")]
    assert apply_change(4, 2025, "Nobody", person_id=None) == [("Chief", "kept")]
    assert apply_change(2, 2024, "Chief") == [("Chief", "kept")]
    assert apply_change(3, 2023, "Clerk") == [("Chief", "kept")]
    assert rows_of(store.read("people")) == rows_before
    assert rows_of(store.read("people_quarantine").select("change_id")) == [(4,)]


def test_late_arriving_change_turns_noop_change_into_new_version(spark, store):
    def load_changes(*changes):
        rows = [
            {
                "change_id": change_id,
                "person_id": person_id,
                "title": title,
                "updated_at": datetime(year, 1, 1),
            }
            for change_id, person_id, title, year in changes
        ]
        employees_df = table(
            spark, "employees_raw", [{"person_id": 1, "title": "Clerk"}]
        )
        load_history(store, employees_df, table(spark, "employee_changes", rows))
        return rows_of(
            store.read("employee_history").selectExpr(
                "version_no",
                "title",
                "year(valid_from)",
                "year(valid_to)",
                "is_current",
            )
        )

    initial_changes = [(1, 1, "Clerk", 2024), (2, None, "Nobody", 2024)]
    assert load_changes(*initial_changes) == [(1, "Clerk", None, None, True)]
    late_changes = [
        (3, 1, "Cook", 2023),
        (4, 1, "Chief", 2023),
        (2, None, "Nobody", 2024),
    ]
    assert load_changes(*late_changes) == [
        (1, "Clerk", None, 2023, False),
        (2, "Chief", 2023, 2024, False),
        (3, "Clerk", 2024, None, True),
    ]
    files_before = list_files(store.root)
    load_changes(*late_changes)
    assert list_files(store.root) == files_before
    assert store.read("employee_history_quarantine").count() == 1
