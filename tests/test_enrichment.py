"""Tests for enrichment retries, backoff and caching, using a fake service that records calls."""

import json
from collections import Counter
from datetime import datetime

import pytest

from coverledger.jobs import JOBS
from coverledger.operators import enrichment
from coverledger.operators.enrichment import (
    Enricher,
    FixedReplyProvider,
    ServiceProvider,
)
from tests.support import make_df, rows_of, write_tables


@pytest.fixture
def service(tmp_path):
    """Return a fake provider and a function that returns its call count per key.

    A key such as "2" fails that many times, alternating between a timeout and an HTTP 503.
    """
    calls_file = tmp_path / "calls"
    calls_file.touch()

    def fetch(key):
        with calls_file.open("a") as file:
            file.write(f"{key}\n")
        attempt = calls_file.read_text().split().count(key)
        if attempt > int(key):
            return 200, json.dumps({"sample_response": {"industry": f"call {attempt}"}})
        if attempt % 2:
            raise TimeoutError(key)
        return 503, None

    return ServiceProvider(fetch, concurrency=2), lambda: Counter(
        calls_file.read_text().split()
    )


@pytest.fixture(autouse=True)
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr(enrichment, "sleep", delays.append)
    return delays


def make_companies_df(spark, *keys):
    return make_df(spark, [(key,) for key in keys], "company_ein string")


def test_retries_stop_on_success_or_after_three_attempts(spark, service, pauses):
    provider, get_call_counts = service
    resolved_df = Enricher(provider).resolve(make_companies_df(spark, "0", "2", "3"))
    assert rows_of(resolved_df.drop("revenue", "headcount")) == [
        ("0", 1, True, 0.0, "call 1"),
        ("2", 3, True, 1.5, "call 3"),
        ("3", 3, False, 1.5, None),
    ]
    assert get_call_counts() == {"0": 1, "2": 3, "3": 3}
    assert pauses == [0.5, 1.0]


def test_each_distinct_key_is_fetched_once(spark, service, pauses):
    provider, get_call_counts = service
    enriched_df = (
        Enricher(provider)
        .enrich(make_companies_df(spark, "0", "0", None))
        .select("industry")
    )
    assert (
        rows_of(enriched_df)
        == rows_of(enriched_df)
        == [(None,), ("call 1",), ("call 1",)]
    )
    assert get_call_counts() == {"0": 1}
    assert pauses == []


def test_only_successes_are_cached(spark, store, service):
    provider, get_call_counts = service
    with store.commit() as txn:
        Enricher(provider).update_cache(txn, make_companies_df(spark, "0", "4"))
    with store.commit() as txn:
        resolved_df = Enricher(provider).resolve_cached(
            txn, make_companies_df(spark, "0", "4", "9")
        )
    assert rows_of(resolved_df.select("outcome", "attempts", "industry")) == [
        ("cached", 0, "call 1"),
        ("failed", 3, None),
        ("fetched", 2, "call 5"),
    ]
    assert get_call_counts() == {"0": 1, "4": 5, "9": 3}
    assert rows_of(store.read(enrichment.CACHE_TABLE).select("company_ein")) == [
        ("0",),
        ("4",),
    ]


def test_enrich_cached_job_calls_service_provider(spark, tmp_path, service):
    provider, get_call_counts = service
    rows = [{"company_ein": key, "received_at": datetime(2023, 1, 1)} for key in "04"]
    data_dir = write_tables(tmp_path, employees_raw=[*rows, {"company_ein": "1"}])
    result_df = JOBS["enrich_cached"](spark, data_dir, enricher=Enricher(provider))
    expected = [("0", "cached", 1), ("1", "fetched", 2), ("4", "fetched", 5)]
    assert rows_of(result_df.select("company_ein", "outcome", "calls")) == expected
    assert get_call_counts() == {"0": 1, "1": 2, "4": 5}


def test_etl_reuses_enrichment_cache_across_runs(spark, tmp_path, store, service):
    provider, get_call_counts = service
    options = {
        "output_dir": store.root,
        "enricher": Enricher(provider),
        "use_cache": True,
    }
    rows = [{"company_ein": "0", "start_date": f"202{year}-01-01"} for year in range(2)]
    for source_rows in (rows[:1], rows):
        tables = dict.fromkeys(["plans_raw", "claims_raw", "company_lookup"], [])
        data_dir = write_tables(tmp_path, employees_raw=source_rows, **tables)
        JOBS["employee_etl"](spark, data_dir, **options)
    assert rows_of(store.read("clean_data").select("industry")) == [("call 1",)] * 2
    assert get_call_counts() == {"0": 1}


def test_fixed_reply_provider_supports_custom_key_column(spark):
    provider = FixedReplyProvider(
        '{"sample_response": {"industry": "Tea", "headcount": "7"}}'
    )
    df = make_df(spark, [("a.example",)], "domain string")
    assert rows_of(Enricher(provider, key="domain").enrich(df)) == [
        ("a.example", "Tea", None, "7")
    ]
