"""Fetch company attributes from an unreliable service, with retries, backoff and caching.

Keys are deduplicated before any call. Each attempt is one pass over all pending keys, so the job
backs off once per attempt instead of once per failure.
"""

from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pandas_udf, when
from pyspark.sql.types import StringType, StructField, StructType

from coverledger.functions.json_text import parse_object
from coverledger.functions.numbers import zero_if_null
from coverledger.operators.joins import join_lookup
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft

# The service responds with a status code and a JSON body that nests the attributes under one key.
SUCCESS = 200
PAYLOAD = "sample_response"
ATTRIBUTES = ("industry", "revenue", "headcount")

CACHE_TABLE = "enrichment_cache"

_BODY = StructType(
    [
        StructField(
            PAYLOAD,
            StructType([StructField(name, StringType()) for name in ATTRIBUTES]),
        )
    ]
)


@dataclass(frozen=True)
class Attempt:
    """One attempt at the values of the ``key`` column, with its ``number`` and backoff delay."""

    key: str
    number: int
    wait_seconds: float


class Provider(Protocol):
    """Interface for making one service call per key for a batch of keys."""

    def call(self, requests: DataFrame, attempt: Attempt) -> DataFrame:
        """Add ``status_code`` and ``body`` to ``requests``, which has one row per key.

        Keys that have already ``succeeded`` need no call, and their responses are ignored.
        """


@dataclass(frozen=True)
class ServiceProvider:
    """Calls ``fetch(key) -> (status_code, body)`` on the executors, ``concurrency`` at a time.

    An exception counts as a failed call. Responses are materialized before use, so downstream steps
    never repeat a call. A retried task does repeat its calls, so ``fetch`` must be idempotent.
    """

    fetch: Callable[[str], tuple[int | None, str | None]]
    concurrency: int = 32

    def call(self, requests: DataFrame, attempt: Attempt) -> DataFrame:
        fetch, key = self.fetch, attempt.key

        def safe_fetch(value):
            try:
                status_code, body = fetch(value)
            except Exception as error:
                return None, repr(error)
            return status_code, body

        @pandas_udf("status_code int, body string")
        def fetch_batch(values: pd.Series) -> pd.DataFrame:
            responses = [safe_fetch(value) for value in values]
            return pd.DataFrame(
                responses, columns=["status_code", "body"], dtype=object
            )

        pending = requests.where(~col("succeeded")).select(key)
        if attempt.wait_seconds and not pending.isEmpty():
            sleep(attempt.wait_seconds)
        response = fetch_batch.asNondeterministic()(key).alias("reply")
        responses = (
            pending.repartition(self.concurrency, key)
            .select(key, response)
            .select(key, "reply.*")
        )
        return requests.join(materialize(responses), key, "left")


@dataclass(frozen=True)
class RecordedReplies:
    """Replays recorded responses (key, ``attempt``, ``status_code``, ``body``) without waiting.

    A call with no recorded response fails.
    """

    replies: DataFrame

    def call(self, requests: DataFrame, attempt: Attempt) -> DataFrame:
        recorded = self.replies.where(col("attempt") == attempt.number).drop("attempt")
        return requests.join(recorded, attempt.key, "left")

    def after(self, calls: DataFrame, key: str) -> "RecordedReplies":
        """Return the recording advanced past each key's ``attempts`` in ``calls``."""
        joined = self.replies.join(calls.select(key, "attempts"), key, "left")
        attempt = col("attempt") - zero_if_null("attempts")
        return RecordedReplies(joined.withColumn("attempt", attempt).drop("attempts"))


@dataclass(frozen=True)
class FixedReplyProvider:
    """Returns the same body for every call, for test runs without the service."""

    body: str

    def call(self, requests: DataFrame, attempt: Attempt) -> DataFrame:
        return requests.withColumns(
            {"status_code": lit(SUCCESS), "body": lit(self.body)}
        )


@dataclass(frozen=True)
class Enricher:
    """Looks up ``key`` with up to ``attempts`` calls, waiting ``backoff_seconds`` * n after call n.

    If every call for a key fails, its attributes are null and the job continues. A successful call
    whose body is not valid JSON also yields null attributes, and is not retried.

    With a ``cache``, keys resolved by earlier runs on that store are not looked up again.
    """

    provider: Provider
    key: str = "company_ein"
    attempts: int = 3
    backoff_seconds: float = 0.5
    cache: Draft | None = None

    def enrich(self, rows: DataFrame) -> DataFrame:
        """Add the attributes to ``rows``, looking up each distinct non-null key once."""
        return self.attach(rows, self.attributes_for(rows))

    def attributes_for(self, rows: DataFrame) -> DataFrame:
        """Return the attributes for the keys in ``rows``, materialized for accurate join statistics."""
        if self.cache is not None:
            return self.update_cache(self.cache, rows)
        return materialize(
            self.resolve(self.distinct_keys(rows)).select(self.key, *ATTRIBUTES)
        )

    def distinct_keys(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key).dropna().distinct()

    def attach(self, rows: DataFrame, resolved: DataFrame) -> DataFrame:
        """Left join the attributes of already resolved keys to ``rows``."""
        return join_lookup(rows, resolved.select(self.key, *ATTRIBUTES), [self.key])

    def resolve(self, keys_df: DataFrame) -> DataFrame:
        """Look up each row's key, retrying failed calls. Keys must be unique and non-null.

        Adds ``attempts``, ``succeeded``, ``backoff_seconds`` and the attributes.
        """
        state = keys_df.withColumns(
            {
                "attempts": lit(0),
                "succeeded": lit(False),
                "_answer": lit(None).cast("string"),
            }
        )
        is_pending = ~col("succeeded")
        call_succeeded = is_pending & col("status_code").eqNullSafe(SUCCESS)
        for attempt_no in range(1, self.attempts + 1):
            attempt = Attempt(
                self.key, attempt_no, self.backoff_seconds * (attempt_no - 1)
            )
            state = self.provider.call(state, attempt).select(
                *keys_df.columns,
                when(is_pending, attempt_no)
                .otherwise(col("attempts"))
                .alias("attempts"),
                (col("succeeded") | call_succeeded).alias("succeeded"),
                when(call_succeeded, col("body"))
                .otherwise(col("_answer"))
                .alias("_answer"),
            )
        return state.withColumn(
            "_payload", parse_object("_answer", _BODY)[PAYLOAD]
        ).select(
            *keys_df.columns,
            col("attempts").cast("bigint").alias("attempts"),
            "succeeded",
            self._total_backoff(col("attempts")).alias("backoff_seconds"),
            "_payload.*",
        )

    def update_cache(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Look up the uncached keys of ``rows`` and return the updated cache.

        Only successful lookups are cached, so the next run retries the failed keys.
        """
        missing = self.distinct_keys(rows)
        if CACHE_TABLE in draft:
            missing = missing.join(draft.read(CACHE_TABLE), self.key, "left_anti")
        fetched = (
            self.resolve(missing)
            .where("succeeded")
            .select(self.key, "attempts", *ATTRIBUTES)
        )
        draft.append(CACHE_TABLE, draft.audited(fetched))
        return draft.read(CACHE_TABLE)

    def resolve_cached(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Update the cache and report the lookup result for each key of ``rows``.

        Returns the key, ``outcome`` (cached, fetched or failed), the ``attempts`` made in this run
        and the attributes.
        """
        cache = self.update_cache(draft, rows)
        is_failed = col("batch_id").isNull()
        is_new = col("batch_id") == draft.version
        outcome = when(is_failed, "failed").when(is_new, "fetched").otherwise("cached")
        attempts = (
            when(is_failed, self.attempts).when(is_new, col("attempts")).otherwise(0)
        )
        return (
            self.distinct_keys(rows)
            .join(cache, self.key, "left")
            .select(
                self.key,
                outcome.alias("outcome"),
                attempts.alias("attempts"),
                *ATTRIBUTES,
            )
        )

    def _total_backoff(self, attempts: Column) -> Column:
        return attempts * (attempts - 1) / 2 * self.backoff_seconds
