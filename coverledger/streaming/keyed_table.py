"""Hash-bucketed tables that let a batch read and write only the keys it affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from coverledger.sources.merging import hash_bucket
from coverledger.sources.store import Draft, Snapshot

_NUM_BUCKETS = 1 << 16
# Above this many buckets, an IN filter would prune too little data to be worthwhile.
_MAX_LISTED_BUCKETS = _NUM_BUCKETS // 16


class AffectedKeys:
    """The distinct values of ``key_col`` in a batch, and their hash buckets."""

    def __init__(self, rows: DataFrame, key_col: str):
        self._values = rows.select(key_col).distinct()
        buckets = (
            rows.select(hash_bucket(key_col, _NUM_BUCKETS))
            .distinct()
            .take(_MAX_LISTED_BUCKETS + 1)
        )
        in_list = ", ".join(["-1", *[str(bucket) for (bucket,) in buckets]])
        self._in_buckets = (
            "true" if len(buckets) > _MAX_LISTED_BUCKETS else f"_bucket IN ({in_list})"
        )

    def among(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to these keys. Predicate pushdown skips other buckets' pages."""
        return stored_df.filter(self._in_buckets).join(
            self._values, self._values.columns, "left_semi"
        )


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only table whose files are sorted by a hash of the lookup column ``by``."""

    name: str
    by: str

    def append(
        self,
        draft: Draft,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. ``compact_fn`` must preserve extra columns."""
        bucketed_df = rows.withColumn("_bucket", hash_bucket(self.by, _NUM_BUCKETS))
        return draft.append(self.name, bucketed_df, compact_fn, sort_by="_bucket").drop(
            "_bucket"
        )

    def read(
        self, snapshot: Snapshot, affected_keys: AffectedKeys | None = None
    ) -> DataFrame:
        stored_df = snapshot.read(self.name)
        filtered_df = affected_keys.among(stored_df) if affected_keys else stored_df
        return filtered_df.select(*stored_df.drop("_bucket").columns)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: writes append new versions, and reads return the latest per key.

    A key may have multiple rows, but their number must be bounded. Reads filter on the first key
    column.
    """

    name: str
    keys: Sequence[str]

    def write(
        self, draft: Draft, rows: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows for their keys, and return them as stored.

        Keys in ``cleared`` are tombstoned, so their existing rows are deleted even if ``rows``
        has no replacement.
        """
        entries = rows.withColumn("_is_row", lit(True))
        if cleared is not None:
            entries = entries.unionByName(
                cleared.select(*self.keys), allowMissingColumns=True
            )
        entries = entries.withColumn("_version", lit(draft.version))
        return _rows(self._log.append(draft, entries, self._latest))

    def read(
        self, snapshot: Snapshot, affected_keys: AffectedKeys | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to ``affected_keys``."""
        return _rows(self._latest(self._log.read(snapshot, affected_keys)))

    def ever_held(self, snapshot: Snapshot, affected_keys: AffectedKeys) -> DataFrame:
        """Return current rows and uncompacted superseded rows, without the sort in :meth:`read`."""
        return _rows(self._log.read(snapshot, affected_keys))

    def with_stored(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the current stored rows for the same keys, if the table exists."""
        if self.name not in snapshot:
            return rows
        stored_df = self.read(snapshot, AffectedKeys(rows, self.keys[0]))
        if len(self.keys) > 1:
            stored_df = stored_df.join(rows, list(self.keys), "left_semi")
        return stored_df.unionByName(rows, allowMissingColumns=True)

    @property
    def _log(self) -> AppendOnlyLog:
        return AppendOnlyLog(self.name, self.keys[0])

    def _latest(self, entries: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            entries.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )


def _rows(entries: DataFrame) -> DataFrame:
    return entries.filter("_is_row").drop("_is_row", "_version")
