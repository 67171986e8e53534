"""Idempotent appends and upserts that minimize how much of a stored table is rewritten."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from coverledger.operators.sieve import split_candidate_matches
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Draft, GeneratedColumns


def append_new_rows(draft: Draft, name: str, df: DataFrame) -> bool:
    """Append rows not already in the table, with audit columns. Return True if a write occurred.

    Uses multiset semantics: if ``df`` has three copies of a row and the table has two, one is added.
    """
    if name in draft:
        df = materialize(df.exceptAll(draft.read(name).select(*df.columns)))
        if df.isEmpty():
            return False
    draft.append(name, draft.audited(df))
    return True


def replace_by_key(
    draft: Draft,
    name: str,
    updates_df: DataFrame,
    key_col: str,
    partition_by: str,
    keys_df: DataFrame | None = None,
    generated: GeneratedColumns | None = None,
) -> None:
    """Upsert ``updates_df``, replacing all existing rows that have a matching key.

    Only partitions with inserted or deleted rows are rewritten. The partition column must have low
    cardinality and path-safe values, such as months. ``updates_df`` is evaluated three times unless
    ``keys_df`` lists each of its keys with its partition. See :meth:`Draft.replace` for
    ``generated``.
    """
    if name not in draft:
        draft.replace(name, updates_df, partition_by, generated)
        return
    target_df, keys_df = draft.read(name), (
        updates_df if keys_df is None else keys_df
    ).select(key_col, partition_by)
    matched_df = materialize(
        target_df.join(keys_df, key_col, "left_semi").select(key_col, partition_by)
    )
    affected_partitions = [
        row[0]
        for row in matched_df.union(keys_df).select(partition_by).distinct().collect()
    ]
    unmatched_df, candidates_df = split_candidate_matches(
        target_df.filter(col(partition_by).isin(affected_partitions)),
        matched_df,
        [key_col],
    )
    retained_df = unmatched_df.unionByName(
        candidates_df.join(matched_df, key_col, "left_anti")
    )
    merged_df = retained_df.unionByName(updates_df, allowMissingColumns=True)
    draft.replace_partitions(
        name, merged_df, partition_by, affected_partitions, generated
    )


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Return the hash bucket of ``key``, from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
