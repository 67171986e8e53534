"""Mix sources to target weights by computing the number of copies of each document.

If a source must be upsampled to 1.4 times its word count, each of its documents gets one copy, plus
a second with probability 0.4. Independent Bernoulli sampling would only hit the target on average.
Pivotal rounding (Deville and Tillé, 1998) pairs two undecided documents and randomly transfers
expected words between them until one is decided. This preserves both inclusion probabilities and
the exact total.

Each source is split into small groups that are rounded in parallel. Each group leaves at most one
undecided document, and these are merged in a tree reduction, so a task only processes one group at
a time regardless of source size.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from coverledger.llm.documents import (
    document_key,
    unique_column_name,
    sanitized_text,
    word_count,
)
from coverledger.operators.joins import join_lookup
from coverledger.operators.ordering import with_running_total
from coverledger.sources.literal import create_literal_df
from coverledger.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` columns to each document.

    Sizes are word counts. The budget, ``share`` times the total word count, is allocated to sources
    by weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources by weight. The total ``taken`` from a source is within half
    a document of its ``target``.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence is instead assigned
    round-robin to the sources in name order. Null counts as a source and sorts last.

    Documents with null text or no words get zero copies, and documents are never split. IDs may be
    null. Duplicate rows (same ID, source and text) split their copies evenly. The result depends on
    ``seed`` but not on row order or partitioning. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    doc_key = document_key("source")
    # Wrap the source in a struct to make it a null-safe join key.
    source = struct(col("source").cast("string").alias("name")).alias("source")
    doc_sizes = materialize(
        docs.groupBy(
            doc_key.alias("key"), source, word_count(sanitized_text()).alias("size")
        ).count()
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        ceil(count("*") / fan_in).alias("groups"),
    )
    sources = _with_target_sizes(
        materialize(_with_weights(sources, weights)), share, max_copies
    )
    max_groups = sources.agg(F.max("groups")).first()[0] or 1
    rounded = _round_copies(
        join_lookup(doc_sizes, sources, ["source"]), max_groups, fan_in, seed
    )

    key_name = unique_column_name(docs, "key")
    plan_name = unique_column_name(docs, "plan")
    plan_df = rounded.select(col("key").alias(key_name), struct("*").alias(plan_name))
    plan_col = col(plan_name)
    duplicate_index = (
        row_number().over(Window.partitionBy(key_name).orderBy(key_name)) - 1
    )
    output_cols = {name: plan_col[name] for name in ("size", "source_size", "target")}
    output_cols["copies"] = floor(
        (plan_col["copies"] + duplicate_index) / plan_col["count"]
    )
    return (
        docs.withColumn(key_name, doc_key)
        .join(plan_df, key_name)
        .withColumns(output_cols)
        .withColumn("taken", col("size") * col("copies"))
        .drop(key_name, plan_name)
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a 1-based ``copy`` number."""
    copy_number = explode(sequence(lit(1), "copies"))
    return plan_df.filter(col("copies") > 0).withColumn("copy", copy_number)


def pivotal_round(
    sizes: list[int], probabilities: list[float], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving the sum of size × probability.

    ``draws`` are uniform random values from 0 to 1. Rounding is unbiased: the expected value of
    each result equals its input probability.
    """
    expected_words = [
        size * probability for size, probability in zip(sizes, probabilities)
    ]
    pivot = 0
    for i in range(1, len(expected_words)):
        total = expected_words[pivot] + expected_words[i]
        upper = min(sizes[pivot], total)
        lower = max(0.0, total - sizes[i])
        if draws[i] * (upper - lower) < expected_words[pivot] - lower:
            expected_words[pivot], expected_words[i] = upper, total - upper
        else:
            expected_words[pivot], expected_words[i] = lower, min(sizes[i], total)
        if not 0 < expected_words[pivot] < sizes[pivot]:
            pivot = i
    return [min(words / size, 1.0) for words, size in zip(expected_words, sizes)]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("weights must be given, finite and not negative")
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        source_weights = weights_df.select(struct("name").alias("source"), "weight")
        return sources.join(broadcast(source_weights), "source", "left").fillna(
            {"weight": 0.0}
        )
    numbered = with_running_total(
        sources, "turn", lit(1), asc_nulls_last("source.name")
    )
    weight_index = ((col("turn") - 1) % len(values)).cast("int")
    return numbered.select(
        *sources.columns, lit(list(map(float, values)))[weight_index].alias("weight")
    )


def _with_target_sizes(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    cap = (col("source_size") * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        next_estimate = (
            (share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = next_estimate


def _round_copies(
    doc_sizes: DataFrame, n_groups: int, fan_in: int, seed: int
) -> DataFrame:
    """Add ``copies`` using a tree reduction that starts with up to ``n_groups`` groups per source."""
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    expected_copies = sampling_rate * col("count")
    pending = doc_sizes.withColumns(
        {
            "certain": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
            "group": floor(_deterministic_uniform(seed, 0) * col("groups")),
        }
    )
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    while n_groups:
        decided_dfs.append(pending.filter(~is_undecided))
        undecided = pending.filter(is_undecided).withColumn(
            "coin", _deterministic_uniform(seed, len(decided_dfs))
        )
        rounded = undecided.groupBy("source", "group").applyInArrow(
            _round_group, pending.schema
        )
        pending = materialize(rounded).withColumn("group", floor(col("group") / fan_in))
        n_groups = math.ceil(n_groups / fan_in) if n_groups > 1 else 0
    # Round each source's last undecided document up or down, whichever is closer to the target.
    copies = col("certain") + (col("chance") >= 0.5).cast("int")
    return reduce(DataFrame.unionByName, decided_dfs, pending).withColumn(
        "copies", copies
    )


def _round_group(group: pa.Table) -> pa.Table:
    # Process long documents first so that the one left undecided tends to be short.
    group = group.sort_by([("size", "descending"), ("coin", "ascending")])
    probabilities = pivotal_round(
        *[group[name].to_pylist() for name in ("size", "chance", "coin")]
    )
    return group.drop_columns(["chance", "coin"]).append_column(
        "chance", pa.array(probabilities)
    )


def _deterministic_uniform(seed: int, level: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the document key, seed and level."""
    return shiftrightunsigned(xxhash64("key", lit(seed), lit(level)), 11) / float(
        1 << 53
    )
