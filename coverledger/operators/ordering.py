"""Row numbering and running aggregates that avoid sorting a large group in a single task.

A plain window puts a whole table, or all rows of a hot key, into one task. Here, rows are
range-partitioned into blocks of roughly equal size. Windows run within each block, and one summary
row per block propagates the result to later blocks.
"""

import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from coverledger.concurrency import get_shuffle_partitions
from coverledger.functions.numbers import zero_if_null
from coverledger.sources.scratch import materialize

_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 50_000
_SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate of ``value`` over the current and preceding rows, computable block by block."""

    value: Column
    # Upper bound of the window frame, relative to the current row.
    through = 0

    @abstractmethod
    def along(self, values: Column) -> Column:
        """Return the window function, which is applied to both row values and block summaries."""

    @abstractmethod
    def of_block(self, sort_key: Column, backward: bool) -> Column:
        """Return the aggregate that summarizes a whole block, whose rows are unordered."""

    @abstractmethod
    def combine(self, in_block: Column, carry_in: Column) -> Column:
        """Combine a row's result within its block with the result of all preceding blocks."""


class RunningSum(RunningAggregate):
    """The cumulative sum of ``value``, including the current row."""

    def along(self, values: Column) -> Column:
        return F.sum(values)

    def of_block(self, sort_key: Column, backward: bool) -> Column:
        return F.sum(self.value)

    def combine(self, in_block: Column, carry_in: Column) -> Column:
        return zero_if_null(in_block) + zero_if_null(carry_in)


class ForwardFill(RunningAggregate):
    """The last non-null ``value`` up to and including the current row."""

    def along(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def of_block(self, sort_key: Column, backward: bool) -> Column:
        last_by = min_by if backward else max_by
        return last_by(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, in_block: Column, carry_in: Column) -> Column:
        return coalesce(in_block, carry_in)


class PreviousNonNull(ForwardFill):
    """The last non-null ``value`` strictly before the current row."""

    through = -1


class RowOrder:
    """An ordering of ``rows`` by the numeric ``position`` column, which must be unique and non-null.

    With ``group``, methods can also run per value of that column, and positions then only need to
    be unique within a group. Each row with a null group is treated as its own group.

    The constructor samples up to about a million positions to choose block boundaries and detect
    skewed groups (those larger than a block). Only those groups are split. The sample affects
    partitioning but never results, so the ordering can be reused on DataFrames derived from ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        position: str,
        group: str | None = None,
        row_count: int | None = None,
    ):
        self.row_count = rows.count() if row_count is None else row_count
        self._position = position
        self._group = group

        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_blocks = min(
            num_partitions * _BLOCKS_PER_PARTITION,
            math.isqrt(self.row_count),
            _MAX_BLOCKS,
        )
        fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(self.row_count, 1))
        samples = (
            rows.select(position, xxhash64(group or lit(0)))
            .sample(fraction, 0)
            .collect()
        )

        sampled_positions = sorted(float(pos) for pos, _ in samples)
        boundaries = dict.fromkeys(
            sampled_positions[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
        ) or [0.0]
        self._blocks = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol=position,
            outputCol="_block",
        )
        group_sizes = Counter(group_hash for _, group_hash in samples)
        self._crowded = [
            key for key, size in group_sizes.items() if size > _SAMPLES_PER_BLOCK
        ]

    def number(
        self, rows: DataFrame, name: str, *, per_group: bool = False
    ) -> DataFrame:
        """Add a zero-based row number as column ``name``."""
        counted = self.scan(rows, {name: RunningSum(lit(1))}, per_group=per_group)
        return counted.withColumn(name, col(name) - 1)

    def number_where(self, rows: DataFrame, name: str, condition: Column) -> DataFrame:
        """Number all rows, but return only those that match ``condition``.

        For non-matching rows, only the position column is shuffled.
        """
        pruned = rows.select(self._position, when(condition, struct("*")).alias("_row"))
        return (
            self.number(pruned, name)
            .filter(col("_row").isNotNull())
            .select("_row.*", name)
        )

    def scan(
        self,
        rows: DataFrame,
        columns: Mapping[str, RunningAggregate],
        *,
        per_group: bool = False,
        backward: bool = False,
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add or replace ``columns`` with running aggregates in one pass, descending if ``backward``.

        The ``then_by`` columns break ties between derived rows that share a position.
        """
        group_cols = [self._group] if per_group else []
        sort_cols = [self._position, *then_by]
        is_split = not per_group or self._crowded
        prepared = (
            self._with_carries(rows, columns, group_cols, sort_cols, backward)
            if is_split
            else rows
        )
        results = {}
        for name, agg in columns.items():
            partition_cols = [*group_cols, "_block"] if is_split else group_cols
            window = _running_window(partition_cols, sort_cols, backward, agg.through)
            results[name] = agg.along(agg.value).over(window)
            if is_split:
                results[name] = agg.combine(results[name], col("_carried")[name])
            if per_group:
                null_group_value = agg.value if agg.through == 0 else None
                results[name] = when(isnull(self._group), null_group_value).otherwise(
                    results[name]
                )
        return prepared.withColumns(results).select(
            *dict.fromkeys([*rows.columns, *columns])
        )

    def _with_carries(
        self,
        rows: DataFrame,
        columns: Mapping[str, RunningAggregate],
        group_cols: list[str],
        sort_cols: list[str],
        backward: bool,
    ) -> DataFrame:
        """Add each row's ``_block``, and the aggregates of all preceding blocks as ``_carried``."""
        block_keys = [*group_cols, "_block"]
        is_split = (
            xxhash64(*group_cols).isin(self._crowded) if group_cols else lit(True)
        )
        block_no = when(is_split, col("_block").cast("int")).otherwise(0)
        bucketed = self._blocks.transform(rows).withColumn("_block", block_no)

        summaries = [
            agg.of_block(struct(*sort_cols), backward).alias(name)
            for name, agg in columns.items()
        ]
        # This window has one row per block, regardless of table size. Without groups it is a single
        # partition; partitioning by an always-true condition suppresses Spark's warning about that.
        preceding = _running_window(
            group_cols or [col("_block") >= 0], ["_block"], backward, through=-1
        )
        totals = [
            agg.along(col(name)).over(preceding).alias(name)
            for name, agg in columns.items()
        ]
        carry_ins = (
            bucketed.filter(is_split)
            .groupBy(*block_keys)
            .agg(*summaries)
            .select(*block_keys, struct(*totals).alias("_carried"))
        )
        return bucketed.repartition(*block_keys).join(carry_ins, block_keys, "left")


def with_running_total(
    rows: DataFrame, name: str, value: Column, order_by: Column
) -> DataFrame:
    """Add the cumulative sum of ``value`` as column ``name``. ``order_by`` can be any sortable type."""
    position = monotonically_increasing_id()
    ordered = materialize(rows.orderBy(order_by).withColumn("_position", position))
    return (
        RowOrder(ordered, "_position")
        .scan(ordered, {name: RunningSum(value)})
        .drop("_position")
    )


def _running_window(
    partition_by: list, order_by: list[str], backward: bool, through: int
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(
        *map(desc if backward else asc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, through)
