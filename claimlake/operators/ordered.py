"""Running aggregates and lookups over ordered groups, without shuffling a large group to a single task.

Regular groups use a single window. A hot group is range-partitioned into slices; each slice is windowed
separately, then combined with a single value carried over from the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimlake.operators.skew import detect_hot_keys, join_lookup
from claimlake.session import shuffle_partitions
from claimlake.sources.scratch import materialize

_SLICE, _CARRY = "_slice", "_carry"
# Slices are hash-partitioned across tasks, so several small slices per task balance better than one large one.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate function, a function that merges two partial results, and a sort direction."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def passed_rows(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


_PRECEDING_SUM = _RunningAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right), F.asc
)
_FOLLOWING_SUM = replace(_PRECEDING_SUM, direction=F.desc)
_PRECEDING_MAX = _RunningAggregate(F.max, F.greatest, F.asc)
_FOLLOWING_MIN = _RunningAggregate(F.min, F.least, F.desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware windows over ``rows``, grouped by ``keys`` and sorted by ``order``.

    ``order`` should uniquely identify each distinct row within a group.

    Attributes:
        probe: A cheaper DataFrame with the same keys, such as the raw scan, used to detect hot keys.
        has_copies: Whether ``rows`` may contain duplicates. These would skew one slice, so hot groups are deduplicated.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    probe: DataFrame | None = None
    has_copies: bool = False

    @cached_property
    def is_hot(self) -> Column | None:
        """A predicate matching rows with hot keys, or None if there are none."""
        return detect_hot_keys(
            self.rows if self.probe is None else self.probe, self.keys
        )

    def with_earlier_sum(self, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over the preceding rows, or 0 for the first row."""
        return self._with_fold(name, value, _PRECEDING_SUM).withColumn(
            name, F.coalesce(name, F.lit(0))
        )

    def with_later_sum(self, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over the following rows, or 0 for the last row."""
        return self._with_fold(name, value, _FOLLOWING_SUM).withColumn(
            name, F.coalesce(name, F.lit(0))
        )

    def with_earlier_max(self, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null ``value`` over the preceding rows."""
        return self._with_fold(name, value, _PRECEDING_MAX)

    def with_later_min(self, name: str, value: Column) -> DataFrame:
        """Add the minimum non-null ``value`` over the following rows."""
        return self._with_fold(name, value, _FOLLOWING_MIN)

    def _with_fold(
        self, name: str, value: Column, running_agg: _RunningAggregate
    ) -> DataFrame:
        df = self.rows
        keys = self.keys
        order_by = self.order
        is_hot = self.is_hot
        if is_hot is None:
            return df.withColumn(
                name,
                running_agg.aggregate(value).over(
                    running_agg.passed_rows(keys, order_by)
                ),
            )

        hot_rows = (
            df.filter(is_hot).distinct() if self.has_copies else df.filter(is_hot)
        )
        ranges = hot_rows.repartitionByRange(
            _SLICES_PER_TASK * shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        # Range boundaries vary between executions, so materialise to keep the slice ids stable.
        slices = materialize(ranges.withColumn(_SLICE, F.spark_partition_id()))
        slice_keys = [*keys, _SLICE]
        slice_totals = slices.groupBy(*slice_keys).agg(
            running_agg.aggregate(value).alias(_CARRY)
        )
        carries = slice_totals.select(
            F.struct(*slice_keys).alias("_carried_to"),
            running_agg.aggregate(F.col(_CARRY))
            .over(running_agg.passed_rows(keys, [_SLICE]))
            .alias(_CARRY),
        )
        # Safe to broadcast: there is at most one carry per slice plus one per hot key, regardless of row count.
        joined = slices.join(
            F.broadcast(carries), F.struct(*slice_keys) == F.col("_carried_to")
        ).drop("_carried_to")
        within_slice = running_agg.aggregate(value).over(
            running_agg.passed_rows(slice_keys, order_by)
        )
        return (
            df.filter(~is_hot)
            .unionByName(joined, allowMissingColumns=True)
            .withColumn(name, running_agg.combine(F.col(_CARRY), within_slice))
            .drop(_SLICE, _CARRY)
        )


def with_id_position(
    df: DataFrame,
    all_rows: DataFrame,
    key: str,
    id_column: str,
    name: str,
    *,
    reused: bool = False,
) -> DataFrame:
    """For each row of ``df``, add the number of distinct smaller ids with the same key in ``all_rows``.

    ``df`` must be a subset of ``all_rows``. Ids are first packed into 64-bit bitmaps, which deduplicates them and
    compresses consecutive ids before the shuffle; ``all_rows`` itself is never shuffled.
    Set ``reused`` if several actions use the result, so the bitmaps and their offsets are materialised once.
    """
    word_index = F.shiftright(id_column, 6)
    bit = F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    lower_bits = F.expr(f"~shiftleft(-1L, int(`{id_column}` & 63))")
    bitmaps = all_rows.groupBy(key, word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_ids")
    )
    groups = OrderedGroups(bitmaps, [key], ["_word"], probe=all_rows)
    offsets = groups.with_earlier_sum("_before", F.bit_count("_ids"))
    if reused:
        offsets = materialize(offsets)
    df = df.withColumn("_word", word_index)
    join_keys = [key, "_word"]
    if groups.is_hot is None:
        joined = df.join(offsets, join_keys)
    else:
        joined = join_lookup(
            df, offsets, join_keys, probe=all_rows.withColumn("_word", word_index)
        )
    position = F.col("_before") + F.bit_count(F.col("_ids").bitwiseAND(lower_bits))
    return joined.select(*df.columns, position.alias(name)).drop("_word")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Rank the rows of a materialised ``df`` within each group by ``value`` descending, nulls last. Ties share a rank.

    For hot groups, only the distinct values are sorted, each weighted by its row count.
    """
    if detect_hot_keys(df, keys) is None:
        return df.withColumn(
            name, F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value)))
        )
    value_counts = df.groupBy(*keys, value).agg(F.count("*").alias("_tied"))
    offsets = OrderedGroups(value_counts, keys, [value], probe=df).with_later_sum(
        "_greater", F.col("_tied")
    )
    ranks = offsets.select(
        *keys, value, (F.col("_greater") + 1).cast("int").alias(name)
    )
    return join_lookup(df, ranks, [*keys, value], match_nulls=True)
