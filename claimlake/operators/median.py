"""Exact median for groups of any size.

Spark's ``median`` collects all distinct values of a group in one task. Instead, this module tracks a *bracket* per
group: a value range known to contain the median. While a bracket has too many rows, a histogram aggregated before the
shuffle narrows it about a thousandfold per scan. Only then are the remaining values collected and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.session import max_group_rows
from claimlake.sources.scratch import releases_scratch

_BUCKETS = 2048
# Relative position of a value in its bracket, from 0 to 1. A log scale spreads long-tailed amounts far more evenly.
_RELATIVE_POSITION_SQL = """CASE
    WHEN _low > 0 AND _high / 2 > _low THEN (ln(_value) - ln(_low)) / (ln(_high) - ln(_low))
    ELSE (_value - _low) / (_high - _low)
END"""
_IS_UNRESOLVED = "_inside > 0 AND _low < _high"


@releases_scratch
def with_exact_median(
    summary: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    *,
    extent: tuple[str, str, str],
) -> DataFrame:
    """Add the interpolated median of the finite, non-null ``value`` column of ``rows`` to ``summary``.

    ``summary`` has one row per group, including null keys, and ``extent`` names its row count, minimum and
    maximum columns.
    """
    count_column, min_column, max_column = extent
    summary = materialise(summary)
    values = rows.select(*keys, F.col(value).alias("_value"))
    brackets = summary.select(
        *keys,
        F.col(min_column).alias("_low"),
        F.col(max_column).alias("_high"),
        F.col(count_column).alias("_inside"),
        F.shiftright(F.col(count_column) - 1, 1).alias("_lower_rank"),
        F.shiftright(count_column, 1).alias("_upper_rank"),
    )
    exceeds_row_limit = (
        f"{_IS_UNRESOLVED} AND _inside > {max_group_rows(rows.sparkSession)}"
    )
    while not brackets.filter(exceeds_row_limit).isEmpty():
        narrowed = _narrow_brackets(_filter_to_brackets(values, brackets, keys), keys)
        brackets = materialise(
            narrowed.unionByName(brackets.filter(f"NOT ({_IS_UNRESOLVED})"))
        )

    grouped = _filter_to_brackets(values, brackets, keys).groupBy(
        *keys, "_lower_rank", "_upper_rank"
    )
    medians = grouped.agg(
        F.sort_array(F.collect_list("_value")).alias("_sorted")
    ).select(
        *keys,
        _midpoint(
            F.expr("_sorted[int(_lower_rank)]"), F.expr("_sorted[int(_upper_rank)]")
        ).alias(name),
    )
    resolved = brackets.filter(f"NOT ({_IS_UNRESOLVED})").select(
        *keys, _midpoint(F.col("_low"), F.col("_high")).alias(name)
    )
    return join_lookup(
        medians.unionByName(resolved), summary, keys, match_nulls=True
    ).select(*summary.columns, name)


def _filter_to_brackets(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = join_lookup(
        values, brackets.filter(_IS_UNRESOLVED), keys, match_nulls=True
    )
    return joined.filter("_value BETWEEN _low AND _high")


def _narrow_brackets(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket to the bucket containing its middle values, or resolve it if they fall in two buckets."""
    bucket = F.floor(F.expr(_RELATIVE_POSITION_SQL) * _BUCKETS)
    histogram = candidates.groupBy(
        *keys, "_lower_rank", "_upper_rank", bucket.alias("_bucket")
    ).agg(
        F.count("*").alias("_rows"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
    )
    offset = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col(
        "_rows"
    )
    median_buckets = histogram.withColumn("_before", offset).filter(
        "_before <= _upper_rank AND _lower_rank < _before + _rows"
    )
    is_split = F.count("*") == 2
    return median_buckets.groupBy(*keys).agg(
        F.when(is_split, F.min("_greatest")).otherwise(F.min("_least")).alias("_low"),
        F.when(is_split, F.max("_least")).otherwise(F.max("_greatest")).alias("_high"),
        F.when(is_split, 0).otherwise(F.sum("_rows")).alias("_inside"),
        F.expr("min(_lower_rank - _before)").alias("_lower_rank"),
        F.expr("min(_upper_rank - _before)").alias("_upper_rank"),
    )


def _midpoint(lower: Column, upper: Column) -> Column:
    return lower + (upper - lower) / 2
