"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.sizing import fits_broadcast, has_at_most_rows
from claimlake.session import max_group_rows, shuffle_partitions

# A key outside the 4096 most frequent holds less than 1/4096 of the rows and does not need salting.
_MAX_HOT_KEYS = 4096
_TARGET_SAMPLE_HITS = 100
_SALT_COLUMN = "_salt"


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching groups too large for one task, or None if there are none.

    Group sizes are estimated from a small sample of the key columns. The estimate only affects
    partitioning: every row is still processed and the result is the same.
    """
    limit = max_group_rows(df.sparkSession)
    if has_at_most_rows(df, limit):
        return None
    fraction = min(1.0, _TARGET_SAMPLE_HITS / limit)
    key_hash = F.xxhash64(*keys)
    counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hot_keys = (
        counts_df.filter(F.col("count") > limit * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row["digest"] for row in hot_keys]) if hot_keys else None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. Supports 'inner', 'left', 'left_semi' and 'left_anti'.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise a shuffle join is used, salting hot keys
    across all partitions and replicating only their lookup rows. Pass ``probe`` to detect hot keys on a
    DataFrame that is cheaper to evaluate than ``df``.
    """
    join_keys = list(keys)
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif (
        not df.isStreaming
        and (is_hot := detect_hot_keys(df if probe is None else probe, keys))
        is not None
    ):
        salt_buckets = F.when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1)
        lookup_df = lookup_df.withColumns(
            {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
        )
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        df = df.withColumn(
            _SALT_COLUMN,
            F.when(is_hot, F.pmod(_row_hash(df), salt_buckets)).otherwise(0),
        )
        join_keys.append(_SALT_COLUMN)

    aliases = {key: f"_lookup_{key}" for key in join_keys}
    equality_op = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        _SALT_COLUMN, *aliases.values()
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row with its partition ID to separate duplicates in different partitions. Stable across retries."""
    hashable_cols = [
        df[i]
        for i, (_, dtype) in enumerate(df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(F.spark_partition_id(), *hashable_cols)
