"""Incremental refresh of the monthly KPIs between two lake versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.lake.layout import accident_year
from claimlake.models import gold
from claimlake.models.silver import to_reporting_view, build_silver_claims
from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.sources.scratch import materialize
from claimlake.sources.versioned import VersionedTable

_PARTITION_HASH_BUCKETS = 4096


def refresh_kpis(
    kpis: DataFrame, lake: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Refresh the monthly ``kpis`` from ``old_version`` to ``new_version``, recomputing only the changed groups."""
    changed_groups = materialise(find_changed_groups(lake, old_version, new_version))
    unchanged = join_lookup(
        kpis, changed_groups, gold.MONTH_AND_TYPE, "left_anti", match_nulls=True
    )
    claims = _filter_claims_by_groups(
        build_silver_claims(lake.read(new_version)), changed_groups
    )
    # The median scans the claims several times, so materialise them to avoid repeating the merge-on-read join.
    return unchanged.unionByName(
        gold.monthly_kpis(
            materialize(claims) if lake.commit_of(new_version).merges else claims
        )
    )


def find_changed_groups(lake: VersionedTable, old: int, new: int) -> DataFrame:
    """Return the (month, type) groups whose silver claims changed between lake versions ``old`` and ``new``.

    Only rows not shared by both versions are compared. Rows rewritten unchanged to new files cancel out in a
    signed sum of row hashes per group, which avoids joining the two versions.
    """

    def read_signed_diff(version: int, other_version: int, sign: int) -> DataFrame:
        diff = lake.read_difference(version, other_version)
        signed_hash = (
            F.xxhash64(*diff.columns, *map(F.isnull, diff.columns)).cast(
                "decimal(20,0)"
            )
            * sign
        )
        return to_reporting_view(
            build_silver_claims(diff.withColumn("digest", signed_hash))
        )

    grouped = (
        read_signed_diff(old, new, -1)
        .unionByName(read_signed_diff(new, old, 1))
        .groupBy(*gold.MONTH_AND_TYPE)
    )
    return (
        grouped.agg(F.sum("digest").alias("balance"))
        .filter("balance != 0")
        .drop("balance")
    )


def _filter_claims_by_groups(silver: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the silver claims that belong to ``groups``.

    Partition values are hashed into a fixed number of buckets. Filtering on the affected buckets prunes nearly all
    other partitions.
    """

    def partition_bucket(year: Column) -> Column:
        return F.pmod(F.xxhash64("tipo_seguro", year), _PARTITION_HASH_BUCKETS)

    affected_buckets = groups.select(
        partition_bucket(accident_year(F.col("anio_mes")))
    ).distinct()
    in_partitions = partition_bucket(F.col("anio_accidente")).isin(
        [value for (value,) in affected_buckets.collect()]
    )
    candidates = to_reporting_view(silver).filter(in_partitions)
    return join_lookup(
        candidates, groups, gold.MONTH_AND_TYPE, "left_semi", match_nulls=True
    )
