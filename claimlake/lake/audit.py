"""Audit queries for the lake: version history, partition statistics and diffs between versions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.money import INFINITY, finite_or_null
from claimlake.lake.layout import LAKE_SCHEMA, PARTITION_BY
from claimlake.schemas import CLAIM_FIELDS, CLAIM_KEY
from claimlake.sources.versioned import MERGE, VersionedTable


def read_current_rows(lake: VersionedTable) -> DataFrame:
    """Read the current version, or return an empty DataFrame if the lake has never been loaded."""
    commit = lake.latest()
    return (
        lake.read(commit.version)
        if commit
        else lake.spark.createDataFrame([], LAKE_SCHEMA)
    )


def history(lake: VersionedTable) -> DataFrame:
    """Return each version's operation, readable row count and commit time; ``actual`` flags the current version."""
    current_version = lake.commit_of().version
    history_df = lake.history().filter(F.col("version") <= current_version)
    return history_df.selectExpr(
        "version",
        "operation AS operacion",
        "rows AS filas",
        f"version = {current_version} AS actual",
        "committed_at AS confirmado_en",
    )


def partition_totals(df: DataFrame) -> DataFrame:
    """Return the row count and sum of finite amounts for each partition of a lake version."""
    return df.groupBy(*PARTITION_BY).agg(
        F.count("*").alias("filas"),
        F.sum(finite_or_null(F.col("importe_reclamado"))).alias("importe_total"),
    )


def totals_by_version(lake: VersionedTable, versions: Iterable[int]) -> DataFrame:
    """Return `partition_totals` for each given version, to verify the effect of a change or rollback."""
    totals = (
        partition_totals(lake.read(version)).selectExpr(f"{version}L AS version", "*")
        for version in versions
    )
    return reduce(DataFrame.unionByName, totals)


def partition_files(lake: VersionedTable, version: int | None = None) -> DataFrame:
    """Count stored rows and active data files per partition, to show when the lake needs compaction."""
    return (
        lake.files(version)
        .groupBy(*PARTITION_BY)
        .agg(F.sum("rows").alias("filas"), F.count("*").alias("ficheros"))
    )


def compaction_report(lake: VersionedTable, version: int) -> DataFrame:
    """Return each partition's totals and its file counts before and after the compaction at ``version``."""
    before_df = partition_files(lake, version - 1).select(
        *PARTITION_BY, F.col("ficheros").alias("ficheros_antes")
    )
    after_df = partition_files(lake, version).select(
        *PARTITION_BY, F.col("ficheros").alias("ficheros_despues")
    )
    stats_df = partition_totals(lake.read(version))
    stats_df = stats_df.unionByName(before_df, allowMissingColumns=True).unionByName(
        after_df, allowMissingColumns=True
    )
    metric_cols = [name for name in stats_df.columns if name not in PARTITION_BY]
    return stats_df.groupBy(*PARTITION_BY).agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )


def large_claims(
    lake: VersionedTable, line_of_business: str, year: str, above: float
) -> DataFrame:
    """Return one partition's claims with a finite amount greater than ``above``. All other partitions are pruned."""
    amount = F.col("importe_reclamado")
    in_partition = (F.col("tipo_seguro") == line_of_business) & (
        F.col("anio_accidente") == year
    )
    return lake.read().filter(in_partition & (amount > above) & (amount < INFINITY))


def version_diff(lake: VersionedTable, old_version: int, new_version: int) -> DataFrame:
    """Return the claims added (ALTA), removed (BAJA) or changed (MODIFICADO) between two versions.

    A claim has changed if the row count for any combination of its field values differs between the versions.
    """
    before_df, after_df = _read_rows_to_compare(lake, old_version, new_version)
    combined_df = before_df.withColumn("is_new", F.lit(False)).union(
        after_df.withColumn("is_new", F.lit(True))
    )
    row_counts_df = (
        combined_df.filter("siniestro_id IS NOT NULL")
        .groupBy("oficina_id", *CLAIM_FIELDS)
        .agg(
            F.expr("count_if(NOT is_new)").alias("antes"),
            F.count_if("is_new").alias("despues"),
        )
    )

    def sum_amounts(count_col: str) -> Column:
        return F.sum(
            F.when(
                F.col(count_col) > 0,
                finite_or_null(F.col("importe_reclamado")) * F.col(count_col),
            )
        )

    claims_df = row_counts_df.groupBy(*CLAIM_KEY).agg(
        F.when(F.sum("antes") == 0, "ALTA")
        .when(F.sum("despues") == 0, "BAJA")
        .otherwise("MODIFICADO")
        .alias("cambio"),
        F.sum("antes").alias("filas_antes"),
        F.sum("despues").alias("filas_despues"),
        sum_amounts("antes").alias("importe_antes"),
        sum_amounts("despues").alias("importe_despues"),
        F.expr("bool_or(antes != despues)").alias("differs"),
    )
    return claims_df.filter("differs").drop("differs")


def _read_rows_to_compare(
    lake: VersionedTable, old_version: int, new_version: int
) -> tuple[DataFrame, DataFrame]:
    """Read both versions, skipping shared rows if every commit between them is a merge on the claim key.

    Skipping is safe because those merges replace all rows of a claim.
    """
    commits = (
        lake.commit_of(version)
        for version in range(
            min(old_version, new_version) + 1, max(old_version, new_version) + 1
        )
    )
    if all(
        commit.operation == MERGE and commit.merge_key == list(CLAIM_KEY)
        for commit in commits
    ):
        return lake.read_difference(old_version, new_version), lake.read_difference(
            new_version, old_version
        )
    return lake.read(old_version), lake.read(new_version)
