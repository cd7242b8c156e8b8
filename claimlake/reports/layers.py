"""Temporary views and SQL functions for querying the bronze, silver and gold layers."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions import bands
from claimlake.reports.silver import with_accident_year_month
from claimlake.sources.versioned import VersionedTable

VIEWS = {
    "bronze": "siniestros_bronze",
    "silver": "siniestros_silver",
    "gold": "siniestros_gold",
}


def register_views(landed: DataFrame | None, valid_claims: DataFrame) -> None:
    """Register ``landed`` as the bronze view and ``valid_claims``, with numeric year and month, as silver and gold.

    ``valid_claims`` can be newly validated claims or any version of the lake. Existing views are replaced. If
    ``landed`` is None, the bronze view is dropped: validated claims would hide the errors it is meant to expose.
    """
    for layer in ("silver", "gold"):
        with_accident_year_month(valid_claims).createOrReplaceTempView(VIEWS[layer])
    if landed is None:
        valid_claims.sparkSession.catalog.dropTempView(VIEWS["bronze"])
    else:
        landed.createOrReplaceTempView(VIEWS["bronze"])


def register_versions(
    lake: VersionedTable, versions: Mapping[str, int | datetime]
) -> None:
    """Register lake snapshots, by version or timestamp, as named views. Registers nothing if any is unknown."""
    snapshots = {
        name: lake.read(at=at) if isinstance(at, datetime) else lake.read(at)
        for name, at in versions.items()
    }
    for name, snapshot in snapshots.items():
        snapshot.createOrReplaceTempView(name)


def compare_version_totals(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """Compare row counts and sums of finite amounts across registered versions, per type and accident year."""
    union_sql = " UNION ALL ".join(
        f"SELECT {index} AS version, * FROM {view}" for index, view in enumerate(views)
    )
    count_exprs = [
        f"count_if(version = {index}) AS filas_{view}"
        for index, view in enumerate(views)
    ]
    sum_exprs = [
        f"sum(importe_reclamado) FILTER (WHERE version = {index} AND abs(importe_reclamado) < double('inf'))"
        f" AS importe_{view}"
        for index, view in enumerate(views)
    ]
    return spark.sql(
        f"SELECT tipo_seguro, anio_accidente, {', '.join(count_exprs + sum_exprs)} FROM ({union_sql}) GROUP BY 1, 2"
    )


def register_functions(spark: SparkSession) -> None:
    """Register SQL functions for an amount's report category and a measure's percentage of a total."""
    definitions = {
        "categorizar_importe(importe DOUBLE)": bands.report_category.sql("importe"),
        "indice_estacional(medida DOUBLE, total DOUBLE)": "round(try_divide(medida * 100, total), 2)",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def counts_by_type(spark: SparkSession) -> DataFrame:
    """Count rows per layer and insurance type to check that each view contains data."""
    count_queries = (
        f"SELECT '{layer}' AS capa, tipo_seguro, count(*) AS total FROM {view} GROUP BY tipo_seguro"
        for layer, view in VIEWS.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))
