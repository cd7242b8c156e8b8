"""Descriptive reports on accepted claims as stored, without cleansing.

Rows are not deduplicated and strings are compared exactly, so dirty values form separate groups. Null and
non-finite amounts are excluded from amount metrics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import bands, dates
from claimlake.functions.money import finite_or_null
from claimlake.validation.catalog import Catalog


def with_accident_year_month(claims: DataFrame) -> DataFrame:
    """Set numeric anio_accidente and mes_accidente columns; both are null if the accident date is invalid."""
    accident_date = dates.exact_day(F.col("fecha_accidente"))
    return claims.withColumns(
        {
            "anio_accidente": F.year(accident_date),
            "mes_accidente": F.month(accident_date),
        }
    )


def amount_by_year(claims: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum amount per insurance type and accident year, latest year first."""
    amount = finite_or_null(F.col("importe_reclamado"))
    return (
        with_accident_year_month(claims)
        .groupBy("tipo_seguro", F.col("anio_accidente").alias("anio"))
        .agg(
            F.avg(amount).alias("avg_importe"),
            F.min(amount).alias("min_importe"),
            F.max(amount).alias("max_importe"),
        )
        .orderBy(F.desc("anio"), "tipo_seguro")
    )


def seasonality(claims: DataFrame) -> DataFrame:
    """Count claims per calendar month and insurance type across all years."""
    grouped = with_accident_year_month(claims).groupBy(
        F.col("mes_accidente").alias("mes"), "tipo_seguro"
    )
    return grouped.agg(F.count("*").alias("total_siniestros")).orderBy(
        "mes", "tipo_seguro"
    )


def active_providers(claims: DataFrame) -> DataFrame:
    """Return claim count and total amount per insurance type and provider, highest count first within each type."""
    amount = finite_or_null(F.col("importe_reclamado"))
    return (
        claims.groupBy("tipo_seguro", "codigo_proveedor")
        .agg(
            F.count("*").alias("siniestros_gestionados"),
            F.sum(amount).alias("importe_total"),
        )
        .orderBy("tipo_seguro", F.desc("siniestros_gestionados"), "codigo_proveedor")
    )


def amount_segments(claims: DataFrame) -> DataFrame:
    """Count claims per insurance type in each of the four amount bands."""
    grouped = claims.groupBy(
        "tipo_seguro", bands.segment(F.col("importe_reclamado")).alias("rango_importe")
    )
    return grouped.agg(F.count("*").alias("total")).orderBy(
        "tipo_seguro", "rango_importe"
    )


def provider_integrity(claims: DataFrame, catalog: Catalog) -> DataFrame:
    """Count claims per known insurance type and unapproved provider. An empty result means the layer is consistent."""
    pairs = claims.filter("codigo_proveedor IS NOT NULL").select(
        "tipo_seguro", "codigo_proveedor"
    )
    mismatched = catalog.look_up(pairs).filter("_cap IS NOT NULL AND _approved IS NULL")
    return mismatched.groupBy(*pairs.columns).agg(F.count("*").alias("total"))


def band_disagreements(claims: DataFrame) -> DataFrame:
    """Count claims per combination of the four banding rules; ``discrepa`` flags report/silver category mismatches."""
    rules = {
        "rango_lago": bands.lake_range,
        "categoria_macro": bands.report_category,
        "categoria_silver": bands.silver_category,
        "segmento": bands.segment,
    }
    grouped = claims.groupBy(
        *[rule(F.col("importe_reclamado")).alias(name) for name, rule in rules.items()]
    )
    counts = grouped.agg(F.count("*").alias("total"))
    return counts.withColumn(
        "discrepa", F.col("categoria_macro") != F.col("categoria_silver")
    )
