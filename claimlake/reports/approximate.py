"""Sketch-based approximate KPIs, computed in a single scan with a shuffle size independent of the claim count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.models.gold import MONTH_AND_TYPE
from claimlake.models.silver import to_reporting_view
from claimlake.operators.skew import join_lookup

# Quantile rank error is at most 1/1000 of a group's rows; distinct counts have a standard error under 1%.
QUANTILE_ACCURACY = 1000
SKETCH_PRECISION_BITS = 14

_AMOUNT = "importe_reclamado"


def monthly_kpis(silver: DataFrame) -> DataFrame:
    """Compute exact claim count and total amount, and approximate median and provider count, per month and type."""
    return (
        to_reporting_view(silver)
        .groupBy(*MONTH_AND_TYPE)
        .agg(
            F.count("*").alias("num_siniestros"),
            F.sum(_AMOUNT).alias("importe_total"),
            F.percentile_approx(_AMOUNT, 0.5, QUANTILE_ACCURACY).alias("mediana_aprox"),
            F.hll_sketch_estimate(_distinct_sketch("codigo_proveedor")).alias(
                "proveedores_aprox"
            ),
        )
    )


def build_insured_sketches(silver: DataFrame) -> DataFrame:
    """Count claims and build an HLL sketch (at most 16 KB) of insured people per insurance type and accident month."""
    filtered_df = to_reporting_view(silver).filter(
        "dia IS NOT NULL AND dni_asegurado IS NOT NULL"
    )
    return filtered_df.groupBy(*MONTH_AND_TYPE).agg(
        F.count("*").alias("siniestros"),
        _distinct_sketch("dni_asegurado").alias("asegurados"),
    )


def insured_by_period(sketches_df: DataFrame) -> DataFrame:
    """Count claims and estimate distinct insured people per insurance type and period (month, year and 'TOTAL').

    Only the output of `build_insured_sketches` is required.
    """
    periods_df = sketches_df.withColumn(
        "periodo", F.expr("explode(array(anio_mes, left(anio_mes, 4), 'TOTAL'))")
    )
    return periods_df.groupBy("tipo_seguro", "periodo").agg(
        F.sum("siniestros").alias("siniestros"),
        F.hll_sketch_estimate(F.hll_union_agg("asegurados")).alias("asegurados_aprox"),
    )


def provider_quantiles(silver: DataFrame, providers_df: DataFrame) -> DataFrame:
    """Compute the claim count and approximate p50, p90 and p99 claim amounts for every approved provider."""
    join_keys = ["codigo_proveedor", "tipo_seguro"]
    matched_df = join_lookup(
        to_reporting_view(silver), providers_df, join_keys, "left_semi"
    )
    metrics_df = matched_df.groupBy(*join_keys).agg(
        F.count("*").alias("claims"),
        F.percentile_approx(_AMOUNT, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return providers_df.join(metrics_df, join_keys, "left").selectExpr(
        *join_keys,
        "coalesce(claims, 0) AS siniestros",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99"
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column's non-null values, hashing them first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), SKETCH_PRECISION_BITS
    )
