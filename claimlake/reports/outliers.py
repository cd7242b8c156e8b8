"""Outlier detection for claim amounts within each line of business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.money import MoneyTotal, cents, euros, finite_or_null
from claimlake.models.silver import to_reporting_view
from claimlake.operators.outliers import (
    clip_until_stable,
    compute_group_statistics,
    with_outlier_class,
)

_AMOUNT = "importe_reclamado"
_CLEAN_TYPE = "tipo_seguro_normalizado"
# Scaling to units of this many cents keeps whole cents exact as doubles and prevents finite amounts from overflowing.
_UNIT_CENTS = 128


def amount_statistics(silver: DataFrame) -> DataFrame:
    """Return the outlier baseline: mean, sample standard deviation and count of amounts per insurance type."""
    claims_with_type = to_reporting_view(silver).filter("tipo_seguro IS NOT NULL")
    return compute_group_statistics(
        claims_with_type,
        "tipo_seguro",
        F.col(_AMOUNT),
        F.count("*").alias("siniestros"),
    )


def high_impact_claims(claims: DataFrame, deviations: float = 2) -> DataFrame:
    """Return claims whose z-score within their raw type exceeds ``deviations``, with type statistics to the cent."""
    amount = F.col(_AMOUNT)
    scaled_amount = F.coalesce(
        cents(amount).cast("double") / _UNIT_CENTS, amount * (100 / _UNIT_CENTS)
    )
    finite_claims = claims.filter(finite_or_null(amount).isNotNull()).withColumn(
        "_units", scaled_amount
    )
    exact_mean = MoneyTotal.of(amount).mean(F.count("*")).alias("media_tipo")
    classified = with_outlier_class(
        finite_claims, "tipo_seguro", F.col("_units"), deviations, exact_mean
    )
    upper_outliers = classified.filter("tipo_outlier = 'OUTLIER_SUPERIOR'")
    stddev = F.col("desviacion")
    stddev_euros = F.coalesce(
        finite_or_null(euros(F.round(stddev * _UNIT_CENTS))),
        stddev * (_UNIT_CENTS / 100),
    )
    report = upper_outliers.select(
        *claims.columns, "media_tipo", stddev_euros.alias("stddev_tipo")
    )
    return _sort_outliers(report, "tipo_seguro", amount.desc())


def amount_outliers(silver: DataFrame, deviations: float = 3) -> DataFrame:
    """Return silver claims whose absolute z-score within their type exceeds ``deviations``, highest amount first."""
    classified = with_outlier_class(
        silver.filter(F.col(_CLEAN_TYPE).isNotNull()),
        _CLEAN_TYPE,
        F.col(_AMOUNT),
        deviations,
    )
    return _sort_outliers(
        classified.filter("tipo_outlier != 'NORMAL'"), F.desc(_AMOUNT)
    )


def iterated_outliers(silver: DataFrame, deviations: float = 3) -> DataFrame:
    """Find outliers by sigma clipping until convergence, so that extreme outliers do not mask milder ones."""
    return clip_until_stable(
        to_reporting_view(silver).filter("tipo_seguro IS NOT NULL"),
        "tipo_seguro",
        _AMOUNT,
        deviations,
    )


def _sort_outliers(outliers: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort the outliers. A sort reads its input twice, so shuffling these few rows first avoids rescanning all claims."""
    return outliers.hint("rebalance").orderBy(*sort_cols)
