"""Estimate incurred but not reported (IBNR) claims with the chain-ladder method.

Claims are accepted days or months after the accident, so KPIs for recent months are always understated. Development
factors from older months measure growth from one month of delay to the next, and project the incomplete months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import dates
from claimlake.models.silver import to_reporting_view
from claimlake.operators.sizing import materialise


def build_delay_triangle(silver_df: DataFrame) -> DataFrame:
    """Aggregate claim count and cost by type, accident month (mes) and calendar months until acceptance (meses_demora).

    ``silver_df`` must include ``aceptado_en``. A claim accepted before its accident date has zero delay.
    """
    claims = to_reporting_view(silver_df).withColumn("mes", F.trunc("dia", "month"))
    delay = F.greatest(
        _calendar_months_between(F.col("mes"), dates.utc_day(F.col("aceptado_en"))),
        F.lit(0),
    )
    triangle = claims.groupBy("tipo_seguro", "mes", delay.alias("meses_demora")).agg(
        F.count("*").alias("siniestros"), F.sum("importe_reclamado").alias("importe")
    )
    return triangle.filter("tipo_seguro IS NOT NULL AND mes IS NOT NULL")


def estimate_ultimate_claims(triangle: DataFrame, valuation_date: date) -> DataFrame:
    """Return reported and estimated ultimate totals per accident month, as of the month end of ``valuation_date``.

    Claims accepted later are excluded. Months with no reported claims are omitted.
    """
    triangle_with_age = triangle.withColumn(
        "age", _calendar_months_between(F.col("mes"), F.lit(valuation_date))
    )
    reported_df = materialise(triangle_with_age.filter("meses_demora <= age"))
    totals = reported_df.groupBy("tipo_seguro", "mes", "age").agg(
        F.sum("siniestros").alias("siniestros"), F.sum("importe").alias("importe")
    )
    return totals.join(
        _compute_development_factors(reported_df), ["tipo_seguro", "age"]
    ).selectExpr(
        "tipo_seguro",
        "mes",
        "siniestros",
        "importe",
        "siniestros * siniestros_growth AS siniestros_finales",
        "importe * importe_growth AS importe_final",
    )


def _compute_development_factors(reported_df: DataFrame) -> DataFrame:
    """Compute age-to-ultimate development factors for claim count and cost, per type and accident month age.

    The factor for a delay compares its increment with the prior cumulative total of the months that have reached it.
    That base is the total of all months of at least this age, minus increments with at least this delay. Computing it
    as a running sum from the oldest month needs only two rows per triangle cell, regardless of the month's age.

    A month's weight halves for each month of delay of its first claim, and credibility decreases as the base falls
    below one claim. Otherwise a placeholder date, whose claims all seem a century late, would inflate every real month.
    """
    measures = ("siniestros", "importe")
    weight = F.pow(
        0.5, F.min("meses_demora").over(Window.partitionBy("tipo_seguro", "mes"))
    )
    weighted_df = reported_df.withColumns(
        {measure: F.col(measure) * weight for measure in measures}
    )
    deltas = weighted_df.selectExpr(
        "tipo_seguro", *measures, "stack(2, age, 1, meses_demora, -1) AS (age, sign)"
    )
    deltas_by_age = deltas.groupBy("tipo_seguro", "age").agg(
        *[F.expr(f"sum({measure} * sign) AS {measure}_net") for measure in measures],
        *[
            F.expr(f"sum({measure}) FILTER (WHERE sign < 0) AS {measure}_added")
            for measure in measures
        ],
    )
    age_desc_window = Window.partitionBy("tipo_seguro").orderBy(F.desc("age"))
    base = {
        measure: F.sum(f"{measure}_net").over(age_desc_window) for measure in measures
    }

    def compute_log_factor(measure: str) -> Column:
        credibility = F.least(base["siniestros"], F.lit(1.0)) ** 2
        return F.when(
            base[measure] > 0,
            F.log1p(credibility * F.col(f"{measure}_added") / base[measure]),
        ).alias(measure)

    def compute_ultimate_factor(measure: str) -> Column:
        remaining_log_growth = F.sum(measure).over(
            age_desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.exp(F.zeroifnull(remaining_log_growth)).alias(f"{measure}_growth")

    log_factors = deltas_by_age.select(
        "tipo_seguro", "age", *map(compute_log_factor, measures)
    )
    return log_factors.select(
        "tipo_seguro", "age", *map(compute_ultimate_factor, measures)
    )


def _calendar_months_between(start: Column, end: Column) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
