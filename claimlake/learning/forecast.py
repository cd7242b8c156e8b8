"""Forecast a year of monthly claim counts per line of business, as a yearly level times a seasonal share."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimlake.models.silver import to_reporting_view

# Pseudo-counts that smooth towards zero growth and uniform seasonality; they matter only when data is sparse.
_GROWTH_PRIOR, _SEASON_PRIOR = 20, 20
# A month above this multiple of its usual claim count is a catastrophe outlier and must not affect seasonality.
_CATASTROPHE_THRESHOLD = 3
# Upper bound that keeps a count finite when it is extrapolated over many centuries.
_MAX_CLAIMS = 1e300


def forecast_monthly_volume(
    silver_df: DataFrame, insurance_types: DataFrame, year: int
) -> DataFrame:
    """Return forecast (previstos) and actual (reales) claims per type and month of ``year``, using all earlier years.

    The level is the median of past yearly totals, each projected forward at the median yearly growth rate. Medians and
    shares weight a year by the square of its number of months with claims, so a partial first year or outlier dates do
    not distort them. Window functions process twelve rows per type and year.
    """
    keys = ["tipo_seguro", "year", "month"]
    claims = to_reporting_view(silver_df).withColumns(
        {"year": F.year("dia"), "month": F.month("dia")}
    )
    counts = (
        claims.filter(F.col("year") <= year)
        .groupBy(*keys)
        .agg(F.count("*").alias("claims"))
    )
    counts = counts.join(insurance_types, "tipo_seguro", "left_semi").union(
        insurance_types.selectExpr("tipo_seguro", f"{year}", "1", "0L")
    )
    counts_by_month = F.array(
        *[F.expr(f"sum(if(month = {month}, claims, 0))") for month in range(1, 13)]
    )
    yearly_df = counts.groupBy("tipo_seguro", "year").agg(
        counts_by_month.alias("by_month")
    )
    weight_expr = (
        f"if(year < {year}, int(pow(size(array_remove(by_month, 0L)), 2)), 0) AS weight"
    )
    monthly_df = yearly_df.selectExpr(
        "tipo_seguro", "year", weight_expr, "posexplode(by_month) AS (month, claims)"
    )
    monthly_df = monthly_df.withColumns(
        {"month": F.col("month") + 1, "known": F.expr(f"if(year < {year}, claims, 0)")}
    )
    monthly_df = _impute_catastrophe_months(monthly_df)

    type_window = Window.partitionBy("tipo_seguro")
    year_window = type_window.orderBy("year")
    weighted_count = F.sum(F.col("known") * F.col("weight") / 12**2)
    monthly_df = monthly_df.withColumns(
        {
            "total": F.nullifzero(F.sum("known").over(year_window.rangeBetween(0, 0))),
            "previous": F.nullifzero(
                F.sum("known").over(year_window.rangeBetween(-1, -1))
            ),
            "pair_weight": F.min("weight").over(year_window.rangeBetween(-1, 0)),
            "share": (
                weighted_count.over(Window.partitionBy("tipo_seguro", "month"))
                + _SEASON_PRIOR
            )
            / (weighted_count.over(type_window) + 12 * _SEASON_PRIOR),
            "on_sale": F.max(F.expr(f"year = {year - 1} AND known > 0")).over(
                type_window
            ),
        }
    )
    growth = _weighted_median(
        (F.col("total") + _GROWTH_PRIOR) / (F.col("previous") + _GROWTH_PRIOR),
        "pair_weight",
        type_window,
    )
    projected_total = F.col("total") * F.pow(
        F.coalesce("growth", F.lit(1.0)), year - F.col("year")
    )
    level = _weighted_median(
        F.least(projected_total, F.lit(_MAX_CLAIMS)), "weight", type_window
    )
    forecast_df = monthly_df.withColumn("growth", growth).withColumn("level", level)
    return forecast_df.filter(F.col("year") == year).selectExpr(
        "tipo_seguro",
        "format_string('%04d-%02d', year, month) AS anio_mes",
        "claims AS reales",
        "if(on_sale, level * share, 0) AS previstos",
    )


def _impute_catastrophe_months(monthly_df: DataFrame) -> DataFrame:
    """Replace ``known`` counts far above their calendar month's median with the weighted mean of its other counts."""
    month_window = Window.partitionBy("tipo_seguro", "month")
    count = F.nullifzero("known")
    threshold = (
        _weighted_median(count, "weight", month_window) * _CATASTROPHE_THRESHOLD
        + _SEASON_PRIOR
    )
    flagged_df = monthly_df.withColumn("catastrophe", F.col("known") > threshold)
    weight = F.expr("if(catastrophe OR known = 0, 0, weight)")
    imputed_count = F.try_divide(
        F.sum(weight * count).over(month_window), F.sum(weight).over(month_window)
    )
    return flagged_df.withColumn(
        "known", F.when(F.col("catastrophe"), imputed_count).otherwise(F.col("known"))
    )


def _weighted_median(value: Column, weight_column: str, window: WindowSpec) -> Column:
    """Estimate the weighted median as the mean of the 45th and 55th percentiles, so tiny weights cannot break a tie."""
    lower, upper = (
        F.percentile(value, quantile, F.col(weight_column)).over(window)
        for quantile in (0.45, 0.55)
    )
    return (lower + upper) / 2
