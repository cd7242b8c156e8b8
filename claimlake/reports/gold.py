"""Gold-layer cost KPIs.

Amounts are summed in whole cents, so totals, ties and rounding do not depend on partitioning.
All window functions here run over aggregated rows, never over individual claims.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import MoneyTotal, finite_or_null, percentage
from claimlake.models.silver import to_reporting_view
from claimlake.operators.ordered import with_descending_rank
from claimlake.operators.sizing import materialise
from claimlake.reports.silver import with_accident_year_month


def kpi_by_type(claims: DataFrame) -> DataFrame:
    """Return claim count, total cost, mean cost and cost share per raw insurance type, highest cost first."""
    type_totals = _aggregate_costs(claims, "tipo_seguro")
    cost = MoneyTotal.named("cost")
    # Include every metric in the grand total so that Spark reuses the shuffle instead of running a second scan.
    grand_total = type_totals.agg(
        F.struct(F.sum("rows"), F.sum("amounts"), cost.map(F.sum).alias("cost"))
    ).scalar()
    return (
        type_totals.withColumn("overall", grand_total)
        .select(
            "tipo_seguro",
            F.col("rows").alias("total_siniestros"),
            cost.euros.alias("total_coste"),
            cost.mean(F.col("amounts")).alias("coste_medio"),
            cost.percentage_of(MoneyTotal.named("overall.cost")).alias(
                "pct_sobre_total"
            ),
        )
        .orderBy(F.desc("total_coste"), "tipo_seguro")
    )


def yearly_change(claims: DataFrame) -> DataFrame:
    """Return cost per raw insurance type and accident year, with the percent change from the previous year with data."""
    yearly_totals = _aggregate_costs(
        with_accident_year_month(claims), "tipo_seguro", "anio_accidente"
    )
    cost = MoneyTotal.named("cost")
    previous_cost = F.lag("cost").over(
        Window.partitionBy("tipo_seguro").orderBy("anio_accidente")
    )
    return (
        yearly_totals.withColumn("previous", previous_cost)
        .select(
            "tipo_seguro",
            "anio_accidente",
            F.col("rows").alias("total_siniestros"),
            cost.euros.alias("coste_total"),
            cost.change_from(MoneyTotal.named("previous")).alias("variacion_pct_anual"),
        )
        .orderBy("tipo_seguro", "anio_accidente")
    )


def provider_rank(claims: DataFrame) -> DataFrame:
    """Rank providers by cost within each raw insurance type. Ties share a rank and leave a gap."""
    keys = ("tipo_seguro", "codigo_proveedor")
    cost = MoneyTotal.named("cost")
    metrics = (
        F.col("rows").alias("siniestros"),
        cost.euros.alias("coste_total"),
        cost.order.alias("order"),
    )
    provider_totals = materialise(
        _aggregate_costs(claims, *keys).select(*keys, *metrics)
    )
    ranked = with_descending_rank(
        provider_totals, ["tipo_seguro"], "order", "ranking_por_tipo"
    ).drop("order")
    return ranked.orderBy("tipo_seguro", "ranking_por_tipo", "codigo_proveedor")


def top_providers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` (provider, insurance type) pairs by cost, numbered from 1 (puesto)."""
    cost = MoneyTotal.named("cost")
    sort_cols = (
        F.desc("order"),
        F.asc_nulls_last("codigo_proveedor"),
        F.asc_nulls_last("tipo_seguro"),
    )
    provider_totals = _aggregate_costs(
        to_reporting_view(silver), "codigo_proveedor", "tipo_seguro"
    ).withColumn("order", cost.order)
    top_n = provider_totals.orderBy(*sort_cols).limit(count)
    return top_n.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("puesto"),
        "codigo_proveedor",
        "tipo_seguro",
        F.col("rows").alias("total_siniestros"),
        cost.euros.alias("importe_total"),
    )


def seasonal_index(silver: DataFrame) -> DataFrame:
    """Return each calendar month's percentage of the claim count and cost of each insurance type."""
    type_window = Window.partitionBy("tipo_seguro")
    cost = MoneyTotal.named("cost")
    type_cost = cost.map(lambda part: F.sum(part).over(type_window)).alias("all_cost")
    monthly_totals = _aggregate_costs(
        to_reporting_view(silver), "tipo_seguro", "mes_accidente"
    )
    return monthly_totals.select(
        "*", F.sum("rows").over(type_window).alias("all_rows"), type_cost
    ).select(
        "tipo_seguro",
        "mes_accidente",
        F.col("rows").alias("siniestros"),
        cost.euros.alias("importe_total"),
        percentage(F.col("rows"), F.col("all_rows")).alias("indice_siniestros"),
        cost.percentage_of(MoneyTotal.named("all_cost")).alias("indice_importe"),
    )


def rollup(silver: DataFrame) -> DataFrame:
    """Aggregate claim count, cost and distinct claimants by type, year and provider, with subtotals and a grand total.

    ``nivel`` is the number of grouping dimensions, which distinguishes a subtotal's null from a null in the data.
    """
    dimensions = ("tipo_seguro", "anio_accidente", "codigo_proveedor")
    grouped = to_reporting_view(silver).rollup(*dimensions)
    totals = grouped.agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("nivel"),
        F.count("*").alias("siniestros"),
        F.sum("importe_reclamado").alias("importe_total"),
        F.count_distinct("dni_asegurado").alias("asegurados"),
    )
    return totals.select(
        "nivel", *dimensions, "siniestros", "importe_total", "asegurados"
    )


def _aggregate_costs(claims: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, finite amount count and `MoneyTotal` (cost) per group."""
    amount = F.col("importe_reclamado")
    return claims.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count(finite_or_null(amount)).alias("amounts"),
        MoneyTotal.of(amount).alias("cost"),
    )
