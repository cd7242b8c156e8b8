"""Gold models: monthly and provider KPIs aggregated from silver claims. Null keys form their own groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.money import percentage
from claimlake.models.silver import to_reporting_view
from claimlake.operators.median import with_exact_median
from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup

MONTH_AND_TYPE = ("anio_mes", "tipo_seguro")
_PROVIDER_AND_TYPE = ("codigo_proveedor", "tipo_seguro")
_AMOUNT = "importe_reclamado"
_DAYS_OF_MONTH = tuple(f"{day:02d}" for day in range(1, 32))


def monthly_totals(silver: DataFrame) -> DataFrame:
    """Compute all KPIs except the median per month and insurance type, in a single aggregation."""
    return (
        to_reporting_view(silver)
        .groupBy(*MONTH_AND_TYPE, "mes_accidente")
        .agg(
            F.count("*").alias("num_siniestros"),
            F.sum(_AMOUNT).alias("importe_total"),
            F.avg(_AMOUNT).alias("importe_promedio"),
            F.min(_AMOUNT).alias("importe_minimo"),
            F.max(_AMOUNT).alias("importe_maximo"),
            *[
                F.expr(f"count_if(categoria_importe = '{category}')").alias(
                    f"siniestros_{category.lower()}"
                )
                for category in ("ALTO", "MEDIO", "BAJO")
            ],
            F.count_if("es_importe_alto").alias("siniestros_mas_10k"),
            F.count_distinct("codigo_proveedor").alias("proveedores_distintos"),
        )
    )


def monthly_kpis(silver: DataFrame) -> DataFrame:
    """Compute claim counts, amounts, exact median, category counts and distinct providers per month and type."""
    totals = monthly_totals(silver)
    stats = ("num_siniestros", "importe_minimo", "importe_maximo")
    kpis = with_exact_median(
        totals,
        to_reporting_view(silver),
        MONTH_AND_TYPE,
        _AMOUNT,
        "mediana_importe",
        extent=stats,
    )
    columns = totals.columns
    median_index = columns.index("importe_maximo") + 1
    return kpis.select(
        *columns[:median_index], "mediana_importe", *columns[median_index:]
    )


def provider_totals(silver: DataFrame) -> DataFrame:
    """Compute all KPIs per provider and insurance type except the claim share, which depends on other providers."""
    return (
        _aggregate_provider_months(silver)
        .groupBy(*_PROVIDER_AND_TYPE)
        .agg(
            F.sum("claims").alias("total_siniestros"),
            F.sum("amount").alias("importe_total"),
            (F.sum("amount") / F.sum("claims")).alias("importe_promedio"),
            F.max("greatest").alias("importe_maximo"),
            F.count_distinct(F.substring("stem", 1, 7)).alias("meses_con_siniestros"),
            F.min("first").alias("primer_siniestro"),
            F.max("last").alias("ultimo_siniestro"),
        )
    )


def provider_kpis(silver: DataFrame) -> DataFrame:
    """Compute KPIs per provider and insurance type.

    Includes claim count, amounts, active months, first and last accident dates, and share of the type's claims.
    """
    providers = materialise(provider_totals(silver))
    type_totals = providers.groupBy("tipo_seguro").agg(
        F.sum("total_siniestros").alias("_of_type")
    )
    joined = join_lookup(providers, type_totals, ["tipo_seguro"], match_nulls=True)
    share = percentage(F.col("total_siniestros"), F.col("_of_type"))
    return joined.withColumn("porcentaje_tipo_seguro", share).drop("_of_type")


def _aggregate_provider_months(silver: DataFrame) -> DataFrame:
    """Pre-aggregate claims by provider, type and date prefix (``stem``: the accident date without any trailing day).

    Min/max on a string forces a sort aggregate over all rows. Casting the day to an integer allows a hash aggregate.
    """
    day = F.expr(
        f"if(substr(fecha_accidente, 9) IN {_DAYS_OF_MONTH}, int(substr(fecha_accidente, 9)), NULL)"
    )
    date_prefix = F.expr(
        "if(day IS NULL, fecha_accidente, left(fecha_accidente, 8)) AS stem"
    )
    grouped = (
        to_reporting_view(silver)
        .withColumn("day", day)
        .groupBy(*_PROVIDER_AND_TYPE, date_prefix, F.isnull("day"))
    )
    totals = grouped.agg(
        F.count("*").alias("claims"),
        F.sum(_AMOUNT).alias("amount"),
        F.max(_AMOUNT).alias("greatest"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    return totals.withColumns(
        {
            col: F.expr(f"stem || ifnull(lpad({col}, 2, '0'), '')")
            for col in ("first", "last")
        }
    )
