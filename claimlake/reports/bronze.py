"""Profiling reports on the unvalidated landed feed, used to find source errors. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.money import percentage
from claimlake.schemas import LINES_OF_BUSINESS

# Placeholder codes that the legacy system sends instead of a real provider.
INVALID_PROVIDER_CODES = ("INVALIDO", "CODIGO_FALSO")


def overview(landed: DataFrame) -> DataFrame:
    """Return records with a non-null insurance type, including unrecognized types."""
    return landed.filter("tipo_seguro IS NOT NULL")


def state_counts(landed: DataFrame) -> DataFrame:
    """Count records with (VALIDO) and without (INVALIDO) an accepted insurance type."""
    status = F.when(_has_accepted_type(), "VALIDO").otherwise("INVALIDO")
    return landed.groupBy(status.alias("estado")).agg(F.count("*").alias("total"))


def bad_type(landed: DataFrame) -> DataFrame:
    """Return records whose insurance type is null or not an accepted value."""
    return landed.filter(F.col("tipo_seguro").isNull() | ~_has_accepted_type())


def suspect_provider(landed: DataFrame) -> DataFrame:
    """Return records whose provider code is null or a placeholder."""
    provider = F.col("codigo_proveedor")
    return landed.filter(provider.isNull() | provider.isin(*INVALID_PROVIDER_CODES))


def bad_amount(landed: DataFrame) -> DataFrame:
    """Return records whose amount is null, zero or negative."""
    amount = F.col("importe_reclamado")
    return landed.filter(amount.isNull() | (amount <= 0))


def error_rate(landed: DataFrame, batch: str = "lote_id") -> DataFrame:
    """Compute the percentage of records with an invalid insurance type, per batch and overall.

    The overall row has a null ``batch`` value. Records with a null type are counted separately, not as invalid.
    """
    count_exprs = {
        "total_registros": F.count("*"),
        "registros_invalidos": F.count_if(~_has_accepted_type()),
        "registros_tipo_nulo": F.count_if(F.col("tipo_seguro").isNull()),
    }
    per_batch_df = landed.groupBy(batch).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    overall_df = per_batch_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs]
    )
    rate = percentage(F.col("registros_invalidos"), F.col("total_registros"))
    return per_batch_df.unionByName(overall_df, allowMissingColumns=True).withColumn(
        "tasa_error_pct", rate
    )


def _has_accepted_type() -> Column:
    return F.col("tipo_seguro").isin(*LINES_OF_BUSINESS)
