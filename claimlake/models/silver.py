"""Silver model: cleaned claims, enriched with reporting dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import bands, dates
from claimlake.functions.text import normalised_type

_IS_USABLE = "siniestro_id IS NOT NULL AND importe_reclamado > 0 AND importe_reclamado < double('inf')"


def build_silver_claims(claims: DataFrame) -> DataFrame:
    """Keep claims with an id and a finite positive amount; add category, month, high-amount flag and normalised type.

    Duplicates are kept so that the data tests report them, rather than being dropped silently.
    """
    amount = F.col("importe_reclamado")
    return claims.filter(_IS_USABLE).withColumns(
        {
            "categoria_importe": bands.silver_category(amount),
            "mes_accidente": F.substring("fecha_accidente", 6, 2),
            "anio_mes": F.substring("fecha_accidente", 1, 7),
            "es_importe_alto": amount > bands.HIGH_AMOUNT,
            "tipo_seguro_normalizado": normalised_type(F.col("tipo_seguro")),
        }
    )


def to_reporting_view(silver: DataFrame) -> DataFrame:
    """Replace ``tipo_seguro`` with the normalised type and add ``dia``, the parsed accident date (null if invalid)."""
    columns = {
        "tipo_seguro": F.col("tipo_seguro_normalizado"),
        "dia": dates.exact_day(F.col("fecha_accidente")),
    }
    return silver.withColumns(columns)
