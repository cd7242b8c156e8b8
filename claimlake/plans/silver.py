"""Silver-layer reports on the accepted claims."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.plans.inputs import (
    ACCEPTED_CTE,
    LAKE_AMOUNT_BAND_SQL,
    read_accepted_claims,
)
from claimlake.reports import silver
from claimlake.validation.catalog import Catalog

_SEGMENT = """CASE WHEN importe_reclamado < 1000 THEN 'BAJO (<1k)' WHEN importe_reclamado <= 5000 THEN 'MEDIO (1k-5k)'
    WHEN importe_reclamado <= 20000 THEN 'ALTO (5k-20k)' ELSE 'MUY ALTO (>20k)' END"""


def silver_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted claims with numeric accident year and month columns."""
    date_cols = ("fecha_accidente", "anio_accidente", "mes_accidente")
    return silver.with_accident_year_month(
        read_accepted_claims(spark, data_dir)
    ).select(
        "fila_id",
        "siniestro_id",
        "tipo_seguro",
        *date_cols,
        "importe_reclamado",
        "dni_asegurado",
        "codigo_proveedor",
    )


SILVER_BASE_SQL = f"""WITH {ACCEPTED_CTE}
SELECT fila_id, siniestro_id, tipo_seguro, fecha_accidente, year(dia)::INT AS anio_accidente,
    month(dia)::INT AS mes_accidente, importe_reclamado, dni_asegurado, codigo_proveedor
FROM accepted"""


def silver_amount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum claim amount per insurance type and accident year."""
    return silver.amount_by_year(read_accepted_claims(spark, data_dir))


SILVER_AMOUNT_BY_YEAR_SQL = f"""WITH {ACCEPTED_CTE}
SELECT tipo_seguro, year(dia)::INT AS anio, avg(importe) AS avg_importe, min(importe) AS min_importe,
    max(importe) AS max_importe
FROM accepted GROUP BY ALL"""


def silver_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per calendar month and insurance type."""
    return silver.seasonality(read_accepted_claims(spark, data_dir))


SILVER_SEASONALITY_SQL = f"""WITH {ACCEPTED_CTE}
SELECT month(dia)::INT AS mes, tipo_seguro, count(*) AS total_siniestros FROM accepted GROUP BY ALL"""


def silver_active_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim count and total claim amount per insurance type and provider."""
    return silver.active_providers(read_accepted_claims(spark, data_dir))


SILVER_ACTIVE_PROVIDERS_SQL = f"""WITH {ACCEPTED_CTE}
SELECT tipo_seguro, codigo_proveedor, count(*) AS siniestros_gestionados, sum(importe) AS importe_total
FROM accepted GROUP BY ALL"""


def silver_amount_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per insurance type in each of four amount bands."""
    return silver.amount_segments(read_accepted_claims(spark, data_dir))


SILVER_AMOUNT_SEGMENTS_SQL = f"""
SELECT tipo_seguro, {_SEGMENT} AS rango_importe, count(*) AS total FROM claims_accepted GROUP BY ALL"""


def silver_provider_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted claims whose provider is not approved for their insurance type."""
    return silver.provider_integrity(
        read_accepted_claims(spark, data_dir), Catalog.read(spark, data_dir)
    )


SILVER_PROVIDER_INTEGRITY_SQL = """
SELECT tipo_seguro, codigo_proveedor, count(*) AS total
FROM claims_accepted
SEMI JOIN insurance_types USING (tipo_seguro)
ANTI JOIN providers USING (tipo_seguro, codigo_proveedor)
WHERE codigo_proveedor IS NOT NULL GROUP BY ALL"""


def amount_band_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four amount-band rules and count the claims they classify differently."""
    return silver.band_disagreements(read_accepted_claims(spark, data_dir))


AMOUNT_BAND_RULES_SQL = f"""WITH banded AS (
    SELECT {LAKE_AMOUNT_BAND_SQL} AS rango_lago, upper(rango_lago) AS categoria_macro,
        CASE WHEN isnan(importe_reclamado) IS NOT FALSE THEN 'SIN_CLASIFICAR'
            WHEN importe_reclamado = 5000 THEN 'MEDIO' ELSE categoria_macro END AS categoria_silver,
        {_SEGMENT} AS segmento
    FROM claims_accepted
)
SELECT *, count(*) AS total, categoria_macro != categoria_silver AS discrepa FROM banded GROUP BY ALL"""
