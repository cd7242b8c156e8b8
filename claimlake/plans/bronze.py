"""Bronze-layer reports on the raw claims feed."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.plans.inputs import hundredths_sql, read_landed_claims
from claimlake.reports import bronze
from claimlake.schemas import LINES_OF_BUSINESS

_RECORD = ("registro_id", "siniestro_id", "tipo_seguro")
_KNOWN_TYPE = f"tipo_seguro IN {LINES_OF_BUSINESS}"


def bronze_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested records with a non-null insurance type."""
    return bronze.overview(read_landed_claims(spark, data_dir))


BRONZE_OVERVIEW_SQL = "SELECT * FROM claims_raw WHERE tipo_seguro IS NOT NULL"


def bronze_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested records with valid and invalid insurance types."""
    return bronze.state_counts(read_landed_claims(spark, data_dir))


BRONZE_STATE_COUNTS_SQL = f"""
SELECT if({_KNOWN_TYPE}, 'VALIDO', 'INVALIDO') AS estado, count(*) AS total FROM claims_raw GROUP BY ALL"""


def bronze_bad_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested records with a missing or invalid insurance type."""
    invalid_df = bronze.bad_type(read_landed_claims(spark, data_dir))
    return invalid_df.select(
        *_RECORD, "codigo_proveedor", "importe_reclamado", "dni_asegurado"
    )


BRONZE_BAD_TYPE_SQL = f"""
SELECT registro_id, siniestro_id, tipo_seguro, codigo_proveedor, importe_reclamado, dni_asegurado
FROM claims_raw WHERE ({_KNOWN_TYPE}) IS NOT TRUE"""


def bronze_suspect_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested records whose provider code is missing or known to be invalid."""
    return bronze.suspect_provider(read_landed_claims(spark, data_dir)).select(
        *_RECORD, "codigo_proveedor"
    )


BRONZE_SUSPECT_PROVIDER_SQL = f"""
SELECT registro_id, siniestro_id, tipo_seguro, codigo_proveedor
FROM claims_raw WHERE (codigo_proveedor IN {bronze.INVALID_PROVIDER_CODES}) IS NOT FALSE"""


def bronze_bad_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested records whose amount is missing, zero or negative."""
    return bronze.bad_amount(read_landed_claims(spark, data_dir)).select(
        *_RECORD, "importe_reclamado"
    )


BRONZE_BAD_AMOUNT_SQL = """
SELECT registro_id, siniestro_id, tipo_seguro, importe_reclamado
FROM claims_raw WHERE coalesce(importe_reclamado, 0) <= 0"""


def bronze_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of records with an invalid insurance type, per batch and overall."""
    return bronze.error_rate(read_landed_claims(spark, data_dir))


BRONZE_ERROR_RATE_SQL = f"""
SELECT lote_id, count(*) AS total_registros, count(*) FILTER (NOT {_KNOWN_TYPE}) AS registros_invalidos,
    count(*) - count(tipo_seguro) AS registros_tipo_nulo,
    {hundredths_sql("10000 * registros_invalidos", "total_registros")} AS tasa_error_pct
FROM claims_raw GROUP BY ROLLUP (lote_id)"""
