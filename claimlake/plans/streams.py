"""Plans that run streaming jobs until all available files in the source table are processed.

When rerun with the same ``output_dir``, a plan resumes from its checkpoint and reads only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.plans.inputs import (
    CHECKED_CTE,
    CLOSING_DATE,
    LAKE_AMOUNT_BAND_SQL,
    MERGED_LAKE_CTES,
    SILVER_CTE,
    build_accepted_claims_lake,
    resolve_output_folder,
    silver,
)
from claimlake.schemas import TABLE_SCHEMAS
from claimlake.sources.tables import table_path
from claimlake.streaming.jobs import (
    ALERTS_NAME,
    DUPLICATE_FILINGS_NAME,
    MONTHLY_KPIS_NAME,
    QUARANTINE_NAME,
    REJECT_RATE_NAME,
    StreamJobs,
)
from claimlake.streaming.runtime import read_file_stream
from claimlake.validation.validator import Validator


def stream_validate_to_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Validate incoming claims and return each record's destination: the lake or the quarantine table."""
    jobs = _create_stream_jobs(spark, output_dir)
    jobs.validate(
        _read_table_stream(spark, data_dir, "claims_raw"),
        Validator.read(spark, data_dir, as_of),
    ).awaitTermination()
    valid_df = jobs.lake.read().selectExpr(
        "origen_id AS registro_id",
        "'lago' AS destino",
        "tipo_seguro",
        "anio_accidente",
        "rango_importe",
    )
    quarantine_df = jobs.table(QUARANTINE_NAME).read()
    rejected_df = quarantine_df.selectExpr(
        "registro_id", "'cuarentena' AS destino", "datos_originales.tipo_seguro"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


STREAM_VALIDATE_TO_LAKE_SQL = f"""WITH {CHECKED_CTE}
SELECT registro_id, if(valido, 'lago', 'cuarentena') AS destino, tipo_seguro,
    if(valido, left(fecha_accidente, 4), NULL) AS anio_accidente, if(valido, {LAKE_AMOUNT_BAND_SQL}, NULL) AS rango_importe
FROM records"""


def stream_apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream corrections into a lake seeded with the accepted claims and return the resulting snapshot."""
    jobs = _create_stream_jobs(spark, output_dir)
    if jobs.lake.latest() is None:
        build_accepted_claims_lake(spark, data_dir, jobs.root)
    jobs.apply_corrections(
        _read_table_stream(spark, data_dir, "claim_corrections")
    ).awaitTermination()
    return jobs.lake.read()


STREAM_APPLY_CORRECTIONS_SQL = f"WITH {MERGED_LAKE_CTES} SELECT * FROM merged"


def stream_reject_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Compute the daily reject rate of the incoming feed and flag days above 10% (twice the expected 5%)."""
    jobs = _create_stream_jobs(spark, output_dir)
    validator = Validator.read(spark, data_dir, as_of)
    jobs.reject_rate(
        _read_table_stream(spark, data_dir, "claims_raw"), validator
    ).awaitTermination()
    return jobs.table(REJECT_RATE_NAME).read()


STREAM_REJECT_RATE_SQL = f"""WITH {CHECKED_CTE}
SELECT make_timestamp(epoch_us(emitido_en))::DATE AS dia, count(*) AS registros,
    count(*) FILTER (NOT valido) AS invalidos, invalidos / registros AS tasa_rechazo,
    10 * invalidos > registros AS alerta
FROM records GROUP BY 1"""


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly KPIs as accepted claims arrive, often months after the accident."""
    jobs = _create_stream_jobs(spark, output_dir)
    jobs.monthly_kpis(
        _read_table_stream(spark, data_dir, "claims_accepted")
    ).awaitTermination()
    return jobs.table(MONTHLY_KPIS_NAME).read()


STREAM_MONTHLY_KPIS_SQL = f"""WITH {SILVER_CTE}
SELECT anio_mes, tipo AS tipo_seguro, count(*) AS num_siniestros, sum(importe) AS importe_total,
    avg(importe) AS importe_promedio, min(importe) AS importe_minimo, max(importe) AS importe_maximo,
    count(*) FILTER (importe > 10000) AS siniestros_mas_10k, count(DISTINCT codigo_proveedor) AS proveedores_distintos
FROM silver GROUP BY ALL"""


def stream_high_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Emit an alert for each valid incoming claim above 10000, flagging outliers relative to the accepted claims."""
    jobs = _create_stream_jobs(spark, output_dir)
    validator = Validator.read(spark, data_dir, as_of)
    claims_stream = _read_table_stream(spark, data_dir, "claims_raw")
    jobs.high_amount_alerts(
        claims_stream, validator, silver(spark, data_dir)
    ).awaitTermination()
    return jobs.table(ALERTS_NAME).read()


STREAM_HIGH_AMOUNT_ALERTS_SQL = f"""WITH {CHECKED_CTE}, {SILVER_CTE},
thresholds AS (SELECT tipo AS tipo_seguro, avg(importe) + 3 * stddev_samp(importe) AS umbral FROM silver GROUP BY tipo)
SELECT registro_id, oficina_id, siniestro_id, tipo_seguro, importe_reclamado, umbral,
    coalesce(importe_reclamado > umbral, false) AS es_outlier
FROM records LEFT JOIN thresholds USING (tipo_seguro) WHERE valido AND importe_reclamado > 10000"""


def stream_duplicate_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Detect accidents in the incoming feed that were filed under multiple claim IDs or at multiple offices."""
    jobs = _create_stream_jobs(spark, output_dir)
    validator = Validator.read(spark, data_dir, as_of)
    jobs.double_filings(
        _read_table_stream(spark, data_dir, "claims_raw"), validator
    ).awaitTermination()
    return jobs.table(DUPLICATE_FILINGS_NAME).read()


STREAM_DUPLICATE_CLAIMS_SQL = f"""WITH {CHECKED_CTE}
SELECT dni_asegurado, dia, importe_reclamado, count(DISTINCT (oficina_id, siniestro_id)) AS siniestros,
    count(*) AS registros, min(emitido_en) AS primero, max(emitido_en) AS ultimo
FROM records WHERE valido GROUP BY ALL HAVING siniestros > 1"""


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def _create_stream_jobs(spark: SparkSession, output_dir: str | None) -> StreamJobs:
    return StreamJobs(spark, resolve_output_folder(spark, output_dir))
