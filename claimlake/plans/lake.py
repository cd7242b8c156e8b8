"""Plans that load, update and query the data lake stored under ``lago``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.lake import audit, jobs
from claimlake.lake.layout import open_lake
from claimlake.plans.inputs import (
    CHECKED_CTE,
    CLOSING_DATE,
    CLAIM_FIELDS_SQL,
    LAKE_CTE,
    LAKE_AMOUNT_BAND_SQL,
    MERGED_LAKE_CTES,
    read_accepted_claims,
    build_accepted_claims_lake,
    read_landed_claims,
    resolve_output_folder,
)
from claimlake.sources.json_files import write_json_lines
from claimlake.sources.scratch import scratch_folder
from claimlake.sources.tables import read_table
from claimlake.sources.trace import RunTrace
from claimlake.validation.validator import Validator


def load_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the accepted claims as JSON Lines files, load them into the lake and return its current rows."""
    folder = resolve_output_folder(spark, output_dir)
    lake = open_lake(spark, f"{folder}/lago")
    with scratch_folder(spark) as staging_dir:
        write_json_lines(
            read_accepted_claims(spark, data_dir).drop("aceptado_en"), staging_dir
        )
        jobs.load_files(staging_dir, lake, RunTrace(spark, f"{folder}/traza"))
    return (
        audit.read_current_rows(lake)
        .drop("origen")
        .withColumnRenamed("origen_id", "fila_id")
    )


LOAD_LAKE_SQL = f"WITH {LAKE_CTE} SELECT origen_id AS fila_id, * EXCLUDE (origen, origen_id) FROM lake"


def lake_partition_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 2024 car claims above 5000, using partition pruning to scan a single lake partition."""
    lake = build_accepted_claims_lake(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    cols = (
        "oficina_id",
        "siniestro_id",
        "fecha_accidente",
        "anio_accidente",
        "importe_reclamado",
        "codigo_proveedor",
    )
    return audit.large_claims(lake, "COCHE", "2024", above=5000).selectExpr(
        "origen_id AS fila_id", *cols
    )


LAKE_PARTITION_SCAN_SQL = f"""WITH {LAKE_CTE}
SELECT origen_id AS fila_id, oficina_id, siniestro_id, fecha_accidente, anio_accidente, importe_reclamado,
    codigo_proveedor
FROM lake
WHERE tipo_seguro = 'COCHE' AND anio_accidente = '2024' AND isfinite(importe_reclamado) AND importe_reclamado > 5000"""


def lake_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lake and return the row count and total amount for each partition."""
    return audit.partition_totals(
        build_accepted_claims_lake(
            spark, data_dir, resolve_output_folder(spark, output_dir)
        ).read()
    )


LAKE_PARTITIONS_SQL = f"""WITH {LAKE_CTE}
SELECT tipo_seguro, anio_accidente, count(*) AS filas,
    sum(importe_reclamado) FILTER (isfinite(importe_reclamado)) AS importe_total
FROM lake GROUP BY ALL"""


def lake_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the accepted claims into the lake, merge the corrections and return the resulting snapshot."""
    lake = build_accepted_claims_lake(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return lake.read(
        jobs.merge_corrections(
            read_table(spark, data_dir, "claim_corrections"), lake
        ).version
    )


LAKE_UPSERT_SQL = f"WITH {MERGED_LAKE_CTES} SELECT * FROM merged"


def lake_version_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections and diff against the previous version to find inserted, deleted and updated claims."""
    lake = build_accepted_claims_lake(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    merged_version = jobs.merge_corrections(
        read_table(spark, data_dir, "claim_corrections"), lake
    ).version
    return audit.version_diff(lake, merged_version - 1, merged_version)


_PER_CLAIM = f"""SELECT oficina_id, siniestro_id, count(*) AS n, list_sort(list(row({CLAIM_FIELDS_SQL}))) AS content,
        sum(importe_reclamado) FILTER (isfinite(importe_reclamado)) AS amount
    FROM {{}} WHERE siniestro_id IS NOT NULL GROUP BY 1, 2""".format
LAKE_VERSION_DIFF_SQL = f"""WITH {MERGED_LAKE_CTES}, a AS ({_PER_CLAIM("lake")}), b AS ({_PER_CLAIM("merged")})
SELECT oficina_id, siniestro_id,
    CASE WHEN a.n IS NULL THEN 'ALTA' WHEN b.n IS NULL THEN 'BAJA' ELSE 'MODIFICADO' END AS cambio,
    coalesce(a.n, 0) AS filas_antes, coalesce(b.n, 0) AS filas_despues,
    a.amount AS importe_antes, b.amount AS importe_despues
FROM a FULL JOIN b USING (oficina_id, siniestro_id) WHERE a.content IS DISTINCT FROM b.content"""


def lake_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections, roll back to the previous version and return the partition totals for each version."""
    lake = build_accepted_claims_lake(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    merged_version = jobs.merge_corrections(
        read_table(spark, data_dir, "claim_corrections"), lake
    ).version
    return audit.totals_by_version(
        lake,
        [merged_version - 1, merged_version, lake.restore(merged_version - 1).version],
    )


LAKE_ROLLBACK_SQL = f"""WITH {MERGED_LAKE_CTES}
SELECT version::BIGINT AS version, tipo_seguro, anio_accidente, count(*) AS filas,
    sum(importe_reclamado) FILTER (isfinite(importe_reclamado)) AS importe_total
FROM (SELECT unnest([0, 2]) AS version, * FROM lake UNION ALL SELECT 1, * FROM merged) GROUP BY ALL"""


def lake_append_new_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Load the accepted claims, append valid landed claims not yet in the lake and return the appended rows."""
    folder = resolve_output_folder(spark, output_dir)
    lake = build_accepted_claims_lake(spark, data_dir, folder)
    validator = Validator.read(spark, data_dir, as_of)
    appended_df = jobs.append_new_claims(
        read_landed_claims(spark, data_dir), lake, f"{folder}/cuarentena", validator
    )
    return appended_df.drop("origen", "origen_id")


LAKE_APPEND_NEW_CLAIMS_SQL = f"""WITH {CHECKED_CTE}
SELECT oficina_id, siniestro_id, dia::VARCHAR AS fecha_accidente, tipo_seguro, importe_reclamado, dni_asegurado,
    codigo_proveedor, left(fecha_accidente, 4) AS anio_accidente, {LAKE_AMOUNT_BAND_SQL} AS rango_importe
FROM checked ANTI JOIN claims_accepted USING (oficina_id, siniestro_id) WHERE valido
QUALIFY row_number() OVER (PARTITION BY oficina_id, siniestro_id ORDER BY emitido_en DESC, registro_id DESC) = 1"""
