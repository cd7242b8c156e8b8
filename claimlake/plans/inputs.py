"""Shared plan inputs and their equivalent CTEs for the reference queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.lake.layout import lake_rows, open_lake, with_year_and_range
from claimlake.models.silver import build_silver_claims
from claimlake.schemas import CLAIM_FIELDS
from claimlake.sources.scratch import new_scratch_path
from claimlake.sources.tables import read_table
from claimlake.sources.versioned import VersionedTable

# Cutoff date of the source tables, used as the default as-of date for validation.
CLOSING_DATE = date(2026, 12, 4)

CLAIM_FIELDS_SQL = ", ".join(CLAIM_FIELDS)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if it is not set."""
    return str(output_dir or new_scratch_path(spark, "output"))


def read_landed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw claims feed, including invalid records."""
    return read_table(spark, data_dir, "claims_raw")


CHECKED_CTE = rf"""
dated_raw AS (
    SELECT r.*, t.importe_maximo, p.codigo_proveedor IS NOT NULL AS aprobado,
        CASE WHEN regexp_full_match(r.fecha_accidente,
                '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?') AND r.fecha_accidente >= '0001'
            THEN try_cast(left(r.fecha_accidente, 10) AS DATE) END AS dia,
        CASE WHEN regexp_full_match(dni_asegurado, '[0-9]{{8}}[A-Z]')
            THEN substr('TRWAGMYFPDXBNJZSQVHLCKE', try_cast(left(dni_asegurado, 8) AS INT) % 23 + 1, 1) END AS letra
    FROM claims_raw r
    LEFT JOIN insurance_types t ON r.tipo_seguro = t.tipo_seguro
    LEFT JOIN providers p ON r.tipo_seguro = p.tipo_seguro AND r.codigo_proveedor = p.codigo_proveedor
),
faults AS (
    SELECT *, list_filter([
        {{campo: 'siniestro_id', tipo_error: CASE WHEN siniestro_id IS NULL THEN 'int_type'
            WHEN siniestro_id < 10000 THEN 'greater_than_equal' WHEN siniestro_id > 99999 THEN 'less_than_equal' END}},
        {{campo: 'fecha_accidente', tipo_error: CASE WHEN fecha_accidente IS NULL THEN 'datetime_type'
            WHEN dia IS NULL THEN 'datetime_from_date_parsing' WHEN dia > DATE '{CLOSING_DATE}' THEN 'value_error' END}},
        {{campo: 'tipo_seguro', tipo_error: CASE WHEN tipo_seguro IS NULL THEN 'string_type'
            WHEN importe_maximo IS NULL THEN 'value_error' END}},
        {{campo: 'importe_reclamado', tipo_error: CASE WHEN importe_reclamado IS NULL THEN 'float_type'
            WHEN isnan(importe_reclamado) OR importe_reclamado <= 0 THEN 'greater_than'
            WHEN importe_reclamado > importe_maximo THEN 'value_error' END}},
        {{campo: 'dni_asegurado', tipo_error: CASE WHEN dni_asegurado IS NULL THEN 'string_type'
            WHEN length(dni_asegurado) < 9 THEN 'string_too_short' WHEN length(dni_asegurado) > 9 THEN 'string_too_long'
            WHEN letra IS DISTINCT FROM right(dni_asegurado, 1) THEN 'value_error' END}},
        {{campo: 'codigo_proveedor', tipo_error: CASE
            WHEN codigo_proveedor IS NOT NULL AND importe_maximo IS NOT NULL AND NOT aprobado THEN 'value_error' END}}
    ], lambda e: e.tipo_error IS NOT NULL) AS errores
    FROM dated_raw
),
checked AS (SELECT *, len(errores) = 0 AS valido, list_transform(errores, lambda e: e.campo) AS campos FROM faults),
records AS (SELECT DISTINCT ON (registro_id) * FROM checked)"""


def read_accepted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted claims table without transformations."""
    return read_table(spark, data_dir, "claims_accepted")


ACCEPTED_CTE = r"""
accepted AS (
    SELECT *,
        CASE WHEN regexp_full_match(fecha_accidente, '\d{4}-\d\d-\d\d') AND fecha_accidente >= '0001'
            THEN try_cast(fecha_accidente AS DATE) END AS dia,
        CASE WHEN isfinite(importe_reclamado) THEN importe_reclamado END AS importe,
        (round(importe::VARCHAR::DECIMAL(38, 18), 2) * 100)::HUGEINT AS cents
    FROM claims_accepted
)"""


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver model from the accepted claims."""
    return build_silver_claims(
        with_year_and_range(read_accepted_claims(spark, data_dir).drop("aceptado_en"))
    )


SILVER_CTE = f"""{ACCEPTED_CTE},
silver AS (
    SELECT *, upper(trim(tipo_seguro, ' ')) AS tipo, left(fecha_accidente, 7) AS anio_mes,
        substr(fecha_accidente, 6, 2) AS mes_accidente, coalesce(left(fecha_accidente, 4), 'unknown') AS anio_accidente
    FROM accepted
    WHERE siniestro_id IS NOT NULL AND importe > 0
)"""


def build_accepted_claims_lake(
    spark: SparkSession, data_dir: str, output_dir: str
) -> VersionedTable:
    """Overwrite the lake table under ``output_dir`` with all accepted claims and return it."""
    lake = open_lake(spark, f"{output_dir}/lago")
    lake.overwrite(lake_rows(read_accepted_claims(spark, data_dir)))
    return lake


LAKE_AMOUNT_BAND_SQL = "CASE WHEN importe_reclamado < 1000 THEN 'bajo' WHEN importe_reclamado < 5000 THEN 'medio' ELSE 'alto' END"
_LAKE_COLUMNS_SQL = f"""oficina_id, siniestro_id, nullif(fecha_accidente, '') AS fecha_accidente,
        nullif(tipo_seguro, '') AS tipo_seguro, importe_reclamado, dni_asegurado, codigo_proveedor,
        coalesce(nullif(left(fecha_accidente, 4), ''), 'unknown') AS anio_accidente, {LAKE_AMOUNT_BAND_SQL} AS rango_importe"""
LAKE_CTE = f"lake AS (SELECT 'archivo' AS origen, fila_id AS origen_id, {_LAKE_COLUMNS_SQL} FROM claims_accepted)"
MERGED_LAKE_CTES = f"""{LAKE_CTE},
winners AS (
    SELECT * FROM claim_corrections WHERE siniestro_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oficina_id, siniestro_id ORDER BY cambiado_en DESC, cambio_id DESC) = 1
),
merged AS (
    SELECT * FROM lake ANTI JOIN winners USING (oficina_id, siniestro_id)
    UNION ALL
    SELECT 'correccion', cambio_id, {_LAKE_COLUMNS_SQL} FROM winners WHERE NOT anulado
)"""


def hundredths_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers, rounds half away from zero to an integer, then divides by 100."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    return (
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100"
    )
