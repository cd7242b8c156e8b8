"""Plans that validate the landed feed and report on rejected records."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.plans.inputs import (
    CHECKED_CTE,
    CLOSING_DATE,
    CLAIM_FIELDS_SQL,
    read_landed_claims,
    resolve_output_folder,
)
from claimlake.reports import layers, quality
from claimlake.schemas import CLAIM_FIELDS
from claimlake.sources.trace import VALIDATION, RunTrace
from claimlake.validation import jobs
from claimlake.validation.validator import Validator


def validate_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write the landed claims that pass validation to ``validos``, in the format the lake load expects."""
    path = f"{resolve_output_folder(spark, output_dir)}/validos"
    return jobs.write_valid_claims(
        read_landed_claims(spark, data_dir),
        path,
        Validator.read(spark, data_dir, as_of),
    )


VALIDATE_CLAIMS_SQL = f"""WITH {CHECKED_CTE}
SELECT registro_id, oficina_id, siniestro_id, dia::VARCHAR AS fecha_accidente, tipo_seguro, importe_reclamado,
    dni_asegurado, codigo_proveedor
FROM checked WHERE valido"""


def quarantine_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write the rejected claims to ``cuarentena`` with their batch position, errors and original values."""
    path = f"{resolve_output_folder(spark, output_dir)}/cuarentena"
    quarantine_df = jobs.write_quarantine(
        read_landed_claims(spark, data_dir),
        path,
        Validator.read(spark, data_dir, as_of),
    )
    return quarantine_df.select(
        "registro_id", "lote_id", "indice", "siniestro_id", "campos", "datos_originales"
    )


QUARANTINE_CLAIMS_SQL = f"""WITH {CHECKED_CTE}
SELECT registro_id, lote_id, dense_rank() OVER (PARTITION BY lote_id ORDER BY registro_id) - 1 AS indice,
    siniestro_id, campos, struct_pack({CLAIM_FIELDS_SQL}) AS datos_originales
FROM checked QUALIFY NOT valido"""


def validation_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Append each batch's counts, reject rate and reasons to ``traza`` and return this run's validation entries."""
    trace = RunTrace(spark, f"{resolve_output_folder(spark, output_dir)}/traza")
    run_id = uuid.uuid4().hex
    jobs.trace_batches(
        read_landed_claims(spark, data_dir),
        trace,
        Validator.read(spark, data_dir, as_of),
        run_id,
    )
    count_cols = ("registros_entrada", "registros_validos", "registros_invalidos")
    entries_df = trace.read(run_id).filter(f"fase = '{VALIDATION}'")
    return entries_df.select(
        "lote_id", *count_cols, "tasa_rechazo", "motivos_rechazo", "estado"
    )


_FAILURES = ", ".join(
    f"{{campo: '{name}', total: count(*) FILTER (list_contains(campos, '{name}'))}}"
    for name in CLAIM_FIELDS
)
VALIDATION_TRACE_SQL = f"""WITH {CHECKED_CTE},
batches AS (
    SELECT lote_id, count(*) AS n, count(*) FILTER (NOT valido) AS bad, [{_FAILURES}] AS failures
    FROM checked GROUP BY lote_id
),
divided AS (SELECT *, bad * 10000 // n AS whole, 2 * (bad * 10000 % n) AS rest FROM batches)
SELECT lote_id, n AS registros_entrada, n - bad AS registros_validos, bad AS registros_invalidos,
    (whole + (rest > n OR rest = n AND whole % 2 = 1)::INT) / 10000 AS tasa_rechazo,
    list_filter(failures, lambda f: f.total > 0) AS motivos_rechazo, 'ok' AS estado
FROM divided"""


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Quarantine the rejected claims, then normalize and revalidate them.

    Recovered claims are written to ``recuperados`` and returned; the rest are written to ``cuarentena_restante``.
    """
    folder = resolve_output_folder(spark, output_dir)
    validator = Validator.read(spark, data_dir, as_of)
    quarantine_df = jobs.write_quarantine(
        read_landed_claims(spark, data_dir), f"{folder}/cuarentena", validator
    )
    jobs.replay_quarantine(
        quarantine_df,
        f"{folder}/recuperados",
        f"{folder}/cuarentena_restante",
        validator,
    )
    return jobs.read_valid_claims(spark, f"{folder}/recuperados")


_UPPER = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')".format
QUARANTINE_REPLAY_SQL = rf"""WITH rejected AS (
    WITH {CHECKED_CTE}
    SELECT *, trim(fecha_accidente, ' ') AS fecha, split(fecha, '/') AS parts FROM records WHERE NOT valido
),
mended AS (
    SELECT registro_id, oficina_id, siniestro_id, importe_reclamado,
        CASE WHEN regexp_full_match(fecha, '\d\d?/\d\d?/\d{{4}}')
            THEN concat_ws('-', parts[3], lpad(parts[2], 2, '0'), lpad(parts[1], 2, '0')) ELSE fecha
        END AS fecha_accidente,
        {_UPPER("tipo_seguro")} AS tipo_seguro,
        replace({_UPPER("dni_asegurado")}, '-', '') AS dni_asegurado,
        {_UPPER("codigo_proveedor")} AS codigo_proveedor
    FROM rejected
)
SELECT * FROM ({VALIDATE_CLAIMS_SQL.replace("claims_raw", "mended")})"""


def claim_error_details(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return every validation error with its record, field and error type."""
    return quality.error_details(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


CLAIM_ERROR_DETAILS_SQL = f"WITH {CHECKED_CTE} SELECT registro_id, unnest(errores, recursive := true) FROM records"


def business_rule_messages(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return business rule violations with human-readable messages for the offices."""
    return quality.business_messages(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


BUSINESS_RULE_MESSAGES_SQL = f"""WITH {CHECKED_CTE}
SELECT registro_id, campo, 'Value error, ' || CASE campo
    WHEN 'fecha_accidente' THEN concat('Fecha ', dia, ' no puede ser futura')
    WHEN 'tipo_seguro'
        THEN concat('Tipo de seguro ''', tipo_seguro, ''' no válido. Debe ser [''HOGAR'', ''COCHE'', ''SALUD'']')
    WHEN 'importe_reclamado' THEN concat(
        'Importe ', importe_reclamado, '€ excede el máximo para ', tipo_seguro, ' (', importe_maximo::BIGINT, '€)')
    WHEN 'dni_asegurado' THEN if(letra IS NULL,
        concat('DNI ''', dni_asegurado, ''' no tiene formato válido (8 números + letra)'),
        concat('Letra del DNI ''', right(dni_asegurado, 1), ''' incorrecta. Debería ser ', letra))
    ELSE concat('Código ''', codigo_proveedor, ''' no válido para seguro ', tipo_seguro) END AS mensaje
FROM (SELECT *, unnest(errores, recursive := true) FROM records)
WHERE tipo_error = 'value_error'"""


def reject_reasons(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Count validation errors per field and error type to identify the most common reject reasons."""
    return quality.reject_reasons(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


REJECT_REASONS_SQL = f"""WITH {CHECKED_CTE}
SELECT campo, tipo_error, count(*) AS total, count(DISTINCT lote_id) AS lotes
FROM (SELECT lote_id, unnest(errores, recursive := true) FROM checked) GROUP BY ALL"""


def reject_message_counts(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Count occurrences of each error message to identify recurring invalid values from the source."""
    return quality.message_counts(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


REJECT_MESSAGE_COUNTS_SQL = f"""WITH {CHECKED_CTE}
SELECT campo, CASE tipo_error
    WHEN 'int_type' THEN 'Input should be a valid integer'
    WHEN 'greater_than_equal' THEN 'Input should be greater than or equal to 10000'
    WHEN 'less_than_equal' THEN 'Input should be less than or equal to 99999'
    WHEN 'datetime_type' THEN 'Input should be a valid datetime'
    WHEN 'datetime_from_date_parsing' THEN 'Input should be a valid datetime or date'
    WHEN 'string_type' THEN 'Input should be a valid string'
    WHEN 'float_type' THEN 'Input should be a valid number'
    WHEN 'greater_than' THEN 'Input should be greater than 0'
    WHEN 'string_too_short' THEN 'String should have at least 9 characters'
    WHEN 'string_too_long' THEN 'String should have at most 9 characters'
    ELSE worded.mensaje END AS mensaje, count(*) AS total
FROM (SELECT registro_id, unnest(errores, recursive := true) FROM checked)
LEFT JOIN ({BUSINESS_RULE_MESSAGES_SQL}) worded USING (registro_id, campo) GROUP BY 1, 2"""


def reject_preview(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return the first three rejected claims in each batch with the fields that failed validation."""
    return quality.reject_preview(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


REJECT_PREVIEW_SQL = f"""WITH {CHECKED_CTE}
SELECT lote_id, row_number() OVER (PARTITION BY lote_id ORDER BY registro_id)::INT AS orden, registro_id,
    siniestro_id, campos
FROM records WHERE NOT valido QUALIFY orden <= 3"""


def national_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each national ID with its validation status, expected check letter, and row and office counts."""
    return quality.national_ids(read_landed_claims(spark, data_dir))


NATIONAL_ID_CHECK_SQL = f"""WITH {CHECKED_CTE}
SELECT dni_asegurado,
    CASE WHEN length(dni_asegurado) < 9 THEN 'CORTO' WHEN length(dni_asegurado) > 9 THEN 'LARGO'
        WHEN letra IS NULL THEN 'FORMATO' WHEN letra != right(dni_asegurado, 1) THEN 'LETRA' ELSE 'VALIDO'
    END AS estado,
    letra AS letra_esperada, count(*) AS filas, count(DISTINCT oficina_id) AS oficinas
FROM checked WHERE dni_asegurado IS NOT NULL GROUP BY ALL"""


def reject_resolution(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Match each rejected claim to its first valid resubmission, if any, and compute the time to resolution."""
    return quality.reject_resolution(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


REJECT_RESOLUTION_SQL = f"""WITH {CHECKED_CTE}
SELECT r.registro_id, r.oficina_id, r.siniestro_id, v.registro_id AS resuelto_por,
    (epoch_us(v.emitido_en) - epoch_us(r.emitido_en)) // 1000000 AS segundos
FROM (SELECT * FROM records WHERE NOT valido) r
LEFT JOIN (SELECT * FROM records WHERE valido) v ON r.oficina_id = v.oficina_id AND r.siniestro_id = v.siniestro_id
    AND (v.emitido_en, v.registro_id) > (r.emitido_en, r.registro_id)
QUALIFY row_number() OVER (PARTITION BY r.registro_id ORDER BY v.emitido_en, v.registro_id) = 1"""


def office_quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return each office's monthly reject rate, previous month's rate and most frequently failing field."""
    return quality.office_scorecard(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


OFFICE_QUALITY_SCORECARD_SQL = f"""WITH {CHECKED_CTE},
months AS (
    SELECT oficina_id, date_trunc('month', make_timestamp(epoch_us(emitido_en))) AS start, count(*) AS registros,
        count(*) FILTER (NOT valido) AS invalidos, [{_FAILURES}] AS failures
    FROM records GROUP BY 1, 2
),
rated AS (SELECT *, invalidos / registros AS rate, list_max([f.total FOR f IN failures]) AS most FROM months)
SELECT m.oficina_id, strftime(m.start, '%Y-%m') AS mes, m.registros, m.invalidos, m.rate AS tasa_rechazo,
    p.rate AS tasa_mes_anterior, [f.campo FOR f IN m.failures IF f.total = m.most AND m.most > 0][1] AS campo_principal
FROM rated m LEFT JOIN rated p ON m.oficina_id = p.oficina_id AND m.start = p.start + INTERVAL 1 MONTH"""


def gold_quality_summary(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Count the ingested, valid and rejected records."""
    return quality.summary(
        read_landed_claims(spark, data_dir), Validator.read(spark, data_dir, as_of)
    )


GOLD_QUALITY_SUMMARY_SQL = f"""WITH {CHECKED_CTE}
SELECT 'TOTAL INGESTADOS' AS metrica, count(*) AS valor FROM checked
UNION ALL SELECT 'TOTAL VALIDADOS', count(*) FROM checked WHERE valido
UNION ALL SELECT 'TOTAL RECHAZADOS', count(*) FROM checked WHERE NOT valido"""


def layer_views(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Register the bronze, silver and gold views over the landed feed and count their rows per insurance type."""
    claims_df = read_landed_claims(spark, data_dir)
    layers.register_views(
        claims_df, Validator.read(spark, data_dir, as_of).valid(claims_df)
    )
    return layers.counts_by_type(spark)


LAYER_VIEWS_SQL = f"""WITH {CHECKED_CTE}
SELECT capa, tipo_seguro, count(*) AS total
FROM (SELECT tipo_seguro, unnest(if(valido, ['bronze', 'silver', 'gold'], ['bronze'])) AS capa FROM checked)
GROUP BY ALL"""
