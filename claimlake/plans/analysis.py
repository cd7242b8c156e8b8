"""Plans for duplicate detection, claim timelines and run trace audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.models.warehouse import Warehouse
from claimlake.plans.inputs import (
    CLOSING_DATE,
    CLAIM_FIELDS_SQL,
    SILVER_CTE,
    read_accepted_claims,
    read_landed_claims,
    resolve_output_folder,
    silver,
)
from claimlake.reports import duplicates, timelines, traces
from claimlake.sources.tables import read_table
from claimlake.validation.validator import Validator


def duplicate_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims stored more than once by the same office, as exact duplicates or conflicting versions."""
    return duplicates.find_duplicate_keys(read_accepted_claims(spark, data_dir))


DUPLICATE_CLAIM_KEYS_SQL = f"""
SELECT oficina_id, siniestro_id, count(*) AS filas, count(DISTINCT row({CLAIM_FIELDS_SQL})) AS variantes,
    first(fila_id ORDER BY aceptado_en, fila_id) AS primera_fila_id,
    last(fila_id ORDER BY aceptado_en, fila_id) AS ultima_fila_id
FROM claims_accepted WHERE siniestro_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""


def duplicate_claim_groups(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Group valid records by accident, transitively linking resubmissions and claims refiled under new IDs."""
    return duplicates.assign_accident_groups(
        Validator.read(spark, data_dir, as_of).valid(
            read_landed_claims(spark, data_dir)
        )
    )


def claim_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 table ``historial_siniestros``, with each claim version and its validity period."""
    history_df = timelines.build_claim_state_history(
        read_accepted_claims(spark, data_dir),
        read_table(spark, data_dir, "claim_corrections"),
    )
    return Warehouse(
        spark, f"{resolve_output_folder(spark, output_dir)}/modelos"
    ).replace("historial_siniestros", history_df)


CLAIM_HISTORY_SQL = f"""WITH changes AS (
    SELECT oficina_id, {CLAIM_FIELDS_SQL}, aceptado_en AS valido_desde, 0 AS kind, fila_id AS id, false AS anulado
    FROM claims_accepted
    UNION ALL SELECT oficina_id, {CLAIM_FIELDS_SQL}, cambiado_en, 1, cambio_id, anulado FROM claim_corrections
),
counting AS (
    SELECT * FROM changes WHERE siniestro_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oficina_id, siniestro_id, valido_desde ORDER BY kind DESC, id DESC) = 1
)
SELECT oficina_id, {CLAIM_FIELDS_SQL}, valido_desde,
    lead(valido_desde) OVER (PARTITION BY oficina_id, siniestro_id ORDER BY valido_desde) AS valido_hasta,
    valido_hasta IS NULL AS vigente
FROM counting QUALIFY NOT anulado"""


def repeat_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with the insured person's recent claim history, to identify repeat claimants."""
    history_cols = ("previos_30d", "importe_365d", "dias_desde_anterior")
    return timelines.repeat_claims(silver(spark, data_dir)).select(
        "fila_id", "dni_asegurado", "dia", *history_cols
    )


REPEAT_CLAIMS_SQL = f"""WITH {SILVER_CTE}
SELECT fila_id, dni_asegurado, dia,
    count(*) OVER (person RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previos_30d,
    coalesce(sum(importe) OVER (person RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)
        AS importe_365d,
    (dia - max(dia) OVER (person RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))::INT
        AS dias_desde_anterior
FROM silver WHERE dia IS NOT NULL AND dni_asegurado IS NOT NULL
WINDOW person AS (PARTITION BY dni_asegurado ORDER BY dia)"""


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily volume and cost per insurance type, with rolling 30-day and year-to-date totals."""
    return timelines.daily_cost(silver(spark, data_dir))


DAILY_COST_TREND_SQL = f"""WITH {SILVER_CTE},
years AS (SELECT DISTINCT tipo, year(dia) AS anio FROM silver WHERE tipo IS NOT NULL AND dia IS NOT NULL),
calendar AS (
    SELECT tipo, unnest(generate_series(make_date(anio, 1, 1), make_date(anio, 12, 31), INTERVAL 1 DAY))::DATE AS dia
    FROM years
),
daily AS (
    SELECT tipo AS tipo_seguro, dia, count(importe) AS siniestros, coalesce(sum(importe), 0) AS importe
    FROM calendar LEFT JOIN silver USING (tipo, dia) GROUP BY tipo, dia
)
SELECT *, sum(siniestros) OVER recent::BIGINT AS siniestros_30d, sum(importe) OVER recent AS importe_30d,
    sum(importe) OVER (PARTITION BY tipo_seguro, year(dia) ORDER BY dia) AS importe_anual
FROM daily WINDOW recent AS (PARTITION BY tipo_seguro ORDER BY dia RANGE INTERVAL 29 DAY PRECEDING)"""


def trace_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each office's runs from its trace, flagging incomplete runs and row count mismatches."""
    return traces.audit_office_runs(read_table(spark, data_dir, "run_trace"))


TRACE_RUN_AUDIT_SQL = """WITH numbered AS (
    SELECT *, count(*) FILTER (fase = 'ingesta') OVER (PARTITION BY oficina_id ORDER BY traza_id) AS run FROM run_trace
),
runs AS (
    SELECT min(traza_id) AS primera_traza_id, oficina_id, count(*) AS entradas,
        min(anotado_en) AS inicio, max(anotado_en) AS fin,
        arg_max(numbered, traza_id) FILTER (fase = 'ingesta') AS i,
        arg_max(numbered, traza_id) FILTER (fase = 'validacion') AS v,
        arg_max(numbered, traza_id) FILTER (fase = 'transformacion_delta') AS l
    FROM numbered GROUP BY oficina_id, run
)
SELECT * EXCLUDE (i, v, l), i.registros_generados AS generados, v.registros_validos AS validos,
    l.registros_salida AS cargados, l.delta_version AS version,
    CASE WHEN i IS NULL OR v IS NULL OR l IS NULL THEN 'INCOMPLETA'
        WHEN generados = v.registros_entrada AND generados = validos + v.registros_invalidos
            AND validos = l.registros_entrada AND validos = cargados THEN 'OK'
        ELSE 'DESCUADRE' END AS resultado
FROM runs"""


def trace_reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rejection reasons in the office traces by month."""
    return traces.reject_trend(read_table(spark, data_dir, "run_trace"))


TRACE_REJECT_TREND_SQL = """WITH validations AS (
    SELECT * FROM run_trace WHERE fase = 'validacion'
    QUALIFY row_number() OVER (PARTITION BY oficina_id, anotado_en ORDER BY traza_id) = 1
),
totals AS (
    SELECT strftime(make_timestamp(epoch_us(anotado_en)), '%Y-%m') AS mes,
        coalesce(regexp_replace(reason.motivo, '[0-9]+', '#', 'g'), 'desconocido') AS motivo,
        coalesce(sum(reason.total), 0)::BIGINT AS total, count(DISTINCT oficina_id) AS oficinas
    FROM (SELECT *, unnest(motivos_rechazo) AS reason FROM validations) WHERE reason IS NOT NULL GROUP BY 1, 2
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY mes), 0) AS cuota FROM totals"""
