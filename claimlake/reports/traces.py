"""Audit reports for office run traces, numbered in append order (traza_id), and the pipeline's own run traces."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import dates
from claimlake.operators.ordered import OrderedGroups
from claimlake.sources.trace import INTAKE, LAKE_LOAD, VALIDATION


def audit_office_runs(entries: DataFrame) -> DataFrame:
    """Sessionize each office's entries into runs, starting a run at the first entry and at every intake.

    A run is INCOMPLETA if a phase is missing, OK if row counts reconcile across phases, and DESCUADRE otherwise.
    If a phase is repeated, its latest entry is used.
    """
    metric_cols = (
        "entradas",
        "inicio",
        "fin",
        "generados",
        "validos",
        "cargados",
        "version",
    )
    return _summarize_runs(entries).select(
        "primera_traza_id", "oficina_id", *metric_cols, "resultado"
    )


def as_office_trace(entries: DataFrame) -> DataFrame:
    """Convert `RunTrace` entries to the office trace schema used by `audit_office_runs` and `reject_trend`.

    Entries are numbered by timestamp, batch and phase, and assigned to office 0.
    """
    phase_order = F.array_position(
        F.lit([INTAKE, VALIDATION, LAKE_LOAD]), F.col("fase")
    )
    office_entries = entries.withColumns(
        {"oficina_id": F.lit(0).cast("bigint"), "_phase": phase_order}
    )
    ordered_entries = OrderedGroups(
        office_entries, ["oficina_id"], ["anotado_en", "lote_id", "_phase"]
    )
    numbered = ordered_entries.with_earlier_sum("traza_id", F.lit(1))
    return numbered.withColumn("motivos_rechazo", F.col("mensajes_rechazo")).drop(
        "_phase"
    )


def audit_pipeline_runs(entries: DataFrame) -> DataFrame:
    """Return rows per phase, errors by message and outcome for each `RunTrace` run, numbered from 1 (ejecucion).

    Outcomes are the same as in `audit_office_runs`. A load is attributed to the latest preceding validation.
    """
    runs = _summarize_runs(
        as_office_trace(entries),
        F.max_by("mensajes_rechazo", _trace_id_for_phase(VALIDATION)).alias("motivos"),
    )
    return (
        OrderedGroups(runs, ["oficina_id"], ["primera_traza_id"])
        .with_earlier_sum("earlier", F.lit(1))
        .selectExpr(
            "earlier + 1 AS ejecucion",
            "generados",
            "validos",
            "rejected AS invalidos",
            "aggregate(motivos.total, 0L, (errors, total) -> errors + total) AS errores",
            "motivos",
            "offered AS leidos",
            "cargados",
            "resultado",
        )
    )


def reject_trend(entries: DataFrame) -> DataFrame:
    """Return error count, office count and share of monthly errors per UTC month and reject reason.

    Digits in messages are masked so that similar reasons are grouped together. Duplicate entries are counted once.
    """
    validations = entries.filter(F.col("fase") == VALIDATION).groupBy(
        "oficina_id", "anotado_en"
    )
    deduped = validations.agg(F.min_by("motivos_rechazo", "traza_id").alias("reasons"))
    reasons = deduped.select(
        "oficina_id", "anotado_en", F.explode("reasons").alias("reason")
    ).filter("reason IS NOT NULL")
    month = dates.month_label(dates.utc_day(F.col("anotado_en")))
    masked_reason = F.coalesce(
        F.regexp_replace("reason.motivo", "[0-9]+", "#"), F.lit("desconocido")
    )
    totals = reasons.groupBy(month.alias("mes"), masked_reason.alias("motivo")).agg(
        F.coalesce(F.sum("reason.total"), F.lit(0)).alias("total"),
        F.count_distinct("oficina_id").alias("oficinas"),
    )
    return totals.withColumn(
        "cuota", F.try_divide("total", F.sum("total").over(Window.partitionBy("mes")))
    )


def _trace_id_for_phase(phase: str) -> Column:
    return F.expr(f"if(fase = '{phase}', traza_id, NULL)")


def _summarize_runs(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    ordered_entries = OrderedGroups(
        entries.drop("motivos_rechazo"), ["oficina_id"], ["traza_id"]
    )
    with_prior_intake = ordered_entries.with_earlier_max(
        "earlier_intake", _trace_id_for_phase(INTAKE)
    )
    runs = with_prior_intake.groupBy(
        "oficina_id", F.coalesce(_trace_id_for_phase(INTAKE), "earlier_intake")
    ).agg(
        F.min("traza_id").alias("primera_traza_id"),
        F.count("*").alias("entradas"),
        F.min("anotado_en").alias("inicio"),
        F.max("anotado_en").alias("fin"),
        F.max_by("registros_generados", _trace_id_for_phase(INTAKE)).alias("generados"),
        F.max_by("registros_entrada", _trace_id_for_phase(VALIDATION)).alias("checked"),
        F.max_by("registros_validos", _trace_id_for_phase(VALIDATION)).alias("validos"),
        F.max_by("registros_invalidos", _trace_id_for_phase(VALIDATION)).alias(
            "rejected"
        ),
        F.max_by("registros_entrada", _trace_id_for_phase(LAKE_LOAD)).alias("offered"),
        F.max_by("registros_salida", _trace_id_for_phase(LAKE_LOAD)).alias("cargados"),
        F.max_by("delta_version", _trace_id_for_phase(LAKE_LOAD)).alias("version"),
        F.least(
            *[
                F.count(_trace_id_for_phase(phase))
                for phase in (INTAKE, VALIDATION, LAKE_LOAD)
            ]
        ).alias("rarest_phase"),
        *extra_aggs,
    )
    all_checked = F.expr(
        "generados = checked AND generados = try_add(validos, rejected)"
    )
    all_loaded = F.expr("validos = offered AND validos = cargados")
    is_incomplete = F.col("rarest_phase") == 0
    outcome = (
        F.when(is_incomplete, "INCOMPLETA")
        .when(all_checked & all_loaded, "OK")
        .otherwise("DESCUADRE")
    )
    return runs.withColumn("resultado", outcome)
