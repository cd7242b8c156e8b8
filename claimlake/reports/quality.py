"""Data quality reports for the landed feed. Rows with the same registro_id are duplicates of one record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import dates, national_id
from claimlake.operators.ordered import OrderedGroups
from claimlake.operators.skew import join_lookup
from claimlake.schemas import CLAIM_FIELDS, CLAIM_KEY
from claimlake.sources.scratch import materialize
from claimlake.validation import validator as checks
from claimlake.validation.validator import Validator


def summary(landed: DataFrame, validator: Validator) -> DataFrame:
    """Count ingested, valid and rejected rows in a single scan."""
    counts = validator.check(landed).agg(
        F.count("*").alias("rows"), F.count_if("valido").alias("valid")
    )
    return counts.selectExpr(
        "stack(3, 'TOTAL INGESTADOS', rows, 'TOTAL VALIDADOS', valid, 'TOTAL RECHAZADOS', rows - valid)"
        " AS (metrica, valor)"
    )


def file_summary(bronze: DataFrame) -> DataFrame:
    """Count ingested, valid, rejected, corrupt and invalid-type records per file, plus a total row (null fichero)."""
    counts = {
        "ingestados": F.count("*"),
        "validados": F.count_if("valido"),
        "rechazados": F.count_if(~F.col("valido")),
        "ilegibles": F.count_if(F.array_contains("campos", checks.WHOLE_RECORD)),
        "tipo_invalido": F.count_if(F.array_contains("campos", "tipo_seguro")),
    }
    file_counts = bronze.groupBy("fichero").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    grand_total = file_counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts]
    )
    return file_counts.unionByName(grand_total, allowMissingColumns=True)


def error_details(landed: DataFrame, validator: Validator) -> DataFrame:
    """Return the error type for each record and failing field."""
    return checks.explode_error_kinds(
        validator.check(landed), validator.rules, "registro_id"
    ).distinct()


def business_messages(landed: DataFrame, validator: Validator) -> DataFrame:
    """Return the error message, including the invalid value, for each record and violated business rule."""
    rejected = validator.with_errors(checks.filter_rejected(validator.check(landed)))
    errors = rejected.select("registro_id", F.inline_outer("errores")).filter(
        "type = 'value_error'"
    )
    return errors.selectExpr(
        "registro_id", "loc[0] AS campo", "msg AS mensaje"
    ).distinct()


def reject_reasons(landed: DataFrame, validator: Validator) -> DataFrame:
    """Count errors and affected batches per field and error type, including duplicate rows."""
    errors = checks.explode_error_kinds(
        validator.check(landed), validator.rules, "lote_id"
    )
    return errors.groupBy("campo", "tipo_error").agg(
        F.count("*").alias("total"), F.count_distinct("lote_id").alias("lotes")
    )


def message_counts(landed: DataFrame, validator: Validator) -> DataFrame:
    """Count errors per field and full message, including duplicate rows, to reveal recurring invalid values."""
    errors = validator.with_errors(
        checks.filter_rejected(validator.check(landed))
    ).select(F.inline_outer("errores"))
    return errors.groupBy(F.expr("loc[0] AS campo"), F.expr("msg AS mensaje")).agg(
        F.count("*").alias("total")
    )


def reject_preview(
    landed: DataFrame, validator: Validator, count: int = 3
) -> DataFrame:
    """Return the first ``count`` rejected records per batch. Spark applies the limit in each task before the shuffle."""
    rejected = checks.filter_rejected(validator.check(landed))
    records = rejected.select(
        "lote_id",
        "registro_id",
        "siniestro_id",
        checks.failing_fields().alias("campos"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("lote_id").orderBy("registro_id")
    )
    preview = (
        records.distinct()
        .withColumn("orden", row_number)
        .filter(F.col("orden") <= count)
    )
    return preview.select("lote_id", "orden", "registro_id", "siniestro_id", "campos")


def national_ids(landed: DataFrame) -> DataFrame:
    """Validate each distinct national id once, and return its expected check letter and row and office counts."""
    dni = F.col("dni_asegurado")
    return (
        landed.filter(dni.isNotNull())
        .groupBy("dni_asegurado")
        .agg(
            national_id.state(dni).alias("estado"),
            national_id.expected_check_letter(dni).alias("letra_esperada"),
            F.count("*").alias("filas"),
            F.count_distinct("oficina_id").alias("oficinas"),
        )
    )


def reject_resolution(landed: DataFrame, validator: Validator) -> DataFrame:
    """For each rejected record, return the claim's next valid record (resuelto_por) and the seconds to resolution.

    Few claims have a rejected record, so only the records of those claims are sorted.
    """
    sort_cols = ("emitido_en", "registro_id")
    check_results = materialize(
        validator.check(landed).select(*CLAIM_KEY, *sort_cols, "valido")
    )
    rejected_keys = materialize(
        checks.filter_rejected(check_results).select(*CLAIM_KEY).distinct()
    )
    records = join_lookup(
        check_results, rejected_keys, CLAIM_KEY, "left_semi", match_nulls=True
    )
    claim_groups = OrderedGroups(
        records, CLAIM_KEY, sort_cols, probe=check_results, has_copies=True
    )
    with_next_valid = claim_groups.with_later_min(
        "resend", F.when(F.col("valido"), F.struct(*sort_cols))
    )
    rejected = checks.filter_rejected(with_next_valid).distinct()
    return rejected.selectExpr(
        "registro_id",
        *CLAIM_KEY,
        "resend.registro_id AS resuelto_por",
        "(unix_micros(resend.emitido_en) - unix_micros(emitido_en)) div 1000000 AS segundos",
    )


def office_scorecard(landed: DataFrame, validator: Validator) -> DataFrame:
    """Return record and reject counts, reject rate, prior month's rate and top failing field per office and UTC month."""
    error_flags = [checks.has_field_error(field).alias(field) for field in CLAIM_FIELDS]
    month = dates.utc_month(F.col("emitido_en")).alias("month")
    records = (
        validator.check(landed)
        .select("registro_id", "oficina_id", month, *error_flags)
        .distinct()
    )
    monthly_counts = records.groupBy("oficina_id", "month").agg(
        F.count("*").alias("registros"),
        F.count_if(F.greatest(*CLAIM_FIELDS)).alias("invalidos"),
        F.array(*map(F.count_if, CLAIM_FIELDS)).alias("failures"),
    )
    reject_rate = F.col("invalidos") / F.col("registros")
    office_window = Window.partitionBy("oficina_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    top_failing_field = F.get(
        F.lit(list(CLAIM_FIELDS)),
        F.expr("int(array_position(failures, array_max(failures))) - 1"),
    )
    return monthly_counts.select(
        "oficina_id",
        dates.month_label(F.col("month")).alias("mes"),
        "registros",
        "invalidos",
        reject_rate.alias("tasa_rechazo"),
        F.max(reject_rate)
        .over(office_window.rangeBetween(-1, -1))
        .alias("tasa_mes_anterior"),
        F.when(F.col("invalidos") > 0, top_failing_field).alias("campo_principal"),
    )
