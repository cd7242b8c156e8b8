"""Validation metrics for the run trace: record counts, reject rates and rejection reasons."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimlake.functions.money import rounded_ratio
from claimlake.sources import trace
from claimlake.validation.validator import Validator, filter_rejected, filter_valid

# Expected fraction of rejected records in a feed.
EXPECTED_REJECT_RATE = 0.05

# Column that stores `Validator.reason_numbers` for materialized JSON records.
REASONS_COLUMN = "_reasons"

_COUNTS_SCHEMA = "registros_entrada bigint, registros_validos bigint, registros_invalidos bigint, total array<bigint>"


class WriteCounts:
    """Observes counts of validated claims as they are written. Use either `whole`, or both `valid` and `rejected`.

    There must be no shuffle between the observation and the write, as tasks before a shuffle can be counted twice.
    """

    def __init__(self, validator: Validator):
        self._validator = validator
        self._by_reason = Observation()
        self._valid: Observation | None = None

    def whole(self, validated: DataFrame) -> DataFrame:
        """Return all claims, with an observation that counts them on write."""
        with_reasons = validated.withColumn(
            "_numbers", _reason_numbers(self._validator, validated)
        )
        counts = _count_aggregates(_reasons(self._validator, validated), rows="1")
        return with_reasons.observe(self._by_reason, *counts).drop("_numbers")

    def valid(self, validated: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` of the valid claims, with an observation that counts the rows on write."""
        self._valid = Observation()
        return (
            filter_valid(validated)
            .select(*columns)
            .observe(self._valid, F.count("*").alias("rows"))
        )

    def rejected(self, validated: DataFrame) -> DataFrame:
        """Return the rejected claims, with an observation that counts them on write."""
        return self.whole(filter_rejected(validated))

    def totals(self) -> dict:
        """Return the _COUNTS_SCHEMA fields for all claims. Blocks until the observed writes complete."""
        counts = self._by_reason.get
        valid_count = self._valid.get["rows"] if self._valid else 0
        return counts | {
            name: counts[name] + valid_count
            for name in ("registros_entrada", "registros_validos")
        }


def compute_validation_metrics(
    validator: Validator,
    validated: DataFrame,
    *keys: str,
    counted: WriteCounts | None = None,
) -> DataFrame:
    """Compute input, valid and invalid counts, reject rate, and errors per field and message, overall or by ``keys``.

    Messages are counted without their offending values, so their cardinality is bounded by the number of rules.
    If ``counted`` is given, overall metrics reuse its observed counts instead of rescanning the claims.
    """
    reasons = _reasons(validator, validated)
    if counted is None or keys:
        # Rejects share few distinct reason combinations, so pre-aggregating makes the per-reason counts cheap.
        by_reason_combination = validated.groupBy(
            *keys, _reason_numbers(validator, validated).alias("_numbers")
        )
        counts = (
            by_reason_combination.agg(F.count("*").alias("rows"))
            .groupBy(*keys)
            .agg(*_count_aggregates(reasons, rows="rows"))
        )
    else:
        counts = validated.sparkSession.createDataFrame(
            pa.Table.from_pylist([counted.totals()]), _COUNTS_SCHEMA
        )

    fields, messages = map(list, zip(*reasons))
    field_total_exprs = {
        name: " + ".join(
            f"total[{i}]" for i, field in enumerate(fields) if field == name
        )
        for name in fields
    }
    by_field = F.lit(list(field_total_exprs)).alias("campo"), F.expr(
        f"array({', '.join(field_total_exprs.values())})"
    ).alias("total")
    by_message = F.lit(fields).alias("campo"), F.lit(messages).alias("motivo"), "total"
    metric_columns = {
        "tasa_rechazo": rounded_ratio(
            F.col("registros_invalidos"), F.col("registros_entrada"), 4, half_even=True
        ),
        "motivos_rechazo": F.filter(
            F.arrays_zip(*by_field), lambda reason: reason["total"] > 0
        ),
        "mensajes_rechazo": F.filter(
            F.arrays_zip(*by_message), lambda reason: reason["total"] > 0
        ),
    }
    return counts.withColumns(metric_columns).drop("total")


def build_trace_entries(
    metrics_df: DataFrame, expected_reject_rate: float = EXPECTED_REJECT_RATE
) -> DataFrame:
    """Build an intake entry and a validation entry for each row returned by `compute_validation_metrics`."""
    entries = metrics_df.withColumn(
        "fase", F.explode(F.lit([trace.INTAKE, trace.VALIDATION]))
    )
    is_intake = F.col("fase") == trace.INTAKE
    is_validation = F.col("fase") == trace.VALIDATION
    metric_names = (
        "registros_entrada",
        "registros_validos",
        "registros_invalidos",
        "tasa_rechazo",
    )
    metric_names += ("motivos_rechazo", "mensajes_rechazo")
    return entries.select(
        "fase",
        *[name for name in metrics_df.columns if name not in metric_names],
        F.when(is_intake, F.col("registros_entrada")).alias("registros_generados"),
        F.when(is_intake, expected_reject_rate).alias("tasa_error_configurada"),
        *[F.when(is_validation, F.col(name)).alias(name) for name in metric_names],
    )


def _reasons(validator: Validator, validated: DataFrame) -> list[tuple[str, str]]:
    return validator.reasons(
        from_json=REASONS_COLUMN in validated.columns or "_json" in validated.columns
    )


def _reason_numbers(validator: Validator, validated: DataFrame) -> Column:
    return (
        F.col(REASONS_COLUMN)
        if REASONS_COLUMN in validated.columns
        else validator.reason_numbers(validated)
    )


def _count_aggregates(reasons: list[tuple[str, str]], rows: str) -> list[Column]:
    """Build the _COUNTS_SCHEMA aggregates from the reason indices in ``_numbers``, weighting each row by ``rows``."""
    totals = ", ".join(
        f"sum(if(array_contains(_numbers, {i}), {rows}, 0))"
        for i in range(len(reasons))
    )
    return [
        F.expr(f"zeroifnull(sum({rows}))").alias("registros_entrada"),
        F.expr(f"zeroifnull(sum(if(_numbers IS NULL, {rows}, 0)))").alias(
            "registros_validos"
        ),
        F.expr(f"zeroifnull(sum(if(_numbers IS NULL, 0, {rows})))").alias(
            "registros_invalidos"
        ),
        F.expr(f"array({totals})").alias("total"),
    ]
