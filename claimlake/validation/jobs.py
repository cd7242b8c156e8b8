"""Validation jobs that read a feed and write valid claims, quarantine records or trace entries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.ordered import get_last_per_key, with_id_position
from claimlake.operators.sizing import materialise
from claimlake.schemas import CLAIM_SCHEMA, CLAIM_FIELDS
from claimlake.session import run_concurrently
from claimlake.sources import claim_json, json_files, line_archive
from claimlake.sources.json_files import write_json_lines
from claimlake.sources.scratch import materialize, materialized, releases_scratch
from claimlake.sources.trace import RunTrace
from claimlake.sources.versioned import VersionedTable
from claimlake.validation import json_claims, metrics, quarantine
from claimlake.validation import validator as checks
from claimlake.validation.validator import Validator

VALID_CLAIM = ("registro_id", "oficina_id", *CLAIM_FIELDS)
_VERDICT = ("indice", "valido", "campos")


@dataclass(frozen=True)
class ValidationOutputs:
    """Output directories for a validation job. The trace is appended to; the other outputs are overwritten.

    If ``bronze`` is set, file validation jobs also write every raw record there as a versioned table.
    """

    valid: str
    quarantine: str
    trace: str
    bronze: str | None = None


def validate_line_files(
    spark: SparkSession,
    path: str,
    outputs: ValidationOutputs,
    validator: Validator,
    *,
    archived: bool = False,
) -> DataFrame:
    """Split the JSON Lines files under ``path`` into valid and quarantined claims, rejecting malformed lines.

    Set ``archived`` if the files are a `line_archive`. Returns the validation result for every non-blank line: fichero,
    indice, valido and campos.
    """
    source = line_archive if archived else json_files
    return _validate_and_write(
        claim_json.parse_lines(source.read_lines(spark, path)),
        outputs,
        validator,
        source.with_line_index,
    )


def validate_exports(
    exports: DataFrame, outputs: ValidationOutputs, validator: Validator
) -> DataFrame:
    """Like `validate_line_files`, for legacy exports (fichero, contenido). A malformed or empty file yields one reject."""
    return _validate_and_write(
        claim_json.parse_exports(exports),
        outputs,
        validator,
        with_index=lambda records: records,
    )


@releases_scratch
def _validate_and_write(
    records: DataFrame,
    outputs: ValidationOutputs,
    validator: Validator,
    with_index: Callable,
) -> DataFrame:
    """Validate parsed records in their input partitions and write all outputs.

    Parsing is expensive, so the result is materialized once for all outputs. ``with_index`` then adds indice to it.
    """
    spark = records.sparkSession
    write_counts = metrics.WriteCounts(validator)
    json_files.check_safe_to_overwrite(spark, outputs.valid, outputs.quarantine)
    if outputs.bronze:
        records = records.withColumn("original", F.col("texto"))
    validated = materialize(
        write_counts.whole(json_claims.check_records(validator, records))
    )
    indexed = with_index(validated)
    metrics_df = materialise(
        metrics.compute_validation_metrics(validator, validated, counted=write_counts)
    )
    writes = [
        lambda: write_json_lines(
            checks.filter_valid(validated).select(*CLAIM_FIELDS), outputs.valid
        ),
        lambda: write_json_lines(
            json_claims.build_quarantine_records(validator, indexed), outputs.quarantine
        ),
    ]
    if outputs.bronze:
        raw_records = indexed.selectExpr(
            "fichero", "indice", "original AS texto", "valido", "campos"
        )
        writes.append(
            lambda: VersionedTable(spark, outputs.bronze).overwrite(
                raw_records, new_schema=True
            )
        )
    run_concurrently(spark, *writes)
    RunTrace(spark, outputs.trace).append(metrics.build_trace_entries(metrics_df))

    source_columns = indexed.drop(
        *CLAIM_FIELDS,
        json_claims.EVIDENCE,
        metrics.REASONS_COLUMN,
        "original",
        *_VERDICT,
    ).columns
    return indexed.select(*source_columns, *_VERDICT)


def validate_landed(
    landed: DataFrame, outputs: ValidationOutputs, validator: Validator
) -> None:
    """Validate landed claims in a single pass, write the valid and quarantined records, and trace the run."""
    spark = landed.sparkSession
    write_counts = metrics.WriteCounts(validator)
    json_files.check_safe_to_overwrite(spark, outputs.valid, outputs.quarantine)
    with materialized(spark, validator.check(landed), split_by="valido") as validated:
        run_concurrently(
            spark,
            lambda: write_json_lines(
                write_counts.valid(validated, *VALID_CLAIM), outputs.valid
            ),
            lambda: write_json_lines(
                quarantine.rejects(validator, write_counts.rejected(validated)),
                outputs.quarantine,
            ),
        )
        metrics_df = materialise(
            metrics.compute_validation_metrics(
                validator, validated, counted=write_counts
            )
        )
    RunTrace(spark, outputs.trace).append(metrics.build_trace_entries(metrics_df))


def write_valid_claims(landed: DataFrame, path: str, validator: Validator) -> DataFrame:
    """Write the landed claims that pass every rule as JSON Lines for the lake load, and read them back."""
    write_json_lines(validator.valid(landed).select(*VALID_CLAIM), path)
    return read_valid_claims(landed.sparkSession, path)


def read_valid_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read valid landed claims from ``path``."""
    return json_files.read_json_lines(
        spark, path, f"registro_id bigint, oficina_id bigint, {CLAIM_SCHEMA}"
    )


@releases_scratch
def write_quarantine(landed: DataFrame, path: str, validator: Validator) -> DataFrame:
    """Write rejected landed claims as JSON Lines, each with its index within its batch, and read them back."""
    rejected = checks.filter_rejected(validator.check(landed))
    indexed = with_id_position(rejected, landed, "lote_id", "registro_id", "indice")
    write_json_lines(quarantine.rejects(validator, indexed, "indice"), path)
    return quarantine.read_quarantine(landed.sparkSession, path)


def trace_batches(
    landed: DataFrame, trace: RunTrace, validator: Validator, name: str | None = None
) -> None:
    """Append intake and validation trace entries for every batch of landed claims."""
    metrics_df = metrics.compute_validation_metrics(
        validator, validator.check(landed), "lote_id"
    )
    trace.append(metrics.build_trace_entries(metrics_df), name)


def replay_quarantine(
    quarantined: DataFrame,
    recovered_path: str,
    remaining_path: str,
    validator: Validator,
) -> None:
    """Deduplicate, normalize and revalidate quarantined records, writing those that pass to ``recovered_path``.

    Records that still fail are written to ``remaining_path`` with their original values and errors.
    """
    records = get_last_per_key(quarantined, ["registro_id"], ["emitido_en"])
    validated = validator.check(quarantine.with_normalized_fields(records))
    output_columns = dict.fromkeys([*quarantined.columns, *VALID_CLAIM, "valido"])
    with materialized(
        quarantined.sparkSession, validated.select(*output_columns)
    ) as replayed:
        run_concurrently(
            quarantined.sparkSession,
            lambda: write_json_lines(
                checks.filter_valid(replayed).select(*VALID_CLAIM), recovered_path
            ),
            lambda: write_json_lines(
                checks.filter_rejected(replayed).select(*quarantined.columns),
                remaining_path,
            ),
        )
