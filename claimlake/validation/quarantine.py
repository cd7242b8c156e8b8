"""Quarantine records for rejected claims, and normalization to recover those with only formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import dates, text
from claimlake.schemas import (
    CLAIM_SCHEMA,
    CLAIM_FIELDS,
    DELIVERY_SCHEMA,
    DELIVERY_TYPES,
    ERRORS_TYPE,
)
from claimlake.sources.json_files import read_json_lines
from claimlake.validation import validator as checks
from claimlake.validation.validator import Validator

QUARANTINE_SCHEMA = (
    f"{DELIVERY_SCHEMA}, siniestro_id bigint, "
    f"campos array<string>, errores {ERRORS_TYPE}, datos_originales struct<{CLAIM_SCHEMA}>, indice bigint"
)


def rejects(
    validator: Validator, validated: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Build a quarantine record for each rejected landed claim: delivery metadata, errors and original values."""
    return validator.with_errors(checks.filter_rejected(validated)).select(
        *DELIVERY_TYPES,
        "siniestro_id",
        checks.error_locations(validated).alias("campos"),
        "errores",
        F.struct(*CLAIM_FIELDS).alias("datos_originales"),
        *extra_columns,
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined landed claims from ``path``."""
    return read_json_lines(spark, path, QUARANTINE_SCHEMA)


def with_normalized_fields(quarantined: DataFrame) -> DataFrame:
    """Add the claim fields with normalized formatting. The claim ID and amount are never changed.

    Trims spaces, uppercases codes, removes hyphens from the national ID and converts d/M/yyyy dates to yyyy-MM-dd.
    """
    original = F.col("datos_originales")
    return quarantined.withColumns(
        {
            "fecha_accidente": dates.day_first_to_iso(
                F.trim(original["fecha_accidente"])
            ),
            "tipo_seguro": text.ascii_upper(F.trim(original["tipo_seguro"])),
            "importe_reclamado": original["importe_reclamado"],
            "dni_asegurado": F.replace(
                text.ascii_upper(F.trim(original["dni_asegurado"])), F.lit("-")
            ),
            "codigo_proveedor": text.ascii_upper(F.trim(original["codigo_proveedor"])),
        }
    )
