"""Plans for archived claim files: JSON lines (claim_lines) and legacy exports (claim_exports)."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.full_run import Platform
from claimlake.models.warehouse import MONTHLY
from claimlake.operators.sizing import repartition_for_parallelism
from claimlake.plans.inputs import CLOSING_DATE, resolve_output_folder
from claimlake.reports import drift
from claimlake.sources import claim_json, line_archive
from claimlake.sources.scratch import scratch_folder
from claimlake.sources.tables import read_table
from claimlake.validation import jobs, json_claims
from claimlake.validation.validator import Validator


def read_typed_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank lines with the claim schema, flagging malformed lines without failing the job."""
    return claim_json.parse_typed_lines(_lines(spark, data_dir).drop("fichero_id"))


def read_json_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy JSON array exports into typed claim rows, flagging malformed files without failing the job."""
    return claim_json.parse_typed_exports(_read_exports(spark, data_dir))


def json_schema_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify schema errors in the JSON lines as missing, null or mistyped fields, before business rules apply."""
    return json_claims.schema_errors(_lines(spark, data_dir))


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: the observed keys, their JSON types and whether validation drops them."""
    return drift.profile_fields(_lines(spark, data_dir))


def validate_claim_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Stage the archived lines as files, run the validation job and return the result for each line."""
    outputs = Platform(spark, resolve_output_folder(spark, output_dir)).outputs
    validator = Validator.read(spark, data_dir, as_of)
    with _stage_archive_files(spark, data_dir) as input_dir:
        results_df = jobs.validate_line_files(
            spark, input_dir, replace(outputs, bronze=None), validator, archived=True
        )
    return results_df.withColumnRenamed("fichero", "fichero_id")


def validate_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Run the validation job on the legacy exports and return the result for each element or malformed file."""
    exports_df = _read_exports(spark, data_dir).withColumnRenamed(
        "exportacion_id", "fichero"
    )
    outputs = Platform(spark, resolve_output_folder(spark, output_dir)).outputs
    results_df = jobs.validate_exports(
        exports_df,
        replace(outputs, bronze=None),
        Validator.read(spark, data_dir, as_of),
    )
    return results_df.withColumnRenamed("fichero", "exportacion_id")


def raw_to_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Ingest the archived lines into bronze, load the valid ones and report data quality per file and overall."""
    platform = Platform(spark, resolve_output_folder(spark, output_dir))
    with _stage_archive_files(spark, data_dir) as input_dir:
        platform.validate(
            input_dir, Validator.read(spark, data_dir, as_of), archived=True
        )
    platform.load()
    return platform.quality_summary().withColumnRenamed("fichero", "fichero_id")


def raw_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Stage the archived lines as files, run the full pipeline and return the monthly KPIs from the gold layer."""
    platform = Platform(spark, resolve_output_folder(spark, output_dir))
    with _stage_archive_files(spark, data_dir) as input_dir:
        platform.run(input_dir, Validator.read(spark, data_dir, as_of), archived=True)
    kpi_cols = (
        "num_siniestros",
        "importe_total",
        "mediana_importe",
        "proveedores_distintos",
    )
    return platform.warehouse.read(MONTHLY).select("anio_mes", "tipo_seguro", *kpi_cols)


@contextmanager
def _stage_archive_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with scratch_folder(spark) as staging_dir:
        line_archive.write_lines(
            read_table(spark, data_dir, "claim_lines"), staging_dir
        )
        yield staging_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "claim_lines"), "linea_id"
    )


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "claim_exports"), "exportacion_id"
    )
