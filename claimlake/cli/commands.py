"""CLI command handlers. Each handler's docstring is its help text, and its return value is the exit code."""

import inspect
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.full_run import BRONZE, Platform
from claimlake.lake import audit
from claimlake.lake import jobs as lake_jobs
from claimlake.lake.layout import open_lake
from claimlake.models.silver import build_silver_claims
from claimlake.models.warehouse import Warehouse
from claimlake.operators.expectations import all_passed
from claimlake.plans.directory import discover_plans
from claimlake.reports import directory as reports
from claimlake.reports import layers, traces
from claimlake.schemas import TABLE_SCHEMAS
from claimlake.session import BALANCED_SCAN_CONF, default_settings
from claimlake.sources import claim_json, json_files
from claimlake.sources.location import HadoopPath
from claimlake.sources.trace import VALIDATION, RunTrace
from claimlake.sources.versioned import Commit, VersionedTable
from claimlake.streaming.jobs import StreamJobs
from claimlake.streaming.runtime import read_file_stream, read_landed_lines
from claimlake.validation import jobs as validation_jobs
from claimlake.validation import json_claims
from claimlake.validation.catalog import Catalog
from claimlake.validation.validator import Validator

EXIT_TESTS_FAILED = 1

# Input schema name for each streaming job.
STREAM_FEEDS = {
    "validate": "claims_raw",
    "reject-rate": "claims_raw",
    "alerts": "claims_raw",
    "double-filings": "claims_raw",
    "monthly-kpis": "claims_accepted",
    "corrections": "claim_corrections",
}

_REJECTS_SHOWN = 3


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split claim files into valid claims and a quarantine."""
    outputs = validation_jobs.ValidationOutputs(
        args.valid, args.quarantine, args.trace, args.bronze
    )
    validator = _validator(spark, args)
    if args.arrays:
        results_df = validation_jobs.validate_exports(
            json_files.read_exports(spark, args.input), outputs, validator
        )
    else:
        results_df = validation_jobs.validate_line_files(
            spark, args.input, outputs, validator, archived=args.archived
        )
    valid_count, rejected_count = results_df.selectExpr(
        "count_if(valido)", "count_if(NOT valido)"
    ).first()
    print(f"{valid_count} valid, {rejected_count} rejected")
    if rejected_count:
        rejected_df = json_claims.read_rejects(spark, args.quarantine).orderBy(
            "fichero", "indice"
        )
        rejected_df.select("fichero", "indice", "siniestro_id", "errores.msg").show(
            _REJECTS_SHOWN, truncate=False
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the lake with accepted claims from JSON-lines files."""
    _print_commit(
        lake_jobs.load_files(
            args.input, open_lake(spark, args.lake), RunTrace(spark, args.trace)
        )
    )


def models(spark: SparkSession, args: Namespace) -> None:
    """Build the silver and gold tables."""
    lake = open_lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    if args.select in ("all", "silver"):
        if lake.latest() is None:
            raise UsageError(f"{args.lake} holds no lake; load it first")
        warehouse.build_silver(lake)
    if args.select in ("all", "gold"):
        warehouse.build_gold()
        warehouse.reconciliation().show(truncate=False)


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests on the stored tables; the exit code is 1 if any fails."""
    return _report_test_results(_open_warehouse(spark, args).run_tests())


def failures(spark: SparkSession, args: Namespace) -> None:
    """List the values that fail the data tests, most frequent first."""
    _show_or_save(
        _open_warehouse(spark, args).test_failures().orderBy(F.desc("filas")), args
    )


def docs(spark: SparkSession, args: Namespace) -> None:
    """Write and list the catalogue of the model tables: sources, columns, types, descriptions and data tests."""
    _show_or_save(
        Warehouse(spark, args.warehouse).write_catalogue().orderBy("modelo", "columna"),
        args,
    )


def run(spark: SparkSession, args: Namespace) -> int:
    """Run the full pipeline (validate, load, build, test); the exit code is 1 if a data test fails."""
    platform = Platform(spark, args.root)
    test_report = platform.run(
        args.input, _validator(spark, args), archived=args.archived
    )
    counts = platform.trace.last(VALIDATION)
    valid_count = counts.registros_validos
    rejected_count = counts.registros_invalidos
    print(
        f"{counts.registros_entrada} ingested, {valid_count} valid, {rejected_count} rejected"
    )
    return _report_test_results(test_report)


def trace(spark: SparkSession, args: Namespace) -> None:
    """List the entries of a run trace, newest first."""
    _show_or_save(
        RunTrace(spark, args.trace)
        .read()
        .orderBy(F.desc("anotado_en"), F.desc("fase")),
        args,
    )


def runs(spark: SparkSession, args: Namespace) -> None:
    """Audit a run trace: show which runs completed, stopped early or lost rows, newest first."""
    _show_or_save(
        traces.audit_pipeline_runs(RunTrace(spark, args.trace).read()).orderBy(
            F.desc("ejecucion")
        ),
        args,
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the valid landed claims (Parquet) that are not already in the lake."""
    raw_df = spark.read.schema(TABLE_SCHEMAS["claims_raw"]).parquet(args.input)
    added_df = lake_jobs.append_new_claims(
        raw_df, open_lake(spark, args.lake), args.quarantine, _validator(spark, args)
    )
    print(f"{added_df.count()} claims added")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge claim corrections (Parquet) into the lake."""
    corrections_df = spark.read.schema(TABLE_SCHEMAS["claim_corrections"]).parquet(
        args.input
    )
    _print_commit(
        lake_jobs.merge_corrections(corrections_df, open_lake(spark, args.lake))
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the monthly KPIs affected by changes to the lake."""
    Warehouse(spark, args.warehouse).refresh_monthly(open_lake(spark, args.lake))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files without changing its data."""
    _print_commit(VersionedTable(spark, args.table).compact())


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a table to an earlier version."""
    _print_commit(VersionedTable(spark, args.table).restore(args.version))


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table's recent versions do not reference. Nothing is deleted."""
    for folder in VersionedTable(spark, args.table).unused_folders(args.keep):
        print(folder)


def history(spark: SparkSession, args: Namespace) -> None:
    """List a table's versions, newest first."""
    _show_or_save(
        audit.history(VersionedTable(spark, args.table)).orderBy(F.desc("version")),
        args,
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """Show any version of the lake, a model table or a streaming output table."""
    _show_or_save(
        VersionedTable(spark, args.table).read(args.version, at=args.at), args
    )


def diff(spark: SparkSession, args: Namespace) -> None:
    """List the claims added, removed or changed between two versions of the lake."""
    _show_or_save(
        audit.version_diff(open_lake(spark, args.lake), args.old, args.new), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a bronze report on a bronze table or raw JSON-lines files, or a silver or gold report on the lake."""
    if args.name in reports.BRONZE_REPORTS:
        return _show_or_save(
            reports.BRONZE_REPORTS[args.name](
                _read_bronze(spark, args.path, args.version, args.at)
            ),
            args,
        )
    if args.name in reports.RAW_FILE_REPORTS:
        return _show_or_save(
            reports.RAW_FILE_REPORTS[args.name](
                _read_raw_records(spark, args.path, args.version, args.at)
            ),
            args,
        )
    lake_df = open_lake(spark, args.path).read(args.version, at=args.at)
    if args.name in reports.LAKE_REPORTS:
        return _show_or_save(reports.LAKE_REPORTS[args.name](lake_df), args)
    if args.name in reports.SILVER_REPORTS:
        return _show_or_save(
            reports.SILVER_REPORTS[args.name](build_silver_claims(lake_df)), args
        )
    return _show_or_save(
        reports.LAKE_AND_CATALOG_REPORTS[args.name](
            lake_df, _load_catalog(spark, args)
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the layer views, on any versions of the lake and on the model tables."""
    lake = open_lake(spark, args.lake)
    bronze_path = HadoopPath(spark, args.lake).sibling(BRONZE)
    lake_df = lake.read(args.version, at=args.at)
    raw_path = args.raw or (bronze_path.exists() and str(bronze_path))
    layers.register_views(
        _read_raw_records(spark, raw_path, at=args.at) if raw_path else None, lake_df
    )
    layers.register_versions(lake, dict(args.view))
    layers.register_functions(spark)
    if args.warehouse:
        Warehouse(spark, args.warehouse).register_views()
    _show_or_save(spark.sql(args.statement), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder until all available files are processed, or continuously with --every."""
    jobs = StreamJobs(spark, args.root, args.every, args.remember_for)
    if args.format == "json" and STREAM_FEEDS[args.job] == "claims_raw":
        stream_df = read_landed_lines(spark, args.input)
    else:
        stream_df = read_file_stream(
            spark, args.input, TABLE_SCHEMAS[STREAM_FEEDS[args.job]], args.format
        )

    def build_validator() -> Validator:
        return Validator(_load_catalog(spark, args), args.as_of)

    job_launchers = {
        "validate": lambda: jobs.validate(stream_df, build_validator()),
        "reject-rate": lambda: jobs.reject_rate(stream_df, build_validator()),
        "alerts": lambda: jobs.high_amount_alerts(
            stream_df,
            build_validator(),
            build_silver_claims(audit.read_current_rows(jobs.lake)),
        ),
        "double-filings": lambda: jobs.double_filings(stream_df, build_validator()),
        "monthly-kpis": lambda: jobs.monthly_kpis(stream_df),
        "corrections": lambda: jobs.apply_corrections(stream_df),
    }
    job_launchers[args.job]().awaitTermination()


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a named plan on the tables of a data folder."""
    plan_fn = discover_plans()[args.name]
    options = {
        name: value
        for name, value in {"output_dir": args.output_dir, "as_of": args.as_of}.items()
        if value
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(plan_fn).parameters.keys()
    ):
        raise UsageError(f"{args.name} takes no --{unsupported[0].replace('_', '-')}")
    _show_or_save(plan_fn(spark, args.data_dir, **options), args)


def _load_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    return (
        Catalog.read(spark, args.catalog) if args.catalog else Catalog.standard(spark)
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, _load_catalog(spark, args).lines_of_business
    )


def _read_bronze(
    spark: SparkSession, path: str, version: int | None, at: datetime | None
) -> DataFrame:
    df = VersionedTable(spark, path).read(version, at=at)
    if not {"texto", "valido"} <= set(df.columns):
        raise UsageError(
            f"{path} is not a bronze table; a run keeps its raw records in the folder {BRONZE}"
        )
    return df


def _read_raw_records(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    at: datetime | None = None,
) -> DataFrame:
    if VersionedTable(spark, path).latest() is None:
        return claim_json.read_claim_files(spark, path)
    return claim_json.parse_typed_lines(_read_bronze(spark, path, version, at))


def _validator(spark: SparkSession, args: Namespace) -> Validator:
    return Validator(_load_catalog(spark, args), args.as_of or datetime.now(UTC).date())


def _print_commit(commit: Commit | None) -> None:
    if commit is None:
        print("nothing to load")
    else:
        print(f"version {commit.version}: {commit.operation}, {commit.rows} rows")


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    with default_settings(df.sparkSession, BALANCED_SCAN_CONF):
        if args.save:
            df.write.parquet(args.save)
        else:
            df.show(args.rows, truncate=False)


def _report_test_results(test_report: DataFrame) -> int:
    test_report.orderBy("modelo", "columna", "prueba").show(
        test_report.count(), truncate=False
    )
    passed = all_passed(test_report)
    print("all data tests passed" if passed else "some data tests failed")
    return 0 if passed else EXIT_TESTS_FAILED
