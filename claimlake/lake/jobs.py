"""Write jobs for the claims lake. Each job atomically commits at most one version."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimlake.lake.layout import ADDED_COLUMNS, lake_rows
from claimlake.operators.ordered import get_last_per_key
from claimlake.schemas import CLAIM_SCHEMA, CLAIM_KEY
from claimlake.session import run_concurrently
from claimlake.sources.json_files import read_json_lines, write_json_lines
from claimlake.sources.scratch import materialized
from claimlake.sources.trace import LAKE_LOAD, RunTrace
from claimlake.sources.versioned import Commit, VersionedTable
from claimlake.validation import quarantine
from claimlake.validation.validator import Validator, filter_valid

# Input schema for a full load. The optional ID columns identify each row's source.
LOAD_INPUT = f"fila_id bigint, registro_id bigint, oficina_id bigint, {CLAIM_SCHEMA}"
CORRECTION_ORDER = ("cambiado_en", "cambio_id")
ANNULLED = "anulado"


def load_files(input_path: str, lake: VersionedTable, trace: RunTrace) -> Commit | None:
    """Read accepted claims from the JSON Lines files at ``input_path`` and `load` them into the lake."""
    return load(read_json_lines(lake.spark, input_path, LOAD_INPUT), lake, trace)


def load(claims: DataFrame, lake: VersionedTable, trace: RunTrace) -> Commit | None:
    """Overwrite the lake with ``claims`` and append a trace entry. For empty input, write nothing and return None."""
    if not claims.take(1):
        return None
    observation = Observation()
    commit = lake.overwrite(
        lake_rows(claims.observe(observation, F.count("*").alias("rows")))
    )
    input_count = observation.get["rows"]
    if input_count != commit.rows:
        # Tasks retried before the shuffle are observed twice. Recount so this is not reported as data loss.
        input_count = claims.count()
    trace.append(
        build_load_trace_entry(lake, commit, input_count, lake.read(commit.version))
    )
    return commit


def build_load_trace_entry(
    lake: VersionedTable, commit: Commit, input_count: int, written_df: DataFrame
) -> DataFrame:
    """Build the trace entry for a load of ``input_count`` rows, computing output metrics from ``written_df``."""
    return written_df.select(
        F.lit(LAKE_LOAD).alias("fase"),
        F.lit(input_count).cast("bigint").alias("registros_entrada"),
        F.count("*").alias("registros_salida"),
        F.lit(list(ADDED_COLUMNS)).alias("columnas_anadidas"),
        F.sort_array(F.collect_set("tipo_seguro")).alias("particiones_generadas"),
        F.lit(lake.path).alias("output_path"),
        F.lit("parquet").alias("formato"),
        F.lit(commit.version).alias("delta_version"),
        F.lit(commit.operation).alias("delta_operacion"),
    )


def merge_corrections(corrections: DataFrame, lake: VersionedTable) -> Commit:
    """Apply each claim's latest correction: upsert the claim, or delete it if annulled."""
    return lake.merge(
        to_lake_changes(get_latest_corrections(corrections)),
        CLAIM_KEY,
        removal=ANNULLED,
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per claim from a batch or stream, ignoring rows with a null claim ID."""
    return get_last_per_key(
        corrections.filter("siniestro_id IS NOT NULL"), CLAIM_KEY, CORRECTION_ORDER
    )


def to_lake_changes(corrections: DataFrame) -> DataFrame:
    """Convert corrections to the lake schema, keeping the annulment flag."""
    return lake_rows(corrections, ANNULLED)


def append_new_claims(
    landing_df: DataFrame,
    lake: VersionedTable,
    quarantine_path: str,
    validator: Validator,
) -> DataFrame:
    """Append the latest valid record of each claim not yet in the lake, and quarantine invalid records.

    Returns the appended rows, read back from the lake. No version is committed if there are none.
    """
    base_commit = lake.commit_of()
    existing_keys = lake.read(base_commit.version).select(*CLAIM_KEY).distinct()
    with materialized(lake.spark, validator.check(landing_df)) as validated_df:
        latest_df = get_last_per_key(
            filter_valid(validated_df).select(*landing_df.columns),
            CLAIM_KEY,
            ["emitido_en", "registro_id"],
        )
        staged, _ = run_concurrently(
            lake.spark,
            lambda: lake.stage(
                lake_rows(latest_df.join(existing_keys, list(CLAIM_KEY), "left_anti")),
                after=base_commit,
            ),
            lambda: write_json_lines(
                quarantine.rejects(validator, validated_df), quarantine_path
            ),
        )
    final_commit = (
        lake.publish(staged, append=True) if staged.written.rows else base_commit
    )
    return lake.read_difference(final_commit.version, base_commit.version)
