"""Streaming jobs that load claims and corrections into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.lake import jobs
from claimlake.lake.layout import lake_rows
from claimlake.operators.sizing import materialise
from claimlake.schemas import CLAIM_KEY
from claimlake.session import run_concurrently
from claimlake.sources.scratch import materialized
from claimlake.sources.trace import RunTrace
from claimlake.sources.versioned import VersionedTable
from claimlake.streaming.runtime import (
    MicroBatch,
    StreamOptions,
    deduplicate_records,
    start,
)
from claimlake.validation import metrics
from claimlake.validation.quarantine import rejects
from claimlake.validation.validator import Validator, filter_valid


def validate_to_lake(
    landed: DataFrame,
    validator: Validator,
    lake: VersionedTable,
    quarantine: VersionedTable,
    trace: RunTrace,
    options: StreamOptions,
) -> StreamingQuery:
    """Validate landed records and append each exactly once to the lake or the quarantine.

    Each micro-batch is traced as one run. Rejected records from JSON Lines input retain their raw line (texto).
    """

    def write_batch(batch: MicroBatch) -> None:
        with materialized(lake.spark, batch.rows) as validated:
            raw_text = (
                "texto"
                if "texto" in validated.columns
                else F.lit(None).cast("string").alias("texto")
            )
            commit, metrics_df, _ = run_concurrently(
                lake.spark,
                lambda: batch.with_rows(lake_rows(filter_valid(validated))).append_to(
                    lake
                ),
                lambda: materialise(
                    metrics.compute_validation_metrics(validator, validated)
                ),
                lambda: batch.with_rows(
                    rejects(validator, validated, raw_text)
                ).append_to(quarantine),
            )
        load_entry = jobs.build_load_trace_entry(
            lake,
            commit,
            metrics_df.first()["registros_validos"],
            lake.read_added(commit.version),
        )
        trace.append(
            metrics.build_trace_entries(metrics_df).unionByName(
                load_entry, allowMissingColumns=True
            ),
            batch.name,
        )

    return start(
        validator.check(deduplicate_records(landed, options)),
        "append",
        write_batch,
        options,
    )


def apply_corrections(
    corrections: DataFrame, lake: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Merge a stream of corrections into the lake, tolerating duplicates and out-of-order delivery.

    The state store holds the latest correction per claim, including annulments, and only that one is merged.
    A late-arriving older correction therefore cannot overwrite a newer one or restore an annulled claim.
    """

    def write_batch(batch: MicroBatch) -> None:
        batch.with_rows(jobs.to_lake_changes(batch.rows)).merge_into(
            lake, CLAIM_KEY, removal=jobs.ANNULLED
        )

    return start(
        jobs.get_latest_corrections(corrections), "update", write_batch, options
    )
