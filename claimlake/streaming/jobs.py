"""Streaming job entry points, with their tables and checkpoints under one root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimlake.lake.layout import open_lake
from claimlake.sources.trace import RunTrace
from claimlake.sources.versioned import VersionedTable
from claimlake.streaming import lake as lake_streams
from claimlake.streaming import monitors
from claimlake.streaming.runtime import StreamOptions
from claimlake.validation.validator import Validator

# Names of the streaming output tables stored alongside the lake.
QUARANTINE_NAME = "cuarentena_continua"
REJECT_RATE_NAME = "tasa_rechazo_diaria"
MONTHLY_KPIS_NAME = "gold_kpi_mensual_continuo"
ALERTS_NAME = "alertas_importe"
DUPLICATE_FILINGS_NAME = "partes_duplicados"


@dataclass(frozen=True)
class StreamJobs:
    """Starts streaming queries that write under ``root``. On restart, each resumes from its checkpoint there.

    The lake and trace use the same paths as the batch pipeline. See `StreamOptions` for ``every`` and ``remember_for``.
    """

    spark: SparkSession
    root: str
    every: str | None = None
    remember_for: str | None = None

    @property
    def lake(self) -> VersionedTable:
        """The claims lake."""
        return open_lake(self.spark, f"{self.root}/lago")

    def table(self, name: str) -> VersionedTable:
        """Return a streaming output table by name."""
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def validate(self, landed_df: DataFrame, validator: Validator) -> StreamingQuery:
        """Validate landed records, routing each to the lake or the QUARANTINE_NAME table."""
        trace = RunTrace(self.spark, f"{self.root}/traza")
        options = self._options("validacion")
        return lake_streams.validate_to_lake(
            landed_df, validator, self.lake, self.table(QUARANTINE_NAME), trace, options
        )

    def apply_corrections(self, corrections_df: DataFrame) -> StreamingQuery:
        """Merge corrections into the lake."""
        return lake_streams.apply_corrections(
            corrections_df, self.lake, self._options("correcciones")
        )

    def reject_rate(self, landed_df: DataFrame, validator: Validator) -> StreamingQuery:
        """Maintain the daily reject rate in the REJECT_RATE_NAME table."""
        return monitors.reject_rate(
            landed_df,
            validator,
            self.table(REJECT_RATE_NAME),
            self._options(REJECT_RATE_NAME),
        )

    def monthly_kpis(self, accepted_df: DataFrame) -> StreamingQuery:
        """Maintain the monthly KPIs in the MONTHLY_KPIS_NAME table."""
        return monitors.monthly_kpis(
            accepted_df, self.table(MONTHLY_KPIS_NAME), self._options(MONTHLY_KPIS_NAME)
        )

    def high_amount_alerts(
        self, landed_df: DataFrame, validator: Validator, history_df: DataFrame
    ) -> StreamingQuery:
        """Append high-amount claims to the ALERTS_NAME table, comparing each with the silver ``history_df``."""
        return monitors.high_amount_alerts(
            landed_df,
            validator,
            history_df,
            self.table(ALERTS_NAME),
            self._options(ALERTS_NAME),
        )

    def double_filings(
        self, landed_df: DataFrame, validator: Validator
    ) -> StreamingQuery:
        """Track accidents filed more than once in the DUPLICATE_FILINGS_NAME table."""
        return monitors.double_filings(
            landed_df,
            validator,
            self.table(DUPLICATE_FILINGS_NAME),
            self._options(DUPLICATE_FILINGS_NAME),
        )

    def _options(self, job_name: str) -> StreamOptions:
        return StreamOptions(
            f"{self.root}/checkpoints/{job_name}", self.every, self.remember_for
        )
