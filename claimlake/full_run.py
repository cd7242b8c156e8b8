"""End-to-end batch pipeline: bronze ingestion, validation, lake load, model builds and data tests."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.lake.jobs import load_files
from claimlake.lake.layout import open_lake
from claimlake.models.warehouse import Warehouse
from claimlake.reports import quality, traces
from claimlake.sources.scratch import releases_scratch
from claimlake.sources.trace import RunTrace
from claimlake.sources.versioned import VersionedTable
from claimlake.validation.jobs import ValidationOutputs, validate_line_files
from claimlake.validation.validator import Validator

# Folder name of the bronze table, a sibling of the lake folder.
BRONZE = "bronce"


class Platform:
    """Batch pipeline that stores all its outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.outputs = ValidationOutputs(
            f"{root}/validos", f"{root}/cuarentena", f"{root}/traza", f"{root}/{BRONZE}"
        )
        self.bronze = VersionedTable(spark, self.outputs.bronze)
        self.trace = RunTrace(spark, self.outputs.trace)
        self.lake = open_lake(spark, f"{root}/lago")
        self.warehouse = Warehouse(spark, f"{root}/modelos")

    def run(
        self, input_path: str, validator: Validator, *, archived: bool = False
    ) -> DataFrame:
        """Process the JSON-lines claim files at ``input_path`` and return the data test report.

        Every stage fully overwrites its output, so the run is idempotent and safe to retry after any interruption.
        """
        self.validate(input_path, validator, archived=archived)
        self.load()
        self.warehouse.build(self.lake)
        return Warehouse(
            self.spark, self.warehouse.path, validator.catalog.lines_of_business
        ).run_tests()

    @releases_scratch
    def validate(
        self, input_path: str, validator: Validator, *, archived: bool = False
    ) -> None:
        """Write every line to bronze and split the records into valid and quarantined claims (stage 1)."""
        validate_line_files(
            self.spark, input_path, self.outputs, validator, archived=archived
        )

    def load(self) -> None:
        """Overwrite the lake with the valid claims (stage 2)."""
        load_files(self.outputs.valid, self.lake, self.trace)

    def quality_summary(self) -> DataFrame:
        """Return the last run's ingested, valid and rejected counts from bronze, per file and overall."""
        return quality.file_summary(self.bronze.read())

    def audit(self) -> DataFrame:
        """Report whether each run in the trace completed and whether its row counts reconcile."""
        return traces.audit_pipeline_runs(self.trace.read())
