"""The run trace: an append-only JSON Lines audit log that records the outcome of each job phase."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimlake.sources.json_files import JSON_OPTIONS
from claimlake.sources.location import HadoopPath

# Pipeline phases: ingestion, validation and lake load.
INTAKE = "ingesta"
VALIDATION = "validacion"
LAKE_LOAD = "transformacion_delta"

TRACE_ENTRY_SCHEMA = (
    "fase string, anotado_en timestamp, estado string, lote_id bigint, "
    "registros_generados bigint, tasa_error_configurada double, "
    "registros_entrada bigint, registros_validos bigint, registros_invalidos bigint, tasa_rechazo double, "
    "motivos_rechazo array<struct<campo: string, total: bigint>>, "
    "mensajes_rechazo array<struct<campo: string, motivo: string, total: bigint>>, "
    "registros_salida bigint, columnas_anadidas array<string>, particiones_generadas array<string>, "
    "output_path string, formato string, delta_version bigint, delta_operacion string"
)


class RunTrace:
    """A run trace stored at ``path``. Each append writes its own subdirectory, so jobs can share a trace."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def append(self, entries: DataFrame, append_id: str | None = None) -> None:
        """Timestamp ``entries`` and append them atomically. Idempotent for a given ``append_id``."""
        target_dir = HadoopPath(
            self.spark, f"{self.path}/anotacion={append_id or uuid.uuid4().hex}"
        )
        if target_dir.exists():
            return
        staging_dir = HadoopPath(self.spark, f"{self.path}/.pending-{uuid.uuid4().hex}")
        timestamped_df = entries.withColumns(
            {"anotado_en": F.current_timestamp(), "estado": F.lit("ok")}
        )
        timestamped_df.write.options(**JSON_OPTIONS).json(
            str(staging_dir), ignoreNullFields=True
        )
        staging_dir.rename(target_dir)

    def read(self, append_id: str | None = None) -> DataFrame:
        """Read all entries, or only those written with ``append_id``. Fields belonging to other phases are null."""
        if not HadoopPath(self.spark, self.path).exists():
            return self.spark.createDataFrame([], TRACE_ENTRY_SCHEMA)
        read_path = (
            self.path if append_id is None else f"{self.path}/anotacion={append_id}"
        )
        return self.spark.read.schema(TRACE_ENTRY_SCHEMA).json(
            read_path, recursiveFileLookup=True
        )

    def last(self, phase: str) -> Row | None:
        """Return the latest entry for ``phase``, or None if there is none."""
        return (
            self.read()
            .filter(F.col("fase") == phase)
            .orderBy(F.desc("anotado_en"))
            .first()
        )
