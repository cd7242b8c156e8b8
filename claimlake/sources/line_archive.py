"""Archives of claim lines and their source IDs, stored as JSON Lines files of (linea_id, fichero_id, texto).

Most claim files are tiny, so storing them individually would cause a small files problem. An archive holds lines from
any number of files, in any order. Each record has its IDs and its text, JSON-encoded so that any character is safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.ordered import with_id_position
from claimlake.schemas import TABLE_SCHEMAS
from claimlake.sources.json_files import has_content


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``lines`` as an archive in the new directory ``path``."""
    lines.write.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's non-blank lines (texto) with linea_id and source file (fichero). Fails on malformed records."""
    lines = spark.read.schema(TABLE_SCHEMAS["claim_lines"]).json(
        str(path), mode="FAILFAST", recursiveFileLookup=True
    )
    return lines.filter(has_content(F.col("texto"))).withColumnRenamed(
        "fichero_id", "fichero"
    )


def with_line_index(lines: DataFrame) -> DataFrame:
    """Add a zero-based, per-file line index (indice) to ``lines``, the materialized output of `read_lines`."""
    return with_id_position(lines, lines, "fichero", "linea_id", "indice", reused=True)
