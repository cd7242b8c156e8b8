"""Read and write JSON files as raw lines, whole-file text, or rows with an explicit schema."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.sources.location import HadoopPath

# Write null fields explicitly and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Sort keys from `read_lines` that give the line order within a file.
LINE_ORDER = ("_piece", "_block", "_line")
_BLOCK = ("fichero", "_piece", "_block")


def has_content(text: Column) -> Column:
    """Return whether a line contains any character other than a space or tab."""
    return text.rlike(r"[^ \t]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines (texto) of all files under ``path``, with their source file (fichero) and sort keys.

    A directory of ``part-*`` files is treated as one file. `with_line_index` converts the sort keys to a line index.
    LF, CRLF and CR are all recognized as line terminators.
    """
    text = spark.read.text(path, recursiveFileLookup=True).filter(
        has_content(F.col("value"))
    )
    file_name = F.col("_metadata.file_name")
    file_path = F.col("_metadata.file_path")
    parent_dir = F.left(file_path, F.length(file_path) - F.length(file_name) - 1)
    return text.select(
        F.when(file_name.startswith("part-"), parent_dir)
        .otherwise(file_path)
        .alias("fichero"),
        file_name.alias("_piece"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
        F.col("value").alias("texto"),
    )


def with_line_index(lines: DataFrame) -> DataFrame:
    """Add a zero-based, per-file line index (indice) to ``lines``, the materialized output of `read_lines`.

    Each block is read sequentially by one task, so the window needs only one count per block, regardless of file size.
    """
    block_stats = lines.groupBy(*_BLOCK).agg(
        F.count("*").alias("_lines"), F.min("_line").alias("_first")
    )
    running_total = F.sum("_lines").over(
        Window.partitionBy("fichero").orderBy("_piece", "_block")
    )
    offsets = materialise(
        block_stats.select(
            *_BLOCK,
            (running_total - F.col("_lines") - F.col("_first")).alias("_offset"),
        )
    )
    indexed_df = join_lookup(lines, offsets, _BLOCK).withColumn(
        "indice", F.col("_offset") + F.col("_line")
    )
    return indexed_df.drop(*LINE_ORDER, "_offset")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row with its path (fichero), full text (contenido) and size (_bytes)."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    non_empty = files.selectExpr(
        "_metadata.file_path AS fichero",
        "value AS contenido",
        "_metadata.file_size AS _bytes",
    )
    return non_empty.union(
        _list_empty_files(spark, path).selectExpr("fichero", "''", "0L")
    )


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find the files that Spark lists but returns no rows for. Opens no files and keeps the listing in the JVM."""
    scan = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    jvm_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(
            jvm_paths, spark._jvm.Encoders.STRING()
        ).toDF(),
        spark,
    )
    normalized_path = F.regexp_replace("value", r"\A(\w+):///", "$1:/").alias("fichero")
    return listing_df.select(normalized_path).subtract(
        scan.select("_metadata.file_path")
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines files with an explicit schema; values that do not match it become null."""
    return spark.read.schema(schema).json(str(path))


def check_safe_to_overwrite(spark: SparkSession, *paths: str) -> None:
    """Raise if an output path contains anything but a previous output, so a job can fail fast before writing."""
    for path in paths:
        output_dir = HadoopPath(spark, path)
        if (
            output_dir.exists()
            and not (output_dir / "_SUCCESS").exists()
            and not output_dir.is_empty_folder()
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier output"
            )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with ``rows`` as UTF-8 JSON Lines.

    Writes to a sibling staging directory and renames it on completion. Any previous output is backed up to the hidden
    directory ``.<folder>.replaced-<time>``. Raises FileExistsError if the path contains anything else.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    output_dir = HadoopPath(rows.sparkSession, path)
    staging_dir = output_dir.hidden_sibling(f"pending-{uuid.uuid4().hex}")
    writer = rows.write.options(**JSON_OPTIONS).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.json(str(staging_dir))
    if output_dir.exists():
        output_dir.rename(
            output_dir.hidden_sibling(f"replaced-{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        )
    staging_dir.rename(output_dir)
