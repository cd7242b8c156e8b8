"""Parquet datasets dynamically partitioned by string columns.

Not every string is a valid partition directory name: it may be too long, non-ASCII characters fail without a UTF-8
locale, and Spark reads an empty value back as null. Such a row must not fail the load or be altered, so it is
*displaced*: written to a fallback partition, with its original partition values stored in the data file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimlake.operators.sizing import estimated_bytes
from claimlake.session import default_settings, shuffle_partitions

# Metadata columns added by `read`: the partition directory values, the file name and the row index within the file.
FOLDER, FILE, PLACE = "_folder", "_file", "_place"

_FALLBACK_PARTITION = "__DISPLACED__"
_RESERVED_NAMES = ("", "__HIVE_DEFAULT_PARTITION__", _FALLBACK_PARTITION)
# Escaping can triple a value's length, and directory names are limited to 255 bytes.
_MAX_NAME_BYTES = 64

_SMALL_WRITE_BYTES = 16 * 2**20
_SMALL_WRITE_TASKS = 64
_LEAST_TASK_BYTES = 8 * 2**20
_MOST_TASK_BYTES = 64 * 2**20
# A small partition that shares a shuffle block with a large one is split with it. A high block count makes this rare.
_MIN_WRITE_BLOCKS = 1024


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written, and whether any went to the fallback partition."""

    rows: int
    displaced: bool


def write_clustered(
    df: DataFrame, path: str, partition_by: Sequence[str], size_bytes: int | None = None
) -> WriteResult:
    """Cluster ``df`` by its partition columns and `write` it, to minimize the number of output files.

    Rebalancing writes one file for a small partition and splits a large one across as many tasks as needed. Small
    writes are repartitioned instead, since rebalancing would leave a single task creating every file sequentially.
    Pass ``size_bytes`` when Spark cannot estimate the size of ``df``, such as after a join.
    """
    if not partition_by:
        return write(df, path, partition_by)
    spark = df.sparkSession
    size_bytes = size_bytes or estimated_bytes(df)
    num_partitions = shuffle_partitions(spark)
    if size_bytes < _SMALL_WRITE_BYTES:
        return write(
            df.repartition(min(num_partitions, _SMALL_WRITE_TASKS), *partition_by),
            path,
            partition_by,
        )

    target_task_bytes = size_bytes // (
        2 * spark.sparkContext.defaultParallelism
    )  # Aim for two tasks per core.
    task_bytes = min(max(target_task_bytes, _LEAST_TASK_BYTES), _MOST_TASK_BYTES)
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
    ):
        return write(
            df.hint("rebalance", max(num_partitions, _MIN_WRITE_BLOCKS), *partition_by),
            path,
            partition_by,
        )


def write(df: DataFrame, path: str, partition_by: Sequence[str]) -> WriteResult:
    """Write ``df`` to the new directory ``path``, counting its rows in the same pass."""
    needs_fallback = _needs_fallback_partition(partition_by)
    metrics = Observation()
    observed_df = df.observe(
        metrics,
        F.count("*").alias("rows"),
        (F.count_if(needs_fallback) > 0).alias("displaced"),
    )
    fallback_cols = {
        _fallback_column_name(name): F.when(needs_fallback, F.col(name))
        for name in partition_by
    }
    partition_cols = {
        name: F.when(needs_fallback, _FALLBACK_PARTITION).otherwise(F.col(name))
        for name in partition_by
    }
    observed_df.withColumns(fallback_cols | partition_cols).write.partitionBy(
        *partition_by
    ).parquet(path)
    return WriteResult(**metrics.get)


def read(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str] = (),
    has_fallback_rows: bool = False,
) -> DataFrame:
    """Read the directories ``paths`` under ``base_path``. Filters on partition columns or FOLDER prune partitions.

    ``has_fallback_rows`` must be true if any of the writes sent a row to the fallback partition.
    """
    partition_values = F.array(*partition_by).cast("array<string>")
    if not paths:
        empty_df = spark.createDataFrame([], schema).limit(0)
        return empty_df.withColumns(
            {FOLDER: partition_values, FILE: F.lit(""), PLACE: F.lit(0).cast("bigint")}
        )

    restore_cols = partition_by if has_fallback_rows else []
    read_schema = StructType(
        [
            *schema.fields,
            *(
                StructField(_fallback_column_name(name), StringType())
                for name in restore_cols
            ),
        ]
    )
    scan = spark.read.schema(read_schema).option("basePath", base_path).parquet(*paths)
    df = scan.withColumns(
        {
            FOLDER: partition_values,
            FILE: F.col("_metadata.file_name"),
            PLACE: F.col("_metadata.row_index"),
        }
    )
    if restore_cols:
        is_fallback = F.col(restore_cols[0]).eqNullSafe(_FALLBACK_PARTITION)
        restored_df = df.filter(is_fallback).withColumns(
            {name: F.col(_fallback_column_name(name)) for name in restore_cols}
        )
        # The last filter drops no rows. It lets Spark prune the fallback partition when querying a regular partition.
        df = df.filter(~is_fallback).union(
            restored_df.filter(_needs_fallback_partition(restore_cols))
        )
    return df.select(*schema.names, FOLDER, FILE, PLACE)


def _needs_fallback_partition(partition_by: Sequence[str]) -> Column:
    """Return whether any of a row's partition values is unsafe as a directory name.

    Uses only comparisons, since those are all Spark can constant-fold given a filter such as ``column = 'a'``.
    """
    conditions = [F.lit(False)]
    for value in map(F.col, partition_by):
        num_bytes = F.octet_length(value)
        conditions += [
            num_bytes > _MAX_NAME_BYTES,
            num_bytes > F.length(value),
            F.instr(value, "\0") > 0,
        ]
        conditions += [value == name for name in _RESERVED_NAMES]
    return reduce(or_, conditions)


def _fallback_column_name(name: str) -> str:
    return f"_displaced_{name}"
