"""Size-based DataFrame optimizations. They affect physical execution only, never the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.session import max_inline_rows
from claimlake.sources.scratch import materialize

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
_TRIVIAL_BYTES = 2 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. Filters do not reduce it and joins greatly inflate it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def has_at_most_rows(df: DataFrame, limit: int) -> bool:
    """Return whether the logical plan guarantees at most ``limit`` rows, as it can for inlined data."""
    max_rows = df._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() <= limit


def materialise(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once so that downstream joins have accurate size statistics.

    Small results are inlined in the query plan; larger ones are written to the shared scratch directory.
    """
    spark = df.sparkSession
    limit = max_inline_rows(spark)
    if has_at_most_rows(df, limit):
        return spark.createDataFrame(df.toArrow(), df.schema)
    df = df.select("*").persist()
    try:
        head = df.limit(limit + 1).toArrow()
        return (
            spark.createDataFrame(head, df.schema)
            if head.num_rows <= limit
            else materialize(df)
        )
    finally:
        df.unpersist()


def repartition_for_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table scan with low parallelism ahead of expensive per-row processing.

    Rows are hash-partitioned by ``unique_key`` if the row groups would use at most a quarter of the cores.
    Very small and large tables are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not _TRIVIAL_BYTES < estimated_bytes(df) < _ROW_GROUP_BYTES * cores:
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(cores, unique_key) if non_empty_partitions <= cores / 4 else df
    )
