"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from claimlake.session import default_settings
from claimlake.sources.location import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are not needed once a table is written. Spark would otherwise keep them until the next GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A task writes both partitions of a split table concurrently; Spark falls back to sorting at this many open files.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# Halve the row group size so the two writers together buffer no more than one default Parquet row group.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 64 * 2**20}

# Directories of the tables retained for the innermost running function decorated with `releases_scratch`.
_RETAINED_FOLDERS: ContextVar[list | None] = ContextVar("kept", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/claimlake-{label}-{uuid.uuid4().hex}"


class _ScratchFolder(HadoopPath):
    """A randomly named temporary directory. These are the only directories that the library ever deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    @property
    def name(self) -> str:
        return self._path.getName()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def keep(self) -> None:
        """Defer cleanup to the enclosing `releases_scratch` job, or to application exit if there is none."""
        if (retained_dirs := _RETAINED_FOLDERS.get()) is None:
            self._files.deleteOnExit(self._path)
        else:
            retained_dirs.append(self)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new scratch directory and delete it on exit."""
    scratch_dir = _ScratchFolder(spark)
    try:
        yield str(scratch_dir)
    finally:
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table, truncating the lineage.

    Unlike a checkpoint, the table supports column pruning and has a known size. It is retained until an enclosing
    `releases_scratch` function no longer needs it, or otherwise until the application exits.
    """
    with ScratchTables() as scratch:
        return scratch.keep(scratch.add(rows))


def releases_scratch(job: Callable) -> Callable:
    """Decorate ``job`` to delete its materialized tables on exit, except those its result depends on."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        retained_dirs, result = [], None
        token = _RETAINED_FOLDERS.set(retained_dirs)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _RETAINED_FOLDERS.reset(token)
            plan = (
                result._jdf.queryExecution().analyzed().toString()
                if retained_dirs and isinstance(result, DataFrame)
                else ""
            )
            for scratch_dir in retained_dirs:
                if scratch_dir.name in plan:
                    scratch_dir.keep()
                else:
                    scratch_dir.remove()

    return wrapper


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, split_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but read the table back in the ``spark`` session and delete it on exit.

    ``split_by`` names a non-null boolean column to partition by, so filtering on it prunes the other partition.
    """
    with scratch_folder(spark) as path:
        yield (
            _materialize_partitioned_by_flag(spark, rows, path, split_by)
            if split_by
            else _materialize_as_parquet(spark, rows, path)
        )


class ScratchTables:
    """Context manager for a multi-step job's intermediate tables. Each is deleted when released or on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, _ScratchFolder] = {}

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def add(self, rows: DataFrame, compression: str = "snappy") -> DataFrame:
        """Materialize ``rows`` as a new table and return a DataFrame that reads it."""
        scratch_dir = _ScratchFolder(rows.sparkSession)
        try:
            # The alias appears in the query plan of every DataFrame that reads the table.
            table = _materialize_as_parquet(
                rows.sparkSession, rows, str(scratch_dir), compression
            ).alias(scratch_dir.name)
        except BaseException:
            scratch_dir.remove()
            raise
        self._folders[table] = scratch_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete ``tables``. Call only after all reads of them have finished."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain ``table`` after the context exits, as `materialize` does. Use when the job's result depends on it."""
        self._folders.pop(table).keep()
        return table


def _materialize_as_parquet(
    spark: SparkSession, rows: DataFrame, path: str, compression: str = "snappy"
) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _materialize_partitioned_by_flag(
    spark: SparkSession, rows: DataFrame, path: str, flag_col: str
) -> DataFrame:
    with default_settings(
        rows.sparkSession, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF
    ):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            path, partitionBy=flag_col, compression="snappy"
        )
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
