"""Read table versions and commit new ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlake.operators.sizing import estimated_bytes
from claimlake.session import BALANCED_SCAN_CONF, run_concurrently, default_settings
from claimlake.sources import partitioned
from claimlake.sources.location import HadoopPath
from claimlake.sources.scratch import releases_scratch
from claimlake.sources.versioned import compaction
from claimlake.sources.versioned.commits import (
    APPEND,
    MERGE,
    OPTIMIZE,
    RESTORE,
    WRITE,
    Commit,
    CommitLog,
)
from claimlake.sources.versioned.snapshot import (
    CHANGES,
    DATA,
    WRITE_FOLDER,
    Part,
    Snapshot,
    new_write_id,
    write_folder,
)

# Target file size for compaction. Files from a large load exceed half this size, so they are not rewritten.
ROWS_PER_FILE = 2_000_000

CommitMarkers = Mapping[str, int | str] | None


class SchemaMismatch(ValueError):
    """The input does not match the table schema; ``column`` is the first column that differs."""

    def __init__(self, column: str, expected: str | None, actual: str | None):
        super().__init__(
            f"column {column} is {expected or 'absent'} in the table but {actual or 'absent'} in the rows"
        )
        self.column = column


@dataclass(frozen=True)
class StagedWrite:
    """Data written for the version after ``base`` but not yet committed."""

    write_id: str
    written: partitioned.WriteResult
    schema: dict
    partition_by: list[str]
    base: Commit | None

    def alone(self, operation: str) -> Commit:
        """Build the next commit as an overwrite, containing only the staged rows."""
        row_count = self.written.rows
        return Commit(
            _next_version(self.base),
            operation,
            row_count,
            self.schema,
            self.partition_by,
            writes={self.write_id: row_count} if row_count else {},
            displaced=self.written.displaced,
            marks=self.base.marks if self.base else {},
        )

    def added(self, operation: str) -> Commit:
        """Build the next commit as an append, containing the base version's rows and the staged rows."""
        base = self.base
        staged_commit = self.alone(operation)
        if base is None:
            return staged_commit
        return replace(
            base,
            version=staged_commit.version,
            operation=operation,
            rows=base.rows + staged_commit.rows,
            writes=base.writes | staged_commit.writes,
            displaced=base.displaced or staged_commit.displaced,
        )


class VersionedTable:
    """A versioned table stored at ``path``.

    ``partition_by`` lists the string columns to partition a new table by. An existing table keeps its partitioning.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self._partition_by = list(partition_by)
        self._log = CommitLog(spark, f"{self.path}/commits")

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table has no commits."""
        return self._log.latest()

    def commit_of(
        self, version: int | None = None, *, at: datetime | None = None
    ) -> Commit:
        """Return the commit for ``version`` or as of the timestamp ``at``, defaulting to the latest."""
        if version is not None and at is not None:
            raise ValueError("give a version or a moment, not both")
        return self._log.current_at(at) if version is None else self._log.get(version)

    def history(self) -> DataFrame:
        """Return every version with its operation, commit time and row count."""
        return self._log.entries()

    def read(
        self, version: int | None = None, *, at: datetime | None = None
    ) -> DataFrame:
        """Read a version of the table. Filters on partition columns prune partitions."""
        return self._snapshot(self.commit_of(version, at=at)).rows()

    def read_difference(self, version: int, other_version: int) -> DataFrame:
        """Return the stored rows that are live in ``version`` but not in ``other_version``.

        Includes every row that differs, as well as unchanged rows rewritten by an overwrite, merge or compaction.
        """
        return self._snapshot(self.commit_of(version)).rows_not_in(
            self._snapshot(self.commit_of(other_version))
        )

    def read_added(self, version: int) -> DataFrame:
        """Read the rows written for ``version`` without listing any other directories."""
        commit = self.commit_of(version)
        new_writes = {
            write_id: count
            for write_id, count in commit.writes.items()
            if write_id.startswith(f"{version}-")
        }
        return self._snapshot(
            replace(commit, writes=new_writes, retired={}, merges={})
        ).rows()

    def files(self, version: int | None = None) -> DataFrame:
        """Return one row per data file in a version: write_id, partition values, name (file) and stored row count."""
        return self._snapshot(self.commit_of(version)).files()

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List directories unused by the last ``keep_versions`` versions or an in-progress write. Deletes nothing."""
        latest_version = self.commit_of().version
        referenced = {DATA: set(), CHANGES: set()}
        for commit in map(
            self.commit_of, range(latest_version + 1)[-max(keep_versions, 1) :]
        ):
            referenced[DATA].update(commit.writes)
            referenced[CHANGES].update(commit.merges)
        return [
            write_folder(self.path, subdir, match["id"])
            for subdir in referenced
            for match in map(
                WRITE_FOLDER.fullmatch,
                HadoopPath(self.spark, f"{self.path}/{subdir}").names(),
            )
            if match
            and match["id"] not in referenced[subdir]
            and int(match["version"]) <= latest_version
        ]

    def overwrite(
        self, df: DataFrame, *, new_schema: bool = False, marks: CommitMarkers = None
    ) -> Commit:
        """Replace all rows. Set ``new_schema`` to overwrite the schema as well."""
        return self.publish(self.stage(df, new_schema=new_schema), marks=marks)

    def append(self, df: DataFrame, *, marks: CommitMarkers = None) -> Commit:
        """Append rows without rewriting existing data."""
        return self.publish(self.stage(df), append=True, marks=marks)

    def stage(
        self, df: DataFrame, *, after: Commit | None = None, new_schema: bool = False
    ) -> StagedWrite:
        """Validate the schema and write ``df`` without committing; call `publish` to commit it.

        If ``df`` was derived from a table version, pass that commit as ``after`` so any later commit causes a conflict.
        """
        base = after or self.latest()
        return self._stage(
            df, base, new_write_id(_next_version(base)), new_schema=new_schema
        )

    def publish(
        self, staged: StagedWrite, *, append: bool = False, marks: CommitMarkers = None
    ) -> Commit:
        """Commit a staged write as an overwrite or an append."""
        return self._commit(
            staged.added(APPEND) if append else staged.alone(WRITE), marks
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_key: Sequence[str],
        *,
        removal: str | None = None,
        defer_up_to: int = 0,
        marks: CommitMarkers = None,
    ) -> Commit:
        """Upsert ``changes_df`` in one commit, replacing all rows with the same ``merge_key`` (null-safe equality).

        ``removal`` names an extra boolean column that flags deletes: these remove matching rows and insert nothing.
        The table's key columns are scanned to find the parts with matching rows, and only those parts are rewritten.
        The rewrite is deferred while pending merges total at most ``defer_up_to`` changes, then covers all of them.
        """

        def select_upserts(df: DataFrame) -> DataFrame:
            return (
                df.filter(f"`{removal}` IS NOT TRUE").drop(removal) if removal else df
            )

        base, merge_key = self.latest(), list(merge_key)
        write_id = new_write_id(_next_version(base))
        if base is None or not base.writes:
            return self._commit(
                self._stage(select_upserts(changes_df), base, write_id).alone(MERGE),
                marks,
            )
        if base.merges and base.merge_key != merge_key:
            raise ValueError(
                f"{self.path} was merged by {base.merge_key}; compact it before merging by {merge_key}"
            )
        _check_schema(select_upserts(changes_df), base)

        base = replace(base, merge_key=merge_key)
        changes_path = write_folder(self.path, CHANGES, write_id)
        pending_changes = (
            base.pending_changes + partitioned.write(changes_df, changes_path, []).rows
        )
        upserts_df = select_upserts(
            self.spark.read.schema(changes_df.schema).parquet(changes_path)
        )
        with default_settings(self.spark, BALANCED_SCAN_CONF):
            merged_base = _with_merge(
                base,
                write_id,
                self._snapshot(base).parts_replaced_by(write_id),
                pending_changes,
            )
            if merged_base.pending_changes <= defer_up_to:
                return self._commit(
                    self._stage(upserts_df, merged_base, write_id).added(MERGE), marks
                )
            snapshot = self._snapshot(merged_base)
            unchanged_df = snapshot.live(snapshot.stale()).select(*upserts_df.columns)
            size = estimated_bytes(snapshot.stale()) + estimated_bytes(upserts_df)
            staged, stale_parts = run_concurrently(
                self.spark,
                lambda: self._stage(
                    unchanged_df.union(upserts_df), merged_base, write_id, size=size
                ),
                lambda: snapshot.parts_of(snapshot.stale()),
            )
        return self._commit(
            compaction.remove_compacted_parts(staged.added(MERGE), stale_parts), marks
        )

    @releases_scratch
    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> Commit:
        """Compact small files and purge rows replaced by merges, in one commit. Other files are not rewritten."""
        base = self.commit_of()
        write_id = new_write_id(_next_version(base))
        with default_settings(self.spark, BALANCED_SCAN_CONF):
            parts, live_df = compaction.plan_compaction(
                self._snapshot(base), rows_per_file
            )
            write_result = partitioned.write(
                live_df, write_folder(self.path, DATA, write_id), base.partition_by
            )
        staged = StagedWrite(
            write_id, write_result, base.schema, base.partition_by, base
        )
        return self._commit(
            compaction.remove_compacted_parts(staged.added(OPTIMIZE), parts), None
        )

    def restore(self, version: int) -> Commit:
        """Roll back by committing a new version with the rows and commit markers of ``version``. Copies no data."""
        target_commit = self.commit_of(version)
        return self._commit(
            replace(
                target_commit, version=_next_version(self.latest()), operation=RESTORE
            ),
            None,
        )

    def _snapshot(self, commit: Commit) -> Snapshot:
        return Snapshot(self.spark, self.path, commit)

    def _stage(
        self,
        df: DataFrame,
        base: Commit | None,
        write_id: str,
        *,
        new_schema: bool = False,
        size: int | None = None,
    ) -> StagedWrite:
        partition_by = self._partition_by
        if base and not new_schema:
            _check_schema(df, base)
            df = df.select(*StructType.fromJson(base.schema).names)
            partition_by = base.partition_by
        write_result = partitioned.write_clustered(
            df, write_folder(self.path, DATA, write_id), partition_by, size
        )
        return StagedWrite(
            write_id,
            write_result,
            df.schema.toNullable().jsonValue(),
            partition_by,
            base,
        )

    def _commit(self, commit: Commit, marks: CommitMarkers) -> Commit:
        return self._log.add(replace(commit, marks={**commit.marks, **(marks or {})}))


def _next_version(base: Commit | None) -> int:
    return base.version + 1 if base else 0


def _check_schema(df: DataFrame, commit: Commit) -> None:
    """Validate ``df`` against the commit's schema. Columns are matched by name and never cast."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(commit.schema)
    }
    actual = dict(df.dtypes)
    for name in expected | actual:
        if expected.get(name) != actual.get(name):
            raise SchemaMismatch(name, expected.get(name), actual.get(name))


def _with_merge(
    commit: Commit, merge_id: str, matched_parts: list[Part], pending_changes: int
) -> Commit:
    """Return ``commit`` with a pending merge that logically deletes the replaced rows in ``matched_parts``, if any."""
    if not matched_parts:
        return commit
    row_count = commit.rows - sum(part.rows for part in matched_parts)
    merges = {merge_id: [part.name for part in matched_parts]}
    return replace(
        commit,
        rows=row_count,
        merges=commit.merges | merges,
        pending_changes=pending_changes,
    )
