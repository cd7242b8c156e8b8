"""Compaction planning: select the parts to rewrite and repartition their rows."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.session import shuffle_partitions
from claimlake.sources.partitioned import FILE, FOLDER, PLACE
from claimlake.sources.versioned.commits import Commit
from claimlake.sources.versioned.snapshot import (
    PART_KEY,
    STORAGE_COLUMNS,
    Part,
    Snapshot,
)

# Output files are hashed to tasks, and a collision merges two files into one. Extra tasks make collisions rare.
_TASKS_PER_FILE = 4


def plan_compaction(
    snapshot: Snapshot, rows_per_file: int
) -> tuple[list[Part], DataFrame]:
    """Return the parts to compact and their live rows, repartitioned to produce files of the target size."""
    candidates_df = materialise(_find_compaction_candidates(snapshot, rows_per_file))
    parts = snapshot.list_parts(candidates_df)

    live_df = snapshot.live(
        snapshot.stored.filter(snapshot.is_among(part.name for part in parts))
    )
    live_df = join_lookup(
        live_df, candidates_df.select(*PART_KEY, "_new_files"), PART_KEY
    )
    file_bucket = F.pmod(F.xxhash64(FILE, PLACE), "_new_files")
    num_tasks = max(
        shuffle_partitions(snapshot.spark),
        _TASKS_PER_FILE * sum(part.rows for part in parts) // rows_per_file,
    )
    return parts, live_df.repartition(num_tasks, FOLDER, file_bucket).drop(
        "_new_files", *STORAGE_COLUMNS
    )


def remove_compacted_parts(commit: Commit, parts: list[Part]) -> Commit:
    """Return ``commit`` without the rewritten ``parts``. They held all replaced rows, so pending merges are cleared."""
    row_counts = Counter(commit.writes)
    retired = {
        write_id: list(part_names) for write_id, part_names in commit.retired.items()
    }
    for part in parts:
        row_counts[part.write_id] -= part.rows
        retired.setdefault(part.write_id, []).append(part.name)
    writes = {
        write_id: row_count for write_id, row_count in row_counts.items() if row_count
    }
    retired = {
        write_id: part_names
        for write_id, part_names in retired.items()
        if write_id in writes
    }
    without_merges = replace(commit, merges={}, merge_key=[], pending_changes=0)
    return replace(
        without_merges, rows=row_counts.total(), writes=writes, retired=retired
    )


def _find_compaction_candidates(snapshot: Snapshot, rows_per_file: int) -> DataFrame:
    """Find parts with replaced rows, and parts with small files where compaction reduces the partition's file count."""
    file_stats = snapshot.stored.groupBy(*PART_KEY, FILE).agg(
        F.count("*").alias("rows")
    )
    part_stats = file_stats.groupBy(*PART_KEY).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("_files")
    )
    parts_df = part_stats.withColumn(
        "_stale", snapshot.may_hold_replaced_rows(snapshot.commit.merges)
    )
    candidates_df = parts_df.filter(
        F.col("_stale") | (F.col("rows") / F.col("_files") < rows_per_file / 2)
    )

    window = Window.partitionBy(FOLDER)
    target_file_count = F.ceil(F.sum("rows").over(window) / rows_per_file)
    should_compact = F.max("_stale").over(window) | (
        F.sum("_files").over(window) > target_file_count
    )
    return candidates_df.withColumns(
        {"_new_files": target_file_count, "_gains": should_compact}
    ).filter("_gains")
