"""Snapshot reads of a single table version."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.operators.skew import join_lookup
from claimlake.sources import partitioned
from claimlake.sources.versioned.commits import Commit

DATA, CHANGES = "data", "changes"
WRITE_ID = "write_id"
WRITE_FOLDER = re.compile(rf"{WRITE_ID}=(?P<id>(?P<version>[0-9]+)-[0-9a-f]+)")
PART_KEY = (WRITE_ID, partitioned.FOLDER)
STORAGE_COLUMNS = (*PART_KEY, partitioned.FILE, partitioned.PLACE)

_WRITE_VERSION = f"bigint(substring_index({WRITE_ID}, '-', 1))"


class Part(NamedTuple):
    """The output of one write in one partition directory, with a row count."""

    write_id: str
    name: str
    rows: int


def new_write_id(version: int) -> str:
    """Generate a write ID. The version orders writes; the random suffix avoids collisions with failed attempts."""
    return f"{version}-{uuid.uuid4().hex}"


def write_folder(table_path: str, subdir: str, write_id: str) -> str:
    """Return the path of a write under the table's DATA or CHANGES subdirectory."""
    return f"{table_path}/{subdir}/{WRITE_ID}={write_id}"


@dataclass(frozen=True)
class Snapshot:
    """The state of the table at ``path`` as of ``commit``."""

    spark: SparkSession
    path: str
    commit: Commit

    @cached_property
    def stored(self) -> DataFrame:
        """All rows in this version's files with their STORAGE_COLUMNS, including rows replaced by a merge."""
        commit = self.commit
        df = self._scan(DATA, commit.writes, commit.partition_by)
        return df.filter(self._holds_part()) if commit.retired else df

    def rows(self) -> DataFrame:
        """Return the live rows, without storage columns."""
        return self.live(self.stored).drop(*STORAGE_COLUMNS)

    def live(self, stored_df: DataFrame) -> DataFrame:
        """Filter ``stored_df`` to the rows that no merge has replaced."""
        return (
            self._by_changes(stored_df, self.commit.merges, replaced=False)
            if self.commit.merges
            else stored_df
        )

    def rows_not_in(self, other: Snapshot) -> DataFrame:
        """Return the stored rows that are live in this snapshot but not in ``other``."""
        live_df = self.live(self.stored)
        is_shared = other._holds_part()
        diff_df = live_df.filter(~is_shared)
        if merge_ids := [
            merge_id
            for merge_id in other.commit.merges
            if merge_id not in self.commit.merges
        ]:
            affected_df = live_df.filter(
                is_shared & other.may_hold_replaced_rows(merge_ids)
            )
            diff_df = diff_df.union(
                other._by_changes(affected_df, merge_ids, replaced=True)
            )
        return diff_df.drop(*STORAGE_COLUMNS)

    def files(self) -> DataFrame:
        """Return one row per data file: its write_id, partition values, name (file) and stored row count."""
        by_file = self.stored.groupBy(
            WRITE_ID, *self.commit.partition_by, F.col(partitioned.FILE).alias("file")
        )
        return by_file.agg(F.count("*").alias("rows"))

    def parts_replaced_by(self, merge_id: str) -> list[Part]:
        """Return the parts affected by a merge staged for the next version, each with its replaced row count."""
        return self.parts_of(
            self._by_changes(self.live(self.stored), [merge_id], replaced=True)
        )

    def stale(self) -> DataFrame:
        """Return all `stored` rows from the parts that contain rows replaced by a merge."""
        return self.stored.filter(self.may_hold_replaced_rows(self.commit.merges))

    def parts_of(self, stored_df: DataFrame) -> list[Part]:
        """Group ``stored_df`` by part and return each part with the number of rows in its group."""
        return self.list_parts(
            stored_df.groupBy(*PART_KEY).agg(F.count("*").alias("rows"))
        )

    def list_parts(self, parts_df: DataFrame) -> list[Part]:
        """Collect one row per part to the driver. Parts are directories, so this is smaller than a scan's file list."""
        return [
            Part(*row)
            for row in parts_df.select(WRITE_ID, self._part_name(), "rows").collect()
        ]

    def is_among(self, part_names: Iterable[str]) -> Column:
        """Return a predicate matching stored rows in the given parts. Supports partition pruning."""
        return self._part_name().isin(sorted(part_names))

    def may_hold_replaced_rows(self, merge_ids: Iterable[str]) -> Column:
        """Return a predicate matching stored rows in the parts affected by any of the given merges."""
        return self.is_among(
            set().union(*(self.commit.merges[merge_id] for merge_id in merge_ids))
        )

    def _holds_part(self) -> Column:
        retired_parts = set().union(*self.commit.retired.values())
        return F.col(WRITE_ID).isin(list(self.commit.writes)) & ~self.is_among(
            retired_parts
        )

    def _part_name(self) -> Column:
        return F.to_json(F.concat(F.array(WRITE_ID), partitioned.FOLDER))

    def _by_changes(
        self, stored_df: DataFrame, merge_ids: Iterable[str], *, replaced: bool
    ) -> DataFrame:
        """Return the rows replaced by a later merge in ``merge_ids``, or all other rows if ``replaced`` is false."""
        merge_key = self.commit.merge_key
        changed_keys = (
            self._scan(CHANGES, merge_ids, [])
            .groupBy(*merge_key)
            .agg(F.expr(f"max({_WRITE_VERSION}) AS _changed_in"))
        )
        joined_df = join_lookup(
            stored_df, changed_keys, merge_key, "left", match_nulls=True
        )
        return joined_df.filter(
            F.expr(f"{_WRITE_VERSION} < ifnull(_changed_in, 0)") == replaced
        ).drop("_changed_in")

    def _scan(
        self, subdir: str, write_ids: Iterable[str], partition_by: list[str]
    ) -> DataFrame:
        schema = StructType.fromJson(self.commit.schema).add(WRITE_ID, "string")
        paths = [write_folder(self.path, subdir, write_id) for write_id in write_ids]
        return partitioned.read(
            self.spark,
            f"{self.path}/{subdir}",
            paths,
            schema,
            partition_by,
            self.commit.displaced,
        )
