"""A versioned Parquet table backed by a commit log.

Each write goes to its own immutable directory, ``data/write_id=<id>``. It becomes visible when a small commit
record, ``commits/<version>``, lists the directories that now make up the table. As a result, commits are atomic,
an interrupted job leaves only an unreferenced directory, and every earlier version remains readable.

A merge stores its input under ``changes/write_id=<id>`` and rewrites the parts containing replaced rows
(copy-on-write), so reads are plain scans. Small merges, such as streaming micro-batches, can defer the rewrite up to a
given number of changes. Until then, reads exclude the replaced rows by joining with those changes (merge-on-read).
"""

from claimlake.sources.versioned.table import SchemaMismatch, VersionedTable

__all__ = ["SchemaMismatch", "VersionedTable"]
