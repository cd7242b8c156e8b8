"""Shared streaming utilities: file sources, deduplication and exactly-once writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.session import default_settings
from claimlake.sources.versioned import Commit, ConcurrentCommit, VersionedTable
from claimlake.validation.json_claims import parse_landed_records

# State can exceed the heap, so default to RocksDB unless the session configures another provider.
# Row count tracking is disabled because it costs a lookup on every write.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()
_MAX_COMMIT_ATTEMPTS = 5


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    Attributes:
        checkpoint: The job's dedicated checkpoint directory on shared storage, from which it resumes on restart.
        every: Trigger interval, such as '1 minute'. If unset, the job processes the available data and stops.
        remember_for: Retention period for deduplication state, such as '90 days'. It is measured from a record's
            arrival time, so late records are still accepted. If unset, state is retained indefinitely.
        compact_every: Number of micro-batches between compactions of the target tables.
        max_pending_changes: Merges defer rewriting replaced rows until the number of pending changes exceeds this
            limit. Until then, reads join with those changes; the default is small enough to broadcast.
    """

    checkpoint: str
    every: str | None = None
    remember_for: str | None = None
    compact_every: int = 500
    max_pending_changes: int = 250_000


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger, with idempotent write methods.

    After a restart, Spark can replay the last batch with the same batch ID. That ID is recorded in the table
    commit that writes the rows, so they are written only once.
    """

    rows: DataFrame
    stream_id: str
    number: int
    options: StreamOptions

    @property
    def name(self) -> str:
        """A batch identifier that is stable across replays."""
        return f"{self.stream_id}-{self.number}"

    def with_rows(self, rows: DataFrame) -> MicroBatch:
        """Return a copy of this batch containing the given transformed rows."""
        return replace(self, rows=rows)

    def append_to(self, table: VersionedTable) -> Commit:
        """Idempotently append the rows and return the commit that wrote them."""
        return self._once(table, partial(table.append, self.rows))

    def merge_into(
        self,
        table: VersionedTable,
        merge_key: Sequence[str],
        removal: str | None = None,
    ) -> Commit:
        """Idempotently merge the rows and return the commit that wrote them."""
        merge = partial(
            table.merge,
            self.rows,
            merge_key,
            removal=removal,
            defer_up_to=self.options.max_pending_changes,
        )
        return self._once(table, merge)

    def _once(self, table: VersionedTable, write_fn: Callable[..., Commit]) -> Commit:
        def includes_batch(commit: Commit) -> bool:
            return commit.marks.get(self.stream_id, -1) >= self.number

        commit = table.latest()
        if commit and includes_batch(commit):
            # Consume the replayed rows anyway: streaming state is only updated when they are read.
            self.rows.write.format("noop").mode("append").save()
            while commit.version and includes_batch(
                previous_commit := table.commit_of(commit.version - 1)
            ):
                commit = previous_commit
            return commit
        commit = _commit_with_retry(
            partial(write_fn, marks={self.stream_id: self.number})
        )
        if (self.number + 1) % self.options.compact_every == 0:
            # On a commit conflict, skip compaction until the next interval.
            with suppress(ConcurrentCommit):
                table.compact()
        return commit


def _commit_with_retry(write_fn: Callable[[], Commit]) -> Commit:
    """Run a write, retrying on commit conflicts, which can occur when streams share a table."""
    for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
        with suppress(ConcurrentCommit):
            return write_fn()
    return write_fn()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_batch_bytes: int = 8 * 2**30,
) -> DataFrame:
    """Stream files from ``path`` (a directory, file or glob pattern) with an explicit schema.

    A backlog is processed in batches of about ``max_batch_bytes``. JSON that does not match the schema fails the
    query; use `read_landed_lines` to tolerate malformed lines.
    """
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
    )
    # Spark's streaming file source only accepts a single file when it is given as a glob pattern.
    return reader.load(f"{parent}{separator}{{{name}}}", mode="FAILFAST")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream JSON Lines claim files from ``path`` as landed records, one per non-blank line."""
    return parse_landed_records(
        read_file_stream(spark, path, "value string", "text").toDF("texto")
    )


def record_dedup_key() -> Column:
    """Encode registro_id as big-endian bytes. IDs increase with arrival, so state is written in key order."""
    return F.unhex(F.lpad(F.hex("registro_id"), 16, "0"))


def deduplicate_records(records: DataFrame, options: StreamOptions) -> DataFrame:
    """Deduplicate a stream by registro_id. Records with a null registro_id are always kept."""
    keyed = records.filter("registro_id IS NOT NULL").withColumn(
        "_record", record_dedup_key()
    )
    return (
        first_seen(keyed, ["_record"], options)
        .drop("_record")
        .union(records.filter("registro_id IS NULL"))
    )


def first_seen(
    rows: DataFrame, keys: Sequence[str], options: StreamOptions
) -> DataFrame:
    """Deduplicate a stream by ``keys``, keeping the first row seen. Null keys compare equal."""
    rows = deduplicate_within_arrow_batches(rows, keys)
    if options.remember_for is None:
        return rows.dropDuplicates(list(keys))
    watermarked = rows.withColumn("_arrived", F.current_timestamp()).withWatermark(
        "_arrived", options.remember_for
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived")


def deduplicate_within_arrow_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so all rows of a hot key would otherwise go to one task.
    """
    keys = list(keys)

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", pa.arange(0, batch.num_rows)
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return rows.mapInArrow(keep_first, rows.schema)


def start(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[MicroBatch], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``, which must consume all its rows."""
    spark = stream.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        write_batch(
            MicroBatch(
                rows,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
                options,
            )
        )

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query captures the session configuration when it starts.
    with _QUERY_START_LOCK, default_settings(spark, _STATE_STORE_CONF):
        return writer.option("checkpointLocation", str(options.checkpoint)).start()
