"""Exact substring deduplication using one run-length index per shard.

An index only finds matches within its own shard, so the data is sharded by content rather than by document:

1. Split texts into segments so that equal windows have equal anchors (see `segments`). Only the anchor hashes are
   shuffled at this stage. A segment whose anchor occurs once in the corpus cannot have a match and is filtered out.
2. Deduplicate the remaining segments, keeping the earliest position of each, and partition them by anchor. An anchor
   with too many distinct segments is extended, which splits its group, until every group fits in a shard.
3. For each shard, build a run-length index of its segments in corpus order, stream the matching statistics and emit
   the windows that are first occurrences. Every other window from step 2 is a duplicate of an earlier one.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    flatten,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_span_list_array,
    find_true_runs,
)
from claimlake.llm.documents import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    to_keyed_documents,
    map_blocks,
    restore_columns,
)
from claimlake.llm.run_length_index import RunLengthIndex
from claimlake.llm.segments import Segments, anchor_length
from claimlake.llm.texts import Texts, iter_grouped_blocks
from claimlake.operators.skew import join_lookup
from claimlake.session import shuffle_partitions
from claimlake.sources.scratch import ScratchTables, materialize

_CORPUS_ORDER = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
_SPLIT_FACTOR = 4
# In a run of identical bytes every window is its own segment, so limit the windows a task processes at a time.
_SECTION_WINDOWS = 2**18
_SECTION_KEY = [*DOCUMENT_KEY, "offset"]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**17
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    "Earlier" means in an earlier document or at a smaller offset in the same document. Matches never cross document
    boundaries, may overlap their earlier occurrence, and are evaluated against the original input. A shard holds at
    most twice ``shard_bytes``; the shard size does not affect the result.

    Adds the columns n_bytes, n_removed, removed_spans (maximal removed ranges as half-open byte offsets) and kept (the
    remaining bytes, as binary because a range may end mid-character). Null texts are treated as empty, and texts are
    never truncated. Identical rows do not count as duplicates of each other; see `documents` for how these, ties and
    other columns are handled.
    """
    if not 2 <= 2 * min_bytes <= shard_bytes < 2**20:
        raise ValueError(
            "shard_bytes must be below 2**20 and at least twice min_bytes, which must be positive"
        )
    keyed_docs = to_keyed_documents(docs)
    sections = _split_into_sections(keyed_docs, min_bytes)
    with ScratchTables() as scratch:
        singletons = scratch.add(_find_singleton_segments(sections, min_bytes))
        segments = scratch.add(
            _extract_candidate_segments(
                join_lookup(sections, singletons, _SECTION_KEY, "left"), min_bytes
            ),
            "zstd",
        )
        scratch.release(singletons)
        grouped = _split_oversized_groups(
            segments, min_bytes, shard_bytes // (2 * min_bytes), scratch
        )
        first_occurrences = _find_first_occurrences(grouped, min_bytes, shard_bytes)
        boundaries = materialize(
            _find_duplicate_boundaries(segments, first_occurrences)
        )

    schema = (
        f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept binary"
    )
    docs_with_boundaries = join_lookup(keyed_docs, boundaries, DOCUMENT_KEY, "left")
    deduplicated = map_blocks(
        docs_with_boundaries,
        partial(_remove_duplicate_spans, window=min_bytes),
        schema,
        keep=["row", "text"],
    )
    return restore_columns(deduplicated, docs, deduplicated.columns[1:])


def _split_into_sections(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Convert texts to bytes, splitting long ones into overlapping sections so each window is in exactly one."""
    offsets_expr = f"sequence(0, length(bytes) - {window}, {_SECTION_WINDOWS})"
    section_expr = f"named_struct('offset', at, 'text', substring(bytes, at + 1, {_SECTION_WINDOWS + window - 1}))"
    inline_expr = f"inline(transform(array(binary(text)), bytes -> transform({offsets_expr}, at -> {section_expr}))[0])"
    return keyed_docs.filter(F.octet_length("text") >= window).selectExpr(
        *DOCUMENT_KEY, inline_expr
    )


def _find_singleton_segments(sections: DataFrame, window: int) -> DataFrame:
    """Find the segments of each section whose anchor occurs only once in the corpus.

    The result is a bitmap over segment numbers, stored as 64-bit pages. Numbering starts at the section's offset.
    """

    def extract_anchors(block: pa.RecordBatch) -> list:
        segments = Segments.of(Texts.of(block["text"]), window)
        segment_numbers = block["offset"].to_numpy()[
            segments.rows
        ] + segments.numbers.astype(np.int32)
        return [
            *block.select(DOCUMENT_KEY).take(segments.rows),
            segment_numbers,
            segments.anchors,
        ]

    schema = "doc bigint, variant bigint, number int, anchor bigint"
    occurrences = map_blocks(
        sections, extract_anchors, schema, block_bytes=_SECTION_WINDOWS
    )
    position_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "number")]
    singletons = (
        occurrences.groupBy("anchor")
        .agg(F.count("*").alias("count"), *position_aggs)
        .filter("count = 1")
    )
    bitmap_agg = F.expr("bit_or(shiftleft(1L, number % 64)) AS bits")
    pages = singletons.groupBy(
        *DOCUMENT_KEY, F.expr("number - number % 64 AS page")
    ).agg(bitmap_agg)
    pages = pages.withColumn("offset", F.expr(f"page - page % {_SECTION_WINDOWS}"))
    return pages.groupBy(*_SECTION_KEY).agg(
        F.expr("collect_list(struct(page - offset AS page, bits)) AS lone")
    )


def _extract_candidate_segments(
    sections_with_singletons: DataFrame, window: int
) -> DataFrame:
    """Return the position and content of each segment that is not flagged as a singleton."""

    def extract_candidates(block: pa.RecordBatch) -> list:
        texts = Texts.of(block["text"])
        segments = Segments.of(texts, window)
        pages, page_counts = flatten(block["lone"])
        page_starts = (
            np.searchsorted(segments.rows, parent_indices(page_counts))
            + pages.field("page").to_numpy()
        )
        set_bits = np.flatnonzero(
            np.unpackbits(
                pages.field("bits").to_numpy().view(np.uint8), bitorder="little"
            )
        )
        candidates = np.delete(
            np.arange(len(segments.rows)), page_starts[set_bits >> 6] + (set_bits & 63)
        )

        rows, starts, window_counts = (
            segments.rows[candidates],
            segments.starts[candidates],
            segments.windows[candidates],
        )
        data = texts.data.tobytes()
        data_starts = texts.offsets[rows] + starts
        content = [
            data[start:end]
            for start, end in zip(
                data_starts.tolist(),
                (data_starts + window_counts + window - 1).tolist(),
            )
        ]
        starts = starts + block["offset"].to_numpy()[rows]
        int_columns = [
            column.astype(np.int32)
            for column in (starts, window_counts, segments.leads[candidates])
        ]
        return [
            *block.select(DOCUMENT_KEY).take(rows),
            *int_columns,
            pa.array(content, pa.binary()),
        ]

    schema = (
        "doc bigint, variant bigint, start int, windows int, lead int, content binary"
    )
    return map_blocks(
        sections_with_singletons,
        extract_candidates,
        schema,
        block_bytes=_SECTION_WINDOWS,
    )


def _split_oversized_groups(
    segments: DataFrame, window: int, max_segments: int, scratch: ScratchTables
) -> DataFrame:
    """Return the distinct segments as (key, content, earliest position), with at most ``max_segments`` per key."""
    band_width = window - anchor_length(window) + 1
    bounded_groups = []
    while True:
        segments = scratch.add(
            _deduplicate_segments(
                _split_into_keyed_pieces(segments, window, band_width)
            )
        )
        oversized_keys = scratch.add(
            segments.groupBy("key")
            .count()
            .filter(F.col("count") > max_segments)
            .select("key")
        )
        if band_width == 1 or oversized_keys.isEmpty():
            return reduce(DataFrame.unionByName, bounded_groups, segments)
        bounded_groups.append(
            join_lookup(segments, oversized_keys, ["key"], "left_anti")
        )
        segments = join_lookup(segments, oversized_keys, ["key"], "left_semi")
        band_width = max(band_width // _SPLIT_FACTOR, 1)


def _split_into_keyed_pieces(
    segments: DataFrame, window: int, band_width: int
) -> DataFrame:
    """Split segments into pieces of at most ``band_width`` windows, keyed by a hash of bytes those windows share.

    A window's band is its distance to its anchor divided by ``band_width``. The key covers the bytes common to every
    possible window in that band, so it depends only on the window's own bytes. With a band width of 1, the key covers
    the whole window.
    """
    last_start = f"(length(content) - {window})"
    banded = segments.selectExpr(
        "*",
        f"explode(sequence((lead - {last_start}) DIV {band_width}, lead DIV {band_width})) AS band",
    )
    key_start = f"int(lead - band * {band_width})"
    piece_start = f"greatest({key_start} - {band_width - 1}, 0)"
    return banded.selectExpr(
        f"xxhash64(substring(content, {key_start} + 1, {window - band_width + 1})) AS key",
        f"substring(content, {piece_start} + 1, least({key_start}, {last_start}) - {piece_start} + {window}) AS content",
        *DOCUMENT_KEY,
        f"start + {piece_start} AS start",
        f"lead - {piece_start} AS lead",
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    position = F.struct(*DOCUMENT_KEY, "start", "lead")
    return (
        segments.groupBy("key", "content")
        .agg(F.min(position).alias("place"))
        .select("key", "content", "place.*")
    )


def _find_first_occurrences(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows in ``segments`` with no earlier occurrence, as (doc, variant, start, windows)."""

    def search_partition(batches):
        for shard in iter_grouped_blocks(batches, ["key"], "content", shard_bytes):
            shard = shard.sort_by(_CORPUS_ORDER)
            texts = Texts.of(shard["content"])
            offsets = lengths_to_offsets(texts.lengths + 1)
            is_window_start = np.zeros(offsets[-1], bool)
            is_window_start[concat_ranges(offsets[:-1], texts.lengths - window + 1)] = (
                True
            )
            starts, ends = find_true_runs(
                is_window_start & ~RunLengthIndex.build(texts).later_occurrences(window)
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            run_columns = [
                shard["start"].to_numpy()[rows] + starts - offsets[rows],
                ends - starts,
            ]
            columns = [
                *shard.select(DOCUMENT_KEY).take(rows),
                *(pa.array(column, pa.int32()) for column in run_columns),
            ]
            yield pa.record_batch(columns, names=[*DOCUMENT_KEY, "start", "windows"])

    partitioned = segments.drop("lead").repartition(
        shuffle_partitions(segments.sparkSession), "key"
    )
    return partitioned.sortWithinPartitions("key").mapInArrow(
        search_partition, "doc bigint, variant bigint, start int, windows int"
    )


def _find_duplicate_boundaries(
    segments: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return, for each document, the sorted offsets where a run of duplicate windows starts or ends.

    Indexed windows count as +1 and first occurrences as -1, so the deltas of adjacent runs cancel before the shuffle.
    """

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        return runs.selectExpr(
            *DOCUMENT_KEY,
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (at, step)",
        )

    indexed_deltas = (
        to_deltas(segments, 1)
        .groupBy(*DOCUMENT_KEY, "at")
        .agg(F.expr("int(sign(sum(step))) AS step"))
    )
    net_deltas = (
        indexed_deltas.filter("step != 0")
        .unionByName(to_deltas(first_occurrences, -1))
        .groupBy(*DOCUMENT_KEY, "at")
        .sum("step")
    )
    boundaries = net_deltas.filter(F.col("sum(step)") != 0)
    return boundaries.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("at")).alias("marks")
    )


def _remove_duplicate_spans(block: pa.RecordBatch, window: int) -> list:
    texts = Texts.of(block["text"])
    boundaries, counts = flatten(block["marks"])
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = lengths_to_offsets(texts.lengths + 1)
    boundaries = boundaries.to_numpy() + np.repeat(padded_offsets[:-1], counts)
    starts, ends = merge_spans(boundaries[::2], boundaries[1::2] + window - 1)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    deduplicated = texts.without(starts - rows, ends - rows)
    removed_spans = to_span_list_array(
        starts - padded_offsets[rows], ends - padded_offsets[rows], rows, len(texts)
    )
    return [
        texts.lengths,
        texts.lengths - deduplicated.lengths,
        removed_spans,
        deduplicated.to_arrow(),
    ]
