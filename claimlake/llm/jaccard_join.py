"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts, leaving one shingle set per distinct text.
2. Apply prefix filtering: under a global token order, similar sets share one of their first few shingles. Only these
   prefixes are shuffled, and each shared prefix token is assigned a *leader*, the smallest set ID that contains it.
3. Group sets by the leaders of their tokens. Each set is shuffled once per leader rather than once per token, and
   candidate pairs are never materialised as rows. Groups too large for one task are split into blocks, and each pair
   of blocks to compare forms a tile.
4. Join each tile with `SkippingJoin`, emit one edge per linked set, and compute the connected components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    distinct,
    flatten,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from claimlake.llm.documents import (
    DOCUMENT_KEY,
    to_keyed_documents,
    map_blocks,
    restore_columns,
)
from claimlake.llm.shingles import build_frequency_sketch, build_shingle_sets
from claimlake.llm.skipping_join import SkippingJoin
from claimlake.llm.texts import Texts, find_group_starts, iter_grouped_blocks
from claimlake.operators.components import connected_components
from claimlake.operators.skew import join_lookup
from claimlake.session import shuffle_partitions
from claimlake.sources.scratch import ScratchTables, materialize

_TILE = ["leader", "tile"]
_LINKS = {
    "leader": "bigint",
    "set": "bigint",
    "label": "bigint",
    "bridge": "int",
    "links": "bigint",
}

# The prefix length and the required prefix overlap both grow by one per this many tokens in the set.
_TOKENS_PER_WITNESS = 25
# Approximate number of members of a large group that are replicated to all of its blocks to connect them.
_BRIDGES = 8
# When sizing blocks, a long text counts as one set per this many shingles.
_SHINGLES_PER_SET = 512


@dataclass(frozen=True)
class _JoinContext:
    """Parameters and broadcast state shared by all tasks of a join."""

    words: int
    percent: int
    count_links: bool
    block_sets: int
    levels: Broadcast

    def sets(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(
            Texts.of(block["text"]), self.words, self.levels.value
        )


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    *,
    count_links: bool = False,
    block_sets: int = 1024,
) -> DataFrame:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Adds n_shingles, component_id (the smallest doc_id in the document's connected component) and is_representative
    (true for the first document of each component). A text that is null or has no words has no shingles and no links;
    see `build_shingle_sets` for other cases. Long texts are never truncated. A null doc_id does not identify a
    component. See `documents` for the handling of duplicate rows, ties and pass-through columns.

    ``count_links`` also adds n_links, the number of other documents each one links to. This requires comparing every
    pair of blocks in a large group of near duplicates; without it, members already known to be connected are not
    compared again. ``block_sets`` controls the block size and does not affect the result.
    """
    if words < 1 or not 0 < percent <= 100 or block_sets < 1:
        raise ValueError(
            "words and block_sets must be positive, and percent from 1 to 100"
        )
    keyed_df = to_keyed_documents(docs).withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    with ScratchTables() as scratch:
        texts_df = scratch.add(_deduplicate_texts(keyed_df), "zstd")
        frequency_sketch = docs.sparkSession.sparkContext.broadcast(
            build_frequency_sketch(texts_df, words)
        )
        join = _JoinContext(words, percent, count_links, block_sets, frequency_sketch)
        schema = "size int, prefix array<bigint>"
        passthrough_cols = ["set", "digest", "first"]
        sets_df = scratch.add(
            map_blocks(
                texts_df,
                partial(_extract_prefixes, join=join),
                schema,
                keep=passthrough_cols,
            )
        )

        weighted_df = (
            texts_df.join(_count_copies(keyed_df), "digest")
            if count_links
            else texts_df.withColumn("copies", F.lit(1))
        )
        members_df = _build_group_memberships(sets_df, percent, scratch).join(
            weighted_df.select("set", "copies", "text"), "set"
        )
        members_df = scratch.add(members_df)
        scratch.release(texts_df)
        links = _find_linked_sets(members_df, join, scratch)
        sets_df = _with_component_representative(sets_df.drop("prefix"), links, scratch)
        if count_links:
            link_counts_df = links.groupBy("set").agg(F.sum("links").alias("links"))
            sets_df = sets_df.join(link_counts_df, "set", "left").join(
                _count_copies(keyed_df), "digest"
            )
        sets_df = materialize(sets_df)

    current_doc = F.struct(*DOCUMENT_KEY, "row.doc_id")
    representative = F.when(F.col("size") > 0, F.col("first")).otherwise(current_doc)
    result_cols = {
        "n_shingles": F.col("size").cast("bigint"),
        "component_id": representative["doc_id"],
        "is_representative": representative == current_doc,
    }
    if count_links:
        result_cols["n_links"] = F.expr(
            "IF(size = 0, 0, coalesce(links, 0) + copies - 1)"
        )
    return restore_columns(
        join_lookup(keyed_df, sets_df, ["digest"]).withColumns(result_cols),
        docs,
        ["text", *result_cols],
    )


def _deduplicate_texts(keyed_df: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its first document and a unique ID (set)."""
    by_text = keyed_df.groupBy("digest", F.coalesce("text", F.lit("")).alias("text"))
    texts_df = by_text.agg(F.min(F.struct(*DOCUMENT_KEY, "row.doc_id")).alias("first"))
    return texts_df.withColumn("set", F.monotonically_increasing_id())


def _count_copies(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.groupBy("digest").agg(F.count_distinct("doc").alias("copies"))


def _extract_prefixes(block: pa.RecordBatch, join: _JoinContext) -> list:
    """Return each set's size and prefix: the tokens a similar set must overlap, extended for stricter filtering."""
    tokens, offsets = join.sets(block)
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(
        sizes * (100 - join.percent) // 100 + 1 + sizes // _TOKENS_PER_WITNESS, sizes
    )
    prefix_tokens = tokens[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
    return [
        sizes.astype(np.int32),
        to_list_array(prefix_tokens, parent_indices(prefix_lengths), len(block)),
    ]


def _build_group_memberships(
    sets_df: DataFrame, percent: int, scratch: ScratchTables
) -> DataFrame:
    """Return one row per (set, leader) with the positions of the set's prefix tokens assigned to that leader.

    Sets that share too few prefix tokens with other prefixes to form any link are pruned.
    """
    prefixes_df = sets_df.selectExpr(
        "set", "size", "posexplode(prefix) AS (position, token)"
    )
    tokens_df = prefixes_df.groupBy("token").agg(
        F.min("set").alias("leader"), F.count("*").alias("sets")
    )
    leaders_df = scratch.add(tokens_df.filter("sets > 1").drop("sets"))
    set_window = Window.partitionBy("set")
    shared_tokens_df = join_lookup(prefixes_df, leaders_df, ["token"]).withColumn(
        "shared", F.count("*").over(set_window)
    )
    candidates_df = shared_tokens_df.filter(
        f"shared > size * {percent}L DIV {100 * _TOKENS_PER_WITNESS}"
    )
    base_prefixes_df = candidates_df.filter(
        f"position <= size * {100 - percent}L DIV 100"
    )
    positions = F.collect_list("position").alias("positions")
    members_df = scratch.add(
        base_prefixes_df.groupBy("set", "size", "shared", "leader").agg(positions)
    )
    scratch.release(leaders_df)
    return members_df


def _find_linked_sets(
    members_df: DataFrame, join: _JoinContext, scratch: ScratchTables
) -> DataFrame:
    """Return one row per tile and linked set, with a connected set (label) and its linked document count in the tile."""
    n_blocks = _blocks(F.lit(True), join).alias("blocks")
    centre = F.expr(
        "max_by(set, struct(shared / size, size(positions), set)) AS centre"
    )
    groups_df = members_df.groupBy("leader").agg(
        F.count("*").alias("sets"), n_blocks, centre
    )
    if (
        join.count_links
        or (
            large_groups_df := scratch.add(
                groups_df.filter(f"blocks > 1 AND sets > {2 * _BRIDGES}")
            )
        ).isEmpty()
    ):
        return scratch.add(
            _join_tiles(
                _build_unresolved_tiles(
                    members_df.withColumn("settled", F.lit(False)), join, scratch
                ),
                join,
            )
        )

    initial_links_df = scratch.add(
        _join_tiles(_build_bridged_tiles(members_df, large_groups_df), join)
    )
    dominant_labels_df = scratch.add(
        initial_links_df.filter("bridge > 0")
        .groupBy("leader")
        .agg(F.mode("label").alias("label"))
    )
    resolved_df = join_lookup(
        initial_links_df, dominant_labels_df, ["leader", "label"], "left_semi"
    ).select("leader", "set", "label")
    members_df = members_df.join(resolved_df, ["leader", "set"], "left").withColumn(
        "settled", F.col("label").isNotNull()
    )
    return initial_links_df.unionByName(
        scratch.add(
            _join_tiles(_build_unresolved_tiles(members_df, join, scratch), join)
        )
    )


def _build_bridged_tiles(
    members_df: DataFrame, large_groups_df: DataFrame
) -> DataFrame:
    """Build one tile per block of each large group. This pass connects most near duplicates at linear cost.

    Bridges are replicated to every block: a few random members plus the group's centre, the member with the least
    unique text. The centre is usually the original, which copies link to even when they do not link to each other.
    """
    bridge = F.expr(
        f"IF(set = centre, 2, int(pmod(xxhash64(set, leader), sets) < {_BRIDGES}))"
    )
    assigned_df = join_lookup(members_df, large_groups_df, ["leader"]).withColumn(
        "bridge", bridge
    )
    tile = F.expr(
        "explode(IF(bridge > 0, sequence(0, blocks - 1), array(pmod(xxhash64(set), blocks))))"
    )
    return assigned_df.withColumn("tile", tile).withColumns(
        {"probe": F.lit(True), "target": F.lit(True)}
    )


def _build_unresolved_tiles(
    members_df: DataFrame, join: _JoinContext, scratch: ScratchTables
) -> DataFrame:
    """Build tiles covering every pair of members in a group, unless both are known to be connected (``settled``)."""
    is_resolved = F.col("settled")
    block_counts = _blocks(~is_resolved, join).alias("open"), _blocks(
        is_resolved, join
    ).alias("closed")
    groups_df = members_df.groupBy("leader").agg(
        F.count("*").alias("sets"), *block_counts
    )
    assigned_df = join_lookup(
        members_df, scratch.add(groups_df.filter("sets > 1 AND open > 0")), ["leader"]
    ).selectExpr(
        "*",
        "IF(settled, open + pmod(xxhash64(set), closed), pmod(xxhash64(set), open)) AS block",
        "explode(sequence(0, IF(settled, open, open + closed) - 1)) AS other",
    )
    tile = "least(block, other) * (open + closed) + greatest(block, other) AS tile"
    return assigned_df.selectExpr(
        "*", tile, "block <= other AS probe", "block >= other AS target", "0 AS bridge"
    )


def _blocks(condition: Column, join: _JoinContext) -> Column:
    """Return the number of blocks needed for members matching ``condition``, limiting sets and shingles per block."""
    n_sets = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
    return F.least(
        n_sets,
        F.ceil(F.greatest(n_sets, n_shingles / _SHINGLES_PER_SET) / join.block_sets),
    )


def _join_tiles(tiles: DataFrame, join: _JoinContext) -> DataFrame:
    def process_partition(batches):
        for block in iter_grouped_blocks(batches, _TILE, "text"):
            yield _join_block(block, join)

    tiles = tiles.select(
        *_TILE, "bridge", "set", "probe", "target", "copies", "positions", "text"
    )
    partitioned_df = tiles.repartition(shuffle_partitions(tiles.sparkSession), *_TILE)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _LINKS.items())
    return partitioned_df.sortWithinPartitions(
        *_TILE, F.desc("bridge"), "set"
    ).mapInArrow(process_partition, schema)


def _join_block(block: pa.RecordBatch, join: _JoinContext) -> pa.RecordBatch:
    """Join each tile in ``block``, labelling every linked set with the first set of its component in that tile."""
    tokens, offsets = join.sets(block)
    positions, counts = flatten(block["positions"])
    indexed_positions = positions.to_numpy() + np.repeat(offsets[:-1], counts)
    indexed_offsets = lengths_to_offsets(counts)
    is_probe, is_target, copies = (
        block[name].to_numpy(zero_copy_only=False)
        for name in ("probe", "target", "copies")
    )
    labels = np.arange(len(block))
    link_counts = np.zeros(len(block), np.int64)

    tile_starts = find_group_starts(block, _TILE).tolist()
    for start, end in zip(tile_starts, [*tile_starts[1:], len(block)]):
        base_offset = offsets[start]
        rows = slice(start, end)
        tile_positions = (
            indexed_positions[indexed_offsets[start] : indexed_offsets[end]]
            - base_offset
        )
        tile_join = SkippingJoin(
            tokens[base_offset : offsets[end]],
            offsets[start : end + 1] - base_offset,
            tile_positions,
            join.percent,
        )
        for probe, matches in tile_join.links(is_probe[rows], is_target[rows]):
            _union_components(labels[rows], np.append(matches, probe))
            if join.count_links:
                matches = start + tile_join.answered_here(probe, matches)
                link_counts[start + probe] += copies[matches].sum()
                link_counts[matches] += copies[start + probe]

    linked_rows = np.flatnonzero(np.bincount(labels)[labels] > 1)
    linked_sets = block.select(["leader", "set"]).take(linked_rows)
    representatives = block.select(["set", "bridge"]).take(labels[linked_rows])
    return pa.record_batch(
        [*linked_sets, *representatives, pa.array(link_counts[linked_rows])],
        names=list(_LINKS),
    )


def _union_components(labels: np.ndarray, members: np.ndarray) -> None:
    member_labels = distinct(labels[members])
    if len(member_labels) > 1:
        labels[
            member_labels.take(np.searchsorted(member_labels, labels), mode="clip")
            == labels
        ] = member_labels[0]


def _with_component_representative(
    sets_df: DataFrame, links: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Replace each linked set's ``first`` document with the first document of its connected component."""
    components_df = connected_components(
        links.selectExpr("set AS source", "label AS target"), scratch
    ).toDF("set", "component")
    representatives_df = scratch.add(
        components_df.join(sets_df, "set")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    labelled_df = sets_df.join(
        join_lookup(components_df, representatives_df, ["component"]).drop("component"),
        "set",
        "left",
    )
    return labelled_df.withColumn("first", F.coalesce("least", "first")).drop("least")
