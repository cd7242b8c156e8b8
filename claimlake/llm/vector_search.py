"""Exact top-k search by inner product, with one KD-tree per vector shard.

Each query searches one shard first, then the remaining shards in rounds. Its current k-th best score is passed on as a
threshold, so later trees prune from the start and return only matches that can still reach the top k. Each round
shuffles the vectors once, plus about as many bytes of queries, regardless of the shard count. Each task processes one
shard and one block of queries.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.arrays import flatten
from claimlake.llm.kd_tree import NO_SCORE, KDTree
from claimlake.sources.scratch import ScratchTables

_MATCHES = ["query_id", "vec_id", "score"]
_QUERIES_AT_ONCE = 2**11


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``. Return null if any component is null, NaN or infinite."""
    doubles = embedding.cast("array<double>")
    is_finite = F.forall(doubles, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite, F.transform(doubles, lambda component: F.floor(component * scale))
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    shard_values: int = 2**20,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` ``vectors`` by inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches vectors
    with its own id, and ties go to the smaller vec_id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows in ``vectors``
    count as separate candidates; queries are deduplicated by id, keeping the greatest vector.
    Scores are exact and saturate at the bigint limits. Each shard and each query block holds about ``shard_values``
    components; neither that setting nor ``leaf_size`` affects the result.
    """
    if k < 1 or shard_values < 1 or leaf_size < 2:
        raise ValueError(
            "k and shard_values must be positive, and leaf_size at least 2"
        )
    with ScratchTables() as scratch:
        vectors = scratch.add(_select_candidates(vectors, k))
        queries = scratch.add(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        index_size, query_size = (
            max(_count_values(df), 1) for df in (vectors, queries)
        )
        num_shards = math.ceil(index_size / shard_values)
        shard_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_shards))

        top_k = None
        for start, end in pairwise(
            [0, *range(1, num_shards, max(index_size // query_size, 1)), num_shards]
        ):
            target_shards = F.transform(
                F.sequence(shard_id + start, shard_id + end - 1),
                lambda i: i % num_shards,
            )
            routed_queries = _with_score_thresholds(queries, top_k, k).withColumn(
                "shard", F.explode(target_shards)
            )
            blocks = math.ceil(query_size * (end - start) / (num_shards * shard_values))
            matches = _search(
                vectors.withColumn("shard", shard_id),
                routed_queries,
                blocks,
                k,
                leaf_size,
            )
            previous_results = [] if top_k is None else [top_k]
            top_k = scratch.add(_rank_top_k([*previous_results, matches], k))
            scratch.release(*previous_results)
        return scratch.keep(top_k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _select_candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep up to ``k`` copies of each valid row, since no result needs more and duplicates hash to the same shard."""
    counts = _filter_valid_vectors(vectors).groupBy("vec_id", "vector").count()
    return counts.selectExpr(
        f"explode(array_repeat(vec_id, int(least(count, {k})))) AS vec_id", "vector"
    )


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's k-th best score as ``floor``, which is null until the query has ``k`` matches."""
    if top_k is None:
        return queries.withColumn("floor", F.lit(None).cast("bigint"))
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(thresholds, "vec_id", "left")


def _rank_top_k(matches: list[DataFrame], k: int) -> DataFrame:
    all_matches = reduce(DataFrame.union, [df.select(_MATCHES) for df in matches])
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return all_matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _count_values(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 0


def _search(
    vectors: DataFrame, queries: DataFrame, blocks: int, k: int, leaf_size: int
) -> DataFrame:
    """Find the top matches for each row of ``queries`` within its assigned ``shard``."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((0, 3), np.int64)]
        if len(shard) and len(block):
            candidate_matrix, query_matrix = _to_padded_matrices(shard, block)
            tree = KDTree(candidate_matrix, shard["vec_id"].to_numpy(), leaf_size)
            query_ids = block["vec_id"].to_numpy()
            thresholds = block["floor"].fill_null(NO_SCORE).to_numpy()
            for start in range(0, len(block), _QUERIES_AT_ONCE):
                batch = slice(start, start + _QUERIES_AT_ONCE)
                results.append(
                    tree.search(
                        query_matrix[batch], query_ids[batch], thresholds[batch], k
                    )
                )
                results[-1][:, 0] = query_ids[batch][results[-1][:, 0]]
        return pa.table(list(np.concatenate(results).T), names=_MATCHES)

    vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    queries = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    cogrouped = vectors.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} bigint" for name in _MATCHES)
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``vector`` column to a matrix, zero-padded to a common width."""
    columns = [flatten(table["vector"].combine_chunks()) for table in tables]
    width = max(lengths.max(initial=1) for _, lengths in columns)
    matrices = [np.zeros((len(lengths), width), np.int64) for _, lengths in columns]
    for matrix, (values, lengths) in zip(matrices, columns):
        matrix[np.arange(width) < lengths[:, None]] = values.to_numpy()
    return matrices
