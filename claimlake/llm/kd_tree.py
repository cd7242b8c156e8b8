"""A KD-tree for exact maximum inner product search over one bounded shard of integer vectors."""

import numpy as np

from claimlake.llm.arrays import concat_ranges

# Sentinel that is lower than any valid score.
NO_SCORE = -(2**63)
_MAX_SCORE = 2**63 - 1


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of the rows of ``left`` and ``right``, clamped to the int64 range."""
    products = left @ right.T
    if products.dtype == object:
        products = np.clip(products, -_MAX_SCORE, _MAX_SCORE)
    return products.astype(np.int64)


class KDTree:
    """Splits ``vectors`` at the median of their widest dimension until each leaf holds at most ``leaf_size``.

    Node ``n`` has children ``2n + 1`` and ``2n + 2`` and stores the minimum bounding box of its vectors.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int):
        self._first_leaf = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        nodes, boxes = [np.arange(len(ids))], []
        for node, rows in enumerate(nodes):
            node_vectors = vectors[rows]
            high = node_vectors.max(axis=0)
            low = node_vectors.min(axis=0)
            boxes.append(np.concatenate([high, low]))
            if node < self._first_leaf:
                middle = len(rows) // 2
                rows = rows[
                    np.argpartition(
                        node_vectors[:, np.argmax(high.astype(float) - low)], middle
                    )
                ]
                nodes += [rows[:middle], rows[middle:]]
        self._boxes = np.array(boxes)
        self._vectors = vectors
        self._ids = ids
        self._leaves = [
            rows[np.argsort(ids[rows])] for rows in nodes[self._first_leaf :]
        ]
        self.products_computed = 0

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return (query index, id, score) rows for each query's top ``k`` vectors, breaking ties by smaller id.

        Self-matches and scores below a query's ``min_scores`` threshold are excluded. Nodes are visited in descending
        order of their upper bound, the maximum inner product over the bounding box. The threshold is raised to the
        k-th best score so far, and a query stops when no bound reaches it. All queries are processed as a batch,
        visiting progressively more nodes per iteration.
        """
        max_magnitude = (
            np.abs(self._boxes[0].astype(float)).max()
            * np.abs(queries.astype(float)).sum(axis=1).max()
        )
        exact_dtype = float if max_magnitude < 2**52 else object
        queries = queries.astype(exact_dtype)
        min_scores = np.maximum(min_scores, NO_SCORE + 1)
        bound_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        frontier = np.full((len(queries), len(self._boxes)), NO_SCORE)
        frontier[:, :1] = inner_products(
            bound_weights, self._boxes[:1].astype(exact_dtype)
        )
        top_k, n_visited = np.empty((0, 3), np.int64), 0
        while visits := _pop_best(
            frontier, min_scores, n_nodes := min(1 + n_visited // 4, len(self._boxes))
        ):
            candidates = [top_k]
            for node, query_indices in visits:
                if node < self._first_leaf:
                    children = slice(2 * node + 1, 2 * node + 3)
                    frontier[query_indices, children] = inner_products(
                        bound_weights[query_indices],
                        self._boxes[children].astype(exact_dtype),
                    )
                else:
                    local_indices, ids, scores = self._scan(
                        node,
                        queries[query_indices],
                        query_ids[query_indices],
                        min_scores[query_indices],
                        k,
                    )
                    candidates.append(
                        np.column_stack([query_indices[local_indices], ids, scores])
                    )
            top_k, ranks = _top_k(np.concatenate(candidates), k)
            min_scores[top_k[ranks == k - 1, 0]] = top_k[ranks == k - 1, 2]
            n_visited += n_nodes
        return top_k

    def _scan(
        self,
        leaf: int,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple:
        """Return each query's top ``k`` vectors in ``leaf``, excluding those below its minimum score."""
        rows = self._leaves[leaf - self._first_leaf]
        scores = inner_products(queries, self._vectors[rows].astype(queries.dtype))
        ids = self._ids[rows]
        self.products_computed += scores.size
        scores[query_ids[:, None] == ids] = NO_SCORE
        matched_queries = np.flatnonzero(scores.max(axis=1) >= min_scores)
        top_columns = np.argsort(~scores[matched_queries], axis=1, kind="stable")[:, :k]
        scores = scores[matched_queries[:, None], top_columns]
        local_indices, ranks = np.nonzero(scores >= min_scores[matched_queries, None])
        return (
            matched_queries[local_indices],
            ids[top_columns[local_indices, ranks]],
            scores[local_indices, ranks],
        )


def _pop_best(
    frontier: np.ndarray, min_scores: np.ndarray, n_nodes: int
) -> list[tuple[int, np.ndarray]]:
    """Pop each query's best ``n_nodes`` frontier nodes that reach its minimum score, as (node, query indices) pairs."""
    top_nodes = np.argpartition(frontier, -n_nodes, axis=1)[:, -n_nodes:]
    query_indices, positions = np.nonzero(
        np.take_along_axis(frontier, top_nodes, axis=1) >= min_scores[:, None]
    )
    nodes = top_nodes[query_indices, positions]
    frontier[query_indices, nodes] = NO_SCORE
    order = np.argsort(nodes)
    nodes, starts = np.unique(nodes[order], return_index=True)
    return list(zip(nodes.tolist(), np.split(query_indices[order], starts[1:])))


def _top_k(candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` (query, id, score) rows per query and their zero-based ranks."""
    candidates = candidates[
        np.lexsort((candidates[:, 1], ~candidates[:, 2], candidates[:, 0]))
    ]
    counts = np.bincount(candidates[:, 0])
    ranks = concat_ranges(np.zeros_like(counts), counts)
    return candidates[ranks < k], ranks[ranks < k]
