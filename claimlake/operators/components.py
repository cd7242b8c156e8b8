"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each node selects the
neighbour with the lowest hash, then merges into that neighbour or that neighbour's selection, whichever hashes lower.
Each step shrinks the graph by a constant factor regardless of path length, and contracts a star to a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.skew import join_lookup
from claimlake.sources.scratch import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return (node, component) labels for undirected bigint ``edges`` (source, target), as a ``scratch`` table.

    Each component's id is an arbitrary member node. Nodes with only self-loops are omitted. ``edges`` is
    read twice, so it should be materialised.
    """
    edges = edges.filter("source != target")
    mappings = []
    stale_tables = []
    while not mappings or not edges.isEmpty():
        parents = scratch.add(_choose_neighbours(edges, step=len(mappings)))
        mappings.append(scratch.add(_compress_paths(parents, step=len(mappings))))
        edges = scratch.add(
            _normalise_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", mappings[-1]),
                    "target",
                    mappings[-1],
                )
            )
        )
        scratch.release(parents, *stale_tables)
        stale_tables = [edges]
    scratch.release(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        relabelled = scratch.add(_relabel_nodes(mapping, "component", labels))
        scratch.release(labels, mapping)
        labels = relabelled
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return ordered.filter("source != target").distinct()


def _priority(node_column: str, step: int) -> Column:
    """Return a per-step node hash. Step 0 uses the raw id, so groups linked to their lowest id resolve in one step."""
    return F.xxhash64(node_column, F.lit(step)) if step else F.col(node_column)


def _choose_neighbours(edges: DataFrame, step: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    return neighbours.groupBy("node").agg(
        F.min_by("other", _priority("other", step)).alias("component")
    )


def _compress_paths(parents: DataFrame, step: int) -> DataFrame:
    paths = _relabel_nodes(
        parents.withColumn("further", F.col("component")), "further", parents
    )
    use_grandparent = _priority("further", step) < _priority("component", step)
    return paths.select(
        "node",
        F.when(use_grandparent, F.col("further"))
        .otherwise(F.col("component"))
        .alias("component"),
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        join_lookup(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
