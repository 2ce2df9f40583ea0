"""Connected components, based on Kiveris et al., "Connected components in MapReduce and beyond"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from weirhouse.llm.frames import with_group_aggregates
from weirhouse.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components by rewriting edges until every component is a star.

    Edges point from a ``node`` to a smaller ``parent``. The result has one row for every node
    except the minimum of its component, with that minimum as the parent. A long chain converges in
    a logarithmic number of iterations, each of which is materialized, and the edges of a
    high-degree node stay distributed across tasks. ``edges`` is read multiple times.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    while not _is_star_forest(edges):
        # Large-star step: connect each node's larger neighbours to its neighbourhood's minimum.
        symmetric_edges = edges.union(edges.select("parent", "node"))
        large_star_edges = (
            _with_min_parent(symmetric_edges)
            .filter(parent > node)
            .select(parent.alias("node"), least(node, min_parent).alias("parent"))
            .distinct()
        )
        # Small-star step: connect each node and its other parents to its minimum parent.
        small_star_edges = _with_min_parent(large_star_edges).select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        edges = materialize(small_star_edges.distinct(), "components")
    return edges.distinct()


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "parent", {"lowest": (F.min, "parent")}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has two distinct parents after adding a self-loop to every parent."""
    edges_with_self_loops = edges.union(edges.select("parent", "parent"))
    has_multiple_parents = (F.min("parent") != F.max("parent")).alias("disputed")
    return (
        edges_with_self_loops.groupBy("node")
        .agg(has_multiple_parents)
        .filter("disputed")
        .count()
        == 0
    )
