"""Clusters and link counts for similar items, computed without materializing a row per pair.

Exact duplicates collapse into one weighted node. Nodes to compare are grouped, each group is split
into blocks of bounded size, and each pair of blocks is a tile processed by one task. For each of
its nodes, a tile emits the link count and a single edge that keeps the component connected.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from weirhouse.llm.components import find_connected_components
from weirhouse.llm.frames import with_group_aggregates
from weirhouse.storage import materialize

# Takes a tile and its left and right row indices, and yields the indices of linked pairs.
Comparison = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

_DUPLICATES_PER_SALT = 200
_MAX_SALTS = 1 << 16


def numbered(items_df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialize the result so ids are stable across task retries."""
    return materialize(
        items_df.withColumn("row", monotonically_increasing_id()), "items"
    )


def group_exact_duplicates(items_df: DataFrame) -> DataFrame:
    """Add each duplicate group's ``node``, item count (``weight``) and smallest id (``first_id``).

    Items must have a ``row`` and an ``id``. Items with the same 128-bit ``digest`` are duplicates,
    and a null digest matches nothing. A node's id is the ``row`` of one of its items.
    """
    fallback_digest = col("row").cast("string").cast("binary")
    aggregates = {
        "node": (F.min, "row"),
        "weight": (F.sum, lit(1)),
        "first_id": (F.min, "id"),
    }
    keyed_df = items_df.withColumn("digest", coalesce("digest", fallback_digest))
    return materialize(
        with_group_aggregates(keyed_df, ["digest"], "row", aggregates).drop("digest"),
        "copies",
    )


def get_distinct_nodes(members_df: DataFrame) -> DataFrame:
    """Return one row per node from the output of ``group_exact_duplicates``."""
    return members_df.filter(col("row") == col("node"))


def assign_blocks(
    nodes_df: DataFrame,
    group_cols: Sequence[str],
    load: Column,
    capacity: int,
    settled: Column | None = None,
) -> DataFrame:
    """Add each node's ``block`` and ``n_blocks``, the number of blocks to compare it against.

    The total load of a block is about ``capacity``. A group's ``settled`` nodes do not need to be
    compared with each other and are assigned to the last blocks.
    """
    settled = lit(False) if settled is None else coalesce(settled, lit(False))
    load = least(load.cast("long"), lit(capacity))
    aggregates = {
        "open_load": (F.sum, when(settled, 0).otherwise(load)),
        "settled_load": (F.sum, when(settled, load).otherwise(0)),
    }
    n_open, n_settled = (ceil(col(name) / capacity) for name in aggregates)
    node_hash = xxhash64(lit("block"), "node")
    block_columns = {
        "block": when(settled, n_open + pmod(node_hash, n_settled)).otherwise(
            pmod(node_hash, n_open)
        ),
        "n_blocks": when(settled, n_open).otherwise(n_open + n_settled),
    }
    return (
        with_group_aggregates(nodes_df, group_cols, "node", aggregates)
        .withColumns(block_columns)
        .drop(*aggregates)
    )


def compare_tiles(
    nodes_df: DataFrame, group_cols: Sequence[str], compare: Comparison
) -> DataFrame:
    """Compare the nodes in each group and return ``node``, ``parent`` and ``n_links`` per tile."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks()
        node_ids, weights, blocks = (
            tile[name].to_numpy() for name in ("node", "weight", "block")
        )
        low_block = tile["low"][0].as_py()
        high_block = tile["high"][0].as_py()
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        block_rows = np.flatnonzero(blocks == low_block), np.flatnonzero(
            blocks == high_block
        )
        for left, right in compare(tile, *block_rows):
            if low_block == high_block:
                left, right = left[left < right], right[left < right]
            np.add.at(n_links, left, weights[right])
            np.add.at(n_links, right, weights[left])
            roots = _union_sets(roots, left, right)
        summary = pa.table(
            {"node": node_ids, "parent": node_ids[roots], "n_links": n_links}
        )
        return summary.filter(n_links > 0)

    tiles = (
        nodes_df.filter(col("n_blocks") > 0)
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy(*group_cols, "low", "high")
    )
    links_df = tiles.applyInArrow(
        summarise_tile, "node long, parent long, n_links long"
    )
    return materialize(links_df, "links")


def with_clusters(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add each item's ``n_links`` and its cluster's smallest id (``class_id``) and node (``root``)."""
    node_stats_df = (
        links_df.select("node", "n_links")
        .unionByName(
            find_connected_components(
                links_df.filter("node != parent").select("node", "parent")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            get_distinct_nodes(members_df).select("node", "weight", "first_id"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            (coalesce(F.sum("n_links"), lit(0)) + F.max("weight") - 1).alias("n_links"),
            coalesce(F.max("parent"), col("node")).alias("root"),
            F.max("weight").alias("weight"),
            F.max("first_id").alias("first_id"),
        )
        .filter(col("n_links") > 0)
    )
    n_salts = least(ceil(col("weight") / _DUPLICATES_PER_SALT), lit(_MAX_SALTS))
    exploded_salt = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    salted_nodes_df = with_group_aggregates(
        materialize(node_stats_df, "linked-nodes"),
        ["root"],
        "node",
        {"class_id": (F.min, "first_id")},
    ).select("node", exploded_salt, "n_links", "class_id", "root")
    return (
        members_df.withColumn("salt", pmod(xxhash64("row"), n_salts))
        .join(salted_nodes_df, ["node", "salt"], "left")
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "class_id": coalesce("class_id", "id"),
                "root": coalesce("root", "node"),
            }
        )
        .drop("salt")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps each row to its set's smallest row."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(roots, right, left)
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
