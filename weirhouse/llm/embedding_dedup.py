"""Exact near-duplicate search over embeddings, with early pruning of candidate pairs.

Vectors are projected onto their principal axes, so the leading dimensions carry the most energy.
Each tile computes partial dot products over those dimensions first. The contribution of the
remaining dimensions is bounded by the product of the two residual norms, and vectors with no pair
that can still reach the threshold are pruned from the tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    exists,
    greatest,
    lit,
    lpad,
    unhex,
    when,
    xxhash64,
)

from weirhouse.llm import links
from weirhouse.llm.frames import MAX_ID
from weirhouse.llm.workers import prepare_workers

# The principal axes are a square matrix broadcast to every task; this caps it at 32 MB.
_MAX_ROTATED_DIMENSIONS = 2048
_COMPONENTS_PER_BLOCK = 1 << 21
_TILE_SIZE = 512
_FIRST_STAGE_DIMENSIONS = 16
# Rounding tolerance for the pruning bounds, which only select candidates for the exact comparison.
_TOLERANCE = 1e-6


def dedup_embeddings(
    vectors: DataFrame, threshold: float = 0.98, vectors_per_block: int = 4096
) -> DataFrame:
    """Link and cluster embeddings whose cosine similarity is at least ``threshold``.

    The input has the columns ``vec_id``, ``embedding`` and ``label``. Only vectors with the same
    label and dimensionality are compared, in double precision and with no false negatives. Returns
    one row per input row with only ``vec_id``, ``n_links`` (number of other directly linked rows),
    ``component_id`` (minimum id in the connected component) and ``kept`` (the row has that id).

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null, NaN or infinity. Duplicate rows are linked to each other. Null ids sort last, so the
    component id is null only if the component has no other id. Empty input returns no rows, and
    other columns are ignored regardless of their names.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    items = links.numbered(_prepare_vectors(vectors))
    members = links.group_exact_duplicates(items.drop("embedding"))
    nodes = links.get_distinct_nodes(members).filter(col("n_dimensions").isNotNull())

    group_keys = ["label", "n_dimensions"]
    vector_cost = greatest(
        "n_dimensions", lit(_COMPONENTS_PER_BLOCK // vectors_per_block)
    )
    block_assignments = links.assign_blocks(
        nodes.select("node", "weight", *group_keys),
        group_keys,
        vector_cost,
        _COMPONENTS_PER_BLOCK,
    )
    tile_results = links.compare_tiles(
        block_assignments.join(
            items.select(col("row").alias("node"), "embedding"), "node"
        ),
        group_keys,
        partial(
            _find_similar_pairs,
            threshold,
            spark.sparkContext.broadcast(_compute_principal_axes(items)),
        ),
    )
    component_id = col("class_id")
    return links.with_clusters(members, tile_results).select(
        "vec_id",
        "n_links",
        when(component_id < MAX_ID, component_id)
        .otherwise(col("vec_id"))
        .alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``id``, ``n_dimensions`` and ``digest``, nulling the vector columns of invalid rows."""
    vec_id = col("vec_id").cast("long")
    vector = col("embedding")
    label = col("label")
    # NaN is larger than infinity in Spark.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = ~exists(vector, lambda x: x.isNull())
    is_valid = (
        label.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )
    digest_parts = (
        lpad(F.hex(xxhash64(lit(seed), label, vector)), 16, "0") for seed in (1, 2)
    )
    return vectors.select(
        vec_id.alias("vec_id"), label, when(is_valid, vector).alias("embedding")
    ).withColumns(
        {
            "id": coalesce("vec_id", lit(MAX_ID)),
            "n_dimensions": array_size(vector),
            "digest": when(vector.isNotNull(), unhex(concat(*digest_parts))),
        }
    )


def _compute_principal_axes(items: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalized vectors with the most common dimensionality.

    The axes are returned as columns, in descending order of energy. Vectors of other
    dimensionalities are compared without rotation, which gives the same result.
    """
    eligible_items = items.filter(col("n_dimensions") <= _MAX_ROTATED_DIMENSIONS)
    most_common = (
        eligible_items.groupBy("n_dimensions").count().orderBy(desc("count")).first()
    )
    if most_common is None:
        return np.empty((0, 0))
    n_dims = most_common["n_dimensions"]

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims, n_dims))
        for batch in batches:
            matrix, norms = _to_matrix_with_norms(batch["embedding"])
            unit_vectors = matrix / norms[:, None]
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    moment_sums = (
        items.filter(col("n_dimensions") == n_dims)
        .select("embedding")
        .mapInArrow(compute_second_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    lower_triangle = np.bincount(
        moment_sums["cell"].to_numpy(),
        moment_sums["moment"].to_numpy(),
        n_dims * n_dims,
    )
    return np.linalg.eigh(
        lower_triangle.reshape(n_dims, n_dims), UPLO="L"
    ).eigenvectors[:, ::-1]


def _to_matrix_with_norms(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row vectors and their norms, losslessly scaled by powers of two to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _find_similar_pairs(
    threshold: float,
    axes: Broadcast,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    matrix, norms = _to_matrix_with_norms(tile["embedding"].chunk(0))
    stages = _build_pruning_stages(matrix / norms[:, None], axes.value)
    is_same_block = np.array_equal(left, right)
    for i in range(0, len(left), _TILE_SIZE):
        for j in range(i if is_same_block else 0, len(right), _TILE_SIZE):
            left_rows, right_rows = _prune_candidates(
                stages, left[i : i + _TILE_SIZE], right[j : j + _TILE_SIZE], threshold
            )
            similarities = (
                matrix[left_rows]
                @ matrix[right_rows].T
                / np.outer(norms[left_rows], norms[right_rows])
            )
            left_matches, right_matches = np.nonzero(similarities >= threshold)
            yield left_rows[left_matches], right_rows[right_matches]


def _build_pruning_stages(
    unit_vectors: np.ndarray, axes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the leading half of the dimensions into growing slices, each with residual norms."""
    n_dims, stages = unit_vectors.shape[1], []
    start = 0
    end = _FIRST_STAGE_DIMENSIONS
    residual_energy = np.ones(len(unit_vectors))
    while end <= n_dims // 2:
        projection = (
            unit_vectors @ axes[:, start:end]
            if len(axes) == n_dims
            else unit_vectors[:, start:end]
        )
        residual_energy = residual_energy - np.square(projection).sum(axis=1)
        stages.append((projection, np.sqrt(np.maximum(residual_energy, 0))))
        start, end = end, 2 * end
    return stages


def _prune_candidates(
    stages: list[tuple[np.ndarray, np.ndarray]],
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices on each side that may still have a match after all pruning stages."""
    # Exclude self-matches.
    partial_dots = np.where(left_rows[:, None] == right_rows, -np.inf, 0)
    for projection, residual_norms in stages:
        partial_dots += projection[left_rows] @ projection[right_rows].T
        is_candidate = (
            partial_dots
            + np.outer(residual_norms[left_rows], residual_norms[right_rows])
            >= threshold - _TOLERANCE
        )
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left_rows = left_rows[left_mask]
        right_rows = right_rows[right_mask]
        partial_dots = partial_dots[left_mask][:, right_mask]
        if not len(left_rows):
            break
    return left_rows, right_rows
