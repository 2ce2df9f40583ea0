import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import compute_expected_clusters, with_conflicting_columns
from weirhouse.llm import embedding_dedup
from weirhouse.llm.embedding_dedup import dedup_embeddings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(
    "n_dimensions, vectors_per_block", [(64, 4096), (200, 64), (3, 256)]
)
def test_links_and_clusters_match_brute_force(frame, n_dimensions, vectors_per_block):
    rng = np.random.default_rng(n_dimensions)
    centroids = rng.normal(size=(60, n_dimensions))[rng.integers(-30, 60, 900).clip(0)]
    noise = rng.normal(size=centroids.shape) * rng.choice([0, 0.1, 0.14, 0.2], (900, 1))
    vectors = ((centroids + noise) * np.linspace(2, 0.5, n_dimensions)).astype(
        np.float32
    )
    labels = (rng.random(900) < 0.1).astype(int).tolist()
    ids = rng.permutation(900).tolist()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    expected = compute_expected_clusters(
        ids, lambda a, b: labels[a] == labels[b] and is_similar[a, b]
    )
    df = frame(zip(ids, vectors.tolist(), labels), EMBEDDINGS_SCHEMA).repartition(3)
    assert_rows_equal(
        dedup_embeddings(df, vectors_per_block=vectors_per_block), expected
    )


def test_leading_dimensions_prune_most_candidates():
    unit_vectors = np.random.default_rng(1).normal(size=(400, 64))
    unit_vectors[399] = unit_vectors[7]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    first_stage = embedding_dedup._build_pruning_stages(unit_vectors, np.eye(64))[:1]
    left, right = embedding_dedup._prune_candidates(
        first_stage, np.arange(400), np.arange(400), 0.98
    )
    assert {7, 399} <= set(left) & set(right) and len(left) < 10


def test_handles_invalid_vectors_nulls_and_duplicate_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0, 2.0, 0.0], 1)]
    rows += [(4, [1.0, 2.0], 2), (None, [2.0, -1.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (6, [1e300, 2e300], 1),
        (None, [0.1, 0.2], 1),
    ]
    df = with_conflicting_columns(
        frame(rows, EMBEDDINGS_SCHEMA.replace("float", "double")), "kept"
    )
    linked = [(5, 3, 5, True), (5, 3, 5, True), (6, 3, 5, False), (None, 3, 5, False)]
    assert_rows_equal(dedup_embeddings(df), singletons + linked)
