import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    kept_own_columns,
    compute_expected_clusters,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from weirhouse.llm import jaccard_join as joining
from weirhouse.llm import links
from weirhouse.llm.components import find_connected_components
from weirhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from weirhouse.llm.minhash import LshBanding, build_ngram_sets


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}-{number}" for number in range(start, end))


def brute_force_jaccard_join(texts):
    def get_ngrams(words):
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_linked(i, j):
        n_shared = len(ngram_sets[i] & ngram_sets[j])
        return n_shared and 5 * n_shared >= 4 * (
            len(ngram_sets[i]) + len(ngram_sets[j]) - n_shared
        )

    ngram_sets = [get_ngrams(words_in(text)) for text in texts]
    return compute_expected_clusters(range(len(texts)), is_linked)


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999, 200)
    assert banding == LshBanding(31, 6) and LshBanding(30, 6).recall(
        0.8
    ) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError):
        LshBanding.for_recall(0.1, 0.9999, 10)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        make_numbered_words(pair, 0, size).encode()
        for pair in range(2000)
        for size in (84, 104)
    ]
    hashes = LshBanding(31, 6).band_hashes(*build_ngram_sets(texts, 5))
    collisions = hashes[0::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert np.count_nonzero(~collisions.any(axis=1)) <= 1


@pytest.mark.parametrize(
    "nodes_per_block", [1024, 16], ids=["whole groups", "tiles and cores"]
)
def test_links_and_clusters_match_brute_force(documents, monkeypatch, nodes_per_block):
    monkeypatch.setattr(joining, "_NODES_PER_BLOCK", nodes_per_block)
    monkeypatch.setattr(joining, "_CROWDED_FROM", nodes_per_block // 2)
    texts = [
        apply_random_edits(generate_text(seed % 3, 150), seed, seed % 4)
        for seed in range(200)
    ]
    texts += [
        make_numbered_words("chain", 8 * link, 8 * link + 100) for link in range(12)
    ]
    texts += [make_numbered_words("edge", 0, size) for size in (83, 84, 104)]
    texts += [
        generate_text(9, 80_000),
        apply_random_edits(generate_text(9, 80_000), 1, 500),
        *250 * [generate_text(0, 150)],
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " one\n", "One"]
    random.Random(6).shuffle(texts)
    assert_rows_equal(jaccard_join(documents(texts)), brute_force_jaccard_join(texts))


def test_counts_links_in_dense_cluster_without_pairwise_comparison(
    documents, monkeypatch
):
    def compare_tiles_spy(*args):
        n_compared.append((result := compare_tiles(*args)).count())
        return result

    n_compared = []
    compare_tiles = links.compare_tiles
    monkeypatch.setattr(links, "compare_tiles", compare_tiles_spy)
    template = generate_text(1, 100)
    joined = jaccard_join(documents(f"{template} {number}" for number in range(20_000)))
    assert_rows_equal(
        joined.groupBy("n_links", "class_id").count(), [(19_999, 0, 20_000)]
    )
    assert n_compared == [0]


def test_connected_components_map_chain_and_hub_nodes_to_min_id(frame):
    chain = random.Random(7).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, spoke) for spoke in range(500, 999)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in range(501, 1000)
    ]
    assert_rows_equal(
        find_connected_components(frame(edges, "node long, parent long")), expected
    )


def test_handles_null_and_duplicate_ids(documents):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, a),
        (4, a),
        (4, a),
        (4, f"{a} more"),
        (4, b),
        (None, c),
        (5, None),
        (5, None),
    ]
    docs = with_conflicting_columns(documents([*rows, (6, " ")]), "kept")
    linked = [(None, 3, 4, False), *3 * [(4, 3, 4, True)]]
    singletons = [
        (4, 0, 4, True),
        (None, 0, None, True),
        *2 * [(5, 0, 5, True)],
        (6, 0, 6, True),
    ]
    assert_rows_equal(jaccard_join(docs), linked + singletons)

    deduped = drop_near_duplicates(docs).collect()
    actual = Counter(
        (row.doc_id, row.text and row.text.removesuffix(" more")) for row in deduped
    )
    assert actual == Counter(
        [(4, a), (4, b), (None, c), (5, None)]
    ) and kept_own_columns(deduped)
