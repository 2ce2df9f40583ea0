"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH.

Candidate pairs are never materialized. Each LSH bucket is identified by its smallest node, the
anchor, and a node's n-grams are shuffled once per anchor rather than once per band or pair. A pair
is verified only at the anchor of the first bucket it shares, so it is verified exactly once.

A large bucket mostly holds variants of one text. Nodes close to its centre form a core, whose
members are all linked to each other, so their links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_values,
    posexplode,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from weirhouse.llm import links
from weirhouse.llm.frames import (
    DOCUMENT_KEY,
    MAX_ID,
    document_key,
    maybe_among,
    text_or_empty,
    get_unused_column_prefix,
    with_document_attributes,
    with_group_aggregates,
)
from weirhouse.llm.gram_tiles import find_core_nodes, verify
from weirhouse.llm.minhash import LshBanding, build_ngram_sets
from weirhouse.llm.workers import prepare_workers, split_text_batches, to_utf8_list
from weirhouse.storage import materialize

_CHUNK_BYTES = 1 << 20
_NGRAMS_PER_BLOCK = 1 << 19
_NODES_PER_BLOCK = 1024
_CROWDED_FROM = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``n``-gram Jaccard similarity is at least ``threshold``.

    ``recall`` is the probability of finding a pair at the threshold; it is higher for closer pairs.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 200


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows linked to the row, including exact duplicates. ``class_id`` is
    the smallest id in its connected component, and ``kept`` is true if that is the row's own id.

    Words are not normalised. A text with fewer than n words is linked to texts with the same words,
    and a null or blank text has no links. Repeated rows are exact duplicates. Null ids sort last,
    so ``class_id`` is null only if the cluster has no other id. Texts are never truncated, empty
    input returns no rows, and other columns are ignored regardless of their names.
    """
    clusters_df = _cluster_documents(docs, similarity)
    is_representative = col("id") == col("class_id")
    class_id = when(col("class_id") == MAX_ID, col("doc_id")).otherwise(col("class_id"))
    return clusters_df.select(
        "doc_id", "n_links", class_id.alias("class_id"), is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each ``jaccard_join`` cluster, unchanged.

    Here, null and blank texts form a single cluster. Repeated rows are deduplicated.
    """
    representatives_df = (
        _cluster_documents(docs, similarity, blanks_alike=True)
        .filter(col("id") == col("class_id"))
        .groupBy("root", "id")
        .agg(F.min("tag").alias("tag"))
        .select(DOCUMENT_KEY)
    )
    temp_col = get_unused_column_prefix(docs)
    join_keys = [temp_col + field for field in DOCUMENT_KEY]
    # The join reuses the window's partitioning, so texts are shuffled only once.
    return (
        docs.withColumns(dict(zip(join_keys, document_key())))
        .withColumn(
            temp_col,
            row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
        )
        .filter(col(temp_col) == 1)
        .join(
            materialize(representatives_df, "chosen").toDF(*join_keys),
            join_keys,
            "left_semi",
        )
        .drop(temp_col, *join_keys)
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, blanks_alike: bool = False
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    banding = LshBanding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    doc_id = col("doc_id").cast("long")
    texts_df = docs.select(doc_id, *document_key(), text_or_empty().alias("text"))
    signatures_df = links.numbered(
        texts_df.mapInArrow(
            partial(_compute_signatures, similarity.n, banding),
            "doc_id long, id long, tag int, n_grams long, digest binary, bands array<long>",
        )
    )
    members_df = links.group_exact_duplicates(
        signatures_df if blanks_alike else _nullify_blank_digests(signatures_df)
    )
    candidates_df = _find_candidates(
        links.get_distinct_nodes(members_df), texts_df.drop("doc_id")
    )
    cores_df = _find_cores(candidates_df, similarity)
    verified_links_df = links.compare_tiles(
        _assign_anchor_blocks(candidates_df, cores_df).join(
            candidates_df.drop("home", "n_grams"), "node"
        ),
        ["anchor"],
        partial(verify, similarity.n, similarity.threshold),
    )
    core_links_df = cores_df.selectExpr(
        "node", "core AS parent", "core_weight - weight AS n_links"
    )
    return links.with_clusters(members_df, verified_links_df.unionByName(core_links_df))


def _nullify_blank_digests(signatures_df: DataFrame) -> DataFrame:
    return signatures_df.withColumn("digest", when(col("n_grams") > 0, col("digest")))


def _compute_signatures(
    n: int, banding: LshBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, _CHUNK_BYTES):
        ngrams, offsets = build_ngram_sets(to_utf8_list(chunk["text"]), n)
        digests = [
            xxh3_128_digest(doc_ngrams)
            for doc_ngrams in np.split(ngrams, offsets[1:-1])
        ]
        bands = pa.ListArray.from_arrays(
            np.arange(len(offsets), dtype=np.int32) * banding.bands,
            banding.band_hashes(ngrams, offsets).ravel().view(np.int64),
        )
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", *DOCUMENT_KEY)},
                "n_grams": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "bands": bands,
            }
        )


def _find_candidates(nodes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their ``text`` and an ``anchors`` map keyed by band.

    ``home`` is the anchor of the node's largest bucket, if it has at least ``_CROWDED_FROM`` nodes.
    """
    band_hashes_df = nodes_df.filter("n_grams > 0").select(
        "node", posexplode("bands").alias("band", "hash")
    )
    buckets_df = materialize(
        band_hashes_df.groupBy("hash")
        .agg(F.min("node").alias("anchor"), count("*").alias("size"))
        .filter(col("size") > 1),
        "buckets",
    )
    # Both join sides are read directly from storage, so Spark can split skewed buckets.
    collisions_df = maybe_among(band_hashes_df, buckets_df, "hash").join(
        buckets_df, "hash"
    )
    largest_bucket = F.max(struct("size", "anchor"))
    anchors_df = collisions_df.groupBy("node").agg(
        map_from_entries(collect_list(struct("band", "anchor"))).alias("anchors"),
        when(largest_bucket["size"] >= _CROWDED_FROM, largest_bucket["anchor"]).alias(
            "home"
        ),
    )
    candidate_nodes_df = materialize(
        anchors_df.join(
            nodes_df.select("node", "weight", "n_grams", *DOCUMENT_KEY), "node"
        ),
        "anchors",
    )
    candidates_df = (
        maybe_among(texts_df, candidate_nodes_df, "id")
        .dropDuplicates(DOCUMENT_KEY)
        .join(candidate_nodes_df, DOCUMENT_KEY)
    )
    return materialize(candidates_df.drop(*DOCUMENT_KEY), "candidates")


def _find_cores(candidates_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return core members with their ``weight``, their core's smallest node and ``core_weight``."""

    def find_core_members(block: pa.Table) -> pa.Table:
        return find_core_nodes(similarity.n, similarity.threshold, block)

    large_bucket_nodes_df = candidates_df.filter(col("home").isNotNull()).drop(
        "anchors"
    )
    core_members_df = materialize(
        _assign_ngram_blocks(large_bucket_nodes_df, "home")
        .groupBy("home", "block")
        .applyInArrow(find_core_members, "node long, weight long, centre binary"),
        "core-members",
    )
    aggregates = {"core": (F.min, "node"), "core_weight": (F.sum, "weight")}
    return materialize(
        with_group_aggregates(core_members_df, ["centre"], "node", aggregates), "cores"
    )


def _assign_anchor_blocks(candidates_df: DataFrame, cores_df: DataFrame) -> DataFrame:
    """Assign each node one block per anchor. A node outside any core is its own ``core``."""
    anchor = explode(array_distinct(map_values("anchors"))).alias("anchor")
    rank = when(col("core").isNotNull(), struct("core_weight", "core")).alias("rank")
    node_anchors_df = (
        candidates_df.select("node", "n_grams", "anchors")
        .join(cores_df, "node", "left")
        .select("node", "n_grams", anchor, rank, coalesce("core", "node").alias("core"))
    )
    ranked_df = with_group_aggregates(
        node_anchors_df, ["anchor"], "node", {"heaviest": (F.max, "rank")}
    )
    blocks_df = _assign_ngram_blocks(
        ranked_df, "anchor", settled=col("rank") == col("heaviest")
    )
    return blocks_df.select("node", "core", "anchor", "block", "n_blocks")


def _assign_ngram_blocks(
    nodes_df: DataFrame, group_col: str, settled: Column | None = None
) -> DataFrame:
    load = greatest("n_grams", lit(_NGRAMS_PER_BLOCK // _NODES_PER_BLOCK))
    return links.assign_blocks(nodes_df, [group_col], load, _NGRAMS_PER_BLOCK, settled)
