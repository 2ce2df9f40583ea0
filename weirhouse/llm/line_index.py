"""Document frequencies of repeated lines, in arrays indexed by a sharded minimal perfect hash."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from weirhouse.llm.perfect_hash import PerfectHash
from weirhouse.llm.workers import resolve_filesystem, find_run_bounds
from weirhouse.storage import materialize, create_scratch_folder

# A shard uses 20.5 bytes per line, so each worker caches at most about 260 MB.
LINES_PER_SHARD = 100_000
MAX_CACHED_SHARDS = 128

_SHARD_SCHEMA = "shard long, levels array<long>, bits binary, prints binary, counts binary, owners binary"
_ARRAY_TYPES = {"prints": "<u8", "counts": "<u4", "owners": "<i8"}
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class LineIndex:
    """An index of repeated lines, whose shards tasks load lazily from shared storage.

    Lines are keyed by a 128-bit hash. The ``high`` half selects the shard, both halves select the
    slot, and the ``low`` half is the fingerprint used to check that the slot holds that line.
    """

    uri: str
    n_shards: int

    @classmethod
    def build(
        cls, occurrences_df: DataFrame, lines_per_shard: int = LINES_PER_SHARD
    ) -> LineIndex:
        """Build the index from one row of ``high``, ``low`` and ``id`` per document and line.

        Lines found in only one document are not stored: a fingerprint mismatch implies a count of 1.
        """
        repeated_lines_df = materialize(
            occurrences_df.groupBy("high", "low")
            .agg(count("*").alias("n_documents"), F.max("id").alias("owner"))
            .filter(col("n_documents") > 1),
            "repeated-lines",
        )
        n_shards = max(1, math.ceil(repeated_lines_df.count() / lines_per_shard))
        index = cls(
            create_scratch_folder(occurrences_df.sparkSession, "line-index").uri,
            n_shards,
        )
        lines_by_shard = repeated_lines_df.withColumn(
            "shard", index.shard_of(col("high"))
        ).groupBy("shard")
        lines_by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA).write.partitionBy(
            "shard"
        ).parquet(index.uri)
        return index

    def shard_of(self, high: Column) -> Column:
        """Return the shard id for the ``high`` half of a line hash."""
        return pmod(high, lit(self.n_shards))

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document count and largest document id, or 1 and 0 if not repeated."""
        doc_counts = np.ones(len(hashes), np.int64)
        owner_ids = np.zeros(len(hashes), np.int64)
        shard_ids = hashes[:, 0].view(np.int64) % self.n_shards
        shard_order = np.argsort(shard_ids, kind="stable")
        for start, end in zip(*find_run_bounds(shard_ids[shard_order])):
            query_indices = shard_order[start:end]
            if (
                shard := _load_shard(self.uri, int(shard_ids[query_indices[0]]))
            ) is None:
                continue
            slots = shard.hash.slots(hashes[query_indices])
            is_match = (slots >= 0) & (shard.prints[slots] == hashes[query_indices, 1])
            doc_counts[query_indices[is_match]] = shard.counts[slots[is_match]]
            owner_ids[query_indices[is_match]] = shard.owners[slots[is_match]]
        return doc_counts, owner_ids


def to_hash_pairs(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the ``high`` and ``low`` columns into the array that ``LineIndex.probe`` expects."""
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


@dataclass(frozen=True)
class _Shard:
    hash: PerfectHash
    prints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = to_hash_pairs(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    arrays = {
        "prints": hashes[:, 1],
        "counts": np.minimum(lines["n_documents"].to_numpy(), _MAX_COUNT),
        "owners": lines["owner"].to_numpy(),
    }
    row = {
        "shard": lines["shard"][0].as_py(),
        "levels": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
    }
    row |= {
        name: arrays[name][slot_order].astype(dtype).tobytes()
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.Table.from_pylist([row])


@lru_cache(MAX_CACHED_SHARDS)
def _load_shard(uri: str, shard_id: int) -> _Shard | None:
    filesystem, root = resolve_filesystem(uri)
    try:
        (row,) = pq.read_table(
            f"{root}/shard={shard_id}", filesystem=filesystem
        ).to_pylist()
    except FileNotFoundError:
        # An empty shard has no directory, but an unreachable index must not be treated as empty.
        if filesystem.get_file_info(root).type == pa.fs.FileType.NotFound:
            raise
        return None
    arrays = {
        name: np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items()
    }
    return _Shard(PerfectHash(row["levels"], row["bits"]), **arrays)
