"""Line-level deduplication across documents, using index lookups instead of a join on lines."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh3_128_digest

from weirhouse.llm.frames import (
    DOCUMENT_KEY,
    MIN_ID,
    document_key,
    with_document_attributes,
    with_struct_fields,
)
from weirhouse.llm.line_index import (
    LINES_PER_SHARD,
    MAX_CACHED_SHARDS,
    LineIndex,
    to_hash_pairs,
)
from weirhouse.llm.workers import (
    prepare_workers,
    to_text_array,
    split_text_batches,
    to_utf8_list,
)

_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"
_CHUNK_BYTES = 4 << 20
_READERS_PER_SHARD = 64


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Drop frequently duplicated lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    If a normalised line has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents, only the one with the largest id keeps it, with all occurrences.

    A null or empty text counts as one empty line and is unchanged. Duplicate rows count separately,
    and all rows with the largest id keep the line. Null ids sort first. Texts are never truncated,
    empty input returns no rows, and other columns are preserved unless an output column has the
    same name.

    Texts are not shuffled as long as a worker can cache every index shard. For larger indexes, line
    hashes are repartitioned by shard and the lines to drop are joined back, with the same result.
    """
    if min_documents < 2:
        raise ValueError("a shared line is in at least 2 documents")
    prepare_workers(docs.sparkSession)
    rank = coalesce(col("doc_id").cast("long"), lit(MIN_ID)).alias("rank")
    text = col("text").cast("string").alias("text")
    occurrences_df = docs.select(rank, text).mapInArrow(
        partial(_extract_line_occurrences, min_length), "high long, low long, id long"
    )
    rule = _LineDedupRule(
        LineIndex.build(occurrences_df, lines_per_shard), min_documents, min_length
    )

    if rule.index.n_shards <= MAX_CACHED_SHARDS:
        dedup_udf = arrow_udf(
            lambda ranks, texts: rule.clean(ranks, texts), _RESULT_SCHEMA
        )
        return with_struct_fields(docs, dedup_udf.asNondeterministic()(rank, text))
    line_drops_df = _find_lines_to_drop(docs.select(*document_key(), rank, text), rule)
    drop_lines_udf = arrow_udf(_apply_line_drops, _RESULT_SCHEMA).asNondeterministic()
    return with_document_attributes(
        docs,
        line_drops_df,
        lambda attributes: drop_lines_udf(text, attributes["lines"]),
    )


@dataclass(frozen=True)
class _LineDedupRule:
    index: LineIndex
    min_documents: int
    min_length: int

    def condemns(self, hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        doc_counts, owner_ids = self.index.probe(hashes)
        return (doc_counts >= self.min_documents) & (owner_ids != ranks)

    def clean(self, ranks: pa.Array, texts: pa.Array) -> pa.Array:
        encoded_texts = to_utf8_list(texts)
        row_indices, line_numbers, hashes = _hash_long_lines(
            encoded_texts, self.min_length
        )
        drop_mask = self.condemns(hashes, ranks.to_numpy()[row_indices])
        lines_to_drop = [[] for _ in encoded_texts]
        for row_index, line_number in zip(
            row_indices[drop_mask].tolist(), line_numbers[drop_mask].tolist()
        ):
            lines_to_drop[row_index].append(line_number)
        return _remove_lines(encoded_texts, lines_to_drop)


def _hash_long_lines(
    texts: Sequence[bytes | None], min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, line number and hash of each line that meets ``min_length``."""
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(texts):
        # bytes.lower() and bytes.strip() only affect ASCII letters and ASCII whitespace.
        for line_number, line in enumerate((text or b"").lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                row_indices.append(row_index)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return np.array(row_indices, np.int64), np.array(line_numbers, np.int64), hashes


def _to_hash_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return {"high": hashes[:, 0].view(np.int64), "low": hashes[:, 1].view(np.int64)}


def _extract_line_occurrences(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, _CHUNK_BYTES):
        row_indices, _, hashes = _hash_long_lines(
            to_utf8_list(chunk["text"]), min_length
        )
        lines = pa.table(
            {
                **_to_hash_columns(hashes),
                "id": chunk["rank"].take(row_indices),
                "row": row_indices,
            }
        )
        distinct_lines = lines.group_by(
            lines.column_names, use_threads=False
        ).aggregate([])
        yield from distinct_lines.drop_columns("row").to_batches()


def _find_lines_to_drop(docs: DataFrame, rule: _LineDedupRule) -> DataFrame:
    """Return the ``lines`` to drop per document key. Each task needs only a few shards at once."""

    def build_lookup_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            row_indices, line_numbers, hashes = _hash_long_lines(
                to_utf8_list(chunk["text"]), rule.min_length
            )
            doc_columns = {
                name: chunk[name].take(row_indices) for name in (*DOCUMENT_KEY, "rank")
            }
            yield pa.record_batch(
                {**doc_columns, "line": line_numbers, **_to_hash_columns(hashes)}
            )

    def select_duplicate_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                rule.condemns(to_hash_pairs(batch), batch["rank"].to_numpy())
            )

    schema = "id long, tag int, rank long, line long, high long, low long"
    shard_id = rule.index.shard_of(col("high"))
    return (
        docs.mapInArrow(build_lookup_batches, schema)
        .repartition(shard_id, pmod(xxhash64("id"), lit(_READERS_PER_SHARD)))
        .sortWithinPartitions(shard_id)
        .mapInArrow(select_duplicate_lines, schema)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line").alias("lines"))
    )


def _apply_line_drops(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
    return _remove_lines(
        to_utf8_list(texts),
        [line_numbers or [] for line_numbers in lines_to_drop.to_pylist()],
    )


def _remove_lines(
    texts: Sequence[bytes | None], lines_to_drop: Sequence[Sequence[int]]
) -> pa.Array:
    def drop_lines(text: bytes, line_numbers: set[int]) -> bytes:
        return b"\n".join(
            line for i, line in enumerate(text.split(b"\n")) if i not in line_numbers
        )

    cleaned_texts = [
        drop_lines(text, set(line_numbers)) if line_numbers else text
        for text, line_numbers in zip(texts, lines_to_drop)
    ]
    n_lines = pa.array([(text or b"").count(b"\n") + 1 for text in texts], pa.int64())
    n_dropped = pa.array(
        [len(line_numbers) for line_numbers in lines_to_drop], pa.int64()
    )
    return pa.StructArray.from_arrays(
        [to_text_array(cleaned_texts), n_lines, n_dropped],
        ["text", "n_lines", "n_dropped"],
    )
