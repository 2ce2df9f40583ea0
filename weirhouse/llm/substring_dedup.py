"""Exact substring deduplication by partitioning sliding word windows into super-k-mers.

A window's minimiser is its n-gram with the smallest hash. Identical windows have the same
minimiser, as do most adjacent ones. Consecutive windows that share a minimiser are shuffled to its
bucket as one string, which cuts shuffle volume from about 20x the input text to about 3x.
Based on Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    with_document_attributes,
)
from weirhouse.llm.words import TokenizedTexts, find_word_offsets
from weirhouse.llm.workers import (
    prepare_workers,
    find_run_bounds,
    to_text_array,
    split_text_batches,
    to_utf8_list,
)
from weirhouse.session import overridden
from weirhouse.storage import materialize

_CHUNK_BYTES = 3 << 20
_FOLD_BYTES = 32 << 20

# Sample every 61st phrase of the corpus and broadcast at most 8 MB of the most frequent hashes.
_SAMPLE_STRIDE = 61
_MIN_COMMON_COUNT = 8
_MAX_COMMON_PHRASES = 1 << 20
_SENTINEL_HASH = np.uint64(2**64 - 1)

_LOCATION_DTYPE = np.dtype(
    [("id", "<i8"), ("tag", "<i4"), ("begin", "<i4"), ("n_words", "<i4")]
)
_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "places": pa.binary(), "strings": pa.binary()}
)
_PASSAGE_TYPE = pa.struct({"begin": pa.int32(), "end": pa.int32()})


def dedup_substrings(
    docs: DataFrame,
    window: int = 20,
    minimiser: int = 4,
    windows_per_bucket: int = 250_000,
) -> DataFrame:
    """Remove repeated sequences of ``window`` words from ``text``, keeping the first occurrence.

    Occurrences are ordered by document id, then by position. Windows are taken from the original
    input and compared exactly, so hash collisions cannot affect the result, and ``minimiser`` and
    ``windows_per_bucket`` only tune performance. Each word is removed with its trailing whitespace;
    all other whitespace is preserved. Adds the columns ``n_words``, ``n_removed`` and ``removed``,
    which lists the removed passages as ``begin`` and exclusive ``end`` word offsets.

    A null text has no words and stays null. Rows with the same id and text count as one document
    and get the same result. Null ids sort last, and ties on id are broken by the text's hash.
    Texts are never truncated, empty input gives empty output, and other columns pass through
    unless an output column has the same name.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("a minimiser has at least one word and fits in a window")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    n_phrases, common_hashes = _estimate_phrase_stats(texts.select("text"), minimiser)
    n_buckets = max(
        math.ceil(n_phrases / windows_per_bucket),
        4 * spark.sparkContext.defaultParallelism,
    )
    partitioner = _WindowPartitioner(
        window, minimiser, n_buckets, spark.sparkContext.broadcast(common_hashes)
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations in _find_bucket_duplicates(batches, window):
            yield from locations.select(_LOCATION_DTYPE.names).to_batches()

    passage = struct("begin", (col("begin") + col("n_words")).alias("end"))
    duplicates = (
        texts.mapInArrow(
            partial(_send, partitioner), from_arrow_schema(_SHUFFLE_SCHEMA)
        )
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "id long, tag int, begin int, n_words int")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(passage).alias("passages"))
    )
    # Delete the shuffle files once the duplicates are materialized, to free disk for the text shuffle.
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        duplicates = materialize(duplicates, "repeated-passages")
    remove_passages_udf = arrow_udf(
        _remove_passages,
        "text string, n_words long, n_removed long, removed array<struct<begin: int, end: int>>",
    ).asNondeterministic()
    return with_document_attributes(
        docs,
        duplicates,
        lambda matched: remove_passages_udf(
            col("text").cast("string"), sort_array(matched["passages"])
        ),
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions windows by content alone, so identical windows always land in the same bucket."""

    window: int
    minimiser: int
    n_buckets: int
    common: Broadcast

    def keys(self, words: TokenizedTexts, begins: np.ndarray) -> np.ndarray:
        """Return each window's partition key, the hash of its minimiser.

        Common phrases are excluded because they would skew the buckets. A window that contains
        only common phrases falls back to the hash of the whole window.
        """
        positions = np.arange(words.firsts[-1] - self.minimiser + 1)
        min_hashes = words.hashes(positions, positions + self.minimiser)
        if len(common_hashes := self.common.value):
            indices = np.minimum(
                np.searchsorted(common_hashes, min_hashes), len(common_hashes) - 1
            )
            min_hashes[common_hashes[indices] == min_hashes] = _SENTINEL_HASH
        span = 1
        phrases_per_window = self.window - self.minimiser + 1
        while span < phrases_per_window:
            step = min(span, phrases_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        keys = min_hashes[begins]
        all_common = keys == _SENTINEL_HASH
        keys[all_common] = words.hashes(
            begins[all_common], begins[all_common] + self.window
        )
        return keys


def _estimate_phrase_stats(texts: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Return the estimated count of ``size``-word phrases and the sorted hashes of common ones."""

    def sample_phrase_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            words = TokenizedTexts.of(to_utf8_list(chunk["text"]))
            begins = words.windows(size)[1][::_SAMPLE_STRIDE]
            yield pa.record_batch(
                {"hash": words.hashes(begins, begins + size).view(np.int64)}
            )

    phrase_counts = (
        texts.mapInArrow(sample_phrase_hashes, "hash long").groupBy("hash").count()
    )
    # Aggregate rare phrases into one row with a null hash, so a single job yields both results.
    phrase_stats = materialize(
        phrase_counts.groupBy(
            when(col("count") >= _MIN_COMMON_COUNT, col("hash")).alias("hash")
        ).agg(F.sum("count").alias("count")),
        "phrase-census",
    )
    top_phrases = (
        phrase_stats.dropna().orderBy(desc("count"), "hash").limit(_MAX_COMMON_PHRASES)
    )
    n_sampled = phrase_stats.agg(F.sum("count")).first()[0] or 0
    hashes = top_phrases.toArrow()["hash"].to_numpy().view(np.uint64)
    return n_sampled * _SAMPLE_STRIDE, np.sort(hashes)


def _send(
    partitioner: _WindowPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one compressed shuffle row of super-k-mers per text chunk and bucket.

    Strings are deduplicated within each chunk before the shuffle. The locations of these known
    duplicates go to an arbitrary bucket in a separate row with null strings.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for docs in split_text_batches(batches, _CHUNK_BYTES):
        words = TokenizedTexts.of(to_utf8_list(docs["text"]))
        rows, begins = words.windows(partitioner.window)
        if not len(rows):
            continue
        keys = partitioner.keys(words, begins)
        run_starts = np.flatnonzero(
            np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))
        )
        n_words = np.diff(run_starts, append=len(rows)) + partitioner.window - 1
        sources = docs.append_column("begin", pa.array(np.zeros(len(docs), np.int32)))
        kmers = _extract_passages(
            words, sources, rows[run_starts], begins[run_starts], n_words
        )
        buckets = (keys[run_starts] % np.uint64(partitioner.n_buckets)).astype(np.int64)
        distinct, duplicates = _split_first_and_duplicates(
            kmers.append_column("bucket", pa.array(buckets))
        )

        distinct = distinct.sort_by("bucket")
        buckets, locations = distinct["bucket"].to_numpy(), _get_locations(distinct)
        strings = distinct["string"].to_numpy()
        shuffle_rows = [
            (
                buckets[a],
                compress(_byte_shuffle(locations[a:b])),
                compress(b"\n".join(strings[a:b])),
            )
            for a, b in zip(*find_run_bounds(buckets))
        ]
        arbitrary_bucket = docs["id"][0].as_py() % partitioner.n_buckets
        shuffle_rows.append(
            (
                arbitrary_bucket,
                compress(
                    _byte_shuffle(
                        _merge_overlapping_locations(_get_locations(duplicates))
                    )
                ),
                None,
            )
        )
        yield pa.record_batch(
            [list(column) for column in zip(*shuffle_rows)], schema=_SHUFFLE_SCHEMA
        )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.Table]:
    """Yield the locations of a bucket's duplicate windows, excluding first occurrences.

    Strings are deduplicated incrementally, so copies of a passage do not accumulate in memory.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    distinct = []
    locations = []
    strings = []
    n_bytes = 0

    def dedup_buffer() -> pa.Table:
        lines = pc.split_pattern(pa.array(strings, pa.large_binary()), b"\n").flatten()
        buffered = _table(np.concatenate(locations)).append_column("string", lines)
        first_occurrences, duplicates = _split_first_and_duplicates(
            pa.concat_tables([*distinct, buffered])
        )
        distinct[:], locations[:], strings[:] = [first_occurrences], [], []
        return _table(_merge_overlapping_locations(_get_locations(duplicates)))

    for batch in batches:
        for packed_locations, packed_strings in zip(
            batch["places"].to_pylist(), batch["strings"].to_pylist()
        ):
            shuffled_bytes = np.frombuffer(decompress(packed_locations), np.uint8)
            unpacked = np.frombuffer(
                shuffled_bytes.reshape(_LOCATION_DTYPE.itemsize, -1).T.tobytes(),
                _LOCATION_DTYPE,
            )
            if packed_strings is None:
                yield _table(unpacked)
                continue
            locations.append(unpacked)
            strings.append(decompress(packed_strings))
            if (n_bytes := n_bytes + len(strings[-1])) > _FOLD_BYTES:
                n_bytes = 0
                yield dedup_buffer()
    if strings:
        yield dedup_buffer()
    if distinct:
        yield _table(
            _merge_overlapping_locations(
                _get_locations(_find_duplicate_windows(distinct.pop(), window))
            )
        )


def _find_duplicate_windows(kmers: pa.Table, window: int) -> pa.Table:
    """Find candidate duplicate windows by hash, then verify them by exact string comparison."""
    words = TokenizedTexts.of(kmers["string"].to_numpy())
    rows, begins = words.windows(window)
    hashes = words.hashes(begins, begins + window)
    order = np.argsort(hashes)
    same_hash = np.diff(hashes[order]) == 0
    candidates = order[np.append(same_hash, False) | np.append(False, same_hash)]
    windows = _extract_passages(
        words,
        kmers,
        rows[candidates],
        begins[candidates],
        np.full(len(candidates), window),
    )
    return _split_first_and_duplicates(windows)[1]


def _extract_passages(
    words: TokenizedTexts,
    sources: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    begins: np.ndarray,
    n_words: np.ndarray,
) -> pa.Table:
    """Extract word spans as strings with their locations. ``sources`` locates each source text."""
    doc_offsets = sources["begin"].to_numpy()[rows] + begins - words.firsts[rows]
    return pa.table(
        {
            **{name: sources[name].take(rows) for name in DOCUMENT_KEY},
            "begin": doc_offsets.astype(np.int32),
            "n_words": n_words.astype(np.int32),
            "string": pa.array(
                words.strings(begins, begins + n_words), pa.large_binary()
            ),
        }
    )


def _split_first_and_duplicates(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split passages into each string's first occurrence and its duplicates at later locations."""
    ordered = passages.sort_by(
        [(name, "ascending") for name in ("string", "id", "tag", "begin")]
    )
    if not len(ordered):
        return ordered, ordered
    strings = ordered["string"]
    locations = _get_locations(ordered)
    is_first = np.append(True, pc.not_equal(strings[1:], strings[:-1]).to_numpy())
    is_new_location = np.append(True, locations[1:] != locations[:-1])
    return ordered.filter(is_first), ordered.filter(is_new_location & ~is_first)


def _merge_overlapping_locations(places: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping word spans within each document."""
    if not len(places):
        return places
    places = places[np.lexsort((places["begin"], places["tag"], places["id"]))]
    doc_keys = places[DOCUMENT_KEY]
    doc_indices = np.cumsum(np.append(0, doc_keys[1:] != doc_keys[:-1]))
    begins = (doc_indices << 32) + places["begin"]
    max_ends = np.maximum.accumulate(begins + places["n_words"])
    run_starts = np.flatnonzero(np.append(True, begins[1:] > max_ends[:-1]))
    merged = places[run_starts]
    merged["n_words"] = np.maximum.reduceat(max_ends, run_starts) - begins[run_starts]
    return merged


def _get_locations(passages: pa.Table) -> np.ndarray:
    locations = np.empty(len(passages), _LOCATION_DTYPE)
    for name in _LOCATION_DTYPE.names:
        locations[name] = passages[name].to_numpy()
    return locations


def _table(places: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(places[name]) for name in _LOCATION_DTYPE.names}
    )


def _byte_shuffle(places: np.ndarray) -> bytes:
    """Transpose location records so bytes are grouped by position, which improves compression."""
    return places.view(np.uint8).reshape(-1, _LOCATION_DTYPE.itemsize).T.tobytes()


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    results = map(_remove_passages_from_text, to_utf8_list(texts), passages.to_pylist())
    deduped_texts, n_words, removed = zip(*results) if len(texts) else ((), (), ())
    n_removed = [sum(end - begin for begin, end in spans) for spans in removed]
    return pa.StructArray.from_arrays(
        [
            to_text_array(deduped_texts),
            pa.array(n_words, pa.int64()),
            pa.array(n_removed, pa.int64()),
            pa.array(removed, pa.list_(_PASSAGE_TYPE)),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )


def _remove_passages_from_text(
    text: bytes | None, passages: list[dict] | None
) -> tuple[bytes | None, int, list]:
    """Remove sorted passages and return the new text, original word count and merged passages."""
    removed = []
    for passage in passages or ():
        if removed and passage["begin"] <= removed[-1][1]:
            removed[-1] = (removed[-1][0], max(removed[-1][1], passage["end"]))
        else:
            removed.append((passage["begin"], passage["end"]))
    word_offsets = find_word_offsets(text or b"")
    if not removed:
        return text, len(word_offsets), removed
    bounds = [
        0,
        *np.append(word_offsets, len(text))[np.ravel(removed)].tolist(),
        len(text),
    ]
    deduped_text = b"".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
    )
    return deduped_text, len(word_offsets), removed
