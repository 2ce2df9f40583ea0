"""Pack tokenised documents into training sequences with minimal padding."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.packing_plan import PlacementRun, plan_runs
from weirhouse.llm.tokens import ID_BYTES, get_default_tokenizer_path, encode_text
from weirhouse.llm.workers import prepare_workers
from weirhouse.session import create_report_df
from weirhouse.storage import materialize

MAX_WINDOW = 8192

# Pieces of the same length are ranked in hash buckets ("lanes") to avoid skew. This caps the row
# count of the broadcast table of bucket offsets.
_LANES = 1 << 20
_PIECES_PER_LANE = 256


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    max_padding: float = 0.002,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece a sequence and offset.

    Returns one row per piece with only these columns: ``doc_id``, ``start`` (within the document),
    ``length``, ``ids`` (see ``encode_text``), ``doc_tokens``, ``sequence_id`` and ``offset``.

    Each full window of a document forms its own sequence and needs no shuffle. Remainders are
    packed according to ``plan_runs`` and split further only if the padding fraction would
    otherwise exceed ``max_padding``. Sequence ids are unique but not consecutive. Both the ids and
    the placement of equal-length pieces depend on the input partitioning.

    Null or empty text is encoded as the single token ``eos_id``. All rows are packed, including
    duplicates and rows with null ids. Text is never truncated, empty input returns no rows, and
    other columns are ignored regardless of their names.
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 2 to {MAX_WINDOW} tokens")
    prepare_workers(docs.sparkSession)
    ids = encode_text(
        col("text").cast("string"),
        tokenizer_path or get_default_tokenizer_path(),
        eos_id,
    )
    tokenised = docs.select("doc_id", ids.alias("ids"))
    pieces = materialize(_split_into_pieces(tokenised, window), "token-pieces")
    remainders = pieces.filter(col("length") < window)

    histogram = np.zeros(window, np.int64)
    for length, count in remainders.groupBy("length").count().collect():
        histogram[length] = count
    runs, n_packed_sequences = plan_runs(histogram, max_padding)
    packed_pieces = _split_at_sequence_boundaries(
        _assign_positions(_rank_pieces(remainders, histogram), runs), window
    )
    full_pieces = pieces.filter(col("length") == window).withColumns(
        {
            "sequence_id": n_packed_sequences + col("serial"),
            "offset": lit(0).cast("long"),
        }
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed_pieces.select(columns).unionByName(full_pieces.select(columns))


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``input_ids``, ``doc_ids`` and ``lengths``.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """

    def concat_and_pad(ids: pa.Array) -> pa.Array:
        rows = (np.frombuffer(b"".join(parts), "<i4") for parts in ids.to_pylist())
        return pa.array(
            [_pad_ids(row, window, pad_id) for row in rows], pa.list_(pa.int32())
        )

    prepare_workers(pieces.sparkSession)
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            arrow_udf(concat_and_pad, "array<int>")("parts.ids").alias("input_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _pad_ids(ids: np.ndarray, window: int, pad_id: int) -> np.ndarray:
    n_padding = 0 if len(ids).bit_count() == 1 else window - len(ids)
    return np.append(ids, np.full(n_padding, pad_id, ids.dtype))


def _slice_ids(start: Column, length: Column) -> Column:
    return col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )


def _split_into_pieces(tokenised: DataFrame, window: int) -> DataFrame:
    n_tokens = col("doc_tokens")
    start = col("start")
    starts = sequence(lit(0).cast("long"), n_tokens - 1, lit(window).cast("long"))
    return (
        tokenised.withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("long"))
        .withColumn("start", explode(starts))
        .withColumns(
            {
                "length": least(n_tokens - start, lit(window)),
                "ids": _slice_ids(start, lit(window)),
                "serial": monotonically_increasing_id(),
            }
        )
    )


def _rank_pieces(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based rank per length, bucketing so a common length is not sorted in one task."""
    n_buckets = int(
        min(_LANES // len(histogram), histogram.max() // _PIECES_PER_LANE + 1)
    )
    bucketed = pieces.withColumn("lane", pmod(xxhash64("serial"), lit(n_buckets)))
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", (cumulative_count - col("count")).alias("rank"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "serial")
    )
    joined = bucketed.join(broadcast(bucket_offsets), ["length", "lane"])
    return joined.withColumn("rank", col("rank") + rank_in_bucket - 1)


def _assign_positions(ranked_pieces: DataFrame, runs: list[PlacementRun]) -> DataFrame:
    """Add each piece's ``position``. The broadcast plan has one row per length."""
    runs_by_length = defaultdict(list)
    for run in runs:
        runs_by_length[run.length].append(run[1:])
    plan = create_report_df(
        ranked_pieces.sparkSession,
        list(runs_by_length.items()),
        "length long, runs array<struct<first_rank: long, position: long, stride: long>>",
    )
    rank, run = col("rank"), col("run")
    return (
        ranked_pieces.join(broadcast(plan), "length")
        .withColumn(
            "run",
            array_max(
                F.filter("runs", lambda candidate: candidate["first_rank"] <= rank)
            ),
        )
        .withColumn(
            "position", run["position"] + (rank - run["first_rank"]) * run["stride"]
        )
    )


def _split_at_sequence_boundaries(
    positioned_pieces: DataFrame, window: int
) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    position = col("position")
    length = col("length")
    split_offset = col("skipped")
    free_space = window - position % window
    split_offsets = when(length > free_space, array(lit(0), free_space)).otherwise(
        array(lit(0))
    )
    return (
        positioned_pieces.withColumn("skipped", explode(split_offsets))
        .withColumn("position", position + split_offset)
        .withColumn("length", least(length - split_offset, free_space))
        .withColumns(
            {
                "start": col("start") + split_offset,
                "ids": _slice_ids(split_offset, length),
                "sequence_id": expr(f"position DIV {window}"),
                "offset": position % window,
            }
        )
    )
