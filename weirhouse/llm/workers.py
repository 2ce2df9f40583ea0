"""Python worker utilities: import path setup, filesystem access and size-bounded batching."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Workers use the driver's package path, which works for local sessions and shared mounts;
    otherwise, submit the package with ``--py-files``. Spark's default 10,000-row batches are copied
    several times off-heap, so they are capped at 6 MB unless the session already sets a limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(6 << 20))
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[2])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
        for begin, end in zip(*find_run_bounds(chunk_ids)):
            yield batch.slice(begin, end - begin)
        # Arrow's pool would otherwise retain freed memory on top of NumPy's next allocations.
        if batch.nbytes > chunk_bytes:
            pa.default_memory_pool().release_unused()


def to_utf8_list(texts: pa.Array) -> list[bytes | None]:
    """Convert an Arrow string array to a list of raw bytes without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_text_array(texts: Iterable[bytes | None]) -> pa.Array:
    """Build an Arrow string array from bytes without decoding or validating them."""
    return pa.array(texts, pa.binary()).view(pa.string())


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, boundaries), np.append(boundaries, len(values))


def concat_ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(begin, begin + length)`` for each pair."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
