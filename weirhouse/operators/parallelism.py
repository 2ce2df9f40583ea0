"""Parallelism tuning for data that is small on disk but expensive to parse."""

import math

from pyspark.sql import DataFrame

# Spark's minimum split size for a scan task, regardless of how expensive the data is to parse.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10

_BYTES_PER_MESSAGE = 24
_FILES_PER_CORE = 10
_MIN_ROWS_PER_FILE = 20_000


def repartition_if_small(
    df: DataFrame, partition_col: str, n_bytes: int | None = None
) -> DataFrame:
    """Repartition by a column if the size on disk, ``n_bytes``, would leave many cores idle.

    A few compressed megabytes of JSON or packed files form a single scan task, which keeps one core
    parsing for seconds. A table with enough splits for most cores is not shuffled. If ``n_bytes``
    is omitted, Spark's plan statistics are used; streams have none and are returned unchanged.
    """
    if n_bytes is None:
        if df.isStreaming:
            return df
        n_bytes = _estimate_scan_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    n_splits = math.ceil(n_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(n_tasks, partition_col) if n_tasks > 1.5 * n_splits else df


def get_file_sizing_settings(df: DataFrame) -> dict[str, str]:
    """Return Spark settings for writing ``df`` to files that a stream will read in micro-batches.

    Spark assigns one task per file while it has spare cores. The per-file row limit scales with
    table size, so files are split only for tables whose micro-batches would leave cores idle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_core = _estimate_scan_bytes(df) // _BYTES_PER_MESSAGE // n_cores
    rows_per_file = max(_MIN_ROWS_PER_FILE, rows_per_core // _FILES_PER_CORE)
    return {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}


def _estimate_scan_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
