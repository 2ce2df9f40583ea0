"""Spark settings applied when a streaming query starts.

A query copies the session configuration at startup and permanently pins the number of state
partitions and the state store provider in its checkpoint. The values here are defaults: explicit
session settings take precedence.
"""

from enum import Enum

from pyspark.sql import SparkSession

from weirhouse.storage import Folder

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Partial aggregation emits one row per time window per task, so few shuffle partitions are needed.
_TASKS_PER_WINDOW_PARTITION = 4

_COMMON_STREAM_SETTINGS = {
    # The legacy INT96 timestamp encoding has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batches are only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small cached aggregates to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Keep state off-heap, checkpoint only each batch's changelog, and avoid a read before each write.
_ROCKSDB_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, a task falls back to sort-based aggregation at 128 windows. Sparse late rows can open
# that many at once, but their sketches stay small, so a higher threshold is safe.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

# Mounted file systems support atomic renames, and Hadoop already writes checksums for them. The
# default checkpoint file manager spawns several subprocesses for every file it writes there.
_MOUNTED_CHECKPOINT_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
}


class StateSize(Enum):
    """The expected size of a streaming query's state store."""

    NONE = "nothing"
    SMALL = "a few numbers per time window"
    SKETCHES = "a sketch per time window"
    LARGE = "a row per key of the data"


def get_stream_settings(
    spark: SparkSession, state_size: StateSize, checkpoint: Folder
) -> dict[str, str]:
    """Return the session overrides for a query with the given state size and checkpoint."""
    defaults = dict(_COMMON_STREAM_SETTINGS)
    if state_size in (StateSize.SKETCHES, StateSize.LARGE):
        defaults |= _ROCKSDB_SETTINGS
    if state_size is StateSize.SKETCHES:
        defaults |= _SKETCH_AGGREGATION_SETTINGS
    if checkpoint.uri.startswith("file:"):
        defaults |= _MOUNTED_CHECKPOINT_SETTINGS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }

    if state_size is not StateSize.NONE:
        configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        n_partitions = int(
            configured_partitions or spark.sparkContext.defaultParallelism
        )
        if state_size is StateSize.SMALL:
            n_partitions = max(2, n_partitions // _TASKS_PER_WINDOW_PARTITION)
        settings[_SHUFFLE_PARTITIONS_KEY] = str(n_partitions)
    return settings


def get_watermark_settings(output_mode: str) -> dict[str, str]:
    """Return settings that filter late rows using the watermark from all preceding batches.

    By default, Spark's late-row watermark lags by one batch to support chained stateful operators,
    so which rows are dropped depends on whether a no-data batch ran in between. Without that lag,
    no-data batches are only needed in append mode, where they emit newly closed windows.
    """
    return {
        f"{_STREAMING_CONF_PREFIX}.statefulOperator.allowMultiple": "false",
        f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": str(
            output_mode == "append"
        ).lower(),
    }
