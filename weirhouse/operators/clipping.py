"""Sigma clipping: iteratively remove each key's outliers until none remain.

Rows are first aggregated to a count per key and value. Keys with few enough distinct values are
then clipped to convergence within one task, however many passes that takes. High-cardinality keys
stay distributed and are clipped one pass at a time. Both paths are exact.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.operators.projection import drop_null_rows
from weirhouse.schemas import to_struct_type
from weirhouse.storage import materialize

_BAND_SCHEMA = (
    "n_values bigint, n_kept bigint, low double, mean double, high double, n_passes int"
)
_BANDS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ClippingRule:
    """Outlier threshold: ``deviations`` standard deviations plus ``slack`` from the mean."""

    deviations: float = 3.0
    slack: float = 0.000001

    def __post_init__(self):
        if self.deviations < 1:
            raise ValueError(
                "clipping within less than one deviation can remove every value"
            )


def clip_outliers(
    df: DataFrame,
    key: str,
    value: str,
    rule: ClippingRule = ClippingRule(),
    max_values_per_task: int = 500_000,
) -> DataFrame:
    """Sigma-clip the values of each key, ignoring null keys and values.

    Returns one row per key with the input count ``n_values``, the ``n_kept``, ``low``, ``mean`` and
    ``high`` of the remaining values, and ``n_passes``, the number of passes that removed outliers.
    """
    x = col(value).cast("double").alias("x")
    counts = drop_null_rows(df, key, value).groupBy(key, x).agg(count("*").alias("n"))
    counts = materialize(counts, "value-counts")

    large_keys = counts.groupBy(key).count().where(col("count") > max_values_per_task)
    if large_keys.isEmpty():
        return _clip_per_partition(counts, key, rule)
    large_keys = materialize(large_keys, "large-keys")
    small_key_counts = counts.join(large_keys, key, "left_anti")
    large_key_counts = materialize(
        counts.join(large_keys, key, "left_semi"), "large-key-counts"
    )
    return _clip_per_partition(small_key_counts, key, rule).unionByName(
        _clip_distributed(large_key_counts, key, rule)
    )


def _clip_per_partition(counts: DataFrame, key: str, rule: ClippingRule) -> DataFrame:
    """Clip sorted partitions with NumPy, since a grouped UDF adds milliseconds per key."""
    # Nested functions and plain values are pickled by value, so workers only need NumPy and Arrow.
    n_sigmas, tolerance = rule.deviations, rule.slack
    schema = StructType([counts.schema[key], *to_struct_type(_BAND_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def clip_values(x: np.ndarray, n: np.ndarray) -> tuple:
        n_values = n.sum()
        for n_passes in itertools.count():
            mean = (x * n).sum() / n.sum()
            threshold = (
                n_sigmas * np.sqrt(((x - mean) ** 2 * n).sum() / n.sum()) + tolerance
            )
            is_outlier = np.abs(x - mean) > threshold
            if not is_outlier.any():
                return n_values, n.sum(), x.min(), mean, x.max(), n_passes
            x, n = x[~is_outlier], n[~is_outlier]

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = pc.run_end_encode(batch[key])
        x, n = (
            np.split(batch[name].to_numpy(), keys.run_ends.to_numpy())
            for name in ("x", "n")
        )
        return zip(keys.values.to_pylist(), x, n)

    def clip_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        runs = itertools.chain.from_iterable(map(split_by_key, batches))
        for group_key, group_runs in itertools.groupby(runs, key=lambda run: run[0]):
            _, x, n = zip(*group_runs)
            yield group_key, *clip_values(np.concatenate(x), np.concatenate(n))

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(clip_groups(batches), _BANDS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        counts.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(clip_partition, schema)
    )


def _clip_distributed(counts: DataFrame, key: str, rule: ClippingRule) -> DataFrame:
    x = col("x")
    n = col("n")
    mean = col("mean")
    threshold = col("reach")
    has_outliers = (
        greatest(F.abs(col("low") - mean), F.abs(col("high") - mean)) > threshold
    )
    is_inlier = x.between(col("low"), col("high")) & (F.abs(x - mean) <= threshold)

    def compute_stats(inliers: DataFrame, n_passes: int) -> DataFrame:
        # Materialize the means so Spark knows their size and can broadcast them to avoid a shuffle.
        means = materialize(
            inliers.groupBy(key).agg((F.sum(x * n) / F.sum(n)).alias("mean")), "means"
        )
        stddev = sqrt(F.sum((x - mean) * (x - mean) * n) / F.sum(n))
        return (
            inliers.join(means, key)
            .groupBy(key, "mean")
            .agg(
                F.sum(n).alias("n_kept"),
                F.min(x).alias("low"),
                F.max(x).alias("high"),
                (rule.deviations * stddev + rule.slack).alias("reach"),
            )
            .withColumn("n_passes", lit(n_passes))
        )

    n_passes = 0
    stats = materialize(compute_stats(counts, n_passes), "bands")
    while not stats.where(has_outliers).isEmpty():
        n_passes += 1
        inliers = (
            counts.join(stats.where(has_outliers), key)
            .where(is_inlier)
            .select(key, "x", "n")
        )
        updated_stats = stats.where(~has_outliers).unionByName(
            compute_stats(inliers, n_passes)
        )
        stats = materialize(updated_stats, "bands")
    return (
        counts.groupBy(key)
        .agg(F.sum(n).alias("n_values"))
        .join(stats, key)
        .drop("reach")
    )
