"""Fixed-size sketches, built per task and merged to avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    when,
    xxhash64,
)


def distinct_sketch(column: str, precision: int) -> Column:
    """Aggregate non-null values into a theta sketch of at most ``2 ** precision`` hashes.

    The standard error is ``2 ** (-precision / 2)``. The sketch keeps the smallest hashes, so the
    estimate depends only on the set of values, not on order or duplicates. Values are hashed first
    because the sketch would otherwise skip empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_agg(hashed, precision)


def approx_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Compute approximate quantiles with a relative rank error of at most ``rank_error``."""
    return percentile_approx(column, list(probabilities), round(1 / rank_error))


def frequency_sketch(column: str, count_error: float) -> Column:
    """Aggregate values into a frequent-items sketch.

    Each count is accurate to within ``count_error`` times the row count, even after merging: a
    sketch that tracks m items has a relative error below 3.5 / m.
    """
    max_items_tracked = lit(round(3.5 / count_error))
    return call_function("approx_top_k_accumulate", col(column), max_items_tracked)


def frequent_items(sketch_column: str, top_k: int) -> Column:
    """Merge frequency sketches into an array of the ``top_k`` most frequent ``(item, count)``."""
    merged = call_function("approx_top_k_combine", col(sketch_column))
    return call_function("approx_top_k_estimate", merged, lit(top_k))


def merge_group_key(n_groups: int = 256) -> Column:
    """Return a grouping key for pre-merging sketches from a large number of tasks in parallel."""
    return (spark_partition_id() % n_groups).alias("merge_group")
