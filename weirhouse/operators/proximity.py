"""Time-based range joins with skew handling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from weirhouse.functions.times import floor_timestamp, to_micros, add_duration
from weirhouse.storage import materialize

_MAX_TASKS = 100_000


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
    pairs_per_task: int = 250_000,
) -> DataFrame:
    """Join rows with equal keys and timestamps at most ``tolerance`` apart, once per pair.

    The join key includes a time bin of twice the tolerance, and each right row is replicated to the
    two bins it can match. This spreads a hot key across bins and compares only rows that are close
    in time. Bins with more than ``pairs_per_task`` pairs are salted: left rows are split across
    several tasks and right rows are replicated to each of them. Both inputs are read twice.
    """
    bin_size = 2 * tolerance
    right_bins = (
        floor_timestamp(add_duration(right_time_col, offset), bin_size)
        for offset in (-tolerance, tolerance)
    )
    time_diff = F.abs(unix_micros(left_time_col) - unix_micros(right_time_col))
    join_keys = [*keys, "_cell"]
    left = left.withColumn("_cell", floor_timestamp(left_time_col, bin_size))
    right = right.withColumn("_cell", explode(array(*right_bins)))

    skewed_bins = materialize(
        _find_skewed_bins(left, right, join_keys, pairs_per_task), "crowded-cells"
    )
    if total_salts := skewed_bins.agg(F.sum("_n_parts")).first()[0]:
        n_salts = coalesce("_n_parts", lit(1))
        left_salt = pmod(xxhash64(*left.columns), n_salts)
        right_salts = explode(sequence(lit(0), n_salts - 1))
        # AQE sizes tasks by input, which does not reflect the cost here. It keeps explicit counts.
        shuffle_partitions = int(
            left.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = max(shuffle_partitions, min(total_salts, _MAX_TASKS))
        left, right = (
            df.join(skewed_bins, join_keys, "left")
            .select(*df.columns, salt.alias("_part"))
            .repartition(n_tasks, *join_keys, "_part")
            for df, salt in ((left, left_salt), (right, right_salts))
        )
        join_keys.append("_part")
    return (
        left.join(right, join_keys)
        .filter(time_diff <= to_micros(tolerance))
        .drop("_cell", "_part")
    )


def _find_skewed_bins(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], pairs_per_task: int
) -> DataFrame:
    tagged_keys = left.select(*join_keys, lit(True).alias("_is_left"))
    tagged_keys = tagged_keys.union(right.select(*join_keys, lit(False)))
    n_left = count_if("_is_left")
    n_right = count_if(~col("_is_left"))
    n_salts = least(ceil(n_left / pairs_per_task * n_right), n_left, lit(_MAX_TASKS))
    return (
        tagged_keys.groupBy(*join_keys)
        .agg(n_salts.alias("_n_parts"))
        .filter("_n_parts > 1")
    )
