"""Running and rolling aggregates over ordered rows, for keys too large for a single task.

A window partitioned by key alone would sort a hot key in one task. These operators split each
key's rows into ordered blocks and use each block as a separate window partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from weirhouse.functions.times import to_micros


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate per key. Re-aggregating partial results must give the same value."""

    column: str
    aggregate: Callable[[str], Column]
    includes_row: bool


def running_sum(column: str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(column, F.sum, includes_row=True)


def preceding_max(column: str) -> RunningAggregate:
    """Define a cumulative maximum that excludes the current row; null for the first row."""
    return RunningAggregate(column, F.max, includes_row=False)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    **outputs: RunningAggregate
) -> DataFrame:
    """Add a running aggregate column for each entry in ``outputs``.

    ``order_col`` must be non-null and unique within a key and block, so aggregate ties first.
    ``block`` must be non-decreasing in ``order_col``. Only one row per block passes through a
    window over the whole key. That row carries the aggregate of all preceding blocks and sorts
    first in its own block.
    """
    block_keys = [*keys, "_block"]
    inputs = rows.withColumn("_block", block).withColumns(
        {name: col(spec.column) for name, spec in outputs.items()}
    )
    aggregates = {name: spec.aggregate(name) for name, spec in outputs.items()}
    preceding_blocks = _cumulative_window(keys, "_block", includes_row=False)
    block_prefixes = (
        inputs.groupBy(*block_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in aggregates.items()}
        )
    )
    running_cols = {
        name: expr.over(
            _cumulative_window(block_keys, order_col, outputs[name].includes_row)
        )
        for name, expr in aggregates.items()
    }
    return (
        inputs.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter(col(order_col).isNotNull())
        .drop("_block")
    )


def find_new_highs(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
    min_rise: float,
) -> DataFrame:
    """Add ``prior_max`` and return the rows whose value exceeds it by at least ``min_rise``.

    ``prior_max`` is the key's maximum in ``[time_col - lookback, time_col)``; rows without one are
    excluded. ``time_col`` must be unique within a key. Columns other than the keys, time and value
    are dropped.

    Each block is one lookback long, so the range covers a suffix of the previous block and a prefix
    of the current one. This takes two running maxima, whereas a sliding frame would rescan the
    range for every row. Only rows that qualify within their own block are compared with the
    previous block, and only with its suffix maxima (rows greater than every later row in that
    block), which are replicated one lookback later.
    """
    block_micros = to_micros(lookback)
    ts = col("_at")
    value = col(value_col)
    is_replica = col("_is_echo")
    block_keys = [*keys, "_block"]
    max_before = F.max(value_col).over(
        _cumulative_window(block_keys, ts, includes_row=False)
    )
    max_after = F.max(value_col).over(
        _cumulative_window(block_keys, ts.desc(), includes_row=False)
    )
    with_block_maxima = (
        rows.select(*keys, unix_micros(time_col).alias("_at"), value_col)
        .withColumn("_block", ts - pmod(ts, lit(block_micros)))
        .withColumns({"_before": max_before, "_after": max_after})
    )
    should_prune = when(is_replica, value <= col("_after")).otherwise(
        value - col("_before") < min_rise
    )
    offset = when(is_replica, block_micros).otherwise(0)
    candidates_and_replicas = (
        with_block_maxima.withColumn("_is_echo", explode(lit([False, True])))
        .filter(~coalesce(should_prune, lit(False)))
        .withColumns({"_at": ts + offset, "_block": col("_block") + offset})
    )
    suffix_window = Window.partitionBy(*block_keys).orderBy(ts.desc())
    previous_block_max = F.max(when(is_replica, value)).over(suffix_window)
    return (
        candidates_and_replicas.withColumn(
            "prior_max", greatest("_before", previous_block_max)
        )
        .filter(~is_replica & (value - col("prior_max") >= min_rise))
        .select(*keys, timestamp_micros(ts).alias(time_col), value_col, "prior_max")
    )


def _cumulative_window(
    keys: Sequence[str], order_col: Column | str, includes_row: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
