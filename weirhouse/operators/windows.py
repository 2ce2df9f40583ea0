"""Aggregation over tumbling and sliding event-time windows, for both batch and streaming."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from weirhouse.functions.times import (
    DAY,
    day_start,
    floor_timestamp,
    format_interval,
    to_micros,
    add_duration,
)


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows ``[start, end)`` of length ``size`` that start every ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self):
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def tumbling(cls, size: timedelta) -> "Windows":
        """Create non-overlapping windows of the given size."""
        return cls(size, size)


def aggregate_windows(
    df: DataFrame,
    time_col: str,
    windows: Windows,
    *aggregates: Column,
    keys: Sequence[str] = (),
    lateness: timedelta | None = None,
) -> DataFrame:
    """Return ``keys``, ``start``, ``end`` and the aggregates for each non-empty window.

    Rows with a null event time are excluded. On a stream, ``lateness`` sets a watermark whose
    effect depends on the output mode: update and append drop late rows for expired windows and
    evict those windows from state, while complete keeps every row and every window.
    """
    window = F.window(
        time_col, format_interval(windows.size), format_interval(windows.slide)
    )
    # Grouping by the start alone gives Spark a single number to hash, sort and store.
    group_cols = [*keys, col("window.start").alias("start")]
    aggregates = F.max("window.end").alias("end"), *aggregates
    if lateness is None:
        return df.withColumn("window", window).groupBy(*group_cols).agg(*aggregates)

    # The initial watermark is the epoch rather than unset. Clamp the close time of pre-1970
    # windows to just after the epoch so they are dropped only once the watermark has advanced.
    windowed = df.withWatermark(time_col, format_interval(lateness)).withColumn(
        "window", window
    )
    closes_at = greatest("window.end", timestamp_millis(lit(1)))
    watermark_metadata = windowed.schema["window"].metadata
    return (
        windowed.select("*", closes_at.alias("closes_at", metadata=watermark_metadata))
        .groupBy(*group_cols, "closes_at")
        .agg(*aggregates)
        .drop("closes_at")
    )


def roll_up(
    summary: DataFrame, sizes: Sequence[timedelta], sum_cols: Sequence[str]
) -> DataFrame:
    """Roll up tumbling-window sums into windows of each size, labelled by ``window_minutes``.

    Every size must be a multiple of the input window size.
    """
    levels = [
        struct(
            lit(size // timedelta(minutes=1)).alias("window_minutes"),
            floor_timestamp("start", size).alias("start"),
            add_duration(floor_timestamp("start", size), size).alias("end"),
        )
        for size in sizes
    ]
    return (
        summary.select(inline(array(*levels)), *sum_cols)
        .groupBy("window_minutes", "start", "end")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def explode_day_windows(df: DataFrame, day_col: str, size: timedelta) -> DataFrame:
    """Repeat each row for every tumbling window of its UTC day, adding ``start`` and ``end``."""
    midnight = unix_micros(day_start(day_col))
    window_starts = sequence(
        midnight, midnight + to_micros(DAY - size), lit(to_micros(size))
    )
    return (
        df.withColumn("start", explode(window_starts))
        .withColumn("start", timestamp_micros("start"))
        .withColumn("end", add_duration("start", size))
    )
