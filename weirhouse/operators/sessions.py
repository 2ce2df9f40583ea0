"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Rows are first aggregated into partial sessions, one per key and gap-length period, since rows in
the same period always share a session. Partial and stored sessions have the same schema, so one
merge handles both initial loads and late data. Even a hot key has at most one partial session per
period.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weirhouse.functions.times import floor_timestamp, add_duration


def aggregate_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Return ``keys``, ``first_time``, ``last_time`` and the aggregates per partial session."""
    bounds = F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")
    period = floor_timestamp(time_col, gap).alias("_period")
    return df.groupBy(*keys, period).agg(*bounds, *aggregates).drop("_period")


def with_session_start(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Assign a ``session_start`` to each partial session. Partial sessions may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    prior_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prior_max_end.isNull() | (
        col("first_time") > add_duration(prior_max_end, gap)
    )
    return (
        partial_sessions.withColumn(
            "_opened_at", when(is_new_session, col("first_time"))
        )
        .withColumn("session_start", F.max("_opened_at").over(window))
        .drop("_opened_at")
    )
