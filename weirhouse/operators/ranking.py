"""Top-N and latest-record selection without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_top_n(df: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_cols).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("place"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows, ranked in ``place``. Spark limits groups pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's latest row by ``order_cols``, with ``value_cols`` and any aggregates.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the
    shuffle. On a stream, a late-arriving older row does not overwrite the newer row in state.
    """
    latest = F.max(struct(*order_cols, *value_cols)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    return grouped.select(
        *("_latest.*" if name == "_latest" else name for name in grouped.columns)
    )
