"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, so a producer stuck in a retry
    loop can cause severe skew. An aggregation combines duplicates before the shuffle. Its state
    holds each row's minimum and maximum batch timestamps, which are equal only in the batch where
    the row is new. Batch timestamps are stable across replays.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
