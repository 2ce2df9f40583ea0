"""Profile the workload of each feed: late-arriving data and key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from weirhouse.functions.json import utf8_text
from weirhouse.functions.sketches import (
    frequency_sketch,
    frequent_items,
    merge_group_key,
)
from weirhouse.functions.times import MINUTE, to_micros, get_period_index
from weirhouse.operators.decoding import decode_messages
from weirhouse.operators.projection import drop_null_rows
from weirhouse.plans.monitoring.feeds import Feed, FeedUnion, recorded_feeds
from weirhouse.schemas import prune_schema
from weirhouse.storage import materialize

DELAY_MINUTES = (1, 5, 15, 30, 60, 360, 1440)

_NUM_SALT_BUCKETS = 64


def lateness_profile(
    feed: Feed, messages: DataFrame, delay_minutes: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Count the messages that would exceed each candidate watermark delay.

    ``n_slow`` counts messages whose arrival latency exceeds the delay. ``n_behind`` counts those
    that lag the high watermark by more than the delay. The high watermark is the maximum event
    time of strictly earlier arrivals, which is what drives a streaming watermark.

    It is bounded by its values at the start and end of a row's arrival minute, which is enough to
    classify most rows. Only the unresolved rows are sorted, along with the rows that advance it.
    """

    def count_exceeded(time_col: str) -> Column:
        lag = col(time_col) - col("created")
        return sum(
            when(lag > to_micros(delay * MINUTE), 1).otherwise(0) for delay in delays
        )

    delays = sorted(delay_minutes)
    times_df = decode_messages(
        messages, prune_schema(feed.schema, "CreatedTime")
    ).select(
        get_period_index(feed.arrival, MINUTE).alias("minute"),
        unix_micros(feed.arrival).alias("arrived"),
        unix_micros("value.CreatedTime").alias("created"),
    )
    times_df = materialize(drop_null_rows(times_df, "created"), "arrivals")
    bounds_df = times_df.join(
        materialize(_compute_minute_high_watermarks(times_df), "frontiers"), "minute"
    )
    lag_bucket = when(
        count_exceeded("opening") == count_exceeded("closing"),
        count_exceeded("closing"),
    )
    counts_df = materialize(
        _count_by_lateness(
            bounds_df.withColumns(
                {"slow": count_exceeded("arrived"), "behind": lag_bucket}
            )
        ),
        "tallies",
    )
    resolved_df = _with_high_watermark(counts_df.filter("behind IS NULL")).withColumn(
        "behind", count_exceeded("frontier")
    )

    def count_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("n_rows"))))

    delay_stats = [
        struct(
            lit(delay).alias("delay_minutes"),
            count_rows(lit(True)).alias("n_rows"),
            count_rows(col("slow") > index).alias("n_slow"),
            count_rows(col("behind") > index).alias("n_behind"),
        )
        for index, delay in enumerate(delays)
    ]
    combined_df = counts_df.filter("behind IS NOT NULL").unionByName(
        resolved_df.drop("frontier")
    )
    return combined_df.agg(array(*delay_stats).alias("per_delay")).select(
        inline("per_delay")
    )


def _compute_minute_high_watermarks(times_df: DataFrame) -> DataFrame:
    """Return the ``opening`` and ``closing`` high watermarks of each arrival minute."""
    minute_window = Window.orderBy("minute")
    return (
        times_df.groupBy("minute")
        .agg(F.max("created").alias("closing"))
        .withColumn("closing", F.max("closing").over(minute_window))
        .withColumn("opening", F.lag("closing").over(minute_window))
    )


def _count_by_lateness(df: DataFrame) -> DataFrame:
    """Count resolved rows by lateness bucket, and unresolved rows by their timestamps.

    Each event time that may advance the high watermark also gets a zero-count marker row at its
    earliest arrival time.
    """
    is_counted = col("is_counted")
    is_unresolved = col("behind").isNull()
    may_advance_watermark = coalesce(col("created") > col("opening"), lit(True))
    count_flags = when(may_advance_watermark, lit([True, False])).otherwise(lit([True]))
    return (
        df.withColumn("is_counted", explode(count_flags))
        .groupBy(
            "minute",
            "opening",
            when(is_counted, col("slow")).alias("slow"),
            when(is_counted, col("behind")).alias("behind"),
            when(is_unresolved | ~is_counted, col("created")).alias("created"),
            when(is_unresolved & is_counted, col("arrived")).alias("instant"),
        )
        .agg(F.min("arrived").alias("arrived"), count_if(is_counted).alias("n_rows"))
    )


def _with_high_watermark(counts_df: DataFrame) -> DataFrame:
    """Add the exact high watermark (``frontier``) to unresolved counts, salting to reduce skew."""
    salted_df = counts_df.withColumn(
        "salt", pmod(xxhash64("created"), lit(_NUM_SALT_BUCKETS))
    )
    arrival_window = Window.partitionBy("minute").orderBy("arrived")
    prior_max = F.max("newest").over(
        arrival_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        salted_df.groupBy("minute", "opening", "arrived", "salt")
        .agg(F.max("created").alias("newest"))
        .select("arrived", "salt", greatest("opening", prior_max).alias("frontier"))
    )
    return (
        salted_df.filter("n_rows > 0")
        .join(watermarks_df, ["arrived", "salt"])
        .drop("salt")
    )


def hot_keys(feed: Feed, messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least ``min_share`` of the keyed rows, and none below half of that.

    Uses a single-pass, fixed-size frequency sketch with a count error below ``min_share / 20``.
    A reporting threshold of 75% of ``min_share`` therefore satisfies both bounds.
    """
    if feed.grouped_by:
        keys_df = decode_messages(
            messages, prune_schema(feed.schema, feed.grouped_by)
        ).select("value.*")
    else:
        keys_df = messages.select(utf8_text(col("key")))
    report_threshold = 0.75 * min_share
    sketch = frequency_sketch("key", count_error=min_share / 20)
    summary_df = (
        drop_null_rows(keys_df.toDF("key"), "key")
        .groupBy(merge_group_key())
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        # Without a grouping key, a task that receives no sketch would fail on its empty result.
        .groupBy(lit(feed.name))
        .agg(
            frequent_items("sketch", math.ceil(2 / min_share)).alias("candidates"),
            F.sum("n_rows").alias("feed_rows"),
        )
    )
    candidates_df = summary_df.select(
        inline("candidates").alias("hot_key", "approx_rows"), "feed_rows"
    )
    return candidates_df.filter(
        col("approx_rows") >= report_threshold * col("feed_rows")
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order the recorded trades and readings arrived."""
    feeds = [
        feed
        for feed in recorded_feeds(spark, data_dir)
        if "CreatedTime" in feed.schema.names
    ]
    return FeedUnion(feeds, lateness_profile).read()


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, brokers and sensors that make up 1% or more of their recorded feed."""
    return FeedUnion(recorded_feeds(spark, data_dir), hot_keys).read()
