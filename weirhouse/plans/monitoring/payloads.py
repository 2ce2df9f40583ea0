"""Detect decoding failures and schema drift, which the fixed schemas silently turn into nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, schema_of_variant

from weirhouse.functions.json import get_json_type, parse_object
from weirhouse.functions.times import HOUR, floor_timestamp
from weirhouse.operators.decoding import decode_messages
from weirhouse.operators.parallelism import repartition_if_small
from weirhouse.plans.monitoring.feeds import Feed, FeedUnion, recorded_feeds
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

HEALTH_SCHEMA = (
    "feed string, hour_start timestamp, n_complete bigint, n_partial bigint, n_unreadable bigint, "
    "n_null_keys bigint"
)


def decode_health_job(workspace: Workspace, feeds: Sequence[Feed]) -> StreamJob:
    """Build a job counting complete, partial and unreadable messages per feed and arrival hour."""

    def classify_messages(feed: Feed, messages: DataFrame) -> DataFrame:
        n_non_null = sum(
            col("value")[name].isNotNull().cast("int") for name in feed.schema.names
        )
        return decode_messages(messages, feed.schema).select(
            floor_timestamp(feed.arrival, HOUR).alias("hour_start"),
            (n_non_null == len(feed.schema)).alias("is_complete"),
            (n_non_null == 0).alias("is_unreadable"),
            col("key").isNull().alias("has_null_key"),
        )

    def count_by_hour(messages: DataFrame) -> DataFrame:
        return messages.groupBy("feed", "hour_start").agg(
            count_if("is_complete").alias("n_complete"),
            count_if(~col("is_complete") & ~col("is_unreadable")).alias("n_partial"),
            count_if("is_unreadable").alias("n_unreadable"),
            count_if("has_null_key").alias("n_null_keys"),
        )

    table = workspace.upserted_table(
        "feed_health", HEALTH_SCHEMA, ["feed", "hour_start"]
    )
    source = FeedUnion(feeds, classify_messages)
    return StreamJob("feed-health", source, count_by_hour, table, StateSize.SMALL)


def field_drift(feed: Feed, messages: DataFrame) -> DataFrame:
    """Count the top-level field names and JSON types observed in a feed's payloads."""
    exploded_fields = explode(parse_object(col("value"))).alias("field_name", "member")
    return (
        repartition_if_small(messages, "value")
        .select(exploded_fields)
        .withColumn("member_schema", schema_of_variant("member"))
        .groupBy("field_name", get_json_type(col("member_schema")).alias("json_type"))
        .agg(count("*").alias("n_messages"))
        .withColumn("in_schema", col("field_name").isin(feed.schema.names))
    )


def feed_decode_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three recorded feeds into the table of hourly decoding metrics."""
    return decode_health_job(
        Workspace.scratch(spark), recorded_feeds(spark, data_dir)
    ).run()


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recorded feeds' fields to detect misspellings, new fields and type mismatches."""
    return FeedUnion(recorded_feeds(spark, data_dir), field_drift).read()
