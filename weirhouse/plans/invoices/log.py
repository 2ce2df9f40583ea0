"""Jobs that process the raw message log without deserializing message values."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    zeroifnull,
)

from weirhouse.functions.json import utf8_text
from weirhouse.operators.ranking import get_latest_per_key
from weirhouse.plans.invoices.ingestion import recorded_topic
from weirhouse.sinks.logs import DELETED_COLUMN
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.topics import MESSAGE_ORDER
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

log = logging.getLogger(__name__)

MIRROR_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def preview_messages(messages: DataFrame, n_rows: int = 5, max_width: int = 60) -> str:
    """Format up to ``n_rows`` messages, one per line, truncating long keys and values."""
    return "\n".join(
        f"{row.topic}[{row.partition}]@{row.offset} {row.key!r:.{max_width}} {row.value!r:.{max_width}}"
        for row in messages.drop("timestamp").take(n_rows)
    )


def mirror_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a job that upserts the latest message per key. A null value deletes the key.

    Tombstones are kept in streaming state, so an older message cannot restore a deleted key.
    """

    def build_changelog(messages: DataFrame) -> DataFrame:
        keyed_df = messages.filter(col("key").isNotNull())
        latest_df = get_latest_per_key(keyed_df, ["key"], MESSAGE_ORDER, ["value"])
        return latest_df.withColumn(DELETED_COLUMN, col("value").isNull())

    table = workspace.keyed_table("topic_mirror", MIRROR_SCHEMA, ["key"])
    return StreamJob("topic-mirror", topic, build_changelog, table, StateSize.LARGE)


def audit_partitions(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Report the offset range, gaps, out-of-order timestamps and volume per topic partition.

    Each message is compared with the previous one. A partition is too large for a single task, so
    comparisons run within blocks of ``2 ** block_bits`` offsets, then between adjacent blocks.
    """
    message_ranges_df = messages.select(
        "topic",
        "partition",
        shiftright("offset", block_bits).alias("block"),
        lit(1).alias("n_messages"),
        *(col("offset").alias(name) for name in ("first_offset", "last_offset")),
        *(col("timestamp").alias(name) for name in ("first_time", "last_time")),
        *(lit(0).alias(name) for name in ("n_gaps", "n_time_reversals")),
        col("value").isNull().cast("int").alias("n_null_values"),
        zeroifnull(octet_length("value")).alias("value_bytes"),
    )
    block_ranges_df = _merge_offset_ranges(
        message_ranges_df, ["topic", "partition", "block"]
    )
    return _merge_offset_ranges(block_ranges_df, ["topic", "partition"]).drop(
        "first_time", "last_time"
    )


def _merge_offset_ranges(ranges_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge offset ranges per group, counting gaps and out-of-order timestamps between ranges."""

    def get_previous(column: str) -> Column:
        return lag(column).over(Window.partitionBy(*group_keys).orderBy("first_offset"))

    boundary_flags = {
        "after_gap": col("first_offset") > get_previous("last_offset") + 1,
        "is_reversal": col("first_time") < get_previous("last_time"),
    }
    return (
        ranges_df.withColumns(boundary_flags)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("n_gaps") + count_if("after_gap")).alias("n_gaps"),
            (F.sum("n_time_reversals") + count_if("is_reversal")).alias(
                "n_time_reversals"
            ),
            F.sum("n_null_values").alias("n_null_values"),
            F.sum("value_bytes").alias("value_bytes"),
            min_by("first_time", "first_offset").alias("first_time"),
            max_by("last_time", "last_offset").alias("last_time"),
        )
    )


def invoice_topic_batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire invoice topic as raw messages and log a preview."""
    messages = recorded_topic(spark, data_dir).read()
    log.info("the topic begins with:\n%s", preview_messages(messages))
    return messages


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the invoice topic to a table with the latest message per key."""
    mirror_df = mirror_job(
        Workspace.scratch(spark), recorded_topic(spark, data_dir)
    ).run()
    return mirror_df.withColumn("key", utf8_text(col("key")))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every partition of every topic in the recorded message log."""
    return audit_partitions(
        open_recorded_source(spark, data_dir, "invoice_messages").read()
    )
