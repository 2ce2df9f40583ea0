"""Maintenance of the archive, which stores bronze invoice rows the topic no longer retains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trunc

from weirhouse.functions.times import utc_day
from weirhouse.operators.decoding import encode_messages
from weirhouse.plans.invoices.ingestion import BRONZE_SCHEMA
from weirhouse.plans.invoices.publishing import create_scratch_topic, with_decoded_value
from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.sinks.compaction import FILE_PATH_COLUMN, compact
from weirhouse.sinks.versioned import SnapshotTable
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.topics import Topic
from weirhouse.workspace import Workspace


def read_recorded_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived bronze rows from ``data_dir``."""
    return open_recorded_source(spark, data_dir, "invoice_archive").read()


def archive_table(workspace: Workspace) -> SnapshotTable:
    """Return the table of compacted bronze rows."""
    return workspace.snapshot_table("invoice_archive", BRONZE_SCHEMA)


def republish(bronze_df: DataFrame, topic: Topic) -> int:
    """Republish stored invoices, preserving their original timestamps and null fields."""
    invoices_df = bronze_df.select("value.*", "timestamp").dropna(
        how="all", subset=INVOICE_SCHEMA.names
    )
    return topic.publish(
        encode_messages(invoices_df, INVOICE_SCHEMA, key="customer_id")
    )


def compact_by_month(bronze_df: DataFrame, target: SnapshotTable) -> DataFrame:
    """Compact bronze files by month and return monthly statistics for the compacted output."""
    stats_before_df = compact(bronze_df, target, _utc_month())
    stats_after_df = (
        target.read()
        .groupBy(_utc_month().alias("period"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value").isNull()).alias("n_null_values"),
            F.sum("value.amount").alias("total_amount"),
            count_distinct(FILE_PATH_COLUMN).alias("files_after"),
        )
    )
    return stats_after_df.join(stats_before_df.drop("n_rows"), "period").select(
        col("period").alias("month_start"),
        *("n_rows", "n_null_values", "total_amount", "files_before", "files_after"),
    )


def _utc_month() -> Column:
    return trunc(utc_day("timestamp"), "month")


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive and return the published messages with their decoded fields."""
    topic = create_scratch_topic(spark)
    republish(read_recorded_archive(spark, data_dir), topic)
    return with_decoded_value(topic.read()).select(
        "key", "value", "timestamp", *INVOICE_SCHEMA.names
    )
