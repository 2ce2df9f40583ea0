"""Ingestion of every invoice topic message, including malformed ones, into the bronze table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, count, lit, struct

from weirhouse.functions.times import utc_day
from weirhouse.operators.decoding import decode_messages, flatten_value
from weirhouse.plans.runs import run_with_restart
from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.sinks.table import AppendTable
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.replay import Replay
from weirhouse.sources.topics import Topic, TopicSettings, open_topic
from weirhouse.storage import materialize
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

BRONZE_SCHEMA = f"key string, value {INVOICE_SCHEMA.simpleString()}, topic string, timestamp timestamp"
BRONZE_COLUMNS = ("key", "value", "topic", "timestamp")


def recorded_topic(spark: SparkSession, data_dir: str) -> Topic:
    """Open the ``invoices`` topic from the recorded message log in ``data_dir``."""
    message_log = open_recorded_source(spark, data_dir, "invoice_messages")
    return open_topic(spark, TopicSettings(name="invoices", folder=message_log.path))


def decode_invoices(messages: DataFrame) -> DataFrame:
    """Decode messages, replacing ``value`` with the five invoice fields."""
    return flatten_value(decode_messages(messages, INVOICE_SCHEMA))


def decode_invoices_with_id(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a non-empty ``invoice_id``."""
    return decode_invoices(messages).filter(col("invoice_id") != "")


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of messages to the bronze schema."""
    return decode_messages(messages.select(*BRONZE_COLUMNS), INVOICE_SCHEMA)


def flatten_bronze(bronze_df: DataFrame) -> DataFrame:
    """Flatten bronze rows, adding ``has_value`` to distinguish blank from malformed messages."""
    has_value = col("value").isNotNull().alias("has_value")
    return bronze_df.select("key", has_value, "value.*", "topic", "timestamp")


def bronze_table(workspace: Workspace) -> AppendTable:
    """Return the bronze table of decoded messages, which is the source for the gold streams."""
    return workspace.append_table("invoice_bz", BRONZE_SCHEMA)


def ingestion_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a job that appends every message to ``invoice_bz`` exactly once across restarts."""
    return StreamJob("invoice-ingestion", topic, to_bronze, bronze_table(workspace))


def scheduled_ingestion_job(
    workspace: Workspace, topic: Source, run_day: date
) -> StreamJob:
    """Build a scheduled ingestion job that records each row's partition, offset and run date."""

    def transform(messages: DataFrame) -> DataFrame:
        selected_df = messages.select(*BRONZE_COLUMNS, "partition", "offset")
        return decode_messages(selected_df, INVOICE_SCHEMA).withColumn(
            "run_day", lit(run_day)
        )

    schema = f"{BRONZE_SCHEMA}, partition int, offset bigint, run_day date"
    bronze = workspace.append_table("invoice_bz_scheduled", schema)
    return StreamJob("invoice-scheduled-ingestion", topic, transform, bronze)


def summarize_run_offsets(bronze_df: DataFrame) -> DataFrame:
    """Return the offset range and message count per scheduled run and partition."""
    return bronze_df.groupBy("run_day", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        count("*").alias("n_messages"),
    )


def with_available_day(messages: DataFrame) -> DataFrame:
    """Add ``available_day``, the earliest day on which a consumer could have read each message.

    Timestamps are set by producers, so they only roughly follow offset order. A message must have
    been available no later than any message with a higher offset in the same partition.
    """
    daily_offsets_df = (
        messages.groupBy("partition", utc_day("timestamp").alias("day"))
        .agg(F.max("offset").alias("offset"))
        .groupBy("partition")
        .agg(collect_list(struct("day", "offset")).alias("day_ends"))
    )
    # Materialize first so Spark has size statistics and can join without shuffling the messages.
    daily_offsets_df = materialize(daily_offsets_df, "day-ends")
    candidate_days = F.filter(
        "day_ends", lambda day_end: day_end["offset"] >= col("offset")
    )
    available_day = array_min(candidate_days)["day"].alias("available_day")
    return messages.join(daily_offsets_df, "partition").select(
        *messages.columns, available_day
    )


def invoice_decode_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the entire invoice topic in one batch, using the same logic as the streaming job."""
    return flatten_bronze(to_bronze(recorded_topic(spark, data_dir).read()))


def invoice_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice topic into bronze, restarting midway."""
    messages = recorded_topic(spark, data_dir).read().select(*BRONZE_COLUMNS)
    return flatten_bronze(run_with_restart(ingestion_job, messages, "timestamp").read())


def invoice_scheduled_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in daily runs that stop once caught up, and return each run's offsets."""
    workspace = Workspace.scratch(spark)
    messages = with_available_day(recorded_topic(spark, data_dir).read())
    with Replay(messages, col("available_day")) as topic:
        for day in topic.day_by_day():
            scheduled_ingestion_job(workspace, topic, day).catch_up()
        noop_job = scheduled_ingestion_job(workspace, topic, date.today())
        return summarize_run_offsets(noop_job.run())
