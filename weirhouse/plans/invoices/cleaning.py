"""Validation, deduplication and latest-version upserts for the invoice stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from weirhouse.functions.json import parse_object
from weirhouse.functions.times import parse_date
from weirhouse.operators.decoding import decode_messages
from weirhouse.operators.ranking import get_latest_per_key
from weirhouse.plans.invoices.ingestion import decode_invoices_with_id, recorded_topic
from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.sources.base import Source
from weirhouse.sources.topics import MESSAGE_ORDER
from weirhouse.streaming.batches import cached
from weirhouse.streaming.dedup import deduplicate_stream
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

CLEAN_SCHEMA = (
    "partition int, offset bigint, invoice_id string, customer_id string, amount double, "
    "invoice_date date, due_date date"
)
QUARANTINE_SCHEMA = (
    "partition int, offset bigint, invoice_id string, verdict string, key binary, value binary, "
    "timestamp timestamp"
)


def with_verdict(messages: DataFrame) -> DataFrame:
    """Decode invoices, parse their dates, and set ``verdict`` to the first failed check or 'ok'.

    The raw ``key`` and ``value`` are retained only for invalid messages.
    """

    def is_null_or_empty(name: str) -> Column:
        return coalesce(name, lit("")) == ""

    verdict = (
        when(col("is_blank"), "no_value")
        # Only the few messages without an invoice ID are parsed a second time.
        .when(
            is_null_or_empty("invoice_id") & parse_object(col("raw.value")).isNull(),
            "not_json",
        )
        .when(is_null_or_empty("invoice_id"), "no_invoice_id")
        .when(is_null_or_empty("customer_id"), "no_customer")
        .when(col("amount").isNull(), "no_amount")
        .when(col("invoice_date").isNull() | col("due_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return (
        decode_messages(messages, INVOICE_SCHEMA, keep_as="raw")
        .select(
            *MESSAGE_ORDER, "raw", col("value").isNull().alias("is_blank"), "value.*"
        )
        .withColumns(
            {name: parse_date(col(name)) for name in ("invoice_date", "due_date")}
        )
        .withColumn("verdict", verdict)
        .withColumn("raw", when(col("verdict") != "ok", col("raw")))
        .select(*MESSAGE_ORDER, *INVOICE_SCHEMA.names, "verdict", "raw.*")
    )


def validation_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a job that writes valid messages to ``invoice_clean`` and quarantines the rest.

    Quarantined messages retain their original bytes.
    """
    clean_table = workspace.batch_log("invoice_clean", CLEAN_SCHEMA)
    quarantine_table = workspace.batch_log("invoice_quarantine", QUARANTINE_SCHEMA)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            clean_table.write(batch_df.filter(col("verdict") == "ok"), batch_id)
            quarantine_table.write(batch_df.filter(col("verdict") != "ok"), batch_id)

    return StreamJob(
        "invoice-validation",
        topic,
        with_verdict,
        clean_table,
        on_batch=route_batch,
        side_tables=[quarantine_table],
    )


def deduplication_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a job that appends each invoice version once. Corrections count as new versions."""

    def deduplicate_invoices(messages: DataFrame) -> DataFrame:
        return deduplicate_stream(
            decode_invoices_with_id(messages).select(*INVOICE_SCHEMA.names)
        )

    table = workspace.batch_log("invoice_distinct", INVOICE_SCHEMA)
    return StreamJob(
        "invoice-deduplication",
        topic,
        deduplicate_invoices,
        table,
        StateSize.LARGE,
        output_mode="update",
    )


def current_invoices(messages: DataFrame) -> DataFrame:
    """Return the latest version and message count for each invoice."""
    latest_df = get_latest_per_key(
        decode_invoices_with_id(messages),
        ["invoice_id"],
        MESSAGE_ORDER,
        ["customer_id", "amount", "invoice_date", "due_date"],
        count("*").alias("n_messages"),
    )
    return latest_df.select(*INVOICE_SCHEMA.names, "timestamp", "n_messages")


def current_invoices_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a job that upserts the latest version of each invoice, regardless of arrival order."""
    schema = f"{INVOICE_SCHEMA.toDDL()}, timestamp timestamp, n_messages bigint"
    table = workspace.upserted_table("invoice_current", schema, ["invoice_id"])
    return StreamJob("invoice-current", topic, current_invoices, table, StateSize.LARGE)


def invoice_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the invoice stream and return the result for every clean or quarantined message."""
    job = validation_job(Workspace.scratch(spark), recorded_topic(spark, data_dir))
    clean_df = job.run().withColumn("verdict", lit("ok"))
    (quarantine_table,) = job.side_tables
    columns = ["partition", "offset", "invoice_id", "verdict"]
    return clean_df.select(columns).unionByName(quarantine_table.read().select(columns))


def invoice_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the invoice stream, dropping retries and keeping corrections."""
    return deduplication_job(
        Workspace.scratch(spark), recorded_topic(spark, data_dir)
    ).run()


def invoice_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoice stream into a table of each invoice's latest version."""
    return current_invoices_job(
        Workspace.scratch(spark), recorded_topic(spark, data_dir)
    ).run()
