"""Loading and publishing of files that each contain one JSON array of invoices."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from weirhouse.operators.decoding import decode_messages, encode_messages, flatten_value
from weirhouse.plans.invoices.ingestion import decode_invoices_with_id, recorded_topic
from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.sinks.versioned import SnapshotTable
from weirhouse.sources.files import explode_records, parse_leniently, parse_strictly
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.topics import Topic, TopicSettings, open_topic
from weirhouse.storage import create_scratch_folder
from weirhouse.streaming.batches import cached
from weirhouse.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Summary of a publishing run, created only after every message has been persisted."""

    n_messages: int
    n_rejected_files: int


def rejected_files_table(workspace: Workspace) -> SnapshotTable:
    """Return the table of files rejected by the latest run, with their rejection reasons."""
    return workspace.snapshot_table(
        "invoice_files_rejected", "file_name string, reason string"
    )


def load_files(workspace: Workspace, files_df: DataFrame) -> SnapshotTable:
    """Write one row per array element, with its source file and position.

    Missing fields and fields of the wrong type are stored as null.
    """
    schema = f"file_name string, position int, {INVOICE_SCHEMA.toDDL()}"
    table = workspace.snapshot_table("invoice_file_rows", schema)
    with cached(parse_leniently(files_df, INVOICE_SCHEMA)) as parsed_df:
        _write_rejected_files(workspace, parsed_df)
        table.write(explode_records(parsed_df))
    return table


def invoice_messages(parsed_df: DataFrame) -> DataFrame:
    """Build one JSON message per invoice from strictly parsed files, keyed by customer ID.

    Consumers are guaranteed complete invoices, so missing fields default to an empty string or 0.
    """
    invoices_df = explode_records(parsed_df).select(*INVOICE_SCHEMA.names)
    return encode_messages(
        invoices_df.fillna("").fillna(0.0), INVOICE_SCHEMA, key="customer_id"
    )


def publish_files(
    workspace: Workspace, files_df: DataFrame, topic: Topic, exact: bool = False
) -> PublishResult:
    """Publish invoices from files that pass ``parse_strictly``, and record the rejected files."""
    with cached(parse_strictly(files_df, INVOICE_SCHEMA, exact)) as parsed_df:
        n_rejected = _write_rejected_files(workspace, parsed_df)
        n_messages = topic.publish(invoice_messages(parsed_df))
    log.info("%d invoices are stored in topic %s", n_messages, topic.settings.name)
    return PublishResult(n_messages, n_rejected)


def reconcile_delivery(files_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare file and topic record counts for each invoice ID found in the files."""
    source_df = explode_records(parse_leniently(files_df, INVOICE_SCHEMA)).filter(
        col("invoice_id") != ""
    )
    delivered_df = decode_invoices_with_id(messages).select("invoice_id")
    n_in_files = col("n_in_files")
    n_in_topic = col("n_in_topic")
    status = (
        when(n_in_topic == 0, "missing")
        .when(n_in_topic < n_in_files, "fewer")
        .when(n_in_topic == n_in_files, "equal")
        .otherwise("more")
    )
    return (
        source_df.select("invoice_id", "file_name")
        .unionByName(delivered_df, allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(
            F.min("file_name").alias("first_file"),
            count("file_name").alias("n_in_files"),
            count_if(col("file_name").isNull()).alias("n_in_topic"),
        )
        .filter(n_in_files > 0)
        .withColumn("status", status)
    )


def create_scratch_topic(spark: SparkSession) -> Topic:
    """Create an empty invoice topic in a scratch folder."""
    return open_topic(
        spark, TopicSettings(folder=create_scratch_folder(spark, "topic").path)
    )


def with_decoded_value(messages: DataFrame) -> DataFrame:
    """Return messages with the raw value as a string alongside the decoded invoice fields."""
    decoded_df = flatten_value(decode_messages(messages, INVOICE_SCHEMA, keep_as="raw"))
    return decoded_df.withColumn("value", col("raw.value").cast("string")).drop("raw")


def _write_rejected_files(workspace: Workspace, parsed_df: DataFrame) -> int:
    table = rejected_files_table(workspace)
    observation = Observation()
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    table.write(rejected_df.observe(observation, count("*").alias("n_files")))
    n_files = observation.get["n_files"]
    if n_files:
        log.warning(
            "%d invoice files were rejected; table %s lists them",
            n_files,
            table.sql_name,
        )
    return n_files


def invoice_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded invoice files into a typed table."""
    files_df = open_recorded_source(spark, data_dir, "invoice_files").read()
    return load_files(Workspace.scratch(spark), files_df).read()


def invoice_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded invoice files and return the resulting topic messages."""
    topic = create_scratch_topic(spark)
    files_df = open_recorded_source(spark, data_dir, "invoice_files").read()
    publish_files(Workspace.scratch(spark), files_df, topic)
    return with_decoded_value(topic.read()).select(
        "topic", "key", "value", *INVOICE_SCHEMA.names
    )


def invoice_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoices in the recorded files against the recorded topic."""
    files_df = open_recorded_source(spark, data_dir, "invoice_files").read()
    return reconcile_delivery(files_df, recorded_topic(spark, data_dir).read())
