"""Gold-layer customer totals, updated incrementally from the invoice stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, trunc

from weirhouse.functions.numbers import to_hundredths
from weirhouse.functions.times import DAY, parse_date, get_period_index
from weirhouse.operators.projection import drop_null_rows
from weirhouse.operators.ranking import get_top_n
from weirhouse.plans.invoices.ingestion import (
    BRONZE_COLUMNS,
    bronze_table,
    decode_invoices_with_id,
    ingestion_job,
    recorded_topic,
    to_bronze,
)
from weirhouse.plans.invoices.publishing import publish_files, create_scratch_topic
from weirhouse.plans.runs import run_day_by_day
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.replay import Replay
from weirhouse.sources.topics import Topic
from weirhouse.streaming.group import StreamGroup
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.revisions import VersionedAggregator
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

TOTALS_SCHEMA = "customer_id string, total_amount double"


def totals_per_customer(bronze_df: DataFrame, *measures: Column) -> DataFrame:
    """Sum bronze invoice amounts by customer. Rows with a null customer ID form one group."""
    return bronze_df.groupBy("value.customer_id").agg(
        *measures, F.sum("value.amount").alias("total_amount")
    )


def aggregation_job(workspace: Workspace, upsert: bool = True) -> StreamJob:
    """Build a job that aggregates ``invoice_bz`` into customer totals in ``invoice_gl``.

    With ``upsert``, each micro-batch writes only the affected customers. Otherwise it overwrites
    the table, which minimizes read cost but makes every write scale with the number of customers.
    """
    if upsert:
        gold = workspace.upserted_table("invoice_gl", TOTALS_SCHEMA, ["customer_id"])
    else:
        gold = workspace.replaced_table("invoice_gl", TOTALS_SCHEMA)
    bronze = bronze_table(workspace)
    return StreamJob(
        "invoice-aggregation", bronze, totals_per_customer, gold, StateSize.LARGE
    )


def totals_pipeline(
    workspace: Workspace, topic: Source, upsert: bool = True
) -> StreamGroup:
    """Build the streaming pipeline from the topic through ``invoice_bz`` to ``invoice_gl``."""
    return StreamGroup(
        [ingestion_job(workspace, topic), aggregation_job(workspace, upsert)]
    )


def publish_and_aggregate(
    workspace: Workspace,
    files_df: DataFrame,
    topic: Topic,
    upsert: bool = True,
    exact: bool = False,
) -> DataFrame:
    """Publish invoice files, run both streams until caught up, and return the customer totals."""
    publish_files(workspace, files_df, topic, exact)
    pipeline = totals_pipeline(workspace, topic, upsert)
    pipeline.catch_up()
    return pipeline.jobs[-1].table.read()


def plain_equality_totals_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build an upsert job that reproduces totals tables built with ``MERGE ... ON a = b``.

    The condition is not null-safe, so each batch with a null customer ID adds another null-key row.
    """

    def aggregate_totals(messages: DataFrame) -> DataFrame:
        return totals_per_customer(to_bronze(messages))

    table = workspace.upserted_table(
        "invoice_gl_plain", TOTALS_SCHEMA, ["customer_id"], null_safe=False
    )
    return StreamJob(
        "invoice-plain-aggregation",
        topic,
        aggregate_totals,
        table,
        StateSize.LARGE,
        depends_on_batches=True,
    )


def month_totals(messages: DataFrame) -> DataFrame:
    """Aggregate totals by customer and invoice month. Invalid dates produce a null month."""
    month = trunc(parse_date(col("value.invoice_date")), "month").alias("invoice_month")
    return (
        to_bronze(messages)
        .groupBy("value.customer_id", month)
        .agg(
            count("*").alias("n_messages"), F.sum("value.amount").alias("total_amount")
        )
    )


def month_totals_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a monthly totals job. State never expires, so backdated invoices update past months."""
    schema = (
        "customer_id string, invoice_month date, n_messages bigint, total_amount double"
    )
    table = workspace.upserted_table(
        "customer_months", schema, ["customer_id", "invoice_month"]
    )
    return StreamJob("customer-months", topic, month_totals, table, StateSize.LARGE)


def top_customers_job(
    workspace: Workspace, topic: Source, places: int = 100
) -> StreamJob:
    """Build a job that ranks the top ``places`` customers by total amount.

    Totals can decrease, so every customer must be kept in state.
    """
    table = workspace.snapshot_table("top_customers", f"place int, {TOTALS_SCHEMA}")

    def aggregate_totals(messages: DataFrame) -> DataFrame:
        valid_df = drop_null_rows(
            to_bronze(messages), "value.customer_id", "value.amount"
        )
        return totals_per_customer(valid_df).withColumn(
            "total_amount", to_hundredths("total_amount")
        )

    def write_top_customers(totals_df: DataFrame, batch_id: int) -> None:
        order_by = [desc("total_amount"), asc("customer_id")]
        table.write(get_top_n(totals_df, order_by, places), batch_id)

    return StreamJob(
        "top-customers",
        topic,
        aggregate_totals,
        table,
        StateSize.LARGE,
        on_batch=write_top_customers,
    )


def corrected_totals_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a totals job that counts each invoice once, using its latest customer and amount."""
    aggregator = VersionedAggregator(
        workspace,
        "customer_corrected",
        rank="timestamp timestamp, partition int, offset bigint",
        groups="customer_id string",
        amounts=["total_amount"],
        count="n_invoices",
    )

    def extract_versions(messages: DataFrame) -> DataFrame:
        column_mapping = {"invoice_id": "entity", "amount": "total_amount"}
        return decode_invoices_with_id(messages).withColumnsRenamed(column_mapping)

    return aggregator.job("customer-corrections", topic, extract_versions)


def _run_totals_with_restart(
    spark: SparkSession, data_dir: str, upsert: bool
) -> DataFrame:
    messages = recorded_topic(spark, data_dir).read().select(*BRONZE_COLUMNS)
    with Replay.in_two(messages, get_period_index("timestamp", DAY)) as topic:
        pipeline = totals_pipeline(Workspace.scratch(spark), topic, upsert)
        pipeline.reset()
        for days in topic.halves:
            topic.release(*days)
            with pipeline:
                pipeline.wait_until_caught_up()
    return pipeline.jobs[-1].table.read()


def customer_totals_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices through bronze and overwrite the totals each batch, restarting midway."""
    return _run_totals_with_restart(spark, data_dir, upsert=False)


def customer_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices through bronze and upsert the totals each batch, restarting midway."""
    return _run_totals_with_restart(spark, data_dir, upsert=True)


def invoice_files_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded invoice files to an empty topic and run the bronze-to-gold pipeline."""
    files_df = open_recorded_source(spark, data_dir, "invoice_files").read()
    return publish_and_aggregate(
        Workspace.scratch(spark), files_df, create_scratch_topic(spark), exact=True
    )


def totals_upsert_plain_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running totals in daily batches without null-safe key matching."""
    messages = recorded_topic(spark, data_dir).read().select(*BRONZE_COLUMNS)
    return run_day_by_day(plain_equality_totals_job, messages, "timestamp").table.read()


def customer_month_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals per customer and invoice month from the invoice stream."""
    return month_totals_job(
        Workspace.scratch(spark), recorded_topic(spark, data_dir)
    ).run()


def top_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by total amount from the invoice stream."""
    return top_customers_job(
        Workspace.scratch(spark), recorded_topic(spark, data_dir)
    ).run()


def customer_totals_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals without double-counting retries or corrections."""
    return corrected_totals_job(
        Workspace.scratch(spark), recorded_topic(spark, data_dir)
    ).run()
