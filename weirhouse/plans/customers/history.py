"""Historical customer totals: full recompute, upsert, backfill plus streaming, and change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from weirhouse.functions.times import utc_day
from weirhouse.operators.merging import merge
from weirhouse.plans.customers.totals import TOTALS_SCHEMA, totals_per_customer
from weirhouse.plans.invoices.archive import read_recorded_archive
from weirhouse.plans.invoices.ingestion import recorded_topic, to_bronze
from weirhouse.plans.runs import run_day_by_day, run_with_restart
from weirhouse.sinks.logs import KeyedTable
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

LIFETIME_TOTALS_SCHEMA = (
    "customer_id string, n_archived bigint, n_streamed bigint, total_amount double"
)


def recompute_totals(workspace: Workspace, bronze: DataFrame) -> DataFrame:
    """Overwrite ``customer_totals`` with per-customer counts, sum and max over all bronze rows."""
    table = workspace.snapshot_table(
        "customer_totals",
        "customer_id string, n_rows bigint, n_amounts bigint, total_amount double, "
        "max_amount double",
    )
    table.write(
        totals_per_customer(
            bronze,
            count("*").alias("n_rows"),
            count("value.amount").alias("n_amounts"),
            F.max("value.amount").alias("max_amount"),
        )
    )
    return table.read()


def continued_totals_job(
    workspace: Workspace, topic: Source, archive: DataFrame
) -> StreamJob:
    """Build a job that backfills totals once from the bronze ``archive``, then adds each batch.

    The archive totals seed the streaming state in the first batch, so no batch does a table lookup.
    """
    seed_table = workspace.snapshot_table(
        "customer_lifetime_opening", LIFETIME_TOTALS_SCHEMA
    )
    table = workspace.keyed_table(
        "customer_lifetime", LIFETIME_TOTALS_SCHEMA, ["customer_id"]
    )

    def backfill() -> None:
        if seed_table.last_version is None:
            archive_totals = totals_per_customer(
                archive, count("*").alias("n_archived")
            )
            seed_table.write(
                archive_totals.withColumn("n_streamed", lit(0).cast("bigint"))
            )
        if table.last_version is None:
            table.write(seed_table.read())

    def aggregate_totals(messages: DataFrame) -> DataFrame:
        streamed = to_bronze(messages).selectExpr(
            "value.customer_id", "0L", "1L", "value.amount"
        )
        sums = (F.sum(name).alias(name) for name in table.schema.names[1:])
        return (
            seed_table.stream_writes().union(streamed).groupBy("customer_id").agg(*sums)
        )

    return StreamJob(
        "customer-lifetime",
        topic,
        aggregate_totals,
        table,
        StateSize.LARGE,
        side_tables=[seed_table],
        before_start=backfill,
    )


def change_feed_job(workspace: Workspace, topic: Source) -> StreamJob:
    """Build a job that writes each batch's updated customer totals for ``read_change_feed``.

    Log compaction is disabled, so the log retains the full history while the table shows the
    current totals. ``batch_day`` is the day of the customer's latest message so far.
    """

    def aggregate_totals(messages: DataFrame) -> DataFrame:
        batch_day = utc_day(F.max("timestamp")).alias("batch_day")
        return totals_per_customer(to_bronze(messages), batch_day)

    schema = f"batch_day date, {TOTALS_SCHEMA}"
    table = workspace.keyed_table(
        "customer_changes", schema, ["customer_id"], fold_after=None
    )
    return StreamJob(
        "customer-changes",
        topic,
        aggregate_totals,
        table,
        StateSize.LARGE,
        depends_on_batches=True,
    )


def read_change_feed(totals_table: KeyedTable) -> DataFrame:
    """Return every change written by ``change_feed_job``, with the previous and new totals."""
    previous_total = col("previous.total_amount").alias("previous_total")
    changes = totals_table.changes()
    return changes.select(
        "batch_day", "customer_id", "change", previous_total, "total_amount"
    )


def archive_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the totals per customer from the whole archive."""
    return recompute_totals(
        Workspace.scratch(spark), read_recorded_archive(spark, data_dir)
    )


def totals_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive totals into a copy of the prior totals table."""
    target = Workspace.scratch(spark).snapshot_table(
        "merged_totals", f"{TOTALS_SCHEMA}, action string"
    )
    prior_totals = open_recorded_source(spark, data_dir, "prior_totals").read()
    target.write(prior_totals.withColumn("action", lit("kept")))

    archive_totals = totals_per_customer(read_recorded_archive(spark, data_dir))
    target.write(merge(target.read(), archive_totals, ["customer_id"]))
    return target.read()


def customer_totals_backfill_then_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Backfill totals from the archive, then update them from the topic, restarting midway."""
    build_job = partial(
        continued_totals_job, archive=read_recorded_archive(spark, data_dir)
    )
    return run_with_restart(
        build_job, recorded_topic(spark, data_dir).read(), "timestamp"
    ).read()


def customer_totals_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice topic day by day and return the daily changes to the totals."""
    job = run_day_by_day(
        change_feed_job, recorded_topic(spark, data_dir).read(), "timestamp"
    )
    return read_change_feed(job.table)
