"""Enrich an order stream with dimension data and aggregate it by country and market segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from weirhouse.sinks.table import AppendTable
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.replay import Replay
from weirhouse.streaming.group import StreamGroup
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_totalprice")
SEGMENT_COLUMNS = ["n_name", "c_mktsegment"]
ENRICHED_ORDERS_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_totalprice double, is_matched boolean, n_name string, "
    "c_mktsegment string"
)
SEGMENT_TOTALS_SCHEMA = "n_name string, c_mktsegment string, n_orders bigint, n_unmatched bigint, total_amount double"


def enrich_orders(
    orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Add the customer's segment and country to each order, or null for unmatched keys.

    Both dimension tables must have unique keys. Each is joined to the orders as stored, so Spark
    broadcasts it if it is small enough and otherwise splits the skewed order partitions.
    """
    return (
        orders.join(customers, col("o_custkey") == col("c_custkey"), "left")
        .join(nations, col("c_nationkey") == col("n_nationkey"), "left")
        .select(
            *ORDER_COLUMNS,
            col("c_custkey").isNotNull().alias("is_matched"),
            *SEGMENT_COLUMNS
        )
    )


def enriched_table(workspace: Workspace) -> AppendTable:
    """Return the table with one row per order and its dimension values as of processing time."""
    return workspace.append_table("orders_enriched", ENRICHED_ORDERS_SCHEMA)


def enrichment_job(
    workspace: Workspace, orders: Source, customers: Source, nations: Source
) -> StreamJob:
    """Build a job that appends orders to ``orders_enriched``, reopening dimensions at each start."""
    table = enriched_table(workspace)

    def enrich(df: DataFrame) -> DataFrame:
        enriched = enrich_orders(df, customers.read(), nations.read())
        return enriched.select(
            *(col(field.name).cast(field.dataType) for field in table.schema)
        )

    return StreamJob("order-enrichment", orders, enrich, table)


def segment_totals_job(workspace: Workspace) -> StreamJob:
    """Build a job that streams ``orders_enriched`` and overwrites ``segment_totals`` each batch."""

    def aggregate_totals(orders: DataFrame) -> DataFrame:
        return orders.groupBy(*SEGMENT_COLUMNS).agg(
            count("*").alias("n_orders"),
            count_if(~col("is_matched")).alias("n_unmatched"),
            F.sum("o_totalprice").alias("total_amount"),
        )

    table = workspace.replaced_table("segment_totals", SEGMENT_TOTALS_SCHEMA)
    return StreamJob(
        "segment-totals",
        enriched_table(workspace),
        aggregate_totals,
        table,
        StateSize.SMALL,
    )


def orders_enriched_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded orders into totals per country and segment, restarting midway."""
    workspace = Workspace.scratch(spark)
    dimensions = [
        open_recorded_source(spark, data_dir, name) for name in ("customer", "nation")
    ]
    orders = (
        open_recorded_source(spark, data_dir, "orders").read().select(*ORDER_COLUMNS)
    )
    with Replay.in_two(orders, F.hash("o_orderkey"), spread_by="o_orderkey") as replay:
        jobs = [
            enrichment_job(workspace, replay, *dimensions),
            segment_totals_job(workspace),
        ]
        for days in replay.halves:
            replay.release(*days)
            StreamGroup(jobs).catch_up()
    return jobs[-1].table.read()
