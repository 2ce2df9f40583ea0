"""Run the invoice, trade and sensor streams as one application."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.plans.customers.totals import totals_pipeline
from weirhouse.plans.monitoring.feeds import recorded_sources
from weirhouse.plans.sensors import summary as sensor_summary
from weirhouse.plans.trades import summary as trade_summary
from weirhouse.sources.base import Source
from weirhouse.streaming.group import StreamGroup
from weirhouse.workspace import Workspace


def build_core_streams(
    workspace: Workspace,
    invoices: Source,
    trades: Source | None = None,
    sensors: Source | None = None,
) -> StreamGroup:
    """Group invoice ingestion, customer totals and both window summaries, with input row counts."""
    jobs = [
        *totals_pipeline(workspace, invoices).jobs,
        trade_summary.summary_job(workspace, trades),
        sensor_summary.summary_job(workspace, sensors),
    ]
    return StreamGroup(jobs, count_input=True)


def streams_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four core streams concurrently until caught up, stop them, and return a report."""
    with build_core_streams(
        Workspace.scratch(spark), *recorded_sources(spark, data_dir)
    ) as streams:
        streams.wait_until_caught_up()
    return streams.report()
