"""Per-broker trade aggregations: totals, net position and rank per window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from weirhouse.functions.numbers import to_hundredths
from weirhouse.operators.projection import drop_null_rows
from weirhouse.operators.ranking import get_top_n_per_group
from weirhouse.operators.windows import aggregate_windows
from weirhouse.plans.trades.feed import (
    TRADE_WINDOWS,
    decode_trades,
    has_side,
    recorded_trades,
    side_totals,
)
from weirhouse.plans.trades.summary import SUMMARY_SCHEMA
from weirhouse.sources.base import Source
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace


def broker_totals_job(workspace: Workspace, trades: Source) -> StreamJob:
    """Build a job that upserts buy and sell totals per broker and window.

    Trades with a null ``BrokerCode`` are grouped together.
    """
    schema = f"BrokerCode string, {SUMMARY_SCHEMA}"
    return StreamJob(
        "broker-totals",
        trades,
        lambda messages: _aggregate_by_broker(decode_trades(messages), *side_totals()),
        workspace.upserted_table("broker_totals", schema, ["BrokerCode", "start"]),
        StateSize.LARGE,
    )


def compute_net_positions(messages: DataFrame) -> DataFrame:
    """Compute each broker's net flow (buys minus sells) per window and its running total.

    The running total is computed over one row per window, so broker skew does not affect it.
    """
    net_flow = F.sum(col("Buy") - col("Sell")).alias("net_flow")
    flows = _aggregate_by_broker(_decode_broker_trades(messages), net_flow)
    position = F.sum("net_flow").over(Window.partitionBy("BrokerCode").orderBy("start"))
    return flows.withColumns(
        {"net_flow": to_hundredths("net_flow"), "net_position": to_hundredths(position)}
    )


def get_top_brokers(messages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` brokers by turnover per window, with the window's total turnover."""
    turnovers = _aggregate_by_broker(
        _decode_broker_trades(messages), F.sum("Amount").alias("turnover")
    )
    window_totals = turnovers.groupBy("start", "end").agg(
        to_hundredths(F.sum("turnover")).alias("window_turnover")
    )
    top_brokers = get_top_n_per_group(
        turnovers.withColumn("turnover", to_hundredths("turnover")),
        ["start", "end"],
        [desc("turnover"), asc("BrokerCode")],
        top_n,
    )
    return top_brokers.join(window_totals, ["start", "end"]).select(
        "start", "end", "place", "BrokerCode", "turnover", "window_turnover"
    )


def _decode_broker_trades(messages: DataFrame) -> DataFrame:
    return drop_null_rows(decode_trades(messages), "Amount", "BrokerCode").filter(
        has_side()
    )


def _aggregate_by_broker(trades: DataFrame, *measures: Column) -> DataFrame:
    return aggregate_windows(
        trades, "CreatedTime", TRADE_WINDOWS, *measures, keys=["BrokerCode"]
    )


def broker_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into totals per broker and 15-minute window."""
    return broker_totals_job(
        Workspace.scratch(spark), recorded_trades(spark, data_dir)
    ).run()


def broker_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's net flow and position over the recorded trades."""
    return compute_net_positions(recorded_trades(spark, data_dir).read())


def top_brokers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brokers by turnover in each 15-minute window of the recorded trades."""
    return get_top_brokers(recorded_trades(spark, data_dir).read())
