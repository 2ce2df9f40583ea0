"""Streaming summaries of total buy and total sell per time window."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from weirhouse.functions.sketches import approx_quantiles
from weirhouse.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_timestamp,
    add_duration,
    utc_day,
)
from weirhouse.operators.projection import drop_null_rows
from weirhouse.operators.windows import Windows, aggregate_windows, roll_up
from weirhouse.plans.runs import load, load_with_restart, run_day_by_day, with_null_keys
from weirhouse.plans.trades.feed import (
    TRADE_WINDOWS,
    TRADE_SCHEMA_WITHOUT_BROKER,
    decode_trades,
    has_side,
    raw_trade_table,
    recorded_trades,
    side_totals,
)
from weirhouse.sources.base import Source
from weirhouse.sources.replay import Replay
from weirhouse.streaming.group import StreamGroup
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.revisions import VersionedAggregator
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

SUMMARY_SCHEMA = "start timestamp, end timestamp, TotalBuy double, TotalSell double"
COUNTED_SUMMARY_SCHEMA = (
    "start timestamp, end timestamp, n_trades bigint, TotalBuy double, TotalSell double"
)
QUANTILE_LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_trades(
    messages: DataFrame,
    windows: Windows = TRADE_WINDOWS,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute ``n_trades``, ``TotalBuy`` and ``TotalSell`` per window with a trade of any Type."""
    measures = count("*").alias("n_trades"), *side_totals()
    trades = decode_trades(messages, TRADE_SCHEMA_WITHOUT_BROKER)
    return aggregate_windows(
        trades, "CreatedTime", windows, *measures, lateness=lateness
    )


def summary_job(
    workspace: Workspace, trades: Source | None = None, windows: Windows = TRADE_WINDOWS
) -> StreamJob:
    """Build a job that overwrites ``trade_summary`` after each batch and never drops late trades.

    Without a source the job reads the raw trade table, which it then also creates and resets.
    """
    owned_tables = [] if trades else [raw_trade_table(workspace)]
    return StreamJob(
        "trade-summary",
        trades or owned_tables[0],
        lambda messages: summarize_trades(messages, windows).drop("n_trades"),
        workspace.replaced_table("trade_summary", SUMMARY_SCHEMA),
        StateSize.SMALL,
        side_tables=owned_tables,
    )


def watermarked_summary_job(
    workspace: Workspace, trades: Source, lateness: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Build a job that upserts changed windows and evicts closed ones to keep state bounded."""
    return StreamJob(
        "trade-summary-watermarked",
        trades,
        lambda messages: summarize_trades(messages, lateness=lateness),
        workspace.upserted_table(
            "trade_summary_watermarked", COUNTED_SUMMARY_SCHEMA, ["start"]
        ),
        StateSize.SMALL,
        watermarked=True,
    )


def rollup_job(workspace: Workspace, trades: Source) -> StreamJob:
    """Build a job that publishes 15-minute, hourly and daily totals atomically for consistency."""
    table = workspace.snapshot_table(
        "trade_rollup", f"window_minutes int, {COUNTED_SUMMARY_SCHEMA}"
    )

    def write_rollup(quarter_hour_totals: DataFrame, batch_id: int) -> None:
        sum_columns = ["n_trades", "TotalBuy", "TotalSell"]
        table.write(
            roll_up(quarter_hour_totals, [QUARTER_HOUR, HOUR, DAY], sum_columns),
            batch_id,
        )

    return StreamJob(
        "trade-rollup",
        trades,
        summarize_trades,
        table,
        StateSize.SMALL,
        on_batch=write_rollup,
    )


def amended_summary_job(workspace: Workspace, trades: Source) -> StreamJob:
    """Build a job that aggregates only each trade's last-arriving message. Needs ``arrived_at``."""
    aggregator = VersionedAggregator(
        workspace,
        "trade_summary_amended",
        rank="arrived_at timestamp, text string",
        groups="start timestamp, end timestamp",
        amounts=["TotalBuy", "TotalSell"],
        count="n_trades",
    )

    def to_trade_versions(messages: DataFrame) -> DataFrame:
        start = floor_timestamp("CreatedTime", TRADE_WINDOWS.size)
        return (
            drop_null_rows(
                decode_trades(messages.withColumn("text", col("value"))), "CreatedTime"
            )
            .withColumns(
                {"start": start, "end": add_duration(start, TRADE_WINDOWS.size)}
            )
            .withColumnsRenamed(
                {"key": "entity", "Buy": "TotalBuy", "Sell": "TotalSell"}
            )
        )

    return aggregator.job("trade-amendments", trades, to_trade_versions)


def amount_quantiles(messages: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute the trade count and approximate median and tail amounts per side and window."""
    valid_trades = drop_null_rows(
        decode_trades(messages, TRADE_SCHEMA_WITHOUT_BROKER), "Amount"
    ).filter(has_side())
    summary = aggregate_windows(
        valid_trades,
        "CreatedTime",
        TRADE_WINDOWS,
        count("*").alias("n_trades"),
        approx_quantiles("Amount", list(QUANTILE_LEVELS.values()), rank_error).alias(
            "sizes"
        ),
        keys=["Type"],
    )
    quantile_columns = (
        col("sizes")[i].alias(name) for i, name in enumerate(QUANTILE_LEVELS)
    )
    return summary.select("start", "end", "Type", "n_trades", *quantile_columns)


def quantiles_job(workspace: Workspace, trades: Source) -> StreamJob:
    """Build a job that upserts amount quantiles. State is a bounded sketch per side and window."""
    quantiles_ddl = ", ".join(f"{name} double" for name in QUANTILE_LEVELS)
    schema = (
        f"start timestamp, end timestamp, Type string, n_trades bigint, {quantiles_ddl}"
    )
    table = workspace.upserted_table("trade_sizes", schema, ["start", "Type"])
    return StreamJob("trade-sizes", trades, amount_quantiles, table, StateSize.SKETCHES)


def trade_summary_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trade table into the 15-minute summary, restarting midway."""
    workspace = Workspace.scratch(spark)
    job = summary_job(workspace)
    job.reset()
    messages = recorded_trades(spark, data_dir).read()
    return load_with_restart(job, raw_trade_table(workspace), messages)


def trade_summary_reset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15-minute summary, reset the job, and reprocess all history with hourly windows."""
    workspace = Workspace.scratch(spark)
    messages = recorded_trades(spark, data_dir).read()
    for window_size in (QUARTER_HOUR, HOUR):
        job = summary_job(workspace, windows=Windows.tumbling(window_size))
        job.reset()
        load(raw_trade_table(workspace), messages)
        job.catch_up()
    return job.table.read()


def trade_summary_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades day by day and return a snapshot of the summary after each day."""
    workspace = Workspace.scratch(spark)
    table = workspace.snapshot_table("trade_summary", SUMMARY_SCHEMA, keep=None)

    def read_snapshot(day: date | None) -> DataFrame:
        return table.read().select(lit(day).cast("date").alias("batch_day"), "*")

    snapshots = [read_snapshot(None)]
    with Replay(
        recorded_trades(spark, data_dir).read(), utc_day("arrived_at")
    ) as trades:
        with StreamGroup([summary_job(workspace, trades)]) as streams:
            for day in trades.day_by_day():
                streams.wait_until_caught_up()
                snapshots.append(read_snapshot(day))
    return reduce(DataFrame.unionByName, snapshots)


def trade_summary_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades day by day into a summary that drops trades older than the watermark."""
    messages = with_null_keys(recorded_trades(spark, data_dir).read())
    return run_day_by_day(watermarked_summary_job, messages, "arrived_at").table.read()


def trade_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades into 15-minute, hourly and daily totals."""
    return rollup_job(Workspace.scratch(spark), recorded_trades(spark, data_dir)).run()


def trade_summary_amended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades into a summary that deduplicates redeliveries and applies amendments."""
    return amended_summary_job(
        Workspace.scratch(spark), recorded_trades(spark, data_dir)
    ).run()


def trade_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail trade amounts of the stream, per side and window."""
    return quantiles_job(
        Workspace.scratch(spark), recorded_trades(spark, data_dir)
    ).run()
