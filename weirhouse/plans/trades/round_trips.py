"""Detect round trips: a broker's buys and sells that offset within minutes and inflate totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_micros, unix_micros, when

from weirhouse.functions.times import to_micros
from weirhouse.operators.projection import drop_null_rows
from weirhouse.operators.proximity import join_within_tolerance
from weirhouse.plans.trades.feed import decode_trades, has_side, recorded_trades
from weirhouse.sinks.logs import VERSION_COLUMN, BatchLog
from weirhouse.sources.base import Source
from weirhouse.storage import scratch_scope
from weirhouse.streaming.batches import cached
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

BUFFERED_TRADES_SCHEMA = (
    "key string, CreatedTime timestamp, Type string, Amount double, BrokerCode string"
)
ALERTS_SCHEMA = (
    "BrokerCode string, Amount double, buy_key string, buy_time timestamp, sell_key string, "
    "sell_time timestamp"
)


def get_on_time_trades(messages: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return complete buys and sells with an event time within ``max_delay`` of ``arrived_at``."""
    delay = F.abs(unix_micros("arrived_at") - unix_micros("CreatedTime"))
    return (
        drop_null_rows(decode_trades(messages), "key", "Amount", "BrokerCode")
        .filter(has_side() & (delay <= to_micros(max_delay)))
        .select("key", "CreatedTime", "Type", "Amount", "BrokerCode")
    )


def find_new_round_trips(trades: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match deduplicated trades into buy/sell pairs where at least one side has ``is_new`` set.

    New buys join to all sells and old buys only to new sells, so no pair is compared twice.
    """

    def select_side(side: str) -> DataFrame:
        renames = {"key": f"{side.lower()}_key", "CreatedTime": f"{side.lower()}_time"}
        return (
            trades.filter(col("Type") == side).drop("Type").withColumnsRenamed(renames)
        )

    matching_buy_flags = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    sells = select_side("SELL").withColumn("is_new", explode(matching_buy_flags))
    join_keys = ["BrokerCode", "Amount", "is_new"]
    pairs = join_within_tolerance(
        select_side("BUY"), sells, join_keys, "buy_time", "sell_time", tolerance
    )
    return pairs.filter("buy_key != sell_key")


def round_trip_job(
    workspace: Workspace,
    trades: Source,
    tolerance: timedelta = timedelta(minutes=5),
    max_delay: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Build a job that appends each pair to ``round_trips`` once, in the batch that completes it.

    Trades are buffered in a table, and each batch reads only the time range it could match.
    Unlike the state of a stream-stream join, this needs no watermark that could drop a trade, and
    it allows a skewed join key to be split.
    """
    buffer_table = workspace.batch_log("round_trip_candidates", BUFFERED_TRADES_SCHEMA)
    alerts_table = workspace.batch_log("round_trips", ALERTS_SCHEMA)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer_table.write(batch_df, batch_id)
        with scratch_scope(), cached(
            _get_candidate_trades(buffer_table, tolerance)
        ) as candidates:
            alerts_table.write(find_new_round_trips(candidates, tolerance), batch_id)

    return StreamJob(
        "round-trips",
        trades,
        lambda messages: get_on_time_trades(messages, max_delay),
        alerts_table,
        on_batch=match_batch,
        side_tables=[buffer_table],
    )


def _get_candidate_trades(buffer_table: BatchLog, tolerance: timedelta) -> DataFrame:
    """Return the distinct trades within ``tolerance`` of the latest write's time range.

    ``is_new`` is true for trades that do not appear in an earlier write.
    """
    event_micros = unix_micros("CreatedTime")
    tolerance_micros = to_micros(tolerance)
    time_range = (
        buffer_table.last_write()
        .agg(
            F.min(event_micros) - tolerance_micros,
            F.max(event_micros) + tolerance_micros,
        )
        .first()
    )
    bounds = (timestamp_micros(lit(bound).cast("bigint")) for bound in time_range)
    return (
        buffer_table.log()
        .filter(col("CreatedTime").between(*bounds))
        .groupBy(*buffer_table.schema.names)
        .agg((F.min(VERSION_COLUMN) == buffer_table.last_version).alias("is_new"))
    )


def trade_buy_sell_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buys and sells in the trade stream to find suspected round trips."""
    return round_trip_job(
        Workspace.scratch(spark), recorded_trades(spark, data_dir)
    ).run()
