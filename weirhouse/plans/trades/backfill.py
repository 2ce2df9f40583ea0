"""Batch backfill of the trade summary, in daily partitions that can be rerun independently."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    map_from_entries,
    regexp_extract,
    struct,
    try_element_at,
    year,
)

from weirhouse.functions.times import utc_day
from weirhouse.operators.windows import aggregate_windows, explode_day_windows
from weirhouse.plans.trades.feed import (
    TRADE_WINDOWS,
    decode_trades,
    recorded_trades,
    side_totals,
)
from weirhouse.plans.trades.summary import COUNTED_SUMMARY_SCHEMA
from weirhouse.sinks.table import PartitionedTable
from weirhouse.workspace import Workspace

_LEADING_DATE_PATTERN = r'^\{\s*"CreatedTime"\s*:\s*"(\d{4}-\d\d-\d\d)[ T]'


def fill_missing_windows(summary: DataFrame) -> DataFrame:
    """Add the missing windows for each ``trade_day`` in the summary and fill nulls with zero."""
    # A day has a fixed number of windows, so its rows fit into one map.
    totals = struct("n_trades", "TotalBuy", "TotalSell")
    windows_by_day = summary.groupBy(utc_day("start").alias("trade_day")).agg(
        map_from_entries(collect_list(struct("start", totals))).alias("by_start")
    )
    return (
        explode_day_windows(windows_by_day, "trade_day", TRADE_WINDOWS.size)
        .withColumn("totals", try_element_at("by_start", "start"))
        .select("trade_day", "start", "end", "totals.*")
        .fillna(0)
    )


def decode_trades_for_days(messages: DataFrame, days: Sequence[date]) -> DataFrame:
    """Decode the trades created on the given UTC days.

    All messages are scanned, since a trade may arrive on any later day. A regex prefilter skips
    parsing those that start with a date more than one day away, which exceeds any UTC offset.
    """
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    candidate_dates = [
        str(date.fromordinal(n)) for n in ordinals if 1 <= n <= date.max.toordinal()
    ]
    leading_date = regexp_extract(col("value").cast("string"), _LEADING_DATE_PATTERN, 1)
    candidates = messages.filter(leading_date.isin("", *candidate_dates))
    return decode_trades(candidates).filter(utc_day("CreatedTime").isin(list(days)))


def backfill(
    workspace: Workspace, messages: DataFrame, days: Sequence[date] | None = None
) -> PartitionedTable:
    """Recompute and overwrite the ``trade_summary_daily`` partitions for ``days`` (default: all)."""
    table = workspace.partitioned_table(
        "trade_summary_daily",
        f"trade_day date, {COUNTED_SUMMARY_SCHEMA}",
        ["trade_day"],
    )
    trades = (
        decode_trades(messages)
        if days is None
        else decode_trades_for_days(messages, days)
    )
    measures = count("*").alias("n_trades"), *side_totals()
    summary = aggregate_windows(trades, "CreatedTime", TRADE_WINDOWS, *measures)
    table.replace_partitions(fill_missing_windows(summary))
    return table


def trade_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all recorded days, rerun only the latest day, and return the full table."""
    workspace = Workspace.scratch(spark)
    messages = recorded_trades(spark, data_dir).read()
    table = backfill(workspace, messages)
    # A UTC offset can push a timestamp outside the year range that datetime.date supports.
    in_range_rows = table.read().filter(
        year("trade_day").between(date.min.year, date.max.year)
    )
    (latest_day,) = in_range_rows.agg(F.max("trade_day")).first()
    if latest_day is not None:
        backfill(workspace, messages, [latest_day])
    return table.read()
