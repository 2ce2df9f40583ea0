"""Forecast trade counts per 15-minute window from the feed's daily seasonality."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    median,
    pmod,
    when,
    zeroifnull,
)

from weirhouse.functions.times import DAY, get_period_index, add_duration, utc_day
from weirhouse.operators.windows import aggregate_windows, explode_day_windows
from weirhouse.plans.trades.feed import TRADE_WINDOWS, decode_trades, recorded_trades
from weirhouse.storage import materialize
from weirhouse.workspace import Workspace

log = logging.getLogger(__name__)

FORECAST_SCHEMA = "start timestamp, end timestamp, n_actual bigint, n_day_before bigint, forecast double"
FORECAST_ERRORS_SCHEMA = "forecast_error double, day_before_error bigint"

_SLOTS_PER_DAY = DAY // TRADE_WINDOWS.size


def fit_daily_profile(counts: DataFrame) -> DataFrame:
    """Fit a ``forecast`` per time-of-day ``slot`` from past windows' ``start`` and ``n_trades``.

    Days with only a few backdated trades are not representative, so a day is used only if it has
    at least half the maximum daily number of non-empty windows. A slot's forecast is the mean of
    two medians over those days: one of the slot alone, which preserves the jumps at market open
    and close, and one including its two neighbours, which smooths noise. Medians are robust to
    one-off spikes.
    """
    days = counts.groupBy(utc_day("start").alias("day")).agg(count("*").alias("n_busy"))
    training_days = days.filter(2 * col("n_busy") >= days.agg(F.max("n_busy")).scalar())
    history = explode_day_windows(training_days, "day", TRADE_WINDOWS.size).join(
        counts.select("start", "n_trades"), "start", "left"
    )
    n_trades = zeroifnull("n_trades")
    slot_median = median(when(col("step") == 0, n_trades))
    return (
        history.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(_slot_of_day(col("step")).alias("slot"))
        .agg(((slot_median + median(n_trades)) / 2).alias("forecast"))
    )


def forecast_day(messages: DataFrame, target_day: DataFrame) -> DataFrame:
    """Forecast the single ``day`` in ``target_day`` from all earlier trades, alongside actuals."""
    counts = aggregate_windows(
        decode_trades(messages),
        "CreatedTime",
        TRADE_WINDOWS,
        count("*").alias("n_trades"),
    )
    counts = materialize(counts.drop("end"), "trade-counts")
    target_day = materialize(target_day, "target-day")

    profile = fit_daily_profile(counts.filter(utc_day("start") < target_day.scalar()))
    previous_day_counts = counts.select(
        add_duration("start", DAY).alias("start"), col("n_trades").alias("n_day_before")
    )
    return (
        explode_day_windows(target_day, "day", TRADE_WINDOWS.size)
        .withColumn("slot", _slot_of_day(lit(0)))
        .join(counts.withColumnRenamed("n_trades", "n_actual"), "start", "left")
        .join(previous_day_counts, "start", "left")
        .join(profile, "slot", "left")
        .select("start", "end", "n_actual", "n_day_before", "forecast")
        .fillna(0)
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a naive previous-day baseline."""
    return forecast.agg(
        F.sum(F.abs(col("forecast") - col("n_actual"))).alias("forecast_error"),
        F.sum(F.abs(col("n_day_before") - col("n_actual"))).alias("day_before_error"),
    )


def publish_forecast(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """Write the forecast for the latest arrival date to the ``trade_forecast`` table.

    The ``trade_forecast_errors`` table shows whether it still beats the previous-day baseline.
    """
    last_day = messages.agg(utc_day(F.max("arrived_at")).alias("day"))
    table = workspace.snapshot_table("trade_forecast", FORECAST_SCHEMA)
    table.write(forecast_day(messages, last_day))
    errors_table = workspace.snapshot_table(
        "trade_forecast_errors", FORECAST_ERRORS_SCHEMA
    )
    errors_table.write(compute_forecast_errors(table.read()))
    log.info(
        "the forecast is off by %s trades, the day before by %s",
        *errors_table.read().first()
    )
    return table.read()


def _slot_of_day(offset: Column) -> Column:
    return pmod(
        get_period_index("start", TRADE_WINDOWS.size) + offset, lit(_SLOTS_PER_DAY)
    )


def trade_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last recorded day from the preceding days, alongside the actual counts."""
    return publish_forecast(
        Workspace.scratch(spark), recorded_trades(spark, data_dir).read()
    )
