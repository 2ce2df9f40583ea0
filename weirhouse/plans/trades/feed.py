"""Trade ingestion: the raw table and message decoding."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import StructType

from weirhouse.functions.times import QUARTER_HOUR, is_on_day, utc_day
from weirhouse.operators.decoding import decode_messages, flatten_value
from weirhouse.operators.projection import with_side_amounts
from weirhouse.operators.windows import Windows
from weirhouse.schemas import TRADE_SCHEMA, prune_schema
from weirhouse.session import create_report_df
from weirhouse.sinks.table import AppendTable
from weirhouse.sources.recorded import RecordedSource, open_recorded_source
from weirhouse.workspace import Workspace

# Maps each side's output column to the exact Type value it matches.
SIDES = {"Buy": "BUY", "Sell": "SELL"}

TRADE_WINDOWS = Windows.tumbling(QUARTER_HOUR)

TRADE_SCHEMA_WITHOUT_BROKER = prune_schema(
    TRADE_SCHEMA, "CreatedTime", "Type", "Amount"
)


def recorded_trades(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Return a source for the raw trade messages recorded in ``data_dir``."""
    return open_recorded_source(spark, data_dir, "trade_messages")


def raw_trade_table(workspace: Workspace) -> AppendTable:
    """Return the raw table that loaders append trade messages to."""
    return workspace.raw_table("trade_raw")


def decode_trades(messages: DataFrame, schema: StructType = TRADE_SCHEMA) -> DataFrame:
    """Decode each message's value into trade columns and split the amount by side."""
    return with_side_amounts(
        flatten_value(decode_messages(messages, schema)), "Type", "Amount", SIDES
    )


def has_side() -> Column:
    """Return a predicate that is true when ``Type`` is exactly ``BUY`` or ``SELL``."""
    return col("Type").isin(*SIDES.values())


def side_totals() -> list[Column]:
    """Return the ``TotalBuy`` and ``TotalSell`` aggregate expressions."""
    return [F.sum(side).alias(f"Total{side}") for side in SIDES]


def compute_type_totals(messages: DataFrame) -> DataFrame:
    """Aggregate trades by day and raw ``Type``; ``in_summary`` flags groups the summaries include."""
    in_summary = col("trade_day").isNotNull() & coalesce(has_side(), lit(False))
    return (
        decode_trades(messages, TRADE_SCHEMA_WITHOUT_BROKER)
        .groupBy(utc_day("CreatedTime").alias("trade_day"), "Type")
        .agg(count("*").alias("n_trades"), F.sum("Amount").alias("total_amount"))
        .withColumn("in_summary", in_summary)
    )


def load_and_measure(table: AppendTable, messages: DataFrame) -> tuple[int, int, int]:
    """Append messages, then return (rows appended, total table rows, total ``value`` bytes)."""
    table.create_if_missing()
    observation = Observation()
    table.append(messages.observe(observation, count("*").alias("n_rows")))
    table_stats = (
        table.read().agg(count("*"), zeroifnull(F.sum(octet_length("value")))).first()
    )
    return observation.get["n_rows"], *table_stats


def trade_decode_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every recorded trade message, keeping rows for malformed messages."""
    return decode_trades(recorded_trades(spark, data_dir).read().drop("arrived_at"))


def trade_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much recorded volume is excluded from the buy and sell summary."""
    return compute_type_totals(recorded_trades(spark, data_dir).read())


def trade_table_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trade table one arrival day at a time and report its size after each load."""
    table = raw_trade_table(Workspace.scratch(spark))
    messages = recorded_trades(spark, data_dir).read()
    days = sorted(
        day for (day,) in messages.select(utc_day("arrived_at")).distinct().collect()
    )
    daily_batches = {day: messages.filter(is_on_day("arrived_at", day)) for day in days}
    load_metrics = [
        (day, *load_and_measure(table, batch)) for day, batch in daily_batches.items()
    ]
    schema = "load_day date, n_appended bigint, n_table_rows bigint, table_value_bytes bigint"
    return create_report_df(spark, load_metrics, schema)
