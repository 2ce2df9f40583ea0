"""Parse trades with explicit timestamp patterns and recover quarantined trades in other formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from weirhouse.functions.json import with_timestamps_as_strings
from weirhouse.functions.times import parse_iso_timestamp, parse_timestamp
from weirhouse.operators.decoding import decode_messages, flatten_value
from weirhouse.plans.trades.feed import recorded_trades
from weirhouse.schemas import TRADE_SCHEMA
from weirhouse.sinks.logs import BatchLog
from weirhouse.sources.base import Source
from weirhouse.streaming.batches import cached
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

# Sentinel in a pattern list for the formats that ``parse_iso_timestamp`` accepts.
STANDARD_FORMAT = "standard"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"


def typed_trade_table(workspace: Workspace) -> BatchLog:
    """Return the table of trades with a valid time. ``status`` is 'accepted' or 'recovered'."""
    schema = f"key string, {TRADE_SCHEMA.toDDL()}, time_text string, status string, batch_id bigint"
    return workspace.batch_log("trades", schema)


def trade_quarantine_table(workspace: Workspace) -> BatchLog:
    """Return the table of raw messages whose ``time_text`` has not matched any pattern yet."""
    schema = "key string, value string, arrived_at timestamp, time_text string, batch_id bigint"
    return workspace.batch_log("trade_quarantine", schema)


def trade_parsing_job(
    workspace: Workspace, trades: Source, patterns: Sequence[str] = (STANDARD_FORMAT,)
) -> StreamJob:
    """Build a job that routes messages to the typed or quarantine table. Needs ``arrived_at``."""
    typed_table = typed_trade_table(workspace)
    quarantine_table = trade_quarantine_table(workspace)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_columns = {
            "status": lit("accepted"),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        with cached(batch_df.withColumns(audit_columns)) as df:
            typed_table.write(df.filter(col("CreatedTime").isNotNull()), batch_id)
            quarantine_table.write(df.filter(col("CreatedTime").isNull()), batch_id)

    return StreamJob(
        "trade-typing",
        trades,
        lambda messages: _with_trade_fields(messages, patterns),
        typed_table,
        on_batch=route_batch,
        side_tables=[quarantine_table],
    )


def recover_trades(workspace: Workspace, patterns: Sequence[str]) -> int:
    """Move quarantined trades that match a pattern to the typed table and return their count.

    Run this while the stream is stopped. Messages with the same ``batch_id`` and ``time_text``
    always move together, so retrying after a failure between the two writes adds no duplicates.
    """
    typed_table = typed_trade_table(workspace)
    quarantine_table = trade_quarantine_table(workspace)
    for table in (typed_table, quarantine_table):
        table.create_if_missing()
    quarantined = quarantine_table.read()
    is_parseable = _parse_trade_time(patterns).isNotNull()
    if n_parseable := quarantined.filter(is_parseable).count():
        join_keys = ["batch_id", "time_text"]
        recovered_keys = (
            typed_table.read()
            .filter(col("status") == "recovered")
            .select(join_keys)
            .distinct()
        )
        recovered = _with_trade_fields(
            quarantined.filter(is_parseable).join(
                recovered_keys, join_keys, "left_anti"
            ),
            patterns,
        )
        typed_table.write(recovered.withColumn("status", lit("recovered")))
        quarantine_table.rewrite(quarantined.filter(~is_parseable))
    return n_parseable


def _parse_trade_time(patterns: Sequence[str]) -> Column:
    text = col("time_text")
    return coalesce(
        *(
            (
                parse_iso_timestamp(text)
                if pattern == STANDARD_FORMAT
                else parse_timestamp(text, pattern)
            )
            for pattern in patterns
        )
    )


def _with_trade_fields(messages: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Add the trade fields and ``time_text``. Keep the raw value only if no time was parsed."""
    return (
        flatten_value(
            decode_messages(
                messages, with_timestamps_as_strings(TRADE_SCHEMA), keep_as="raw"
            )
        )
        .withColumn("time_text", col("CreatedTime"))
        .withColumn("CreatedTime", _parse_trade_time(patterns))
        .withColumn("value", when(col("CreatedTime").isNull(), col("raw.value")))
        .drop("raw")
    )


def trade_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trade stream, recover day-first timestamps, and return each message's status."""
    workspace = Workspace.scratch(spark)
    job = trade_parsing_job(workspace, recorded_trades(spark, data_dir))
    job.catch_up()
    recover_trades(workspace, [STANDARD_FORMAT, DAY_FIRST_FORMAT])
    quarantined = (
        trade_quarantine_table(workspace)
        .read()
        .withColumn("status", lit("quarantined"))
    )
    all_trades = job.table.read().unionByName(quarantined, allowMissingColumns=True)
    return all_trades.select("key", "time_text", "status", "CreatedTime")
