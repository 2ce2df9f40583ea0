"""Helpers for running a streaming job over recorded history in a fresh workspace."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from weirhouse.functions.times import DAY, get_period_index, utc_day
from weirhouse.operators.parallelism import (
    get_file_sizing_settings,
    repartition_if_small,
)
from weirhouse.session import overridden
from weirhouse.sinks.table import AppendTable, Table
from weirhouse.sources.base import Source
from weirhouse.sources.replay import Replay
from weirhouse.streaming.group import StreamGroup
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

JobBuilder = Callable[[Workspace, Source], StreamJob]


def replay_days(job: StreamJob, replay: Replay, days: Sequence[date]) -> None:
    """Start a job that reads from ``replay``, process one batch per day, and stop it."""
    with StreamGroup([job]) as streams:
        for day in days:
            replay.release(day)
            streams.wait_until_caught_up()


def with_null_keys(messages: DataFrame) -> DataFrame:
    """Set the message keys to null, which makes replay cheaper for jobs that ignore keys."""
    return messages.withColumn("key", lit(None).cast(messages.schema["key"].dataType))


def run_day_by_day(
    build_job: JobBuilder, history_df: DataFrame, arrival_col: str
) -> StreamJob:
    """Run a job with one batch per UTC day of ``arrival_col``, restarting halfway."""
    with Replay(history_df, utc_day(arrival_col)) as replay:
        job = build_job(Workspace.scratch(history_df.sparkSession), replay)
        for days in replay.halves:
            replay_days(job, replay, days)
    return job


def run_with_restart(
    build_job: JobBuilder, history_df: DataFrame, arrival_col: str
) -> Table:
    """Run a job on alternate days of ``arrival_col``, restart it for the rest; return its table."""
    workspace = Workspace.scratch(history_df.sparkSession)
    with Replay.in_two(history_df, get_period_index(arrival_col, DAY)) as replay:
        for days in replay.halves:
            replay.release(*days)
            job = build_job(workspace, replay)
            job.catch_up()
    return job.table


def load(raw_table: AppendTable, messages: DataFrame) -> None:
    """Append recorded messages to a raw table, in enough files for downstream parallelism."""
    with overridden(raw_table.spark, get_file_sizing_settings(messages)):
        raw_table.append(repartition_if_small(messages, "value"))


def load_with_restart(
    job: StreamJob, raw_table: AppendTable, history_df: DataFrame
) -> DataFrame:
    """Load the raw table in two batches split by ``arrived_at``, and run the job after each."""
    arrival_micros = unix_micros("arrived_at")
    earliest, latest = history_df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if earliest is not None:
        in_first_half = col("arrived_at") < timestamp_micros(
            lit((earliest + latest) // 2)
        )
        for condition in (in_first_half, ~in_first_half):
            load(raw_table, history_df.filter(condition))
            job.catch_up()
    return job.table.read()
