"""Sliding-window sensor maxima with a watermark to bound state, plus late data handling.

A batch's watermark is the latest ``CreatedTime`` of all earlier batches minus the allowed lateness.
A reading contributes only to those of its windows that end after the watermark.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from weirhouse.functions.times import add_duration, utc_day
from weirhouse.operators.decoding import decode_messages
from weirhouse.operators.windows import aggregate_windows
from weirhouse.plans.runs import JobBuilder, replay_days, run_day_by_day, with_null_keys
from weirhouse.plans.sensors.feed import (
    READINGS_SCHEMA,
    SENSOR_LATENESS,
    SENSOR_WINDOWS,
    decode_readings,
    recorded_sensors,
)
from weirhouse.schemas import SENSOR_SCHEMA
from weirhouse.sinks.table import Table
from weirhouse.sources.base import Source
from weirhouse.sources.replay import Replay
from weirhouse.storage import materialize
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.streaming.watermarks import PROGRESS_SCHEMA, WatermarkAudit
from weirhouse.workspace import UpsertedTable, Workspace

COUNTED_SUMMARY_SCHEMA = (
    "start timestamp, end timestamp, n_rows bigint, MaxReading double"
)
MAX_CLOCK_SKEW = timedelta(minutes=5)


def compute_counts_and_maxima(readings: DataFrame) -> DataFrame:
    """Compute the row count and maximum reading per window. Batch queries drop no late rows."""
    measures = count("*").alias("n_rows"), F.max("Reading").alias("MaxReading")
    return aggregate_windows(
        readings, "CreatedTime", SENSOR_WINDOWS, *measures, lateness=SENSOR_LATENESS
    )


def drop_late_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that upserts changed windows and evicts closed windows from state."""
    table = workspace.upserted_table(
        "sensor_summary_live", COUNTED_SUMMARY_SCHEMA, ["start"]
    )
    return _watermarked_job("sensor-summary-live", sensors, decode_readings, table)


def audited_drop_late_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a ``drop_late_job`` that also audits dropped readings. Requires ``arrived_at``.

    Its side tables are ``sensor_late``, with the readings dropped from at least one window, and
    ``sensor_progress``, with each batch's input rows, watermark, dropped rows and open windows.
    """
    job = drop_late_job(workspace, sensors)
    late_log = workspace.batch_log(
        "sensor_late",
        f"{READINGS_SCHEMA}, arrived_at timestamp, watermark timestamp, windows_missed int",
    )
    progress_log = workspace.batch_log("sensor_progress", PROGRESS_SCHEMA)
    audit = WatermarkAudit(
        job.table,
        late_log,
        progress_log,
        "CreatedTime",
        SENSOR_WINDOWS,
        SENSOR_LATENESS,
    )

    def with_readings(messages: DataFrame) -> DataFrame:
        return audit.with_input(job.transform(messages), decode_readings(messages))

    return replace(
        job,
        transform=with_readings,
        on_batch=audit,
        side_tables=[late_log, progress_log],
    )


def closed_windows_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that appends each closed window once, for consumers that can't handle updates."""
    table = workspace.append_table("sensor_summary_closed", COUNTED_SUMMARY_SCHEMA)
    return _watermarked_job("sensor-summary-closed", sensors, decode_readings, table)


def guarded_summary_job(
    workspace: Workspace, sensors: Source, max_skew: timedelta = MAX_CLOCK_SKEW
) -> StreamJob:
    """Build a job like ``drop_late_job`` that also filters out future-dated readings.

    Readings timestamped more than ``max_skew`` after ``arrived_at`` are dropped. Otherwise, a
    single fast clock would advance the watermark and make every on-time reading late.
    """

    def decode_valid_readings(messages: DataFrame) -> DataFrame:
        return decode_readings(messages).filter(
            ~_exceeds_clock_skew(col("CreatedTime"), max_skew)
        )

    table = workspace.upserted_table(
        "sensor_summary_guarded", COUNTED_SUMMARY_SCHEMA, ["start"]
    )
    return _watermarked_job(
        "sensor-summary-guarded", sensors, decode_valid_readings, table
    )


def clock_quarantine_job(
    workspace: Workspace, sensors: Source, max_skew: timedelta = MAX_CLOCK_SKEW
) -> StreamJob:
    """Build a job that quarantines the raw messages ``guarded_summary_job`` filters out."""

    def select_future_dated(messages: DataFrame) -> DataFrame:
        decoded = decode_messages(messages, SENSOR_SCHEMA, keep_as="raw")
        future_dated = decoded.filter(
            _exceeds_clock_skew(col("value.CreatedTime"), max_skew)
        )
        return future_dated.select("raw.*", "arrived_at")

    schema = "key string, value string, arrived_at timestamp"
    table = workspace.append_table("sensor_quarantine", schema)
    return StreamJob("sensor-quarantine", sensors, select_future_dated, table)


def repair_summary(summary_table: UpsertedTable, messages: DataFrame) -> DataFrame:
    """Upsert and return windows that are missing or have a wrong maximum due to dropped readings.

    Run this in the application that owns the summary's stream, or while that stream is stopped.
    """
    existing_windows = summary_table.read().select(
        "start", col("MaxReading").alias("streamed_max"), lit("updated").alias("action")
    )
    repairs = (
        compute_counts_and_maxima(decode_readings(messages))
        .join(existing_windows, "start", "left")
        .filter(
            col("action").isNull() | ~col("streamed_max").eqNullSafe(col("MaxReading"))
        )
        .fillna("inserted", ["action"])
    )
    repairs = materialize(repairs, "repairs")
    summary_table.write(repairs.select(summary_table.schema.names))
    return repairs.select("start", "end", "action", "streamed_max", "MaxReading")


def _exceeds_clock_skew(event_time: Column, max_skew: timedelta) -> Column:
    return coalesce(event_time > add_duration("arrived_at", max_skew), lit(False))


def _watermarked_job(
    name: str, sensors: Source, decode: Callable[[DataFrame], DataFrame], table: Table
) -> StreamJob:
    def summarize(messages: DataFrame) -> DataFrame:
        return compute_counts_and_maxima(decode(messages))

    return StreamJob(name, sensors, summarize, table, StateSize.SMALL, watermarked=True)


def _run_daily(build_job: JobBuilder, spark: SparkSession, data_dir: str) -> Table:
    messages = with_null_keys(recorded_sensors(spark, data_dir).read())
    return run_day_by_day(build_job, messages, "arrived_at").table


def _audit_daily(spark: SparkSession, data_dir: str) -> Sequence[Table]:
    messages = recorded_sensors(spark, data_dir).read()
    return run_day_by_day(audited_drop_late_job, messages, "arrived_at").side_tables


def sensor_max_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in daily batches into the watermarked summary, dropping late data."""
    return _run_daily(drop_late_job, spark, data_dir).read()


def sensor_max_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in daily batches and return the windows closed by the watermark."""
    return _run_daily(closed_windows_job, spark, data_dir).read()


def sensor_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in daily batches and return those too late for at least one window."""
    late_log, _ = _audit_daily(spark, data_dir)
    return late_log.read()


def sensor_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in daily batches and return the watermark progress for each batch."""
    _, progress_log = _audit_daily(spark, data_dir)
    return progress_log.read()


def sensor_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in daily batches, then repair the summary from the full dataset."""
    summary_table = _run_daily(drop_late_job, spark, data_dir)
    return repair_summary(summary_table, recorded_sensors(spark, data_dir).read())


def sensor_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in daily batches into the summary, quarantining future-dated readings."""
    workspace = Workspace.scratch(spark)
    with Replay(
        recorded_sensors(spark, data_dir).read(), utc_day("arrived_at")
    ) as sensors:
        summary_job = guarded_summary_job(workspace, sensors)
        replay_days(summary_job, sensors, sensors.days)
        clock_quarantine_job(workspace, sensors).catch_up()
    return summary_job.table.read()
