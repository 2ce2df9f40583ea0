"""Per-sensor tables, which are upserted because they are too large to overwrite on each batch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from weirhouse.functions.times import QUARTER_HOUR, add_duration
from weirhouse.operators.projection import drop_null_rows
from weirhouse.operators.ranking import get_latest_per_key
from weirhouse.operators.windows import aggregate_windows
from weirhouse.plans.sensors.feed import (
    READINGS_SCHEMA,
    SENSOR_WINDOWS,
    decode_readings,
    recorded_sensors,
)
from weirhouse.sources.base import Source
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.sessions import SessionUpserter
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

WINDOW_STATS_SCHEMA = (
    "ID string, start timestamp, end timestamp, n_readings bigint, MinReading double, "
    "AvgReading double, MaxReading double"
)
SESSIONS_SCHEMA = "ID string, first_time timestamp, last_time timestamp, n_rows bigint, MaxReading double"


def window_stats(messages: DataFrame) -> DataFrame:
    """Compute the count, minimum, mean and maximum of readings per sensor and sliding window."""
    return aggregate_windows(
        drop_null_rows(decode_readings(messages), "Reading"),
        "CreatedTime",
        SENSOR_WINDOWS,
        count("*").alias("n_readings"),
        F.min("Reading").alias("MinReading"),
        avg("Reading").alias("AvgReading"),
        F.max("Reading").alias("MaxReading"),
        keys=["ID"],
    )


def window_stats_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that upserts changed per-sensor window statistics. Late data is never dropped."""
    table = workspace.upserted_table(
        "sensor_window_stats", WINDOW_STATS_SCHEMA, ["ID", "start"]
    )
    return StreamJob(
        "sensor-window-stats", sensors, window_stats, table, StateSize.LARGE
    )


def newest_readings(messages: DataFrame) -> DataFrame:
    """Return each sensor's latest complete reading by event time.

    ``last_arrival`` is the latest arrival time across all of the sensor's complete readings.
    """
    readings = drop_null_rows(decode_readings(messages), "ID", "CreatedTime", "Reading")
    last_arrival = F.max("arrived_at").alias("last_arrival")
    return get_latest_per_key(
        readings, ["ID"], ["CreatedTime", "Reading"], [], last_arrival
    )


def latest_state_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that upserts the latest reading per sensor. Requires ``arrived_at``."""
    table = workspace.upserted_table(
        "sensor_state", f"{READINGS_SCHEMA}, last_arrival timestamp", ["ID"]
    )
    return StreamJob("sensor-state", sensors, newest_readings, table, StateSize.LARGE)


def flag_silent_sensors(
    state: DataFrame, now: Column, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Add ``is_silent``, which is true if the last arrival is more than ``timeout`` before ``now``.

    The flag is computed at read time because an inactive sensor produces no rows to upsert.
    """
    return state.withColumn("is_silent", add_duration("last_arrival", timeout) < now)


def sessions_job(
    workspace: Workspace, sensors: Source, gap: timedelta = QUARTER_HOUR
) -> StreamJob:
    """Build a job that upserts per-sensor sessions. A late reading may merge two sessions."""
    table = workspace.keyed_table(
        "sensor_sessions", SESSIONS_SCHEMA, ["ID", "first_time"], sorted_by="first_time"
    )
    upserter = SessionUpserter(
        table,
        keys=["ID"],
        time="CreatedTime",
        gap=gap,
        measures=[count("*").alias("n_rows"), F.max("Reading").alias("MaxReading")],
        merged_measures=[
            F.sum("n_rows").alias("n_rows"),
            F.max("MaxReading").alias("MaxReading"),
        ],
    )

    def decode_valid_readings(messages: DataFrame) -> DataFrame:
        return drop_null_rows(decode_readings(messages), "ID", "CreatedTime")

    return StreamJob(
        "sensor-sessions", sensors, decode_valid_readings, table, on_batch=upserter
    )


def sensor_window_stats_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor stream into statistics per sensor and sliding window."""
    return window_stats_job(
        Workspace.scratch(spark), recorded_sensors(spark, data_dir)
    ).run()


def sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading and whether it was inactive when the recording ended."""
    sensors = recorded_sensors(spark, data_dir)
    state = latest_state_job(Workspace.scratch(spark), sensors).run()
    return flag_silent_sensors(
        state, now=sensors.read().agg(F.max("arrived_at")).scalar()
    )


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the sensor stream by sensor ID."""
    return sessions_job(
        Workspace.scratch(spark), recorded_sensors(spark, data_dir)
    ).run()
