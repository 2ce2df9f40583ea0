"""Sliding-window summaries across all sensors. Late readings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, theta_sketch_estimate

from weirhouse.functions.sketches import distinct_sketch
from weirhouse.operators.projection import drop_null_rows
from weirhouse.operators.windows import aggregate_windows
from weirhouse.plans.runs import load_with_restart
from weirhouse.plans.sensors.feed import (
    SENSOR_LATENESS,
    SENSOR_WINDOWS,
    decode_readings,
    raw_sensor_table,
    recorded_sensors,
)
from weirhouse.sinks.csv import read_written_csv_in_order, write_csv
from weirhouse.sources.base import Source
from weirhouse.storage import create_scratch_folder
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

SUMMARY_SCHEMA = "start timestamp, end timestamp, MaxReading double"

# 8,192 hashes per sketch: a standard error of 1.1%.
_SKETCH_PRECISION = 13


def max_readings(messages: DataFrame) -> DataFrame:
    """Compute the maximum reading per sliding window, for a batch or a stream in complete mode."""
    max_reading = F.max("Reading").alias("MaxReading")
    return aggregate_windows(
        decode_readings(messages),
        "CreatedTime",
        SENSOR_WINDOWS,
        max_reading,
        lateness=SENSOR_LATENESS,
    )


def summary_job(workspace: Workspace, sensors: Source | None = None) -> StreamJob:
    """Build a job that overwrites ``sensor_summary`` after each batch.

    The watermark appears in query progress but drops nothing, since complete mode re-emits every
    window; see the ``lateness`` module for jobs that drop late data. If no source is given, the job
    reads the raw sensor table, which it then also creates and resets.
    """
    owned_tables = [] if sensors else [raw_sensor_table(workspace)]
    return StreamJob(
        "sensor-summary",
        sensors or owned_tables[0],
        max_readings,
        workspace.replaced_table("sensor_summary", SUMMARY_SCHEMA),
        StateSize.SMALL,
        side_tables=owned_tables,
    )


def export_summary(messages: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with summary CSVs, sorted by window start in file name order."""
    write_csv(max_readings(messages).orderBy("start"), output_dir)


def peak_holders(messages: DataFrame) -> DataFrame:
    """Return each window's maximum reading with the sensor ID and time of its first occurrence."""
    sort_key = struct(
        (-col("Reading")).alias("depth"), "CreatedTime", col("ID").isNull(), "ID"
    )
    readings = drop_null_rows(decode_readings(messages), "Reading")
    peak = F.min(sort_key).alias("peak")
    peaks = aggregate_windows(readings, "CreatedTime", SENSOR_WINDOWS, peak)
    return peaks.select(
        "start",
        "end",
        (-col("peak.depth")).alias("MaxReading"),
        "peak.ID",
        "peak.CreatedTime",
    )


def peak_holder_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that upserts each window's peak reading and the sensor that reported it."""
    schema = f"{SUMMARY_SCHEMA}, ID string, CreatedTime timestamp"
    table = workspace.upserted_table("sensor_peaks", schema, ["start"])
    return StreamJob("sensor-peaks", sensors, peak_holders, table, StateSize.SMALL)


def active_sensors(messages: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sensors per window, using a fixed-size theta sketch."""
    return aggregate_windows(
        drop_null_rows(decode_readings(messages), "ID"),
        "CreatedTime",
        SENSOR_WINDOWS,
        count("*").alias("n_rows"),
        theta_sketch_estimate(distinct_sketch("ID", _SKETCH_PRECISION)).alias(
            "approx_sensors"
        ),
    )


def active_sensors_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that upserts the approximate distinct sensor count per window."""
    schema = "start timestamp, end timestamp, n_rows bigint, approx_sensors bigint"
    table = workspace.upserted_table("active_sensors", schema, ["start"])
    return StreamJob(
        "active-sensors", sensors, active_sensors, table, StateSize.SKETCHES
    )


def sensor_max_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sensor table into the sliding-window summary, restarting midway."""
    workspace = Workspace.scratch(spark)
    job = summary_job(workspace)
    job.reset()
    messages = recorded_sensors(spark, data_dir).read()
    return load_with_restart(job, raw_sensor_table(workspace), messages)


def sensor_summary_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sliding-window summary as sorted CSV files and read it back with row numbers."""
    output_dir = create_scratch_folder(spark, "sensor-export").path
    export_summary(recorded_sensors(spark, data_dir).read(), output_dir)
    return read_written_csv_in_order(spark, output_dir, SUMMARY_SCHEMA)


def sensor_peak_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor and time of the peak reading in each sliding window of the stream."""
    return peak_holder_job(
        Workspace.scratch(spark), recorded_sensors(spark, data_dir)
    ).run()


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors in each sliding window of the stream."""
    return active_sensors_job(
        Workspace.scratch(spark), recorded_sensors(spark, data_dir)
    ).run()
