"""Sensor ingestion: the raw table, message decoding and the typed readings table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.times import utc_day
from weirhouse.operators.decoding import decode_messages, flatten_value
from weirhouse.operators.windows import Windows
from weirhouse.plans.runs import run_with_restart
from weirhouse.schemas import SENSOR_SCHEMA
from weirhouse.sinks.table import AppendTable
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import RecordedSource, open_recorded_source
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

SENSOR_WINDOWS = Windows(size=timedelta(minutes=15), slide=timedelta(minutes=5))
SENSOR_LATENESS = timedelta(minutes=30)

READINGS_SCHEMA = "ID string, CreatedTime timestamp, Reading double"


def recorded_sensors(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Return a source for the raw sensor messages recorded in ``data_dir``."""
    return open_recorded_source(spark, data_dir, "sensor_messages")


def raw_sensor_table(workspace: Workspace) -> AppendTable:
    """Return the raw table that loaders append sensor messages to."""
    return workspace.raw_table("sensor_raw")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value into ``ID``, ``CreatedTime`` and ``Reading``."""
    return flatten_value(decode_messages(messages, SENSOR_SCHEMA)).withColumnRenamed(
        "key", "ID"
    )


def typed_table_job(workspace: Workspace, sensors: Source) -> StreamJob:
    """Build a job that appends every message to a typed table partitioned by ``reading_day``.

    Faulty clocks spread a few rows over many partitions, so every task would write a small file to
    each. The rebalance hint coalesces those rows and splits skewed partitions across tasks.
    """

    def to_typed_readings(messages: DataFrame) -> DataFrame:
        readings = decode_readings(messages.select("key", "value"))
        readings_with_day = readings.withColumn("reading_day", utc_day("CreatedTime"))
        return readings_with_day.hint("rebalance", "reading_day")

    schema = f"{READINGS_SCHEMA}, reading_day date"
    table = workspace.append_table(
        "sensor_readings", schema, partition_by=["reading_day"]
    )
    return StreamJob("sensor-typing", sensors, to_typed_readings, table)


def sensor_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded sensor messages into the typed table, restarting midway."""
    messages = recorded_sensors(spark, data_dir).read()
    return run_with_restart(typed_table_job, messages, "arrived_at").read()
