"""Spike detection and normal operating ranges for sensors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weirhouse.functions.numbers import to_hundredths
from weirhouse.functions.times import QUARTER_HOUR
from weirhouse.operators.clipping import clip_outliers
from weirhouse.operators.ordered import find_new_highs
from weirhouse.operators.projection import drop_null_rows
from weirhouse.plans.sensors.feed import decode_readings, recorded_sensors


def detect_spikes(
    readings: DataFrame, threshold: float = 20.0, lookback: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return readings more than ``threshold`` above the sensor's maximum in the lookback period.

    ``rise`` is compared after rounding to two decimals, so the prefilter allows a 0.01 tolerance.
    """
    max_per_timestamp = (
        drop_null_rows(readings, "ID", "CreatedTime", "Reading")
        .groupBy("ID", "CreatedTime")
        .agg(F.max("Reading").alias("Reading"))
    )
    return (
        find_new_highs(
            max_per_timestamp,
            ["ID"],
            "CreatedTime",
            "Reading",
            lookback,
            min_rise=threshold - 0.01,
        )
        .withColumn(
            "rise", to_hundredths(col("Reading") - col("prior_max"), exact_places=10)
        )
        .filter(col("rise") > threshold)
    )


def compute_normal_bands(readings: DataFrame) -> DataFrame:
    """Compute each sensor's normal range for alarm limits, excluding spikes and fault codes."""
    return clip_outliers(readings, "ID", "Reading").withColumnsRenamed(
        {"n_values": "n_readings", "n_passes": "n_rounds"}
    )


def sensor_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded readings more than 20 above the sensor's maximum in the prior 15 minutes."""
    return detect_spikes(decode_readings(recorded_sensors(spark, data_dir).read()))


def sensor_normal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal range of every recorded sensor."""
    return compute_normal_bands(
        decode_readings(recorded_sensors(spark, data_dir).read())
    )
