"""Audit late data and watermark progress from within a windowed streaming query.

Spark reports how many rows a watermark dropped, but not which ones. To identify them, the query
emits its input rows alongside its updated windows, and each batch is checked against the watermark
in Spark's offset log.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from weirhouse.functions.times import MILLISECOND, floor_timestamp, to_micros, utc_day
from weirhouse.operators.windows import Windows
from weirhouse.sinks.logs import BatchLog
from weirhouse.storage import Folder
from weirhouse.streaming.batches import cached
from weirhouse.workspace import UpsertedTable

PROGRESS_SCHEMA = (
    "batch_day date, watermark timestamp, n_rows bigint, n_untimed bigint, n_lost bigint, "
    "n_open_windows bigint"
)


def read_batch_watermark(checkpoint: Folder, batch_id: int) -> int | None:
    """Return the watermark used to run or replay a batch, in microseconds, or None if unset."""
    _, metadata, *_ = (checkpoint / "offsets" / str(batch_id)).lines()
    return json.loads(metadata)["batchWatermarkMs"] * to_micros(MILLISECOND) or None


@dataclass(frozen=True)
class WatermarkAudit:
    """Writes each ``with_input`` batch to the ``summary``, ``late`` and ``progress`` tables.

    Input rows need ``arrived_at`` and the event-time column named by ``time``. Rows that fall in a
    closed window go to ``late``, which may also store their ``watermark`` and ``windows_missed``.
    """

    summary: UpsertedTable
    late: BatchLog
    progress: BatchLog
    time: str
    windows: Windows
    lateness: timedelta

    def __post_init__(self):
        if self.windows.size % self.windows.slide:
            raise ValueError("the window size must be a multiple of the slide")

    @staticmethod
    def with_input(summary_df: DataFrame, input_df: DataFrame) -> DataFrame:
        """Union the updated window aggregates and their input rows into a single stream."""
        windows_df = summary_df.select(struct("*").alias("window"))
        return windows_df.unionByName(input_df, allowMissingColumns=True)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = read_batch_watermark(self.summary.checkpoint, batch_id)
        observation = Observation()
        is_window = col("window").isNotNull()
        is_late = col("windows_missed") > 0
        annotated_df = batch_df.withColumns(
            {
                "watermark": _micros_to_timestamp(watermark),
                "windows_missed": self._windows_missed(watermark),
            }
        )
        with cached(
            annotated_df.observe(observation, *self._measures()).filter(
                is_window | is_late
            )
        ) as output_df:
            self.summary.write(output_df.filter(is_window).select("window.*"), batch_id)
            self.late.write(output_df.filter(is_late), batch_id)
        self.progress.write(self._progress(observation.get, watermark), batch_id)

    def _windows_missed(self, watermark: int | None) -> Column:
        """Count how many of a row's windows the watermark has already closed.

        The windows end one slide apart, starting at the end of the row's own slide interval.
        """
        size = self.windows.size
        slide = self.windows.slide
        lag_micros = lit(watermark).cast("bigint") - unix_micros(
            floor_timestamp(self.time, slide)
        )
        elapsed_slides = call_function("div", lag_micros, lit(to_micros(slide)))
        return least(greatest(elapsed_slides, lit(0)), lit(size // slide)).cast("int")

    def _measures(self) -> list[Column]:
        is_input_row = col("window").isNull()
        n_windows = self.windows.size // self.windows.slide
        return [
            F.max(unix_micros("arrived_at")).alias("last_arrival"),
            F.max(unix_micros(self.time) - to_micros(self.lateness)).alias(
                "next_watermark"
            ),
            count_if(is_input_row).alias("n_rows"),
            count_if(is_input_row & col(self.time).isNull()).alias("n_untimed"),
            count_if(col("windows_missed") == n_windows).alias("n_lost"),
        ]

    def _progress(
        self, metrics: Mapping[str, int | None], watermark: int | None
    ) -> DataFrame:
        next_watermark = greatest(
            _micros_to_timestamp(watermark),
            _micros_to_timestamp(metrics["next_watermark"]),
        )
        count_cols = ("n_rows", "n_untimed", "n_lost")
        return (
            self.summary.read()
            .filter(col("end") > next_watermark)
            .agg(
                utc_day(_micros_to_timestamp(metrics["last_arrival"])).alias(
                    "batch_day"
                ),
                _micros_to_timestamp(watermark).alias("watermark"),
                *(lit(metrics[name]).cast("bigint").alias(name) for name in count_cols),
                count("*").alias("n_open_windows"),
            )
        )


def _micros_to_timestamp(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("bigint"))
