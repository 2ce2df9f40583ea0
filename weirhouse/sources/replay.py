"""Replay historical data through a streaming job in the batches in which it originally arrived.

Batch boundaries determine which rows a watermark drops and what a table contains on a given day.
A replay reproduces these results by running the real job over the recorded days.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_date

from weirhouse.operators.parallelism import (
    get_file_sizing_settings,
    repartition_if_small,
)
from weirhouse.schemas import RAW_PARQUET_OPTIONS
from weirhouse.session import overridden
from weirhouse.storage import create_scratch_folder

_REPLAY_DAY_COLUMN = "replay_day"
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()

# Recorded data is roughly in arrival order, so each task writes few days and can skip the sort.
_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class Replay:
    """A source that stages recorded rows and releases them to readers by day.

    The rows are copied once, unchanged, and partitioned by day. Releasing a day moves its partition
    into the directory that streams watch, so it arrives as one batch. Like checkpointing, this
    requires a file system with atomic renames. Use as a context manager to clean up the copy.
    """

    def __init__(self, rows: DataFrame, date_col: Column, spread_by: str = "value"):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_folder(self._spark, "replay")
        self._released = (self._folder / "released").make()

        staging_dir = self._folder / "held"
        dated_df = repartition_if_small(rows, spread_by).withColumn(
            _REPLAY_DAY_COLUMN, unix_date(date_col)
        )
        with overridden(self._spark, _COPY_SETTINGS | get_file_sizing_settings(rows)):
            dated_df.write.options(**RAW_PARQUET_OPTIONS).parquet(
                staging_dir.path, partitionBy=_REPLAY_DAY_COLUMN
            )
        self._held = {
            date.fromordinal(
                _EPOCH_ORDINAL + int(name.removeprefix(f"{_REPLAY_DAY_COLUMN}="))
            ): staging_dir
            / name
            for name in staging_dir.names()
            if name.startswith(_REPLAY_DAY_COLUMN)
        }
        self.days = sorted(self._held)

    @classmethod
    def in_two(
        cls, rows: DataFrame, split_col: Column, spread_by: str = "value"
    ) -> Replay:
        """Split rows into two days by the parity of ``split_col``, for order-independent jobs."""
        return cls(
            rows, date_from_unix_date(pmod(split_col, lit(2)).cast("int")), spread_by
        )

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    @property
    def halves(self) -> tuple[list[date], list[date]]:
        """The replay days, split into an earlier and a later half."""
        midpoint = len(self.days) // 2
        return self.days[:midpoint], self.days[midpoint:]

    def release(self, *days: date) -> None:
        """Make the rows for the given days visible to readers."""
        for day in days:
            self._held.pop(day).rename(self._released / day.isoformat())

    def day_by_day(self) -> Iterator[date]:
        """Release and yield one day at a time, in chronological order."""
        for day in self.days:
            self.release(day)
            yield day

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._released.path, recursiveFileLookup=True)

    def read_stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._released.path, recursiveFileLookup=True)
