"""Windowed totals by side for any typed stream, not just trades."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weirhouse.functions.numbers import amount_if
from weirhouse.functions.times import HOUR, QUARTER_HOUR, parse_timestamp
from weirhouse.operators.windows import Windows, aggregate_windows
from weirhouse.sources.base import Source
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace


@dataclass(frozen=True)
class SideTotalsSummary:
    """Sums ``amount`` into a column ``total_<side>`` for each value of ``label`` in ``sides``.

    A ``time`` column without a time zone is windowed in local wall-clock time. A string column
    requires a ``time_pattern``, such as ``yyyy-MM-dd HH:mm:ss``.
    """

    time: str
    label: str
    amount: str
    sides: Sequence[str]
    windows: Windows
    time_pattern: str | None = None

    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or stream to one row per non-empty window, regardless of label."""
        if self.time_pattern:
            df = df.withColumn(
                self.time, parse_timestamp(col(self.time), self.time_pattern)
            )
        totals = (
            F.sum(amount_if(col(self.label), side, col(self.amount))).alias(
                f"total_{side}"
            )
            for side in self.sides
        )
        return aggregate_windows(df, self.time, self.windows, *totals)

    def job(self, workspace: Workspace, source: Source, name: str) -> StreamJob:
        """Build a job that overwrites the table ``name`` with the summary after each batch."""
        table = workspace.replaced_table(
            name, self.summarize(source.read_stream()).schema
        )
        return StreamJob(
            name.replace("_", "-"), source, self.summarize, table, StateSize.SMALL
        )


def events_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream site events into purchase and click totals per hour, sliding every 15 minutes."""
    summary = SideTotalsSummary(
        time="ts",
        label="event_type",
        amount="value",
        sides=["purchase", "click"],
        windows=Windows(size=HOUR, slide=QUARTER_HOUR),
    )
    events = open_recorded_source(spark, data_dir, "events")
    return summary.job(Workspace.scratch(spark), events, "event_summary").run()
