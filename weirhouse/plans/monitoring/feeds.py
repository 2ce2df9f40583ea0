"""Combine the three feeds into one source so that a single job can monitor them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from weirhouse.plans.invoices.ingestion import recorded_topic
from weirhouse.plans.sensors.feed import recorded_sensors
from weirhouse.plans.trades.feed import recorded_trades
from weirhouse.schemas import INVOICE_SCHEMA, SENSOR_SCHEMA, TRADE_SCHEMA
from weirhouse.sources.base import Source


@dataclass(frozen=True)
class Feed:
    """A source of JSON messages.

    ``arrival`` is the name of the arrival timestamp column. ``grouped_by`` is the payload field
    that the feed's jobs use as their shuffle key, or ``None`` for the message key.
    """

    name: str
    source: Source
    schema: StructType
    arrival: str = "arrived_at"
    grouped_by: str | None = None


@dataclass(frozen=True)
class FeedUnion:
    """A source that applies ``measure`` to each feed and unions the results, tagged by ``feed``."""

    feeds: Sequence[Feed]
    measure: Callable[[Feed, DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self._union(lambda source: source.read())

    def read_stream(self) -> DataFrame:
        return self._union(lambda source: source.read_stream())

    def _union(self, read_source: Callable[[Source], DataFrame]) -> DataFrame:
        dfs = (
            self.measure(feed, read_source(feed.source)).select(
                lit(feed.name).alias("feed"), "*"
            )
            for feed in self.feeds
        )
        return reduce(DataFrame.unionByName, dfs)


def standard_feeds(invoices: Source, trades: Source, sensors: Source) -> list[Feed]:
    """Build the invoice, trade and sensor feeds from the given sources."""
    return [
        Feed("invoice", invoices, INVOICE_SCHEMA, arrival="timestamp"),
        Feed("trade", trades, TRADE_SCHEMA, grouped_by="BrokerCode"),
        Feed("sensor", sensors, SENSOR_SCHEMA),
    ]


def recorded_sources(
    spark: SparkSession, data_dir: str
) -> tuple[Source, Source, Source]:
    """Return the recorded invoice, trade and sensor sources."""
    return (
        recorded_topic(spark, data_dir),
        recorded_trades(spark, data_dir),
        recorded_sensors(spark, data_dir),
    )


def recorded_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    """Return the three feeds backed by the recorded data in ``data_dir``."""
    return standard_feeds(*recorded_sources(spark, data_dir))
