"""Build jobs from the workspace, topic and feeds configured for a deployment."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from weirhouse.plans.customers import history, segments, totals
from weirhouse.plans.invoices import cleaning, ingestion, ledger, log, upgrades
from weirhouse.plans.monitoring.feeds import standard_feeds
from weirhouse.plans.monitoring.payloads import decode_health_job
from weirhouse.plans.numbers import doubling
from weirhouse.plans.sensors import activity, lateness
from weirhouse.plans.sensors import summary as sensor_summary
from weirhouse.plans.sensors.feed import raw_sensor_table, typed_table_job
from weirhouse.plans.trades import brokers, recovery, round_trips
from weirhouse.plans.trades import summary as trade_summary
from weirhouse.plans.trades.feed import raw_trade_table
from weirhouse.settings import SettingsError, parse_section
from weirhouse.sources.base import ArrivalTimeSource, CatalogSource, Source
from weirhouse.sources.csv import CsvFileSource
from weirhouse.sources.topics import Topic, TopicSettings, open_topic
from weirhouse.streaming.group import StreamGroup
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace


@dataclass(frozen=True)
class WorkspaceSettings:
    """Shared storage root and catalog database for tables and checkpoints."""

    root: str
    database: str = "weirhouse"
    table_format: str = "parquet"


@dataclass(frozen=True)
class InputSettings:
    """Input sources other than the topic.

    ``trades`` and ``sensors`` are catalog tables with ``key`` and ``value`` columns; if unset, the
    workspace's raw tables are used. ``archive`` is a catalog table of historical bronze rows, and
    ``numbers`` is the landing path or glob for CSV files. ``orders`` is a growing catalog table,
    and ``customers`` and ``nations`` are its dimension tables.
    """

    trades: str | None = None
    sensors: str | None = None
    archive: str | None = None
    numbers: str | None = None
    orders: str | None = None
    customers: str | None = None
    nations: str | None = None

    def required(self, name: str) -> str:
        """Return a required setting, raising ``SettingsError`` if it is unset or empty."""
        if not getattr(self, name):
            raise SettingsError(f"InputSettings: {name} is missing")
        return getattr(self, name)


@dataclass(frozen=True)
class TotalsSettings:
    """Write mode for totals: ``upsert`` the customers in each batch or ``replace`` all rows."""

    mode: str = "upsert"

    def __post_init__(self):
        if self.mode not in ("upsert", "replace"):
            raise SettingsError("the mode of the totals must be upsert or replace")


@dataclass(frozen=True)
class PayloadSettings:
    """Producer schema and format changes, given as semicolon-separated lists.

    ``invoice_upgrades`` holds the DDL for the fields added in each later invoice schema version.
    ``time_patterns`` holds the trade timestamp formats accepted in addition to the standard one.
    """

    invoice_upgrades: str = ""
    time_patterns: str = ""

    def listed(self, name: str) -> list[str]:
        """Split the named setting on semicolons into trimmed, non-empty entries."""
        return [
            entry.strip() for entry in getattr(self, name).split(";") if entry.strip()
        ]


class Application:
    """A configured deployment. Each settings section is validated only when a job needs it."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, Mapping[str, Any]]):
        self.spark = spark
        self._settings = settings

    def section[T](self, name: str, settings_cls: type[T]) -> T:
        """Parse a settings section and validate it against its dataclass."""
        return parse_section(settings_cls, self._settings.get(name, {}))

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace that stores tables and checkpoints."""
        settings = self.section("workspace", WorkspaceSettings)
        return Workspace(
            self.spark, settings.root, settings.database, settings.table_format
        )

    @cached_property
    def inputs(self) -> InputSettings:
        """The input tables and paths populated by upstream systems."""
        return self.section("inputs", InputSettings)

    @property
    def upserts_totals(self) -> bool:
        """Whether ``invoice_gl`` is upserted rather than replaced."""
        return self.section("totals", TotalsSettings).mode == "upsert"

    @property
    def time_patterns(self) -> list[str]:
        """All accepted trade timestamp formats."""
        extra_patterns = self.section("payloads", PayloadSettings).listed(
            "time_patterns"
        )
        return [recovery.STANDARD_FORMAT, *extra_patterns]

    @property
    def invoices(self) -> Topic:
        """The invoice topic."""
        return open_topic(self.spark, self.section("topic", TopicSettings))

    @property
    def trades(self) -> Source:
        """Raw trade messages with their arrival time."""
        return ArrivalTimeSource(
            self.table(self.inputs.trades) or raw_trade_table(self.workspace)
        )

    @property
    def sensors(self) -> Source:
        """Raw sensor messages with their arrival time."""
        return ArrivalTimeSource(
            self.table(self.inputs.sensors) or raw_sensor_table(self.workspace)
        )

    def table(self, name: str | None) -> Source | None:
        """Return a source for the named catalog table, or ``None`` if no name is given."""
        return CatalogSource(self.spark, name) if name else None

    def streams(self, names: Sequence[str]) -> StreamGroup:
        """Build the named ``STREAMS`` in dependency order, without starting them."""
        if unknown := sorted(set(names) - set(STREAMS)):
            raise SettingsError(f"there is no stream named {', '.join(unknown)}")
        return StreamGroup(
            [build_job(self) for name, build_job in STREAMS.items() if name in names]
        )


JobFactory = Callable[[Application], StreamJob]


def _make_job_factory(
    feed_name: str, build_job: Callable[[Workspace, Source], StreamJob]
) -> JobFactory:
    return lambda app: build_job(app.workspace, getattr(app, feed_name))


def _build_incremental_doubling_job(app: Application) -> StreamJob:
    path = app.inputs.required("numbers")
    source = CsvFileSource(
        app.spark, path, doubling.INTEGER_SCHEMA, with_file_name=True
    )
    return doubling.incremental_doubling_job(app.workspace, source)


def _build_scheduled_ingestion_job(app: Application) -> StreamJob:
    return ingestion.scheduled_ingestion_job(
        app.workspace, app.invoices, datetime.now(UTC).date()
    )


def _build_upgradable_ingestion_job(app: Application) -> StreamJob:
    schema_upgrades = app.section("payloads", PayloadSettings).listed(
        "invoice_upgrades"
    )
    return upgrades.upgradable_ingestion_job(
        app.workspace, app.invoices, schema_upgrades
    )


def _build_order_enrichment_job(app: Application) -> StreamJob:
    tables = (
        app.table(app.inputs.required(name))
        for name in ("orders", "customers", "nations")
    )
    return segments.enrichment_job(app.workspace, *tables)


def _build_trade_typing_job(app: Application) -> StreamJob:
    return recovery.trade_parsing_job(app.workspace, app.trades, app.time_patterns)


def _build_aggregation_job(app: Application) -> StreamJob:
    return totals.aggregation_job(app.workspace, app.upserts_totals)


def _build_lifetime_totals_job(app: Application) -> StreamJob:
    archive_df = app.spark.table(app.inputs.required("archive"))
    return history.continued_totals_job(app.workspace, app.invoices, archive_df)


def _build_trade_summary_job(app: Application) -> StreamJob:
    return trade_summary.summary_job(app.workspace, app.table(app.inputs.trades))


def _build_sensor_summary_job(app: Application) -> StreamJob:
    return sensor_summary.summary_job(app.workspace, app.table(app.inputs.sensors))


def _build_feed_health_job(app: Application) -> StreamJob:
    return decode_health_job(
        app.workspace, standard_feeds(app.invoices, app.trades, app.sensors)
    )


STREAMS: dict[str, JobFactory] = {
    "incremental-doubling": _build_incremental_doubling_job,
    "invoice-ingestion": _make_job_factory("invoices", ingestion.ingestion_job),
    "invoice-scheduled-ingestion": _build_scheduled_ingestion_job,
    "invoice-upgradable-ingestion": _build_upgradable_ingestion_job,
    "invoice-aggregation": _build_aggregation_job,
    "invoice-plain-aggregation": _make_job_factory(
        "invoices", totals.plain_equality_totals_job
    ),
    "invoice-validation": _make_job_factory("invoices", cleaning.validation_job),
    "invoice-deduplication": _make_job_factory("invoices", cleaning.deduplication_job),
    "invoice-current": _make_job_factory("invoices", cleaning.current_invoices_job),
    "invoice-ledger": _make_job_factory("invoices", ledger.ledger_job),
    "topic-mirror": _make_job_factory("invoices", log.mirror_job),
    "customer-months": _make_job_factory("invoices", totals.month_totals_job),
    "customer-corrections": _make_job_factory("invoices", totals.corrected_totals_job),
    "customer-changes": _make_job_factory("invoices", history.change_feed_job),
    "customer-lifetime": _build_lifetime_totals_job,
    "top-customers": _make_job_factory("invoices", totals.top_customers_job),
    "order-enrichment": _build_order_enrichment_job,
    "segment-totals": lambda app: segments.segment_totals_job(app.workspace),
    "trade-typing": _build_trade_typing_job,
    "trade-summary": _build_trade_summary_job,
    "trade-summary-watermarked": _make_job_factory(
        "trades", trade_summary.watermarked_summary_job
    ),
    "trade-rollup": _make_job_factory("trades", trade_summary.rollup_job),
    "trade-amendments": _make_job_factory("trades", trade_summary.amended_summary_job),
    "trade-sizes": _make_job_factory("trades", trade_summary.quantiles_job),
    "broker-totals": _make_job_factory("trades", brokers.broker_totals_job),
    "round-trips": _make_job_factory("trades", round_trips.round_trip_job),
    "sensor-summary": _build_sensor_summary_job,
    "sensor-summary-live": _make_job_factory("sensors", lateness.audited_drop_late_job),
    "sensor-summary-closed": _make_job_factory("sensors", lateness.closed_windows_job),
    "sensor-summary-guarded": _make_job_factory(
        "sensors", lateness.guarded_summary_job
    ),
    "sensor-quarantine": _make_job_factory("sensors", lateness.clock_quarantine_job),
    "sensor-typing": _make_job_factory("sensors", typed_table_job),
    "sensor-peaks": _make_job_factory("sensors", sensor_summary.peak_holder_job),
    "sensor-window-stats": _make_job_factory("sensors", activity.window_stats_job),
    "sensor-state": _make_job_factory("sensors", activity.latest_state_job),
    "sensor-sessions": _make_job_factory("sensors", activity.sessions_job),
    "active-sensors": _make_job_factory("sensors", sensor_summary.active_sensors_job),
    "feed-health": _build_feed_health_job,
}
