"""Registry of reports by name. A report runs a job over a folder of recorded history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirhouse.plans.customers import history, segments, statements, totals
from weirhouse.plans.invoices import (
    archive,
    cleaning,
    ingestion,
    ledger,
    log,
    publishing,
    transfer,
    upgrades,
)
from weirhouse.plans.monitoring import load, payloads, senders, service
from weirhouse.plans.numbers import doubling, quality
from weirhouse.plans.sensors import activity, anomalies, lateness
from weirhouse.plans.sensors import feed as sensor_feed
from weirhouse.plans.sensors import summary as sensor_summary
from weirhouse.plans.trades import (
    backfill,
    brokers,
    forecast,
    recovery,
    round_trips,
    sided,
)
from weirhouse.plans.trades import feed as trade_feed
from weirhouse.plans.trades import summary as trade_summary

Report = Callable[[SparkSession, str], DataFrame]

_REPORTS = (
    # CSV files
    doubling.csv_double_job,
    doubling.csv_double_configured_job,
    doubling.csv_double_incremental,
    quality.csv_infer_types,
    quality.csv_reject_lines,
    # Invoices
    archive.archive_republish,
    cleaning.invoice_validate_quarantine,
    cleaning.invoice_dedup_stream,
    cleaning.invoice_latest_upsert,
    ingestion.invoice_decode_batch,
    ingestion.invoice_bronze_stream,
    ingestion.invoice_scheduled_catch_up,
    ledger.invoice_batch_callback_replay,
    log.invoice_topic_batch_read,
    log.topic_latest_per_key,
    log.topic_partition_audit,
    publishing.invoice_file_load,
    publishing.invoice_publish_job,
    publishing.invoice_delivery_reconcile,
    transfer.secured_topic_transfer,
    upgrades.invoice_schema_upgrade,
    # Customer totals
    segments.orders_enriched_totals,
    history.archive_customer_totals,
    history.totals_merge_batch,
    history.customer_totals_backfill_then_stream,
    history.customer_totals_change_feed,
    statements.customer_running_total,
    statements.invoice_due_ageing,
    statements.billed_customers_approx,
    totals.customer_totals_complete,
    totals.customer_totals_upsert,
    totals.invoice_files_to_totals,
    totals.totals_upsert_plain_equality,
    totals.customer_month_totals_upsert,
    totals.top_customers_stream,
    totals.customer_totals_corrected,
    # Trades
    backfill.trade_summary_backfill,
    brokers.broker_window_totals,
    brokers.broker_net_position,
    brokers.top_brokers_per_window,
    trade_feed.trade_decode_sides,
    trade_feed.trade_type_totals,
    trade_feed.trade_table_appends,
    forecast.trade_count_forecast,
    recovery.trade_time_recovery,
    round_trips.trade_buy_sell_matches,
    sided.events_window_totals,
    trade_summary.trade_summary_tumbling,
    trade_summary.trade_summary_reset_rebuild,
    trade_summary.trade_summary_versions,
    trade_summary.trade_summary_watermarked,
    trade_summary.trade_summary_rollup,
    trade_summary.trade_summary_amended,
    trade_summary.trade_amount_quantiles_approx,
    # Sensors
    activity.sensor_window_stats_per_id,
    activity.sensor_latest_state,
    activity.sensor_sessions,
    anomalies.sensor_spike_alerts,
    anomalies.sensor_normal_band,
    sensor_feed.sensor_typed_table,
    lateness.sensor_max_drop_late,
    lateness.sensor_max_closed_windows,
    lateness.sensor_late_readings,
    lateness.sensor_watermark_progress,
    lateness.sensor_late_repair,
    lateness.sensor_clock_guard,
    sensor_summary.sensor_max_sliding,
    sensor_summary.sensor_summary_ordered_export,
    sensor_summary.sensor_peak_holder,
    sensor_summary.active_sensors_approx,
    # All feeds
    load.feed_lateness_profile,
    load.hot_keys_approx,
    payloads.feed_decode_health,
    payloads.payload_field_drift,
    senders.invoice_key_audit,
    senders.trade_redelivery_audit,
    service.streams_side_by_side,
)

REPORTS: dict[str, Report] = {report.__name__: report for report in _REPORTS}
