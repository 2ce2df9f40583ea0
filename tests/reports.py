"""Reference SQL for every report expressible in SQL, and the columns that SQL does not cover."""

from weirhouse.plans.customers import duckdb_sql as customer_sql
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
from weirhouse.plans.invoices import duckdb_sql as invoice_sql
from weirhouse.plans.monitoring import duckdb_sql as monitoring_sql
from weirhouse.plans.monitoring import load, payloads, senders, service
from weirhouse.plans.numbers import doubling, quality
from weirhouse.plans.numbers import duckdb_sql as number_sql
from weirhouse.plans.sensors import activity, anomalies, lateness
from weirhouse.plans.sensors import duckdb_sql as sensor_sql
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
from weirhouse.plans.trades import duckdb_sql as trade_sql
from weirhouse.plans.trades import feed as trade_feed
from weirhouse.plans.trades import summary as trade_summary

REPORTS_WITH_SQL = {
    doubling.csv_double_job: number_sql.DOUBLED_DATA_FILES,
    doubling.csv_double_configured_job: number_sql.DOUBLED_CSV_FILES,
    doubling.csv_double_incremental: number_sql.DOUBLED_WITH_FILE_NAMES,
    quality.csv_infer_types: number_sql.FILE_TYPES,
    quality.csv_reject_lines: number_sql.REJECTED_LINES,
    publishing.invoice_file_load: invoice_sql.LOADED_FILES,
    publishing.invoice_publish_job: invoice_sql.PUBLISHED_INVOICES,
    publishing.invoice_delivery_reconcile: invoice_sql.DELIVERY_STATUS,
    transfer.secured_topic_transfer: invoice_sql.CONFIRMED_TRANSFER,
    archive.archive_republish: invoice_sql.REPUBLISHED_ARCHIVE,
    log.invoice_topic_batch_read: invoice_sql.RAW_MESSAGES,
    log.topic_latest_per_key: invoice_sql.LATEST_PER_KEY,
    log.topic_partition_audit: invoice_sql.PARTITION_AUDIT,
    ingestion.invoice_decode_batch: invoice_sql.FLAT_BRONZE,
    ingestion.invoice_bronze_stream: invoice_sql.FLAT_BRONZE,
    ingestion.invoice_scheduled_catch_up: invoice_sql.OFFSETS_PER_RUN,
    cleaning.invoice_validate_quarantine: invoice_sql.VALIDATION_RESULTS,
    cleaning.invoice_dedup_stream: invoice_sql.DISTINCT_INVOICES,
    cleaning.invoice_latest_upsert: invoice_sql.CURRENT_INVOICES,
    ledger.invoice_batch_callback_replay: invoice_sql.DAILY_LEDGER,
    upgrades.invoice_schema_upgrade: invoice_sql.UPGRADED_BRONZE,
    segments.orders_enriched_totals: customer_sql.SEGMENT_TOTALS,
    totals.customer_totals_complete: customer_sql.TOPIC_TOTALS,
    totals.customer_totals_upsert: customer_sql.TOPIC_TOTALS,
    totals.invoice_files_to_totals: customer_sql.FILE_TOTALS,
    totals.totals_upsert_plain_equality: customer_sql.NULL_UNSAFE_TOTALS,
    totals.customer_month_totals_upsert: customer_sql.MONTH_TOTALS,
    totals.top_customers_stream: customer_sql.TOP_CUSTOMERS,
    totals.customer_totals_corrected: customer_sql.CORRECTED_TOTALS,
    history.archive_customer_totals: customer_sql.ARCHIVE_TOTALS,
    history.totals_merge_batch: customer_sql.MERGED_TOTALS,
    history.customer_totals_backfill_then_stream: customer_sql.LIFETIME_TOTALS,
    history.customer_totals_change_feed: customer_sql.DAILY_CHANGES,
    statements.customer_running_total: customer_sql.RUNNING_TOTALS,
    statements.invoice_due_ageing: customer_sql.AGEING,
    trade_feed.trade_decode_sides: trade_sql.DECODED_TRADES,
    trade_feed.trade_type_totals: trade_sql.TYPE_TOTALS,
    trade_feed.trade_table_appends: trade_sql.DAILY_LOADS,
    trade_summary.trade_summary_tumbling: trade_sql.QUARTER_HOUR_SUMMARY,
    trade_summary.trade_summary_reset_rebuild: trade_sql.HOURLY_SUMMARY,
    trade_summary.trade_summary_versions: trade_sql.SUMMARY_VERSIONS,
    trade_summary.trade_summary_watermarked: trade_sql.WATERMARKED_SUMMARY,
    trade_summary.trade_summary_rollup: trade_sql.ROLLUP,
    trade_summary.trade_summary_amended: trade_sql.AMENDED_SUMMARY,
    backfill.trade_summary_backfill: trade_sql.GAP_FILLED_SUMMARY,
    brokers.broker_window_totals: trade_sql.BROKER_TOTALS,
    brokers.broker_net_position: trade_sql.NET_POSITIONS,
    brokers.top_brokers_per_window: trade_sql.TOP_BROKERS,
    recovery.trade_time_recovery: trade_sql.RECOVERED_TIMES,
    round_trips.trade_buy_sell_matches: trade_sql.ROUND_TRIPS,
    forecast.trade_count_forecast: trade_sql.ACTUAL_COUNTS,
    sided.events_window_totals: trade_sql.EVENT_TOTALS,
    sensor_feed.sensor_typed_table: sensor_sql.TYPED_READINGS,
    sensor_summary.sensor_max_sliding: sensor_sql.SLIDING_MAXIMA,
    sensor_summary.sensor_summary_ordered_export: sensor_sql.NUMBERED_MAXIMA,
    sensor_summary.sensor_peak_holder: sensor_sql.PEAK_HOLDERS,
    lateness.sensor_max_drop_late: sensor_sql.MAXIMA_WITHOUT_LATE_ROWS,
    lateness.sensor_max_closed_windows: sensor_sql.CLOSED_WINDOWS,
    lateness.sensor_late_readings: sensor_sql.LATE_READINGS,
    lateness.sensor_watermark_progress: sensor_sql.WATERMARK_PROGRESS,
    lateness.sensor_late_repair: sensor_sql.REPAIRS,
    lateness.sensor_clock_guard: sensor_sql.CLOCK_SKEW_FILTERED_MAXIMA,
    activity.sensor_window_stats_per_id: sensor_sql.WINDOW_STATS,
    activity.sensor_latest_state: sensor_sql.LATEST_STATE,
    activity.sensor_sessions: sensor_sql.SESSIONS,
    anomalies.sensor_spike_alerts: sensor_sql.SPIKES,
    anomalies.sensor_normal_band: sensor_sql.NORMAL_BANDS,
    payloads.feed_decode_health: monitoring_sql.DECODE_HEALTH,
    payloads.payload_field_drift: monitoring_sql.FIELD_DRIFT,
    load.feed_lateness_profile: monitoring_sql.LATENESS_PROFILE,
    senders.invoice_key_audit: monitoring_sql.PARTITION_KEY_VIOLATIONS,
    senders.trade_redelivery_audit: monitoring_sql.DUPLICATE_TRADES,
    service.streams_side_by_side: monitoring_sql.STREAM_REPORT,
}

COLUMNS_NOT_IN_SQL = {
    publishing.invoice_publish_job: ("value",),
    archive.archive_republish: ("value",),
    transfer.secured_topic_transfer: ("bytes_sent", "topic", "transport"),
    forecast.trade_count_forecast: ("forecast",),
}
