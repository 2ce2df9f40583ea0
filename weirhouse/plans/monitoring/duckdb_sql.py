"""DuckDB reference queries for the monitoring reports."""

from weirhouse.plans.duckdb_sql import INVOICES_CTE, TRADES_CTE, WINDOWED_READINGS_CTE
from weirhouse.schemas import INVOICE_SCHEMA, SENSOR_SCHEMA, TRADE_SCHEMA


def _fields(field_names: list[str]) -> str:
    non_null_count = " + ".join(
        f"({name} IS NOT NULL)::INTEGER" for name in field_names
    )
    return f"object, {field_names} AS expected, {non_null_count} AS n_read"


_FEEDS_CTE = f"""{INVOICES_CTE}, {TRADES_CTE}, {WINDOWED_READINGS_CTE},
    feeds AS (
        SELECT 'invoice' AS feed, msg_key IS NULL AS has_null_key, key AS shuffle_key,
               "timestamp" AS arrived_at, NULL::TIMESTAMP AS CreatedTime, {_fields(INVOICE_SCHEMA.names)}
        FROM invoices
        UNION ALL
        SELECT 'trade', key IS NULL, BrokerCode, arrived_at, CreatedTime, {_fields(TRADE_SCHEMA.names)}
        FROM trades
        UNION ALL
        SELECT 'sensor', key IS NULL, key, arrived_at, CreatedTime, {_fields(SENSOR_SCHEMA.names)}
        FROM readings)"""

DECODE_HEALTH = f"""
    WITH {_FEEDS_CTE}
    SELECT feed, date_trunc('hour', arrived_at) AS hour_start,
           count(*) FILTER (n_read = len(expected)) AS n_complete,
           count(*) FILTER (n_read BETWEEN 1 AND len(expected) - 1) AS n_partial,
           count(*) FILTER (n_read = 0) AS n_unreadable,
           count(*) FILTER (has_null_key) AS n_null_keys
    FROM feeds
    GROUP BY ALL"""

FIELD_DRIFT = f"""
    WITH {_FEEDS_CTE}
    SELECT feed, field_name,
           CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END
               AS json_type,
           count(*) AS n_messages, list_contains(expected, field_name) AS in_schema
    FROM (SELECT feed, expected, unnest(json_keys(object)) AS field_name,
                 unnest(json_type(object, '$.*')) AS kind
          FROM feeds)
    GROUP BY ALL"""

LATENESS_PROFILE = f"""
    WITH {_FEEDS_CTE},
    timed AS (
        SELECT feed, arrived_at, CreatedTime,
               max(CreatedTime) OVER (PARTITION BY feed ORDER BY epoch_us(arrived_at)
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
        FROM feeds
        WHERE CreatedTime IS NOT NULL),
    delays AS (SELECT feed, unnest([1, 5, 15, 30, 60, 360, 1440]) AS delay_minutes
               FROM (VALUES ('trade'), ('sensor')) names(feed))
    SELECT feed, delay_minutes, count(CreatedTime) AS n_rows,
           count(*) FILTER (arrived_at > CreatedTime + to_minutes(delay_minutes)) AS n_slow,
           count(*) FILTER (frontier > CreatedTime + to_minutes(delay_minutes)) AS n_behind
    FROM delays LEFT JOIN timed USING (feed)
    GROUP BY ALL"""

STREAM_REPORT = f"""
    WITH {_FEEDS_CTE}
    SELECT 'invoice-ingestion' AS query_name, 'invoice_bz' AS output_table,
           count(*) AS n_input_rows, count(*) AS n_output_rows, false AS is_active
    FROM invoices
    UNION ALL
    SELECT 'invoice-aggregation', 'invoice_gl', count(*), count(DISTINCT [customer_id]), false
    FROM invoices
    UNION ALL
    SELECT 'trade-summary', 'trade_summary', count(*), count(DISTINCT start), false FROM trades
    UNION ALL
    SELECT 'sensor-summary', 'sensor_summary', count(*),
           (SELECT count(DISTINCT start) FROM windowed), false
    FROM readings"""

PARTITION_KEY_VIOLATIONS = f"""
    WITH {INVOICES_CTE}
    SELECT customer_id, count(*) AS n_messages, count(*) - count(msg_key) AS n_unkeyed,
           count(*) FILTER (msg_key != encode(customer_id)) AS n_miskeyed,
           count(DISTINCT msg_partition) AS n_partitions
    FROM invoices
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING n_unkeyed + n_miskeyed > 0 OR n_partitions > 1"""

DUPLICATE_TRADES = f"""
    WITH {TRADES_CTE}
    SELECT first_day, count(DISTINCT key) AS n_keys, count(*) FILTER (copy > 1) AS n_redeliveries,
           count(*) FILTER (copy = 1) - n_keys AS n_amendments
    FROM (SELECT key, min(batch_day) OVER (PARTITION BY key) AS first_day,
                 row_number() OVER (PARTITION BY key, text) AS copy
          FROM trades
          WHERE key IS NOT NULL)
    GROUP BY first_day"""

# Exact counts for the values that the hot keys report approximates.
EXACT_KEY_COUNTS = f"""
    WITH {_FEEDS_CTE}
    SELECT feed, shuffle_key AS hot_key, count(*) AS exact_rows,
           (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
    FROM feeds
    WHERE shuffle_key IS NOT NULL
    GROUP BY feed, shuffle_key"""
