"""DuckDB reference queries for the invoice reports."""

from weirhouse.plans.duckdb_sql import (
    ARCHIVE_CTE,
    INVOICE_FIELDS,
    INVOICES_CTE,
    json_of_type,
    to_utc,
    valid_date,
)

_FIELDS = "invoice_id, customer_id, amount, invoice_date, due_date"
_TEXT_FIELDS = ("invoice_id", "customer_id", "invoice_date", "due_date")
_TEXT_FIELDS_VALID = " AND ".join(
    f"coalesce(json_type(object, '$.{name}'), 'NULL') IN ('VARCHAR', 'NULL')"
    for name in _TEXT_FIELDS
)

LATEST_FIRST = "ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC"

FILE_ELEMENTS_CTE = f"""
    elements AS (
        SELECT file_name, position, {INVOICE_FIELDS},
               coalesce(json_type(object), 'NULL') = 'OBJECT' AND {_TEXT_FIELDS_VALID}
                   AND coalesce(json_type(object, '$.amount'), 'NULL')
                       IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') AS is_well_typed
        FROM (SELECT file_name, unnest(items) AS object, generate_subscripts(items, 1) AS position
              FROM (SELECT file_name,
                           json_extract({json_of_type("content", "ARRAY")}, '$[*]') AS items
                    FROM invoice_files)))"""

LOADED_FILES = f"""
    WITH {FILE_ELEMENTS_CTE}
    SELECT file_name, position::INTEGER AS position, {_FIELDS} FROM elements"""

# This query and those below omit the message's JSON string because its formatting is unspecified.
EXACTLY_PUBLISHED_INVOICES = f"""
    WITH {FILE_ELEMENTS_CTE}
    SELECT 'invoices' AS topic, coalesce(customer_id, '') AS key,
           coalesce(invoice_id, '') AS invoice_id, coalesce(customer_id, '') AS customer_id,
           coalesce(amount, 0) AS amount, coalesce(invoice_date, '') AS invoice_date,
           coalesce(due_date, '') AS due_date
    FROM elements
    QUALIFY bool_and(is_well_typed) OVER (PARTITION BY file_name)"""


def _last_member(name: str, default: str = "") -> str:
    has_value = f"name = '{name}' AND kind != 'NULL'"
    return f"coalesce(arg_max(member ->> '$', place) FILTER ({has_value}), '{default}')"


PUBLISHED_INVOICES = f"""
    WITH items AS (
        SELECT file_name, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM (SELECT file_name, json_extract({json_of_type("content", "ARRAY")}, '$[*]') AS items
              FROM invoice_files)),
    members AS (
        SELECT file_name, position, if(strlen(key) = length(key), lower(key), key) AS name, member,
               coalesce(json_type(member), 'NULL') AS kind, place
        FROM (SELECT *, unnest(json_keys(item)) AS key, unnest(json_extract(item, '$.*')) AS member,
                     generate_subscripts(json_keys(item), 1) AS place
              FROM items)),
    rejected AS (
        SELECT file_name FROM items WHERE json_type(item) NOT IN ('OBJECT', 'NULL')
        UNION
        SELECT file_name FROM members
        WHERE name IN {_TEXT_FIELDS} AND kind NOT IN ('VARCHAR', 'NULL')
           OR name = 'amount' AND kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
    SELECT 'invoices' AS topic, {_last_member("customer_id")} AS key,
           {_last_member("invoice_id")} AS invoice_id, {_last_member("customer_id")} AS customer_id,
           {_last_member("amount", "0")}::DOUBLE AS amount,
           {_last_member("invoice_date")} AS invoice_date, {_last_member("due_date")} AS due_date
    FROM items LEFT JOIN members USING (file_name, position) ANTI JOIN rejected USING (file_name)
    GROUP BY file_name, position"""

REPUBLISHED_ARCHIVE = f"""
    WITH {ARCHIVE_CTE}
    SELECT customer_id AS key, "timestamp", {_FIELDS}
    FROM archive
    WHERE coalesce({", ".join(_TEXT_FIELDS)}, amount::VARCHAR) IS NOT NULL"""

DELIVERY_STATUS = f"""
    WITH {FILE_ELEMENTS_CTE}, {INVOICES_CTE},
    listed AS (SELECT invoice_id, min(file_name) AS first_file, count(*) AS n_in_files
               FROM elements WHERE invoice_id != '' GROUP BY ALL),
    delivered AS (SELECT invoice_id, count(*) AS n FROM invoices GROUP BY ALL)
    SELECT invoice_id, first_file, n_in_files, coalesce(n, 0) AS n_in_topic,
           CASE WHEN n IS NULL THEN 'missing' WHEN n < n_in_files THEN 'fewer'
                WHEN n = n_in_files THEN 'equal' ELSE 'more' END AS status
    FROM listed LEFT JOIN delivered USING (invoice_id)"""

RAW_MESSAGES = f"""
    SELECT msg_key AS key, msg_value AS value, topic, msg_partition AS "partition",
           msg_offset AS "offset", {to_utc("msg_timestamp")} AS "timestamp",
           timestamp_type AS timestampType
    FROM invoice_messages
    WHERE topic = 'invoices'"""

FLAT_BRONZE = f"""
    WITH {INVOICES_CTE}
    SELECT key, has_value, {_FIELDS}, topic, "timestamp" FROM invoices"""

OFFSETS_PER_RUN = f"""
    WITH {INVOICES_CTE}
    SELECT run_day, msg_partition AS "partition", min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, count(*) AS n_messages
    FROM (SELECT msg_partition, msg_offset,
                 min(batch_day) OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC)
                     AS run_day
          FROM invoices)
    GROUP BY ALL"""

VALIDATION_RESULTS = f"""
    WITH {INVOICES_CTE}
    SELECT msg_partition AS "partition", msg_offset AS "offset", invoice_id,
           CASE WHEN NOT has_value THEN 'no_value'
                WHEN object IS NULL THEN 'not_json'
                WHEN coalesce(invoice_id, '') = '' THEN 'no_invoice_id'
                WHEN coalesce(customer_id, '') = '' THEN 'no_customer'
                WHEN amount IS NULL THEN 'no_amount'
                WHEN {valid_date("invoice_date")} IS NULL THEN 'bad_date'
                WHEN {valid_date("due_date")} IS NULL THEN 'bad_date'
                ELSE 'ok' END AS verdict
    FROM invoices"""

DISTINCT_INVOICES = f"""
    WITH {INVOICES_CTE}
    SELECT DISTINCT {_FIELDS} FROM invoices WHERE invoice_id != ''"""

CURRENT_INVOICES = f"""
    WITH {INVOICES_CTE}
    SELECT {_FIELDS}, "timestamp", count(*) OVER (PARTITION BY invoice_id) AS n_messages
    FROM invoices
    WHERE invoice_id != ''
    QUALIFY row_number() OVER (PARTITION BY invoice_id {LATEST_FIRST}) = 1"""

DAILY_LEDGER = f"""
    WITH {INVOICES_CTE}
    SELECT batch_day, count(*) AS n_messages, count(DISTINCT customer_id) AS n_customers,
           sum(amount) AS total_amount, count(*) AS n_stored
    FROM invoices
    GROUP BY ALL"""

LATEST_PER_KEY = f"""
    WITH {INVOICES_CTE}
    SELECT key, msg_value AS value, msg_partition AS "partition", msg_offset AS "offset",
           "timestamp"
    FROM invoices
    WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_key {LATEST_FIRST}) = 1 AND msg_value IS NOT NULL"""

PARTITION_AUDIT = """
    SELECT topic, msg_partition AS "partition", count(*) AS n_messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) FILTER (msg_offset > previous_offset + 1) AS n_gaps,
           count(*) FILTER (msg_timestamp < previous_time) AS n_time_reversals,
           count(*) - count(msg_value) AS n_null_values,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM (SELECT *, lag(msg_offset) OVER in_order AS previous_offset,
                 lag(msg_timestamp) OVER in_order AS previous_time
          FROM invoice_messages
          WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset))
    GROUP BY ALL"""

CONFIRMED_TRANSFER = f"""
    SELECT 'files' AS origin, count(*) AS n_sent, count(*) AS n_confirmed
    FROM ({PUBLISHED_INVOICES}) HAVING n_sent > 0
    UNION ALL
    SELECT 'topic', count(*) AS n_sent, count(*) FROM ({RAW_MESSAGES}) HAVING n_sent > 0"""

UPGRADED_BRONZE = f"""
    WITH {INVOICES_CTE}
    SELECT msg_partition AS "partition", msg_offset AS "offset",
           if(is_upgraded, 2, 1) AS schema_version, {_FIELDS},
           if(is_upgraded, json_extract_string(object, '$.channel'), NULL) AS channel
    FROM (SELECT *, batch_day > min(batch_day) OVER () AS is_upgraded FROM invoices)"""
