"""Shared DuckDB SQL fragments for decoding the recorded sources.

Each package's ``duckdb_sql`` module uses these to express each report's expected output as a single
reference query on an independent engine. The queries read views named after the recorded tables.
Timestamps are returned as timezone-naive UTC values.
"""


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def period_start(timestamp_expr: str, minutes: int | str) -> str:
    """Return SQL for the start of the epoch-aligned time bucket containing a timestamp."""
    return (
        f"time_bucket(to_minutes({minutes}), {timestamp_expr}, TIMESTAMP '1970-01-01')"
    )


def round_money(amount_expr: str, exact_places: int = 6) -> str:
    """Return SQL that rounds an amount half up to two decimal places."""
    return f"round(({amount_expr})::DECIMAL(38, {exact_places}), 2)::DOUBLE"


def valid_date(text_expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd date, yielding null for invalid input."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    matches_format = (
        f"regexp_full_match({text_expr}, '{pattern}') AND {text_expr} >= '0001'"
    )
    return f"if({matches_format}, try_cast({text_expr} AS DATE), NULL)"


def json_of_type(text_expr: str, expected_type: str) -> str:
    """Return SQL that parses JSON, yielding null if it is malformed or not of the expected type."""
    parsed_expr = (
        f"if(json_type({text_expr}) = '{expected_type}', {text_expr}::JSON, NULL)"
    )
    return f"CASE WHEN json_valid({text_expr}) THEN {parsed_expr} END"


def _text_field(name: str) -> str:
    return f"json_extract_string(object, '$.{name}') AS {name}"


def _number_field(name: str) -> str:
    is_number = f"json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, json_extract_string(object, '$.{name}')::DOUBLE, NULL) AS {name}"


_CREATED_TEXT = "json_extract_string(object, '$.CreatedTime')"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_CREATED_TIME = rf"""
    CASE WHEN regexp_full_match({_CREATED_TEXT}, '{_LOCAL_TIME_PATTERN}')
         THEN try_cast({_CREATED_TEXT} AS TIMESTAMP)
         WHEN regexp_full_match({_CREATED_TEXT}, '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
         THEN {to_utc(f"try_cast({_CREATED_TEXT} AS TIMESTAMPTZ)")}
    END AS CreatedTime"""

INVOICE_FIELDS = f"""
    {_text_field("invoice_id")}, {_text_field("customer_id")}, {_number_field("amount")},
    {_text_field("invoice_date")}, {_text_field("due_date")}"""

INVOICES_CTE = rf"""
    invoices AS MATERIALIZED (
        SELECT *, {INVOICE_FIELDS},
               coalesce(regexp_matches(text, '[^ \t\r\n]'), octet_length(msg_value) > 0, false)
                   AS has_value,
               "timestamp"::DATE AS batch_day
        FROM (SELECT *, {json_of_type("text", "OBJECT")} AS object
              FROM (SELECT *, try(decode(msg_key)) AS key, try(decode(msg_value)) AS text,
                           {to_utc("msg_timestamp")} AS "timestamp"
                    FROM invoice_messages
                    WHERE topic = 'invoices')))"""

ARCHIVE_CTE = f"""
    archive AS (
        SELECT msg_value.invoice_id, msg_value.customer_id, msg_value.amount,
               msg_value.invoice_date, msg_value.due_date, {to_utc("msg_timestamp")} AS "timestamp"
        FROM invoice_archive)"""


def _raw_messages_subquery(table: str) -> str:
    return f"""(
        SELECT msg_key AS key, msg_value AS text, {to_utc("arrived_at")} AS arrived_at,
               {to_utc("arrived_at")}::DATE AS batch_day,
               {json_of_type("msg_value", "OBJECT")} AS object
        FROM {table})"""


TRADES_CTE = f"""
    trades AS MATERIALIZED (
        SELECT *, if(Type = 'BUY', Amount, 0) AS Buy, if(Type = 'SELL', Amount, 0) AS Sell,
               {period_start("CreatedTime", 15)} AS start,
               {period_start("CreatedTime", 15)} + INTERVAL 15 MINUTE AS "end"
        FROM (SELECT *, {_CREATED_TIME}, {_text_field("Type")}, {_number_field("Amount")},
                     {_text_field("BrokerCode")}
              FROM {_raw_messages_subquery("trade_messages")}))"""

READINGS_CTE = f"""
    readings AS MATERIALIZED (
        SELECT *, key AS ID, {_CREATED_TIME}, {_number_field("Reading")}
        FROM {_raw_messages_subquery("sensor_messages")})"""

WINDOWED_READINGS_CTE = f"""{READINGS_CTE},
    windowed AS (
        SELECT *, start + INTERVAL 15 MINUTE AS "end"
        FROM (SELECT *, {period_start("CreatedTime", 5)} - to_minutes(unnest([0, 5, 10])) AS start
              FROM readings
              WHERE CreatedTime IS NOT NULL))"""


def daily_watermarks_cte(relation: str) -> str:
    """Return a CTE with the watermark before and after processing each ``batch_day``."""
    return f"""
    watermarks AS (
        SELECT *, lag(next_watermark) OVER (ORDER BY batch_day) AS watermark
        FROM (SELECT batch_day,
                     max(max(CreatedTime)) OVER (ORDER BY batch_day) - INTERVAL 30 MINUTE
                         AS next_watermark
              FROM {relation}
              GROUP BY batch_day))"""
