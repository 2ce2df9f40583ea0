"""DuckDB reference queries for the expected results of the customer reports."""

from weirhouse.plans.duckdb_sql import (
    ARCHIVE_CTE,
    INVOICES_CTE,
    round_money,
    valid_date,
)
from weirhouse.plans.invoices.duckdb_sql import (
    CURRENT_INVOICES,
    EXACTLY_PUBLISHED_INVOICES,
)

TOPIC_TOTALS = f"""
    WITH {INVOICES_CTE}
    SELECT customer_id, sum(amount) AS total_amount FROM invoices GROUP BY ALL"""

FILE_TOTALS = f"""
    SELECT customer_id, sum(amount) AS total_amount
    FROM ({EXACTLY_PUBLISHED_INVOICES})
    GROUP BY ALL"""

MONTH_TOTALS = f"""
    WITH {INVOICES_CTE}
    SELECT customer_id, date_trunc('month', {valid_date("invoice_date")})::DATE AS invoice_month,
           count(*) AS n_messages, sum(amount) AS total_amount
    FROM invoices
    GROUP BY ALL"""

TOP_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY total_amount DESC, customer_id)::INTEGER AS place, *
    FROM (SELECT customer_id, {round_money("total_amount")} AS total_amount FROM ({TOPIC_TOTALS}))
    WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL
    QUALIFY place <= 100"""

CORRECTED_TOTALS = f"""
    SELECT customer_id, count(*) AS n_invoices, sum(amount) AS total_amount
    FROM ({CURRENT_INVOICES})
    GROUP BY ALL"""

DAILY_CHANGES = f"""
    WITH {INVOICES_CTE}
    SELECT batch_day, customer_id, if(row_number() OVER by_day = 1, 'insert', 'update') AS change,
           sum(added) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS previous_total,
           sum(added) OVER by_day AS total_amount
    FROM (SELECT batch_day, customer_id, sum(amount) AS added FROM invoices GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY batch_day)"""

NULL_UNSAFE_TOTALS = f"""
    SELECT * FROM ({TOPIC_TOTALS}) WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, total_amount FROM ({DAILY_CHANGES}) WHERE customer_id IS NULL"""

ARCHIVE_TOTALS = f"""
    WITH {ARCHIVE_CTE}
    SELECT customer_id, count(*) AS n_rows, count(amount) AS n_amounts,
           sum(amount) AS total_amount, max(amount) AS max_amount
    FROM archive
    GROUP BY ALL"""

MERGED_TOTALS = f"""
    SELECT if(is_stored, stored.customer_id, fresh.customer_id) AS customer_id,
           if(n_rows IS NULL, stored.total_amount, fresh.total_amount) AS total_amount,
           CASE WHEN n_rows IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END
               AS action
    FROM (SELECT *, true AS is_stored FROM prior_totals) stored
    FULL JOIN ({ARCHIVE_TOTALS}) fresh
        ON stored.customer_id IS NOT DISTINCT FROM fresh.customer_id"""

LIFETIME_TOTALS = f"""
    WITH {ARCHIVE_CTE}, {INVOICES_CTE}
    SELECT customer_id, count(*) FILTER (is_archived) AS n_archived,
           count(*) FILTER (NOT is_archived) AS n_streamed, sum(amount) AS total_amount
    FROM (SELECT customer_id, amount, true AS is_archived FROM archive
          UNION ALL
          SELECT customer_id, amount, false FROM invoices)
    GROUP BY ALL"""

RUNNING_TOTALS = f"""
    WITH {ARCHIVE_CTE}
    SELECT customer_id, "timestamp", {round_money("added")} AS amount,
           {round_money("sum(added) OVER so_far")} AS running_total,
           (sum(n) OVER so_far)::BIGINT AS running_count
    FROM (SELECT customer_id, "timestamp", sum(amount) AS added, count(*) AS n
          FROM archive
          WHERE customer_id IS NOT NULL AND amount IS NOT NULL
          GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY "timestamp")"""

AGEING = f"""
    WITH {ARCHIVE_CTE}
    SELECT customer_id, as_of,
           sum(if(age <= 0, amount, 0)) AS not_due,
           sum(if(age BETWEEN 1 AND 30, amount, 0)) AS days_1_30,
           sum(if(age BETWEEN 31 AND 60, amount, 0)) AS days_31_60,
           sum(if(age > 60, amount, 0)) AS days_over_60,
           sum(if(age IS NULL, amount, 0)) AS undated
    FROM (SELECT *, (SELECT max("timestamp")::DATE FROM archive) AS as_of FROM archive),
         LATERAL (SELECT as_of - {valid_date("due_date")} AS age)
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL"""

# Exact distinct counts for the values that the report approximates.
EXACT_BILLED_CUSTOMERS = f"""
    WITH {ARCHIVE_CTE}
    SELECT DISTINCT billing_day,
           count(*) OVER (PARTITION BY billing_day) AS n_rows,
           count(DISTINCT customer_id) OVER (PARTITION BY billing_day) AS exact_day,
           count(DISTINCT customer_id)
               OVER (ORDER BY billing_day RANGE INTERVAL 29 DAY PRECEDING) AS exact_30_days
    FROM (SELECT customer_id, "timestamp"::DATE AS billing_day FROM archive)
    WHERE customer_id IS NOT NULL"""

SEGMENT_TOTALS = """
    SELECT n_name, c_mktsegment, count(*) AS n_orders, count(*) - count(c_custkey) AS n_unmatched,
           sum(o_totalprice) AS total_amount
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    GROUP BY ALL"""
