"""DuckDB reference queries for the trade reports."""

from weirhouse.plans.duckdb_sql import (
    TRADES_CTE,
    daily_watermarks_cte,
    round_money,
    period_start,
)

_TOTALS = "sum(Buy) AS TotalBuy, sum(Sell) AS TotalSell"
_IS_VALID_TRADE = "Type IN ('BUY', 'SELL') AND start IS NOT NULL AND Amount IS NOT NULL"

DECODED_TRADES = f"""
    WITH {TRADES_CTE}
    SELECT key, CreatedTime, Type, Amount, BrokerCode, Buy, Sell FROM trades"""

TYPE_TOTALS = f"""
    WITH {TRADES_CTE}
    SELECT CreatedTime::DATE AS trade_day, Type, count(*) AS n_trades, sum(Amount) AS total_amount,
           coalesce(trade_day IS NOT NULL AND Type IN ('BUY', 'SELL'), false) AS in_summary
    FROM trades
    GROUP BY trade_day, Type"""

DAILY_LOADS = f"""
    WITH {TRADES_CTE}
    SELECT batch_day AS load_day, count(*) AS n_appended,
           (sum(count(*)) OVER so_far)::BIGINT AS n_table_rows,
           coalesce(sum(sum(strlen(text))) OVER so_far, 0)::BIGINT AS table_value_bytes
    FROM trades
    GROUP BY batch_day
    WINDOW so_far AS (ORDER BY batch_day)"""

QUARTER_HOUR_SUMMARY = f"""
    WITH {TRADES_CTE}
    SELECT start, "end", {_TOTALS} FROM trades WHERE start IS NOT NULL GROUP BY ALL"""

ROLLUP = f"""
    WITH {TRADES_CTE}
    SELECT window_minutes, {period_start("CreatedTime", "window_minutes")} AS start,
           start + to_minutes(window_minutes) AS "end", count(*) AS n_trades, {_TOTALS}
    FROM (SELECT CreatedTime, Buy, Sell, unnest([15, 60, 1440]) AS window_minutes FROM trades)
    WHERE CreatedTime IS NOT NULL
    GROUP BY ALL"""

HOURLY_SUMMARY = f"""
    SELECT start, "end", TotalBuy, TotalSell FROM ({ROLLUP}) WHERE window_minutes = 60"""

SUMMARY_VERSIONS = f"""
    WITH {TRADES_CTE}
    SELECT days.batch_day, start, "end", {_TOTALS}
    FROM (SELECT DISTINCT batch_day FROM trades) days
    JOIN trades ON trades.batch_day <= days.batch_day
    WHERE start IS NOT NULL
    GROUP BY ALL"""

WATERMARKED_SUMMARY = f"""
    WITH {TRADES_CTE}, {daily_watermarks_cte("trades")}
    SELECT start, "end", count(*) AS n_trades, {_TOTALS}
    FROM trades JOIN watermarks USING (batch_day)
    WHERE "end" > coalesce(watermark, TIMESTAMP '-infinity')
    GROUP BY ALL"""

AMENDED_SUMMARY = f"""
    WITH {TRADES_CTE}
    SELECT start, "end", count(*) AS n_trades, {_TOTALS}
    FROM (SELECT * FROM trades
          WHERE start IS NOT NULL
          QUALIFY key IS NULL
              OR row_number() OVER (PARTITION BY key ORDER BY arrived_at DESC, text DESC) = 1)
    GROUP BY ALL"""

GAP_FILLED_SUMMARY = f"""
    WITH {TRADES_CTE},
    grid AS (SELECT trade_day, trade_day + to_minutes(unnest(range(0, 1440, 15))) AS start
             FROM (SELECT DISTINCT start::DATE AS trade_day FROM trades WHERE start IS NOT NULL))
    SELECT trade_day, start, start + INTERVAL 15 MINUTE AS "end", count(CreatedTime) AS n_trades,
           coalesce(sum(Buy), 0) AS TotalBuy, coalesce(sum(Sell), 0) AS TotalSell
    FROM grid LEFT JOIN trades USING (start)
    GROUP BY trade_day, start"""

BROKER_TOTALS = f"""
    WITH {TRADES_CTE}
    SELECT BrokerCode, start, "end", {_TOTALS} FROM trades WHERE start IS NOT NULL GROUP BY ALL"""

NET_POSITIONS = f"""
    WITH {TRADES_CTE}
    SELECT BrokerCode, start, "end", {round_money("sum(Buy - Sell)")} AS net_flow,
           {round_money("sum(sum(Buy - Sell)) OVER (PARTITION BY BrokerCode ORDER BY start)")}
               AS net_position
    FROM trades
    WHERE {_IS_VALID_TRADE} AND BrokerCode IS NOT NULL
    GROUP BY BrokerCode, start, "end" """

TOP_BROKERS = f"""
    WITH {TRADES_CTE}
    SELECT start, "end",
           row_number() OVER (PARTITION BY start ORDER BY turnover DESC, BrokerCode)::INTEGER
               AS place,
           BrokerCode, turnover,
           {round_money("sum(unrounded) OVER (PARTITION BY start)")} AS window_turnover
    FROM (SELECT start, "end", BrokerCode, sum(Amount) AS unrounded,
                 {round_money("sum(Amount)")} AS turnover
          FROM trades
          WHERE {_IS_VALID_TRADE} AND BrokerCode IS NOT NULL
          GROUP BY ALL)
    QUALIFY place <= 3"""

ROUND_TRIPS = f"""
    WITH {TRADES_CTE},
    punctual AS (SELECT DISTINCT key, CreatedTime, Type, Amount, BrokerCode
                 FROM trades
                 WHERE abs(epoch_us(CreatedTime) - epoch_us(arrived_at)) <= 30 * 60000000)
    SELECT BrokerCode, Amount, buy.key AS buy_key, buy.CreatedTime AS buy_time,
           sell.key AS sell_key, sell.CreatedTime AS sell_time
    FROM punctual buy JOIN punctual sell USING (BrokerCode, Amount)
    WHERE buy.Type = 'BUY' AND sell.Type = 'SELL' AND buy.key != sell.key
      AND abs(epoch_us(buy.CreatedTime) - epoch_us(sell.CreatedTime)) <= 5 * 60000000"""

EVENT_TOTALS = f"""
    SELECT start, start + INTERVAL 60 MINUTE AS "end",
           sum(if(event_type = 'purchase', value, 0)) AS total_purchase,
           sum(if(event_type = 'click', value, 0)) AS total_click
    FROM (SELECT *, {period_start("ts", 15)} - to_minutes(unnest([0, 15, 30, 45])) AS start
          FROM events
          WHERE ts IS NOT NULL)
    GROUP BY ALL"""

# Ground truth for evaluating the forecast and the quantile estimates.
ACTUAL_COUNTS = f"""
    WITH {TRADES_CTE},
    counts AS (SELECT start, count(*) AS n FROM trades GROUP BY ALL),
    grid AS (SELECT max(batch_day) + to_minutes(unnest(range(0, 1440, 15))) AS start
             FROM trades HAVING count(*) > 0)
    SELECT grid.start, grid.start + INTERVAL 15 MINUTE AS "end", coalesce(today.n, 0) AS n_actual,
           coalesce(day_before.n, 0) AS n_day_before
    FROM grid
    LEFT JOIN counts today ON today.start = grid.start
    LEFT JOIN counts day_before ON day_before.start = grid.start - INTERVAL 1 DAY"""

SORTED_AMOUNTS = f"""
    WITH {TRADES_CTE}
    SELECT start, "end", Type, count(*) AS n_trades, list(Amount ORDER BY Amount) AS amounts
    FROM trades
    WHERE {_IS_VALID_TRADE}
    GROUP BY ALL"""

_DAY_FIRST_PATTERN = r"\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d:\d\d"

RECOVERED_TIMES = f"""
    WITH {TRADES_CTE}
    SELECT key, time_text,
           CASE WHEN CreatedTime IS NOT NULL THEN 'accepted'
                WHEN day_first IS NOT NULL THEN 'recovered' ELSE 'quarantined' END AS status,
           coalesce(CreatedTime, day_first) AS CreatedTime
    FROM (SELECT *, json_extract_string(object, '$.CreatedTime') AS time_text,
                 if(regexp_full_match(time_text, '{_DAY_FIRST_PATTERN}'),
                    try_strptime(time_text, '%d/%m/%Y %H:%M:%S'), NULL) AS day_first
          FROM trades)"""
