"""DuckDB reference queries for the sensor reports."""

from weirhouse.plans.duckdb_sql import (
    READINGS_CTE,
    WINDOWED_READINGS_CTE,
    daily_watermarks_cte,
    round_money,
    period_start,
)

_IS_COMPLETE = "ID IS NOT NULL AND CreatedTime IS NOT NULL AND Reading IS NOT NULL"
_IS_WITHIN_CLOCK_SKEW = "CreatedTime <= arrived_at + INTERVAL 5 MINUTE"
_WINDOWS_MISSED = " + ".join(
    f"({period_start('CreatedTime', 5)} + INTERVAL {minutes} MINUTE <= watermark)::INTEGER"
    for minutes in (5, 10, 15)
)


def _watermarked_maxima_sql(condition: str) -> str:
    return f"""
    WITH {WINDOWED_READINGS_CTE}, {daily_watermarks_cte(f"(FROM readings WHERE {condition})")}
    SELECT start, "end", count(*) AS n_rows, max(Reading) AS MaxReading
    FROM windowed JOIN watermarks USING (batch_day)
    WHERE {condition} AND "end" > coalesce(watermark, TIMESTAMP '-infinity')
    GROUP BY start, "end" """


TYPED_READINGS = f"""
    WITH {READINGS_CTE}
    SELECT ID, CreatedTime, Reading, CreatedTime::DATE AS reading_day FROM readings"""

SLIDING_MAXIMA = f"""
    WITH {WINDOWED_READINGS_CTE}
    SELECT start, "end", max(Reading) AS MaxReading FROM windowed GROUP BY ALL"""

NUMBERED_MAXIMA = f"""
    SELECT row_number() OVER (ORDER BY start) AS position, * FROM ({SLIDING_MAXIMA})"""

PEAK_HOLDERS = f"""
    WITH {WINDOWED_READINGS_CTE}
    SELECT start, "end", Reading AS MaxReading, ID, CreatedTime
    FROM windowed
    WHERE Reading IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY start ORDER BY Reading DESC, CreatedTime, ID NULLS LAST) = 1"""

MAXIMA_WITHOUT_LATE_ROWS = _watermarked_maxima_sql("true")

CLOCK_SKEW_FILTERED_MAXIMA = _watermarked_maxima_sql(_IS_WITHIN_CLOCK_SKEW)

CLOSED_WINDOWS = f"""{MAXIMA_WITHOUT_LATE_ROWS}
    HAVING "end" <= (SELECT max(next_watermark) FROM watermarks)"""

REPAIRS = f"""
    SELECT whole.start, whole."end", if(n_rows IS NULL, 'inserted', 'updated') AS action,
           streamed.MaxReading AS streamed_max, whole.MaxReading
    FROM ({SLIDING_MAXIMA}) whole LEFT JOIN ({MAXIMA_WITHOUT_LATE_ROWS}) streamed USING (start)
    WHERE n_rows IS NULL OR streamed.MaxReading IS DISTINCT FROM whole.MaxReading"""

LATE_READINGS = f"""
    WITH {READINGS_CTE}, {daily_watermarks_cte("readings")}
    SELECT ID, CreatedTime, Reading, arrived_at, date_trunc('millisecond', watermark) AS watermark,
           {_WINDOWS_MISSED} AS windows_missed
    FROM readings JOIN watermarks USING (batch_day)
    WHERE windows_missed > 0"""

WATERMARK_PROGRESS = f"""
    WITH {WINDOWED_READINGS_CTE}, {daily_watermarks_cte("readings")},
    first_seen AS (SELECT "end", min(batch_day) AS first_day FROM windowed GROUP BY ALL)
    SELECT batch_day, date_trunc('millisecond', watermarks.watermark) AS watermark,
           count(*) AS n_rows, count(*) - count(CreatedTime) AS n_untimed,
           count(*) FILTER ({_WINDOWS_MISSED} = 3) AS n_lost,
           (SELECT count(*) FROM first_seen WHERE first_day <= batch_day AND "end" > next_watermark)
               AS n_open_windows
    FROM readings JOIN watermarks USING (batch_day)
    GROUP BY batch_day, watermarks.watermark, next_watermark"""

WINDOW_STATS = f"""
    WITH {WINDOWED_READINGS_CTE}
    SELECT ID, start, "end", count(*) AS n_readings, min(Reading) AS MinReading,
           avg(Reading) AS AvgReading, max(Reading) AS MaxReading
    FROM windowed
    WHERE Reading IS NOT NULL
    GROUP BY ALL"""

LATEST_STATE = f"""
    WITH {READINGS_CTE}
    SELECT ID, CreatedTime, Reading, max(arrived_at) OVER (PARTITION BY ID) AS last_arrival,
           last_arrival + INTERVAL 30 MINUTE < (SELECT max(arrived_at) FROM readings) AS is_silent
    FROM readings
    WHERE {_IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY ID ORDER BY CreatedTime DESC, Reading DESC) = 1"""

SESSIONS = f"""
    WITH {READINGS_CTE}
    SELECT ID, min(CreatedTime) AS first_time, max(CreatedTime) AS last_time, count(*) AS n_rows,
           max(Reading) AS MaxReading
    FROM (SELECT *, count(*) FILTER (CreatedTime > previous + INTERVAL 15 MINUTE)
                        OVER (PARTITION BY ID ORDER BY CreatedTime) AS session
          FROM (SELECT *, lag(CreatedTime) OVER (PARTITION BY ID ORDER BY CreatedTime) AS previous
                FROM readings
                WHERE ID IS NOT NULL AND CreatedTime IS NOT NULL))
    GROUP BY ID, session"""

SPIKES = f"""
    WITH {READINGS_CTE}
    SELECT *, {round_money("Reading - prior_max", exact_places=10)} AS rise
    FROM (SELECT *, max(Reading) OVER (
                        PARTITION BY ID ORDER BY epoch_us(CreatedTime)
                        RANGE BETWEEN 15 * 60000000 PRECEDING AND 1 PRECEDING) AS prior_max
          FROM (SELECT ID, CreatedTime, max(Reading) AS Reading
                FROM readings
                WHERE {_IS_COMPLETE}
                GROUP BY ALL))
    WHERE rise > 20"""

NORMAL_BANDS = f"""
    WITH RECURSIVE {READINGS_CTE},
    passes(ID, kept, n_passes) AS (
        SELECT ID, list(Reading), 0 FROM readings
        WHERE ID IS NOT NULL AND Reading IS NOT NULL
        GROUP BY ID
        UNION ALL
        SELECT ID, list_filter(kept, lambda x: abs(x - centre) <= reach) AS remaining, n_passes + 1
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_pop(kept) + 0.000001 AS reach
              FROM passes)
        WHERE len(remaining) < len(kept))
    SELECT ID, max(len(kept)) OVER (PARTITION BY ID) AS n_readings, len(kept) AS n_kept,
           list_min(kept) AS low, list_avg(kept) AS mean, list_max(kept) AS high,
           n_passes AS n_rounds
    FROM passes
    QUALIFY n_passes = max(n_passes) OVER (PARTITION BY ID)"""

# Exact distinct counts for validating the report's estimates.
EXACT_ACTIVE_SENSORS = f"""
    WITH {WINDOWED_READINGS_CTE}
    SELECT start, "end", count(*) AS n_rows, count(DISTINCT ID) AS exact_sensors
    FROM windowed
    WHERE ID IS NOT NULL
    GROUP BY ALL"""
