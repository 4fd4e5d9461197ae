"""DuckDB SQL for the exact (non-approximate) sensor queries."""

READING_LINES = """
SELECT seq, 'id=' || coalesce(sensor_id, 'None') || '|kind=' || coalesce(kind, 'None')
            || '|value=' || coalesce(if(isnan(reading), 'nan', reading::VARCHAR), 'None')
            || '|timestamp=' || coalesce(event_ms::VARCHAR, 'None') AS line
FROM sensor_readings
"""

LATENESS = """
WITH clocks AS (
    SELECT *, last_value(event_ms IGNORE NULLS) OVER earlier AS prev_ms,
           max(event_ms) OVER earlier AS newest_ms
    FROM sensor_readings
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT sensor_id, count(*) AS readings, count(*) - count(event_ms) AS untimed,
       count(*) FILTER (event_ms < prev_ms) AS backsteps, count(*) FILTER (event_ms < newest_ms) AS late,
       max(if(event_ms < newest_ms, newest_ms - event_ms, 0)) AS max_lag_ms
FROM clocks GROUP BY sensor_id
"""

STUCK_RUNS = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, kind ORDER BY seq)
              - row_number() OVER (PARTITION BY sensor_id, kind, reading ORDER BY seq) AS island
    FROM (SELECT * REPLACE (if(reading = 0, 0, reading) AS reading) FROM sensor_readings)
    WHERE isfinite(reading)
)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, sensor_id, kind, reading, count(*) AS run_length
FROM islands GROUP BY sensor_id, kind, reading, island HAVING run_length >= 10
"""

HOURLY_STATS = """
SELECT sensor_id, kind, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS hour_ms,
       count(*) AS readings, count(finite) AS usable,
       min(finite) AS min_reading, max(finite) AS max_reading, avg(finite / 1024) * 1024 AS mean_reading
FROM (SELECT *, if(isfinite(reading), reading, NULL) AS finite FROM sensor_readings)
WHERE event_ms IS NOT NULL GROUP BY ALL
"""

SILENCES = """
SELECT sensor_id, event_ms AS from_ms, lead(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms) AS to_ms
FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL
QUALIFY to_ms::HUGEINT - from_ms > 21600000
"""
