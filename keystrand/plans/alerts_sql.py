"""DuckDB reference SQL for the alert queries. Like Spark, DuckDB treats NaN as greater than any number."""

STEPS = """
WITH neighbours AS (
    SELECT *, lag(seq) OVER series AS prev_seq, lag(reading) OVER series AS prev_reading
    FROM sensor_readings
    WINDOW series AS (PARTITION BY sensor_id, kind ORDER BY seq)
), steps AS (
    SELECT *, nullif(abs(reading - prev_reading), 'nan'::DOUBLE) AS delta,
           coalesce(delta > 1 AND prev_reading <> 0, false) AS is_alert,
           seq::HUGEINT * 2 <= (SELECT min(seq)::HUGEINT + max(seq) FROM sensor_readings) AS is_early
    FROM neighbours
)
"""

ALERTS = f"""{STEPS}
SELECT seq, sensor_id, kind, reading, event_ms, delta, 'Sensor offset alert!' AS message
FROM steps WHERE is_alert
"""

BASELINES = f"""{STEPS}
SELECT seq, sensor_id, kind, reading, prev_seq, prev_reading,
       coalesce(nullif(prev_reading, 0), reading) AS baseline, abs(baseline - reading) AS delta
FROM neighbours
"""

ALERTS_BY_KIND = f"""{STEPS}
SELECT seq, sensor_id, kind, reading, delta,
       CASE kind WHEN 'temperature' THEN 1.5 WHEN 'humidity' THEN 4 WHEN 'pressure' THEN 2
                 WHEN 'voltage' THEN 3 WHEN 'vibration' THEN 0.5 ELSE 1 END::DOUBLE AS threshold
FROM steps WHERE delta > threshold
"""

ALERTS_IN_BOTH_ORDERS = f"""{STEPS}, timed AS (
    SELECT *, lag(reading) OVER (PARTITION BY sensor_id, kind ORDER BY event_ms NULLS LAST, seq) AS older
    FROM steps
)
SELECT seq, sensor_id, kind, is_alert AS by_arrival,
       coalesce(nullif(abs(reading - older), 'nan'::DOUBLE) > 1 AND older <> 0, false) AS by_time
FROM timed WHERE by_arrival OR by_time
"""

EPISODES = f"""{STEPS}, numbered AS (
    SELECT *, sum((NOT is_alert)::INT) OVER (PARTITION BY sensor_id, kind ORDER BY seq) AS episode FROM steps
)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, sensor_id, kind,
       count(*) AS alerts, max(delta) AS max_delta
FROM numbered WHERE is_alert GROUP BY sensor_id, kind, episode
"""

SPIKES_AND_SHIFTS = f"""{STEPS}
SELECT seq, sensor_id, kind,
       CASE WHEN lag(is_alert) OVER series AND abs(reading - lag(prev_reading) OVER series) <= 1 THEN 'return'
            WHEN abs(lead(reading) OVER series - prev_reading) <= 1 THEN 'spike'
            WHEN abs(lead(reading) OVER series - reading) <= 1 THEN 'shift'
            ELSE 'unclear' END AS verdict
FROM steps
WINDOW series AS (PARTITION BY sensor_id, kind ORDER BY seq)
QUALIFY is_alert
"""

NOISIEST_SENSORS = f"""{STEPS}, daily AS (
    SELECT event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS day_ms, sensor_id, count(*) AS alerts
    FROM steps WHERE is_alert AND sensor_id IS NOT NULL AND event_ms IS NOT NULL GROUP BY ALL
)
SELECT day_ms, row_number() OVER (PARTITION BY day_ms ORDER BY alerts DESC, sensor_id)::INT AS place,
       sensor_id, alerts
FROM daily QUALIFY place <= 10
"""

ALERTS_AND_READINGS = f"""{STEPS}
SELECT seq, 1 AS emit_idx, sensor_id, kind, reading, event_ms, NULL::VARCHAR AS message, NULL::DOUBLE AS delta
FROM steps
UNION ALL
SELECT seq, 0, sensor_id, NULL, reading, NULL, 'Sensor offset alert!', delta FROM steps WHERE is_alert
"""

LAST_READINGS = """
SELECT sensor_id, kind, reading AS last_reading
FROM sensor_readings QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id, kind)
"""

ALERTS_ACROSS_REDEPLOYMENT = f"""{STEPS}
SELECT seq, sensor_id, kind, delta, if(is_early, 1, 2.5)::DOUBLE AS threshold
FROM steps WHERE delta > threshold AND prev_reading <> 0
"""
