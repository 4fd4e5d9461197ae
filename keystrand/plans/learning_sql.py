"""DuckDB SQL for the exact (non-approximate) threshold queries."""

from keystrand.plans.alerts_sql import STEPS

THRESHOLD_SWEEP = f"""{STEPS}, tried AS (
    SELECT *, unnest([0.5, 1, 2, 5, 10])::DOUBLE AS threshold FROM steps
)
SELECT kind, threshold, count(*) AS readings,
       count(*) FILTER (delta > threshold AND prev_reading <> 0) AS alerts,
       count(DISTINCT [sensor_id]) FILTER (delta > threshold AND prev_reading <> 0) AS sensors
FROM tried GROUP BY ALL
"""

LEARNED_THRESHOLDS = f"""{STEPS}, split AS (
    SELECT sensor_id, kind, if(isfinite(delta) AND prev_reading <> 0, delta, NULL) AS usable,
           if(is_early, usable, NULL) AS past, if(is_early, NULL, usable) AS later
    FROM steps
), series AS (
    SELECT sensor_id, kind, count(past) AS n_history,
           list(past ORDER BY past NULLS LAST) AS history, list(later) AS newer
    FROM split GROUP BY ALL
), learned AS (
    SELECT *, if(n_history >= 20, history[(n_history * 95 + 99) // 100], 1) AS threshold FROM series
)
SELECT sensor_id, kind, n_history, threshold,
       len([step FOR step IN newer IF step > threshold]) AS learned_alerts,
       len([step FOR step IN newer IF step > 1]) AS default_alerts
FROM learned
"""
