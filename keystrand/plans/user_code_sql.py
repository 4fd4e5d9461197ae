"""DuckDB SQL equivalents of the example user-defined functions and processors."""

CONVERTED_UNITS = """
SELECT seq, sensor_id,
       CASE kind WHEN 'temperature' THEN reading * 1.8 + 32 WHEN 'pressure' THEN reading / 10
                 ELSE reading END AS converted,
       CASE kind WHEN 'temperature' THEN 'degF' WHEN 'pressure' THEN 'kPa' END AS unit
FROM sensor_readings
"""

FINDINGS = """
WITH checked AS (
    SELECT seq, [found FOR found IN [
        if(coalesce(sensor_id, '') = '', 'no_sensor', NULL), if(coalesce(kind, '') = '', 'no_kind', NULL),
        if(reading IS NULL, 'no_value', NULL), if(NOT isfinite(reading), 'not_finite', NULL),
        if(event_ms IS NULL, 'no_time', NULL)
    ] IF found IS NOT NULL] AS findings
    FROM sensor_readings
)
SELECT seq, (generate_subscripts(findings, 1) - 1)::INT AS emit_idx, unnest(findings) AS finding FROM checked
"""

LATEST_OF_EACH_KIND = """
WITH usable AS (
    SELECT *, if(kind IS NOT NULL AND isfinite(reading), reading, NULL) AS value FROM sensor_readings
), marked AS (
    SELECT *, seq = min(if(value IS NULL, NULL, seq)) OVER (PARTITION BY sensor_id, kind) AS adds_kind
    FROM usable
)
SELECT seq, sensor_id, (count(*) FILTER (adds_kind) OVER sensor)::INT AS n_kinds,
       last(if(kind = 'temperature', value, NULL) IGNORE NULLS) OVER sensor AS temperature,
       last(if(kind = 'humidity', value, NULL) IGNORE NULLS) OVER sensor AS humidity
FROM marked WINDOW sensor AS (PARTITION BY sensor_id ORDER BY seq)
"""

EXTREMES_ACROSS_AN_UPGRADE = """
WITH versioned AS (
    SELECT *, if(seq::HUGEINT * 2 <= (min(seq) OVER ())::HUGEINT + max(seq) OVER (), 1, 2) AS version
    FROM sensor_readings
)
SELECT seq, sensor_id, kind, version, count(*) OVER series AS n_readings,
       if(version = 1, min(reading) OVER series, NULL) AS lowest,
       max(if(version = 2, reading, NULL)) OVER series AS highest
FROM versioned WHERE kind IS NOT NULL AND isfinite(reading)
WINDOW series AS (PARTITION BY sensor_id, kind ORDER BY seq)
"""
