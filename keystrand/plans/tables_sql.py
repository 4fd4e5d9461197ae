"""DuckDB SQL for the table write queries."""

from keystrand.plans.alerts_sql import STEPS
from keystrand.plans.messages_sql import MESSAGES

BOTH_SINKS = """
SELECT unnest(['first_sink_table', 'second_sink_table']) AS sink, row_id AS id, row_data AS data
FROM source_rows
"""

THREE_SINKS = f"""{BOTH_SINKS}
UNION ALL
SELECT 'incomplete_rows', * FROM source_rows WHERE row_id IS NULL OR coalesce(row_data, '') = ''
"""

SERIES_STATUS = f"""{STEPS}, streamed AS (
    SELECT sensor_id, kind, max(seq) AS last_seq,
           last(if(isfinite(reading), reading, NULL) ORDER BY seq) AS last_reading, count(*) FILTER (is_alert) AS alerts
    FROM steps WHERE sensor_id IS NOT NULL AND kind IS NOT NULL GROUP BY ALL
), existing AS (
    SELECT sensor_id, kind, count(*) AS stored_items FROM stored_readings WHERE kind IS NOT NULL GROUP BY ALL
)
SELECT * FROM existing FULL JOIN streamed USING (sensor_id, kind)
"""

TYPED_ORDERS = rf"""{MESSAGES}, raw AS (
    SELECT seq, sender AS sender_text, [e.val FOR e IN tags IF e.tag = '38'][-1] AS quantity_text,
           [e.val FOR e IN tags IF e.tag = '44'][-1] AS price_text
    FROM messages
)
SELECT seq,
       CASE WHEN coalesce(sender_text, '') = '' THEN '49'
            WHEN NOT regexp_full_match(quantity_text, '[+-]?[0-9]{{1,18}}') THEN '38'
            WHEN NOT regexp_full_match(price_text, '[+-]?[0-9]{{1,10}}(\.[0-9]{{1,2}})?') THEN '44'
       END AS bad_tag,
       if(bad_tag IS NULL, sender_text, NULL) AS sender,
       if(bad_tag IS NULL, quantity_text, NULL)::BIGINT AS quantity,
       if(bad_tag IS NULL, price_text, NULL)::DECIMAL(12, 2) AS price
FROM raw WHERE quantity_text IS NOT NULL OR price_text IS NOT NULL
"""

_WINNING_WRITES = """
WITH winners AS (
    SELECT sensor_id, event_ms::VARCHAR AS ts_key, kind, reading,
           count(*) OVER item AS writes, count(DISTINCT kind) OVER item AS kinds
    FROM sensor_readings WHERE sensor_id <> '' AND event_ms IS NOT NULL
    WINDOW item AS (PARTITION BY sensor_id, event_ms)
    QUALIFY seq = max(seq) OVER item
)
"""

UPSERTED_READINGS = f"""{_WINNING_WRITES}
SELECT sensor_id, ts_key, kind, if(isfinite(reading), reading, NULL) AS reading FROM winners
UNION ALL
SELECT * FROM stored_readings ANTI JOIN winners USING (sensor_id, ts_key)
"""

ITEM_CHANGES = f"""{_WINNING_WRITES}
SELECT sensor_id, ts_key, coalesce(winners.writes, 0) AS writes, coalesce(winners.kinds, 0) AS kinds,
       CASE WHEN winners.ts_key IS NULL THEN 'untouched'
            WHEN held.ts_key IS NULL THEN 'insert'
            WHEN winners.kind IS NOT DISTINCT FROM held.kind
             AND winners.reading IS NOT DISTINCT FROM held.reading THEN 'same'
            ELSE 'update' END AS action
FROM winners FULL JOIN stored_readings AS held USING (sensor_id, ts_key)
"""
