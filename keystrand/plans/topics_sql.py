"""DuckDB SQL for the Kafka queries."""

_RECORDS = """
WITH records AS (
    SELECT *, try(decode(payload)) AS line FROM topic_records WHERE topic = 'input_topic'
), tokens AS (
    SELECT partition_no, record_offset, unnest(string_split(line, '|')) AS token,
           generate_subscripts(string_split(line, '|'), 1) - 1 AS pos
    FROM records
), entries AS (
    SELECT partition_no, record_offset, split_part(token, '=', 1) AS tag,
           arg_max(substr(token, instr(token, '=') + 1), pos) AS val, max(pos)::INT AS token_pos
    FROM tokens WHERE contains(token, '=') GROUP BY ALL
), maps AS (
    SELECT partition_no, record_offset, map_from_entries(list((tag, val))) AS tags FROM entries GROUP BY ALL
), messages AS (
    SELECT *, tags['49'] AS sender, tags['35'] AS msg_type
    FROM records LEFT JOIN maps USING (partition_no, record_offset)
)
"""

PAYLOAD_TEXTS = """
SELECT topic, partition_no, record_offset, if(payload IS NULL, NULL, text IS NOT NULL) AS is_utf8,
       text, length(text)::INT AS n_chars, payload AS wire
FROM (SELECT *, try(decode(payload)) AS text FROM topic_records)
"""

DECODED_TAGS = f"{_RECORDS} SELECT * FROM entries"

RELAYED_VALUES = f"""{_RECORDS}
SELECT 'output_topic' AS topic, NULL::BLOB AS record_key, payload FROM records WHERE payload IS NOT NULL
"""

RECORDS_SINCE = f"""{_RECORDS}
SELECT partition_no, record_offset, payload FROM records
QUALIFY max(record_ts) OVER (PARTITION BY partition_no ORDER BY record_offset)
        >= TIMESTAMPTZ '2025-03-06 12:00:00+00'
"""

ARCHIVE_SUMMARY = """
SELECT topic, make_timestamp(epoch_us(record_ts))::DATE AS day, partition_no, count(*) AS records,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_records GROUP BY ALL
"""

ROUTED_RECORDS = f"""{_RECORDS}
SELECT partition_no, record_offset,
       CASE WHEN tags IS NULL THEN 'dead_letters' WHEN msg_type = 'X' THEN 'updates'
            WHEN msg_type = 'P' THEN 'probes' ELSE 'others' END AS sink,
       payload
FROM messages
"""

FIRST_COPIES = f"""{_RECORDS}
SELECT partition_no, min(record_offset) AS record_offset, payload
FROM records GROUP BY partition_no, record_key, payload, record_ts
"""

RUNNING_QUANTITIES = f"""{_RECORDS}, orders AS (
    SELECT partition_no, record_offset, sender, tags['55'] AS symbol,
           try_cast(tags['38'] AS BIGINT) AS quantity
    FROM messages WHERE regexp_full_match(tags['38'], '[+-]?[0-9]{{1,18}}')
)
SELECT *, (sum(quantity) OVER position)::BIGINT AS total FROM orders
WINDOW position AS (PARTITION BY partition_no, sender, symbol ORDER BY record_offset)
"""

MESSAGES_WITH_LOOKUPS = f"""{_RECORDS}
SELECT partition_no, record_offset, sender, msg_type,
       if(msg_type = 'P',
          coalesce(last(if(msg_type = 'X', tags['141'], NULL) IGNORE NULLS) OVER sent, 'red alert'),
          NULL) AS lookup,
       line
FROM messages WHERE tags['56'] IN ('DESK01', 'DESK02', 'DESK05')
WINDOW sent AS (PARTITION BY partition_no, sender ORDER BY record_offset)
"""

SENDER_TABLES = f"""{_RECORDS}
SELECT partition_no, sender, tag, arg_max(val, record_offset) AS val, max(record_offset) AS record_offset
FROM messages JOIN entries USING (partition_no, record_offset) WHERE msg_type = 'X' GROUP BY ALL
"""
