"""DuckDB SQL for the consumer lag report."""

LAG_OF_STOPPED_RELAYS = """
WITH records AS (
    SELECT 'input_topic' AS source, partition_no::VARCHAR AS split_id, record_offset::VARCHAR AS position,
           record_offset AS major, payload, make_timestamp(epoch_us(record_ts)) AS timed
    FROM topic_records WHERE topic = 'input_topic'
    UNION ALL
    SELECT 'input_stream', shard_id, sequence_number, length(sequence_number), payload,
           make_timestamp(epoch_us(arrived_at))
    FROM shard_records),
marked AS (
    SELECT *, max(timed) OVER (PARTITION BY source, split_id ORDER BY major, position) >= '2025-03-06 12:00' AS unread
    FROM records
    UNION ALL BY NAME
    SELECT 'input_stream' AS source, shard_id AS split_id FROM stream_shards)
SELECT source, split_id,
       last(position ORDER BY major, position) FILTER (NOT unread) AS last_position,
       count(*) FILTER (unread) AS pending,
       coalesce(sum(octet_length(payload)) FILTER (unread), 0)::BIGINT AS pending_bytes,
       timezone('UTC', min(timed) FILTER (unread)) AS oldest_pending
FROM marked GROUP BY ALL
"""
