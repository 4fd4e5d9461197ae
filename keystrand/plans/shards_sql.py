"""DuckDB SQL for the Kinesis queries that can be expressed in SQL."""

RECORDS_AFTER_TIPS = """
SELECT shard_id, sequence_number, payload FROM shard_records
QUALIFY min(arrived_at) OVER (
    PARTITION BY shard_id ORDER BY length(sequence_number) DESC, sequence_number DESC
) >= TIMESTAMPTZ '2025-03-06 12:00:00+00'
"""

KEY_POSITIONS = """
WITH RECURSIVE depths AS (
    SELECT shard_id, 0 AS depth FROM stream_shards
    UNION
    SELECT child.shard_id, depth + 1
    FROM stream_shards AS child
    JOIN depths ON depths.shard_id IN (child.parent_shard_id, child.adjacent_parent_shard_id)
), deepest AS (
    SELECT shard_id, max(depth) AS depth FROM depths GROUP BY ALL
)
SELECT shard_id, sequence_number, partition_key, coalesce(depth, 0) AS generation,
       row_number() OVER (
           PARTITION BY partition_key ORDER BY generation, length(sequence_number), sequence_number, shard_id
       ) AS key_pos
FROM shard_records LEFT JOIN deepest USING (shard_id)
"""
