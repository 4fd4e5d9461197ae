"""Connectors for Kafka, Kinesis, JDBC and DynamoDB, plus file-based substitutes for Kafka and Kinesis.

Topics and sharded streams are read with the schemas ``topic_records`` and ``shard_records``. As sinks they
write only the ``payload`` column, with at-least-once delivery.
"""
