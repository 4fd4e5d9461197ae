"""DynamoDB table sink."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from keystrand.connectors.aws import AwsConnection, RetryPolicy
from keystrand.operators.batches import to_records
from keystrand.operators.keyed import last_per_key

# DynamoDB limits on the items per BatchWriteItem request and on the magnitude of a nonzero number.
MAX_REQUEST_ITEMS = 25
MIN_NUMBER, MAX_NUMBER = 1e-130, 1e126

_MAX_CONCURRENT_PUTS = 8


@dataclass(frozen=True)
class DynamoTable:
    """Sink that writes complete items to DynamoDB from the executors.

    An item overwrites the existing item with the same ``keys`` unless the existing ``version`` is greater, so any
    batch can be safely replayed.

    attributes: maps column names to DynamoDB attribute names where they differ.
    stores_version: if false, items have no ``version`` and the last write wins. Puts are then unconditional and
        batched 25 per request, but only the latest batch can be safely replayed.
    """

    name: str
    keys: Sequence[str]
    version: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    connection: AwsConnection = AwsConnection()
    retry: RetryPolicy = RetryPolicy()
    stores_version: bool = True

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        items_df = last_per_key(df, self.keys, [self.version])
        items_df = (
            items_df if self.stores_version else items_df.drop(self.version)
        ).withColumnsRenamed(dict(self.attributes))
        items_df.mapInArrow(self._put, items_df.schema).write.format("noop").mode(
            "append"
        ).save()

    def _put(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = self.connection.client("dynamodb")
        put_items = self._put_unless_older if self.stores_version else self._put_in_bulk
        for batch in batches:
            put_items(client, list(map(as_item, to_records(batch))))
        return iter(())

    def _put_unless_older(self, client: Any, items: list[dict]) -> None:
        version_attr = self.attributes.get(self.version, self.version)

        def put_item(item: dict) -> None:
            with suppress(client.exceptions.ConditionalCheckFailedException):
                client.put_item(
                    TableName=self.name,
                    Item=item,
                    ConditionExpression="attribute_not_exists(#version) OR #version <= :version",
                    ExpressionAttributeNames={"#version": version_attr},
                    ExpressionAttributeValues={":version": item[version_attr]},
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_PUTS) as pool:
            list(pool.map(put_item, items))

    def _put_in_bulk(self, client: Any, items: list[dict]) -> None:
        def send_batch(put_requests: list[dict]) -> list[dict]:
            response = client.batch_write_item(RequestItems={self.name: put_requests})
            return response.get("UnprocessedItems", {}).get(self.name, [])

        for batch in itertools.batched(items, MAX_REQUEST_ITEMS):
            self.retry.until_accepted(
                send_batch, [{"PutRequest": {"Item": item}} for item in batch]
            )


def as_item(record: Mapping[str, object]) -> dict[str, dict]:
    """Serialize a record to DynamoDB's AttributeValue format.

    A number that DynamoDB cannot represent, such as NaN, is stored as null to keep the attribute's type consistent.
    Its string form is stored in a separate attribute with the same name plus a ``_text`` suffix.
    """
    item = {}
    for name, value in record.items():
        match value:
            case None:
                item[name] = {"NULL": True}
            case bool():
                item[name] = {"BOOL": value}
            case bytes():
                item[name] = {"B": value}
            case int() | float() | Decimal() if (
                value == 0 or MIN_NUMBER <= abs(value) < MAX_NUMBER
            ):
                item[name] = {"N": str(value)}
            case int() | float() | Decimal():
                item[name], item[f"{name}_text"] = {"NULL": True}, {"S": str(value)}
            case _:
                item[name] = {"S": str(value)}
    return item
