"""Stand-ins for the service clients. They keep their content in files, since tasks run in other processes."""

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace


@dataclass(frozen=True)
class StubAws:
    """A connection and its Kinesis and DynamoDB clients in one. Requests of several entries lose their first."""

    folder: Path
    exceptions = SimpleNamespace(ConditionalCheckFailedException=FileExistsError)

    def client(self, service):
        return self

    def set_shards(self, shards):
        """``shards`` maps an id to its ``parents``, whether it is ``closed``, and ``records`` of (text, arrival)."""
        draft = self.folder / "draft"
        draft.write_text(json.dumps(shards))
        draft.replace(self.folder / "shards")

    def accepted(self):
        return [
            entry
            for path in self.folder.glob("put-*")
            for entry in json.loads(path.read_text())
        ]

    def list_shards(self, **request):
        shards = list(self._shards().items())
        at = int(request.get("NextToken", 0))
        shard_id, shard = shards[at]
        listed = {
            "ShardId": shard_id,
            "SequenceNumberRange": (
                {"EndingSequenceNumber": "9"} if shard.get("closed") else {}
            ),
            **dict(
                zip(
                    ["ParentShardId", "AdjacentParentShardId"], shard.get("parents", [])
                )
            ),
        }
        return {
            "Shards": [listed],
            "NextToken": str(at + 1) if at + 1 < len(shards) else None,
        }

    def get_shard_iterator(self, **request):
        records = self._shards()[request["ShardId"]]["records"]
        since = (
            request["Timestamp"].timestamp()
            if request["ShardIteratorType"] == "AT_TIMESTAMP"
            else 0
        )
        first = next(
            (at for at, (_, arrival) in enumerate(records) if arrival >= since),
            len(records),
        )
        return {
            "ShardIterator": (
                request["ShardId"],
                int(request.get("StartingSequenceNumber", first)),
                True,
            )
        }

    def get_records(self, **request):
        shard_id, at, is_first_page = request["ShardIterator"]
        shard = self._shards()[shard_id]
        # Like the service, this may return an empty page although records follow.
        page = (
            []
            if is_first_page
            else list(enumerate(shard["records"]))[at : at + min(2, request["Limit"])]
        )
        is_behind = at + len(page) < len(shard["records"])
        return {
            "Records": [
                {
                    "SequenceNumber": str(number + 1),
                    "PartitionKey": "key",
                    "Data": text.encode(),
                    "ApproximateArrivalTimestamp": datetime.fromtimestamp(arrival, UTC),
                }
                for number, (text, arrival) in page
            ],
            "MillisBehindLatest": 1000 if is_behind else 0,
            "NextShardIterator": (
                (shard_id, at + len(page), False)
                if is_behind or not shard.get("closed")
                else None
            ),
        }

    def put_records(self, **request):
        refused = self._accept(
            [
                (entry["PartitionKey"], entry["Data"].hex())
                for entry in request["Records"]
            ]
        )
        return {
            "Records": [{"ErrorCode": "Throttled"}] * refused
            + [{}] * (len(request["Records"]) - refused)
        }

    def batch_write_item(self, **request):
        ((table, puts),) = request["RequestItems"].items()
        assert len(puts) <= 25
        refused = self._accept([put["PutRequest"]["Item"] for put in puts])
        return {"UnprocessedItems": {table: puts[:refused]} if refused else {}}

    def put_item(self, **request):
        item, version = request["Item"], request["ExpressionAttributeNames"]["#version"]
        assert (
            request["ConditionExpression"]
            == "attribute_not_exists(#version) OR #version <= :version"
        )
        stored = self.folder / f"put-{item['id']['S']}-{item['timestamp']['S']}"
        offered = request["ExpressionAttributeValues"][":version"]["S"]
        if (
            stored.exists()
            and json.loads(stored.read_text())[0][version]["S"] > offered
        ):
            raise self.exceptions.ConditionalCheckFailedException
        stored.write_text(json.dumps([item]))

    def _accept(self, entries):
        refused = int(len(entries) > 1)
        (self.folder / f"put-{uuid.uuid4().hex}").write_text(
            json.dumps(entries[refused:])
        )
        return refused

    def _shards(self):
        return json.loads((self.folder / "shards").read_text())
