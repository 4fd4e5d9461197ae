"""Connection settings and retries shared by the Kinesis and DynamoDB connectors."""

import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

LOCAL_ENDPOINT = "http://localhost:4566"

# Options passed directly to boto3.client(), along with the aws_* credentials. All others go in the botocore Config.
_CLIENT_ARGUMENTS = ("api_version", "endpoint_url", "region_name", "use_ssl", "verify")


@dataclass(frozen=True)
class AwsConnection:
    """Connection settings for an AWS service. Defaults target a local emulator; ``endpoint=None`` targets AWS.

    If no access keys are set, the SDK's default credential chain is used, or placeholder credentials for the emulator.
    ``client_options`` accepts any SDK client or ``Config`` argument, such as ``read_timeout``, and overrides all
    other settings.
    """

    region: str = "us-east-1"
    endpoint: str | None = LOCAL_ENDPOINT
    access_key_id: str | None = None
    secret_access_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    client_options: Mapping[str, Any] = field(
        default_factory=dict, repr=False, hash=False
    )

    def client_arguments(self) -> dict[str, Any]:
        placeholder = "unused" if self.endpoint == LOCAL_ENDPOINT else None
        return {
            "region_name": self.region,
            "endpoint_url": self.endpoint or None,
            "aws_access_key_id": self.access_key_id or placeholder,
            "aws_secret_access_key": self.secret_access_key or placeholder,
            "aws_session_token": self.session_token,
            "retries": {"mode": "adaptive", "max_attempts": 10},
            **self.client_options,
        }

    def client(self, service: str) -> Any:
        """Create a boto3 client with built-in retries for request-level failures and throttling."""
        try:
            import boto3
            from botocore.config import Config
        except ImportError as error:
            raise ImportError(
                f"the {service} connector needs boto3 on every node: install keystrand[aws]"
            ) from error
        options = self.client_arguments()
        client_kwargs = {
            name: options.pop(name)
            for name in [*options]
            if name in _CLIENT_ARGUMENTS or name.startswith("aws_")
        }
        return boto3.client(service, config=Config(**options), **client_kwargs)


class DeliveryError(RuntimeError):
    """Raised when records are still rejected after all retries, so the task fails instead of dropping them."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for the rejected entries of a request, using exponential backoff with jitter."""

    attempts: int = 10
    first_pause_s: float = 0.1
    max_pause_s: float = 10.0

    def until_accepted(self, send: Callable[[list], list], entries: list) -> None:
        """Call ``send`` and retry the rejected entries it returns until none remain or attempts are exhausted."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    min(self.max_pause_s, self.first_pause_s * 2 ** (attempt - 1))
                    * random.uniform(0.5, 1)
                )
            entries = send(entries)
            if not entries:
                return
        raise DeliveryError(
            f"{len(entries)} records were still refused after {self.attempts} attempts"
        )
