"""Identify and call enrichers, retry transient failures, and serialize responses to JSON without losing precision."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from enum import Enum
from functools import partial
from hashlib import sha256
from typing import Any, NamedTuple

from pyspark import cloudpickle


class Label(NamedTuple):
    rule_id: int | None = None
    merchant_name: str | None = None
    category_id: str | None = None


Request = dict[str, Any]
# A response is a Label or an arbitrary mapping. Mapping keys that match Label fields are also read as the label.
Response = Label | Mapping[str, Any]
# Takes a batch of requests and the account type, and returns one response per request.
Enricher = Callable[[list[Request], str], Sequence[Response]]


class EnricherUnavailableError(Exception):
    """Raised by an enricher on an outage or rate limit. ``retry_after`` is the delay in seconds, if known."""

    def __init__(self, message: str = "", retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


@dataclass(frozen=True)
class NamedEnricher:
    """An enricher with a caller-supplied name. Its stored responses stay valid as long as the name is unchanged."""

    name: str
    enricher: Enricher

    def __call__(
        self, requests: list[Request], account_type: str
    ) -> Sequence[Response]:
        return self.enricher(requests, account_type)


def enricher_name(enricher: Any) -> str:
    """Return the storage key for an enricher's responses: its ``name``, or else its type and a digest of its pickle.

    Importable functions are thus identified by import path, and closures and objects also by their code or state.
    """
    if callable(enricher) and isinstance(name := getattr(enricher, "name", None), str):
        return name
    if isinstance(enricher, partial):
        bound_args = [*enumerate(enricher.args), *sorted(enricher.keywords.items())]
        args_repr = repr([(key, enricher_name(value)) for key, value in bound_args])
        return f"{enricher_name(enricher.func)}-{short_digest(args_repr.encode())}"
    return f"{getattr(enricher, '__name__', type(enricher).__name__)}-{short_digest(cloudpickle.dumps(enricher))}"


def short_digest(content: bytes) -> str:
    return sha256(content).hexdigest()[:16]


@dataclass(frozen=True)
class RetryPolicy:
    """Defines which errors are transient and how to retry them with exponential backoff."""

    passing_errors: tuple[type[Exception], ...] = (
        EnricherUnavailableError,
        ConnectionError,
        TimeoutError,
    )
    max_attempts: int = 4
    first_wait: float = 1.0
    max_wait: float = 60.0

    def wait_after(self, attempt: int, error: Exception) -> float:
        retry_after = (
            error.retry_after if isinstance(error, EnricherUnavailableError) else 0.0
        )
        return min(
            max(self.first_wait * 2 ** (attempt - 1), retry_after), self.max_wait
        )


class EnrichmentResult(NamedTuple):
    """A request's JSON-encoded ``answer``, or its ``error`` and whether that error is transient (``is_passing``)."""

    answer: bytes | None = None
    error: str | None = None
    is_passing: bool | None = None


@dataclass
class EnricherClient:
    """A per-task client for calling an enricher.

    On a transient error, the whole batch is retried. Once a batch exhausts its attempts, later batches
    get one attempt each until the enricher recovers, so each outage incurs the backoff only once.
    With ``halve_failures``, a batch that hits a permanent error is bisected to isolate the failing requests.
    """

    enricher: Enricher
    account_type: str
    patience: RetryPolicy
    halve_failures: bool
    is_down: bool = False

    def outcomes(self, requests: list[Request]) -> list[EnrichmentResult]:
        try:
            responses = self._ask(requests)
            if len(responses) != len(requests):
                raise ValueError(
                    f"{len(responses)} labels for {len(requests)} requests"
                )
        except self.patience.passing_errors as error:
            return [_failure_result(error, is_passing=True)] * len(requests)
        except Exception as error:
            if self.halve_failures and (midpoint := len(requests) // 2):
                return self.outcomes(requests[:midpoint]) + self.outcomes(
                    requests[midpoint:]
                )
            return [_failure_result(error, is_passing=False)] * len(requests)
        return [_written(response) for response in responses]

    def _ask(self, requests: list[Request]) -> Sequence[Response]:
        attempt = 1
        max_attempts = 1 if self.is_down else self.patience.max_attempts
        while True:
            self.is_down = False
            try:
                return self.enricher(requests, self.account_type)
            except self.patience.passing_errors as error:
                self.is_down = True
                if attempt >= max_attempts:
                    raise
                time.sleep(self.patience.wait_after(attempt, error))
                attempt += 1


def _failure_result(error: Exception, is_passing: bool) -> EnrichmentResult:
    return EnrichmentResult(
        None,
        f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
        is_passing,
    )


def _written(response: Response) -> EnrichmentResult:
    """Serialize a response to JSON. A serialization error fails only that request."""
    try:
        json_text = _JSON_ENCODER.encode(
            response._asdict() if isinstance(response, Label) else response
        )
        return EnrichmentResult(_NUMBER_SENTINEL_PATTERN.sub(r"\1", json_text).encode())
    except (TypeError, ValueError) as error:
        return _failure_result(error, is_passing=False)


def _json_default(value: Any) -> Any:
    match value:
        case Decimal() if value.is_finite():
            return f"{_NUMBER_SENTINEL}{value:f}"
        case date():
            return value.isoformat()
        case Enum():
            return value.value
        case Mapping():
            return dict(value)
    raise TypeError(f"{value!r} has no JSON form")


# Encoding a Decimal via float would lose precision, so it is written as a sentinel-prefixed string and then unquoted.
_NUMBER_SENTINEL = uuid.uuid4().hex
_NUMBER_SENTINEL_PATTERN = re.compile(f'"{_NUMBER_SENTINEL}([^"]*)"')
_JSON_ENCODER = json.JSONEncoder(
    ensure_ascii=False, allow_nan=False, separators=(",", ":"), default=_json_default
)
