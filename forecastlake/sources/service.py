"""Forecast service clients: an HTTP client and a replay client for recorded responses."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from forecastlake.functions.naming import request_url
from forecastlake.operators.ranking import (
    first_per_group_by_join,
    first_per_group,
    newest_request_first,
)

API_KEY_VARIABLE = "FORECAST_API_KEY"
# Placeholder on a reserved domain that never resolves. Deployments configure their own endpoint.
EXAMPLE_ENDPOINT = "https://forecast.example.invalid/forecast"

# Takes a URL and returns the HTTP status and body. Raises if no response is received.
Transport = Callable[[str], tuple[int, str | None]]
# Takes distinct ``city_query`` values and the API key, and returns one ``payloads`` row for each.
Service = Callable[[DataFrame, str], DataFrame]

_TIMEOUT_SECONDS = 30
_RESPONSES_PER_BATCH = 100
_RESPONSE_SCHEMA = pa.schema(
    {
        "city_query": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


def http_get(url: str) -> tuple[int, str]:
    """Send a single GET request with a timeout. This is the default transport."""
    try:
        response = urlopen(url, timeout=_TIMEOUT_SECONDS)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """HTTP client that runs ``concurrency`` tasks, each sending one request at a time.

    ``requests_per_minute`` is the rate limit across all tasks. A request that gets no response, a
    429 or a 5xx is tried up to ``attempts`` times, with exponential backoff starting at
    ``retry_seconds``. Every action on the result calls the service again, so persist it before reuse.
    """

    endpoint: str = EXAMPLE_ENDPOINT
    transport: Transport = http_get
    concurrency: int = 4
    requests_per_minute: float | None = None
    attempts: int = 1
    retry_seconds: float = 1.0
    key_parameter: str = "appid"

    def __call__(self, cities: DataFrame, api_key: str) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    requests = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                    responses = [
                        request | self._ask(request["url"], api_key)
                        for request in requests
                    ]
                    yield pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)

        return (
            cities.select(
                "city_query", request_url(self.endpoint, "city_query").alias("url")
            )
            .repartition(self.concurrency)
            .mapInArrow(
                fetch_partition,
                from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
            )
            .selectExpr("xxhash64(city_query, fetched_at) AS request_id", "*")
        )

    def _ask(self, url: str, api_key: str) -> dict:
        response = self._ask_once(url, api_key)
        for retry in range(self.attempts - 1):
            status = response["status"]
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.retry_seconds * 2**retry)
            response = self._ask_once(url, api_key)
        return response

    def _ask_once(self, url: str, api_key: str) -> dict:
        if self.requests_per_minute:
            time.sleep(60 * self.concurrency / self.requests_per_minute)
        if api_key:
            url = f"{url}&{self.key_parameter}={quote_plus(api_key)}"
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            status, body = self.transport(url)
            error = "HTTPError" if status >= 400 else None
        except Exception as exc:
            # Record only the exception class: messages often include the URL and thus the API key.
            status, body, error = None, None, type(exc).__name__
        if body and api_key:
            body = body.replace(api_key, "[key]").replace(quote_plus(api_key), "[key]")
        return {
            "fetched_at": fetched_at,
            "status": status,
            "body": body,
            "error": error,
        }


@dataclass(frozen=True)
class ReplayService:
    """Client that replays each city's latest logged response. Cities not in the log get nulls."""

    payloads: DataFrame

    def __call__(self, cities: DataFrame, api_key: str) -> DataFrame:
        candidates = first_per_group_by_join(
            self.payloads, ["city_query"], newest_request_first(), "request_id"
        )
        latest = first_per_group(candidates, ["city_query"], ["request_id"])
        return cities.select("city_query").join(latest, "city_query", "left")
