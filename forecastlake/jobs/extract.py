"""Fetch the forecast for each configured city and store the responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.json_text import is_json
from forecastlake.functions.naming import snapshot_name
from forecastlake.operators.evaluation import with_column_once
from forecastlake.operators.payloads import has_success_status, is_usable
from forecastlake.session import materialize
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.service import Service


class MissingApiKeyError(ValueError):
    """Raised when the extract job is started without an API key."""

    def __init__(self) -> None:
        super().__init__("the extract job needs an API key")


class TooManyFailuresError(RuntimeError):
    """More of an extract job's requests landed nothing than its caller allows."""


def find_pending_locations(
    locations: DataFrame, lake: EnvelopeLake, day: date
) -> DataFrame:
    """Return cities with no landed response for the UTC day, so reruns don't waste API quota."""
    fetched = lake.fetched_on([day]).select("city_query").distinct()
    return (
        locations.select("city_query")
        .distinct()
        .join(fetched, "city_query", "left_anti")
    )


def fetch_payloads(locations: DataFrame, service: Service, api_key: str) -> DataFrame:
    """Send one request per distinct ``city_query``. Failed requests also produce a row.

    The responses are materialized so that downstream actions never call the service again.
    """
    cities = locations.select("city_query").dropna().distinct()
    return materialize(service(cities, api_key))


def extract(
    locations: DataFrame,
    lake: EnvelopeLake,
    service: Service,
    api_key: str | None,
    request_log: str | None = None,
) -> DataFrame:
    """Fetch forecasts for all cities and land each usable response in full.

    Returns one row per request with its ``outcome``: 'landed', 'empty' (JSON other than a non-empty
    object) or 'failed'. If ``request_log`` is set, all requests are also appended there as Parquet.
    """
    if not (api_key and api_key.strip()):
        raise MissingApiKeyError
    payloads = fetch_payloads(locations, service, api_key)
    if request_log:
        payloads.filter("request_id IS NOT NULL").write.mode("append").parquet(
            request_log
        )
    lake.land(payloads)
    outcome = (
        F.when(is_usable(), "landed")
        .when(has_success_status() & is_json("body"), "empty")
        .otherwise("failed")
    )
    name = F.when(
        F.expr("outcome = 'landed'"), snapshot_name("city_query", "fetched_at")
    )
    return with_column_once(payloads, "outcome", outcome).select(
        "city_query", "fetched_at", "status", "outcome", name.alias("snapshot_name")
    )


def check_failure_rate(requests: DataFrame, max_failure_rate: float) -> None:
    """Raise if too many `extract` requests landed no data, to avoid loading stale snapshots."""
    total, failed = requests.agg(
        F.count("*"), F.count_if(F.col("outcome") != "landed")
    ).first()
    if failed > max_failure_rate * total:
        raise TooManyFailuresError(f"{failed} of {total} requests landed nothing")
