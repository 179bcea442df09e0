"""Tests for calling the API and landing its responses. No test opens a network connection."""

import io
import time
from datetime import timedelta
from urllib.error import HTTPError
from urllib.parse import parse_qs, quote_plus, urlsplit

import pytest

from forecastlake.jobs.extract import MissingApiKeyError, extract, fetch_payloads
from forecastlake.jobs.queries import ENDPOINT_SETTING, fetch_live_forecasts
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.service import HttpService, http_get
from tests.helpers import (
    NOON,
    document,
    list_files,
    make_df,
    make_payload,
    read_rows,
    settings,
)

# Dummy API key for testing.
API_KEY = "not a/real+key"


def locations(spark, *cities):
    rows = [{"location_id": n, "city_query": city} for n, city in enumerate(cities)]
    return make_df(spark, "locations", rows)


def make_mock_transport():
    """Return a transport with per-city responses that deliberately leaks the API key in errors."""
    valid_body, api_key = document(), API_KEY

    def transport(url):
        params = parse_qs(urlsplit(url).query)
        if params["appid"] != [api_key]:
            return 401, None
        if params["q"] == ["Unreachable"]:
            raise ConnectionError(url)
        responses = {
            "Unknown": (404, f"{url} {api_key}"),
            "Blank": (200, "{}"),
            "Cut": (200, valid_body[:9]),
        }
        return responses.get(params["q"][0], (200, valid_body))

    return transport


def test_extract_records_failures_and_lands_only_valid_responses(spark, tmp_path):
    cities = [
        "Åby & Weir",
        "Åby & Weir",
        None,
        "Unknown",
        "Unreachable",
        "Blank",
        "Cut",
    ]
    lake = EnvelopeLake(spark, str(tmp_path / "lake"))
    log_path = str(tmp_path / "log")
    service = HttpService(transport=make_mock_transport())

    requests = extract(
        locations(spark, *cities), lake, service, API_KEY, log_path
    ).collect()

    assert sorted((row.city_query, row.status, row.outcome) for row in requests) == [
        ("Blank", 200, "empty"),
        ("Cut", 200, "failed"),
        ("Unknown", 404, "failed"),
        ("Unreachable", None, "failed"),
        ("Åby & Weir", 200, "landed"),
    ]
    (landed,) = lake.snapshots().collect()
    assert landed.body == document()
    assert {row.snapshot_name for row in requests} == {None, landed.snapshot_name}

    log_rows = spark.read.parquet(log_path).collect()
    assert {row.error for row in log_rows} == {None, "HTTPError", "ConnectionError"}
    file_contents = [
        path.read_text() for path in list_files(lake.path) if path.suffix == ".json"
    ]
    all_output = str([requests, log_rows, file_contents])
    assert API_KEY not in all_output and quote_plus(API_KEY) not in all_output


@pytest.mark.parametrize("api_key", [None, "", "  "])
def test_extract_fails_fast_without_api_key(spark, tmp_path, api_key):
    lake = EnvelopeLake(spark, str(tmp_path))
    with pytest.raises(MissingApiKeyError):
        extract(locations(spark, "Aldmere"), lake, HttpService(), api_key)
    assert not list_files(tmp_path)


def test_retries_only_transient_errors_and_does_not_refetch_on_collect(spark, tmp_path):
    def transport(url):
        status = parse_qs(urlsplit(url).query)["q"][0]
        with (tmp_path / status).open("a") as call_log:
            call_log.write(".")
            return 200 if status == "429" and call_log.tell() > 1 else int(status), "{}"

    service = HttpService(transport=transport, attempts=3, retry_seconds=0.01)
    payloads_df = fetch_payloads(
        locations(spark, "200", "404", "429", "503"), service, API_KEY
    )

    for _ in range(2):
        statuses = {row.city_query: row.status for row in payloads_df.collect()}
        assert statuses == {"200": 200, "404": 404, "429": 200, "503": 503}
    call_counts = {path.name: len(path.read_text()) for path in tmp_path.iterdir()}
    assert call_counts == {"200": 1, "404": 1, "429": 2, "503": 3}


def test_enforces_concurrency_and_rate_limits(spark):
    def transport(url):
        start = time.time()
        time.sleep(0.03)
        return 200, f"{start} {time.time()}"

    service = HttpService(transport=transport, concurrency=2, requests_per_minute=1_200)
    payloads = fetch_payloads(
        locations(spark, *"abcdefghijkl"), service, API_KEY
    ).collect()

    spans = sorted(tuple(map(float, row.body.split())) for row in payloads)
    assert (
        max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 2
    )
    assert spans[-1][0] - spans[0][0] >= (len(spans) - 2) * 60 / 1_200


def test_default_transport_returns_http_error_body(monkeypatch):
    def raise_not_found(url, timeout):
        raise HTTPError(
            url, 404, "Not Found", {}, io.BytesIO("no such city: Åby".encode())
        )

    monkeypatch.setattr("forecastlake.sources.service.urlopen", raise_not_found)
    assert http_get("https://example.invalid") == (404, "no such city: Åby")


def test_live_fetch_records_error_per_city_when_endpoint_is_unreachable(
    spark, awkward_dir
):
    with settings(spark, {ENDPOINT_SETTING: "no-such-scheme://forecast"}):
        payloads = fetch_live_forecasts(spark, awkward_dir).collect()
    cities = {row["city_query"] for row in read_rows(awkward_dir, "locations")} - {None}
    assert sorted(row.city_query for row in payloads) == sorted(cities)
    assert {(row.status, row.error) for row in payloads} == {(None, "URLError")}


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_landing_is_append_only_and_idempotent(spark, tmp_path, compression):
    lake = EnvelopeLake(spark, str(tmp_path), compression)
    first_batch = [
        make_payload(1),
        make_payload(1),
        make_payload(2, "Brant", status=500),
    ]
    same_second = make_payload(
        3, "ALDMERE", NOON.replace(microsecond=7), body='{"a":\r\n"\\u00e9"}'
    )
    next_batch = [
        *first_batch,
        same_second,
        make_payload(4, fetched_at=NOON + timedelta(1)),
    ]

    assert lake.is_empty() and lake.snapshots().count() == 0
    assert lake.land(make_df(spark, "payloads", first_batch)) == 1
    initial_files = list_files(tmp_path)
    assert lake.land(make_df(spark, "payloads", next_batch)) == 2
    assert lake.land(make_df(spark, "payloads", next_batch)) == 0

    assert initial_files <= list_files(tmp_path)
    partitions = {path.name for path in tmp_path.iterdir() if path.is_dir()}
    assert partitions == {"fetch_date=2024-03-30", "fetch_date=2024-03-31"}
    superseding_row, _ = lake.snapshots().orderBy("fetched_at").collect()
    assert (superseding_row.fetched_at, superseding_row.body) == (
        same_second["fetched_at"],
        same_second["body"],
    )
