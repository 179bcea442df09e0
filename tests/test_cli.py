"""End-to-end tests of the CLI commands, invoked as a scheduler would run them."""

from functools import partial

import pytest

from forecastlake.cli import commands, main
from forecastlake.registry import get_all_queries
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.service import API_KEY_VARIABLE, HttpService
from tests.helpers import (
    NOON,
    entry,
    make_forecast,
    make_df,
    make_payload,
    snapshot,
    store_document,
    write_tables,
)
from tests.porto import PORTO


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command with ``@`` replaced by ``tmp_path``, check its status and return its output."""

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_daily_fetches_lands_and_loads(run, spark, tmp_path, monkeypatch):
    mock_service = partial(HttpService, transport=lambda url: (200, PORTO))
    monkeypatch.setattr(commands, "HttpService", mock_service)
    command = """daily --city Porto --endpoint https://example.invalid --request-log @/log
        --lake @/lake --state @/state --table daily.forecasts"""

    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    assert "needs an API key" in run(command, status=1)

    # Dummy API key for testing.
    monkeypatch.setenv(API_KEY_VARIABLE, "not-a-real-key")
    output = run(command)
    assert "Porto | 2024-01-01 03:00:00 | 15.56 | 1018 | 3.4 | light rain" in output
    assert spark.read.parquet(str(tmp_path / "log")).count() == 1
    assert "'total_rows': 3, 'earliest_forecast': '2024-01-01 03:00:00'" in run(
        "audit --table daily.forecasts"
    )


def test_daily_aborts_before_load_when_failure_threshold_is_exceeded(
    run, spark, monkeypatch
):
    failing_service = partial(HttpService, transport=lambda url: (401, "{}"))
    monkeypatch.setattr(commands, "HttpService", failing_service)
    # Dummy API key for testing.
    monkeypatch.setenv(API_KEY_VARIABLE, "not-a-real-key")
    command = """daily --city Porto --endpoint https://example.invalid --max-failed 0.5
        --lake @/lake --table outage.forecasts"""
    assert "1 of 1 requests landed nothing" in run(command, status=1)
    assert not spark.catalog.tableExists("outage.forecasts")


def test_document_lake_is_loaded_compacted_and_streamed(run, spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert "holds no object" in run("load --lake @/old --layout documents", status=1)

    store_document(tmp_path / "old", "raw_weather_porto_2024-01-01_000000.json", PORTO)
    assert "|snapshot|1 " in run("inventory --lake @/old --listing @/listing")
    assert "unused: long" in run("schema --lake @/old")
    assert "rows: 4" in run("load --lake @/old --layout documents --newest-only")
    assert "|3 " in run(
        "archive --lake @/old --layout documents --data @/data --checkpoint @/done"
    )
    run("compact-lake --documents @/old --lake @/new --left-out @/left-out")
    for _ in range(2):
        run(
            "follow --lake @/new --table followed.all --warehouse @/tables --checkpoint @/progress"
        )
        assert spark.table("followed.all").count() == 3


def test_follow_deduplicates_same_second_requests_into_one_snapshot(
    run, spark, tmp_path
):
    lake = EnvelopeLake(spark, str(tmp_path / "lake"))
    lake.land(
        make_df(spark, "payloads", [make_payload(1), make_payload(2, body=PORTO)])
    )
    lake.land(make_df(spark, "payloads", [make_payload(3, body=PORTO)]))
    run(
        "follow --lake @/lake --table second.rows --warehouse @/tables --checkpoint @/progress"
    )
    assert [row.city_name for row in spark.table("second.rows").collect()] == 3 * [
        "Porto"
    ]


@pytest.mark.parametrize(
    "connector", ["orc", "duckdb --option dbtable=weather.forecasts"]
)
def test_connector_creates_missing_table_then_appends(run, tmp_path, connector):
    store_document(tmp_path / "lake", "raw_weather_porto_2024-01-01_000000.json", PORTO)
    command = f"load --lake @/lake --layout documents --connector {connector} --option path=@/outside"
    assert "'table_existed': False, 'rows_before': 0" in run(command)
    assert "'rows_before': 3, 'rows_written': 3, 'rows_after': 6" in run(command)


def test_table_maintenance_commands_run_from_data_directory(run, tmp_path):
    write_tables(
        tmp_path,
        snapshots=[snapshot("only", [entry(NOON)])],
        payloads=[make_payload(1)],
    )
    assert "no table at" in run("compact-table --folder @/history", status=1)
    assert "rows_after=1" in run("backfill --data @ --folder @/history")
    assert "2024-03-30" in run("rebuild --data @ --folder @/history")
    run("compact-table --folder @/history")
    assert run("obsolete --folder @/history").count("fetch_date=2024-03-30") == 2
    run("compact-files --folder @/history")
    assert "rows_cold" in run(
        "retire forecast_history --data @ --folder @/history --cold @/cold"
    )
    assert "matched_by" in run("migrate --data @ --folder @/by-id")
    assert "inserted" in run("upsert --data @ --folder @/current")
    assert "accepted" in run("quarantine payloads --data @ --output @/sorted")
    assert "landed: 1" in run(
        "replay --day 2024-03-30 --data @ --lake @/lake --table replay.rows"
    )


def test_results_are_printed_or_written(run, spark, tmp_path):
    write_tables(tmp_path, forecast_history=[make_forecast("only", 0, NOON)])
    assert "Aldmere" in run("stream stream_audit_by_city --data @ --folder @/state")
    run("query count_rows --data @ --output @/result")
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(1,)]


def test_backtest_accepts_custom_cutoff(run, tmp_path):
    write_tables(tmp_path, forecast_history=[make_forecast("only", 0, NOON)])
    assert "only" in run("backtest impute_descriptions --data @ --cutoff 2024-03-30")
    assert "only" not in run(
        "backtest impute_descriptions --data @ --cutoff 2024-03-31"
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
