"""Streaming queries produce the same tables regardless of batching, input order or restarts."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecastlake.registry import get_group_queries
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.datasets import (
    BATCH_BYTES_SETTING,
    SINCE_SETTING,
    UNTIL_SETTING,
    read_table,
    read_rejected_objects,
    stream_table,
)
from forecastlake.sources.document_lake import stream_lake_folder
from forecastlake.sources.files import Folder
from forecastlake.streaming import archive, queries
from forecastlake.streaming.batches import UntrackedTableError
from forecastlake.streaming.loads import ingest_payloads, load_new_documents
from tests.helpers import (
    NOON,
    add_parquet_file,
    assert_matches_sql,
    document,
    entry,
    make_payload,
    settings,
    snapshot,
    statements,
    store_document,
)

INPUT_TABLES = {
    "incremental_load": "lake_files",
    "stream_archive_snapshots": "lake_files",
    "stream_ingest_payloads": "payloads",
    "stream_current_forecasts": "snapshots",
    "stream_fetch_health": "payloads",
    "stream_audit_by_city": "forecast_history",
    "stream_revision_alerts": "snapshots",
    "stream_failure_recovery": "payloads",
}


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between a batch's last write and its commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", get_group_queries("streams"))
def test_restarts_and_replays_match_single_run(spark, awkward_dir, tmp_path, name):
    def run_query():
        return get_group_queries("streams")[name](
            spark, str(tmp_path), str(tmp_path / "state")
        )

    table_name = INPUT_TABLES[name]
    first_file, *remaining_files = Path(awkward_dir, f"{table_name}.parquet").iterdir()
    add_parquet_file(tmp_path, table_name, pq.read_table(first_file).to_pylist())
    run_query()
    delete_last_commit(tmp_path / "state" / "checkpoint")
    for file in remaining_files:
        add_parquet_file(tmp_path, table_name, pq.read_table(file).to_pylist())
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        run_query()

    assert (tmp_path / "state" / "checkpoint" / "commits" / "2").exists()
    assert assert_matches_sql(run_query(), statements()[name], awkward_dir)


def test_crash_between_table_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def run_ingestion():
        return ingest_payloads(
            stream_table(spark, str(tmp_path), "payloads"), f"{tmp_path}/state"
        )

    def fail_on_quarantine_publish(folder, name, text):
        if "verdict" in text:
            raise OSError("stopped")
        original_publish(folder, name, text)

    payloads = [
        make_payload(1),
        make_payload(2, status=500),
        make_payload(3, body="{}"),
    ]
    add_parquet_file(tmp_path, "payloads", payloads)
    original_publish = Folder.publish_text
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", fail_on_quarantine_publish)
        run_ingestion()
    add_parquet_file(tmp_path, "payloads", payloads)

    forecasts_df, quarantine_df = run_ingestion()
    assert [row.request_id for row in forecasts_df.collect()] == [1, 1]
    rejected = sorted(
        (row.request_id, row.verdict, row.body) for row in quarantine_df.collect()
    )
    assert rejected == [(2, "http_error", document()), (3, "empty", "{}")]


def test_late_snapshot_retracts_alert_for_its_city_only(spark, tmp_path):
    def make_snapshot(name, hours, kelvin, city_id=1):
        fetched_at = NOON + timedelta(hours=hours)
        return snapshot(
            name, [entry(NOON + timedelta(1), kelvin)], fetched_at, city_id=city_id
        )

    def ingest_and_get_alerts(*snapshots):
        add_parquet_file(tmp_path, "snapshots", snapshots)
        alerts_df = queries.stream_revision_alerts(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return sorted(
            (row.previous_snapshot, row.snapshot_name) for row in alerts_df.collect()
        )

    other_city = [
        make_snapshot("x", 0, 290.0, city_id=2),
        make_snapshot("y", 1, 285.0, city_id=2),
    ]
    large_revision = [make_snapshot("a", 0, 280.0), make_snapshot("c", 2, 286.0)]
    assert ingest_and_get_alerts(*large_revision, *other_city) == [
        ("a", "c"),
        ("x", "y"),
    ]
    assert ingest_and_get_alerts(make_snapshot("b", 1, 283.0)) == [("x", "y")]


def test_late_success_after_midnight_recovers_previous_day_failure(spark, tmp_path):
    def ingest_and_get_recoveries(*payloads):
        add_parquet_file(tmp_path, "payloads", payloads)
        failures_df = queries.stream_failure_recovery(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return {row.request_id: row.recovered_by for row in failures_df.collect()}

    failed_at = NOON + timedelta(hours=11, minutes=30)
    assert ingest_and_get_recoveries(
        make_payload(1, fetched_at=failed_at, status=503)
    ) == {1: None}
    assert ingest_and_get_recoveries(
        make_payload(2, fetched_at=failed_at + timedelta(hours=1))
    ) == {1: 2}


def test_stream_without_input_returns_empty_result(spark, tmp_path):
    def get_requests_per_window():
        health_df = queries.stream_fetch_health(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return [row.requests for row in health_df.collect()]

    assert get_requests_per_window() == []
    add_parquet_file(tmp_path, "payloads", [make_payload(1)])
    assert get_requests_per_window() == 6 * [1]


def test_late_arriving_file_is_loaded_regardless_of_age(spark, tmp_path):
    def load_and_get_cities():
        lake_df = stream_lake_folder(spark, str(tmp_path / "lake"))
        loaded_df = load_new_documents(lake_df, table, str(tmp_path / "checkpoint"))
        return sorted(row.city_name for row in loaded_df.collect())

    table = CatalogTable.scratch(spark, "forecasts")
    store_document(tmp_path / "lake", "new.json", document("New"))
    assert load_and_get_cities() == ["New", "New"]
    store_document(tmp_path / "lake", "old.json", document("Old"), hours=-24 * 400)
    assert load_and_get_cities() == ["New", "New", "Old", "Old"]


def test_missing_data_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_fetch_health(spark, str(tmp_path / "mistyped"))


def test_new_checkpoint_is_rejected_for_non_empty_table(spark, tmp_path):
    store_document(
        tmp_path / "lake", "raw_weather_aldmere_2024-03-30_120000.json", document()
    )
    lake_df = stream_lake_folder(spark, str(tmp_path / "lake"))
    responses_df = archive.responses_from_documents(lake_df)
    table = CatalogTable.scratch(spark, "forecasts")

    assert load_new_documents(lake_df, table, f"{tmp_path}/loading").count() == 2
    with pytest.raises(UntrackedTableError):
        load_new_documents(lake_df, table, f"{tmp_path}/another")

    assert (
        archive.archive_snapshots(
            responses_df, str(tmp_path), f"{tmp_path}/archiving"
        ).count()
        == 1
    )
    with pytest.raises(UntrackedTableError):
        archive.archive_snapshots(responses_df, str(tmp_path), f"{tmp_path}/another")


def test_archive_accounts_for_every_object_and_prunes_partitions_by_date(
    spark, tmp_path, capsys
):
    contents = {
        "a.bak": document(),
        "b": document(),
        "c": document(),
        "cut": "{",
        "odd": '{"list":1}',
    }
    for day, (name, content) in enumerate(contents.items()):
        store_document(tmp_path / "lake", name, content, hours=24 * day)
    responses_df = archive.responses_from_documents(
        stream_lake_folder(spark, str(tmp_path / "lake"))
    )
    archived_df = archive.archive_snapshots(
        responses_df, str(tmp_path), f"{tmp_path}/archiving"
    )
    archive.extend_history(spark, str(tmp_path), f"{tmp_path}/extending")

    assert sorted(row.snapshot_name for row in archived_df.collect()) == [
        "a.bak",
        "b",
        "c",
    ]
    rejected = read_rejected_objects(spark, str(tmp_path)).drop("fetched_at").collect()
    assert sorted(rejected) == [("cut", "not_json"), ("odd", "wrong_type")]
    with settings(spark, {SINCE_SETTING: "2024-03-31", UNTIL_SETTING: "2024-03-31"}):
        for name in ("snapshots", "forecast_history"):
            single_day_df = read_table(spark, str(tmp_path), name)
            single_day_df.explain("formatted")
            assert re.search("PartitionFilters: .*2024-03-31", capsys.readouterr().out)
            assert {row.snapshot_name for row in single_day_df.collect()} == {"b"}
