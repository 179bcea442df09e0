"""Tests for one-off and daily loads from folder and envelope lakes."""

from datetime import timedelta

import pytest

from forecastlake.jobs.daily import run_day
from forecastlake.jobs.landing import compact_lake
from forecastlake.jobs.load import (
    load_latest,
    load_latest_envelopes,
    latest_objects_per_city,
)
from forecastlake.schemas import FORECAST_COLUMNS
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.document_lake import EmptyLakeError, read_documents
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.folder_lake import FolderLake
from tests.helpers import (
    NOON,
    document,
    list_files,
    make_df,
    make_payload,
    store_document,
)
from tests.porto import PORTO, PORTO_ROWS


@pytest.fixture
def table(spark):
    return CatalogTable.scratch(spark, "forecasts")


@pytest.fixture
def lake(spark, tmp_path):
    """A lake where Porto has the latest file by modification time, but not by name.

    Brant's latest file is deliberately truncated.
    """
    folder = tmp_path / "documents"
    store_document(folder, "raw_weather_porto_2024-01-01_000000.json", PORTO, hours=5)
    store_document(
        folder, "raw_weather_porto_2024-01-02_000000.json", document("Old Porto")
    )
    store_document(
        folder, "raw_weather_a b+c%20_2024-01-01_000000.json", document("Abc")
    )
    store_document(
        folder, "raw_weather_brant_2024-01-01_000000.json", document("Brant")
    )
    store_document(
        folder, "raw_weather_brant_2024-01-02_000000.json", PORTO[:200], hours=1
    )
    store_document(folder, "notes.txt", "nothing to load")
    return FolderLake.list(spark, str(folder))


def test_load_profiles_before_deduplication_and_appends_on_rerun(lake, table):
    report = load_latest(lake, table, per_city=False)
    assert [
        tuple(row[name] for name in FORECAST_COLUMNS) for row in report.preview
    ] == PORTO_ROWS
    assert (report.row_count, report.null_counts["description"]) == (4, 1)
    assert report.counts == (False, 0, 3, 3)
    assert report.audit == (3, "2024-01-01 03:00:00", "2024-01-01 09:00:00", 1)
    assert sorted(table.read().collect()) == PORTO_ROWS[:2] + PORTO_ROWS[3:]

    assert load_latest(lake, table, per_city=False).counts == (True, 3, 3, 6)


def test_corrupt_latest_file_does_not_fall_back_to_older_file(lake, table):
    report = load_latest(lake, table)
    assert {row.city_name for row in table.read().collect()} == {"Porto", "Abc"}
    assert report.audit.unique_cities == 2


@pytest.mark.parametrize("per_city", [True, False])
def test_empty_latest_file_does_not_fall_back_to_older_file(spark, tmp_path, per_city):
    store_document(tmp_path, "raw_weather_porto_2024-01-01_000000.json", PORTO)
    store_document(tmp_path, "raw_weather_porto_2024-01-02_000000.json", "", hours=24)
    assert (
        load_latest(FolderLake.list(spark, str(tmp_path)), None, per_city).row_count
        == 0
    )


def test_loads_latest_file_with_hidden_filename(spark, tmp_path):
    store_document(tmp_path, "older.json", document())
    store_document(tmp_path, "_newer", PORTO, hours=1)
    assert (
        load_latest(
            FolderLake.list(spark, str(tmp_path)), None, per_city=False
        ).row_count
        == 4
    )


def test_superseded_files_are_not_read_when_other_cities_are_stale(spark, tmp_path):
    porto_files = [f"raw_weather_porto_2024-01-01_{i:06d}.json" for i in range(20)]
    for hours, name in enumerate(porto_files):
        store_document(tmp_path, name, PORTO, hours)
    for city in "abc":
        store_document(
            tmp_path, f"raw_weather_{city}_2023-01-01_000000.json", document(), -999
        )
    lake = FolderLake.list(spark, str(tmp_path))
    for name in porto_files[:-1]:
        (tmp_path / name).unlink()

    latest = sorted(latest_objects_per_city(lake).collect())
    assert [row.city_key for row in latest] == ["a", "b", "c", "porto"]
    assert (latest[-1].fetched_at, latest[-1].body) == (
        NOON + timedelta(hours=19),
        PORTO,
    )


def test_dry_run_does_not_modify_lake_or_state(spark, tmp_path, table):
    def dry_run():
        files_before = list_files(tmp_path)
        report = load_latest_envelopes(lake, None, state=state_path)
        assert list_files(tmp_path) == files_before
        return report.row_count

    lake = EnvelopeLake(spark, str(tmp_path / "lake"))
    state_path = str(tmp_path / "state")
    lake.land(
        make_df(
            spark,
            "payloads",
            [make_payload(1), make_payload(2, "Brant", NOON + timedelta(5))],
        )
    )
    assert dry_run() == 4
    landed_files = list_files(lake.path)
    load_latest_envelopes(lake, table, state=state_path)
    assert list_files(lake.path) == landed_files

    lake.land(
        make_df(spark, "payloads", [make_payload(3, "Late for a day that was merged")])
    )
    assert dry_run() == 6


def test_dry_run_does_not_create_table(spark, lake):
    counts_before = (
        spark.sql("SHOW NAMESPACES").count(),
        spark.sql("SHOW TABLES").count(),
    )
    report = load_latest(lake, table=None)
    assert (report.row_count, report.counts, report.audit) == (6, None, None)
    assert (
        spark.sql("SHOW NAMESPACES").count(),
        spark.sql("SHOW TABLES").count(),
    ) == counts_before


@pytest.mark.parametrize("per_city", [True, False])
def test_empty_lake_raises_error(spark, tmp_path, table, per_city):
    with pytest.raises(EmptyLakeError):
        load_latest(FolderLake.list(spark, str(tmp_path)), table, per_city)
    with pytest.raises(EmptyLakeError):
        load_latest_envelopes(EnvelopeLake(spark, str(tmp_path)), table, per_city)
    assert not table.exists()


def test_inferred_schema_includes_unused_fields(spark, tmp_path):
    store_document(tmp_path, "porto.json", PORTO)
    (row,) = read_documents(spark, str(tmp_path)).collect()
    assert (row.snapshot_name, row.city.unused, len(row.list)) == ("porto.json", 1, 4)


def test_compaction_accounts_for_every_object_and_is_idempotent(spark, tmp_path, lake):
    envelope_lake = EnvelopeLake(spark, str(tmp_path / "envelopes"))
    for run in ("first", "second"):
        rejected_df = compact_lake(lake.open_all(), envelope_lake, str(tmp_path / run))
        assert sorted(row.reason for row in rejected_df.collect()) == [
            "not_json",
            "other_name",
        ]
        assert envelope_lake.envelopes().count() == 4
    assert sum(path.suffix == ".json" for path in list_files(envelope_lake.path)) == 1
    assert PORTO in {row.body for row in envelope_lake.snapshots().collect()}
    assert (
        load_latest_envelopes(envelope_lake, table=None, per_city=False).row_count == 4
    )


def test_city_with_failed_fetch_is_reloaded_without_reading_old_partitions(
    spark, tmp_path, table
):
    days = [NOON + timedelta(offset) for offset in range(3)]
    rows = [make_payload(0, "Aldmere", days[0], status=503)]
    rows += [make_payload(1, "Aldmere", days[1]), make_payload(2, "Brant", days[1])]
    rows += [
        make_payload(3, "Aldmere", days[2], status=503),
        make_payload(4, "BRANT", days[2], body=PORTO),
    ]
    payloads_df = make_df(spark, "payloads", rows)
    lake = EnvelopeLake(spark, str(tmp_path / "lake"))
    state_path = str(tmp_path / "state")

    outage_report = run_day(days[0].date(), payloads_df, lake, table, state_path)
    assert (outage_report.landed, outage_report.load.audit) == (0, (0, None, None, 0))
    assert run_day(
        days[1].date(), payloads_df, lake, table, state_path
    ).load.counts == (True, 0, 4, 4)

    # Corrupt the existing files so that the next run fails if it reads them again.
    for path in tmp_path.glob("lake/fetch_date=*/*.json"):
        path.write_text("unreadable")
    final_report = run_day(days[2].date(), payloads_df, lake, table, state_path)
    assert final_report.landed == 1
    cities = sorted(row.city_name for row in final_report.load.rows.collect())
    assert cities == 2 * ["Aldmere"] + 3 * ["Porto"]
