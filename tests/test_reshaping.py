"""Tests for migrating to city IDs and archiving delisted cities."""

import pytest

from forecastlake.jobs import migration
from forecastlake.jobs.counting import CountMismatchError
from forecastlake.jobs.retirement import archive_delisted_cities
from forecastlake.sources.versioned_table import VersionedTable
from tests.helpers import NOON, make_forecast, make_df, make_payload, snapshot


def make_snapshot_name(city: str) -> str:
    return f"raw_weather_{city}_2024-03-30_120000.json"


@pytest.fixture
def old_tables(spark):
    responses = [
        (make_snapshot_name("twin"), "Twin", 1),
        ("b", "TWIN", 2),
        ("c", "Solo", 3),
        ("d", "Solo", None),
    ]
    snapshots = [
        snapshot(name, [], city=query, city_id=city_id)
        for name, query, city_id in responses
    ]
    names = [
        make_snapshot_name("twin"),
        make_snapshot_name("solo"),
        make_snapshot_name("twin").replace("12", "13"),
        make_snapshot_name("Solo"),
        "d",
    ]
    history_rows = [
        make_forecast(name, pos, NOON if pos else "2024-02-30 00:00:00")
        for pos, name in enumerate(names)
    ]
    return make_df(spark, "forecast_history", 2 * history_rows), make_df(
        spark, "snapshots", snapshots
    )


def test_city_id_is_resolved_from_snapshot_or_unambiguous_responses(spark, old_tables):
    table = VersionedTable.scratch(spark)
    migration.migrate_to_city_ids(*old_tables, table)
    assert table.read().orderBy("pos").select(
        "city_id", "matched_by", "forecast_at"
    ).collect() == [
        (1, "snapshot", None),
        (3, "request", NOON),
        (None, "ambiguous", NOON),
        (None, "unknown", NOON),
        (None, "unknown", NOON),
    ]


def test_migration_with_duplicate_rows_is_not_published(spark, old_tables, monkeypatch):
    table = VersionedTable.scratch(spark)
    monkeypatch.setattr(migration, "distinct_rows", lambda df: df)
    with pytest.raises(CountMismatchError):
        migration.migrate_to_city_ids(*old_tables, table)
    assert not table.exists()


def test_interrupted_archival_completes_after_city_list_changes(spark, monkeypatch):
    def run_archival(*active_cities):
        locations_df = make_df(
            spark, "locations", [{"city_query": city} for city in active_cities]
        )
        return sorted(
            row[1:]
            for row in archive_delisted_cities(
                "payloads", locations_df, live_table, archive_table
            ).collect()
        )

    def fail_replace(*args):
        raise OSError("stopped")

    live_table = VersionedTable.scratch(spark)
    archive_table = VersionedTable.scratch(spark)
    payloads_df = make_df(
        spark,
        "payloads",
        2 * [make_payload(n, city) for n, city in enumerate(["É", "é ", "b"])],
    )
    live_table.append(payloads_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "replace", fail_replace)
        run_archival("é", "B", None)

    assert run_archival("é") == [("b", 2, 0, 2), ("é", 2, 2, 0), ("é ", 2, 0, 2)]
    assert run_archival("é") == [("b", 0, 0, 2), ("é", 2, 2, 0), ("é ", 0, 0, 2)]
    assert sorted(live_table.read().union(archive_table.read()).collect()) == sorted(
        payloads_df.collect()
    )
