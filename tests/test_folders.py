"""Test that on-disk directory listings include every file, regardless of its name."""

from datetime import timedelta

import pytest

from forecastlake.jobs.inventory import summarize_files_by_day, write_listing
from forecastlake.sources.document_lake import EmptyLakeError
from forecastlake.sources.files import Folder
from forecastlake.sources.folder_lake import FolderLake
from tests.helpers import NOON, to_epoch_seconds, store_document

SNAPSHOT = "raw_weather_a_2024-03-30_120000.json"


def test_paginated_listing_finds_and_opens_every_file(spark, tmp_path):
    names = [
        SNAPSHOT,
        "_marker",
        ".hidden",
        ".x.crc",
        "a b+c%20é",
        "[a]*{b}",
        "x:y",
        "in/side",
        "_in/x",
    ]
    contents = {name: f"content of {name}" for name in names} | {"empty": ""}
    for name, content in contents.items():
        store_document(tmp_path / "a lake", name, content)
    lake = FolderLake.list(spark, str(tmp_path / "a lake"), page=4)

    expected = sorted(
        (name, NOON, len(content.encode()), content)
        for name, content in contents.items()
    )
    for objects_df in (lake.open(lake.listing), lake.open_all()):
        assert sorted(objects_df.drop("city_key").collect()) == expected


def test_inventory_summarizes_files_by_day_and_kind(spark, tmp_path):
    files = [
        (SNAPSHOT, "{}", 0),
        (f"_{SNAPSHOT}", "", 1),
        (".a", "é", 1),
        ("x", "", 11),
        ("y", "z", 12),
    ]
    for file in files:
        store_document(tmp_path / "lake", *file)
    listing_df = write_listing(spark, str(tmp_path / "lake"), str(tmp_path / "listing"))
    today, hour = NOON.date(), timedelta(hours=1)
    assert sorted(summarize_files_by_day(listing_df).collect()) == [
        (today, "hidden", 2, 1, 2, f"_{SNAPSHOT}", NOON + hour),
        (today, "other", 1, 1, 0, "x", NOON + 11 * hour),
        (today, "snapshot", 1, 0, 2, SNAPSHOT, NOON),
        (today + timedelta(1), "other", 1, 0, 1, "y", NOON + 12 * hour),
    ]


def test_listing_raises_for_empty_or_missing_directory(spark, tmp_path):
    (tmp_path / "lake" / "only a folder").mkdir(parents=True)
    for name in ("lake", "mistyped"):
        with pytest.raises(EmptyLakeError):
            write_listing(
                spark, str(tmp_path / name), str(tmp_path / f"listing of {name}")
            )


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["by tasks alone", "as a bucket"]
)
def test_listing_matches_file_system(spark, tmp_path, monkeypatch, is_mounted):
    lake_dir = tmp_path / "lake é"
    for hours, name in enumerate(
        [SNAPSHOT, ".x.crc", "é %20", "a/b/deep", "a/_c", "d/e"]
    ):
        store_document(lake_dir, name, "x" * hours, hours)
    (lake_dir / "link").symlink_to(lake_dir / "d")
    (lake_dir / "broken link").symlink_to(lake_dir / "nothing")
    expected = sorted(Folder(spark, str(lake_dir)).files())
    monkeypatch.setattr(
        Folder, *(("files", None) if is_mounted else ("is_mounted", False))
    )
    monkeypatch.setattr(
        Folder, "_unfiltered", lambda folder: folder._files.getRawFileSystem()
    )

    listing = FolderLake.list(spark, str(lake_dir), page=2).listing.collect()
    assert len(listing) == 7
    assert (
        sorted(
            (name, 1000 * to_epoch_seconds(created_at), size)
            for name, created_at, size, _ in listing
        )
        == expected
    )
