"""Track each city's latest envelope incrementally across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.operators.payloads import decode_documents
from forecastlake.operators.ranking import (
    first_per_group_by_join,
    first_per_group,
    newest_request_first,
)
from forecastlake.session import materialize
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.versioned_table import VersionedTable


def _merge_latest_snapshots(
    lake: EnvelopeLake, days: set[str], previous: DataFrame | None
) -> DataFrame:
    keys = [F.lower("city_query")]
    order = [*newest_request_first(), F.desc("snapshot_name")]
    envelopes = lake.fetched_on(days)
    if len(days) > 1:
        # Deduplicate before decoding only across multiple days, where most rows are superseded.
        envelopes = first_per_group_by_join(envelopes, keys, order, "snapshot_name")
    snapshots = decode_documents(envelopes).drop("body", "replaces")
    if previous is not None:
        snapshots = snapshots.unionByName(previous)
    return first_per_group(snapshots, keys, order)


def get_latest_envelopes(
    lake: EnvelopeLake,
    state_path: str | None = None,
    save: bool = True,
    through: int | None = None,
) -> DataFrame:
    """Return the latest decoded envelope per city, matching ``city_query`` case-insensitively.

    With ``state_path``, only dates landed since the last saved state are listed and read,
    regardless of the lake's age. Otherwise the whole lake is scanned. The lake is never modified.
    ``through`` is the last journal entry number to include, for loading a backlog day by day.
    """
    table = VersionedTable(lake.spark, state_path) if state_path else None
    previous = table.read() if table and table.exists() else None
    pending = lake.landings(after=table.batch_id if table else -1)
    to_process = [
        entry for entry in pending if through is None or entry.number <= through
    ]
    days = {entry.day for entry in to_process}
    if previous is None:
        days |= lake.days() - {entry.day for entry in pending}
    elif not to_process:
        return previous

    merged = _merge_latest_snapshots(lake, days, previous)
    if not (table and save):
        return materialize(merged)
    table.replace(merged, to_process[-1].number if to_process else None)
    return table.read()
