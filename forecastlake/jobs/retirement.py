"""Archive data for delisted cities to cold storage."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.naming import city_from_snapshot_name
from forecastlake.operators.skew import Lookup
from forecastlake.sources.versioned_table import VersionedTable

# Maps each table with per-request data to the column that identifies the requested city.
REQUEST_COLUMNS = {
    "payloads": "city_query",
    "lake_files": "object_name",
    "snapshots": "city_query",
    "forecast_history": "snapshot_name",
}


def _city_key(column: str) -> Column:
    return F.lower(
        column if column == "city_query" else city_from_snapshot_name(column)
    ).alias("city_key")


def archive_delisted_cities(
    table_name: str, locations: DataFrame, live: VersionedTable, cold: VersionedTable
) -> DataFrame:
    """Move rows whose city is not in ``locations`` from ``live`` to ``cold``, unchanged.

    ``table_name`` is a key of `REQUEST_COLUMNS`. Matching ignores case but not whitespace, and rows
    with a null city key stay live. Returns the initial, live and cold row counts per city key.

    The cold table records the live version it archived from as its batch ID. If a run fails
    between the two writes, the next run completes the move, even if ``locations`` has changed.
    No other job should write to ``live`` until the move is complete.
    """
    key = _city_key(REQUEST_COLUMNS[table_name])
    before = live.read()

    def filter_live_rows(keys: Lookup, how: str) -> DataFrame:
        return keys.join(live.read().select("*", key), ["city_key"], how).select(
            *before.columns
        )

    if cold.has_batch(live.version):
        archived_keys = Lookup.measure(cold.read_last_write().select(key).distinct())
        live.replace(filter_live_rows(archived_keys, "left_anti"))

    live_keys = live.read().select(key).filter("city_key IS NOT NULL").distinct()
    listed_keys = locations.select(_city_key("city_query")).distinct()
    delisted_keys = Lookup.measure(live_keys.join(listed_keys, "city_key", "left_anti"))
    if not delisted_keys.is_empty:
        cold.append(filter_live_rows(delisted_keys, "left_semi"), batch_id=live.version)
        live.replace(filter_live_rows(delisted_keys, "left_anti"))

    archived = cold.read() if cold.exists() else before.limit(0)
    datasets = {"before": before, "live": live.read(), "cold": archived}
    labeled = (
        df.select(key, F.lit(label).alias("place")) for label, df in datasets.items()
    )
    counts = [
        F.expr(f"count_if(place = '{label}') AS rows_{label}") for label in datasets
    ]
    counts_by_city = reduce(DataFrame.union, labeled).groupBy("city_key").agg(*counts)
    return counts_by_city.select(F.lit(table_name).alias("table_name"), "*")
