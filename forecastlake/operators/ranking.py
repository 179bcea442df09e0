"""Top-N per group, deduplication and row numbering.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each task shuffles
only its local top rows and even a very large group adds little load to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastlake.operators.skew import Lookup, lookup_join
from forecastlake.session import checkpoint

Columns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, count: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1 in ``rank_col``. Keys may be null."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {count}")


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group, with its columns unchanged."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def first_per_group_by_join(
    df: DataFrame, keys: Columns, order_by: Columns, id_col: str
) -> DataFrame:
    """Like `first_per_group`, for wide rows: rank a narrow projection and join back on ``id_col``.

    ``df`` is scanned twice. Rows sharing an id must belong to the same group, and all of them are
    returned if one ranks first.
    """
    top_ids = first_per_group(df, keys, order_by).select(id_col)
    # Spark prunes nested fields through an inner join, but not through a semi-join.
    return lookup_join(df, top_ids, [id_col]).select(*df.columns)


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is known to be unique and possible duplicates.

    When duplicates are rare, this lets most wide rows skip the shuffle. If there are too many
    duplicate keys to broadcast, all rows are treated as possible duplicates.
    """
    hashed = df.withColumn("_key", F.xxhash64(key))
    duplicate_keys = Lookup.measure(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    if duplicate_keys.is_empty:
        return df, df.limit(0)
    if not duplicate_keys.is_small:
        return df.limit(0), df
    unique, possible_duplicates = (
        duplicate_keys.join(hashed, ["_key"], how) for how in ("left_anti", "left_semi")
    )
    return unique.drop("_key"), possible_duplicates.drop("_key")


def deduplicate_by_key(df: DataFrame, key: str, order_by: Columns) -> DataFrame:
    """Keep the first row per ``key``. Optimized for wide rows with few duplicates."""
    unique, possible_duplicates = split_by_key_uniqueness(df, key)
    return unique.union(first_per_group(possible_duplicates, [key], order_by))


def newest_snapshot_first() -> list[Column]:
    """Return the sort order for snapshots: fetch time, then name, both descending."""
    return [F.desc("fetched_at"), F.desc("snapshot_name")]


def newest_row_first() -> list[Column]:
    """Return the sort order for forecast rows: newest snapshot, then lowest list position."""
    return [*newest_snapshot_first(), F.asc("pos")]


def newest_request_first() -> list[Column]:
    """Return the sort order for requests: fetch time, then id, both descending."""
    return [F.desc("fetched_at"), F.desc("request_id")]


def recency() -> Column:
    """Return `newest_row_first` as an ordering key for ``max_by``, highest for the newest row."""
    return F.expr("struct(fetched_at, snapshot_name, -bigint(pos) AS earliness)")


def latest_snapshot(snapshots: DataFrame, per: Columns = ()) -> DataFrame:
    """Return the latest snapshot of each ``per`` group, or the latest overall if it is empty."""
    if per:
        return first_per_group(snapshots, per, newest_snapshot_first())
    return snapshots.orderBy(*newest_snapshot_first()).limit(1)


def get_latest_documents(snapshots: DataFrame, per: Columns) -> DataFrame:
    """Return the latest archived snapshot per group, keeping ``list`` out of the ranking step."""
    return first_per_group_by_join(
        snapshots, per, newest_snapshot_first(), "snapshot_name"
    )


def with_global_row_number(df: DataFrame, order_by: Columns) -> DataFrame:
    """Add a global 1-based row number as ``place``, avoiding a single-partition window.

    Each range partition is numbered locally, then offset by the sizes of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - min_serial
        preceding_rows += row_count
    offset_literals = [
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset_expr = f"array({', '.join(offset_literals)})[_range]"
    return sorted_df.selectExpr(f"_serial + {offset_expr} AS place", *df.columns)
