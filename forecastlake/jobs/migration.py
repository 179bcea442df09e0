"""Rekey the warehouse table by city ID to separate same-named cities and unify spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.naming import city_from_snapshot_name
from forecastlake.functions.times import parse_forecast_time
from forecastlake.jobs.counting import require_equal
from forecastlake.operators.history import count_distinct_rows, distinct_rows
from forecastlake.operators.skew import lookup_join
from forecastlake.schemas import FORECAST_VALUES, LINEAGE_COLUMNS
from forecastlake.session import materialize
from forecastlake.sources.versioned_table import VersionedTable


def resolve_city_ids(names: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resolve each ``snapshot_name`` to a ``city_id`` and record the method in ``matched_by``.

    Prefers the archived snapshot's own ID ('snapshot'), then falls back to the city query in its
    name if all archived responses to that query agree on the ID ('request'). Unresolved names are
    'ambiguous' if the responses conflict and 'unknown' otherwise.
    """
    identified = snapshots.filter("city.id IS NOT NULL")
    by_snapshot = identified.selectExpr("snapshot_name", "city.id AS own_id")
    by_request = identified.groupBy(F.lower("city_query").alias("request")).agg(
        F.min("city.id").alias("least_id"), F.max("city.id").alias("greatest_id")
    )
    keys = names.select(
        "snapshot_name", city_from_snapshot_name("snapshot_name").alias("request")
    )
    matched = lookup_join(keys, by_request, ["request"], "left").join(
        by_snapshot, "snapshot_name", "left"
    )
    return matched.selectExpr(
        "snapshot_name",
        "coalesce(own_id, IF(least_id = greatest_id, least_id, NULL)) AS city_id",
        """CASE WHEN own_id IS NOT NULL THEN 'snapshot' WHEN least_id = greatest_id THEN 'request'
            WHEN least_id IS NOT NULL THEN 'ambiguous' ELSE 'unknown' END AS matched_by""",
    )


def migrate_to_city_ids(
    history: DataFrame, snapshots: DataFrame, table: VersionedTable
) -> None:
    """Write deduplicated ``history`` to ``table`` with city IDs and parsed timestamps.

    Unmatched rows are kept, and invalid times become null. The new table is committed only if it
    contains each snapshot's rows exactly once. The source table is not modified.
    """
    expected = materialize(count_distinct_rows(history, "snapshot_name"))

    def validate_counts(written: DataFrame) -> None:
        counts = count_distinct_rows(written, "snapshot_name").toDF(
            "snapshot_name", "rows", "keys"
        )
        compared = counts.join(expected, "snapshot_name", "full")
        mismatches = compared.filter(
            "NOT (rows <=> distinct_rows AND keys <=> distinct_rows)"
        )
        require_equal("snapshots with lost or doubled rows", mismatches.count(), 0)

    city_ids = resolve_city_ids(expected, snapshots)
    migrated = lookup_join(distinct_rows(history), city_ids, ["snapshot_name"]).select(
        "city_id",
        "matched_by",
        "city_name",
        parse_forecast_time().alias("forecast_at"),
        *FORECAST_VALUES,
        *LINEAGE_COLUMNS,
    )
    table.replace(migrated, check=validate_counts)
