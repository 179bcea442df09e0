"""Helpers for SCD Type 2 tables, in which each row has a validity interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from forecastlake.operators.timeline import Timeline, TimelineSteps


def keep_changes(columns: Sequence[str]) -> TimelineSteps:
    """Return timeline steps that keep only rows where ``columns`` differ from the previous fetch.

    Rows with the same ``fetched_at`` are deduplicated, keeping the last. Each output row gets a
    1-based ``version`` and is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_to`` is null for the current version.
    """
    values_expr = f"struct({', '.join(columns)})"

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            df.transform(timeline.once_per, ["fetched_at"])
            .transform(timeline.previous, "before", values_expr)
            .filter(f"NOT before <=> {values_expr}")
            .drop("before")
            .transform(timeline.numbered, "version")
            .transform(timeline.following, "valid_to", "fetched_at")
            .withColumnRenamed("fetched_at", "valid_from")
        )

    return build_versions


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at the given UTC timestamp."""
    ts_literal = f"TIMESTAMP_NTZ '{timestamp}'"
    return versions.filter(
        f"valid_from <= {ts_literal} AND (valid_to > {ts_literal} OR valid_to IS NULL)"
    )
