"""Exact nearest-neighbour search for the most similar earlier days, without a cross join.

A k-d tree partitions the temperature profiles into regions of a few thousand profiles each. A
target's own region is searched first, which gives an upper bound on the distance to its analogs.
A second pass searches only the other regions that intersect that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecastlake.operators.ranking import top_per_group
from forecastlake.operators.skew import salt_hot_keys
from forecastlake.session import create_empty_df, materialize

PROFILES_PER_REGION = 2_048

# These bound the sample used to choose the splits: about a million profiles, or 67 MB.
_MAX_SPLIT_DEPTH = 18
_SAMPLES_PER_REGION = 4
_MIN_SAMPLES = 16_384
# Values are clipped to this bound when assigning regions, so outliers cannot overflow the rotation.
# Clipping never increases the distance between two profiles, so no analog is missed.
_COORDINATE_BOUND = 1e6
# Chunk sizes that limit how much data a task processes at a time.
_ROWS_PER_CHUNK = 1_024
_DISTANCES_PER_CHUNK = 100_000

_MATCH_SCHEMA = pa.schema(
    {
        "city_name": pa.string(),
        "target_date": pa.date32(),
        "analog_city": pa.string(),
        "analog_date": pa.date32(),
        "distance": pa.float64(),
    }
)


def _profiles_to_numpy(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["profile"]).to_numpy().reshape(batch.num_rows, -1)


def _dates_to_numpy(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["date"].cast(pa.int32()).to_numpy()


@dataclass(frozen=True)
class _Regions:
    """A k-d tree with median splits. Region 1 is the root, and region n has children 2n and 2n + 1.

    ``first_day`` is the earliest profile date in each region. Until `holding` populates it, all
    regions are treated as empty, so each row is assigned only to its own region.
    """

    rotation: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    depth: int
    first_day: np.ndarray

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_profiles: int, region_profiles: int
    ) -> "_Regions":
        """Build the tree from a sample, splitting each node on its highest-variance principal axis.

        The splits affect only performance, never the result.
        """
        depth = min(
            max(math.ceil(math.log2(num_profiles / region_profiles)), 0),
            _MAX_SPLIT_DEPTH,
        )
        fraction = min(
            max(_SAMPLES_PER_REGION * 2**depth, _MIN_SAMPLES) / num_profiles, 1.0
        )
        sample = _profiles_to_numpy(
            profiles.select("profile").sample(fraction, seed=1).toArrow()
        )
        sample = sample.clip(-_COORDINATE_BOUND, _COORDINATE_BOUND)
        winsorized = np.clip(sample, *np.quantile(sample, [0.01, 0.99], axis=0))
        rotation = np.linalg.eigh(
            np.cov(winsorized, rowvar=False, bias=True)
        ).eigenvectors
        axis = np.zeros(2**depth, np.int8)
        threshold = np.zeros(2**depth)
        members = {1: winsorized @ rotation}
        for region in range(1, 2**depth):
            points = members.pop(region)
            if len(points):
                axis[region] = points.std(axis=0).argmax()
                threshold[region] = np.median(points[:, axis[region]])
            is_above = points[:, axis[region]] > threshold[region]
            members[2 * region], members[2 * region + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(
            rotation,
            axis,
            threshold,
            depth,
            first_day=np.full(2 ** (depth + 1), np.inf),
        )

    def holding(self, candidates: DataFrame) -> "_Regions":
        """Return a copy with each region's earliest date, to prune those with no earlier profile."""
        min_dates = (
            candidates.groupBy("region").agg(F.min("date").alias("date")).toArrow()
        )
        regions = min_dates["region"].to_numpy()
        first_day = self.first_day.copy()
        for height in range(self.depth + 1):
            np.minimum.at(first_day, regions >> height, _dates_to_numpy(min_dates))
        return replace(self, first_day=first_day)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its own ``region`` and any within ``reach`` that has earlier dates."""

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
                    chunk = batch.slice(start, _ROWS_PER_CHUNK)
                    row_idx, region = self._descend(chunk)
                    yield chunk.take(row_idx).append_column("region", pa.array(region))

        return df.mapInArrow(
            assign_regions, f"{df.schema.toNullable().toDDL()}, region BIGINT"
        )

    def _descend(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = (
            _profiles_to_numpy(batch).clip(-_COORDINATE_BOUND, _COORDINATE_BOUND)
            @ self.rotation
        )
        days = _dates_to_numpy(batch)
        # Pad the radius to allow for floating-point error in the rotation.
        radius = batch["reach"].to_numpy() + 1e-9 * (1 + np.abs(points).max(axis=1))
        row_idx = np.arange(len(points))
        region = np.ones(len(points), np.int64)
        axis_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[row_idx, self.axis[region]] - self.cut[region]
            near_child = 2 * region + (split_offset > 0)
            far_child = near_child ^ 1
            far_offsets = axis_offsets.copy()
            far_offsets[np.arange(len(row_idx)), self.axis[region]] = split_offset
            within_radius = np.linalg.norm(far_offsets, axis=1) <= radius[row_idx]
            visit_far = within_radius & (self.first_day[far_child] < days[row_idx])
            row_idx = np.concatenate([row_idx, row_idx[visit_far]])
            region = np.concatenate([near_child, far_child[visit_far]])
            axis_offsets = np.concatenate([axis_offsets, far_offsets[visit_far]])
        return row_idx, region


def _nearest(
    targets: pa.Table, candidates: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each target's nearest earlier candidates within ``reach``, oldest first on ties."""
    candidates = candidates.sort_by([("date", "ascending"), ("city_name", "ascending")])
    candidate_values = _profiles_to_numpy(candidates).T.copy()
    candidate_days = _dates_to_numpy(candidates)
    labels = candidates.select(["city_name", "date"]).combine_chunks().to_batches()[0]
    for chunk in targets.to_batches(
        max(_DISTANCES_PER_CHUNK // candidates.num_rows, 1)
    ):
        hourly_pairs = zip(_profiles_to_numpy(chunk).T, candidate_values)
        distances = np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in hourly_pairs))
        distances[_dates_to_numpy(chunk)[:, None] <= candidate_days] = np.inf
        row_idx = np.arange(chunk.num_rows)
        for _ in range(count):
            nearest_idx = distances.argmin(axis=1)
            distance, distances[row_idx, nearest_idx] = (
                distances[row_idx, nearest_idx],
                np.inf,
            )
            columns = [
                chunk["city_name"],
                chunk["date"],
                *labels.take(nearest_idx).columns,
                distance,
            ]
            is_match = np.isfinite(distance) & (distance <= chunk["reach"].to_numpy())
            yield pa.record_batch(columns, schema=_MATCH_SCHEMA).filter(is_match)


def _search_regions(targets: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Return each target's top ``count`` matches in every ``region`` it is assigned to."""

    def search_region(target_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches = (
            _nearest(target_table, candidate_table, count)
            if target_table.num_rows and candidate_table.num_rows
            else []
        )
        return pa.Table.from_batches(matches, _MATCH_SCHEMA).combine_chunks()

    targets, candidates, keys = salt_hot_keys(targets, candidates, ["region"])
    cogrouped = targets.groupBy(*keys).cogroup(candidates.groupBy(*keys))
    return cogrouped.applyInArrow(search_region, from_arrow_schema(_MATCH_SCHEMA))


def find_nearest_earlier_profiles(
    targets: DataFrame,
    profiles: DataFrame,
    count: int,
    region_profiles: int = PROFILES_PER_REGION,
) -> DataFrame:
    """Find each target's ``count`` nearest profiles from earlier dates, by Euclidean distance.

    Both inputs need ``city_name``, ``date`` and a ``profile`` of finite numbers, with one target
    per city. Returns ``city_name``, ``place`` (the rank), ``target_date``, ``analog_city``,
    ``analog_date`` and ``distance``.
    """
    # Among identical profiles, only the oldest are needed: they are eligible for the most targets.
    dedup_keys = [F.xxhash64("profile"), "profile"]
    eligible = top_per_group(profiles, dedup_keys, ["date", "city_name"], count)
    eligible = materialize(eligible.drop("place"))
    num_profiles = eligible.count()
    if num_profiles == 0:
        return _rank_matches(
            create_empty_df(profiles.sparkSession, from_arrow_schema(_MATCH_SCHEMA)),
            count,
        )

    regions = _Regions.fit(eligible, num_profiles, region_profiles)
    infinite_radius = F.lit(math.inf)
    candidates = materialize(
        regions.spread(eligible.withColumn("reach", infinite_radius)).drop("reach")
    )
    own_region_targets = materialize(
        regions.spread(targets.withColumn("reach", infinite_radius))
    )
    initial_matches = materialize(
        _search_regions(own_region_targets, candidates, count)
    )

    upper_bound = F.when(F.count("*") == count, F.max("distance"))
    bounded = own_region_targets.join(
        initial_matches.groupBy("city_name").agg(upper_bound.alias("bound")),
        "city_name",
        "left",
    )
    bounded = bounded.selectExpr(
        *targets.columns, "region AS home", "least(bound, reach) AS reach"
    )
    cross_region_targets = materialize(
        regions.holding(candidates).spread(bounded).where("region != home")
    )
    return _rank_matches(
        initial_matches.unionByName(
            _search_regions(cross_region_targets, candidates, count)
        ),
        count,
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    ranked = top_per_group(
        matches, ["city_name"], ["distance", "analog_date", "analog_city"], count
    )
    return ranked.selectExpr("city_name", "place", "* EXCEPT (city_name, place)")
