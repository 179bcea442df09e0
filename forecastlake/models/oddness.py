"""Unsupervised anomaly detection for snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.geo import great_circle_km, is_valid_coordinate
from forecastlake.functions.times import HOUR, epoch_seconds
from forecastlake.functions.weather import PLAUSIBLE_RANGES
from forecastlake.operators.ranking import with_global_row_number
from forecastlake.operators.skew import lookup_join
from forecastlake.session import materialize

ANOMALY_THRESHOLD = 5.0

# Maps each snapshot feature to its minimum scale. Without this floor, any deviation in a feature
# that is identical for most snapshots, such as list length, would get an infinite score.
ANOMALY_FEATURES = {
    "temperature": 5.0,
    "unlike_its_city": 2.0,
    "temperature_range": 3.0,
    "pressure": 5.0,
    "wind_range": 2.0,
    "entries": 0.25,
    "hours_to_first_entry": 1.5,
    "hours_between_entries": 0.35,
    "missing_share": 0.05,
    "implausible_share": 0.004,
    "repeated_list": 0.05,
    "km_from_usual_place": 20.0,
}

_ID_COLUMNS = ("snapshot_name", "city_query", "fetched_at")
_MEASURES = {
    "kelvin": "main.temp",
    "pressure": "main.pressure",
    "wind_speed": "wind.speed",
}
_CITY_BASELINE_COLUMNS = ("temperature", "lat", "lon")
# Width of the central 80% of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.56


def _quantile(sorted_col: str, fraction: float) -> Column:
    return F.get(sorted_col, (F.array_size(sorted_col) * fraction).cast("int"))


def _count_implausible(measure: str) -> Column:
    return F.array_size(
        F.filter(measure, lambda value: ~value.between(*PLAUSIBLE_RANGES[measure]))
    )


def _extract_base_features(snapshots: DataFrame) -> DataFrame:
    """Extract features that depend on a single snapshot. ``entries`` is log2(list length + 1)."""
    sorted_measures = {
        name: F.sort_array(
            F.filter(f"list.{path}", lambda value: value.between(-1e300, 1e300))
        )
        for name, path in _MEASURES.items()
    }
    arrays_df = snapshots.withColumns(
        {**sorted_measures, "times": F.array_compact("list.dt")}
    )
    num_entries = F.zeroifnull(F.array_size("list.dt"))
    num_values = sum(F.array_size(name) for name in _MEASURES)
    first_hour, last_hour = (
        F.try_element_at("times", F.lit(index)) / HOUR for index in (1, -1)
    )
    has_valid_coords = is_valid_coordinate("city.coord.lat", "city.coord.lon")
    features = {
        "temperature": _quantile("kelvin", 0.5),
        "temperature_range": _quantile("kelvin", 0.9) - _quantile("kelvin", 0.1),
        "pressure": _quantile("pressure", 0.5).cast("double"),
        "wind_range": _quantile("wind_speed", 0.9) - _quantile("wind_speed", 0.1),
        "entries": F.log2(num_entries + 1),
        "hours_to_first_entry": F.array_min("times") / HOUR
        - epoch_seconds("fetched_at") / HOUR,
        "hours_between_entries": F.try_divide(
            last_hour - first_hour, F.array_size("times") - 1
        ),
        "missing_share": 1 - F.try_divide(num_values, num_entries * len(_MEASURES)),
        "implausible_share": F.try_divide(
            sum(map(_count_implausible, _MEASURES)), num_values
        ),
        "content": F.when(num_values > 0, F.xxhash64("times", *_MEASURES)),
        "lat": F.when(has_valid_coords, F.col("city.coord.lat")),
        "lon": F.when(has_valid_coords, F.col("city.coord.lon")),
    }
    return arrays_df.select(
        *_ID_COLUMNS, *(expr.alias(name) for name, expr in features.items())
    )


def extract_snapshot_features(snapshots: DataFrame) -> DataFrame:
    """Return one row of `ANOMALY_FEATURES` per snapshot, with nulls where inputs are missing.

    Three of the features compare a snapshot with others that have the same ``city_query``.
    """
    base_features = materialize(_extract_base_features(snapshots))
    city_baselines = base_features.groupBy("city_query").agg(
        *(
            F.percentile_approx(name, 0.5).alias(f"usual_{name}")
            for name in _CITY_BASELINE_COLUMNS
        )
    )
    duplicates = (
        base_features.groupBy("city_query", "content")
        .agg(F.min("fetched_at").alias("first_seen"), F.count("*").alias("fetches"))
        .filter("fetches > 1")
    )
    joined = lookup_join(base_features, city_baselines, ["city_query"])
    joined = lookup_join(joined, duplicates, ["city_query", "content"], "left")
    distance = great_circle_km("lat", "lon", "usual_lat", "usual_lon")
    relative_features = {
        "unlike_its_city": F.col("temperature") - F.col("usual_temperature"),
        "repeated_list": F.expr("IF(fetched_at > first_seen, 1D, 0D)"),
        "km_from_usual_place": F.when(F.isnotnull("lat"), distance),
    }
    return joined.withColumns(relative_features).select(*_ID_COLUMNS, *ANOMALY_FEATURES)


def score_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rank all snapshots by anomaly score, highest first.

    Each feature is standardized using its median and interdecile range, which are robust to
    outliers. ``score`` is a snapshot's largest absolute robust z-score, and ``reason`` is the
    feature that produced it.
    """
    df = extract_snapshot_features(snapshots)
    deciles = (
        F.percentile_approx(name, [0.1, 0.5, 0.9], 1_000) for name in ANOMALY_FEATURES
    )
    feature_scores = []
    for (name, min_scale), quantiles in zip(
        ANOMALY_FEATURES.items(), df.agg(*deciles).first()
    ):
        p10, median, p90 = quantiles or (0, 0, 0)
        scale = max((p90 - p10) / _INTERDECILE_RANGE_SIGMAS, min_scale)
        score = F.zeroifnull(F.abs(F.col(name) - median) / scale)
        feature_scores.append(
            F.struct(score.alias("score"), F.lit(name).alias("reason"))
        )
    scored = df.withColumn("worst", F.greatest(*feature_scores)).selectExpr(
        *_ID_COLUMNS, "worst.*", f"worst.score > {ANOMALY_THRESHOLD} AS odd"
    )
    return with_global_row_number(scored, [F.desc("score"), "snapshot_name"])
