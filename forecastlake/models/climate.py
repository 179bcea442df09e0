"""Per-city climate models built from the current forecasts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import DAY
from forecastlake.functions.weather import is_plausible
from forecastlake.operators.history import current_forecasts
from forecastlake.operators.singular_vectors import compute_top_singular_vectors
from forecastlake.session import checkpoint, create_local_df, materialize

_CLUSTER_FEATURES = ("mean_celsius", "sd_celsius", "mean_wind")
_PATTERN_SCHEMA = """city_name STRING, pattern INT, loading DOUBLE,
    variance_share DOUBLE, days BIGINT"""


def _current_temperatures(history: DataFrame) -> DataFrame:
    return current_forecasts(history).filter(is_plausible("temperature_celsius"))


def climate_clusters(history: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster cities with k-means on standardized temperature (mean, stddev) and mean wind."""
    city_stats = checkpoint(
        _current_temperatures(history)
        .filter(is_plausible("wind_speed"))
        .groupBy("city_name")
        .agg(
            F.avg("temperature_celsius").alias("mean_celsius"),
            F.stddev_pop("temperature_celsius").alias("sd_celsius"),
            F.avg("wind_speed").alias("mean_wind"),
        )
    )
    moments = [
        f"struct(avg({feature}), stddev_pop({feature}))"
        for feature in _CLUSTER_FEATURES
    ]
    num_cities, *feature_stats = city_stats.selectExpr("count(*)", *moments).first()
    if num_cities == 0:
        return city_stats.withColumn("cluster_id", F.lit(0))
    standardized = [
        (F.col(feature) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(_CLUSTER_FEATURES, feature_stats)
    ]
    features_df = city_stats.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=1e-3, seed=1, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def diurnal_cycle_fit(history: DataFrame) -> DataFrame:
    """Fit a cosine to each city's daily temperature cycle: mean level, amplitude and peak UTC hour.

    A phase-shifted cosine is a linear combination of a cosine and a sine, so the least-squares fit
    has a closed form in terms of their covariances.
    """
    covariances = {"cc": "c, c", "cs": "c, s", "ss": "s, s", "ct": "c, t", "st": "s, t"}
    moments = (
        _current_temperatures(history)
        .selectExpr(
            "city_name", "temperature_celsius AS t", f"pmod(dt, {DAY}) AS clock"
        )
        .selectExpr(
            "*",
            f"cos(2 * pi() * clock / {DAY}) AS c",
            f"sin(2 * pi() * clock / {DAY}) AS s",
        )
        .groupBy("city_name")
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("clock").alias("times_of_day"),
            *(F.avg(name).alias(name) for name in ("c", "s", "t")),
            *(
                F.expr(f"covar_pop({pair}) AS {name}")
                for name, pair in covariances.items()
            ),
        )
    )
    coefficients = moments.filter("times_of_day >= 3").selectExpr(
        "*",
        "try_divide(ss * ct - cs * st, cc * ss - cs * cs) AS cosine",
        "try_divide(cc * st - cs * ct, cc * ss - cs * cs) AS sine",
    )
    return coefficients.selectExpr(
        "city_name",
        "points",
        "t - cosine * c - sine * s AS level_celsius",
        "hypot(cosine, sine) AS amplitude",
        "IF(amplitude < 1e-6, NULL, (atan2(sine, cosine) * 12 / pi() + 24) % 24) AS peak_hour",
    )


def _daily_anomalies(forecasts: DataFrame) -> DataFrame:
    """Build one L2-normalized row per city of daily anomalies from its time-of-day means."""
    baseline = (
        f"avg(temperature_celsius) OVER (PARTITION BY city_name, pmod(dt, {DAY}))"
    )
    return (
        forecasts.selectExpr(
            "city_name",
            f"floor(dt / {DAY}) AS day",
            f"temperature_celsius - {baseline} AS anomaly",
        )
        .groupBy("city_name", "day")
        .agg(F.avg("anomaly").alias("anomaly"))
        .groupBy("city_name")
        .agg(
            F.expr("collect_list(struct(day, anomaly)) AS series"),
            F.expr("sqrt(sum(anomaly * anomaly)) AS length"),
        )
        .filter("length > 1e-9")
        .selectExpr(
            "city_name",
            "series.day AS columns",
            "transform(series.anomaly, anomaly -> anomaly / length) AS values",
        )
    )


def regional_temperature_patterns(
    history: DataFrame, num_patterns: int = 5
) -> DataFrame:
    """Compute the leading patterns of temperature covariation across cities.

    Each city is represented by its L2-normalized series of daily anomalies, with 0 for missing
    days. The patterns are the empirical orthogonal functions (EOFs) of these series; computing them
    requires only a few values per day on a single node. ``loading``, from -1 to 1, is a city's
    correlation with a ``pattern``, and ``variance_share`` is the pattern's explained variance ratio.
    """
    anomalies = materialize(_daily_anomalies(_current_temperatures(history)))
    num_cities = anomalies.count()
    if num_cities == 0:
        return create_local_df(history.sparkSession, [], _PATTERN_SCHEMA)
    basis, eigenvalues = compute_top_singular_vectors(anomalies, num_patterns)
    loadings = anomalies.withColumn("loadings", basis.coordinates())
    return loadings.selectExpr("*", "posexplode(loadings) AS (index, loading)").select(
        "city_name",
        F.expr("index + 1 AS pattern"),
        "loading",
        F.get(F.lit((eigenvalues / num_cities).tolist()), "index").alias(
            "variance_share"
        ),
        F.size("columns").cast("long").alias("days"),
    )
