"""Tests that evaluate models on holdout data and on synthetic data with known structure."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecastlake.models import (
    climate,
    conditions,
    oddness,
    outlook,
    queries,
    temperature,
)
from forecastlake.models.holdout import fetched_from
from forecastlake.models.queries import CUTOFF
from forecastlake.sources.datasets import read_history, read_snapshots
from forecastlake.sql_fragments import (
    ARCHIVED_ENTRIES,
    CONDITION,
    CURRENT_FORECASTS,
    TIMED_FORECASTS,
    first_per_group,
)
from tests.helpers import (
    NOON,
    entry,
    make_forecast,
    make_df,
    read_rows,
    run_sql,
    snapshot,
)

ROW_KEY_COLUMNS = ["snapshot_name", "pos"]
VALID_TEMPERATURE_SQL = "temperature_celsius BETWEEN -90 AND 60"
HAS_PRECIPITATION_SQL = (
    "(description ILIKE '%rain%' OR description ILIKE '%snow%')::INTEGER"
)
MIN_TRAINING_ROWS = 10_000


def table(df, sort_by=ROW_KEY_COLUMNS) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_by, ignore_index=True)


def cases(data_dir, value_sql, filter_sql) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Build reference training and holdout sets with a SQL join.

    The ``said`` column holds each example's raw forecast value.
    """
    forecasts_sql = (
        f"(SELECT *, {value_sql} AS said FROM {TIMED_FORECASTS} WHERE {filter_sql})"
    )
    outcomes_sql = first_per_group(
        f"{forecasts_sql} WHERE lead_days >= 0 AND lead_days < 1", "city_name, ts"
    )
    examples = run_sql(
        f"""SELECT early.*, late.said AS outcome FROM {forecasts_sql} AS early
        JOIN {outcomes_sql} AS late USING (city_name, ts) WHERE early.lead_days >= 1""",
        data_dir,
    ).to_pandas()
    holdout = examples[examples.fetched_at >= str(CUTOFF)].sort_values(
        ROW_KEY_COLUMNS, ignore_index=True
    )
    return examples[examples.ts < str(CUTOFF)], holdout


def assert_same_columns(actual, expected, columns):
    assert len(actual) > 0
    pd.testing.assert_frame_equal(actual[columns], expected[columns])


def test_sample_data_has_enough_training_rows_for_accuracy_checks(sample_dir):
    training, _ = cases(
        sample_dir,
        HAS_PRECIPITATION_SQL,
        f"{VALID_TEMPERATURE_SQL} AND {CONDITION} IS NOT NULL",
    )
    assert len(training) >= MIN_TRAINING_ROWS


def test_temperature_correction_outperforms_raw_forecast(spark, any_dir):
    training, holdout = cases(any_dir, "temperature_celsius", VALID_TEMPERATURE_SQL)
    actual = table(queries.temperature_correction_model(spark, any_dir))
    assert_same_columns(
        actual,
        holdout,
        [*ROW_KEY_COLUMNS, "city_name", "temperature_celsius", "outcome"],
    )
    assert np.isfinite(actual.corrected_celsius).all()
    if len(training) >= MIN_TRAINING_ROWS:
        raw_mae = (actual.temperature_celsius - actual.outcome).abs().mean()
        assert (
            actual.corrected_celsius - actual.outcome
        ).abs().mean() <= 0.95 * raw_mae


def test_intervals_have_80_percent_coverage_and_outperform_fixed_width_baseline(
    spark, any_dir
):
    def compute_interval_score(low, high):
        miss_distance = (low - actual.outcome).clip(lower=0) + (
            actual.outcome - high
        ).clip(lower=0)
        return (high - low + 10 * miss_distance).mean()

    training, holdout = cases(any_dir, "temperature_celsius", VALID_TEMPERATURE_SQL)
    actual = table(queries.temperature_intervals(spark, any_dir))
    assert_same_columns(actual, holdout, [*ROW_KEY_COLUMNS, "outcome"])
    assert (actual.high_celsius - actual.low_celsius).between(0, 300).all()
    if len(training) >= MIN_TRAINING_ROWS:
        assert (
            0.7
            <= actual.outcome.between(actual.low_celsius, actual.high_celsius).mean()
            <= 0.9
        )
        low, high = (training.outcome - training.said).quantile([0.1, 0.9])
        baseline_score = compute_interval_score(holdout.said + low, holdout.said + high)
        assert (
            compute_interval_score(actual.low_celsius, actual.high_celsius)
            < baseline_score
        )


def test_rain_classifier_outperforms_raw_forecast_and_base_rate(spark, any_dir):
    def compute_brier_score(probability):
        return ((probability - actual.outcome) ** 2).mean()

    training, holdout = cases(any_dir, HAS_PRECIPITATION_SQL, "description IS NOT NULL")
    actual = table(queries.rain_classifier(spark, any_dir))
    assert_same_columns(
        actual, holdout.assign(wet=holdout.said), [*ROW_KEY_COLUMNS, "wet", "outcome"]
    )
    assert actual.probability.between(0, 1).all()
    if len(training) >= MIN_TRAINING_ROWS:
        baseline_score = min(
            compute_brier_score(actual.wet),
            compute_brier_score(training.outcome.mean()),
        )
        assert compute_brier_score(actual.probability) <= 0.9 * baseline_score


def test_imputed_descriptions_outperform_majority_class_baseline(spark, any_dir):
    query = f"SELECT DISTINCT *, {CONDITION} AS label FROM forecast_history"
    history = run_sql(query, any_dir).to_pandas().sort_values(ROW_KEY_COLUMNS)
    needs_prediction = history.label.isna() | (history.fetched_at >= str(CUTOFF))
    training = history[~needs_prediction]

    actual = table(queries.impute_descriptions(spark, any_dir))
    assert_same_columns(
        actual, history[needs_prediction].reset_index(), [*ROW_KEY_COLUMNS, "label"]
    )
    assert actual.predicted.isin(training.label).all()
    if len(training) >= MIN_TRAINING_ROWS:
        labelled = actual.dropna()
        baseline_accuracy = (labelled.label == training.label.mode()[0]).mean()
        assert (labelled.label == labelled.predicted).mean() >= baseline_accuracy + 0.15


@pytest.mark.parametrize(
    ("model", "predictions"),
    [
        (
            temperature.bounded_cases,
            ["corrected_celsius", "low_celsius", "high_celsius"],
        ),
        (conditions.rain_chances, ["probability"]),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, model, predictions
):
    history_df = read_history(spark, awkward_dir)
    is_future = fetched_from(CUTOFF + timedelta(2))
    overrides = {"temperature_celsius": 55.0, "description": "rain"}
    perturbed_df = history_df.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    past_snapshots_df = history_df.where(~is_future).select("snapshot_name").distinct()
    before, after = (
        table(model(df, CUTOFF).join(past_snapshots_df, "snapshot_name")).set_index(
            ROW_KEY_COLUMNS
        )
        for df in (history_df, perturbed_df)
    )
    assert_same_columns(before, after.loc[before.index], predictions)
    assert not before.outcome.equals(after.outcome[before.index])


def test_outlook_corrects_known_bias_and_predicts_null_for_invalid_values(spark):
    rng = random.Random(5)
    history_rows = []
    for day in range(60):
        fetched_at = NOON - timedelta(70 - day)
        for lead_days in range(5):
            biased_celsius = 10 + lead_days + rng.uniform(-0.5, 0.5) * bool(lead_days)
            description = "light rain" if lead_days else "clear sky"
            time = fetched_at + timedelta(lead_days)
            history_rows.append(
                make_forecast(
                    str(day),
                    lead_days,
                    time,
                    biased_celsius,
                    fetched_at,
                    description=description,
                )
            )
    entries = [
        entry(NOON + timedelta(0.5)),
        entry(NOON + timedelta(2), 999.9, description=None),
        entry(NOON + timedelta(3), 286.15, description="light rain"),
        entry(NOON + timedelta(3), 250.0),
        None,
    ]
    snapshots = [
        snapshot("older", entries, NOON - timedelta(1)),
        snapshot("newest", entries),
        snapshot("no history", entries, city="Brant"),
        snapshot("no name", entries, city=None),
    ]
    input_dfs = make_df(spark, "snapshots", snapshots), make_df(
        spark, "forecast_history", 2 * history_rows
    )
    actual = table(
        outlook.calibrated_outlook(*input_dfs), ["forecast_time", "city_name"]
    )

    assert actual.city_name.tolist() == 3 * ["Aldmere", "Brant"]
    assert actual.calibrated.tolist() == 2 * [False] + 4 * [True]
    first_day = actual[:2]
    invalid = actual[2:4]
    valid = actual[4:]
    assert (
        first_day.corrected_celsius.tolist() == [7, 7]
        and first_day.low_celsius.isna().all()
    )
    assert (
        invalid[["corrected_celsius", "low_celsius", "rain_probability"]]
        .isna()
        .all(axis=None)
    )
    assert valid.corrected_celsius.tolist() == pytest.approx([10, 10], abs=0.2)
    assert (
        valid.low_celsius.between(9, 10).all()
        and valid.high_celsius.between(10, 11).all()
    )
    assert (valid.rain_probability < 0.05).all()


def test_outlook_outperforms_raw_forecast_in_backtest(spark, sample_dir):
    latest_sql = first_per_group(
        f"{ARCHIVED_ENTRIES} WHERE {VALID_TEMPERATURE_SQL}", "city_name, forecast_time"
    )
    outcomes_sql = f"SELECT city_name, forecast_time, temperature_celsius AS outcome FROM {latest_sql}"
    past_snapshots_df = read_snapshots(spark, sample_dir).where(
        ~fetched_from(NOON.date())
    )
    predictions_df = outlook.calibrated_outlook(
        past_snapshots_df, read_history(spark, sample_dir)
    )
    actual = (
        table(predictions_df, "city_name")
        .merge(run_sql(outcomes_sql, sample_dir).to_pandas())
        .dropna()
    )

    raw_mae = (actual.temperature_celsius - actual.outcome).abs().mean()
    assert (actual.corrected_celsius - actual.outcome).abs().mean() <= 0.95 * raw_mae
    assert (
        0.7
        <= actual.outcome.between(actual.low_celsius, actual.high_celsius).mean()
        <= 0.9
    )


def test_row_is_not_imputed_from_its_own_description(spark):
    labels = ["rain", "rain", "rain", "rain", "rain", "rain", "mist"]
    rows = [
        make_forecast(
            "training", pos, NOON, fetched_at=NOON - timedelta(30), description=label
        )
        for pos, label in enumerate(labels)
    ]
    holdout_labels = enumerate(["rain", "mist", "rain"], start=4_095)
    rows += 2 * [
        make_forecast("new", pos, NOON, description=label)
        for pos, label in holdout_labels
    ]
    actual = table(
        conditions.imputed_descriptions(
            make_df(spark, "forecast_history", rows), CUTOFF
        )
    )
    assert actual.iloc[1].tolist() == ["new", 4_096, "mist", "rain"]


def test_climate_clusters_have_converged(spark, any_dir):
    features = ["mean_celsius", "sd_celsius", "mean_wind"]
    query = f"""SELECT city_name, avg(temperature_celsius) AS mean_celsius,
        stddev_pop(temperature_celsius) AS sd_celsius, avg(wind_speed) AS mean_wind FROM {CURRENT_FORECASTS}
        WHERE {VALID_TEMPERATURE_SQL} AND wind_speed BETWEEN 0 AND 120 GROUP BY ALL ORDER BY city_name"""
    actual = table(queries.climate_clusters(spark, any_dir), "city_name")
    assert_same_columns(
        actual, run_sql(query, any_dir).to_pandas(), ["city_name", *features]
    )

    points = (actual[features] - actual[features].mean()) / actual[features].std(ddof=0)
    centroids = points.groupby(actual.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert set(centroids.index) <= set(range(6))
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == actual.cluster_id
    ).all()
    assert squared_distances.min(axis=1).sum() <= 0.5 * (points.to_numpy() ** 2).sum()


def test_identical_cities_form_one_cluster(spark):
    rows = [make_forecast(city, 0, NOON, city=city) for city in "abc"]
    actual = table(
        climate.climate_clusters(make_df(spark, "forecast_history", rows)), "city_name"
    )
    assert actual.cluster_id.tolist() == [0, 0, 0]


def test_diurnal_cycles_match_least_squares_fit(spark, any_dir):
    query = f"SELECT *, epoch(ts::TIME) / 3600 AS hour FROM {CURRENT_FORECASTS} WHERE {VALID_TEMPERATURE_SQL}"
    expected = []
    for city, rows in run_sql(query, any_dir).to_pandas().groupby("city_name"):
        if rows.hour.nunique() >= 3:
            angle = 2 * np.pi * rows.hour / 24
            design_matrix = np.column_stack(
                [np.ones(len(rows)), np.cos(angle), np.sin(angle)]
            )
            intercept, cos_coef, sin_coef = np.linalg.lstsq(
                design_matrix, rows.temperature_celsius
            )[0]
            peak_hour = math.atan2(sin_coef, cos_coef) * 12 / math.pi % 24
            expected.append(
                (city, len(rows), intercept, math.hypot(cos_coef, sin_coef), peak_hour)
            )

    actual = table(queries.diurnal_cycle_fit(spark, any_dir), "city_name")
    expected = pd.DataFrame(expected, columns=actual.columns)
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-6)


def test_temperature_patterns_separate_two_uncorrelated_regions(spark):
    rng = random.Random(1)
    regions = {"north": (8, math.sin), "south": (4, math.cos)}
    rows = [
        make_forecast(city, day, NOON + timedelta(day), celsius, city=city)
        for region, (city_count, waveform) in regions.items()
        for i in range(city_count)
        for city in [f"{region} {i}"]
        for day in range(24)
        for celsius in [3 * i + 5 * waveform(math.pi * day / 4) + rng.gauss(0, 0.3)]
    ]
    rows += [
        make_forecast("odd", 0, NOON, math.nan, city="north 0"),
        make_forecast("odd", 1, NOON),
    ]
    patterns_df = climate.regional_temperature_patterns(
        make_df(spark, "forecast_history", rows)
    )
    actual = table(patterns_df, ["city_name", "pattern"])

    strong_loadings = actual[actual.loading.abs() > 0.3]
    assert strong_loadings.pattern.tolist() == 8 * [1] + 4 * [2]
    assert (strong_loadings.loading.abs() > 0.95).all()
    assert strong_loadings.variance_share.unique() == pytest.approx(
        [2 / 3, 1 / 3], abs=0.02
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(4)

    def generate_snapshot(
        name, city_index, temperature_offset=0.0, pressure=1010, age_hours=0, lat=50.0
    ):
        entries = [
            entry(
                NOON + timedelta(hours=3 * step - age_hours),
                kelvin=265 + 3 * city_index + temperature_offset + rng.gauss(0, 2),
                pressure=pressure + rng.randrange(8),
                speed=rng.uniform(0, 8),
            )
            for step in range(40)
        ]
        return snapshot(
            name,
            entries,
            query=f"city {city_index}",
            coord={"lat": lat, "lon": city_index},
        )

    normal_snapshots = [generate_snapshot(f"usual {i}", i % 10) for i in range(120)]
    anomalies = {
        "unlike_its_city": generate_snapshot(
            "another city's weather", 0, temperature_offset=25
        ),
        "pressure": generate_snapshot("in pascals", 2, pressure=101_000),
        "hours_to_first_entry": generate_snapshot("stale", 3, age_hours=24),
        "entries": snapshot("empty", [], query="city 4"),
        "km_from_usual_place": generate_snapshot("a namesake", 5, lat=-30.0),
        "repeated_list": normal_snapshots[6]
        | {"snapshot_name": "same", "fetched_at": NOON.replace(minute=9)},
    }
    celsius_snapshot = generate_snapshot("in Celsius", 1, temperature_offset=-273.15)
    snapshots_df = make_df(
        spark, "snapshots", [*normal_snapshots, *anomalies.values(), celsius_snapshot]
    )
    actual = table(oddness.score_snapshots(snapshots_df), "place")

    assert actual.odd.tolist() == 7 * [True] + 120 * [False]
    reasons = dict(zip(actual.snapshot_name[:7], actual.reason))
    assert reasons.pop("in Celsius") in ("temperature", "unlike_its_city")
    assert reasons == {
        row["snapshot_name"]: reason for reason, row in anomalies.items()
    }


def test_every_snapshot_has_finite_anomaly_score_and_rank(spark, any_dir):
    actual = table(queries.odd_snapshot_scores(spark, any_dir), "place")
    names = [row["snapshot_name"] for row in read_rows(any_dir, "snapshots")]
    assert sorted(actual.snapshot_name) == sorted(names)
    assert actual.place.tolist() == [*range(1, len(names) + 1)]
    assert np.isfinite(actual.score).all() and actual.score.is_monotonic_decreasing
