"""Test approximate quantiles, sampling and running bias against exact results from plain Python."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from forecastlake.plans import forecasts, queries, verification
from forecastlake.sources.datasets import read_history
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_forecast,
    make_df,
    read_rows,
    collect_rows,
)


def distinct_rows_by_city(data_dir) -> dict[str | None, list[dict]]:
    rows = read_rows(data_dir, "forecast_history")
    distinct_rows = {
        (row["fetched_at"], row["snapshot_name"], row["pos"]): row for row in rows
    }
    rows_by_city = defaultdict(list)
    for _, row in sorted(distinct_rows.items()):
        rows_by_city[row["city_name"]].append(row)
    return rows_by_city


def test_approx_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    rows_by_city = distinct_rows_by_city(any_dir)
    actual = collect_rows(queries.approx_city_quantiles(spark, any_dir))
    assert sorted(row["city_name"] for row in actual) == sorted(
        set(rows_by_city) - {None}
    )

    quantile_specs = [
        ("celsius_p05", 0.05, "temperature_celsius", "temperature_count"),
        ("celsius_p50", 0.5, "temperature_celsius", "temperature_count"),
        ("celsius_p95", 0.95, "temperature_celsius", "temperature_count"),
        ("wind_p95", 0.95, "wind_speed", "wind_count"),
    ]
    for stats in actual:
        for quantile_col, quantile, value_col, count_col in quantile_specs:
            values = [row[value_col] for row in rows_by_city[stats["city_name"]]]
            values = [
                value for value in values if value is not None and math.isfinite(value)
            ]
            assert stats[count_col] == len(values) and stats[quantile_col] in values
            assert (
                sum(value < stats[quantile_col] for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= stats[quantile_col] for value in values) / len(values)
                >= quantile - 0.01
            )


def test_samples_distinct_rows_uniformly_per_city(spark, any_dir):
    samples_by_city = defaultdict(list)
    for row in collect_rows(queries.sample_rows_per_city(spark, any_dir)):
        samples_by_city[row["city_name"]].append(row)

    relative_ranks = []
    for city, rows in distinct_rows_by_city(any_dir).items():
        sample = samples_by_city.pop(city)
        assert sorted(row.pop("draw") for row in sample) == [
            *range(1, min(len(rows), 20) + 1)
        ]
        assert {row.pop("city_rows") for row in sample} == {len(rows)}
        sampled_keys = {(row["snapshot_name"], row["pos"]) for row in sample}
        ranks = [
            n
            for n, row in enumerate(rows)
            if (row["snapshot_name"], row["pos"]) in sampled_keys
        ]
        assert_same_rows(sample, [rows[rank] for rank in ranks])
        relative_ranks += [(rank + 0.5) / len(rows) for rank in ranks]
    assert not samples_by_city
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_is_independent_of_row_order_and_duplicates(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    shuffled_df = history_df.union(history_df).repartition(5, "pos")
    assert_same_rows(
        collect_rows(forecasts.sample_rows_per_city(shuffled_df)),
        collect_rows(forecasts.sample_rows_per_city(history_df)),
    )


def test_running_bias_matches_exponential_moving_average_over_long_history(spark):
    errors = [float(day % 17 - 5) for day in range(7_500)]
    rows, expected = [], []
    for day, error in enumerate(errors):
        time = NOON + timedelta(day)
        rows.append(
            make_forecast(
                f"early {day}", 0, time, error, fetched_at=time - timedelta(2)
            )
        )
        rows.append(make_forecast(f"late {day}", 0, time, 0.0, fetched_at=time))
        expected.append(0.9 * expected[-1] + 0.1 * error if expected else error)

    bias_df = verification.running_bias_estimate(
        make_df(spark, "forecast_history", rows)
    )
    biases = [row["bias"] for row in collect_rows(bias_df.orderBy("forecast_date"))]
    assert biases == pytest.approx(expected, rel=0, abs=1e-11)
