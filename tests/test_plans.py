"""Tests for the physical plan properties that keep routine jobs efficient at scale."""

import re

import pytest

from forecastlake.operators.skew import Lookup
from forecastlake.plans import queries


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(query_name: str) -> str:
        getattr(queries, query_name)(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan_text: str) -> list[str]:
    """Return the operator names in a formatted plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("scan_snapshots", 0),
        ("serialize_snapshots", 0),
        ("flatten_forecasts", 0),
        ("repair_units", 0),
        ("rows_with_nulls", 0),
        ("preview_rows", 0),
        ("null_profile", 1),
        ("dedup_forecasts", 1),
        ("forecast_revisions", 1),
        ("day_ahead_forecasts", 1),
        ("lagged_ensemble", 1),
        ("audit_table", 2),
        ("error_by_lead_day", 2),
        ("daily_city_summary", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    plan, name, shuffles
):
    operators = steps(plan(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [op for op in operators if re.search("Python|Arrow|Join|Cartesian", op)]


@pytest.mark.parametrize("name", ["dedup_forecasts", "wind_rose"])
def test_window_group_limit_runs_before_shuffle(plan, name):
    operators = steps(plan(name))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("name", ["error_by_lead_day", "lagged_ensemble"])
def test_independent_timeline_steps_share_one_window_operator(plan, name):
    assert steps(plan(name)).count("Window") == 1


@pytest.mark.parametrize(
    "name", ["latest_forecast_per_city", "latest_snapshot", "local_day_outlook"]
)
def test_latest_snapshots_are_ranked_without_shuffling_nested_columns(
    plan, monkeypatch, name
):
    def explain_and_measure(df):
        df.explain("formatted")
        return original_measure(df)

    original_measure = Lookup.measure
    monkeypatch.setattr(Lookup, "measure", explain_and_measure)
    _, ranking_plan, fetch_plan = plan(name).split("== Physical Plan ==")
    assert steps(ranking_plan).index("WindowGroupLimit") < steps(ranking_plan).index(
        "Exchange"
    )
    shuffle_inputs = re.findall(r"\) Exchange\n(Input.*)", ranking_plan + fetch_plan)
    assert shuffle_inputs and not re.search("list|city#", str(shuffle_inputs))
    assert steps(fetch_plan).count("Exchange") == (name == "local_day_outlook")


def test_only_duplicate_requests_are_shuffled_with_their_bodies(plan):
    plan_text = plan("parse_payloads")
    assert steps(plan_text).count("Exchange") == 1
    assert plan_text.index("+- Exchange") < plan_text.index("LeftSemi")
    assert plan_text.index("LeftAnti") < plan_text.index("+- Exchange")


@pytest.mark.parametrize("name", ["flatten_forecasts", "latest_forecast_per_city"])
def test_unused_nested_fields_are_pruned(plan, name):
    (schema,) = re.findall("ReadSchema: .*", plan(name))
    assert "temp" in schema and not re.search("humidity|coord|rain|pop|deg", schema)


def test_temperature_range_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(temperature_celsius,-90.0)" in plan("error_by_lead_day")


def test_audit_plan_has_no_sort(plan):
    assert "Sort" not in steps(plan("audit_table"))
