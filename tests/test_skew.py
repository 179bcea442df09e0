"""Tests that skew handling redistributes hot keys and matches the results of the default paths."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecastlake.operators.history import (
    count_distinct_rows,
    distinct_rows,
    split_off_reloads,
)
from forecastlake.operators.ranking import with_global_row_number
from forecastlake.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    Lookup,
    find_hot_keys,
    lookup_join,
    salt_hot_keys,
)
from forecastlake.operators.timeline import Timeline
from forecastlake.session import create_local_df
from tests.helpers import NOON, make_forecast, make_df, settings

LARGE_DATA_CONF = {HOT_KEY_ROWS_SETTING: 1, BROADCAST_BYTES_SETTING: 0}


@pytest.fixture(scope="module")
def events():
    """Skewed events where key 0 has a third of the rows and a long run of null values."""
    rng = random.Random(3)
    rows = []
    for step in range(900):
        value = None if 200 < step < 600 or rng.random() < 0.5 else rng.randrange(100)
        rows.append(
            (0 if step % 3 == 0 else rng.randrange(1, 60), step // 7, step, value)
        )
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def table(spark, events):
    return create_local_df(spark, events, "key INT, moment INT, step INT, value INT")


def test_hot_key_must_exceed_absolute_and_relative_thresholds(spark, table):
    assert find_hot_keys(table, ["key"]) is None
    with settings(spark, LARGE_DATA_CONF):
        assert find_hot_keys(table, ["moment"]) is None
        assert {
            row.key for row in table.filter(find_hot_keys(table, ["key"])).collect()
        } == {0}


def test_estimated_counts_detect_single_hot_key_in_high_cardinality_data(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert df.filter(find_hot_keys(df, ["key"])).groupBy("key").count().collect() == [
        (0, 300_000)
    ]


def test_salting_splits_hot_keys_into_small_groups(spark, table):
    with settings(spark, LARGE_DATA_CONF):
        salted_df, _, salted_keys = salt_hot_keys(table, table, ["key"])
    assert salted_df.groupBy(*salted_keys).count().agg(F.max("count")).first()[0] < 30


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [[0, 0, 1, 99], [1]])
def test_salted_join_matches_unsalted_join(spark, table, keys, how):
    lookup_df = create_local_df(spark, list(enumerate(keys)), "label INT, key INT")
    with settings(spark, LARGE_DATA_CONF):
        actual = lookup_join(table, lookup_df, ["key"], how).collect()
    assert Counter(actual) == Counter(table.join(lookup_df, "key", how).collect())


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: 1_000}):
        assert Lookup.measure(spark.range(50)).is_small
        assert not Lookup.measure(
            spark.range(1).selectExpr("repeat('x', 2000)")
        ).is_small


@pytest.mark.parametrize("route", [{}, LARGE_DATA_CONF], ids=["windows", "slices"])
def test_timeline_steps_match_python_reference(spark, table, events, route):
    def apply_steps(df, timeline):
        return (
            df.transform(timeline.once_per, ["moment"])
            .transform(timeline.last, "final", "value")
            .transform(timeline.previous, "before", "value")
            .transform(timeline.following, "after", "value")
            .transform(timeline.numbered, "number")
        )

    def first_non_null(rows):
        return next((value for *_, value in rows if value is not None), None)

    expected = []
    for _, group in itertools.groupby(sorted(events), key=lambda row: row[0]):
        deduped = list({row[1]: row for row in group}.values())
        for index, row in enumerate(deduped):
            window_values = (
                first_non_null(deduped[::-1]),
                first_non_null(deduped[:index][::-1]),
                first_non_null(deduped[index + 1 :]),
            )
            expected.append((*row, *window_values, index + 1))

    with settings(spark, route):
        assert (
            sorted(
                Timeline(["key"], ["moment", "step"]).run(table, apply_steps).collect()
            )
            == expected
        )


def test_global_row_numbers_are_consecutive_across_partitions(spark, table):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_row_number(table, [F.desc("step")])
    assert ranked_df.rdd.getNumPartitions() > 1
    assert sorted((row.place, row.step) for row in ranked_df.collect()) == [
        (rank, 900 - rank) for rank in range(1, 901)
    ]


@pytest.mark.parametrize(("route", "unshuffled"), [({}, 6), (LARGE_DATA_CONF, 0)])
def test_removes_duplicates_at_boundary_positions(spark, route, unshuffled):
    positions = [-64, -1, 0, 63, 64, 2**31 - 1]
    rows = [
        make_forecast(name, pos, NOON)
        for name in ("once", "again")
        for pos in positions
    ]
    history_df = make_df(spark, "forecast_history", rows + 500 * rows[-2:])
    with settings(spark, route):
        assert split_off_reloads(history_df)[0].count() == unshuffled
        assert sorted(distinct_rows(history_df).collect()) == sorted(
            history_df.distinct().collect()
        )
    assert count_distinct_rows(history_df, "city_name").collect() == [
        ("Aldmere", 1_012, 12)
    ]
