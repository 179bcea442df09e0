"""Tests comparing nearest-neighbour search, analogs and connected components with brute force."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from forecastlake.operators.components import connected_components
from forecastlake.operators.nearest_places import (
    find_nearest_among,
    find_nearest_places,
)
from forecastlake.operators.nearest_profiles import find_nearest_earlier_profiles
from forecastlake.operators.singular_vectors import compute_top_singular_vectors
from forecastlake.operators.skew import HOT_KEY_ROWS_SETTING
from forecastlake.operators.thinning import thin_by_distance
from forecastlake.session import create_local_df
from tests.helpers import settings

PROFILE_SCHEMA = "city_name STRING, date DATE, profile ARRAY<DOUBLE>"


def haversine_km(origin, destination) -> float:
    half_dlat, half_dlon = (
        math.radians(b - a) / 2 for a, b in zip(origin, destination)
    )
    cos_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(destination[0])
    )
    haversine = math.sin(half_dlat) ** 2 + cos_product * math.sin(half_dlon) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def make_sparse_and_dense_places():
    rng = random.Random(5)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(rng.gauss(48, 0.001), rng.gauss(2, 0.001)) for _ in range(150)]
    places += [
        (rng.gauss(0, 1), rng.choice([-1, 1]) * rng.uniform(179, 180))
        for _ in range(30)
    ]
    places += 160 * [(10.0, 10.0)] + [(90.0, 0.0), (-90.0, 77.0)]
    rng.shuffle(places)
    return places


@pytest.mark.parametrize(
    "places",
    [
        make_sparse_and_dense_places(),
        [(0.0, 0.0), (1.0, 180.0), (-89.0, 5.0)],
        [(1.0, 1.0)],
    ],
    ids=["many", "three far apart", "one"],
)
def test_find_nearest_places_matches_brute_force(spark, places):
    rows = [(place_id, *coords) for place_id, coords in enumerate(places)]
    actual_df = find_nearest_places(
        create_local_df(spark, rows, "id INT, lat DOUBLE, lon DOUBLE"), 5
    )

    expected = []
    for place_id, origin in enumerate(places):
        candidates = [
            (haversine_km(origin, coords), neighbour_id)
            for neighbour_id, coords in enumerate(places)
        ]
        nearest = sorted(
            candidate for candidate in candidates if candidate[1] != place_id
        )[:5]
        for rank, (distance_km, neighbour_id) in enumerate(nearest, start=1):
            expected.append((place_id, rank, neighbour_id, pytest.approx(distance_km)))
    assert sorted(map(tuple, actual_df.collect())) == expected


def create_places_df(spark, places: dict):
    rows = [(place_id, *coords) for place_id, coords in places.items()]
    return create_local_df(spark, rows, "id INT, lat DOUBLE, lon DOUBLE")


def test_find_nearest_among_matches_brute_force(spark):
    places = dict(enumerate(make_sparse_and_dense_places()))
    candidates = {
        place_id: places.pop(place_id)
        for place_id in list(places)
        if places[place_id][0] < -30
    }
    actual = find_nearest_among(
        create_places_df(spark, places), create_places_df(spark, candidates)
    ).collect()
    assert {row.id: row.neighbour_id for row in actual} == {
        place_id: min(
            candidates,
            key=lambda candidate_id: haversine_km(origin, candidates[candidate_id]),
        )
        for place_id, origin in places.items()
    }


def test_thinning_enforces_spacing_and_coverage_regardless_of_input_order(spark):
    row = [(-20.0, (step / 10 + 350) % 360 - 180) for step in range(200)]
    places = dict(enumerate(make_sparse_and_dense_places() + row))
    actual = sorted(thin_by_distance(create_places_df(spark, places), 50).collect())
    selected = [places[row.id] for row in actual if row.chosen]

    assert [row.id for row in actual] == list(places)
    assert all(haversine_km(*pair) > 50 for pair in combinations(selected, 2))
    for row in actual:
        nearest_km = min(haversine_km(places[row.id], coords) for coords in selected)
        assert nearest_km <= 50 and actual[row.served_by].chosen
        assert row.distance_km == pytest.approx(nearest_km, abs=1e-6)
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1}):
        reversed_df = create_places_df(spark, dict(reversed(places.items())))
        assert sorted(thin_by_distance(reversed_df, 50).collect()) == actual


def test_top_singular_vectors_match_dense_svd(spark):
    rng = np.random.default_rng(3)
    dense = (rng.normal(size=(60, 3)) * [9, 5, 3]) @ rng.normal(size=(3, 400))
    dense *= rng.random(dense.shape) < 0.7
    rows = [
        ((10**9 * np.flatnonzero(row)).tolist(), row[row != 0].tolist())
        for row in dense
    ]
    matrix_df = create_local_df(
        spark, rows, "columns ARRAY<BIGINT>, values ARRAY<DOUBLE>"
    )
    basis, eigenvalues = compute_top_singular_vectors(matrix_df.coalesce(3), 3)

    _, singular_values, singular_vectors = np.linalg.svd(dense, full_matrices=False)
    assert eigenvalues == pytest.approx(singular_values[:3] ** 2, rel=1e-3)
    assert np.abs(basis.vectors @ singular_vectors[:3].T) == pytest.approx(
        np.eye(3), abs=0.01
    )


def test_analogs_are_exact_across_regions_with_duplicates_outliers_and_sparse_history(
    spark,
):
    rng = random.Random(11)
    duplicate_profile = [round(rng.uniform(0, 20), 2) for _ in range(8)]
    profiles = []
    for i in range(900):
        base_celsius = rng.uniform(-20, 30)
        profile = [round(base_celsius + rng.gauss(0, 3), 2) for _ in range(8)]
        if i % 50 == 1:
            profile[rng.randrange(8)] = 726.75
        day = date(2024, 3, 1) + timedelta(i if i < 8 else rng.randrange(8, 14))
        profiles.append(
            (f"city {i}", day, duplicate_profile if i % 3 == 0 else profile)
        )
    targets = profiles[:300]

    with settings(spark, {HOT_KEY_ROWS_SETTING: 1}):
        actual_df = find_nearest_earlier_profiles(
            create_local_df(spark, targets, PROFILE_SCHEMA),
            create_local_df(spark, profiles, PROFILE_SCHEMA),
            count=5,
            region_profiles=16,
        )

    expected = []
    for city, day, profile in targets:
        candidates = [
            (math.dist(profile, analog), analog_day, name)
            for name, analog_day, analog in profiles
            if analog_day < day
        ]
        for rank, (distance, analog_day, name) in enumerate(
            sorted(candidates)[:5], start=1
        ):
            expected.append(
                (city, rank, day, name, analog_day, pytest.approx(distance))
            )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_connected_components_of_chain_star_and_random_edges_with_few_edges_per_task(
    spark,
):
    rng = random.Random(2)
    chain = rng.sample(range(3_000), 3_000)
    edges = list(zip(chain, chain[1:]))
    edges += [(5_000, leaf) for leaf in range(5_001, 7_000)]
    edges += [
        (rng.randrange(8_000, 9_000), rng.randrange(8_000, 9_000)) for _ in range(500)
    ]
    edges += [(-1, -1), *edges[:100]]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    expected = {id(nodes): nodes for nodes in component_by_node.values()}.values()

    actual = defaultdict(list)
    edges_df = create_local_df(spark, edges, "a BIGINT, b BIGINT")
    for node, component in connected_components(edges_df, edges_per_task=700).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
