"""Test that spatial operators are exact for dense and sparse data, at the poles and across the antimeridian."""

from __future__ import annotations

import numpy as np
import pytest

from roamlake.operators import density, nearest, proximity
from roamlake.plans.cities import CITY_SCHEMA, Zones
from tests import brute_force
from tests.builders import make_df, north_of, to_sorted_tuples


def _generate_positions() -> list[tuple[float, float]]:
    rng = np.random.default_rng(11)
    samples = np.vstack(
        [
            rng.normal((-33, 151), 0.005, (250, 2)),
            rng.normal((-33.2, 151), 0.02, (120, 2)),
            rng.normal((-17, 180), 0.008, (60, 2)),
            rng.uniform((89.985, -180), (90, 180), (40, 2)),
            rng.uniform((-90, -180), (90, 180), (30, 2)),
        ]
    )
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in samples.tolist()] + [
        (-33.0, 151.0)
    ] * 250


POSITIONS = _generate_positions()
DISTANCES = brute_force.pairwise_distances_km(POSITIONS, POSITIONS)


@pytest.fixture
def points(spark):
    return make_df(
        spark,
        "id bigint, lat double, lon double",
        [(index, *pos) for index, pos in enumerate(POSITIONS)],
    )


@pytest.mark.parametrize("km", [0.1, 1.0, 3000.0])
def test_distance_join_matches_brute_force(points, km):
    actual_df = (
        proximity.distance_join(points, points, km)
        .select("id", "other_id")
        .orderBy("id", "other_id")
    )
    np.testing.assert_array_equal(actual_df.toArrow(), np.argwhere(DISTANCES <= km))


@pytest.mark.parametrize("crowded_from", [density.CROWDED_CLUMP_SITES, 3])
def test_neighbour_counts_match_brute_force(points, monkeypatch, crowded_from):
    monkeypatch.setattr(density, "CROWDED_CLUMP_SITES", crowded_from)
    actual_df = density.with_neighbour_counts(points, km=1.0)
    assert to_sorted_tuples(actual_df, "id", "neighbours") == list(
        enumerate((DISTANCES <= 1).sum(axis=1) - 1)
    )


def test_dense_areas_match_dbscan(points, no_broadcasts):
    expected = brute_force.dense_areas(
        list(range(len(POSITIONS))), POSITIONS, km=0.5, min_neighbours=3
    )
    assert {(is_core, area_id is None) for _, is_core, area_id in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert (
        to_sorted_tuples(
            density.with_dense_areas(points, "id", 0.5, 3), "id", "is_core", "area_id"
        )
        == expected
    )


@pytest.mark.parametrize("k", [1, 6])
def test_knn_join_matches_brute_force_across_tiles(points, monkeypatch, k):
    monkeypatch.setattr(nearest, "POINTS_PER_GROUP", 40)
    actual_df = nearest.knn_join(
        points,
        points.filter("id % 2 = 0").toDF("target_id", "lat", "lon"),
        ["id"],
        k,
        tile_size=8,
    )
    nearest_ids = 2 * np.argsort(DISTANCES[:, ::2], axis=1, kind="stable")[:, :k]
    expected = [
        (point_id, rank + 1, target_id)
        for (point_id, rank), target_id in np.ndenumerate(nearest_ids)
    ]
    assert to_sorted_tuples(actual_df, "id", "rank", "target_id") == expected


@pytest.mark.parametrize("inline_limit", [200, 2], ids=["short list", "long list"])
def test_zone_assignment_matches_brute_force(spark, inline_limit):
    equidistant_centres = [(-30.0, 142.0), (-30.0, 140.0), (-30.0, 142.0)]
    near_tie_positions = [
        north_of((-20.0, 130.0), km) for km in (0, 0.0004, 0.0006, 0.001)
    ]
    centres = [
        near_tie_positions[0],
        *equidistant_centres,
        *POSITIONS[:500:9],
        near_tie_positions[-1],
    ]
    positions = [(-30.0, 141.0), *near_tie_positions, *POSITIONS]
    cities_df = make_df(
        spark,
        CITY_SCHEMA,
        [(index, "Town", *pos, None) for index, pos in enumerate(centres)][::-1],
    )
    rows = [(index, *pos) for index, pos in enumerate([*positions, (None, None)])]
    zoned_df = Zones(cities_df, inline_limit).assign(
        make_df(spark, "id bigint, lat double, lon double", rows)
    )
    assert to_sorted_tuples(zoned_df, "id", "zone_id") == list(
        enumerate([*brute_force.nearest_centroid_indexes(positions, centres), None])
    )
