"""Test graph, clustering and other iterative queries against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from roamlake.plans.maps import SQUARE_SIDES
from tests import brute_force
from tests.builders import to_sorted_tuples
from tests.compare import parametrize_query, fetch_sql_rows

DATASETS = ("awkward", "sample")


@pytest.fixture
def users(data_dir) -> list[int]:
    return [
        user
        for (user,) in fetch_sql_rows(
            "SELECT DISTINCT user_id FROM social_events", data_dir
        )
    ]


@pytest.fixture
def friendships(data_dir) -> list[tuple]:
    return fetch_sql_rows(
        "SELECT user_left, user_right FROM contacts WHERE mutual", data_dir
    )


@pytest.fixture
def zone_of(data_dir) -> dict[int, int]:
    return dict(fetch_sql_rows("SELECT user_id, zone_id FROM last_location", data_dir))


@pytest.fixture
def position_of(data_dir) -> dict[int, tuple]:
    return {
        user: (lat, lon)
        for user, lat, lon in fetch_sql_rows(
            "SELECT user_id, lat, lon FROM last_location", data_dir
        )
    }


@parametrize_query("contact_components", *DATASETS)
def test_connected_components(result, users, friendships):
    component_by_user = brute_force.components(users, friendships)
    sizes = Counter(component_by_user.values())
    assert to_sorted_tuples(result) == [
        (user, component_by_user[user], sizes[component_by_user[user]])
        for user in users
    ]


@parametrize_query("user_influence", *DATASETS)
def test_influence(result, data_dir, zone_of):
    message_counts = fetch_sql_rows(
        "SELECT user_left, user_right, left_sent, right_sent FROM contacts", data_dir
    )
    edges = [
        edge
        for left, right, left_sent, right_sent in message_counts
        for edge in ((left, right, left_sent), (right, left, right_sent))
    ]
    scores = brute_force.page_rank(edges)
    assert dict(to_sorted_tuples(result, "user_id", "score")) == pytest.approx(
        scores, rel=1e-10
    )
    assert to_sorted_tuples(result, "user_id", "zone_id") == [
        (user, zone_of.get(user)) for user in scores
    ]


@parametrize_query("contact_communities", *DATASETS)
def test_communities(result, friendships, zone_of):
    labels = brute_force.propagate_labels(friendships)
    members = {
        label: [user for user in labels if labels[user] == label]
        for label in labels.values()
    }
    assert to_sorted_tuples(result) == sorted(
        (
            user,
            label,
            len(members[label]),
            brute_force.most_frequent(map(zone_of.get, members[label])),
        )
        for user, label in labels.items()
    )


@parametrize_query("channel_word_of_mouth", *DATASETS)
def test_word_of_mouth(result, data_dir, users, friendships):
    subscriptions = fetch_sql_rows(
        "SELECT user_id, channel_id FROM subscribers", data_dir
    )
    largest_channel = brute_force.most_frequent(channel for _, channel in subscriptions)
    reached = brute_force.multi_source_bfs(
        friendships,
        {user: user for user, channel in subscriptions if channel == largest_channel},
        min,
    )
    expected = [(user, *reached.get(user, (None, None))) for user in users]
    assert to_sorted_tuples(result, "user_id", "source_id", "hops") == expected


@parametrize_query("zone_from_contacts", *DATASETS)
def test_zone_from_contacts(result, users, friendships, zone_of):
    zone_assignments = brute_force.multi_source_bfs(
        friendships, zone_of, brute_force.most_frequent
    )
    assert len(zone_assignments) > len(zone_of)
    assert to_sorted_tuples(result) == [
        (user, *zone_assignments.get(user, (None, None))) for user in users
    ]


@parametrize_query("dense_areas", *DATASETS, "large")
def test_dense_areas(result, position_of, zone_of):
    assignments = brute_force.dense_areas(
        list(position_of), list(position_of.values()), km=0.5, min_neighbours=3
    )
    sizes = Counter(area for _, _, area in assignments if area is not None)
    assert len(sizes) > 1
    assert to_sorted_tuples(result) == [
        (user, zone_of[user], core, area, sizes.get(area))
        for user, core, area in assignments
    ]


@parametrize_query("zone_centres_refit", *DATASETS)
def test_refitted_centres(result, data_dir, position_of):
    cities = fetch_sql_rows(
        "SELECT city_id, city_lat, city_lon FROM city_dim", data_dir
    )
    points = list(position_of.values())
    initial_centroids = [city[1:] for city in cities]
    fitted_centroids = brute_force.fit_kmeans(points, initial_centroids)
    user_counts = [
        np.bincount(
            brute_force.nearest_centroid_indexes(points, centroids),
            minlength=len(cities),
        )
        for centroids in (initial_centroids, fitted_centroids)
    ]
    expected = np.column_stack(
        [[city[0] for city in cities], fitted_centroids, *user_counts]
    )
    np.testing.assert_allclose(to_sorted_tuples(result), expected, rtol=0, atol=1e-9)


@parametrize_query("zone_campaign_plan", *DATASETS)
def test_campaign_plan(result, data_dir, zone_of):
    subscriptions = fetch_sql_rows(
        "SELECT user_id, channel_id FROM subscribers", data_dir
    )
    expected = []
    for zone, zone_size in sorted(Counter(zone_of.values()).items()):
        unreached = {user for user in zone_of if zone_of[user] == zone}
        for pick_no in range(1, 6):
            best_channel = brute_force.most_frequent(
                channel for user, channel in subscriptions if user in unreached
            )
            if newly_reached := unreached.intersection(
                user for user, channel in subscriptions if channel == best_channel
            ):
                unreached -= newly_reached
                expected.append(
                    (
                        zone,
                        pick_no,
                        best_channel,
                        len(newly_reached),
                        (zone_size - len(unreached)) / zone_size,
                    )
                )
    assert to_sorted_tuples(result) == expected


@parametrize_query("anonymous_heat_map", *DATASETS)
def test_heat_map_is_k_anonymous_without_double_counting(result, position_of):
    unassigned, expected = list(position_of.values()), []
    for cell_size in SQUARE_SIDES:
        corners = [
            (
                (lat + 90) // cell_size * cell_size - 90,
                (lon + 180) // cell_size * cell_size - 180,
            )
            for lat, lon in unassigned
        ]
        published_cells = {
            corner: user_count
            for corner, user_count in Counter(corners).items()
            if user_count >= 5
        }
        expected += [
            (cell_size, *corner, user_count)
            for corner, user_count in published_cells.items()
        ]
        unassigned = [
            position
            for position, corner in zip(unassigned, corners)
            if corner not in published_cells
        ]
    assert len(unassigned) < 5 and to_sorted_tuples(result) == sorted(expected)
