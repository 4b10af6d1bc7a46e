"""Test stay points, growth accounting, the activation funnel and the heat map against hand-computed results."""

from __future__ import annotations

import itertools
from datetime import date, timedelta

import pytest

from roamlake.queries.catalog import QUERIES
from tests.builders import (
    EASTON,
    WESTON,
    make_message,
    north_of,
    make_reaction,
    make_subscription,
    to_sorted_tuples,
    utc,
    write_tables,
)
from tests.compare import parametrize_query


def timestamp_at(minutes: int):
    return utc("2022-05-01 23:00") + timedelta(minutes=minutes)


def test_stay_points_are_bounded_by_distance_and_inactivity(spark, tmp_path):
    trajectories = {
        # A steady walk of 150 m every two minutes.
        1: [(2 * step, 0.15 * step) for step in range(41)],
        # Two 30-minute stays at one location, separated by three hours of inactivity.
        2: [(0, 0), (30, 0.05), (210, 0), (225, 0.1), (240, 0.05)],
        # A walk with a stay that spans midnight.
        3: [(44, 0), (48, 0.4), (52, 0.8), (60, 0.82), (72, 0.78), (76, 1.2)],
        # Just under the minimum stay duration.
        4: [(0, 0), (19, 0)],
    }
    events = [
        make_message(
            1_000 * user + minute, user, timestamp_at(minute), north_of(EASTON, km)
        )
        for user, trajectory in trajectories.items()
        for minute, km in trajectory
    ]
    stays = to_sorted_tuples(
        QUERIES["stay_points"](spark, write_tables(tmp_path, events * 2))
    )
    assert [stay[:4] for stay in stays] == [
        (2, timestamp_at(0), timestamp_at(30), 2),
        (2, timestamp_at(210), timestamp_at(240), 3),
        (3, timestamp_at(52), timestamp_at(72), 3),
    ]
    assert stays[-1][4:] == pytest.approx((*north_of(EASTON, 0.8), 1))


def test_growth_accounting_includes_weeks_when_all_zone_users_churn(spark, tmp_path):
    activity = [
        (1, "02", EASTON),
        (2, "03", EASTON),
        (1, "10", EASTON),
        (1, "24", EASTON),
        (3, "31", WESTON),
    ]
    events = [
        make_message(event_id, user, f"2022-05-{day}", position)
        for event_id, (user, day, position) in enumerate(activity)
    ]
    assert to_sorted_tuples(
        QUERIES["zone_growth_accounting"](spark, write_tables(tmp_path, events))
    ) == [
        (1, date(2022, 5, 2), 2, 2, 0, 0, 0),
        (1, date(2022, 5, 9), 1, 0, 1, 0, 1),
        (1, date(2022, 5, 16), 0, 0, 0, 0, 1),
        (1, date(2022, 5, 23), 1, 0, 0, 1, 0),
        (1, date(2022, 5, 30), 0, 0, 0, 0, 1),
        (2, date(2022, 5, 30), 1, 1, 0, 0, 0),
    ]


@parametrize_query("zone_growth_accounting", "awkward", "sample")
def test_cumulative_net_growth_equals_active_users(result):
    for _, weekly_rows in itertools.groupby(
        to_sorted_tuples(result), lambda row: row[0]
    ):
        running_total = 0
        for _, _, active, new, _, returning, churned in weekly_rows:
            running_total += new + returning - churned
            assert running_total == active


def test_funnel_cohorts_by_first_event_and_counts_recent_users_separately(
    spark, tmp_path
):
    events = [
        # User 1's first location and first subscription come long after their first event.
        make_reaction(1, 1, "2022-04-20", where=None),
        make_subscription(2, 1, "2022-05-10", channel=1),
        # Users 2 and 3 become friends, but the log ends a day before user 3's two-week activation window closes.
        make_message(3, 2, "2022-05-17", to=3),
        make_message(4, 3, "2022-05-18", to=2),
        make_reaction(5, 2, "2022-05-31 00:01"),
    ]
    assert to_sorted_tuples(
        QUERIES["zone_activation_funnel"](spark, write_tables(tmp_path, events))
    ) == [
        (1, date(2022, 4, 1), 1, 0, 1, 0, 0, 0),
        (1, date(2022, 5, 1), 2, 1, 0, 0, 1, 1),
    ]


def test_heat_map_suppresses_cells_with_fewer_than_five_users(spark, tmp_path):
    events = [
        make_subscription(user, user, "2022-05-01", EASTON if user < 5 else WESTON)
        for user in range(9)
    ]
    assert to_sorted_tuples(
        QUERIES["anonymous_heat_map"](spark, write_tables(tmp_path, events))
    ) == [(2.0**-8, *EASTON, 5)]
