"""Test that queries with small outputs stay exact on spatially dense data and avoid quadratic shuffles."""

from __future__ import annotations

import random

import pytest

from roamlake.operators import catchment
from roamlake.plans import top_suggestions
from roamlake.queries.catalog import QUERIES
from tests.builders import EASTON, make_message, make_subscription, write_tables
from tests.compare import assert_same_table, run_reference_query
from tests.metering import metered


def write_dense_user_tables(output_dir, num_users: int) -> str:
    """Write equal numbers of users and venues within a few hundred metres.

    A third of the users share one position, and user 0 messages half of all users.
    """
    rng, events = random.Random(num_users), []

    def sample_position(stddev: float) -> tuple[float, float]:
        return rng.gauss(EASTON[0], stddev), rng.gauss(EASTON[1], stddev)

    for user in range(num_users):
        position = sample_position(0.0008 if user % 3 else 0)
        for channel in {1, 1 + user % 2, 10 + user // 4}:
            events.append(
                make_subscription(
                    len(events), user, f"2022-05-1{channel % 2}", position, channel
                )
            )
        if user % 2:
            events.append(
                make_message(len(events), 0, "2022-05-09", where=None, to=user)
            )
    venues = [
        (venue, "{};Stall;{:.7f};{:.7f};".format(venue, *sample_position(0.0008)))
        for venue in range(num_users)
    ]
    return write_tables(output_dir, events, place_lines=venues)


# 4x the users gives 16x the pairs. The number of venues on the boundary of a user's search radius
# grows with the square root of the venue count.
@pytest.mark.parametrize(
    "name, growth", [("place_footfall", 6.5), ("friend_top_suggestions", 5)]
)
def test_shuffle_volume_scales_near_linearly_with_users(
    spark, tmp_path, no_broadcasts, name, growth
):
    rows_shuffled = []
    for num_users in (500, 2_000):
        tables_dir = write_dense_user_tables(tmp_path / str(num_users), num_users)
        with metered(spark, tmp_path / f"log-{num_users}") as metrics:
            result = QUERIES[name](spark, tables_dir).toArrow()
        assert_same_table(result, run_reference_query(name, tables_dir))
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < growth * rows_shuffled[0]


@pytest.mark.parametrize("name", ["place_footfall", "friend_top_suggestions"])
def test_pruning_is_exact_at_poles_and_across_antimeridian(
    spark, folders, monkeypatch, name
):
    monkeypatch.setattr(catchment, "CROWDED_CLUMP_SITES", 3)
    monkeypatch.setattr(top_suggestions, "CROWD", 1)
    monkeypatch.setattr(top_suggestions, "MOST_SPLITS", 2)
    assert_same_table(
        QUERIES[name](spark, folders["awkward"]),
        run_reference_query(name, folders["awkward"]),
    )


def write_dense_venue_tables(output_dir) -> str:
    """Write tables in which users revisit a venue-dense area, about two kilometres wide, over several days."""
    rng = random.Random(4)

    def sample_position() -> tuple[float, float]:
        return rng.gauss(EASTON[0], 0.004), rng.gauss(EASTON[1], 0.004)

    user_positions = [
        (user, sample_position()) for user in range(200) for _ in range(1 + user % 12)
    ]
    visits = enumerate(rng.choices(user_positions, k=2_000))
    events = [
        make_message(event_id, user, f"2022-05-1{rng.randrange(9)}", position)
        for event_id, (user, position) in visits
    ]
    venues = [
        (venue, "{};Stall;{:.7f};{:.7f};".format(venue, *sample_position()))
        for venue in range(1_000)
    ]
    return write_tables(output_dir, events, place_lines=venues)


def test_footfall_shuffles_each_event_and_venue_only_a_few_times(spark, tmp_path):
    tables_dir = write_dense_venue_tables(tmp_path / "tables")
    with metered(spark, tmp_path / "log") as metrics:
        result = QUERIES["place_footfall"](spark, tables_dir).toArrow()
    assert_same_table(result, run_reference_query("place_footfall", tables_dir))
    assert metrics.rows_shuffled < 6 * (2_000 + 1_000)


def test_footfall_is_exact_when_dense_cell_is_split_into_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(catchment, "SPOTS_PER_BLOCK", 150)
    monkeypatch.setattr(catchment, "SITES_PER_BLOCK", 200)
    monkeypatch.setattr(catchment, "SPOTS_PER_BUNDLE", 300)
    tables_dir = write_dense_venue_tables(tmp_path)
    assert_same_table(
        QUERIES["place_footfall"](spark, tables_dir),
        run_reference_query("place_footfall", tables_dir),
    )
