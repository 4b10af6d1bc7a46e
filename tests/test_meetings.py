"""Test that meeting detection sorts sightings only for days on which friends are active at about the same time."""

from __future__ import annotations

from datetime import timedelta

from roamlake.plans.meetings import meetings
from roamlake.scratch import materialize
from tests.builders import EASTON, make_df, north_of, to_sorted_tuples, utc
from tests.metering import metered

SIGHTING_SCHEMA = """
    event_id bigint, user_id bigint, event_ts timestamp, lat double, lon double, zone_id bigint, is_fresh boolean
"""
FRIEND_PAIR_SCHEMA = (
    "user_left bigint, user_right bigint, since timestamp, is_new boolean"
)


def test_sightings_are_not_shuffled_for_friends_without_time_overlap(spark, tmp_path):
    start = utc("2022-05-01")
    user_timestamps = [
        (user, start + timedelta(hours=user % 2 * 8, minutes=minute))
        for user in range(40)
        for minute in range(100)
    ]
    # Two pairs meet exactly as the earlier position expires: one within a day, the other across midnight.
    user_timestamps += [(40, utc("2022-05-01 10:00")), (41, utc("2022-05-01 11:00"))]
    user_timestamps += [
        (43, utc("2022-05-01 23:59:59")),
        (42, utc("2022-05-02 00:59:59")),
    ]
    rows = [
        (event_id, user, ts, *north_of(EASTON, event_id % 100 / 200), 1, True)
        for event_id, (user, ts) in enumerate(user_timestamps)
    ]
    sightings = materialize(make_df(spark, SIGHTING_SCHEMA, rows))
    friend_pairs = materialize(
        make_df(
            spark,
            FRIEND_PAIR_SCHEMA,
            [(user, user + 1, start, False) for user in range(0, 44, 2)],
        )
    )
    with metered(spark, tmp_path / "log") as metrics:
        actual = to_sorted_tuples(
            meetings(sightings, friend_pairs), "user_left", "user_right", "event_ts"
        )
    assert actual == [
        (40, 41, utc("2022-05-01 11:00")),
        (42, 43, utc("2022-05-02 00:59:59")),
    ]
    assert metrics.rows_shuffled + metrics.rows_written < len(rows) / 4
