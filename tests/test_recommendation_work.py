"""Test that recommendations are exact at any block size and intermediate writes do not grow with the lists scanned."""

from __future__ import annotations

import random

from roamlake.models import recommendations, scoring
from roamlake.queries.snapshot import Snapshot
from tests.builders import make_df, make_subscription, to_sorted_tuples, write_tables
from tests.metering import metered


def test_rows_written_per_recommendation_are_bounded(spark, tmp_path):
    rng = random.Random(5)
    pairs = [
        (user, channel) for user in range(300) for channel in rng.sample(range(150), 5)
    ]
    events = [
        make_subscription(event_id, user, "2022-05-01", channel=channel)
        for event_id, (user, channel) in enumerate(pairs)
    ]
    events_df = Snapshot(spark, write_tables(tmp_path / "tables", events)).rows
    with metered(spark, tmp_path / "log") as metrics:
        assert recommendations.channel_recommendations(events_df).count() == 3_000
    assert metrics.rows_written < 4 * 3_000


def test_small_blocks_return_exact_top_k_and_break_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(scoring, "USERS_PER_BLOCK", 7)
    monkeypatch.setattr(scoring, "CHANNELS_PER_BLOCK", 2)
    monkeypatch.setattr(scoring, "SCORES_AT_ONCE", 6)
    rng = random.Random(6)
    channels = [(channel, rng.choices([0.0, 1.0, 2.0], k=2)) for channel in range(20)]
    users = [
        (user, rng.choices([0.0, 1.0, 3.0], k=2), rng.sample(range(20), user))
        for user in range(21)
    ]
    expected = []
    for user, (u1, u2), subscribed in users:
        candidates = sorted(
            (-u1 * c1 - u2 * c2, channel)
            for channel, (c1, c2) in channels
            if channel not in subscribed
        )
        expected += [
            (user, rank, channel, -neg_score)
            for rank, (neg_score, channel) in enumerate(candidates[:3], start=1)
        ]
    top_channels_df = scoring.top_channels(
        make_df(
            spark,
            "user_id bigint, factors array<double>, followed array<bigint>",
            users,
        ),
        make_df(spark, "channel_id bigint, factors array<double>", channels),
        size=3,
    )
    assert (
        to_sorted_tuples(
            top_channels_df, "user_id", "suggestion_rank", "channel_id", "score"
        )
        == expected
    )
