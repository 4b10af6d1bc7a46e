"""Test that models beat simple baselines on held-out data, with no leakage from data ingested after the run date."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from roamlake.models import recommendations
from roamlake.models.forecast import activity_forecast
from roamlake.models.segments import traveller_segments
from roamlake.queries.catalog import QUERIES
from roamlake.queries.snapshot import RUN_DATE, Snapshot
from tests import awkward_data, brute_force
from tests.builders import (
    EASTON,
    MIDWAY,
    WESTON,
    make_df,
    make_message,
    make_subscription,
    to_sorted_tuples,
    utc,
    write_tables,
)
from tests.compare import parametrize_query, run_sql, fetch_sql_rows

TRAINING_PAIRS_SQL = """
    SELECT DISTINCT user_id, channel_id FROM social_events
    WHERE event_type = 'subscription' AND channel_id IS NOT NULL AND date <= DATE '2022-05-31'
"""


def group_by_key(pairs: list[tuple]) -> dict[int, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@parametrize_query("user_churn_model", "awkward", "large")
def test_churn_model_scores_every_active_user(result, data_dir):
    expected_sql = """
        SELECT e.user_id, last(zone_id ORDER BY e.event_ts, event_id) FILTER (zone_id IS NOT NULL AND month(date) = 5),
               max(date) <= DATE '2022-05-31'
        FROM social_events e JOIN nearest_city USING (event_id)
        WHERE date BETWEEN DATE '2022-05-02' AND DATE '2022-06-30'
        GROUP BY e.user_id HAVING min(date) <= DATE '2022-05-31'
    """
    assert to_sorted_tuples(result, "user_id", "zone_id", "churned") == fetch_sql_rows(
        expected_sql, data_dir
    )
    assert all(0 <= value <= 1 for value in result["probability"].to_pylist())


@parametrize_query("user_churn_model", "large")
def test_churn_model_meets_auc_threshold_and_is_calibrated(result):
    churned = result["churned"].to_numpy()
    probability = result["probability"].to_numpy()
    assert brute_force.area_under_roc(churned, probability) >= 0.75
    assert abs(probability.mean() - churned.mean()) <= 0.05


@parametrize_query("friend_acceptance_model", "awkward", "large")
def test_acceptance_model_scores_every_suggestion(result, data_dir):
    expected = fetch_sql_rows(
        "SELECT user_left, user_right, wrote FROM suggestion_conversions", data_dir
    )
    assert to_sorted_tuples(result, "user_left", "user_right", "converted") == expected
    assert all(0 <= value <= 1 for value in result["probability"].to_pylist())


@parametrize_query("friend_acceptance_model", "large")
def test_acceptance_model_meets_auc_threshold(result):
    assert (
        brute_force.area_under_roc(
            result["converted"].to_numpy(), result["probability"].to_numpy()
        )
        >= 0.6
    )


def test_acceptance_model_meets_auc_threshold_with_hundreds_of_conversions(
    spark, tmp_path
):
    # Synthetic pairs of nearby users; pairs with a mutual contact are more likely to start messaging.
    rng, events = random.Random(6), []
    for pair_id in range(1_200):
        month = 4 + pair_id % 2
        user_left = 3 * pair_id
        user_right = 3 * pair_id + 1
        mutual_contact = 3 * pair_id + 2
        has_mutual_contact = rng.random() < 0.5
        position = (pair_id / 20, 100.0)
        for user in (user_left, user_right):
            events.append(
                make_subscription(
                    len(events), user, f"2022-0{month}-15", position, channel=pair_id
                )
            )
            if has_mutual_contact:
                events.append(
                    make_message(
                        len(events), mutual_contact, f"2022-0{month}-16", None, to=user
                    )
                )
        if rng.random() < (0.6 if has_mutual_contact else 0.2):
            events.append(
                make_message(
                    len(events), user_left, f"2022-0{month + 1}-15", None, to=user_right
                )
            )
    scores = QUERIES["friend_acceptance_model"](
        spark, write_tables(tmp_path, events)
    ).toArrow()
    converted = scores["converted"].to_numpy()
    probability = scores["probability"].to_numpy()
    assert min(converted.sum(), (~converted).sum()) >= 100
    assert brute_force.area_under_roc(converted, probability) >= 0.65


@pytest.fixture
def moves(data_dir) -> list[tuple]:
    query = """
        SELECT user_id, visit_no, lag(zone_id) OVER (PARTITION BY user_id ORDER BY visit_no), zone_id,
               start_ts >= TIMESTAMP '2022-06-01'
        FROM visits QUALIFY visit_no > 1
    """
    return fetch_sql_rows(query, data_dir)


@parametrize_query("next_city_model", "awkward", "large")
def test_next_city_is_a_known_city_other_than_the_origin(result, moves, data_dir):
    cities = {
        city for (city,) in fetch_sql_rows("SELECT city_id FROM city_dim", data_dir)
    }
    assert [row[:4] for row in to_sorted_tuples(result)] == [
        move[:4] for move in moves if move[4]
    ]
    assert all(
        predicted in cities - {origin}
        for origin, predicted in to_sorted_tuples(result, "from_zone", "predicted_zone")
    )


@parametrize_query("next_city_model", "large")
def test_next_city_beats_most_frequent_destination_baseline(result, moves):
    destinations = group_by_key(
        [(origin, zone) for _, _, origin, zone, is_held_out in moves if not is_held_out]
    )
    baseline = {
        origin: brute_force.most_frequent(zones)
        for origin, zones in destinations.items()
    }
    rows = to_sorted_tuples(result, "from_zone", "actual_zone", "predicted_zone")
    assert (
        np.mean(
            [
                (predicted == actual) - (baseline.get(origin) == actual)
                for origin, actual, predicted in rows
            ]
        )
        >= 0.1
    )


@parametrize_query("next_city_model", "awkward")
def test_next_city_has_no_target_leakage(result, spark, data_dir, tmp_path):
    held_out_ids = {
        event_id
        for (event_id,) in fetch_sql_rows(
            "SELECT event_id FROM zoned_events WHERE month(event_ts) = 6", data_dir
        )
    }
    perturbed_events = [
        (
            event | {"lat": -31.7, "lon": 128.9}
            if event["event_id"] in held_out_ids
            else event
        )
        for event in awkward_data.events()
    ]
    perturbed_df = QUERIES["next_city_model"](
        spark, write_tables(tmp_path, perturbed_events, awkward_data.CITIES)
    )
    first_moves = set(
        to_sorted_tuples(perturbed_df, "user_id", "visit_no", "predicted_zone")
    )
    scored_users = set(result["user_id"].to_pylist())
    comparable_moves = {move for move in first_moves if move[0] in scored_users}
    assert len(comparable_moves) > 10 and comparable_moves <= set(
        to_sorted_tuples(result, "user_id", "visit_no", "predicted_zone")
    )


def test_old_visits_affect_next_city_prediction(spark, tmp_path):
    # Synthetic users alternate between home and a favourite city, then between two other cities, and then return.
    other_city, events = (-31.7, 128.9), []
    for user in range(20):
        favourite_city = [WESTON, MIDWAY][user % 2]
        route = (
            [EASTON, favourite_city] * 15
            + [other_city, (-17.0, 179.5)] * 6
            + [EASTON, favourite_city]
        )
        last_move_ts = utc("2022-06-01" if user < 2 else "2022-05-30")
        for days_back, city in enumerate(reversed(route)):
            events.append(
                make_message(
                    len(events), user, last_move_ts - timedelta(days=days_back), city
                )
            )
    cities = [*awkward_data.CITIES, ("3", "Mid Way", "-35", "138,5", None)]
    predictions = QUERIES["next_city_model"](
        spark, write_tables(tmp_path, events, cities)
    )
    assert to_sorted_tuples(predictions, "user_id", "predicted_zone") == [
        (0, 2),
        (1, 3),
    ]


def test_recommendations_use_old_subscriptions_and_return_exact_top_k(
    spark, tmp_path, monkeypatch
):
    # Two synthetic channel clusters. Users 0 and 1 differ only in the subscriptions made before their twelve shared ones.
    rng = random.Random(7)
    factor_dfs = []
    original_factorise = recommendations._factorise
    clusters = (range(100, 108), range(200, 208))
    common_channels = range(300, 312)
    subscriptions = {
        user: [*clusters[user % 2][: 7 if user < 2 else 8], *common_channels]
        for user in range(60)
    }
    subscriptions |= {user: rng.sample(range(60), 6) for user in range(60, 160)}
    events = [
        make_subscription(
            1_000 * user + step,
            user,
            utc("2022-05-01") + timedelta(hours=step),
            channel=channel,
        )
        for user, channels in subscriptions.items()
        for step, channel in enumerate(channels)
    ]
    monkeypatch.setattr(
        recommendations,
        "_factorise",
        lambda *args: factor_dfs.extend(original_factorise(*args)) or factor_dfs,
    )
    monkeypatch.setattr(recommendations, "DEPTH_GROWTH", 2)
    recs_df = recommendations.channel_recommendations(
        Snapshot(spark, write_tables(tmp_path, events)).rows, size=3
    )
    recs_by_user = group_by_key(
        [
            (user, (channel, score))
            for user, _, channel, score in to_sorted_tuples(recs_df)
        ]
    )
    assert [{107, 207}.intersection(dict(recs_by_user[user])) for user in (0, 1)] == [
        {107},
        {207},
    ]
    user_factors, channel_factors = (
        dict(to_sorted_tuples(df, df.columns[0], "factors")) for df in factor_dfs
    )
    for user, subscribed in subscriptions.items():
        scores = sorted(
            (
                np.dot(user_factors[user], channel_factors[channel])
                for channel in channel_factors.keys() - set(subscribed)
            ),
            reverse=True,
        )
        assert [score for _, score in recs_by_user[user]] == pytest.approx(scores[:3])


@parametrize_query("channel_recommendations", "awkward", "large")
def test_every_subscriber_gets_a_full_list_of_new_channels(result, data_dir):
    training_pairs = fetch_sql_rows(TRAINING_PAIRS_SQL, data_dir)
    subscriptions = group_by_key(training_pairs)
    channels = {channel for _, channel in training_pairs}
    recs_by_user = group_by_key(
        [(user, rec) for user, *rec in to_sorted_tuples(result)]
    )
    assert set(recs_by_user) <= set(subscriptions)
    for user, subscribed in subscriptions.items():
        candidates = channels.difference(subscribed)
        ranks, recommended, scores = (
            zip(*recs_by_user[user]) if candidates else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(recommended)) == len(ranks)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


@parametrize_query("channel_recommendations", "large")
def test_recommendations_beat_popularity_baseline(result, data_dir):
    training_pairs = fetch_sql_rows(TRAINING_PAIRS_SQL, data_dir)
    subscriptions = dict(group_by_key(training_pairs))
    subscriber_counts = Counter(channel for _, channel in training_pairs)
    ranked_channels = sorted(
        subscriber_counts, key=lambda channel: (-subscriber_counts[channel], channel)
    )
    baseline = [
        (user, channel)
        for user, subscribed in subscriptions.items()
        for channel in [c for c in ranked_channels if c not in subscribed][:10]
    ]
    held_out_pairs = set(
        fetch_sql_rows("SELECT user_id, channel_id FROM subscribers", data_dir)
    ).difference(training_pairs)

    def count_users_with_hits(recs: list[tuple]) -> int:
        return len({user for user, _ in held_out_pairs.intersection(recs)})

    assert count_users_with_hits(
        to_sorted_tuples(result, "user_id", "channel_id")
    ) >= 1.3 * count_users_with_hits(baseline)


def test_recommends_all_candidates_when_fewer_than_k_exist(spark, tmp_path):
    events = [
        make_subscription(user, user, "2022-05-01", channel=user % 3)
        for user in range(4)
    ]
    recs_df = QUERIES["channel_recommendations"](spark, write_tables(tmp_path, events))
    expected = [
        (user, channel)
        for user in range(4)
        for channel in range(3)
        if channel != user % 3
    ]
    assert to_sorted_tuples(recs_df, "user_id", "channel_id") == expected


@parametrize_query("zone_activity_forecast", "awkward", "large")
def test_forecast_covers_every_known_zone_and_day(result, data_dir):
    expected_sql = """
        SELECT zone_id, day::DATE, count(*) FILTER (event_day = day)
        FROM zoned_events, generate_series(TIMESTAMP '2022-06-01', TIMESTAMP '2022-06-14', INTERVAL 1 DAY) days(day)
        GROUP BY ALL HAVING min(greatest(date, event_day)) <= DATE '2022-05-31'
    """
    assert to_sorted_tuples(result, "zone_id", "event_day", "actual") == fetch_sql_rows(
        expected_sql, data_dir
    )
    assert all(0 <= value < np.inf for value in result["forecast"].to_pylist())


@parametrize_query("zone_activity_forecast", "large")
def test_forecast_beats_seasonal_naive_baseline(result, data_dir):
    query = """
        SELECT zone_id, isodow(event_day), count(*) FROM zoned_events
        WHERE event_day >= DATE '2022-05-25' AND greatest(date, event_day) <= DATE '2022-05-31' GROUP BY ALL
    """
    last_week_counts = Counter(
        {
            (zone, weekday): count
            for zone, weekday, count in fetch_sql_rows(query, data_dir)
        }
    )
    total_abs_error = sum(
        abs(actual - forecast) for _, _, actual, forecast in to_sorted_tuples(result)
    )
    assert total_abs_error < sum(
        abs(actual - last_week_counts[zone, day.isoweekday()])
        for zone, day, actual, _ in to_sorted_tuples(result)
    )


def test_forecast_follows_steady_growth_and_ignores_a_spike(spark):
    daily_count_expr = "1000 * pow(1.003, day) * (1 + day % 7 / 10)"
    events = (
        spark.range(106)
        .toDF("day")
        .selectExpr(
            "date_add('2022-03-01', int(day)) AS date",
            f"int({daily_count_expr} * if(day = 88, 3, 1)) AS events",
        )
        .selectExpr(
            "1 AS zone_id",
            "date",
            "timestamp(date) AS event_ts",
            "explode(sequence(1, events))",
        )
    )
    actual, forecast = zip(
        *to_sorted_tuples(activity_forecast(events, RUN_DATE), "actual", "forecast")
    )
    assert forecast == pytest.approx(actual, rel=0.01)


def test_forecast_trains_on_full_history(spark):
    rows = [
        (zone, ts.date(), ts)
        for zone, ts in ((1, utc("2022-03-01")), (2, utc("2022-05-31")))
    ]
    forecasts = activity_forecast(
        make_df(spark, "zone_id bigint, date date, event_ts timestamp", rows), RUN_DATE
    )
    inactive_zone_forecast, active_zone_forecast = (
        forecast
        for _, forecast in sorted(
            set(to_sorted_tuples(forecasts, "zone_id", "forecast"))
        )
    )
    assert 0 < inactive_zone_forecast < 0.1 < active_zone_forecast


@parametrize_query("traveller_segments", "sample", "large")
def test_segments_form_five_compact_clusters(result, data_dir):
    query = "SELECT user_id, ln(zones), ln(1 + total_km), ln(1 + reach_km), zone_entropy FROM user_mobility"
    features = run_sql(query, data_dir).to_pandas().set_index("user_id").sort_index()
    segments = result.to_pandas().set_index("user_id").sort_index().segment
    assert list(segments.index) == list(features.index) and set(segments) == set(
        range(5)
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segments).mean().to_numpy()
    sq_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.25 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("travellers", [0, 1])
def test_users_with_identical_mobility_share_a_segment(spark, travellers):
    rows = [
        (user, 2, 90.0, 45.0, 0.5) if user < travellers else (user, 1, 0.0, 0.0, 0.0)
        for user in range(4)
    ]
    mobility = make_df(
        spark,
        "user_id int, zones int, total_km double, reach_km double, zone_entropy double",
        rows,
    )
    assert to_sorted_tuples(traveller_segments(mobility)) == [
        (user, int(user < travellers)) for user in range(4)
    ]


def test_spoof_scores_flag_only_spoofed_accounts(spark, tmp_path):
    rng = random.Random(5)

    def add_jitter(coords: tuple) -> tuple:
        return coords[0] + rng.gauss(0, 0.01), coords[1] + rng.gauss(0, 0.01)

    # Synthetic accounts: 100 that send messages near home around local noon, and four with a different anomaly each.
    spoofed_profiles = {
        101: (
            "impossible_jumps",
            2,
            lambda step: add_jitter([EASTON, WESTON][step % 2]),
        ),
        102: ("frozen_position", 2, lambda step: EASTON),
        103: (
            "zero_position",
            2,
            lambda step: (0.0, 0.0) if step % 2 else add_jitter((0.0, 0.0)),
        ),
        104: ("night_hours", 16, lambda step: add_jitter(EASTON)),
    }
    profiles = (
        dict.fromkeys(range(100), (None, 2, lambda step: add_jitter(EASTON)))
        | spoofed_profiles
    )
    start = utc("2022-05-01")
    events = [
        make_message(
            user * 100 + step,
            user,
            start + timedelta(days=step // 2, hours=hour + step % 2),
            get_position(step),
        )
        for user, (_, hour, get_position) in profiles.items()
        for step in range(40)
    ]
    scores = QUERIES["location_spoof_scores"](spark, write_tables(tmp_path, events))
    expected = [
        (user, reason is not None, reason) for user, (reason, _, _) in profiles.items()
    ]
    assert to_sorted_tuples(scores, "user_id", "suspicious", "reason") == expected


@pytest.mark.parametrize(
    "name, learned",
    [
        ("user_churn_model", ["user_id", "probability"]),
        ("friend_acceptance_model", ["user_left", "user_right", "probability"]),
        ("channel_recommendations", ["user_id", "suggestion_rank", "score"]),
        ("zone_activity_forecast", ["zone_id", "forecast"]),
    ],
)
@pytest.mark.parametrize("data", ["awkward"])
def test_future_data_does_not_leak_into_models(result, spark, folders, name, learned):
    past_only_result = QUERIES[name](spark, folders["awkward_past"])
    np.testing.assert_allclose(
        to_sorted_tuples(result, *learned),
        to_sorted_tuples(past_only_result, *learned),
        atol=1e-6,
    )
