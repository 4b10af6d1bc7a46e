"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roamlake.plans.sketches import QUANTILES, estimate_co_subscribers
from tests.builders import to_sorted_tuples
from tests.compare import parametrize_query, fetch_sql_rows

DATASETS = ("awkward", "large")


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing for estimation error in the last column.

    At least 95% of the counts must be within max(5%, 2) of the exact value, and all within max(15%, 4).
    """
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    exact_counts = np.array([row[-1] for row in exact])
    errors = np.abs([row[-1] for row in estimated] - exact_counts)
    assert np.mean(errors <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * exact_counts, 4))


@parametrize_query("approx_zone_audience", *DATASETS)
def test_zone_audience(result, data_dir):
    exact_sql = """
        SELECT zone_id, grain, date_trunc(grain, event_day)::DATE, count(DISTINCT user_id)
        FROM zoned_events, unnest(['week', 'month']) grains(grain) GROUP BY ALL
        UNION ALL SELECT zone_id, 'all', min(event_day), count(DISTINCT user_id) FROM zoned_events GROUP BY zone_id
    """
    assert_close_counts(to_sorted_tuples(result), fetch_sql_rows(exact_sql, data_dir))


@parametrize_query("approx_co_subscribers", *DATASETS)
def test_co_subscribers(result, data_dir):
    exact_sql = """
        SELECT a.user_id, count(DISTINCT channel_id), count(DISTINCT b.user_id) - 1
        FROM subscribers a JOIN subscribers b USING (channel_id) GROUP BY a.user_id
    """
    assert_close_counts(to_sorted_tuples(result), fetch_sql_rows(exact_sql, data_dir))


def test_co_subscribers_for_channels_too_large_to_self_join(spark):
    # Users subscribe to whichever of channels 2, 3 and 5 divide their ID, plus one channel of ten users.
    subscribers_df = spark.range(300_000).selectExpr(
        "id AS user_id",
        "explode(filter(array(2, 3, 5), n -> id % n = 0) || array(10 + id div 10)) AS channel_id",
    )
    estimated = to_sorted_tuples(
        estimate_co_subscribers(subscribers_df).filter("user_id < 30")
    )
    all_users, exact = np.arange(300_000), []
    for user in range(30):
        channel_masks = [
            all_users // 10 == user // 10,
            *[all_users % n == 0 for n in (2, 3, 5) if user % n == 0],
        ]
        exact.append(
            (user, len(channel_masks), np.any(channel_masks, axis=0).sum() - 1)
        )
    assert_close_counts(estimated, exact)


@parametrize_query("approx_distance_quantiles", *DATASETS)
def test_distance_quantiles(result, data_dir):
    exact_sql = "SELECT zone_id, list(distance_km ORDER BY distance_km) FROM zoned_events GROUP BY zone_id"
    distances_by_zone = dict(fetch_sql_rows(exact_sql, data_dir))
    assert sorted(result["zone_id"].to_pylist()) == list(distances_by_zone)
    for row in result.to_pylist():
        distances = distances_by_zone[row["zone_id"]]
        count = len(distances)
        assert (row["events"], row["max_km"]) == (count, pytest.approx(distances[-1]))
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                distances[min_rank - 1] - 1e-6
                <= row[name]
                <= distances[max_rank - 1] + 1e-6
            )


@parametrize_query("approx_heavy_hitters", *DATASETS)
def test_heavy_hitters(result, data_dir):
    exact_sql = """
        SELECT kind, item, count(*), sum(count(*)) OVER (PARTITION BY kind)::BIGINT FROM (
            SELECT 'user' AS kind, user_id AS item FROM social_events
            UNION ALL SELECT 'channel', channel_id FROM social_events WHERE event_type = 'subscription'
            UNION ALL SELECT 'message', message_id FROM social_events WHERE event_type = 'reaction'
        ) WHERE item IS NOT NULL GROUP BY kind, item
    """
    counts = {
        (kind, item): (count, total)
        for kind, item, count, total in fetch_sql_rows(exact_sql, data_dir)
    }
    heavy_hitters = {
        key for key, (count, total) in counts.items() if count > 0.002 * total
    }
    assert heavy_hitters <= set(to_sorted_tuples(result, "kind", "item_id"))
    for kind, item, estimate, kind_events in to_sorted_tuples(result):
        count, total = counts[kind, item]
        assert (
            kind_events == total
            and count >= 0.001 * total
            and abs(estimate - count) <= 0.001 * total
        )
