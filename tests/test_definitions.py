"""Test that queries with reference SQL match DuckDB, and that all queries handle empty input."""

from __future__ import annotations

import pytest

from roamlake.queries.catalog import QUERIES
from roamlake.queries.definitions import is_defined
from tests.compare import assert_same_table, run_reference_query

# Queries whose reference SQL is defined under a different name.
REFERENCE_QUERY_ALIASES = {
    "approx_channel_overlap": "channel_overlap",
    "stream_corrected_counts": "corrected_daily_counts",
    "stream_friend_mart": "all_time_suggestions",
    "stream_last_location": "last_location",
    "stream_reaction_match": "reaction_matches",
    "stream_visits": "visits",
    "stream_zone_mart": "all_time_zone_mart",
    "stream_zone_sliding_counts": "zone_sliding_counts",
    "stream_zoned_ingest": "nearest_city",
}
QUERIES_WITH_REFERENCE = [
    name for name in QUERIES if is_defined(REFERENCE_QUERY_ALIASES.get(name, name))
]
EMPTY_INPUT_ROW_COUNTS = {"daily_marts_run": 3, "marts_backfill": 12, "user_erasure": 6}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_query_matches_reference_sql(result, name, data_dir):
    expected = run_reference_query(REFERENCE_QUERY_ALIASES.get(name, name), data_dir)
    assert expected.num_rows > 0
    assert_same_table(result, expected)


@pytest.mark.parametrize(
    "name",
    ["nearest_city", "last_location", "user_sessions", "user_mart", "friend_mart"],
)
@pytest.mark.parametrize("data", ["no_cities"])
def test_query_handles_no_valid_cities(result, name, data_dir):
    assert_same_table(result, run_reference_query(name, data_dir))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_input(result, name):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
