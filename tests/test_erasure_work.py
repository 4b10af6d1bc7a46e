"""Test that initial loads and erasures avoid redundant scans of each store."""

from __future__ import annotations

from datetime import date

import pytest

from roamlake.functions.times import DayRange
from roamlake.jobs import erasure, layers
from roamlake.sources.event_log import read_log
from tests.builders import (
    get_parquet_mtimes,
    make_df,
    make_message,
    to_sorted_tuples,
    utc,
    write_city_file,
    write_date_partitions,
)
from tests.metering import metered

ERASED_USER_ID = 777_001
MAY_1, MAY_2, MAY_3 = (date(2022, 5, day) for day in (1, 2, 3))


def run_erasure(spark, source_dir: str, base_dir):
    requests_df = make_df(
        spark,
        erasure.REQUEST_SCHEMA,
        [(1, ERASED_USER_ID, None), (1, ERASED_USER_ID, None), (2, None, None)],
    )
    cities_path = write_city_file(base_dir / "cities.csv")
    return erasure.erase_users(
        requests_df, utc("2022-06-01"), source_dir, cities_path, str(base_dir / "lake")
    )


def test_erasure_scans_each_store_once_and_rereads_only_affected_partitions(
    spark, tmp_path
):
    events = [
        make_message(
            event_id, event_id or ERASED_USER_ID, f"2022-05-{1 + event_id % 10:02d}"
        )
        for event_id in range(3_000)
    ]
    source_dir = write_date_partitions(tmp_path / "raw", events)
    with metered(spark, tmp_path / "load") as load_metrics:
        layers.load_days(spark, source_dir, str(tmp_path / "lake"), DayRange())
    with metered(spark, tmp_path / "erasure") as erasure_metrics:
        run_erasure(spark, source_dir, tmp_path)
    assert load_metrics.rows_read < 4.1 * len(events)
    # Three stores are scanned, and one of the ten partitions in each is written twice.
    assert erasure_metrics.rows_read < 3.7 * len(events)


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["few users", "too many to broadcast"]
)
def test_erasure_counts_edge_case_rows_and_deletes_events_no_longer_in_log(
    spark, tmp_path, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    two_user_event = make_message(1, 1, "2022-05-01")
    two_user_event["event"]["user"] = ERASED_USER_ID
    events = [
        *[two_user_event] * 2,
        *[make_message(2, 1, "2022-05-01", to=ERASED_USER_ID)] * 2,
        make_message(3, None, "2022-05-02"),
        make_message(4, 1, "2022-05-02") | {"event": None},
        make_message(5, 1, "2022-05-02"),
    ]
    lake_dir = str(tmp_path / "lake")
    source_dir = write_date_partitions(tmp_path / "raw", events)
    older_log_dir = write_date_partitions(
        tmp_path / "older", [*events, make_message(6, ERASED_USER_ID, "2022-05-03")]
    )
    layers.load_days(spark, older_log_dir, lake_dir, DayRange())
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if "2022-05-02" in path
    }

    expected_layer_counts = [
        (store, *day_count)
        for store in ("detail", "staged")
        for day_count in [(MAY_1, 2), (MAY_2, 1), (MAY_3, 1)]
    ]
    assert to_sorted_tuples(run_erasure(spark, source_dir, tmp_path)) == sorted(
        [("log", MAY_1, 4), ("log", MAY_2, 3), *expected_layer_counts]
    )
    assert to_sorted_tuples(
        read_log(spark, source_dir), "event_id", "event.message_to"
    ) == [(event_id, None) for event_id in (2, 2, 3, 4, 5)]
    for layer in (layers.staged_layer, layers.detail_layer):
        assert to_sorted_tuples(
            layer(spark, lake_dir).read(), "event_id", "message_to"
        ) == [(2, None), (5, None)]
    assert unaffected_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_erasure_on_empty_lake_returns_empty_report(spark, tmp_path):
    assert to_sorted_tuples(run_erasure(spark, str(tmp_path / "raw"), tmp_path)) == []
