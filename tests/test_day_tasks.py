"""Test that partitioning by date bounds task size, and that loads and erasures avoid unnecessary shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.jobs import erasure, layers
from roamlake.operators import days
from roamlake.sources.event_log import read_log
from roamlake.sources.folders import is_clustered_by
from tests.builders import (
    make_df,
    make_message,
    to_sorted_tuples,
    utc,
    write_city_file,
    write_date_partitions,
)
from tests.metering import metered


def test_deduplication_bounds_task_size_with_skewed_date_and_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(days, "SAMPLES_PER_TASK", 20)
    df = spark.range(6_000).selectExpr(
        "least(id, 3999) AS id", "date_from_unix_date(int(least(id, 3))) AS date"
    )
    with metered(spark, tmp_path / "log") as metrics:
        deduplicated_rows = to_sorted_tuples(
            days.deduplicate_by_date(df, ["date", "id"])
        )
    assert (
        deduplicated_rows == to_sorted_tuples(df.distinct())
        and metrics.largest_task <= 500
    )


def test_is_clustered_by_accepts_only_ordered_rows(spark):
    df = spark.range(0, 1_000, 1, 10).select(
        F.expr("id DIV 50").alias("rising"), F.expr("id % 20").alias("mixed")
    )
    assert is_clustered_by(df, "rising") and not is_clustered_by(df, "mixed")


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["few users", "too many to broadcast"]
)
def test_load_shuffles_events_once_and_broadcast_erasure_avoids_shuffle(
    spark, tmp_path, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    events = [
        make_message(
            event_id, event_id % 50, f"2022-05-0{1 + event_id % 3}", to=event_id % 7
        )
        for event_id in range(3_000)
    ]
    source_dir = write_date_partitions(tmp_path / "raw", events)
    lake_dir = str(tmp_path / "lake")
    requests_df = make_df(spark, erasure.REQUEST_SCHEMA, [(1, 3, None)])
    cities_path = write_city_file(tmp_path / "cities.csv")
    with metered(spark, tmp_path / "load") as load_metrics:
        layers.load_days(spark, source_dir, lake_dir, DayRange())
    with metered(spark, tmp_path / "erasure") as erasure_metrics:
        erasure.erase_users(
            requests_df, utc("2022-06-01"), source_dir, cities_path, lake_dir
        )
    expected = [
        (event_id, None if event_id % 7 == 3 else event_id % 7)
        for event_id in range(3_000)
        if event_id % 50 != 3
    ]
    assert (
        to_sorted_tuples(read_log(spark, source_dir), "event_id", "event.message_to")
        == expected
    )
    for layer in (layers.staged_layer, layers.detail_layer):
        assert (
            to_sorted_tuples(layer(spark, lake_dir).read(), "event_id", "message_to")
            == expected
        )
    assert load_metrics.rows_shuffled < 1.1 * len(events)
    assert threshold == "-1" or erasure_metrics.rows_shuffled < 0.1 * len(events)
