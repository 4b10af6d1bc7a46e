"""Test that bucketed timeline operators match a single pass over each user's full history."""

from __future__ import annotations

import itertools
import operator
import random
from datetime import datetime, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from roamlake.operators import timeline
from roamlake.queries.catalog import QUERIES
from tests.builders import (
    EASTON,
    WESTON,
    make_df,
    make_message,
    to_sorted_tuples,
    utc,
    write_tables,
)
from tests.compare import assert_same_table, run_reference_query
from tests.metering import metered


class Event(NamedTuple):
    user_id: int
    event_ts: datetime
    event_id: int
    mark: int


def _generate_events() -> list[Event]:
    """Generate events skewed towards one user, covering timestamp ties and buckets with zero, one and many events."""
    rng = random.Random(7)
    user_ids = rng.choices(range(6), weights=[40, 8, 4, 1, 1, 0.1], k=900)
    timestamps = [
        utc("2022-05-01") + timedelta(minutes=20 * rng.randrange(180)) for _ in user_ids
    ]
    marks = rng.choices([1, 2], weights=[3, 1], k=len(user_ids))
    return sorted(map(Event, user_ids, timestamps, itertools.count(), marks))


EVENTS = _generate_events()
USER_HISTORIES = [
    list(events) for _, events in itertools.groupby(EVENTS, lambda event: event.user_id)
]


@pytest.fixture(params=["in hours", "in bursts"])
def events(spark, request, monkeypatch):
    if request.param == "in bursts":
        monkeypatch.setattr(timeline, "EVENTS_PER_SAMPLE", 3)
        monkeypatch.setattr(timeline, "BURST_SAMPLES", 2)
    return make_df(
        spark, "user_id bigint, event_ts timestamp, event_id bigint, mark int", EVENTS
    ).repartition(4)


def test_previous_event(events):
    actual_df = timeline.with_previous(events, ["event_id"]).select(
        "event_id", F.col("previous.event_id").alias("before")
    )
    ids_by_user = [[event.event_id for event in history] for history in USER_HISTORIES]
    assert dict(to_sorted_tuples(actual_df)) == {
        event_id: prev_id
        for ids in ids_by_user
        for event_id, prev_id in zip(ids, [None, *ids])
    }


def test_running_sum(events):
    actual_df = timeline.with_running_sum(
        events, timeline.Timeline.of_events(), F.col("mark"), "total"
    )
    totals = [
        total
        for history in USER_HISTORIES
        for total in itertools.accumulate(event.mark for event in history)
    ]
    assert to_sorted_tuples(actual_df) == [
        (*event, total) for event, total in zip(EVENTS, totals)
    ]


def test_as_of_join(events):
    def find_latest_source_id(probe: Event) -> int | None:
        candidates = [
            e
            for e in EVENTS
            if e.mark == 2
            and e.user_id == probe.user_id
            and e.event_ts <= probe.event_ts
        ]
        return candidates[-1].event_id if candidates else None

    joined_df = timeline.as_of_join(
        events.filter("mark = 1"), events.filter("mark = 2"), ["event_id"]
    )
    actual_df = joined_df.select("event_id", F.col("source.event_id").alias("source"))
    assert dict(to_sorted_tuples(actual_df)) == {
        event.event_id: find_latest_source_id(event)
        for event in EVENTS
        if event.mark == 1
    }


def test_runs_group_consecutive_equal_values(events):
    expected = []
    for history in USER_HISTORIES:
        runs = [
            list(run) for _, run in itertools.groupby(history, lambda event: event.mark)
        ]
        starts = [run[0].event_ts for run in runs] + [None]
        expected += [
            (run[0].user_id, run_no, starts[run_no - 1], starts[run_no], len(run))
            for run_no, run in enumerate(runs, 1)
        ]
    assert (
        to_sorted_tuples(
            timeline.runs(
                events.withColumn("size", F.lit(1)),
                "mark",
                operator.ne,
                {"size": F.sum},
            )
        )
        == expected
    )


def test_lags_cross_bucket_boundaries(spark):
    size = 2 * timeline.POSITIONS_PER_BUCKET + 5
    input_df = spark.range(1, size).select(F.lit(1).alias("user_id"), "id")
    actual_df = timeline.with_lags(input_df, "id", "id", depth=3)
    assert to_sorted_tuples(actual_df, "id", "id_3") == [
        (row_id, row_id - 3 if row_id > 3 else None) for row_id in range(1, size)
    ]


@pytest.mark.parametrize("name", ["visits", "user_sessions"])
def test_hot_key_with_identical_timestamps_is_split_across_tasks(
    spark, configure, tmp_path, name
):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    start_ts = utc("2022-05-01 12:30")
    burst_size = 8_000
    events = [
        make_message(n, 0, start_ts, WESTON if n % 1_000 == 7 else EASTON)
        for n in range(burst_size)
    ]
    events += [
        make_message(n, n % 500, start_ts + timedelta(seconds=n - 10_000))
        for n in range(burst_size, 3 * burst_size)
    ]
    data_dir = write_tables(tmp_path, events)
    with metered(spark, tmp_path / "log") as metrics:
        assert_same_table(
            QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
        )
    assert metrics.largest_task < burst_size / 2
