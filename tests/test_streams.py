"""Test that streaming jobs match batch results in any arrival order and process rows exactly once across crashes."""

from __future__ import annotations

import bisect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from roamlake.jobs.lock import TargetBusyError
from roamlake.queries.snapshot import Snapshot
from roamlake.sources import ledgers, pruning
from roamlake.sources.event_log import read_log
from roamlake.streaming.alerts import NearbyAlertStream
from roamlake.streaming.counts import CorrectedCounts, SlidingCounts, ZoneMartStream
from roamlake.streaming.friends import FriendMartStream
from roamlake.streaming.ingest import ZonedIngest
from roamlake.streaming.job import StreamJob
from roamlake.streaming.reactions import ReactionMatchStream
from roamlake.streaming.replay import replay
from roamlake.streaming.users import LastLocationStream, VisitStream
from tests import awkward_data
from tests.builders import (
    EASTON,
    WESTON,
    make_message,
    north_of,
    make_subscription,
    to_sorted_tuples,
    update,
    utc,
    write_date_partitions,
    write_rows,
    write_tables,
)
from tests.compare import assert_same_table, run_reference_query, fetch_sql_rows
from tests.metering import metered
from tests.stops import stopped_at

BATCH_RESULTS = {
    FriendMartStream: "all_time_suggestions",
    ZoneMartStream: "all_time_zone_mart",
    VisitStream: "visits",
    CorrectedCounts: "corrected_daily_counts",
    ReactionMatchStream: "reaction_matches",
    SlidingCounts: "zone_sliding_counts",
    LastLocationStream: "last_location",
    ZonedIngest: "nearest_city",
}


def follow_with_a_stop(
    kind: type[StreamJob], data: Snapshot, folder: Path
) -> StreamJob:
    """Run a streaming job, crash it before the third micro-batch commits, and restart it.

    The input is shuffled so that duplicates arrive in different micro-batches.
    """
    job = kind(data.spark, data.zones, str(folder / "target"))
    input_dir = folder / "inbox"
    table_name = "geo_events"
    rows = awkward_data.events()
    if isinstance(job, CorrectedCounts):
        table_name = "event_updates"
        rows = awkward_data.updates()
        job.start_from(data.raw)
    for file_index in range(4):
        write_rows(input_dir / f"{file_index}.parquet", table_name, rows[file_index::4])
    with stopped_at(job, "apply", call=3, after_it=True):
        job.catch_up(str(input_dir), files_per_batch=1)
    restarted_job = kind(data.spark, data.zones, job.target)
    restarted_job.catch_up(str(input_dir), files_per_batch=1)
    return restarted_job


@pytest.fixture(scope="module")
def followed(spark, folders, tmp_path_factory):
    snapshot = Snapshot(spark, folders["awkward"])
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(BATCH_RESULTS)
    ) as pool:
        patch.setattr(ledgers, "BATCHES_PER_COMPACTION", 2)
        return {
            kind: pool.submit(
                follow_with_a_stop, kind, snapshot, tmp_path_factory.mktemp("stream")
            )
            for kind in BATCH_RESULTS
        }


@pytest.mark.parametrize("kind", BATCH_RESULTS)
def test_stream_matches_batch_result(followed, folders, kind):
    expected = run_reference_query(BATCH_RESULTS[kind], folders["awkward"])
    assert_same_table(
        followed[kind].result().read().select(expected.column_names), expected
    )


def test_ingest_quarantines_every_dropped_row_once(followed, folders):
    dropped_ids = fetch_sql_rows(
        "SELECT DISTINCT event_id FROM event_quarantine WHERE dropped",
        folders["awkward"],
    )
    assert (
        to_sorted_tuples(followed[ZonedIngest].result().quarantine.read(), "event_id")
        == dropped_ids
    )


def test_stream_rejects_target_owned_by_another_job(spark, followed, tmp_path):
    owner = followed[SlidingCounts].result()
    with pytest.raises(TargetBusyError, match="SlidingCounts"):
        VisitStream(spark, owner.zones, owner.target).start(str(tmp_path))


def test_running_stream_ingests_file_with_old_mtime(spark, tmp_path):
    job = LastLocationStream(
        spark,
        Snapshot(spark, write_tables(tmp_path / "tables")).zones,
        str(tmp_path / "target"),
    )
    write_rows(
        tmp_path / "inbox" / "new.parquet",
        "geo_events",
        [make_message(1, 1, "2022-05-02", to=9)],
    )
    late_events = [
        make_message(2, 1, "2022-05-01", WESTON, to=9),
        make_message(3, 2, "2022-05-01", WESTON, to=9),
    ]
    old_file = write_rows(tmp_path / "old.parquet", "geo_events", late_events)
    os.utime(old_file, (1, 1))
    query = job.start(str(tmp_path / "inbox"), interval="1 second")
    query.processAllAvailable()
    os.link(old_file, tmp_path / "inbox" / "old.parquet")
    query.processAllAvailable()
    query.stop()
    assert to_sorted_tuples(job.read(), "user_id", "zone_id") == [(1, 1), (2, 2)]


def test_alerts_for_in_order_events_match_reference_query(spark, folders, tmp_path):
    snapshot = Snapshot(spark, folders["awkward"])
    event_times = dict(
        fetch_sql_rows(
            "SELECT event_id, event_ts AT TIME ZONE 'UTC' FROM social_events",
            snapshot.folder,
        )
    )
    cutoffs = [utc("2022-05-02 00:10"), utc("2022-05-30 15:40")]
    batches = [[], [], []]
    for event in awkward_data.events():
        batches[
            bisect.bisect(cutoffs, event_times.get(event["event_id"], cutoffs[0]))
        ].append(event)
    for file_index, rows in enumerate(batches, start=1):
        os.utime(
            write_rows(
                tmp_path / "inbox" / f"{file_index}.parquet", "geo_events", rows
            ),
            (file_index, file_index),
        )
    job = NearbyAlertStream(spark, snapshot.zones, str(tmp_path / "target"))
    alerts_df = job.catch_up(str(tmp_path / "inbox"), files_per_batch=1)
    assert_same_table(alerts_df, run_reference_query("timely_alerts", snapshot.folder))


def test_friends_are_alerted_once_per_meeting_session(spark, tmp_path):
    in_range = north_of(EASTON, 0.9)
    out_of_range = north_of(EASTON, 1.1)
    events = [
        # Users 1 and 2 become friends while out of range; user 3 never gets a reply.
        make_message(1, 1, "2022-05-01 08:00", to=2),
        make_message(2, 3, "2022-05-01 08:01", to=1),
        make_message(3, 2, "2022-05-01 08:02", WESTON, to=1),
        # Their first meeting spans midnight, and thus two batches. They meet again the same day and the same week.
        make_message(4, 1, "2022-05-01 23:50"),
        *[make_message(5, 2, "2022-05-02 00:10", in_range)] * 2,
        make_message(6, 1, "2022-05-02 00:20"),
        make_message(7, 1, "2022-05-08 10:00", filed="2022-05-30"),
        make_message(8, 2, "2022-05-08 10:05", in_range, filed="2022-05-30"),
        # Their events exceed the distance threshold, then the time window, before they finally meet again.
        make_message(9, 1, "2022-05-30 08:00"),
        make_message(10, 2, "2022-05-30 08:30", out_of_range),
        make_message(11, 2, "2022-05-30 09:01", in_range),
        make_message(12, 1, "2022-05-30 10:00"),
    ]
    job = NearbyAlertStream(
        spark,
        Snapshot(spark, write_tables(tmp_path / "tables")).zones,
        str(tmp_path / "target"),
    )
    alerts_df = replay(job, write_date_partitions(tmp_path / "log", events), batches=30)
    alert_times = [utc("2022-05-02 00:10"), utc("2022-05-30 10:00")]
    expected = [
        (user_id, contact_id, ts)
        for user_id, contact_id in ((1, 2), (2, 1))
        for ts in alert_times
    ]
    assert (
        len(list((tmp_path / "target" / "meetings" / "changes").glob("batch=*"))) == 3
    )
    assert to_sorted_tuples(alerts_df, "user_id", "contact_id", "alert_ts") == expected


def test_revisited_location_and_late_reply_trigger_alerts(spark, tmp_path):
    events = [
        # User 1 leaves and returns within the hour; their friend, user 2, arrives nearby in the meantime.
        make_message(1, 1, "2022-05-01 08:00", None, to=2),
        make_message(2, 2, "2022-05-01 08:01", None, to=1),
        make_message(3, 1, "2022-05-01 10:00"),
        make_message(4, 1, "2022-05-01 10:15", north_of(EASTON, 5)),
        make_message(5, 2, "2022-05-01 10:30", north_of(EASTON, 0.1)),
        make_message(6, 1, "2022-05-01 10:40"),
        # The reply showing that users 3 and 4 were already friends when they met arrives weeks late.
        make_message(7, 3, "2022-05-01 08:00", None, to=4),
        make_message(8, 3, "2022-05-05 09:00", WESTON),
        make_message(9, 4, "2022-05-05 09:10", WESTON),
        make_message(10, 4, "2022-05-01 08:30", None, to=3, filed="2022-05-30"),
    ]
    snapshot = Snapshot(spark, write_tables(tmp_path / "tables", events))
    alerts_df = replay(
        NearbyAlertStream(spark, snapshot.zones, str(tmp_path / "target")),
        snapshot.log_path,
    )
    alert_times = [utc("2022-05-01 10:40")] * 2 + [utc("2022-05-05 09:10")] * 2
    assert to_sorted_tuples(alerts_df, "user_id", "alert_ts") == list(
        enumerate(alert_times, start=1)
    )


@pytest.mark.parametrize(
    "kind",
    [
        VisitStream,
        ReactionMatchStream,
        NearbyAlertStream,
        FriendMartStream,
        CorrectedCounts,
    ],
)
def test_rows_read_for_late_event_do_not_scale_with_history_size(
    spark, tmp_path, monkeypatch, configure, kind
):
    # A lookup reads one Parquet page per file, so write both histories with the same number of tasks.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setitem(
        pruning.SMALL_PAGE_OPTIONS, "parquet.page.row.count.limit", "50"
    )
    zones = Snapshot(spark, write_tables(tmp_path / "tables")).zones
    late_event = make_message(-1, 7, "2022-04-01", (0.7, 0.0), to=6)

    def create_job_with_history(num_users: int) -> StreamJob:
        """Return a job with its history loaded and one late event pending.

        Users form pairs of friends who live apart, exchange messages every ten days and all subscribe to one channel.
        """
        job = kind(spark, zones, str(tmp_path / f"target-{num_users}"))
        rows = []
        for user_id in range(num_users):
            home = (user_id % 500 / 10, user_id // 500 / 10)
            rows.append(
                make_subscription(len(rows), user_id, "2022-04-01", home, channel=1)
            )
            for day in ("04-01", "04-11", "04-21", "05-01", "05-11", "05-21"):
                rows.append(
                    make_message(
                        len(rows), user_id, f"2022-{day} 12:00", home, to=user_id ^ 1
                    )
                )
        input_dir = tmp_path / f"inbox-{num_users}"
        if isinstance(job, CorrectedCounts):
            job.start_from(
                read_log(
                    spark,
                    write_rows(tmp_path / f"{num_users}.parquet", "geo_events", rows),
                )
            )
            write_rows(
                input_dir / "late.parquet",
                "event_updates",
                [update(1, "2022-05-21", late_event | {"event_id": 50})],
            )
        else:
            job.catch_up(
                os.path.dirname(
                    write_rows(input_dir / "history.parquet", "geo_events", rows)
                )
            )
            write_rows(
                input_dir / "late.parquet",
                "geo_events",
                [late_event | {"date": rows[-1]["date"]}],
            )
        return job

    user_counts, rows_read = (1_000, 10_000), []
    with ThreadPoolExecutor() as pool:
        jobs = list(pool.map(create_job_with_history, user_counts))
    for num_users, job in zip(user_counts, jobs):
        with metered(spark, tmp_path / f"log-{num_users}") as metrics:
            job.catch_up(str(tmp_path / f"inbox-{num_users}"))
        rows_read.append(metrics.rows_read)
    assert 20 < rows_read[1] < 1.5 * rows_read[0]
