"""Test that the reaction stream looks up history only for events that could match an earlier batch."""

from __future__ import annotations

from datetime import timedelta

from roamlake.queries.snapshot import Snapshot
from roamlake.sources import pruning
from roamlake.streaming.reactions import ReactionMatchStream
from tests.builders import (
    make_message,
    make_reaction,
    to_sorted_tuples,
    utc,
    write_rows,
    write_tables,
)
from tests.compare import assert_same_table, run_reference_query
from tests.metering import metered


def write_and_process_batch(
    job: ReactionMatchStream, input_dir, batch_id: int, events: list[dict]
):
    write_rows(input_dir / f"{batch_id}.parquet", "geo_events", events)
    return job.catch_up(str(input_dir))


def test_in_order_batch_is_not_rescanned_for_history_lookup(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setitem(
        pruning.SMALL_PAGE_OPTIONS, "parquet.page.row.count.limit", "50"
    )
    job = ReactionMatchStream(
        spark,
        Snapshot(spark, write_tables(tmp_path / "tables")).zones,
        str(tmp_path / "target"),
    )
    events = []
    for event_id in range(0, 4_000, 2):
        sent_at = utc("2022-05-01") + timedelta(minutes=10 * event_id)
        events += [
            make_message(event_id, 1, sent_at),
            make_reaction(
                event_id + 1, 2, sent_at + timedelta(minutes=5), message_id=event_id
            ),
        ]
    write_and_process_batch(job, tmp_path / "inbox", 0, events[:101])
    with metered(spark, tmp_path / "log") as metrics:
        matches = write_and_process_batch(job, tmp_path / "inbox", 1, events[101:])
    assert to_sorted_tuples(matches, "message_event_id", "reaction_event_id") == [
        (event_id, event_id + 1) for event_id in range(0, 4_000, 2)
    ]
    assert metrics.rows_read < 5 * len(events) and metrics.rows_shuffled < 3.5 * len(
        events
    )


def test_cross_batch_matching_handles_duplicates_nulls_and_empty_batches(
    spark, tmp_path
):
    first_message = make_message(1, 1, "2022-05-01 23:59:59")
    early_reaction = make_reaction(2, 2, "2022-05-01 00:00:00", None, message_id=6)
    batches = [
        [make_reaction(0, 2, "2022-05-01")],
        [first_message, first_message, early_reaction],
        [],
        [
            first_message,
            make_reaction(3, 2, "2022-05-02 23:59:59", message_id=1),
            make_reaction(4, 2, "2022-05-03 00:00:00", message_id=1),
            make_reaction(5, None, "2022-05-02", message_id=1),
            make_message(6, 1, "2022-04-30 00:00:00"),
            make_message(7, 1, "2022-05-03 00:00:00", message_id=1),
        ],
    ]
    tables_dir = write_tables(tmp_path / "tables", sum(batches, []))
    job = ReactionMatchStream(
        spark, Snapshot(spark, tables_dir).zones, str(tmp_path / "target")
    )
    for batch_id, events in enumerate(batches):
        matches = write_and_process_batch(job, tmp_path / "inbox", batch_id, events)
    assert to_sorted_tuples(matches, "message_event_id", "reaction_event_id") == [
        (1, 3),
        (6, 2),
        (7, 4),
    ]
    assert_same_table(
        matches.toArrow(), run_reference_query("reaction_matches", tables_dir)
    )
