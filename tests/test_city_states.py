"""Test that daily states match each run date's user mart without shuffling every message once per run date."""

from __future__ import annotations

import random
from datetime import date, timedelta

from roamlake.functions.times import DayRange
from roamlake.plans import city_history
from roamlake.queries.catalog import QUERIES
from roamlake.queries.snapshot import Snapshot
from tests.builders import EASTON, WESTON, make_message, utc, write_tables
from tests.compare import assert_same_table, run_reference_query
from tests.metering import metered


def write_traveller_tables(output_dir) -> str:
    """Write tables with short trips, tied timestamps, duplicates, and partition dates far from the event time."""
    rng, events = random.Random(9), []
    for event_id in range(2_000):
        user = event_id % 25
        event_time = utc("2022-02-01") + timedelta(hours=8 * rng.randrange(450))
        partition_date = event_time.date() + timedelta(
            days=rng.choice([0] * 12 + [1, 2, 29, 45, -3])
        )
        position = WESTON if rng.random() < user / 60 else EASTON
        events.append(
            make_message(
                event_id, user, event_time, position, filed=str(partition_date)
            )
        )
    return write_tables(output_dir, events + events[:100])


def test_messages_are_not_shuffled_once_per_run_date(spark, tmp_path):
    snapshot = Snapshot(spark, write_traveller_tables(tmp_path / "tables"))
    run_dates = DayRange(date(2022, 3, 1), date(2022, 6, 30))
    with metered(spark, tmp_path / "log") as metrics:
        states = city_history.compute_daily_states(
            snapshot.rows, snapshot.zones, run_dates, 30
        ).toArrow()
    assert states.num_rows == 25 * 122 and metrics.rows_shuffled < 3 * 2_000


def test_history_matches_reference_across_run_date_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(city_history, "RUN_DATES_PER_BLOCK", 17)
    tables_dir = write_traveller_tables(tmp_path)
    history = QUERIES["user_city_history"](spark, tables_dir).toArrow()
    assert 0 < history["home_city"].null_count < history.num_rows
    assert_same_table(history, run_reference_query("user_city_history", tables_dir))
