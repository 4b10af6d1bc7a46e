"""Tests for the three marts on a synthetic log: business rules and publishing by daily runs and backfills."""

from __future__ import annotations

import dataclasses
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roamlake.jobs import marts
from roamlake.jobs.lock import TargetBusyError, exclusive_run
from roamlake.jobs.marts import MARTS, MartRules, MartRun
from tests.builders import (
    EASTON,
    MIDWAY,
    WESTON,
    get_parquet_mtimes,
    make_df,
    make_message,
    north_of,
    make_reaction,
    make_subscription,
    to_sorted_tuples,
    utc,
    write_city_file,
    write_date_partitions,
)
from tests.stops import stopped_at

RUN_DATE = date(2022, 5, 31)
PROCESSED_AT = utc("2022-06-01")
CITIES = [
    ("1", "Easton", "-33,0", "151,0", "Australia/Sydney"),
    ("2", "Weston", "-32,0", "116,0", "Australia/Perth"),
    ("3", "Mid Way", "-35,0", "138,5", "Australia/Adelaide"),
    ("4", "Upper Weston", "-31,0", "116,0", ""),
]
BORDER = (-31.5, 116.0)
TRAVEL_EVENTS = [
    # User 1 stays 28 days, leaves and returns; a duplicate and a reaction in another city have no effect.
    make_message(1, 1, "2022-05-02 23:00"),
    *[make_message(2, 1, "2022-05-30 01:00", MIDWAY)] * 2,
    make_message(3, 1, "2022-05-30 01:00"),
    make_reaction(4, 1, "2022-06-01 02:00", MIDWAY, filed="2022-05-31"),
    # Only 27 days of user 2's stay fall within the lookback window.
    make_message(5, 2, "2022-05-01", MIDWAY),
    make_message(6, 2, "2022-05-03", MIDWAY),
    make_message(7, 2, "2022-05-30 23:59", MIDWAY),
    make_message(8, 2, "2022-05-31", where=None),
]
NEARBY_USER_EVENTS = [
    # Users 11 to 14 subscribe to the same channel; 13 is just out of range of 11 and 14, and 14 has messaged 11.
    make_subscription(11, 11, "2022-05-10", WESTON, channel=1),
    make_subscription(12, 12, "2022-05-10", north_of(WESTON, 0.999), channel=1),
    make_subscription(13, 13, "2022-05-10", north_of(WESTON, 1.001), channel=1),
    make_subscription(14, 14, "2022-05-10", WESTON, channel=1),
    make_message(15, 14, "2022-05-11", where=None, to=11),
    # Users 16 and 17 share two channels and are on opposite sides of a zone boundary.
    make_subscription(16, 16, "2022-05-10", north_of(BORDER, -0.2), channel=2),
    make_subscription(17, 17, "2022-05-10", north_of(BORDER, 0.2), channel=2),
    make_subscription(18, 16, "2022-05-11", where=None, channel=3),
    make_subscription(19, 17, "2022-05-11", where=None, channel=3),
]


def make_mart_run(base_dir: Path) -> MartRun:
    """Create a run over a sparse date-partitioned log with one corrupt partition outside the lookback window."""
    source = write_date_partitions(base_dir / "log", TRAVEL_EVENTS + NEARBY_USER_EVENTS)
    corrupt_file = base_dir / "log" / "date=2022-01-01" / "part.parquet"
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("not Parquet")
    return MartRun(
        RUN_DATE,
        30,
        source,
        write_city_file(base_dir / "cities.csv", CITIES),
        str(base_dir / "marts"),
    )


@pytest.fixture
def run(tmp_path) -> MartRun:
    return make_mart_run(tmp_path)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> MartRun:
    run = make_mart_run(tmp_path_factory.mktemp("finished"))
    marts.run_daily(spark, run, PROCESSED_AT)
    return run


def read_mart_rows(spark, run: MartRun, mart: str) -> list[tuple]:
    return to_sorted_tuples(marts.read_mart(spark, run.path(mart), mart))


def test_user_mart(spark, finished):
    assert read_mart_rows(spark, finished, "user_mart") == [
        (
            1,
            "Easton",
            "Easton",
            date(2022, 5, 2),
            3,
            ["Easton", "Mid Way", "Easton"],
            utc("2022-05-30 11:00"),
        ),
        (2, "Mid Way", None, None, 1, ["Mid Way"], utc("2022-05-31 09:29")),
    ]


def test_zone_mart(spark, finished):
    may, june = date(2022, 5, 1), date(2022, 6, 1)
    assert read_mart_rows(spark, finished, "zone_mart") == [
        (may, date(2022, 5, 2), 1, "Easton", 1, 0, 0, 1, 2, 0, 0, 1),
        (may, date(2022, 5, 2), 3, "Mid Way", 1, 0, 0, 1, 3, 0, 0, 1),
        (may, date(2022, 5, 9), 2, "Weston", 0, 0, 5, 0, 0, 0, 5, 0),
        (may, date(2022, 5, 9), 4, "Upper Weston", 0, 0, 1, 0, 0, 0, 1, 0),
        (may, date(2022, 5, 30), 1, "Easton", 1, 0, 0, 0, 2, 0, 0, 1),
        (may, date(2022, 5, 30), 3, "Mid Way", 2, 1, 0, 0, 3, 0, 0, 1),
        (june, date(2022, 5, 30), 3, "Mid Way", 2, 1, 0, 0, 0, 1, 0, 0),
    ]


def test_zone_mart_is_partitioned_by_zone_and_sorted(finished):
    rows = pq.read_table(f"{finished.path('zone_mart')}/zone_id=3").to_pylist()
    periods = [(row["month"], row["week"]) for row in rows]
    assert len(periods) == 3 and periods == sorted(periods)


def test_friend_mart(spark, finished):
    weston_fields = (PROCESSED_AT, 2, utc("2022-06-01 08:00"))
    assert read_mart_rows(spark, finished, "friend_mart") == [
        (11, 12, *weston_fields),
        (12, 13, *weston_fields),
        (12, 14, *weston_fields),
        (16, 17, PROCESSED_AT, None, utc("2022-06-01 10:00")),
    ]


def test_marts_apply_custom_rules(spark, run, tmp_path):
    scores_path = str(tmp_path / "scores")
    make_df(
        spark, "user_id bigint, suspicious boolean", [(12, False), (14, True)]
    ).write.parquet(scores_path)
    rules = MartRules(
        26,
        registering_types=["subscription"],
        nearby_km=0.3,
        symmetric=True,
        spoof_scores=scores_path,
    )
    marts.build_marts(spark, dataclasses.replace(run, rules=rules))
    assert [row[2] for row in read_mart_rows(spark, run, "user_mart")] == [
        "Easton",
        "Mid Way",
    ]
    assert {(row[2], row[-1]) for row in read_mart_rows(spark, run, "zone_mart")} == {
        (1, 0),
        (2, 4),
        (3, 0),
        (4, 1),
    }
    assert [row[:2] for row in read_mart_rows(spark, run, "friend_mart")] == [
        (12, 13),
        (13, 12),
    ]


def test_rerun_overwrites_mart_and_uses_current_timestamp(spark, run):
    marts.build_marts(spark, run, ["friend_mart"], PROCESSED_AT)
    write_date_partitions(
        Path(run.source), [make_message(20, 12, "2022-05-20", EASTON, to=99)]
    )
    started_at = datetime.now(timezone.utc)
    marts.build_marts(spark, run, ["friend_mart"])
    [(user_left, user_right, processed_at, *_)] = read_mart_rows(
        spark, run, "friend_mart"
    )
    assert (user_left, user_right) == (
        16,
        17,
    ) and started_at <= processed_at <= datetime.now(timezone.utc)


def test_daily_run_aborts_on_mart_failure_and_resumes_on_restart(spark, run, finished):
    with stopped_at(marts, "write_folders", after_it=True):
        marts.run_daily(spark, run, PROCESSED_AT)
    assert get_parquet_mtimes(run.path("zone_mart")) and not get_parquet_mtimes(
        run.path("friend_mart")
    )
    with pytest.raises(marts.NotPublishedError):
        read_mart_rows(spark, run, "zone_mart")

    published_mtimes = get_parquet_mtimes(run.path("user_mart"))
    assert marts.run_daily(spark, run, PROCESSED_AT) == ["zone_mart", "friend_mart"]
    assert marts.run_daily(spark, run, PROCESSED_AT) == []
    assert get_parquet_mtimes(run.path("user_mart")) == published_mtimes
    assert [read_mart_rows(spark, run, mart) for mart in MARTS] == [
        read_mart_rows(spark, finished, mart) for mart in MARTS
    ]


@pytest.mark.parametrize(
    "write, users", [(1, 2), (2, 3)], ids=["while building", "while swapping"]
)
def test_mart_remains_published_after_failed_rerun(spark, run, write, users):
    marts.build_marts(spark, run, ["user_mart"])
    write_date_partitions(Path(run.source), [make_message(20, 3, "2022-05-20")])
    with stopped_at(marts, "write_sorted", call=write, after_it=True):
        marts.build_marts(spark, run, ["user_mart"])
    assert len(read_mart_rows(spark, run, "user_mart")) == users
    marts.build_marts(spark, run, ["user_mart"])
    assert (
        len(read_mart_rows(spark, run, "user_mart"))
        == spark.read.parquet(f"{run.target}/user_mart").count()
        == 3
    )
    assert len(list(Path(run.target).rglob("_drafts*/*"))) == write - 1


def test_backfill_reads_overlapping_windows_once(spark, run, finished, monkeypatch):
    ranges_read = []
    original_read_log = marts.read_log
    monkeypatch.setattr(
        marts,
        "read_log",
        lambda *args: ranges_read.append(str(args[-1])) or original_read_log(*args),
    )
    _, latest_run = marts.backfill(
        spark, [date(2022, 5, 30), RUN_DATE], 30, run.source, run.city_file, run.target
    )
    assert ranges_read == ["2022-05-01..2022-05-31"]
    assert [read_mart_rows(spark, latest_run, mart) for mart in MARTS] == [
        read_mart_rows(spark, finished, mart) for mart in MARTS
    ]


def test_target_lock_prevents_concurrent_runs(spark, run):
    with exclusive_run(spark, run.target), pytest.raises(TargetBusyError):
        marts.run_daily(spark, run)


def test_backfill_overwrites_only_requested_dates(spark, run, finished):
    paths = (run.source, run.city_file, run.target)
    empty_run, latest_run = marts.backfill(
        spark, [RUN_DATE, date(2022, 4, 1)], 30, *paths
    )
    assert [read_mart_rows(spark, latest_run, mart) for mart in MARTS] == [
        read_mart_rows(spark, finished, mart) for mart in MARTS
    ]
    assert (
        to_sorted_tuples(
            marts.control_totals(spark, [empty_run]), "row_count", "control_total"
        )
        == [(0, 0)] * 3
    )

    mtimes_before = get_parquet_mtimes(run.target)
    marts.backfill(spark, [empty_run.run_date], 30, *paths)
    assert mtimes_before.keys() & get_parquet_mtimes(run.target).keys() == {
        file for file in mtimes_before if str(RUN_DATE) in file
    }
