"""Test every CLI command end to end, from argument parsing to the output table."""

from __future__ import annotations

import functools

import pytest

from roamlake.cli import COMMANDS, main
from roamlake.session import run_concurrently
from tests.builders import (
    make_message,
    make_subscription,
    update,
    write_city_file,
    write_date_partitions,
    write_rows,
    write_tables,
)

INPUT_ARGS = "--source {log} --cities {cities}"
WINDOW_ARGS = "--run-date 2022-05-31 --depth 30"
ERASURE_ARGS = "--requests {tables}/erasure_requests.parquet --due-by 2022-07-01 --source {target}/raw --cities {cities}"
MART_PARTITION = "run_date=2022-05-31/depth=30"
# Each scenario is (command lines, output table, expected row count).
SCENARIOS = [
    (
        [f"daily {WINDOW_ARGS} {INPUT_ARGS} --processed-at 2022-06-01T00:00"],
        f"user_mart/{MART_PARTITION}",
        1,
    ),
    (
        [
            f"backfill --run-dates 2022-05-30 2022-05-31 --depth 30 {INPUT_ARGS} --symmetric"
        ],
        "friend_mart",
        4,
    ),
    (
        [f"build-mart --mart zone_mart {WINDOW_ARGS} {INPUT_ARGS}"],
        f"zone_mart/{MART_PARTITION}",
        1,
    ),
    (
        [f"extend-user-mart --days 2022-05-01..2022-05-31 {INPUT_ARGS}"],
        "all_time_user_mart/changes",
        1,
    ),
    (
        ["repair-zone-mart --log {log} --source {updates} --cities {cities}"],
        "all_time_zone_mart",
        1,
    ),
    (
        [
            "extend-city-history --run-date 2022-05-31 --source {marts}/user_mart/"
            + MART_PARTITION
        ],
        "user_city_history/changes",
        1,
    ),
    (
        [f"publish-suggestions --source {{marts}}/friend_mart/{MART_PARTITION}"],
        "current_suggestions",
        1,
    ),
    (
        [
            "take-in-log --source {log}",
            "compact-log --target {target}/raw",
            f"erase-users {ERASURE_ARGS}",
        ],
        "raw",
        3,
    ),
    ([f"take-in-cities {WINDOW_ARGS} {INPUT_ARGS}"], "cities", 3),
    (["stage --source {log}"], "social_events", 3),
    (["quarantine --source {log}"], "faulty", 1),
    (["load-days --days 2022-05-10 --source {log}"], "detail", 3),
    (["load-text --source {tables}/text_events.parquet"], "text_events", 1),
    (["load-places --source {tables}/place_lines.parquet"], "places", 1),
    (
        [
            "load-cities --cities {cities}",
            f"zone-events {INPUT_ARGS}",
            "rezone --cities {cities}",
        ],
        "zoned",
        3,
    ),
    (["store-log --source {log}", "merge-updates --source {updates}"], "events", 5),
    ([f"summarise-audience {INPUT_ARGS}"], "audience", 1),
    ([f"stream --job sliding-counts {INPUT_ARGS}"], "windows", 4),
    (
        ["stream-corrections --log {log} --source {updates} --cities {cities}"],
        "counts",
        2,
    ),
    ([f"report --query events_lookback --source {{tables}} {WINDOW_ARGS}"], "", 3),
]


def test_scenarios_cover_every_command():
    assert {
        line.split()[0] for command_lines, _, _ in SCENARIOS for line in command_lines
    } == set(COMMANDS)


def test_commands_write_expected_row_counts(spark, tmp_path):
    events = [
        make_message(1, 1, "2022-05-10"),
        make_message(2, None, "2022-05-10"),
        *[
            make_subscription(2 + user, user, "2022-05-10", channel=1)
            for user in (1, 2)
        ],
    ]
    text_event = events[0] | {"event": None, "lat": "1,5", "lon": "2"}
    late_update = update(1, "2022-06-01", make_message(9, 1, "2022-05-11"))
    write_rows(tmp_path / "updates" / "part.parquet", "event_updates", [late_update])
    extra_tables = {
        "text_events": [text_event],
        "place_lines": [(1, "1;Pier;1;2;")],
        "erasure_requests": [(1, 2, None)],
    }
    paths = {
        "log": write_date_partitions(tmp_path / "log", events),
        "cities": write_city_file(tmp_path / "cities.csv"),
        "tables": write_tables(tmp_path / "tables", events, **extra_tables),
        "updates": tmp_path / "updates",
        "marts": tmp_path / "marts",
    }

    def run_and_count_rows(
        target_name: str, command_lines: list[str], table: str
    ) -> int:
        for line in command_lines:
            command, *options = line.format(
                target=tmp_path / target_name, **paths
            ).split()
            main([command, "--target", str(tmp_path / target_name), *options], spark)
        return spark.read.parquet(str(tmp_path / target_name / table)).count()

    assert (
        run_and_count_rows(
            "marts", [f"daily {WINDOW_ARGS} {INPUT_ARGS}"], "friend_mart"
        )
        == 1
    )
    runs = [
        functools.partial(run_and_count_rows, str(index), *scenario[:2])
        for index, scenario in enumerate(SCENARIOS)
    ]
    assert run_concurrently(spark, runs) == [
        expected_count for _, _, expected_count in SCENARIOS
    ]


def test_report_rejects_unsupported_window_option(spark):
    with pytest.raises(SystemExit, match="visits does not take depth"):
        main(
            ["report", "--query", "visits", "--source", "anywhere", "--depth", "7"],
            spark,
        )
